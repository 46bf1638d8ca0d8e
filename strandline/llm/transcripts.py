"""Parse chat transcripts of unknown format into turns and render them with a single chat template.

A hidden Markov model labels each line as starting or continuing a system, user, assistant or tool turn. The
observations are the line's speaker marker and a few formatting features, and Viterbi decoding assigns the roles. As a
result, a marker quoted in a message does not start a turn, and turns with missing or unknown markers are still found.
"""

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandline.llm.batches import split_batches
from strandline.runtime import limit_arrow_batches

ROLES = ("system", "user", "assistant", "tool")
# Common aliases for each role in chat logs and instruction datasets.
ROLE_ALIASES = (
    ("system", "sys", "developer", "context"),
    (
        "user",
        "human",
        "q",
        "question",
        "prompt",
        "instruction",
        "customer",
        "client",
        "me",
    ),
    (
        "assistant",
        "ai",
        "a",
        "answer",
        "response",
        "reply",
        "bot",
        "chatbot",
        "model",
        "agent",
    ),
    ("tool", "function", "observation", "tool output", "tool result"),
)
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
# Prior weight of the initial model during fitting, as a pseudocount of lines per state.
PRIOR_LINES = 20

_NAME_PATTERN = r"(\w[\w.'-]{0,19}(?: [\w.'-]{1,20}){0,2})"
_MARKER_FORMATS = (
    rf"<\|im_start\|>{_NAME_PATTERN}$",
    rf"<\|?{_NAME_PATTERN}\|?>:?",
    rf"\[{_NAME_PATTERN}\]:?",
    rf"#{{1,4}} {_NAME_PATTERN}(?::|$)",
    rf"\*\*{_NAME_PATTERN}(?::\*\*|\*\*:)",
    rf"{_NAME_PATTERN}:(?= |$)",
)
_MARKER_PATTERN = re.compile(
    rf"(?:\[\d[\d:. /-]*\] )?(?:{'|'.join(_MARKER_FORMATS)}) ?"
)
_ALIAS_TO_MARKER_CLASS = {
    name: 1 + role for role, names in enumerate(ROLE_ALIASES) for name in names
}
(
    _UNMARKED,
    _SYSTEM,
    _USER,
    _ASSISTANT,
    _TOOL,
    _FIRST_SPEAKER,
    _SECOND_SPEAKER,
    _OTHER_NAME,
    _QUOTED,
) = range(9)
_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "content": pa.string()}))


class RoleModel(NamedTuple):
    """HMM probability tables with one row per state: a turn-start state for each of ROLES, then the continuations.

    The last row of `transitions` is the initial state distribution. The other tables hold the emission probabilities
    of each line feature.
    """

    transitions: np.ndarray
    markers: np.ndarray
    spacing: np.ndarray
    lengths: np.ndarray
    questions: np.ndarray

    @classmethod
    def normalised(cls, tables: Iterator) -> "RoleModel":
        return cls(
            *[
                np.divide(table, np.sum(table, axis=1, keepdims=True))
                for table in tables
            ]
        )


INITIAL_MODEL = RoleModel.normalised(
    RoleModel(
        transitions=[
            [1, 45, 4, 0.01, 50, 0, 0, 0],
            [0.2, 2, 48, 0.1, 0, 50, 0, 0],
            [0.2, 38, 2, 2, 0, 0, 60, 0],
            [0.2, 4, 40, 4, 0, 0, 0, 50],
            [1, 27, 2, 0.01, 70, 0, 0, 0],
            [0.1, 1, 29, 0.1, 0, 70, 0, 0],
            [0.1, 19, 1, 1, 0, 0, 80, 0],
            [0.1, 2, 20, 2, 0, 0, 0, 75],
            [25, 70, 5, 0.1, 0, 0, 0, 0],
        ],
        # Columns: no marker, an alias of each role, first and second unknown speaker, other name, quoted marker.
        markers=[
            [8, 88, 0.01, 0.01, 0.01, 0.1, 0.1, 3, 1],
            [6, 0.01, 70, 0.01, 0.01, 20, 0.1, 2, 1],
            [6, 0.01, 0.01, 70, 0.01, 0.1, 20, 2, 1],
            [0.1, 0.01, 0.01, 0.01, 99, 0.01, 0.01, 0.1, 0.1],
            *[[96, 0.01, 0.01, 0.01, 0.01, 0.05, 0.05, 2, 2]] * 4,
        ],
        # Columns: without and with a preceding blank line. The first pair applies to transcripts with no blank lines
        # between turns, and the second pair to transcripts that have them.
        spacing=[*[[45, 5, 0.5, 49.5]] * 4, *[[42, 8, 45, 5]] * 4],
        # Columns: line length under 16, 64 and 256 characters, or longer.
        lengths=[[1, 1, 1, 1]] * 8,
        # Columns: without and with a trailing question mark.
        questions=[[98, 2], [75, 25], [95, 5], [98, 2]] * 2,
    )
)


class _Line(NamedTuple):
    number: int
    text: str
    is_spaced: bool
    is_fenced: bool
    marker: re.Match | None

    @property
    def name(self) -> str:
        return self.marker[self.marker.lastindex].lower()


def _parse_nonblank_lines(lines: list[str]) -> list[_Line]:
    fences = [number for number, text in enumerate(lines) if text.count("```") % 2]
    fenced = {
        number
        for start, end in zip(fences[::2], fences[1::2])
        for number in range(start + 1, end + 1)
    }
    return [
        _Line(
            number,
            text,
            number == 0 or not lines[number - 1].strip(),
            number in fenced,
            _MARKER_PATTERN.match(text),
        )
        for number, text in enumerate(lines)
        if text.strip()
    ]


def _classify_markers(lines: list[_Line]) -> list[int]:
    """Return the marker class of each line.

    Only markers in the transcript's primary format identify speakers. That format is taken from the first marker that
    is on the opening line or names a known role, falling back to the first marker outside a code fence.

    A bare `Name:` could also be a label such as `Note:`, so unknown names in that format count only if a name repeats.
    """
    marked = [line for line in lines if line.marker and not line.is_fenced]
    candidates = [
        line
        for line in marked
        if line is lines[0] or line.name in _ALIAS_TO_MARKER_CLASS
    ] or marked
    primary = [
        line
        for line in marked
        if line.marker.lastindex == candidates[0].marker.lastindex
    ]
    counts = Counter(line.name for line in primary)
    classes = {
        name: _ALIAS_TO_MARKER_CLASS[name]
        for name in counts
        if name in _ALIAS_TO_MARKER_CLASS
    }
    fallbacks = ((_USER, _FIRST_SPEAKER), (_ASSISTANT, _SECOND_SPEAKER))
    unassigned = [
        speaker for role, speaker in fallbacks if role not in classes.values()
    ]
    is_dialogue = len(primary) > len(counts) or any(
        line.marker.start(line.marker.lastindex) for line in primary
    )
    top_names = [
        name for name, _ in counts.most_common() if is_dialogue and name not in classes
    ][: len(unassigned)]
    classes |= zip([name for name in counts if name in top_names], unassigned)
    class_by_line = {
        line.number: classes.get(line.name, _OTHER_NAME) for line in primary
    }
    return [
        class_by_line.get(line.number, _QUOTED if line.marker else _UNMARKED)
        for line in lines
    ]


def _is_speaker_marker(markers: np.ndarray) -> np.ndarray:
    return (markers > _UNMARKED) & (markers < _OTHER_NAME)


def _extract_features(lines: list[_Line]) -> np.ndarray:
    """Return a feature matrix with one row per emission table and one column per line."""
    markers = np.array(_classify_markers(lines))
    after_blank = np.array([line.is_spaced and not line.is_fenced for line in lines])
    speaker_after_blank = after_blank[1:][_is_speaker_marker(markers[1:])]
    has_turn_spacing = 2 * speaker_after_blank.sum() >= len(speaker_after_blank)
    after_blank[0] = has_turn_spacing
    lengths = np.searchsorted(
        [16, 64, 256], [len(line.text) for line in lines], "right"
    )
    return np.array(
        [
            markers,
            after_blank + 2 * has_turn_spacing,
            lengths,
            [line.text.endswith("?") for line in lines],
        ]
    )


def viterbi(log_transitions: np.ndarray, log_emissions: np.ndarray) -> np.ndarray:
    """Return the most likely state sequence.

    `log_emissions` has one row per step. The last row of `log_transitions` holds the initial state log probabilities.
    """
    best = log_transitions[-1] + log_emissions[0]
    backpointers = np.zeros(log_emissions.shape, np.int8)
    for step in range(1, len(log_emissions)):
        scores = best[:, None] + log_transitions[:-1]
        backpointers[step], best = (
            scores.argmax(axis=0),
            scores.max(axis=0) + log_emissions[step],
        )
    path = [int(best.argmax())]
    for pointers in backpointers[:0:-1].tolist():
        path.append(pointers[path[-1]])
    return np.array(path[::-1])


class _DecodedTranscript(NamedTuple):
    raw: list[str]
    lines: list[_Line]
    features: np.ndarray
    states: np.ndarray


def _decode_transcripts(
    texts: pa.Array, model: RoleModel
) -> Iterator[_DecodedTranscript | None]:
    with np.errstate(divide="ignore"):
        log_transitions, *log_emissions = map(np.log, model)
    for text in texts.fill_null("").to_pylist():
        raw_lines = re.split(r"\r\n?|\n", text)
        if lines := _parse_nonblank_lines(raw_lines):
            features = _extract_features(lines)
            marker_scores, *format_scores = (
                table.T[values] for table, values in zip(log_emissions, features)
            )
            # Ignore marker scores if no line has a speaker marker, since a missing marker is then uninformative.
            scores = sum(format_scores) + (
                marker_scores if _is_speaker_marker(features[0]).any() else 0
            )
            yield _DecodedTranscript(
                raw_lines, lines, features, viterbi(log_transitions, scores)
            )
        else:
            yield None


def _extract_turns(decoded: _DecodedTranscript) -> list[tuple[str, str]]:
    turn_starts = np.flatnonzero(decoded.states < len(ROLES))
    turn_ends = [
        *[decoded.lines[index].number for index in turn_starts[1:]],
        len(decoded.raw),
    ]
    turns = []
    for index, end in zip(turn_starts, turn_ends):
        line = decoded.lines[index]
        is_speaker = _is_speaker_marker(decoded.features[0, index])
        content = "\n".join(
            [
                line.text[line.marker.end() if is_speaker else 0 :],
                *decoded.raw[line.number + 1 : end],
            ]
        )
        turns.append(
            (
                ROLES[decoded.states[index]],
                content.strip().removesuffix(TURN_END).strip(),
            )
        )
    return turns


def _count_paths(
    batches: Iterator[pa.RecordBatch], model: RoleModel
) -> Iterator[pa.RecordBatch]:
    transitions, *emissions = counts = RoleModel(
        *[np.zeros(table.shape, np.int64) for table in model]
    )
    for chunk in split_batches(batches):
        for _, _, features, states in filter(
            None, _decode_transcripts(chunk["text"], model)
        ):
            np.add.at(transitions, (np.append(-1, states[:-1]), states), 1)
            for table, values in zip(emissions, features):
                np.add.at(table, (states, values), 1)
    # Spacing depends on the transcript format rather than the role, so pool its counts across roles.
    pooled = (
        counts.spacing.reshape(2, len(ROLES), -1).sum(axis=1).repeat(len(ROLES), axis=0)
    )
    flat_counts = np.concatenate(
        [table.ravel() for table in counts._replace(spacing=pooled)]
    )
    yield pa.record_batch({"cell": np.arange(len(flat_counts)), "n": flat_counts})


def fit_role_model(transcripts: DataFrame, n_iterations: int = 2) -> RoleModel:
    """Fit the role model to unlabelled transcripts using Viterbi training (hard EM)."""
    limit_arrow_batches(transcripts.sparkSession)
    texts, model = transcripts.select(F.col("text").cast("string")), INITIAL_MODEL
    table_ends = np.cumsum([table.size for table in model])
    for _ in range(n_iterations):
        partition_counts = texts.mapInArrow(
            partial(_count_paths, model=model), "cell long, n long"
        )
        totals = dict(partition_counts.groupBy("cell").sum("n").collect())
        counts = np.split(
            np.array([totals.get(cell, 0) for cell in range(table_ends[-1])]),
            table_ends[:-1],
        )
        model = RoleModel.normalised(
            PRIOR_LINES * p + n.reshape(p.shape) for p, n in zip(INITIAL_MODEL, counts)
        )
    return model


def _render_turns(turns: Column) -> Column:
    """Render turns with the chat template, escaping its special tokens in message content to prevent turn injection."""

    def render_turn(turn: Column) -> Column:
        content = F.regexp_replace(
            turn["content"], r"<\|(im_start|im_end)\|>", "< |$1| >"
        )
        return F.concat(
            F.lit(TURN_START),
            turn["role"],
            F.lit("\n"),
            content,
            F.lit(f"{TURN_END}\n"),
        )

    return F.array_join(F.transform(turns, render_turn), "")


def format_transcripts(
    transcripts: DataFrame, model: RoleModel = INITIAL_MODEL
) -> DataFrame:
    """Parse each row's `text` as one transcript and rewrite it in the canonical chat template.

    Adds or overwrites a `turns` column with the `role` and trimmed `content` of each turn. Null or blank transcripts
    produce no turns and empty text. Ties are broken by the model's state order. Transcripts are decoded in full
    regardless of length. Rows are processed independently, so duplicates are allowed. All other columns are passed
    through, and empty input returns no rows.
    """

    @F.arrow_udf("array<struct<role: string, content: string>>")
    def parse_turns(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _extract_turns(decoded) if decoded else []
                for decoded in _decode_transcripts(texts, model)
            ],
            _TURNS_TYPE,
        )

    limit_arrow_batches(transcripts.sparkSession)
    parsed = transcripts.withColumn("turns", parse_turns(F.col("text").cast("string")))
    return parsed.withColumn("text", _render_turns(F.col("turns")))
