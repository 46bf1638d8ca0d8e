"""Detect and redact credentials using known patterns and a compression-based novelty score.

A string that follows a keyword such as `key` may be a secret or an ordinary identifier. Identifiers consist of parts
that occur nearby or in other code, so they compress well given that context and a dictionary. Secrets do not.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.runtime import limit_arrow_batches

# Words that commonly appear in code and configuration identifiers.
CODE_WORDS = """
access account action address admin algorithm api application array attribute auth authentication authorization
backend base bearer bucket buffer builder cache callback certificate change class client cloud code config
configuration connection constant context controller cookie create credential current custom data database decode
default delete development digest directory domain dummy email encode encoded encrypted encryption endpoint entry
environment error example exception expiration expired factory field file filter format function generate handler
hash header helper here host identity index information input insert instance interface invalid key length load local
login manager message method middleware model module name number object option output parameter parse password path
placeholder policy prefix private process production profile property provider public random read refresh register
remote replace repository request required reset resource response result sample secret secure security server
service session setting signature signing source storage store string system template test timeout token type update
user username validate validation value variable verify version with write your
""".split()
REDACTED = "[REDACTED]"

# Known secret formats, in tie-breaking order: (kind, regex capturing the secret in group 1, minimum length).
KNOWN_FORMS = (
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", r"(AKIA[A-Z0-9]{16,})", 20),
    ("hex", r"([0-9a-f]{24,})", 24),
)
NOVEL_KIND = "novel"

_SENSITIVE_KEYWORD_PATTERN = r"(?i:passw|pwd|passphrase|secret|token|key|auth|bearer|credential|signature|session|private|salt)"
_CODE_TABLE_BYTES = 15
# Tolerance: a cost is the difference of two byte-rounded sizes, and 1 in 256 random strings may save a byte by chance.
_NOISE_BYTES = 3
_URL_CREDENTIALS_PATTERN = r"://\S+@"
_SECRET_CHARACTER_PATTERN = r"[A-Za-z0-9+/_!#$%&*^~-]"
_CHARACTER_CLASSES = [
    re.compile(pattern) for pattern in ("[a-z]", r"(?<=.)[A-Z]", "[0-9]")
]
_WORD_PART_PATTERN = re.compile(r"(?<![A-Z0-9])[A-Z]?[a-z]{4,24}(?![a-z0-9])")
_NAME_PART_PATTERN = re.compile("(?:[A-Za-z][a-z]{2,}|[A-Z]{3,}(?![a-z]))[_/-]?")
# Words with an optional numeric suffix, which indicate an identifier rather than a random string.
_IDENTIFIER_PATTERN = re.compile(
    "(?:[A-Z_-]++|[a-z_-]*+(?:[A-Z][a-z_-]++|[A-Z]++[a-z_-]{3,}+)*+)[0-9]*"
)
_KEY_PREFIX_PATTERN = re.compile("^(?:[A-Za-z]++[0-9]{0,2}[_-])++")
# Common key alphabets, indexed by alphabet size.
_ALPHABETS = {
    16: re.compile("[0-9a-f-]+|[0-9A-F-]+"),
    32: re.compile("(?:[2-7a-z]+|[2-7A-Z]+)=*"),
    36: re.compile("[0-9a-z]+|[0-9A-Z]+"),
    62: re.compile("[0-9A-Za-z]+"),
    64: re.compile("(?:[0-9A-Za-z+/]+|[0-9A-Za-z_-]+)=*"),
}
_SECRETS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "novelty": pa.float64(),
        }
    )
)


@dataclass(frozen=True)
class NoveltyConfig:
    """Thresholds for reporting strings that match no known secret format.

    A candidate must have at least `min_length` characters from two or more character classes, and either follow a
    sensitive keyword within `reach` characters or be the password in a URL. It is reported if it adds at least
    `min_bytes_per_char` to the compressed size of the `context` characters on each side. If a random string over the
    same alphabet has lower entropy than that, its entropy is used as the threshold instead.

    The compression dictionary includes the top `dictionary_words` word parts on sensitive lines, ranked by document
    frequency. A larger dictionary filters out more identifiers but makes every candidate slower to score.
    """

    min_length: int = 16
    reach: int = 40
    context: int = 1024
    min_bytes_per_char: float = 0.8
    dictionary_words: int = 2000

    def least_cost(self, candidate: str) -> float:
        """Return the minimum compression cost, in bytes per character, at which the candidate is reported.

        Next to similar strings, a random string costs only its entropy, which excludes any prefix, dashes and padding.
        A long string gets its own code table, in which even random hex digits take only half a byte each.
        """
        entropies = [
            (
                len(body.rstrip("=").replace("-", "")) * math.log2(size) / 8
                - _NOISE_BYTES
            )
            / len(candidate)
            for body in (candidate, _KEY_PREFIX_PATTERN.sub("", candidate))
            for size, alphabet in _ALPHABETS.items()
            if len(body) >= self.min_length
            and alphabet.fullmatch(body)
            and not _IDENTIFIER_PATTERN.fullmatch(body)
        ]
        return min(
            self.min_bytes_per_char,
            0.5 + _CODE_TABLE_BYTES / len(candidate),
            *entropies,
        )


def _has_mixed_character_classes(token: str) -> bool:
    return sum(bool(pattern.search(token)) for pattern in _CHARACTER_CLASSES) > 1


def _count_word_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keyword_pattern = re.compile(_SENSITIVE_KEYWORD_PATTERN, re.ASCII)
    for batch in batches:
        counts = Counter()
        for text in (
            batch["text"]
            .filter(pc.match_substring_regex(batch["text"], _SENSITIVE_KEYWORD_PATTERN))
            .to_pylist()
        ):
            lines = filter(keyword_pattern.search, text.split("\n"))
            counts.update(
                {
                    part.lower()
                    for line in lines
                    for part in _WORD_PART_PATTERN.findall(line)
                }
            )
        if counts:
            yield pa.record_batch({"word": list(counts), "n": list(counts.values())})


def build_identifier_dictionary(
    docs: DataFrame, n_words: int = NoveltyConfig.dictionary_words
) -> bytes:
    """Build a compression dictionary from CODE_WORDS and the most common word parts on sensitive lines.

    Word parts are ranked by document frequency. Each word is included in uppercase, capitalised and lowercase form.
    """
    limit_arrow_batches(docs.sparkSession)
    batch_counts = docs.select(F.col("text").cast("string")).mapInArrow(
        _count_word_parts, "word string, n long"
    )
    doc_counts = batch_counts.groupBy("word").agg(F.sum("n").alias("n")).filter("n > 1")
    top_words = [
        row.word
        for row in doc_counts.orderBy(F.desc("n"), "word").limit(n_words).collect()
    ]
    # Put common words last, because references to the end of a dictionary are the cheapest to encode.
    words = [*reversed(top_words), *CODE_WORDS]
    return "_".join(
        [*map(str.upper, words), "".join(map(str.capitalize, words)), *words]
    ).encode()


class _SecretScanner:
    def __init__(self, dictionary: bytes, novelty: NoveltyConfig):
        zstd_dict = zstandard.ZstdCompressionDict(
            dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        zstd_dict.precompute_compress(level=19)
        self.compressor = zstandard.ZstdCompressor(
            level=19, dict_data=zstd_dict, write_content_size=False
        )
        self.forms = [
            (kind, re.compile(pattern, re.ASCII), min_length)
            for kind, pattern, min_length in KNOWN_FORMS
        ]
        self.sensitive = re.compile(_SENSITIVE_KEYWORD_PATTERN, re.ASCII)
        self.run = re.compile(f"{_SECRET_CHARACTER_PATTERN}{{{novelty.min_length},}}")
        self.novelty = novelty

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, str, list[tuple]]]:
        """Yield (index, text, secrets) for each text that passes the regex prefilter."""
        prefilter = "|".join(
            [
                _SENSITIVE_KEYWORD_PATTERN,
                _URL_CREDENTIALS_PATTERN,
                *[pattern for _, pattern, _ in KNOWN_FORMS],
            ]
        )
        for index in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter)
        ).to_pylist():
            text = texts[index].as_py()
            yield index, text, self._secrets(text)

    def _secrets(self, text: str) -> list[tuple]:
        secrets = [
            (kind, *match.span(1), None)
            for kind, pattern, min_length in self.forms
            for match in pattern.finditer(text)
            if len(match[1]) >= min_length
        ]
        is_known = bytearray(len(text))
        for _, start, end, _ in secrets:
            is_known[start:end] = b"\1" * (end - start)
        for start, end in self._candidates(text):
            if not all(is_known[start:end]):
                cost = self._bytes_per_char(text, start, end)
                if cost >= self.novelty.least_cost(text[start:end]):
                    secrets.append((NOVEL_KIND, start, end, cost))
        return sorted(secrets, key=lambda secret: secret[1])

    def _candidates(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the spans of long tokens that mix character classes and appear in a sensitive context.

        The segments of a JWT or multiline key block form a single candidate.
        """
        token_pattern = self.run.pattern
        for match in re.finditer(
            rf"{token_pattern}(?:(?:\.|\r?\n){token_pattern})*=*", text
        ):
            start, end = match.span()
            prefix = (
                text[max(start - self.novelty.reach, 0) : start]
                .rstrip()
                .rpartition("\n")[2]
            )
            is_sensitive = self.sensitive.search(prefix) or (
                "://" in prefix and text[end : end + 1] == "@"
            )
            if is_sensitive and _has_mixed_character_classes(match[0]):
                yield start, end

    def _bytes_per_char(self, text: str, start: int, end: int) -> float:
        """Return the bytes per character that the candidate adds to the compressed size of its context.

        Copies of the candidate are removed from the context so that a repeated secret is still detected. Unquoted
        candidates keep their copies on non-sensitive lines, since that is how variables are declared and used.
        To stop secrets from masking each other, other long tokens with mixed character classes are reduced to the
        words they share with the candidate.
        """
        candidate = text[start:end]
        margin = self.novelty.context

        def strip_unshared_parts(match: re.Match) -> str:
            if (
                candidate in match[0]
                or match[0] in candidate
                or not _has_mixed_character_classes(match[0])
            ):
                return match[0]
            return "".join(
                part
                for part in _NAME_PART_PATTERN.findall(match[0])
                if part.rstrip("_/-") in candidate
            )

        is_quoted = text[end : end + 1] in ("'", '"')
        lines = (text[end : end + margin] + text[max(start - margin, 0) : start]).split(
            "\n"
        )
        cleaned = [
            (
                line.replace(candidate, "")
                if is_quoted or self.sensitive.search(line)
                else line
            )
            for line in lines
        ]
        context = self.run.sub(strip_unshared_parts, "\n".join(cleaned)).encode()
        sizes = [
            len(self.compressor.compress(data))
            for data in (context, context + candidate.encode())
        ]
        return (sizes[1] - sizes[0]) / len(candidate)


def find_secrets(
    docs: DataFrame, novelty: NoveltyConfig = NoveltyConfig()
) -> DataFrame:
    """Detect the secrets in each document.

    Returns one row per input row: `doc_id` and a `secrets` array of `kind`, `start` and `end` (code point offsets, end
    exclusive), ordered by start and then kind. KNOWN_FORMS matches are always reported. Incompressible strings in a
    sensitive context are reported as kind `novel`, with their marginal bytes per character in `novelty`.

    Null or empty texts have no secrets, and texts are scanned in full regardless of length. IDs are passed through, so
    they may be null or duplicated. Other columns are ignored, and empty input returns no rows.
    """
    dictionary = build_identifier_dictionary(docs, novelty.dictionary_words)

    @F.arrow_udf("array<struct<kind: string, start: long, end: long, novelty: double>>")
    def scan_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _SecretScanner(dictionary, novelty)
        for texts in batches:
            secrets_by_row = {index: spans for index, _, spans in scanner.scan(texts)}
            yield pa.array(
                [secrets_by_row.get(index, []) for index in range(len(texts))],
                _SECRETS_TYPE,
            )

    return docs.select(
        "doc_id", scan_texts(F.col("text").cast("string")).alias("secrets")
    )


def _redact_text(text: str, secrets: list[tuple]) -> str:
    parts, cursor = [], 0
    for _, start, end, _ in secrets:
        if start >= cursor:
            parts += [text[cursor:start], REDACTED]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def redact_secrets(
    docs: DataFrame, novelty: NoveltyConfig = NoveltyConfig()
) -> DataFrame:
    """Replace the secrets that `find_secrets` detects in `text` with REDACTED.

    Overlapping secrets share one placeholder. All other text and columns are unchanged.
    """
    dictionary = build_identifier_dictionary(docs, novelty.dictionary_words)

    @F.arrow_udf("string")
    def redact_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _SecretScanner(dictionary, novelty)
        for texts in batches:
            redacted_by_row = {
                index: _redact_text(text, spans)
                for index, text, spans in scanner.scan(texts)
                if spans
            }
            is_redacted = pa.array(
                [index in redacted_by_row for index in range(len(texts))], pa.bool_()
            )
            yield pc.replace_with_mask(
                texts, is_redacted, pa.array(redacted_by_row.values(), texts.type)
            )

    return docs.withColumn("text", redact_texts(F.col("text").cast("string")))
