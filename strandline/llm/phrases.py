"""Mine frequent phrases from a corpus by sampling with a negative border (Toivonen 1996).

Candidate phrases are mined from a sample at a lowered support threshold. Their negative border consists of every
non-candidate word, and every non-candidate phrase whose two subphrases (without its first or its last word) are both
candidates. The border is far too large to enumerate, so a full pass detects its phrases in the text and counts them
exactly along with the candidates. A border phrase that turns out to be frequent is a miss: it extends the border, and
another pass counts the newly added phrases. This repeats until a pass has no misses.

Candidates are sent to tasks as a Bloom filter of bounded size. False positives only cause extra phrases to be counted,
and counts are grouped by phrase text, so neither sampling nor hash collisions can change the result.
"""

import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.functions.arrays import (
    CodePointArray,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    translate,
    unpack_binary,
)
from strandline.llm.batches import Words, hash_runs, hash_strings, split_batches
from strandline.llm.bloom import BloomFilter
from strandline.runtime import (
    BATCH_BYTES,
    limit_arrow_batches,
    materialize_as_table,
    get_shuffle_partitions,
    working_tables,
)

UNDETERMINED = "und"
# Phrase delimiters: a phrase never spans one of these characters.
BREAKS = b".,;:!?\n\x0b\x0c\r"
TEXT_BYTES_PER_BUCKET = 4 << 20

_FOLDED = bytes.maketrans(BREAKS, b"\n" * len(BREAKS)).lower()
# The empty phrase is counted once per word, so its count is the language's total word count.
_ALL_WORDS = ""
_PACKETS = "bucket long, lang string, n long, phrases string"


@dataclass(frozen=True)
class MiningConfig:
    """Phrase mining settings. A phrase of up to `max_words` words is frequent if it occurs at least `min_count` times.

    Candidates are mined from a `sample_share` fraction of the documents, at a threshold of
    `min_count * sample_share * lowering`. `sample_share` and `lowering` only affect which pass finds a phrase.
    """

    min_count: int = 30
    max_words: int = 4
    sample_share: float = 0.1
    lowering: float = 0.8


class _Pieces(NamedTuple):
    """Text segments between delimiters: their `words`, plus each word's index into `langs` and its hash."""

    words: Words
    langs: pa.Array
    lang_of: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Pieces":
        text_bytes = translate(unpack_binary(batch["text"], np.uint8), _FOLDED)
        text_starts = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )
        bounds = np.sort(
            np.concatenate([text_starts, np.flatnonzero(text_bytes == ord("\n"))])
        )
        words = Words.of(CodePointArray(text_bytes, bounds).to_arrow())
        langs = batch["lang"].dictionary_encode()
        lang_ids = np.repeat(
            langs.indices.to_numpy(),
            np.diff(words.offsets[np.searchsorted(bounds, text_starts)]),
        )
        return cls(
            words,
            langs.dictionary,
            lang_ids,
            words.hashes() ^ hash_strings(langs.dictionary)[lang_ids],
        )

    def keys(self, starts: np.ndarray, n_words: np.ndarray | int) -> np.ndarray:
        """Return a hash of each phrase's language and words."""
        return hash_runs(self.hashes, starts, n_words).view(np.int64)

    def due(self, n_words: int, filters: Sequence[BloomFilter]) -> np.ndarray:
        """Return start indices of phrases whose subphrases are both in the last filter and not both in a prior one."""
        starts = self.words.windows(n_words)[1]
        if n_words == 1 or not len(starts):
            return starts
        subphrase_keys = self.keys(
            np.arange(len(self.hashes) - n_words + 2), n_words - 1
        )
        in_filter = filters[-1].may_hold(subphrase_keys)
        starts = starts[in_filter[starts] & in_filter[starts + 1]]
        for bloom in filters[:-1]:
            starts = starts[
                ~(
                    bloom.may_hold(subphrase_keys[starts])
                    & bloom.may_hold(subphrase_keys[starts + 1])
                )
            ]
        return starts

    def packets(
        self, starts: np.ndarray, n_words: int, n_buckets: int
    ) -> pa.RecordBatch:
        """Count the phrases at `starts` and join those with the same bucket, language and count into one string."""
        codes = {f"word_{i}": self.words.codes[starts + i] for i in range(n_words)}
        occurrences = pa.table({"start": starts, "lang": self.lang_of[starts], **codes})
        grouped = occurrences.group_by(["lang", *codes], use_threads=False)
        counts = grouped.aggregate([("start", "min"), ([], "count_all")])
        first_start, lang, n = (
            counts[name].to_numpy() for name in ("start_min", "lang", "count_all")
        )
        bucket = self.keys(first_start, n_words) % n_buckets
        packet_key = (bucket * len(self.langs) + lang) * (n.max() + 1) + n
        order = np.argsort(packet_key)
        lengths = np.full(len(order), n_words)
        bounds = find_run_offsets(packet_key[order])
        phrases = self.words.joined(
            concat_ranges(first_start[order], lengths), lengths_to_offsets(lengths)
        )
        joined = pc.binary_join(pa.LargeListArray.from_arrays(bounds, phrases), "\n")
        first_rows = order[bounds[:-1]]
        return _build_packet_batch(
            bucket[first_rows], self.langs.take(lang[first_rows]), n[first_rows], joined
        )

    def sizes(self) -> pa.RecordBatch:
        """Return one packet per language with its total word count."""
        n = np.bincount(self.lang_of, minlength=len(self.langs))
        return _build_packet_batch(
            np.zeros_like(n), self.langs, n, pa.repeat(_ALL_WORDS, len(n))
        )


def _build_packet_batch(
    bucket: np.ndarray, lang: pa.Array, n: np.ndarray, phrases: pa.Array
) -> pa.RecordBatch:
    return pa.record_batch({"bucket": bucket, "lang": lang, "n": n, "phrases": phrases})


def _iter_phrase_packets(
    batches: Iterator[pa.RecordBatch],
    lengths: Sequence[int],
    filters: Sequence[BloomFilter],
    n_buckets: int,
) -> Iterator[pa.RecordBatch]:
    for segments in map(_Pieces.of, split_batches(batches, BATCH_BYTES)):
        for n_words in lengths:
            if not n_words:
                yield segments.sizes()
            elif len(starts := segments.due(n_words, filters)):
                yield segments.packets(starts, n_words, n_buckets)


def _hash_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for phrases in map(_Pieces.of, split_batches(batches)):
        yield pa.record_batch(
            {"key": phrases.keys(phrases.words.offsets[:-1], phrases.words.counts)}
        )


def _build_bloom_filter(phrases: DataFrame) -> BloomFilter:
    keys = phrases.select("lang", F.col("phrase").alias("text")).mapInArrow(
        _hash_phrases, "key long"
    )
    return BloomFilter.of(keys, phrases.count())


def _count_phrases(
    texts: DataFrame,
    n_bytes: float,
    lengths: Iterable[int],
    filters: Sequence[BloomFilter],
    min_count: int,
) -> DataFrame:
    """Count the phrases selected by `filters` in one pass and return those that occur at least `min_count` times.

    Tasks pre-aggregate each batch before the shuffle, so even the most common phrase is shuffled only once per batch.
    """
    n_buckets = max(
        get_shuffle_partitions(texts.sparkSession),
        math.ceil(n_bytes / TEXT_BYTES_PER_BUCKET),
    )
    count_batches = partial(
        _iter_phrase_packets,
        lengths=list(lengths),
        filters=list(filters),
        n_buckets=n_buckets,
    )
    packets = texts.mapInArrow(count_batches, _PACKETS).repartition(n_buckets, "bucket")
    exploded = packets.select(
        "bucket", "lang", "n", F.explode_outer(F.split("phrases", "\n")).alias("phrase")
    )
    counts = exploded.groupBy("bucket", "lang", "phrase").agg(F.sum("n").alias("n"))
    n_words = (
        F.when(F.col("phrase") == _ALL_WORDS, 0)
        .otherwise(F.size(F.split("phrase", " ")))
        .alias("n_words")
    )
    frequent = counts.filter(
        (F.col("n") >= min_count) | (F.col("phrase") == _ALL_WORDS)
    )
    return frequent.select("lang", "phrase", n_words, "n")


def mine_frequent_phrases(
    docs: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return each language's frequent words and phrases with exact counts, including overlapping occurrences.

    Expects `text` and `lang`. ASCII letters are lower-cased, phrases end at BREAKS, and words are split on spaces and
    tabs. Returns `lang`, `phrase` (its words joined by spaces), `n_words`, `n`, and `pass_no`, the full pass that
    counted it. Each language also has a row for the empty phrase, whose `n` is the language's total word count.

    A null text is treated as empty and a null language as UNDETERMINED. Duplicate rows are each counted. A very long
    text is processed whole, in one task's memory. Other columns are ignored, and empty input returns no rows.
    """
    limit_arrow_batches(docs.sparkSession)
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED)).alias("lang")
    texts = docs.select(lang, F.col("text").cast("string"))
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    is_subphrase = F.col("n_words").between(1, config.max_words - 1)
    with working_tables(docs.sparkSession) as materialize:
        sample = materialize(texts.sample(config.sample_share, seed=0))
        sample_bytes = n_bytes * config.sample_share
        sample_min_count = math.ceil(
            config.min_count * config.sample_share * config.lowering
        )
        # Maximum-length phrases are never subphrases, so they are counted whether or not they are candidates.
        candidates = level = materialize(
            _count_phrases(sample, sample_bytes, [1], [], sample_min_count)
        )
        for n_words in range(2, config.max_words):
            level = materialize(
                _count_phrases(
                    sample,
                    sample_bytes,
                    [n_words],
                    [_build_bloom_filter(level)],
                    sample_min_count,
                )
            )
            candidates = candidates.unionByName(level)

        filters, frequent = [_build_bloom_filter(candidates)], None
        for pass_no in itertools.count(1):
            # Each pass finalises one more phrase length, so later passes can skip the shorter phrases.
            lengths = range(pass_no if frequent else 0, config.max_words + 1)
            counts = _count_phrases(texts, n_bytes, lengths, filters, config.min_count)
            new_phrases = materialize(counts.withColumn("pass_no", F.lit(pass_no)))
            frequent = frequent.unionByName(new_phrases) if frequent else new_phrases
            misses = new_phrases.filter(is_subphrase).join(
                candidates.hint("merge"), ["lang", "phrase"], "anti"
            )
            if misses.isEmpty():
                return materialize_as_table(frequent)
            filters.append(_build_bloom_filter(frequent.filter(is_subphrase)))
