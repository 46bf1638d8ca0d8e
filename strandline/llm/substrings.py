"""Exact substring deduplication using super-k-mer partitioning.

A window's minimiser is the smallest hash of its word n-grams, so identical windows have the same minimiser.
Consecutive windows usually share a minimiser and are shuffled to its bucket as one segment (a super-k-mer), so each
word is shuffled about three times instead of once per window. Within a bucket, windows are sorted and compared word
by word, so hash collisions cannot cause false matches.

As the number of buckets grows, each input chunk sends a smaller packet to each bucket. Packets are therefore
compressed with a shared dictionary, which gives small packets nearly the same compression ratio as large ones.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.functions.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    splitmix64,
    sum_by_key,
)
from strandline.llm.batches import Words, hash_runs, split_batches, split_batch
from strandline.runtime import BATCH_BYTES, limit_arrow_batches, get_shuffle_partitions

WINDOW_WORDS = 20
MINIMISER_WORDS = 4
WORDS_PER_BUCKET = 400_000
# N-grams that occur at least this many times in one chunk are deprioritised as minimisers.
COMMON_IN_SLAB = 16
MAX_COMMON_RUNS = 1 << 16
# Sizes of the packet compression dictionary and its training sample. These only affect shuffle size.
DICTIONARY_BYTES = 1 << 16
N_EXCERPTS = 1000
EXCERPT_CHARS = 2000

_AVOIDED = np.uint64(1 << 63)
_SPANS = "doc_id long, start int, stop int"
# Packets with a non-null `packed` contain super-k-mers. The rest contain spans already identified as duplicates.
_PACKETS = (
    "bucket int, doc_id array<long>, start array<int>, stop array<int>, packed binary"
)
_CLEANED = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: int, stop: int>>"


class _Windows:
    """Sliding word windows over text segments, where segment i starts at word `starts[i]` of document `doc_ids[i]`."""

    def __init__(
        self, texts: pa.Array, doc_ids: np.ndarray, starts: np.ndarray, width: int
    ):
        self.width, self.words = width, Words.of(texts)
        text_indices, self.at = self.words.windows(width)
        self.doc_id = doc_ids[text_indices]
        self.start = (
            self.at + (starts - self.words.offsets[:-1])[text_indices]
        ).astype(np.int32)
        self.word_hashes = self.words.hashes()
        self.hash = hash_runs(self.word_hashes, self.at, width)

    def repeats(self) -> np.ndarray:
        """Return a boolean mask of the windows that duplicate an earlier window."""
        order = np.argsort(self.hash)
        run_lengths = np.diff(find_run_offsets(self.hash[order]))
        pending = order[np.repeat(run_lengths > 1, run_lengths)]
        pending = pending[
            np.lexsort((self.start[pending], self.doc_id[pending], self.hash[pending]))
        ]
        is_duplicate = np.zeros(len(order), bool)
        # Handle hash collisions: windows that differ from the first in their hash group are rechecked in the next pass.
        while len(pending):
            run_offsets = find_run_offsets(self.hash[pending])
            first = np.repeat(pending[run_offsets[:-1]], np.diff(run_offsets))
            pending_pos = self.at[pending]
            first_pos = self.at[first]
            is_equal = np.ones(len(pending), bool)
            for offset in range(self.width):
                is_equal &= (
                    self.words.codes[offset:][pending_pos]
                    == self.words.codes[offset:][first_pos]
                )
            is_later = (self.doc_id[pending] != self.doc_id[first]) | (
                self.start[pending] != self.start[first]
            )
            is_duplicate[pending[is_equal & is_later]] = True
            pending = pending[~is_equal]
        return is_duplicate

    def stretches(
        self, mask: np.ndarray, keys: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first window index and word count of each run of consecutive selected windows with equal keys."""
        selected = np.flatnonzero(mask)
        is_boundary = np.ones(len(selected) + 1, bool)
        is_boundary[1:-1] = np.diff(self.at[selected]) != 1
        if keys is not None:
            is_boundary[1:-1] |= np.diff(keys[selected]) != 0
        bounds = np.flatnonzero(is_boundary)
        return selected[bounds[:-1]], (np.diff(bounds) + self.width - 1).astype(
            np.int32
        )

    def spans(self, mask: np.ndarray) -> pa.RecordBatch:
        """Return the word ranges covered by the selected windows."""
        first, n_words = self.stretches(mask)
        start = self.start[first]
        return pa.record_batch(
            {"doc_id": self.doc_id[first], "start": start, "stop": start + n_words}
        )

    def strings(self, first: np.ndarray, n_words: np.ndarray) -> pa.RecordBatch:
        """Return the text of each segment with its document ID and starting word offset."""
        text = self.words.joined(
            concat_ranges(self.at[first], n_words), lengths_to_offsets(n_words)
        )
        return pa.record_batch(
            {"doc_id": self.doc_id[first], "start": self.start[first], "text": text}
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    return (
        hash_runs(word_hashes, np.arange(max(len(word_hashes) - width + 1, 0)), width)
        >> 1
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the counts of each chunk's frequent n-grams, plus its total word count in a row with a null `run`."""
    for chunk in split_batches(batches, BATCH_BYTES):
        word_hashes = Words.of(chunk["text"]).hashes()
        ngram_hashes, counts = sum_by_key(
            _hash_ngrams(word_hashes, width).view(np.int64)
        )
        is_frequent = counts >= COMMON_IN_SLAB
        keys = pa.array([None, *ngram_hashes[is_frequent].tolist()], pa.int64())
        yield pa.record_batch(
            {"run": keys, "n": np.append(len(word_hashes), counts[is_frequent])}
        )


def _train_dictionary(texts: DataFrame) -> bytes:
    """Train a Zstandard dictionary, returning empty bytes if there is too little text or training fails."""
    excerpts_df = texts.filter(F.col("text") != "").select(
        F.left("text", F.lit(EXCERPT_CHARS)).cast("binary")
    )
    excerpts = [
        b" ".join(bytes(row[0]).split()) + b"\n" for row in excerpts_df.head(N_EXCERPTS)
    ]
    if sum(map(len, excerpts)) < DICTIONARY_BYTES:
        return b""
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, excerpts, k=200, d=8, f=16
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _encode_packets(
    buckets: np.ndarray, batch: pa.RecordBatch, dictionary: bytes = b""
) -> pa.RecordBatch:
    """Encode text segments or spans as packets, one for each run of consecutive rows in the same bucket."""
    bounds = find_run_offsets(buckets).astype(np.int32)
    n_packets = len(bounds) - 1
    list_columns = {
        name: pa.ListArray.from_arrays(bounds, batch[name])
        for name in batch.schema.names
    }
    payloads = [None] * n_packets
    if "text" in list_columns:
        compressor = zstandard.ZstdCompressor(
            level=3, dict_data=_load_dictionary(dictionary), write_dict_id=False
        )
        payloads = [
            compressor.compress(lines.as_buffer())
            for lines in pc.binary_join(list_columns["text"], "\n")
        ]
    stop = list_columns.get("stop", pa.nulls(n_packets, pa.list_(pa.int32())))
    columns = [
        buckets[bounds[:-1]],
        list_columns["doc_id"],
        list_columns["start"],
        stop,
        pa.array(payloads, pa.binary()),
    ]
    return pa.record_batch(columns, ["bucket", "doc_id", "start", "stop", "packed"])


def _decode_packets(packets: pa.RecordBatch, dictionary: bytes) -> pa.RecordBatch:
    decompressor = zstandard.ZstdDecompressor(dict_data=_load_dictionary(dictionary))
    lines = pa.array(
        map(decompressor.decompress, packets["packed"].to_pylist()), pa.binary()
    ).view(pa.string())
    text = pc.split_pattern(lines, "\n").flatten()
    return pa.record_batch(
        {
            "doc_id": packets["doc_id"].flatten(),
            "start": packets["start"].flatten(),
            "text": text,
        }
    )


@dataclass(frozen=True)
class _Partitioning:
    """Assigns windows to buckets. The assignment affects load balancing but never the result."""

    width: int
    run_width: int
    n_buckets: int
    words_per_bucket: int
    common_runs: np.ndarray
    dictionary: bytes

    @classmethod
    def of(cls, texts: DataFrame, width: int, words_per_bucket: int) -> "_Partitioning":
        ngram_width = min(MINIMISER_WORDS, width)
        counts = texts.select("text").mapInArrow(
            partial(_count_ngrams, width=ngram_width), "run long, n long"
        )
        totals = counts.groupBy("run").agg(F.sum("n").alias("n"))
        top_counts = dict(
            totals.orderBy(F.desc("n"), "run").limit(MAX_COMMON_RUNS + 1).collect()
        )
        n_buckets = max(math.ceil(top_counts.pop(None, 0) / words_per_bucket), 1)
        frequent_ngrams = np.array(list(top_counts), np.uint64)
        return cls(
            width,
            ngram_width,
            n_buckets,
            words_per_bucket,
            frequent_ngrams,
            _train_dictionary(texts),
        )

    def _bucket(self, keys: np.ndarray) -> np.ndarray:
        return (splitmix64(keys) % np.uint64(self.n_buckets)).astype(np.int32)

    def _minimisers(self, windows: _Windows) -> np.ndarray:
        """Return each window's minimiser, ranking frequent n-grams last to reduce skew.

        Windows that contain only frequent n-grams fall back to the hash of the whole window.
        """
        ngram_hashes = _hash_ngrams(windows.word_hashes, self.run_width)
        ngram_hashes[
            pc.is_in(ngram_hashes, pa.array(self.common_runs)).to_numpy(
                zero_copy_only=False
            )
        ] |= _AVOIDED
        min_hashes = _sliding_minimum(ngram_hashes, self.width - self.run_width + 1)[
            windows.at
        ]
        return np.where(min_hashes >= _AVOIDED, windows.hash, min_hashes)

    def scatter(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Deduplicate each chunk before the shuffle, yielding packets of its duplicate spans and distinct windows."""
        for chunk in split_batches(batches, BATCH_BYTES):
            windows = _Windows(
                chunk["text"],
                chunk["doc_id"].to_numpy(),
                np.zeros(chunk.num_rows, np.int64),
                self.width,
            )
            is_duplicate = windows.repeats()
            spans = windows.spans(is_duplicate)
            yield _encode_packets(self._bucket(spans["doc_id"].to_numpy()), spans)
            minimisers = self._minimisers(windows)
            first, n_words = windows.stretches(~is_duplicate, minimisers)
            buckets = self._bucket(minimisers[first])
            order = np.argsort(buckets, kind="stable")
            yield _encode_packets(
                buckets[order],
                windows.strings(first[order], n_words[order]),
                self.dictionary,
            )

    def resolve(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the duplicate spans in one bucket. Oversized buckets are deduplicated incrementally."""
        # A segment contains about nine windows, so this limit is twice the size of a typical bucket.
        buffer = []
        n_segments = 0
        limit = self.words_per_bucket // 4
        for batch in batches:
            span_packets = batch.filter(batch["packed"].is_null())
            yield pa.record_batch(
                {
                    name: span_packets[name].flatten()
                    for name in ("doc_id", "start", "stop")
                }
            )
            for chunk in split_batch(
                batch.filter(batch["packed"].is_valid()), column="packed"
            ):
                buffer.append(_decode_packets(chunk, self.dictionary))
                n_segments += buffer[-1].num_rows
                if n_segments > limit:
                    windows = self._windows_of(buffer)
                    is_duplicate = windows.repeats()
                    yield windows.spans(is_duplicate)
                    buffer = [windows.strings(*windows.stretches(~is_duplicate))]
                    n_segments = buffer[0].num_rows
                    limit = max(limit, 2 * n_segments)
        if buffer:
            windows = self._windows_of(buffer)
            yield windows.spans(windows.repeats())

    def _windows_of(self, batches: list[pa.RecordBatch]) -> _Windows:
        segments = pa.concat_batches(batches)
        return _Windows(
            segments["text"],
            segments["doc_id"].to_numpy(),
            segments["start"].to_numpy(),
            self.width,
        )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches):
        words = Words.of(chunk["text"])
        spans = chunk["spans"].flatten()
        row_idx = np.repeat(
            np.arange(chunk.num_rows),
            chunk["spans"].value_lengths().fill_null(0).to_numpy(),
        )
        deltas = np.zeros(len(words.codes) + 1, np.int64)
        for bound, delta in (("start", 1), ("stop", -1)):
            np.add.at(
                deltas,
                words.offsets[row_idx]
                + np.minimum(spans.field(bound), words.counts[row_idx]),
                delta,
            )
        is_removed = np.cumsum(deltas[:-1]) > 0
        new_offsets = lengths_to_offsets(~is_removed)[words.offsets]
        text = words.joined(np.flatnonzero(~is_removed), new_offsets)
        columns = [
            chunk["doc_id"],
            text,
            words.counts,
            words.counts - np.diff(new_offsets),
            _merge_removed_ranges(words, is_removed),
        ]
        yield pa.record_batch(
            columns, ["doc_id", "text", "n_words", "n_removed", "removed"]
        )


def _merge_removed_ranges(words: Words, is_removed: np.ndarray) -> pa.Array:
    """Merge consecutive removed words into ranges, returning one list per text."""
    removed_idx = np.flatnonzero(is_removed)
    row_idx = np.searchsorted(words.offsets, removed_idx, "right") - 1
    run_offsets = find_run_offsets(removed_idx - np.arange(len(removed_idx)) + row_idx)
    row_idx = row_idx[run_offsets[:-1]]
    start = (removed_idx[run_offsets[:-1]] - words.offsets[row_idx]).astype(np.int32)
    spans = pa.StructArray.from_arrays(
        [start, start + np.diff(run_offsets).astype(np.int32)], ["start", "stop"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(row_idx, np.arange(len(words.offsets))).astype(np.int32), spans
    )


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    words_per_bucket: int = WORDS_PER_BUCKET,
) -> DataFrame:
    """Remove every word covered by a window of `window_words` words that also occurs earlier in the corpus.

    Occurrences are ordered by `doc_id`, then by start position. Words are split on ASCII whitespace and compared
    exactly. Returns one row per input row: `doc_id`, `text` (the remaining words, joined by single spaces),
    `n_words`, `n_removed` and `removed` (the removed word ranges, zero-based and end-exclusive).

    Null text is treated as empty, and no words are removed from texts shorter than a window. Rows with a null ID are
    excluded from matching. Rows with the same ID are treated as one document: they are not deduplicated against each
    other, and the same ranges are removed from each. Each text is loaded whole, so it must fit in one task's memory.
    Other columns are ignored, and empty input returns no rows.
    """
    if window_words < 2:
        raise ValueError("a window needs at least two words")
    limit_arrow_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts_with_id = texts.filter(F.col("doc_id").isNotNull())
    partitioning = _Partitioning.of(texts_with_id, window_words, words_per_bucket)

    def find_duplicate_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return partitioning.resolve(batches)

    # Sort so that a retried task produces the same chunks, regardless of the row order from an upstream shuffle.
    packets = texts_with_id.sortWithinPartitions("doc_id").mapInArrow(
        partitioning.scatter, _PACKETS
    )
    # Buckets are evenly sized, so assigning them round-robin balances tasks better than hash partitioning.
    repartitioned = packets.repartitionById(
        get_shuffle_partitions(docs.sparkSession), "bucket"
    )
    spans = repartitioned.groupBy("bucket").applyInArrow(find_duplicate_spans, _SPANS)
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "stop")).alias("spans")
    )
    return texts.join(spans_by_doc.hint("shuffle_hash"), "doc_id", "left").mapInArrow(
        _remove_spans, _CLEANED
    )
