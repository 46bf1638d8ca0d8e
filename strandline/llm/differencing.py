"""Sequence packing with the multiway largest differencing method (Karmarkar and Karp 1982).

Tokenized documents are split into pieces of at most one context window. Pieces are hash-partitioned into pools of
bounded size, which also shuffles the corpus, and each pool is packed independently into windows of near-equal length.
Packing starts with the minimum number of windows and adds more whenever one exceeds capacity. If that alone would
require too much padding, the overflow is also split off and packed as separate pieces.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.functions.arrays import (
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from strandline.llm.batches import split_batches
from strandline.llm.byte_tokens import ByteWordEncoder
from strandline.llm.tokens import TextEncoder, select_encoder, load_tokenizer
from strandline.operators.partials import fold_runs
from strandline.runtime import limit_arrow_batches, get_shuffle_partitions

PIECES_PER_POOL = 4096
TEXT_BYTES_PER_TASK = 32 << 20

# Rough estimate, used only to size the pools before tokenization.
_BYTES_PER_TOKEN = 3
_WINDOW_BITS = 32
_PIECES = "doc_id long, start long, doc_tokens long, ids binary"
_PLACED = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@dataclass(frozen=True)
class WindowConfig:
    """Packing settings: `capacity` is the window size in tokens and `end_id` is the end-of-document token.

    Pieces are not split as long as a pool's unused capacity is at most the fraction `padding`, or one window.
    """

    capacity: int = 1024
    end_id: int = 0
    padding: float = 0.002

    def __post_init__(self):
        if self.capacity < 1 or not 0 <= self.padding < 1:
            raise ValueError("capacity must be positive, and padding a share below 1")


class Span(NamedTuple):
    """A slice of `length` tokens, starting at offset `skipped`, of the piece at index `piece` in a pool."""

    length: int
    piece: int
    skipped: int = 0


def partition_by_differencing(
    lengths: Sequence[int], n_windows: int
) -> list[tuple[int, list[int]]]:
    """Partition items into at most `n_windows` windows of near-equal load. Return each one's load and item indices.

    Each item starts as a partition with a single non-empty window. The two partitions with the largest spread between
    maximum and minimum load are merged, pairing the most loaded windows of one with the least loaded of the other,
    until one remains. A partition is a heap of only its non-empty windows, so merge time scales with the smaller one.
    """
    partitions = [
        (-length, item, length, [(length, [item])])
        for item, length in enumerate(lengths)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        (_, tie_breaker, left_max, left), (_, _, right_max, right) = heapq.heappop(
            partitions
        ), heapq.heappop(partitions)
        (smaller, merged), max_load = sorted((left, right), key=len), max(
            left_max, right_max
        )
        n_empty = n_windows - len(merged)
        least_loaded = [
            (0, []) if i < n_empty else heapq.heappop(merged)
            for i in range(len(smaller))
        ]
        for (load, items), (other_load, other_items) in zip(
            least_loaded, sorted(smaller, reverse=True)
        ):
            heapq.heappush(merged, (load + other_load, items + other_items))
            max_load = max(max_load, load + other_load)
        min_load = merged[0][0] if len(merged) == n_windows else 0
        heapq.heappush(partitions, (min_load - max_load, tie_breaker, max_load, merged))
    return partitions[0][-1] if partitions else []


def _split_overflow(
    spans: list[Span], span_indices: Sequence[int], overflow: int
) -> None:
    """Split a window's shortest span in two, in place, since small items help differencing balance the loads.

    The span has at least two tokens: a single-token span only goes to the least loaded window, which cannot overflow.
    """
    shortest_idx = min(span_indices, key=spans.__getitem__)
    length, piece_idx, offset = spans[shortest_idx]
    head_length = length - min(overflow, length // 2)
    spans[shortest_idx] = Span(head_length, piece_idx, offset)
    spans.append(Span(length - head_length, piece_idx, offset + head_length))


def fill_windows(lengths: Sequence[int], windows: WindowConfig) -> list[list[Span]]:
    """Pack one pool of pieces and return the spans of each window. No piece may exceed the window capacity."""
    capacity = windows.capacity
    full_windows = [
        [Span(length, piece_idx)]
        for piece_idx, length in enumerate(lengths)
        if length == capacity
    ]
    spans = [
        Span(length, piece_idx)
        for piece_idx, length in enumerate(lengths)
        if length < capacity
    ]
    n_windows = math.ceil(sum(lengths) / capacity) - len(full_windows)
    max_windows = max(
        int(sum(lengths) / capacity / (1 - windows.padding)) - len(full_windows),
        n_windows + 1,
    )
    while True:
        packed = partition_by_differencing([span.length for span in spans], n_windows)
        overflowing = [
            (items, load - capacity) for load, items in packed if load > capacity
        ]
        if not overflowing:
            return full_windows + [
                [spans[item] for item in sorted(items)] for _, items in packed
            ]
        n_windows += math.ceil(sum(overflow for _, overflow in overflowing) / capacity)
        if n_windows > max_windows:
            n_windows = max_windows
            for items, overflow in overflowing:
                _split_overflow(spans, items, overflow)


def _pieces(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Broadcast,
    kind: type[TextEncoder],
    windows: WindowConfig,
    id_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    encoder = kind(tokenizer.value)
    capacity = windows.capacity
    for batch in split_batches(batches, encoder.slab_bytes):
        encoded = encoder(batch["text"])
        n_tokens = pc.binary_length(encoded).to_numpy().astype(np.int64) // 4 + 1
        ids = np.insert(
            unpack_binary(encoded, np.uint32).astype(id_type),
            np.cumsum(n_tokens - 1),
            windows.end_id,
        )
        n_pieces = -(-n_tokens // capacity)
        doc_idx = np.repeat(np.arange(len(batch)), n_pieces)
        start = concat_ranges(np.zeros_like(n_pieces), n_pieces) * capacity
        columns = {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": start,
            "doc_tokens": n_tokens[doc_idx],
        }
        yield pa.record_batch(
            columns
            | {
                "ids": pack_binary(
                    ids,
                    np.append(lengths_to_offsets(n_tokens)[doc_idx] + start, len(ids)),
                )
            }
        )


def _split_pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a pool as a single batch, or as several if duplicate rows have made it oversized."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= 4 * PIECES_PER_POOL:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _pack_pool(
    key: dict,
    batches: Iterator[pa.RecordBatch],
    windows: WindowConfig,
    id_type: np.dtype,
) -> Iterator[dict]:
    next_sequence_id = key["pool"] << _WINDOW_BITS
    for pool in _split_pool(batches):
        ids, lengths = (
            unpack_binary(pool["ids"], id_type),
            pc.binary_length(pool["ids"]).to_numpy() // id_type.itemsize,
        )
        packed = fill_windows(lengths.tolist(), windows)
        span_lengths, piece_idx, offset_in_piece = np.array(
            [span for window in packed for span in window], np.int64
        ).T
        n_spans = list(map(len, packed))
        offsets = lengths_to_offsets(span_lengths)
        starts = lengths_to_offsets(lengths)[piece_idx] + offset_in_piece
        packed_ids = np.concatenate(
            [ids[start : start + n] for start, n in zip(starts, span_lengths)],
            dtype="<u4",
        )
        yield {
            "doc_id": pool["doc_id"].take(piece_idx),
            "start": pool["start"].to_numpy()[piece_idx] + offset_in_piece,
            "length": span_lengths,
            "ids": pack_binary(packed_ids, offsets),
            "doc_tokens": pool["doc_tokens"].take(piece_idx),
            "sequence_id": next_sequence_id
            + np.repeat(np.arange(len(packed)), n_spans),
            "offset": offsets[:-1]
            - np.repeat(offsets[lengths_to_offsets(n_spans)[:-1]], n_spans),
        }
        next_sequence_id += len(packed)


def pack_windows(
    docs: DataFrame, tokenizer_path: str, windows: WindowConfig = WindowConfig()
) -> DataFrame:
    """Tokenize each `text` without truncation, append the end token, and assign every token to exactly one window.

    Returns one row per piece: `doc_id`, `start` (token offset in the document), `length`, `ids` (little-endian
    uint32), `doc_tokens`, the window's `sequence_id`, and `offset` within the window (contiguous from 0).

    A null or empty text yields only the end token, and a very long text is spread over many pools. Document IDs are
    passed through, so they may be null, and duplicate rows are each packed. Ties in length are broken by ID and
    start, so the result is deterministic across partitionings and retries. Other columns are ignored, and empty input
    returns no rows.
    """
    spark = docs.sparkSession
    tokenizer = load_tokenizer(tokenizer_path)
    limit_arrow_batches(spark)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    n_docs, n_bytes = texts.agg(
        F.count("*"), F.zeroifnull(F.sum(F.octet_length("text")))
    ).first()
    n_pools = (
        n_docs + n_bytes // (_BYTES_PER_TOKEN * windows.capacity)
    ) // PIECES_PER_POOL + 1
    n_partitions = max(get_shuffle_partitions(spark), n_bytes // TEXT_BYTES_PER_TASK)
    # Store token IDs in the smallest dtype that fits the vocabulary to reduce shuffle size.
    shared_kwargs = {
        "windows": windows,
        "id_type": np.min_scalar_type(
            max(windows.end_id, *tokenizer.get_vocab().values())
        ),
    }
    encoder_cls = (
        ByteWordEncoder
        if ByteWordEncoder.suits(tokenizer)
        else select_encoder(tokenizer)
    )
    split_docs = partial(
        _pieces,
        tokenizer=spark.sparkContext.broadcast(tokenizer),
        kind=encoder_cls,
        **shared_kwargs
    )
    pieces = texts.mapInArrow(split_docs, _PIECES).withColumn(
        "pool", F.pmod(F.xxhash64("doc_id", "start", "ids"), n_pools)
    )
    sorted_pieces = pieces.repartition(n_partitions, "pool").sortWithinPartitions(
        "pool", "doc_id", "start", "doc_tokens", "ids"
    )
    return fold_runs(
        sorted_pieces, ["pool"], partial(_pack_pool, **shared_kwargs), _PLACED, keep=[]
    )


def assemble_padded_windows(
    pieces: DataFrame, capacity: int = WindowConfig.capacity, pad_id: int = 0
) -> DataFrame:
    """Return one row per window: `ids`, `n_tokens` before padding, and `doc_ids` and `offsets` for attention masking.

    Windows are padded to `capacity` unless their token count is a power of two, which can be batched without padding.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    n_pad_tokens = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        capacity - F.col("n_tokens")
    )
    padding = F.substring(
        F.lit(pad_id.to_bytes(4, "little") * capacity),
        1,
        (4 * n_pad_tokens).cast("int"),
    )
    return sequences.select(
        "sequence_id",
        F.concat(
            F.aggregate("pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)),
            padding,
        ).alias("ids"),
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
