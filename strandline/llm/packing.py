"""Pack tokenised documents into training sequences using minimum bin slack (Gupta and Ho 1999).

Pieces of equal length are interchangeable, so bins are planned from the histogram of piece lengths, whose size is
bounded by the sequence capacity. This gives a global plan regardless of corpus size. Each piece is then assigned to a
slot by its rank among the pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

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
from strandline.llm.tokens import TextEncoder, select_encoder, load_tokenizer
from strandline.operators.ordering import Ordering
from strandline.runtime import limit_arrow_batches, materialize_as_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
# Rank in small blocks, because rows may include their token ids and lengths are skewed towards full-length pieces.
PIECES_PER_BLOCK = 256

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "n_pieces",
    "per_bin",
    "first_sequence",
    "first_offset",
)


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Broadcast,
    kind: type[TextEncoder],
    capacity: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    encoder = kind(tokenizer.value)
    for batch in split_batches(batches, encoder.slab_bytes):
        encoded = encoder(batch["text"])
        lengths = pc.binary_length(encoded).to_numpy().astype(np.int64) // 4
        ids = np.insert(unpack_binary(encoded, np.uint32), np.cumsum(lengths), end_id)
        n_pieces = lengths // capacity + 1
        piece = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        length = np.minimum(
            np.repeat(lengths + 1, n_pieces) - piece * capacity, capacity
        )
        doc_id = batch["doc_id"].take(np.repeat(np.arange(batch.num_rows), n_pieces))
        columns = [
            doc_id,
            piece.astype(np.int32),
            piece * capacity,
            length,
            pack_binary(ids, lengths_to_offsets(length)),
        ]
        yield pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenise each `text` in full, append `end_id`, and split only the documents that exceed `capacity` tokens.

    Returns one row per piece: `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids` (little-endian uint32). A null or empty text yields only the end token. Document ids are passed through, so
    they may be null or duplicated. Other columns are ignored, and empty input returns no rows.
    """
    limit_arrow_batches(docs.sparkSession)
    tokenizer = load_tokenizer(tokenizer_path)
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
    split_fn = partial(
        _tokenize_and_split,
        tokenizer=tokenizer_bc,
        kind=select_encoder(tokenizer),
        capacity=capacity,
        end_id=end_id,
    )
    return docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).mapInArrow(split_fn, _PIECES_SCHEMA)


def solve_subset_sum(available: Mapping[int, int], target: int) -> Counter:
    """Return the multiset of lengths with the largest sum not exceeding `target`, within the `available` counts.

    Bit s of `reachable` is set if the sum s is reachable. Longer pieces are tried first and the search stops at an
    exact fit, which saves the short pieces for later bins.
    """
    reachable, mask, steps = 1, (2 << target) - 1, []
    for length in sorted(
        (length for length in available if length <= target), reverse=True
    ):
        remaining = min(available[length], target // length)
        count = 1
        # Binary decomposition: groups of 1, 2, 4 and so on can represent any count.
        while remaining and not reachable >> target:
            count = min(count, remaining)
            steps.append((reachable, length, count))
            reachable |= reachable << length * count & mask
            remaining, count = remaining - count, 2 * count
    selected = Counter()
    total = reachable.bit_length() - 1
    for prev_reachable, length, count in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += count
            total -= length * count
    return selected


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (piece counts by length) with the number of bins that use it.

    A pattern is the longest remaining piece plus the combination that best fills the rest of the bin. It stays the
    best fit until its lengths run out, so all repeats are emitted at once and the number of patterns does not grow
    with the number of pieces.
    """
    available = +Counter(histogram)
    while available:
        longest = max(available)
        available[longest] -= 1
        pattern = solve_subset_sum(available, capacity - longest)
        available[longest] += 1
        pattern[longest] += 1
        n_bins = min(available[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            available[length] -= count * n_bins
            if not available[length]:
                del available[length]
        yield pattern, n_bins


def _build_slot_table(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Build the lookup table that maps each length's rank ranges to bins. Its size is bounded by `capacity` alone."""
    rows, n_assigned, n_sequences = [], Counter(), 0
    for pattern, n_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            rows.append(
                (length, n_assigned[length], count * n_bins, count, n_sequences, offset)
            )
            n_assigned[length] += count * n_bins
            offset += count * length
        n_sequences += n_bins
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign every piece to a sequence of at most `capacity` tokens, aiming to minimise unused space.

    Expects `doc_id`, `piece` and a `length` from 1 to `capacity`. Passes all columns through and sets `sequence_id`
    and `offset`, with pieces laid out contiguously from 0. Pieces of equal length are assigned in document and piece
    order, and duplicate rows each get their own slot. Empty input returns no rows.
    """
    pieces = materialize_as_table(pieces.drop("sequence_id", "offset"))
    histogram = dict(pieces.groupBy("length").count().limit(capacity + 1).collect())
    if not set(histogram) <= set(range(1, capacity + 1)):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    slots = pieces.sparkSession.createDataFrame(_build_slot_table(histogram, capacity))
    rows = pieces.select("length", F.struct("*").alias("row"))
    ordering = Ordering.of(
        rows, ["length"], ["row.doc_id", "row.piece"], PIECES_PER_BLOCK
    )
    ranked = ordering.scan(rows, running={"rank": F.lit(1)})
    slot_index = "(rank - 1 - first_rank)"
    return (
        ranked.join(F.broadcast(slots), "length")
        .filter(f"{slot_index} BETWEEN 0 AND n_pieces - 1")
        .selectExpr(
            "row.*",
            f"first_sequence + {slot_index} div per_bin AS sequence_id",
            f"first_offset + {slot_index} % per_bin * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: `ids`, plus `doc_ids` and `offsets` for attention masking."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
