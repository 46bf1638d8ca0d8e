"""A Bloom filter over 64-bit hashes, built with Spark and broadcast to every task."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.operators.partials import fold_groups

KEYS_PER_WORD = 6
# Maximum filter size in 64-bit words. Further keys raise the false positive rate but never cause false negatives.
MAX_WORDS = 1 << 22
WORDS_PER_SEGMENT = 1 << 10


def _compute_bit_masks(keys: np.ndarray) -> np.ndarray:
    return 1 << (keys >> 46 & 63) | 1 << (keys >> 52 & 63) | 1 << (keys >> 58 & 63)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter. Each key sets three bits of one word, so a lookup costs one memory access."""

    words: Broadcast

    @classmethod
    def of(cls, keys: DataFrame, n_keys: int) -> "BloomFilter":
        """Build a filter from the `key` column. Executors build the segments, so only the filter is collected."""
        n_words = min(n_keys // KEYS_PER_WORD + 1, MAX_WORDS)

        def build_segment(_: dict, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            segment = np.zeros(WORDS_PER_SEGMENT, np.int64)
            for batch in batches:
                hashes = batch["key"].to_numpy()
                np.bitwise_or.at(
                    segment,
                    hashes % n_words % WORDS_PER_SEGMENT,
                    _compute_bit_masks(hashes),
                )
            yield {"words": [segment.tobytes()]}

        segmented_keys = keys.withColumn(
            "segment", F.expr(f"pmod(key, {n_words}) div {WORDS_PER_SEGMENT}")
        )
        segments = np.zeros(
            (n_words // WORDS_PER_SEGMENT + 1, WORDS_PER_SEGMENT), np.int64
        )
        for segment_id, words in fold_groups(
            segmented_keys, ["segment"], build_segment, "words binary"
        ).collect():
            segments[segment_id] = np.frombuffer(words, np.int64)
        return cls(keys.sparkSession.sparkContext.broadcast(segments.ravel()[:n_words]))

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False positives are possible, but false negatives are not."""
        words = self.words.value
        masks = _compute_bit_masks(keys)
        return words[keys % len(words)] & masks == masks
