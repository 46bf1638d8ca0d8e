"""Tests for the subset-sum solver against brute force, and for packed sequences against the tokenizer's token IDs."""

import itertools
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strandline.llm import plans
from strandline.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    solve_subset_sum,
    pack_pieces,
    plan_bins,
)
from strandline.llm.tokens import (
    TextEncoder,
    WordEncoder,
    select_encoder,
    load_tokenizer,
)
from tests.llm.corpus import make_documents_df
from tests.support import assert_same_rows, read_table_rows, to_tuples

TOKENIZER = load_tokenizer()
LENGTH_HISTOGRAMS = st.dictionaries(st.integers(1, 30), st.integers(0, 5), max_size=5)
FRAGMENTS = st.sampled_from(
    [*"aZéßŉİ.,' \n\t\x1c\xa0́", "'s", "the", "<|endoftext|>"]
) | st.text(max_size=2)


def expected_pieces(rows, capacity: int) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        chunks = [
            (start, ids[start : start + capacity])
            for start in range(0, len(ids), capacity)
        ]
        pieces += [
            (doc_id, start // capacity, start, len(chunk), chunk.tobytes())
            for start, chunk in chunks
        ]
    return pieces


def check_packing(rows: list, capacity: int) -> int:
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths) - math.ceil(sequence_lengths.total() / capacity)


@given(LENGTH_HISTOGRAMS, st.integers(0, 60))
def test_subset_sum_maximizes_total_within_capacity(histogram, capacity):
    candidates = itertools.product(
        *[range(0, length * n + 1, length) for length, n in histogram.items()]
    )
    subset = solve_subset_sum(histogram, capacity)
    assert subset <= Counter(histogram)
    assert sum(subset.elements()) == max(
        total for total in map(sum, candidates) if total <= capacity
    )


def test_bin_plan_is_compact_and_assigns_every_piece():
    rng = random.Random(0)
    histogram = {length: rng.randrange(10**10) for length in range(1, 257)}
    plan = list(plan_bins(histogram, 256))
    assigned_counts = Counter()
    for contents, n_bins in plan:
        assert sum(contents.elements()) <= 256
        assigned_counts.update(
            {length: count * n_bins for length, count in contents.items()}
        )
    assert assigned_counts == histogram and len(plan) < 4 * 256


def test_bin_plan_uses_fewer_bins_than_first_fit_decreasing():
    assert sum(n_bins for _, n_bins in plan_bins({4: 2, 3: 4}, 10)) == 2


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(FRAGMENTS, max_size=12).map("".join) | st.none(),
        min_size=1,
        max_size=6,
    )
)
def test_word_encoder_matches_text_encoder(texts):
    texts = pa.array(texts, pa.string())
    encode = WordEncoder(TOKENIZER)
    assert encode(texts) == encode(texts) == TextEncoder(TOKENIZER)(texts)


def test_selects_text_encoder_for_whitespace_preserving_tokenizer():
    assert select_encoder(TOKENIZER) is WordEncoder
    assert (
        select_encoder(
            load_tokenizer(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
        )
        is TextEncoder
    )


def test_handles_empty_table_and_rejects_oversized_piece(spark):
    assert to_tuples(pack_pieces(split_into_pieces(make_documents_df(spark, [])))) == []
    with pytest.raises(ValueError, match="from 1 to 4"):
        pack_pieces(split_into_pieces(make_documents_df(spark, [(1, "a " * 9)])), 4)


def test_plan_uses_near_optimal_sequence_count(spark, study):
    rows = plans.sequence_packing(spark, study).collect()
    expected = expected_pieces(
        [(doc["doc_id"], doc["text"]) for doc in read_table_rows(study, "documents")],
        2048,
    )
    assert_same_rows(
        [row[:5] for row in rows],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in expected],
    )
    assert check_packing(rows, 2048) <= 2
