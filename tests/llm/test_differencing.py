"""Tests for differencing against a naive reference, and for packed windows against the tokenizer's token IDs."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strandline.llm import plans
from strandline.llm.byte_tokens import ByteWordEncoder
from strandline.llm.differencing import (
    WindowConfig,
    partition_by_differencing,
    fill_windows,
    pack_windows,
    assemble_padded_windows,
)
from strandline.llm.tokens import TextEncoder, load_tokenizer
from tests.llm.corpus import make_documents_df
from tests.support import read_table_rows, to_tuples

TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], plans.BYTE_TOKENIZER)
TOKENIZER = load_tokenizer(TOKENIZER_PATH)
ENCODER = ByteWordEncoder(TOKENIZER)
FRAGMENTS = st.sampled_from(
    [*"aZé×λя字7.,'  \n\n\t\r\x1c\x85\xa0 　́", "'s", "the", "<|endoftext|>"]
)
TEXTS = st.lists(FRAGMENTS | st.text(max_size=2), max_size=14).map("".join)


def expected_token_ids(text: str | None) -> list[int]:
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]


def reference_differencing(lengths: list[int], n_windows: int) -> list[int]:
    partitions = [[0] * (n_windows - 1) + [length] for length in lengths]
    while len(partitions) > 1:
        partitions.sort(key=lambda loads: loads[-1] - loads[0])
        partitions.append(
            sorted(map(sum, zip(partitions.pop(), reversed(partitions.pop()))))
        )
    return partitions[0]


def compute_window_loads(pieces: list, capacity: int) -> Counter:
    loads = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == loads[piece.sequence_id] and piece.length > 0
        loads[piece.sequence_id] += piece.length
    assert max(loads.values()) <= capacity
    return loads


@pytest.mark.parametrize(
    ("n_items", "n_windows"), [(1, 1), (5, 2), (40, 3), (60, 25), (200, 16)]
)
def test_heap_based_differencing_matches_reference_loads(n_items, n_windows):
    lengths = random.Random(n_items).sample(range(1, 10**12), n_items)
    windows = partition_by_differencing(lengths, n_windows)
    assert sorted(load for load, _ in windows) == reference_differencing(
        lengths, n_windows
    )
    assert sorted(item for _, items in windows for item in items) == list(
        range(n_items)
    )
    assert all(load == sum(lengths[item] for item in items) for load, items in windows)


def test_differencing_balances_better_than_greedy_assignment():
    assert sorted(
        load for load, _ in partition_by_differencing([8, 7, 6, 5, 4], 2)
    ) == [14, 16]


def test_adds_windows_before_splitting_pieces():
    assert [
        len(window) for window in fill_windows([6] * 10, WindowConfig(10, padding=0.5))
    ] == [1] * 10
    assert len(fill_windows([600] * 2000, WindowConfig())) < 1.005 * 600 * 2000 / 1024


@given(st.lists(st.integers(1, 16), max_size=80), st.sampled_from([0, 0.05, 0.9]))
def test_every_token_is_assigned_to_exactly_one_window(lengths, padding):
    windows = fill_windows(lengths, WindowConfig(16, padding=padding))
    tokens = [
        (span.piece, span.skipped + i)
        for window in windows
        for span in window
        for i in range(span.length)
    ]
    assert sorted(tokens) == [
        (piece, i) for piece, length in enumerate(lengths) for i in range(length)
    ]
    assert all(0 < sum(span.length for span in window) <= 16 for window in windows)


@settings(deadline=None, max_examples=1000)
@given(st.lists(TEXTS | st.none(), min_size=1, max_size=6))
def test_byte_word_encoder_matches_text_encoder(texts):
    texts = pa.array(texts, pa.string())
    assert ENCODER(texts) == TextEncoder(TOKENIZER)(texts)


def test_byte_word_encoder_supports_only_byte_level_tokenizers():
    assert ByteWordEncoder.suits(TOKENIZER) and not ByteWordEncoder.suits(
        load_tokenizer()
    )


def test_handles_empty_table_and_pads_window_to_power_of_two(spark):
    assert to_tuples(pack_windows(make_documents_df(spark, []), TOKENIZER_PATH)) == []
    window = assemble_padded_windows(
        pack_windows(make_documents_df(spark, [(5, "a b c")]), TOKENIZER_PATH)
    ).first()
    assert (len(window.ids), window.doc_ids, window.offsets) == (16, [5], [0])


def test_plan_preserves_tokens_with_low_padding_overhead(spark, study):
    pieces = plans.balanced_packing(spark, study).collect()
    pieces_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        pieces_by_doc[piece.doc_id].append(piece)
    for doc in read_table_rows(study, "documents"):
        ids, doc_pieces = (
            np.array(expected_token_ids(doc["text"]), "<u4"),
            pieces_by_doc[doc["doc_id"]],
        )
        chunks = np.split(ids, [piece.start for piece in doc_pieces])
        assert [(0, 0, len(ids)), *[piece[2:5] for piece in doc_pieces]] == [
            (len(chunk), zlib.crc32(chunk), len(ids)) for chunk in chunks
        ]
    loads = compute_window_loads(pieces, 1024)
    assert len(loads) <= 1.005 * math.ceil(loads.total() / 1024)
