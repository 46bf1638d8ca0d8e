"""Test the array kernels against pure-Python string implementations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from strandline.functions.arrays import (
    to_code_points,
    lengths_to_offsets,
    pack_binary,
    sum_by_key,
    unpack_binary,
)
from strandline.functions.kmers import (
    RESIDUES,
    Kmers,
    reverse_complement_bases,
    reverse_complement_codes,
    decode_kmers,
)
from tests import brute_force

SEQS = st.lists(st.none() | st.text("ACGT" * 12 + "acgtNé€", max_size=70), max_size=6)


@given(SEQS, st.integers(0, 3))
def test_code_points_round_trip_from_sliced_array(seqs, offset):
    code_points = to_code_points(pa.array(seqs, pa.string())[offset:])
    assert code_points.to_arrow().to_pylist() == [seq or "" for seq in seqs[offset:]]
    assert code_points.sum_per_text(code_points.points).tolist() == [
        sum(map(ord, seq or "")) for seq in seqs[offset:]
    ]


@given(SEQS, st.integers(2, 31))
def test_dna_codes_decode_to_canonical_kmers(seqs, k):
    seq_indices, codes = Kmers.of_dna(k).codes_by_text(
        to_code_points(pa.array(seqs, pa.string()))
    )
    expected = [
        (i, brute_force.canonical(kmer))
        for i, seq in enumerate(seqs)
        for kmer in brute_force.stretches(seq, k)
    ]
    assert (
        list(zip(seq_indices, decode_kmers(codes, k).to_arrow().to_pylist()))
        == expected
    )
    reverse_complements = (
        decode_kmers(reverse_complement_codes(codes, k), k).to_arrow().to_pylist()
    )
    assert reverse_complements == [
        brute_force.reverse_complement(kmer) for _, kmer in expected
    ]


@given(
    st.lists(st.text("AY" * 8 + "yCX*", max_size=30), max_size=4), st.integers(2, 12)
)
def test_peptide_encoding_is_one_to_one(seqs, k):
    codes = (
        Kmers.of_protein(k).codes(to_code_points(pa.array(seqs, pa.string()))).tolist()
    )
    peptides = [
        peptide for seq in seqs for peptide in brute_force.stretches(seq, k, RESIDUES)
    ]
    assert list(map(codes.index, codes)) == list(map(peptides.index, peptides))


@given(st.text("ACGTNé€"))
def test_reverse_complement_bases(seq):
    code_points = reverse_complement_bases(to_code_points(pa.array([seq])).points)
    assert "".join(map(chr, code_points)) == brute_force.reverse_complement(seq)


@given(st.lists(st.integers(0, 12)))
def test_sum_by_key(keys):
    array = np.array(keys, np.int64)
    for weights in (None, np.ones_like(array)):
        assert list(zip(*sum_by_key(array, weights))) == [
            (key, keys.count(key)) for key in sorted(set(keys))
        ]


def test_pack_binary_round_trip():
    packed = pack_binary(np.arange(6), lengths_to_offsets(np.array([2, 0, 4])))
    assert unpack_binary(packed[1:], np.int64).tolist() == [2, 3, 4, 5]


def test_rejects_kmer_length_too_large_to_encode():
    with pytest.raises(ValueError, match="between 2 and 31"):
        Kmers.of_dna(32)
