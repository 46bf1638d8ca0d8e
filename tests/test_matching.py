"""Test both matching strategies against a brute-force comparison with every catalogue entry."""

import random

import numpy as np
import pyarrow as pa
import pytest

from strandline.functions import kmer_index, max_score
from strandline.functions.arrays import to_code_points
from strandline.functions.kmers import RESIDUES, Kmers
from strandline.operators import catalogue_index, kmer_filter
from strandline.operators.kmer_filter import KmerFilter
from strandline.operators.matching import build_matcher
from strandline.sources.versions import list_finished_versions
from tests import brute_force
from tests.support import random_text, to_tuples


def test_heavily_loaded_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    # 3.5 bits per k-mer, equivalent to a million marker genes at the maximum filter size.
    monkeypatch.setattr(kmer_filter, "MAX_WORDS", 4096)
    rng, kmers = random.Random(1), Kmers.of_dna(21)
    genes = [random_text(rng, 620) for _ in range(125)]
    catalogue_df = spark.createDataFrame(
        [(gene.lower(),) for gene in genes], "seq string"
    )
    prefilter = KmerFilter.from_words(
        KmerFilter.filled_words(catalogue_df, kmers, 125 * 600), kmers, 125 * 600
    )

    def count_passing_kmers(seqs: list) -> int:
        code_points = to_code_points(pa.array(seqs, pa.string()))
        return len(kmers.codes_by_text(code_points, prefilter.may_hold(code_points))[1])

    assert (
        count_passing_kmers(genes)
        == count_passing_kmers(list(map(brute_force.reverse_complement, genes)))
        == 125 * 600
    )
    assert count_passing_kmers([random_text(rng, 100_020)]) < 1000
    assert [
        count_passing_kmers([genes[0][:length], None]) for length in (0, 17, 18, 20, 21)
    ] == [0, 0, 0, 0, 1]


def make_sequences_df(spark, seqs):
    return spark.createDataFrame(pa.table({"id": np.arange(len(seqs)), "seq": seqs}))


def mutate(rng: random.Random, seq: str, rate: float, alphabet: str) -> str:
    return "".join(
        rng.choice(alphabet) if rng.random() < rate else char for char in seq
    )


@pytest.mark.parametrize("seed", range(40))
def test_pruning_returns_best_match_and_breaks_ties_by_lowest_id(monkeypatch, seed):
    rng = np.random.default_rng(seed)
    monkeypatch.setattr(kmer_index, "PAIRS_PER_STEP", 3000)
    monkeypatch.setattr(max_score, "MIN_PRUNED_LENGTH", seed % 12)
    monkeypatch.setattr(max_score, "PROBED_LISTS", 1 + seed % 5)
    entries, queries = (
        [rng.zipf(1.3, rng.integers(1, 60)) % 90 for _ in range(n)]
        for n in (rng.integers(1, 200), 50)
    )
    queries[:5], min_scores = [entries[0]] * 5, rng.integers(0, 25, 50) * (seed % 2)

    def flatten(code_arrays: list) -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(
            np.arange(len(code_arrays)), list(map(len, code_arrays))
        ), np.concatenate(code_arrays)

    batches = max_score.find_best_matches(
        kmer_index.build_index(*flatten(entries)), *flatten(queries), min_scores
    )
    matches = {
        query_id: (entry_id, score)
        for batch in batches
        for query_id, entry_id, score in zip(*batch[:3])
        if score
    }
    scores = np.array(
        [[len(set(query) & set(entry)) for entry in entries] for query in queries]
    )
    assert matches == {
        i: (row.argmax(), row.max())
        for i, row in enumerate(scores)
        if row.max() >= max(min_scores[i], 1)
    }


def test_shard_visits_do_not_grow_with_catalogue_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(catalogue_index, "LETTERS_PER_SHARD", 1000)
    rng = random.Random(2)
    genes = [random_text(rng, 300) + "A" * 25 for _ in range(400)]
    reads_df = make_sequences_df(
        spark,
        [gene[-100:] for gene in genes[:100]]
        + [random_text(rng, 100) for _ in range(100)],
    )
    matchers = [
        build_matcher(
            make_sequences_df(spark, genes[:n]),
            "id",
            Kmers.of_dna(21),
            f"{tmp_path}/{n}",
        )
        for n in (100, 400)
    ]
    small_stats, large_stats = (
        matcher.effort(reads_df).first() for matcher in matchers
    )
    assert large_stats.n_shards > 3.9 * small_stats.n_shards
    assert (
        small_stats.n_shard_visits
        == large_stats.n_shard_visits
        == large_stats.n_matched
        == 100
    )


def test_common_domain_postings_are_probed_without_full_scan(spark, tmp_path):
    rng = random.Random(3)
    domain = random_text(rng, 60, RESIDUES)
    entries = [random_text(rng, 150, RESIDUES) + domain for _ in range(2000)]
    proteins_df = make_sequences_df(
        spark, [mutate(rng, entry, 0.05, RESIDUES) for entry in entries[:200]]
    )
    stats = (
        build_matcher(
            make_sequences_df(spark, entries), "id", Kmers.of_protein(5), str(tmp_path)
        )
        .effort(proteins_df)
        .first()
    )
    assert stats.n_matched == stats.n_shard_visits == 200
    assert stats.n_visited < stats.n_postings / 10


def test_min_shared_skips_shard_visits_for_unrelated_proteins(spark, tmp_path):
    rng, kmers = random.Random(5), Kmers.of_protein(5)
    entries, unrelated = (
        [random_text(rng, 300, RESIDUES) for _ in range(n)] for n in (400, 150)
    )
    catalogue_df = make_sequences_df(spark, entries)
    proteins_df = make_sequences_df(spark, entries[:50] + unrelated)
    matchers = [
        build_matcher(catalogue_df, "id", kmers, str(tmp_path), min_shared=threshold)
        for threshold in (1, 20)
    ]
    lenient_stats, strict_stats = (
        matcher.effort(proteins_df).first() for matcher in matchers
    )
    assert strict_stats.n_shard_visits == 50 < lenient_stats.n_shard_visits / 10


def test_index_is_reused_until_catalogue_changes(spark, tmp_path):
    rng = random.Random(4)
    index_dir = str(tmp_path)
    kmers = Kmers.of_dna(21)
    genes = [random_text(rng, 50) for _ in range(3)]
    for catalogue, n_versions in ((genes[:2], 1), (genes[:2], 1), (genes[::-1], 2)):
        matcher = build_matcher(
            make_sequences_df(spark, catalogue), "id", kmers, index_dir
        )
        assert len(list_finished_versions(spark, index_dir)) == n_versions
    assert sorted(
        to_tuples(matcher.hits(make_sequences_df(spark, genes)).drop("seq"))
    ) == [(0, 2, 30), (1, 1, 30), (2, 0, 30)]
