"""Tests for signatures, similarity bounds and duplicate groups against brute-force pairwise probability Jaccard."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strandline.llm import near_duplicates, plans
from strandline.llm.groups import deal_tiles
from strandline.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from strandline.llm.probminhash import (
    Shingles,
    probability_jaccard,
    compute_signatures,
    similarity_upper_bounds,
)
from tests.llm.corpus import (
    make_documents_df,
    random_prose,
    connected_components,
    words,
)
from tests.support import assert_same_rows, read_table_rows, to_tuples

TEXTS = st.lists(st.sampled_from("abcdef"), min_size=1, max_size=30).map(" ".join)


def count_shingles(text: str, width: int = 5) -> Counter:
    tokens = text.lower().split()
    return Counter(zip(*[tokens[shift:] for shift in range(min(width, len(tokens)))]))


def by_definition(x: Counter, y: Counter) -> float:
    pairs = Counter((x[key], y[key]) for key in x.keys() | y.keys())
    return sum(
        n / sum(m * max(c / a, d / b) for (c, d), m in pairs.items())
        for (a, b), n in pairs.items()
        if a and b
    )


def brute_force_duplicates(texts: dict[int, str]) -> list[tuple]:
    shingle_counts = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    hashes = {
        doc_id: set(map(hash, shingles)) for doc_id, shingles in shingle_counts.items()
    }
    candidate_pairs = (
        (a, b)
        for a, b in itertools.combinations(shingle_counts, 2)
        if not hashes[a].isdisjoint(hashes[b])
    )
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if by_definition(shingle_counts[a], shingle_counts[b]) >= 0.8 - 1e-9
    ]
    return [
        (doc_id, root, doc_id == root)
        for doc_id, root in connected_components(texts, edges).items()
    ]


@settings(deadline=None)
@given(TEXTS, TEXTS)
def test_similarity_matches_definition_and_upper_bound_holds(text_a, text_b):
    shingles = Shingles.of(pa.array([text_a, text_b]), 1)
    expected = by_definition(count_shingles(text_a, 1), count_shingles(text_b, 1))
    assert probability_jaccard(shingles, 0, 1) == pytest.approx(expected)
    assert (
        similarity_upper_bounds(shingles, np.array([0]), np.array([1]))[0, 0]
        >= expected - 1e-5
    )


@pytest.mark.parametrize("n_words", [3, 40, 20_000])
def test_signature_match_rate_approximates_similarity(n_words):
    rng = random.Random(n_words)
    shared_prefix = random_prose(rng, n_words)
    texts = [
        f"{shared_prefix} {'la ' * n_words}",
        f"{shared_prefix} {random_prose(rng, n_words // 3)} la",
        None,
    ]
    signatures = compute_signatures(Shingles.of(pa.array(texts), 1), 4096)
    expected = by_definition(count_shingles(texts[0], 1), count_shingles(texts[1], 1))
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(expected, abs=0.03)
    assert np.array_equal(
        compute_signatures(Shingles.of(pa.array(texts[1:2]), 1), 4096)[0], signatures[1]
    )


def test_boilerplate_and_edited_copies_avoid_quadratic_comparisons(spark, monkeypatch):
    rng = random.Random(2)
    boilerplate = random_prose(rng, 104)
    original = words(rng, 204)
    # Page pairs and most pairs of edited copies have similarity near 0.7. Each copy scores at least 0.82 against the original.
    pages = [f"{boilerplate} {random_prose(rng, 20)}" for _ in range(3000)]
    edit_positions = (rng.sample(range(204), 4) for _ in range(3000))
    edited_copies = [
        " ".join(
            f"x{rng.random()}" if i in positions else word
            for i, word in enumerate(original)
        )
        for positions in edit_positions
    ]
    probe_counts = []

    def spy_deal_tiles(members, store):
        probe_counts.append(
            members.filter("probe")
            .groupBy("group")
            .count()
            .agg({"count": "max"})
            .first()[0]
            or 0
        )
        return deal_tiles(members, store)

    monkeypatch.setattr(near_duplicates, "deal_tiles", spy_deal_tiles)
    groups_df = group_near_duplicates(
        make_documents_df(
            spark, enumerate([*pages, *edited_copies, " ".join(original)])
        )
    )
    assert_same_rows(
        groups_df.drop("kept"), [(doc_id, min(doc_id, 3000)) for doc_id in range(6001)]
    )
    assert max(probe_counts) < 300


def test_handles_edge_case_rows(spark):
    long_text = random_prose(random.Random(1), 300_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " "),
        (None, "a b"),
        (5, "a b"),
        (5, "a b"),
        (6, "a b"),
        (7, long_text),
    ]
    docs_df = make_documents_df(spark, [*rows, (8, f"{long_text} more")])
    assert_same_rows(
        drop_near_duplicates(docs_df),
        docs_df.filter("doc_id IS NULL OR doc_id NOT IN (6, 8)").distinct(),
    )


def test_handles_empty_table(spark):
    assert to_tuples(group_near_duplicates(make_documents_df(spark, []))) == []


def test_plan_matches_brute_force(spark, study):
    texts = {doc["doc_id"]: doc["text"] for doc in read_table_rows(study, "documents")}
    assert_same_rows(plans.minhash_dedup(spark, study), brute_force_duplicates(texts))
