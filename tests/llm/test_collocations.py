"""Test phrase mining and collocation ranking against brute-force n-gram counts on synthetic text."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from strandline.llm import plans
from strandline.llm.bloom import BloomFilter
from strandline.llm.collocations import rank_collocations
from strandline.llm.phrases import MiningConfig, mine_frequent_phrases
from tests.llm.corpus import make_documents_df, random_prose
from tests.support import assert_same_rows, run_sql, to_tuples

PHRASE_SCHEMA = "lang string, phrase string, n_words int, n long"


def count_ngrams(rows: list[tuple]) -> Counter:
    counts = Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            counts[lang, ()] += len(words)
            counts.update(
                (lang, tuple(words[i : i + k]))
                for k in (1, 2, 3, 4)
                for i in range(len(words) - k + 1)
            )
    return counts


def expected_frequent_phrases(counts: Counter, min_count: int) -> list[tuple]:
    rows = [
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in counts.items()
    ]
    return [row for row in rows if row[-1] >= min_count or not row[1]]


def expected_top_collocations(
    counts: Counter, min_count: int, top_n: int
) -> list[tuple]:
    candidates = {
        key: count
        for key, count in counts.items()
        if count >= min_count and len(key[1]) > 1
    }
    subsumed = {
        (lang, words[i:j])
        for (lang, words), count in candidates.items()
        for j in range(len(words) + 1)
        for i in range(j)
        if j - i < len(words) and 100 * count >= 80 * counts[lang, words[i:j]]
    }
    scored = []
    for (lang, words), count in candidates.items():
        split_counts = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        weakest_split = min(
            split_counts, key=lambda split: 2_000_000 * count // sum(split)
        )
        if (lang, words) not in subsumed:
            scored.append(
                (
                    lang,
                    " ".join(words),
                    count,
                    *weakest_split,
                    counts[lang, ()],
                    2_000_000 * count // sum(weakest_split),
                )
            )
    ranks, rows = Counter(), []
    for lang, *rest in sorted(
        scored, key=lambda row: (-row[-1], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        rows.append((lang, ranks[lang], *rest))
    return [row for row in rows if row[1] <= top_n]


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(0)
    words = [
        "a",
        "B",
        "b",
        "É",
        "é",
        "x\xa0y",
        "😀",
        "ｚ",
        "it's",
        "\x1c",
        "New York",
        "in the long run",
    ]
    separators = [" "] * 12 + ["\t", "  ", *".,;:!?\n\x0b\x0c\r"]
    texts = [
        "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(60))
        )
        for _ in range(200)
    ]
    rows = [
        (i, text, rng.choice(["en", "de", "", "und", None]))
        for i, text in enumerate(texts)
    ]
    duplicates = [(3, "one two three four five", "fr")] * 6
    return [
        *rows,
        *duplicates,
        (None, None, "mute"),
        (1, "", "en"),
        (2, "la " * 500, "de"),
    ]


def test_extra_passes_run_only_on_negative_border_misses(spark):
    docs = make_documents_df(spark, make_edge_case_corpus(), ", lang string")

    def get_passes_by_length(sample_fraction: float) -> set[tuple]:
        phrases = mine_frequent_phrases(
            docs, MiningConfig(min_count=4, sample_share=sample_fraction)
        )
        return set(
            to_tuples(phrases.filter("n_words > 0").select("n_words", "pass_no"))
        )

    assert get_passes_by_length(1.0) == {(1, 1), (2, 1), (3, 1), (4, 1)}
    assert get_passes_by_length(0.0) == {(1, 1), (2, 2), (3, 3), (4, 4)}


def test_long_document_is_counted_without_truncation(spark):
    rows = [(1, random_prose(random.Random(1), 200_000) + " the very end" * 30, "en")]
    phrases = mine_frequent_phrases(make_documents_df(spark, rows, ", lang string"))
    assert_same_rows(
        phrases.drop("pass_no"), expected_frequent_phrases(count_ngrams(rows), 30)
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " . ", "en")]])
def test_corpus_without_words_returns_no_collocations(spark, rows):
    assert (
        to_tuples(
            rank_collocations(
                mine_frequent_phrases(make_documents_df(spark, rows, ", lang string"))
            )
        )
        == []
    )


def test_scores_avoid_int64_overflow_and_ties_use_first_split(spark):
    base_count, large_count = 10**18, 3 * 10**18
    counts = {
        "": 9 * base_count,
        "x": large_count,
        "y": 2 * large_count,
        "z": large_count + 2,
        "x y": large_count,
        "y z": large_count + 1,
        "x y z": base_count,
    }
    phrases = spark.createDataFrame(
        [
            ("en", phrase, len(phrase.split()), count)
            for phrase, count in counts.items()
        ],
        PHRASE_SCHEMA,
    )
    assert sorted(to_tuples(rank_collocations(phrases))) == [
        (
            "en",
            1,
            "y z",
            large_count + 1,
            2 * large_count,
            large_count + 2,
            9 * base_count,
            666_666,
        ),
        (
            "en",
            2,
            "x y",
            large_count,
            large_count,
            2 * large_count,
            9 * base_count,
            666_666,
        ),
        (
            "en",
            3,
            "x y z",
            base_count,
            large_count,
            large_count + 1,
            9 * base_count,
            333_333,
        ),
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 60_000)
    might_contain = BloomFilter.of(
        spark.createDataFrame(zip(keys[:30_000].tolist()), "key long"), 30_000
    ).may_hold(keys)
    assert might_contain[:30_000].all() and might_contain[30_000:].mean() < 0.03


def test_plan_matches_reference_sql(spark, study):
    expected = run_sql(study, plans.PHRASE_COLLOCATIONS_SQL)
    result = plans.phrase_collocations(spark, study)
    assert len(expected) > 100 and result.columns == expected.column_names
    assert_same_rows(result, expected)
