"""Tests for decontamination, using injected synthetic questions and a brute-force n-gram overlap reference."""

import random
import re

from strandline.llm import plans
from strandline.llm.decontamination import (
    find_benchmark_alignments,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import make_documents_df, random_prose, with_clashing_columns
from tests.support import assert_same_rows, read_table_rows, to_tuples

TEMPLATE = "{0} walks {2} {4} to see {1}, and then {0} walks {3} {4} back home. How far did {1} think that {0} walked?"
QUESTION = TEMPLATE.format("Tom", "Ann", 12, 3.5, "km")
SHORT_QUESTION = "which river flows through the oldest of these towns"
ARITHMETIC_QUESTION = "What is 12 + 13 + 14 + 15 + 16 + 17 + 18 + 19"


def make_benchmark_df(spark, texts):
    return with_clashing_columns(
        spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    )


def test_duplicate_items_are_aligned_once_and_all_counted(spark):
    docs_df = make_documents_df(spark, [(i, f"so {SHORT_QUESTION}") for i in range(50)])
    benchmark_df = make_benchmark_df(
        spark, [ARITHMETIC_QUESTION, *[SHORT_QUESTION] * 2000]
    )
    assert find_benchmark_alignments(docs_df, benchmark_df).count() == 50
    assert_same_rows(
        find_contamination(docs_df, benchmark_df),
        [(i, True, 2000, 9, 1) for i in range(50)],
    )


def test_detects_short_items_and_scripts_without_spaces(spark):
    items = [
        "What is the capital of New South Wales?",
        "Who wrote The Old Man and the Sea?",
        "Yes",
    ]
    items.append("小明有5个苹果，他吃了2个，请问还剩几个苹果？")
    cases = [
        (f"Quiz Night {items[0]} Nobody knew.", 0),
        (f"so: {items[1].upper()}", 1),
        ("yes!", 2),
        (f"今天的题目是{items[3].replace('5', '17')}请回答", 3),
        ("What is the capital of New Zealand? Yes, who wrote The Old Man", None),
        ("小明有很多朋友，他们都喜欢吃苹果。", None),
    ]
    result_df = find_contamination(
        make_documents_df(spark, enumerate(dict(cases))),
        make_benchmark_df(spark, items),
    )
    assert_same_rows(
        result_df.select("doc_id", "item_id"), enumerate(dict(cases).values())
    )


def test_random_templates_match_regex_reference(spark):
    rng = random.Random(4)
    names = ["Ada", "Ben", "Cleo", "Dov"]
    templates = [
        " ".join(f"{random_prose(rng, n_words)} {{}}" for n_words in (2, 2, 1, 2))
        for _ in range(30)
    ]
    patterns = [
        text.format(r"([A-Z]\w+)", r"\d+", r"(?!\1)[A-Z]\w+", r"\1")
        for text in templates
    ]
    items = [
        text.format("Tom", number, "Ann", "Tom")
        for text in templates
        for number in range(20)
    ]
    texts = [
        " ".join(
            [random_prose(rng, 9), rng.choice(templates), random_prose(rng, 9)]
        ).format(a, rng.randrange(99), b, c)
        for a, b, c in (rng.choices(names, k=3) for _ in range(300))
    ]
    expected = [
        (i, 20 * j)
        for i, text in enumerate(texts)
        for j, pattern in enumerate(patterns)
        if re.search(pattern, text)
    ]
    alignments_df = find_benchmark_alignments(
        make_documents_df(spark, enumerate(texts)), make_benchmark_df(spark, items)
    )
    rows = alignments_df.filter("NOT is_lowered").collect()
    assert len(expected) > 30 and len(rows) == len(texts)
    assert_same_rows(
        [(row.doc_id, row.item_id) for row in rows if row.is_leak], expected
    )


def test_handles_edge_case_rows(spark):
    long_text = f"{random_prose(random.Random(1), 200_000)} {QUESTION}"
    docs_df = make_documents_df(
        spark,
        [
            (1, None),
            (2, ""),
            (None, SHORT_QUESTION),
            (3, long_text),
            (4, SHORT_QUESTION),
            (4, SHORT_QUESTION),
            (5, "fine"),
        ],
    )
    benchmark_df = make_benchmark_df(spark, [QUESTION, SHORT_QUESTION])
    expected = [
        (1, False),
        (2, False),
        (None, True),
        (3, True),
        (4, True),
        (4, True),
        (5, False),
    ]
    assert_same_rows(
        find_contamination(docs_df, benchmark_df).select("doc_id", "contaminated"),
        expected,
    )
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df), docs_df.filter("doc_id IN (1, 2, 5)")
    )


def test_handles_empty_tables(spark):
    assert (
        to_tuples(
            find_contamination(
                make_documents_df(spark, []), make_benchmark_df(spark, [SHORT_QUESTION])
            )
        )
        == []
    )
    assert to_tuples(
        find_contamination(
            make_documents_df(spark, [(1, SHORT_QUESTION)]),
            make_benchmark_df(spark, []),
        )
    ) == [(1, False, 0, 0, None)]


def test_plan_flags_documents_with_13_gram_overlap(spark, study):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"\w+", text.lower())
        return set(zip(*[words[shift:] for shift in range(13)]))

    benchmark_ngrams = set().union(
        *[extract_ngrams(item["text"]) for item in read_table_rows(study, "benchmark")]
    )
    expected = [
        (doc["doc_id"], not benchmark_ngrams.isdisjoint(extract_ngrams(doc["text"])))
        for doc in read_table_rows(study, "documents")
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_same_rows(
        plans.benchmark_decontamination(spark, study).select("doc_id", "contaminated"),
        expected,
    )
