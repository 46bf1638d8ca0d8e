"""Test substring deduplication against a brute-force sliding-window scan."""

import random
import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from strandline.llm import plans, substrings
from strandline.llm.substrings import remove_repeated_passages
from tests.llm.corpus import make_documents_df, random_prose
from tests.support import assert_same_rows, run_sql, to_tuples


def scan_all_windows(rows: list[tuple], width: int) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        words, removed_positions = re.findall(r"[^ \t-\r]+", text or ""), set()
        for start in range(len(words) - width + 1):
            if (window := tuple(words[start : start + width])) in seen:
                removed_positions.update(range(start, start + width))
            seen.add(window)
        deduped_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        result.append((doc_id, deduped_text, len(words), len(removed_positions)))
    return result


@pytest.mark.parametrize(
    ("width", "words_per_bucket"), [(20, 400_000), (20, 300), (3, 2000), (7, 40)]
)
def test_matches_brute_force_window_scan(spark, width, words_per_bucket):
    rng = random.Random(width)
    passages = [random_prose(rng, n) for n in (width - 1, width, width + 1, 60)]
    texts = [
        " ".join(
            [
                random_prose(rng, rng.randrange(30)),
                rng.choice(passages),
                random_prose(rng, 9),
            ]
        )
        for _ in range(240)
    ]
    texts += [
        None,
        "",
        " \t\n",
        "la " * 70,
        "a b c " * 30,
        passages[3].replace(" ", "\r\n\x0b"),
        passages[3].upper(),
    ]
    texts += [
        passages[3].replace(" ", " "),
        "é 字 \0 😀 " * 12,
        " ".join(rng.choices("ab", k=500)),
    ]
    rows = list(zip(rng.sample(range(-999, 999), len(texts)), texts))
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, rows), width, words_per_bucket
    )
    assert_same_rows(deduped_df.drop("removed"), scan_all_windows(rows, width))


def test_handles_document_larger_than_batch(spark):
    text = random_prose(random.Random(0), 700_000)
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, [(1, text), (2, " ".join(text.split()[-25:]))])
    )
    assert_same_rows(deduped_df.select("doc_id", "n_removed"), [(1, 0), (2, 25)])


def test_compression_dictionary_shrinks_small_payloads_without_changing_results(spark):
    rng = random.Random(1)
    shared_passage = random_prose(rng, 40)
    rows = [
        (doc_id, f"{random_prose(rng, 250)} {shared_passage}") for doc_id in range(300)
    ]
    docs_df = make_documents_df(spark, rows)
    input_batch = pa.record_batch(
        {"doc_id": [row[0] for row in rows], "text": [row[1] for row in rows]}
    )
    partitioning_with_dict = substrings._Partitioning.of(
        docs_df, 20, words_per_bucket=30
    )

    def count_shuffle_bytes(partitioning) -> int:
        return sum(
            batch["packed"].nbytes for batch in partitioning.scatter([input_batch])
        )

    assert count_shuffle_bytes(partitioning_with_dict) < 0.9 * count_shuffle_bytes(
        replace(partitioning_with_dict, dictionary=b"")
    )
    assert_same_rows(
        remove_repeated_passages(docs_df, 20, 3000).drop("removed"),
        scan_all_windows(rows, 20),
    )


def test_hash_collisions_do_not_cause_false_duplicates(monkeypatch):
    monkeypatch.setattr(
        substrings, "hash_runs", lambda _, starts, __: np.zeros(len(starts), np.uint64)
    )
    windows = substrings._Windows(
        pa.array(["a b c a b", "x b c"]), np.array([5, 1]), np.zeros(2, int), 2
    )
    assert windows.repeats().tolist() == [False, True, False, True, False, False]


def test_handles_null_and_duplicate_ids(spark):
    rows = [(None, "a b c"), (1, "a b c"), (1, "a b c"), (2, "a b x y b c z")]
    deduped_df = remove_repeated_passages(make_documents_df(spark, rows), 2)
    unchanged = ("a b c", 3, 0, [])
    assert_same_rows(
        deduped_df,
        [
            (None, *unchanged),
            (1, *unchanged),
            (1, *unchanged),
            (2, "x y z", 7, 4, [(0, 2), (4, 6)]),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert to_tuples(remove_repeated_passages(make_documents_df(spark, []))) == []


def test_plan_matches_sql(spark, study):
    assert_same_rows(
        plans.substring_dedup(spark, study), run_sql(study, plans.SUBSTRING_DEDUP_SQL)
    )
