"""Tests for the co-trained quality classifier, evaluated by accuracy on held-out labels."""

import random

import numpy as np
from pyspark.sql import functions as F

from strandline.llm import plans
from strandline.llm.quality import (
    VIEW_FEATURES,
    CoTrainingConfig,
    QualityModel,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    random_prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_table_rows, to_tuples

METADATA_COLUMNS = ", source string, lang string, n_chars long"


def make_labels_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "doc_id long, quality int")
    )


def test_predicts_held_out_labels(spark, study):
    docs_df = plans.load(spark, study, "documents")
    labels_df = plans.load(spark, study, "labels")
    is_held_out = F.col("doc_id") % 3 == 0
    scored_df = score_quality(
        docs_df, fit_quality_model(docs_df, labels_df.filter(~is_held_out))
    ).join(labels_df.filter(is_held_out), "doc_id")
    recalls = dict(
        to_tuples(
            scored_df.groupBy("quality").agg(
                F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))
            )
        )
    )
    assert recalls[1] > 0.97 and recalls[0] > 0.85
    assert (
        scored_df.agg(F.avg((F.col("score") - F.col("quality")) ** 2)).first()[0] < 0.03
    )


def test_co_training_generalizes_content_view_to_unlabelled_vocabulary(spark):
    # Each class has its own source and two vocabularies, but only documents in the first vocabulary are labelled.
    rng = random.Random(0)
    vocabularies = [
        [a + b for a in SYLLABLES[start : start + 5] for b in SYLLABLES[:5]]
        for start in (0, 5, 10, 15)
    ]
    rows = [
        (i, " ".join(rng.choices(vocabularies[i % 4], k=40)), f"site{i % 2}", "aa", 200)
        for i in range(2400)
    ]
    docs_df = make_documents_df(spark, rows, METADATA_COLUMNS)
    labels_df = make_labels_df(spark, [(i, i % 2) for i in range(1200) if i % 4 < 2])

    def compute_content_accuracy(rounds: int) -> float:
        scored_df = score_quality(
            docs_df.filter("doc_id % 4 >= 2"),
            fit_quality_model(docs_df, labels_df, CoTrainingConfig(rounds=rounds)),
        )
        return np.mean(
            [(row.content_score > 0.5) == row.doc_id % 2 for row in scored_df.collect()]
        )

    assert (
        compute_content_accuracy(rounds=0)
        < 0.7
        < 0.95
        < compute_content_accuracy(rounds=2)
    )


def test_each_view_depends_only_on_its_own_columns(spark):
    model = QualityModel(
        np.random.default_rng(0).normal(size=2 * VIEW_FEATURES),
        np.eye(2)[[0, 0]],
        np.eye(2)[0],
    )
    rows = [
        (1, "ba co", "site", "aa", 5),
        (2, "BUY!! 12\nNOW", "site", "aa", 5),
        (3, "ba co", "shop", "bb", 900),
    ]
    baseline, changed_text, changed_metadata = (
        score_quality(make_documents_df(spark, rows, METADATA_COLUMNS), model)
        .orderBy("doc_id")
        .collect()
    )
    assert (
        changed_metadata.content_score
        == baseline.content_score
        != changed_text.content_score
    )
    assert changed_text.page_score == baseline.page_score != changed_metadata.page_score


def test_plan_scores_every_document(spark, study):
    predictions = dict(
        to_tuples(plans.quality_scores(spark, study).select("doc_id", "kept"))
    )
    assert sorted(predictions) == sorted(
        doc["doc_id"] for doc in read_table_rows(study, "documents")
    )
    assert (
        np.mean(
            [
                predictions[row["doc_id"]] == row["quality"]
                for row in read_table_rows(study, "labels")
            ]
        )
        > 0.97
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    rows = [
        (i, random_prose(rng, 60) if i % 2 else "BUY!! NOW!! " * 30, "site", "aa", 360)
        for i in range(80)
    ]
    high_quality_rows = [
        (100, random_prose(rng, 200_000), None, None, None),
        (None, random_prose(rng, 60), "site", "aa", -5),
        rows[1],
    ]
    docs_df = make_documents_df(
        spark,
        [
            *rows,
            *high_quality_rows,
            (101, None, None, None, None),
            (102, " ", "site", "aa", 1),
        ],
        METADATA_COLUMNS,
    )
    edge_case_labels = [(0, 1), (None, 1), (61, None), (63, 7), (101, 1), (999, 0)]
    labels_df = make_labels_df(
        spark, [(i, i % 2) for i in range(60)] + edge_case_labels
    )
    filtered_df = drop_low_quality(
        docs_df, fit_quality_model(docs_df, labels_df, CoTrainingConfig(rounds=1))
    )
    assert_same_rows(
        filtered_df,
        make_documents_df(spark, [*rows[1::2], *high_quality_rows], METADATA_COLUMNS),
    )


def test_keeps_all_documents_with_text_when_a_label_class_is_missing(spark):
    docs_df = make_documents_df(spark, [(1, "ba"), (2, None)])
    for labels in ([], [(1, 0)]):
        scored_df = score_quality(
            docs_df, fit_quality_model(docs_df, make_labels_df(spark, labels))
        )
        assert_same_rows(
            scored_df.select("doc_id", "score", "kept"),
            [(1, 0.5, True), (2, 0.0, False)],
        )


def test_handles_empty_table(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        to_tuples(
            score_quality(
                docs_df,
                fit_quality_model(docs_df, make_labels_df(spark, [(1, 0), (2, 1)])),
            )
        )
        == []
    )
