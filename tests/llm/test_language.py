"""Tests for FTRL updates against reference values, and for held-out language ID accuracy on synthetic languages."""

import random
import zlib

import numpy as np
import pytest

from strandline.llm import language, plans
from strandline.llm.ftrl import FtrlOptimizer
from strandline.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import SYLLABLES, make_documents_df, random_prose
from tests.support import assert_same_rows, read_table_rows, to_tuples

LANGUAGES = {
    "aa": SYLLABLES[:14],
    "bb": SYLLABLES[4:18],
    "cc": "да не ко ли му".split(),
}


def make_labelled_documents(spark, seed: int, n_docs: int, max_words: int):
    rng = random.Random(seed)
    labels = rng.choices(list(LANGUAGES), k=n_docs)
    rows = [
        (i, random_prose(rng, rng.randint(1, max_words), LANGUAGES[lang]), lang)
        for i, lang in enumerate(labels)
    ]
    return make_documents_df(spark, rows, ", lang string"), labels


def test_single_ftrl_update_matches_hand_computed_weights():
    optimizer = FtrlOptimizer(alpha=0.5, beta=1, l1=0.1, l2=1)
    state = np.zeros((2, 3, 2))
    optimizer.learn(state, [(np.array([0, 2]), np.array([1.0, 0.1]), 1)])
    # The gradients are ±0.5 and ±0.05, so the weights are ∓(0.5 - 0.1) / ((1 + 0.5) / 0.5 + 1) and 0.
    assert optimizer.weights(state) == pytest.approx(
        np.array([[-0.1, 0.1], [0, 0], [0, 0]])
    )


def test_sparse_ftrl_updates_match_dense_reference():
    rng = np.random.default_rng(0)
    optimizer = FtrlOptimizer(alpha=0.5, beta=1, l1=0.3, l2=0.2)
    features = rng.random((80, 12)) * (rng.random((80, 12)) < 0.3)
    labels = rng.integers(3, size=80)
    gradients = []
    weight_history = [np.zeros((12, 3))]
    for row, label in zip(features, labels):
        exp_logits = np.exp(row @ weight_history[-1])
        gradients.append(
            np.outer(row, exp_logits / exp_logits.sum() - np.eye(3)[label])
        )
        sigmas = (
            np.diff(np.sqrt(np.cumsum(np.square(gradients), axis=0)), axis=0, prepend=0)
            / optimizer.alpha
        )
        linear_term = (gradients - sigmas * weight_history).sum(axis=0)
        quadratic_term = (
            optimizer.beta / optimizer.alpha + sigmas.sum(axis=0) + optimizer.l2
        )
        weight_history.append(
            -np.sign(linear_term)
            * np.maximum(np.abs(linear_term) - optimizer.l1, 0)
            / quadratic_term
        )
    state = np.zeros((2, 12, 3))
    optimizer.learn(
        state,
        [
            (np.flatnonzero(row), row[row > 0], label)
            for row, label in zip(features, labels)
        ],
    )
    assert (
        optimizer.weights(state) == pytest.approx(weight_history[-1])
        and 0 < np.count_nonzero(weight_history[-1]) < 36
    )


def test_scores_are_calibrated_for_overlapping_languages(spark):
    model = fit_language_model(
        make_labelled_documents(spark, 0, 9000, 3)[0], max_examples=6000
    )
    held_out_df, labels = make_labelled_documents(spark, 1, 3000, 3)
    rows = identify_languages(held_out_df, model).collect()
    accuracy = np.mean([row.lang_pred == labels[row.doc_id] for row in rows])
    assert 0.85 < accuracy < 0.97
    assert np.mean([row.score for row in rows]) == pytest.approx(accuracy, abs=0.025)
    assert 0 < np.mean(model.weights == 0) < 1


def test_rare_script_ngrams_are_retained_in_large_vocabulary(spark):
    rng = random.Random(2)
    han_chars = [chr(0x4E00 + i) for i in range(3000)]
    chinese_rows = [
        (i, "".join(rng.choices(han_chars, k=300)), "zh") for i in range(200)
    ] * 2
    greek_rows = [(1000, "αβγ δεζ ηθι", "el")]
    greek_model, combined_model = (
        fit_language_model(make_documents_df(spark, rows, ", lang string"))
        for rows in (greek_rows, greek_rows + chinese_rows)
    )
    assert len(combined_model.grams) > 100_000 and set(greek_model.grams) < set(
        combined_model.grams
    )


def test_weight_table_stays_bounded_with_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_WEIGHTS", 300 * 2000)
    rows = [
        (i, "".join(chr(0x4E00 + 4 * i + offset) for offset in range(4)), f"l{i}")
        for i in range(300)
    ]
    docs_df = make_documents_df(spark, rows, ", lang string")
    model = fit_language_model(docs_df)
    assert len(model.weights) == 2000 < len(model.grams)
    assert_same_rows(
        identify_languages(docs_df, model).drop("score"),
        [(i, lang) for i, _, lang in rows],
    )


def test_ties_resolve_to_first_language(spark):
    model = LanguageModel(
        ["aa", "bb"],
        np.array([1]),
        np.ones(1, np.float32),
        np.zeros((1, 2), np.float32),
        1.0,
    )
    assert to_tuples(
        identify_languages(make_documents_df(spark, [(1, "ba")]), model)
    ) == [(1, "aa", 0.5)]


def test_held_out_labels_do_not_affect_predictions(spark, tmp_path):
    docs_df = make_labelled_documents(spark, 3, 300, 5)[0]
    results = []
    for name, lang_expr in (
        ("true", "lang"),
        ("false", "if(crc32(string(doc_id)) % 3 = 1, 'zz', lang)"),
    ):
        docs_df.selectExpr("doc_id", "text", f"{lang_expr} AS lang").write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        results.append(to_tuples(plans.language_id(spark, f"{tmp_path}/{name}")))
    assert_same_rows(*results)


def test_handles_edge_case_rows(spark):
    training_rows = [
        (1, "ba co di", "aa"),
        (1, "ba co di", "aa"),
        (None, "да не", "cc"),
        (2, None, "dd"),
        (3, "zo", None),
    ]
    model = fit_language_model(
        make_documents_df(spark, [*training_rows, (4, "", "aa")], ", lang string")
    )
    assert model.languages == ["aa", "cc"]
    texts = [
        (1, None),
        (2, ""),
        (3, "12 ?! ́"),
        (None, "ДА"),
        (4, "ba co " * 400_000),
        (5, "di"),
        (5, "di"),
    ]
    predictions_df = identify_languages(
        make_documents_df(spark, texts), model
    ).selectExpr("doc_id", "lang_pred", "score > 0")
    expected_langs = ["und", "und", "und", "cc", "aa", "aa", "aa"]
    assert_same_rows(
        predictions_df,
        [
            (doc_id, lang, lang != "und")
            for (doc_id, _), lang in zip(texts, expected_langs)
        ],
    )
    assert to_tuples(identify_languages(make_documents_df(spark, []), model)) == []


def test_predicts_undetermined_without_training_data(spark):
    model = fit_language_model(make_documents_df(spark, [], ", lang string"))
    assert to_tuples(
        identify_languages(make_documents_df(spark, [(1, "ba")]), model)
    ) == [(1, "und", 0.0)]


def test_plan_is_accurate_on_held_out_documents(spark, study):
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(study, "documents")
    }
    rows = plans.language_id(spark, study).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
