"""End-to-end tests that run the pipeline stages in order on injected cases. The credentials are fake test values."""

import random

import pytest

import corpus_pipeline
from strandline.llm.secret_scan import REDACTED
from strandline.sources.tables import store
from tests.llm.corpus import make_documents_df, random_prose
from tests.support import read_table_rows, to_tuples

METADATA_COLUMNS = ", lang string, source string, n_chars long"


def write_corpus(
    spark,
    corpus_dir,
    texts: list[tuple],
    labels: list[tuple],
    benchmark_items: list[str],
) -> str:
    rows = [(i, text, None, "site", len(text or "") or None) for i, text in texts]
    tables = {
        "documents": make_documents_df(spark, rows, METADATA_COLUMNS),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            list(enumerate(benchmark_items)), "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = [random_prose(rng, 120) for _ in range(60)]
    benchmark_item = random_prose(rng, 25)
    low_quality_rows = [
        *[(100 + i, f"CLICK{i}!! HERE!! " * 40) for i in range(30)],
        (200, None),
        (201, ""),
    ]
    duplicate_rows = [(300, clean_texts[0]), (301, f"{clean_texts[1]} again")]
    leak_rows = [
        (400, f"{random_prose(rng, 90)} {benchmark_item}"),
        (500, f"{random_prose(rng, 110)} password=hunter2hunter2"),
    ]
    edge_case_rows = [
        (None, random_prose(rng, 120)),
        (5, clean_texts[5]),
        (600, random_prose(rng, 30_000)),
    ]
    labels = [(i, 1) for i in range(45)] + [(100 + i, 0) for i in range(20)]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        [
            *enumerate(clean_texts),
            *low_quality_rows,
            *duplicate_rows,
            *leak_rows,
            *edge_case_rows,
        ],
        labels,
        [benchmark_item],
    )

    docs_df, dropped_ids = spark.read.parquet(f"{corpus_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        previous_df, docs_df = docs_df, store(
            stage(spark, docs_df, corpus_dir), f"{corpus_dir}/{name}"
        )
        dropped_ids[name] = {
            doc_id
            for (doc_id,) in to_tuples(
                previous_df.select("doc_id").subtract(docs_df.select("doc_id"))
            )
        }
        assert docs_df.dtypes == previous_df.dtypes or name == "packing"
    assert list(dropped_ids.values()) == [
        set(dict(low_quality_rows)),
        {300, 301},
        {400},
        set(),
        set(),
    ]
    redacted_row = previous_df.filter("doc_id = 500").first()
    assert redacted_row.text.endswith(
        f"password={REDACTED}"
    ) and redacted_row.n_chars == len(redacted_row.text)
    assert docs_df.filter("piece = 0").count() == previous_df.count() == 63
    assert docs_df.filter("doc_id = 5").count() == 1


def test_real_corpus_is_deduplicated_and_packed(spark, study):
    texts = {doc["doc_id"]: doc["text"] for doc in read_table_rows(study, "documents")}
    pieces_df = corpus_pipeline.run(spark, study)
    retained_texts = [
        texts[doc_id]
        for (doc_id,) in to_tuples(pieces_df.filter("piece = 0").select("doc_id"))
    ]
    assert (
        len(texts) / 2
        < len(retained_texts)
        == len(set(retained_texts))
        < len(set(texts.values()))
    )
    assert (
        pieces_df.groupBy("sequence_id")
        .sum("length")
        .filter("`sum(length)` > 2048")
        .isEmpty()
    )


@pytest.mark.parametrize("texts", [[], [(1, None)]])
def test_corpus_without_text_produces_no_sequences(spark, tmp_path, texts):
    assert (
        to_tuples(
            corpus_pipeline.run(spark, write_corpus(spark, tmp_path, texts, [], []))
        )
        == []
    )
