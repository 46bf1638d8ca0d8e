"""Corpus preprocessing pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory containing auxiliary tables.
All stages except the last preserve their input columns. Every stage processes full texts of any length, ignores extra
columns regardless of their names, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.llm import (
    decontamination,
    near_duplicates,
    packing,
    quality,
    secret_scan,
)
from strandline.llm.plans import load
from strandline.runtime import new_scratch_path, repartition_scan
from strandline.sources.tables import store


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the co-trained quality classifier, including null and blank texts.

    Null metadata is treated as a distinct value. Rows with a null or duplicate ID are classified normally.
    """
    docs = repartition_scan(docs)
    return quality.drop_low_quality(
        docs, quality.fit_quality_model(docs, load(spark, sf_dir, "labels"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each group of exact and near duplicates.

    Duplicate rows are kept once. Rows with null or blank text, or a null ID, are never matched and are retained.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts are retained. Rows with the same ID, including null, are kept or dropped together.
    """
    return decontamination.drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder and recompute `n_chars` if present.

    All rows are retained, including duplicates. Null and empty texts are unchanged.
    """
    redacted = secret_scan.redact_secrets(docs)
    return (
        redacted.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and return one row per chunk with its token IDs, their checksum, its sequence and its offset.

    Null and empty texts produce only the end token. Rows with a null or duplicate ID are packed normally.
    """
    return packing.pack_pieces(
        packing.split_into_pieces(docs).withColumn("ids_crc32", F.crc32("ids"))
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to shared storage and reading it back."""
    docs = load(spark, sf_dir, "documents")
    scratch_path = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"{scratch_path}/{name}")
    return docs
