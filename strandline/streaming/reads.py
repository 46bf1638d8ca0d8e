"""Streaming jobs for sequencing reads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.operators.cleaning import KEPT, CleaningRules, screen_reads
from strandline.operators.read_quality import daily_yield
from strandline.operators.taxonomy import (
    count_clade_hits,
    marker_matcher,
    with_abundance,
)
from strandline.runtime import materialize, repartition_scan
from strandline.sources.fastq import read_fastq_records
from strandline.sources.keyed_table import KeyedTable
from strandline.sources.tables import read_table
from strandline.streaming.plumbing import (
    TriggerConfig,
    append_rows,
    read_parquet_stream,
    upsert_aggregates,
    run,
)


def _validity_partition(is_valid: Column) -> Column:
    """Route valid and rejected rows to two partitions of one table, so that a batch commits both atomically."""
    return F.when(is_valid, "reads").otherwise("quarantine").alias("area")


def ingest_fastq(
    spark: SparkSession,
    fastq_folder: str,
    out: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally ingest the `*.fastq.gz` files in a folder, skipping those processed by earlier runs.

    Appends to `<out>/table`, partitioned by sample. Valid records go to `area=reads`, and malformed ones go to
    `area=quarantine` with their lines and status. Downstream jobs read the valid ones as `records:<out>/table`.
    """
    records = read_fastq_records(spark, fastq_folder, stream=pace.reader(spark))
    return append_rows(
        records.select("*", _validity_partition(F.col("status") == "ok")),
        out,
        ["area", "sample_id"],
        pace,
    )


def stream_quality(
    spark: SparkSession, reads: str, out: str, pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Upsert yield and quality metrics per sample and sequencing day into `<out>/table`."""
    return upsert_aggregates(
        daily_yield(read_parquet_stream(spark, "seq_reads", reads, pace)),
        out,
        ["sample_id", "run_day"],
        pace,
    )


def stream_cleaning(
    spark: SparkSession,
    reads: str,
    out: str,
    rules: CleaningRules = CleaningRules(),
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Clean reads as they arrive.

    Appends to `<out>/table`, partitioned by sample. Passing reads are trimmed and go to `area=reads`; rejected
    reads go to `area=quarantine` unmodified, with their status.
    """
    is_valid = F.col("status") == KEPT
    trimmed_cols = [
        F.when(is_valid, F.col(f"clean_{name}")).otherwise(F.col(name)).alias(name)
        for name in ("seq", "qual")
    ]
    screened = screen_reads(read_parquet_stream(spark, "seq_reads", reads, pace), rules)
    output_df = screened.select(
        "read_idx",
        "sample_id",
        "read_id",
        *trimmed_cols,
        "sequenced_at",
        "status",
        _validity_partition(is_valid),
    )
    return append_rows(output_df, out, ["area", "sample_id"], pace)


def stream_species(
    spark: SparkSession,
    reads: str,
    markers: str,
    out: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert read counts per sample and marker lineage into `<out>/table`, and return them with percent abundance.

    Matching against a large catalogue takes several aggregations, so each batch is matched as a static DataFrame
    and added to the stored counts. Each row records the last batch ID applied to it, which makes replays idempotent.
    """
    marker_genes = read_table(spark, "markers", markers)
    matcher = marker_matcher(marker_genes)
    key_cols = ["sample_id", "clade_name"]
    table = KeyedTable(
        spark,
        f"{out}/table",
        "sample_id string, clade_name string, n_reads long, batch_id long",
        key_cols,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        hits = materialize(
            count_clade_hits(
                matcher.hits(repartition_scan(batch_df)), marker_genes, ["sample_id"]
            )
        )
        stored_counts = table.read(among=hits.select(key_cols)).withColumnRenamed(
            "n_reads", "n_stored"
        )
        updates = hits.join(stored_counts, key_cols, "left").filter(
            ~F.col("batch_id").eqNullSafe(batch_id)
        )
        n_reads = F.col("n_reads") + F.zeroifnull("n_stored")
        table.upsert(
            updates.withColumns({"n_reads": n_reads, "batch_id": F.lit(batch_id)})
        )

    stream = read_parquet_stream(spark, "seq_reads", reads, pace).select(
        "sample_id", "seq"
    )
    run(spark, stream.writeStream.foreachBatch(upsert_batch), out, pace)
    return with_abundance(table.read().drop("batch_id"), marker_genes, ["sample_id"])
