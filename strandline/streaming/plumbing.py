"""Sources and sinks shared by the streaming jobs.

Every job checkpoints to `<out>/checkpoint`, so it can restart without losing or double-counting rows.
By default a job processes the available files and exits; with `follow` it keeps polling for new ones.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from strandline.runtime import SHUFFLE_PARTITIONS, get_shuffle_partitions
from strandline.sources import filesystem
from strandline.sources.keyed_table import KeyedTable
from strandline.sources.tables import TABLE_SCHEMAS


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings: the maximum files per micro-batch, and whether to keep polling for new files."""

    files_per_batch: int = 1000
    follow: bool = False

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a file stream reader limited to `files_per_batch` files per trigger."""
        # Use a very large maxFileAge so that late-arriving files are not ignored.
        return spark.readStream.option(
            "maxFilesPerTrigger", self.files_per_batch
        ).option("maxFileAge", "36500d")


def read_parquet_stream(
    spark: SparkSession, table_name: str, path: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Read a Parquet folder or single file as a stream, using the named table's schema."""
    if filesystem.is_file(spark, path):
        folder, _, file_name = path.rpartition("/")
        path = f"{folder}/{{{file_name}}}"
    return trigger_config.reader(spark).schema(TABLE_SCHEMAS[table_name]).parquet(path)


def run(
    spark: SparkSession,
    writer: DataStreamWriter,
    out: str,
    trigger_config: TriggerConfig,
) -> None:
    """Start or resume a streaming query and block until it terminates."""
    writer = writer.option("checkpointLocation", f"{out}/checkpoint")
    # State partitions are never coalesced and each writes files every batch, so Spark's default of 200 is a poor fit.
    is_configured = spark.conf.get(SHUFFLE_PARTITIONS, None) is not None
    if not is_configured:
        spark.conf.set(SHUFFLE_PARTITIONS, get_shuffle_partitions(spark))
    try:
        query = (
            writer if trigger_config.follow else writer.trigger(availableNow=True)
        ).start()
    finally:
        if not is_configured:
            spark.conf.unset(SHUFFLE_PARTITIONS)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_rows(
    df: DataFrame, out: str, partition_by: list[str], trigger_config: TriggerConfig
) -> DataFrame:
    """Append a stream to the Parquet table `<out>/table` with exactly-once semantics, and return the table."""
    spark = df.sparkSession
    table_path = f"{out}/table"
    run(
        spark,
        df.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", table_path),
        out,
        trigger_config,
    )
    # Spark reads an empty partition value back as null.
    return (
        spark.read.schema(df.schema)
        .parquet(table_path)
        .select(df.columns)
        .fillna("", partition_by)
    )


def upsert_aggregates(
    aggregates: DataFrame, out: str, key_cols: list[str], trigger_config: TriggerConfig
) -> DataFrame:
    """Upsert the updated rows of a streaming aggregation into `<out>/table` after each batch, and return the table.

    No watermark is set because late data must always be counted; the state holds one row per result row.
    Replays are idempotent because a replayed batch upserts the same aggregates.
    """
    spark = aggregates.sparkSession
    table = KeyedTable(
        spark, f"{out}/table", aggregates.schema.toNullable().toDDL(), key_cols
    )
    writer = aggregates.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    run(spark, writer, out, trigger_config)
    return table.read()
