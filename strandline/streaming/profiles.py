"""Streaming jobs for chunk profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.operators.abundance import build_sample_profiles
from strandline.streaming.plumbing import (
    TriggerConfig,
    read_parquet_stream,
    upsert_aggregates,
)


def stream_profiles(
    spark: SparkSession,
    chunk_profiles: str,
    out: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert each sample's mean profile and the date of its latest value into `<out>/table`."""
    latest_day = F.max(F.to_date("written_at")).alias("latest_day")
    profiles = build_sample_profiles(
        read_parquet_stream(spark, "chunk_profiles", chunk_profiles, pace), latest_day
    )
    output_df = profiles.select(
        "sample_id", "clade_name", "n_values", "relative_abundance", "latest_day"
    )
    return upsert_aggregates(output_df, out, ["sample_id", "clade_name"], pace)
