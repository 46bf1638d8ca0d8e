"""Streaming jobs for variants."""

from pyspark.sql import DataFrame, SparkSession

from strandline.operators.variants import encode_features, filter_germline_substitutions
from strandline.sources import filesystem
from strandline.sources.models import load_model
from strandline.sources.versions import new_version, get_latest_version, resolve
from strandline.streaming.plumbing import (
    TriggerConfig,
    append_rows,
    read_parquet_stream,
)


def stream_scores(
    spark: SparkSession,
    variants: str,
    model: str,
    out: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Score incoming germline substitutions with a saved random forest, and append them to `<out>/table`.

    The first run pins the model by copying it into `out`. Later runs reuse that copy, so a table never mixes
    scores from different models.
    """
    pinned_model_dir = f"{out}/model"
    if get_latest_version(spark, pinned_model_dir) is None:
        with new_version(spark, pinned_model_dir) as version_dir:
            filesystem.copy(spark, resolve(spark, model), f"{version_dir}/model")
    scorer = load_model(spark, resolve(spark, f"{pinned_model_dir}/latest/model"))
    substitutions = filter_germline_substitutions(
        read_parquet_stream(spark, "variant_summary", variants, pace)
    )
    scored = scorer.score_each(encode_features(substitutions, "clinical_significance"))
    return append_rows(
        scored.select("row_id", "clinical_significance", "score", "prediction"),
        out,
        [],
        pace,
    )
