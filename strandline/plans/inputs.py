"""Shared helpers for loading plan inputs from a study folder."""

from pyspark.sql import DataFrame, SparkSession

from strandline.jobs.community import read_abundance
from strandline.sources.tables import table_path


def load_abundance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the normalised species abundances of the study's samples."""
    return read_abundance(spark, table_path(sf_dir, "chunk_profiles"))


def profile_inputs(sf_dir: str) -> tuple[str, str]:
    """Return the paths of the study's chunk profiles and run manifest."""
    return table_path(sf_dir, "chunk_profiles"), table_path(sf_dir, "run_manifest")
