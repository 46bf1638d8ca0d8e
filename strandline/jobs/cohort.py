"""Select a cohort of sequencing runs for a study."""

from pyspark.sql import DataFrame, SparkSession

from strandline.operators.cohort import (
    DOWNLOAD_FOLDER,
    select_downloadable_runs,
    sample_runs_per_stage,
)
from strandline.sources.delimited import write_delimited
from strandline.sources.tables import read_table, store
from strandline.sources.versions import new_version


def select_cohort(
    spark: SparkSession,
    manifest: str,
    out: str,
    runs_per_stage: int = 5,
    seed: int = 0,
    download_folder: str = DOWNLOAD_FOLDER,
) -> DataFrame:
    """Sample single-end runs for each disease stage without downloading them.

    Writes the `cohort` table, plus `downloads` and `sample_sheet` as CSV.
    """
    runs = select_downloadable_runs(
        read_table(spark, "run_manifest", manifest), download_folder
    )
    sampled = (
        sample_runs_per_stage(runs, runs_per_stage, seed)
        .coalesce(1)
        .sortWithinPartitions("sample_title", "pick")
    )
    with new_version(spark, out) as version_dir:
        cohort = store(sampled, f"{version_dir}/cohort")
        write_delimited(
            cohort.select("url", "file_name", "target_path"), f"{version_dir}/downloads"
        )
        write_delimited(
            cohort.select("run_accession", "sample_title", "group_title"),
            f"{version_dir}/sample_sheet",
        )
    return cohort.select("sample_title", "pick", "group_title", "run_accession", "url")
