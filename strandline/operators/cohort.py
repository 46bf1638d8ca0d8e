"""Select sequencing runs and label samples with their disease stage."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strandline.functions.values import recode
from strandline.operators.joins import skew_safe_join
from strandline.operators.ordering import with_row_number
from strandline.runtime import materialize


class Stage(NamedTuple):
    """A disease stage with its labels and plot colour."""

    sample_title: str
    group_title: str
    colour: str


# The disease stages in order of progression: the archive's title, the short name and the plot colour.
STAGES = (
    Stage("Stool sample from controls", "Controls", "skyblue"),
    Stage("Stool sample from advanced adenoma", "Advanced Adenoma", "salmon"),
    Stage("Stool sample from carcinoma", "Carcinoma", "red"),
)
STAGE_TITLES = [stage.sample_title for stage in STAGES]
FALLBACK_GROUP = "Advanced Adenoma"
# Matches the submitted files of a single-end run. This is a regex, so the dot matches any character.
SINGLE_END = "clean.single"
DOWNLOAD_FOLDER = "ena_fastq"


def group_title(sample_title: Column) -> Column:
    """Map a sample title to its stage's short name. Unknown and null titles default to FALLBACK_GROUP."""
    return recode(
        sample_title,
        {stage.sample_title: stage.group_title for stage in STAGES},
        FALLBACK_GROUP,
    )


def stage_number(sample_title: Column) -> Column:
    """Map a sample title to its 1-based stage number in order of progression, or null if the title is unknown."""
    return recode(
        sample_title, {title: number for number, title in enumerate(STAGE_TITLES, 1)}
    )


def select_downloadable_runs(
    manifest: DataFrame, folder: str = DOWNLOAD_FOLDER
) -> DataFrame:
    """Return single-end runs that have a FASTQ file, with its URL, file name and target path."""
    file_name = F.substring_index("fastq_ftp", "/", -1)
    return manifest.filter(
        F.col("submitted_ftp").rlike(SINGLE_END) & (F.col("fastq_ftp") != "")
    ).select(
        "run_accession",
        F.concat(F.lit("https://"), "fastq_ftp").alias("url"),
        file_name.alias("file_name"),
        F.concat(F.lit(f"{folder}/"), file_name).alias("target_path"),
        group_title(F.col("sample_title")).alias("group_title"),
        "sample_title",
    )


def sample_runs_per_stage(runs: DataFrame, n: int, seed: int) -> DataFrame:
    """Sample `n` runs per stage without replacement, numbered by `pick`.

    Runs are ordered by a seeded hash, so the result does not depend on row order. Spark keeps only each task's
    top `n` per disease stage before the shuffle.
    """
    stage_window = Window.partitionBy("sample_title").orderBy(
        F.xxhash64(F.lit(seed), "run_accession"), "run_accession"
    )
    eligible_runs = runs.filter(F.col("sample_title").isin(STAGE_TITLES))
    return eligible_runs.withColumn("pick", F.row_number().over(stage_window)).filter(
        F.col("pick") <= n
    )


def _select_sample_titles(manifest: DataFrame) -> DataFrame:
    return manifest.select(F.col("run_accession").alias("sample_id"), "sample_title")


def with_sample_title(df: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add each sample's `sample_title`, which is null for samples missing from the manifest."""
    return df.join(_select_sample_titles(manifest), "sample_id", "left")


def inner_join_titles(df: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add `sample_title`, dropping samples that have no title."""
    return df.join(_select_sample_titles(manifest).dropna(), "sample_id")


def inner_join_titles_skewed(df: DataFrame, manifest: DataFrame) -> DataFrame:
    """Skew-safe `inner_join_titles` for reads or contigs, where one sample may account for a large share of rows."""
    return skew_safe_join(
        df, _select_sample_titles(manifest).dropna(), ["sample_id"], is_stored=True
    )


def sample_sheet(chunk_profiles: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return every profiled sample with its stage and colour, numbered by stage and then by id."""
    samples = chunk_profiles.groupBy("sample_id").agg(
        F.count_distinct("chunk").alias("n_chunks")
    )
    title = F.col("sample_title")
    sheet = samples.join(
        _select_sample_titles(manifest).withColumn("listed", F.lit(True)),
        "sample_id",
        "left",
    ).select(
        "sample_id",
        "n_chunks",
        F.col("listed").isNotNull().alias("listed"),
        title,
        stage_number(title).alias("stage_no"),
        recode(title, {stage.sample_title: stage.colour for stage in STAGES}).alias(
            "colour"
        ),
    )
    return with_row_number(
        materialize(sheet),
        "sample_pos",
        [],
        [F.isnull("stage_no"), "stage_no", "sample_id"],
    )
