"""Plans for cohort metadata, sample profiles and species tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.jobs import community, profiles
from strandline.jobs.updates import ProfileStore
from strandline.operators import abundance, cohort, taxonomy
from strandline.plans.inputs import load_abundance, profile_inputs
from strandline.runtime import new_scratch_path
from strandline.sources.tables import load, table_path
from strandline.streaming.profiles import stream_profiles


def species_sql(source: str = "chunk_profiles") -> str:
    """Build the shared CTEs over chunk profiles, including `dense` (all sample-species pairs) and `titled`."""
    return f"""
valid AS (SELECT * FROM {source} WHERE isfinite(relative_abundance) AND relative_abundance >= 0),
means AS (
    SELECT sample_id, clade_name, avg(relative_abundance) AS value, count(*) AS n_values,
           len(string_split(clade_name, '|'))::INT AS rank_no
    FROM valid GROUP BY sample_id, clade_name),
shares AS (
    SELECT *, value / nullif(sum(value) OVER (PARTITION BY sample_id), 0) AS share_all,
           value / nullif(sum(value) OVER (PARTITION BY sample_id, rank_no), 0) AS share_rank
    FROM means),
found AS (
    SELECT sample_id, string_split(clade_name, '|')[7] AS species, sum(share_all) AS abundance
    FROM shares WHERE rank_no = 7 AND share_all IS NOT NULL GROUP BY ALL),
dense AS (
    SELECT sample_id, species, sample_title, coalesce(abundance, 0) AS abundance
    FROM (SELECT DISTINCT sample_id FROM shares WHERE share_all IS NOT NULL)
    CROSS JOIN (SELECT DISTINCT species FROM found)
    LEFT JOIN found USING (sample_id, species) LEFT JOIN run_manifest ON run_accession = sample_id),
titled AS (SELECT * FROM dense WHERE sample_title IS NOT NULL),
summary AS (
    SELECT species, sample_title, count(*) AS n_samples, avg(abundance) AS mean_abundance,
           stddev_samp(abundance) AS sd_abundance
    FROM titled GROUP BY ALL)"""


def download_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the URL, file name and target path of each single-end run."""
    return cohort.select_downloadable_runs(load(spark, sf_dir, "run_manifest")).drop(
        "sample_title"
    )


DOWNLOAD_MANIFEST_SQL = """
SELECT run_accession, 'https://' || fastq_ftp AS url, string_split(fastq_ftp, '/')[-1] AS file_name,
       'ena_fastq/' || file_name AS target_path,
       CASE sample_title WHEN 'Stool sample from controls' THEN 'Controls'
                         WHEN 'Stool sample from carcinoma' THEN 'Carcinoma' ELSE 'Advanced Adenoma' END AS group_title
FROM run_manifest WHERE submitted_ftp LIKE '%clean_single%' AND fastq_ftp <> ''"""


def profiled_sample_sheet(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the condition of each profiled sample, with samples numbered by disease stage."""
    return cohort.sample_sheet(
        load(spark, sf_dir, "chunk_profiles"), load(spark, sf_dir, "run_manifest")
    )


PROFILED_SAMPLE_SHEET_SQL = """WITH sheet AS (
    SELECT sample_id, n_chunks, run_accession IS NOT NULL AS listed, sample_title,
           list_position(['Stool sample from controls', 'Stool sample from advanced adenoma',
                          'Stool sample from carcinoma'], sample_title) AS stage_no
    FROM (SELECT sample_id, count(DISTINCT chunk) AS n_chunks FROM chunk_profiles GROUP BY 1)
    LEFT JOIN run_manifest ON run_accession = sample_id)
SELECT *, ['skyblue', 'salmon', 'red'][stage_no] AS colour,
       row_number() OVER (ORDER BY stage_no NULLS LAST, sample_id) AS sample_pos
FROM sheet"""


def split_lineages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the taxonomy table by splitting each distinct lineage into its seven ranks."""
    return taxonomy.build_taxonomy_table(load(spark, sf_dir, "chunk_profiles"))


SPLIT_LINEAGES_SQL = """
SELECT clade_name, len(parts)::INT AS n_ranks, parts[1] AS domain_name, parts[2] AS phylum_name, parts[3] AS class_name,
       parts[4] AS order_name, parts[5] AS family_name, parts[6] AS genus_name, parts[7] AS species_name,
       count(DISTINCT sample_id) AS n_samples
FROM (SELECT *, string_split(clade_name, '|') AS parts FROM chunk_profiles) GROUP BY ALL"""


def align_chunks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align each sample's chunk profiles by clade, with nulls where a chunk is missing a clade."""
    return abundance.align_chunks(load(spark, sf_dir, "chunk_profiles"))


ALIGN_CHUNKS_SQL = f"""WITH {species_sql()}
SELECT sample_id, clade_name, chunk, avg(relative_abundance) AS relative_abundance
FROM (SELECT DISTINCT sample_id, clade_name FROM chunk_profiles)
JOIN (SELECT DISTINCT sample_id, chunk FROM chunk_profiles) USING (sample_id)
LEFT JOIN valid USING (sample_id, clade_name, chunk) GROUP BY ALL"""


def chunk_mean_with_zeros(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Average chunk profiles per sample, treating a clade missing from a chunk as zero."""
    return abundance.build_sample_profiles_with_zeros(
        load(spark, sf_dir, "chunk_profiles")
    )


CHUNK_MEAN_WITH_ZEROS_SQL = f"""WITH {species_sql()}
SELECT sample_id, clade_name, n_chunks, count(*) AS n_present, sum(value) / n_chunks AS relative_abundance
FROM (SELECT sample_id, clade_name, chunk, avg(relative_abundance) AS value FROM valid GROUP BY ALL)
JOIN (SELECT sample_id, count(DISTINCT chunk) AS n_chunks FROM valid GROUP BY 1) USING (sample_id) GROUP BY 1, 2, 3"""


def normalize_within_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalise sample profiles to proportions, both across all ranks and within each rank."""
    shares = abundance.with_shares(
        abundance.build_sample_profiles(load(spark, sf_dir, "chunk_profiles"))
    )
    return shares.select(
        "sample_id", "clade_name", "rank_no", "share_all", "share_rank"
    )


NORMALIZE_WITHIN_RANK_SQL = (
    f"WITH {species_sql()} SELECT * EXCLUDE (value, n_values) FROM shares"
)


def rank_composition_by_group(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each clade's mean within-rank share and prevalence per condition."""
    sample_profiles = abundance.build_sample_profiles(
        load(spark, sf_dir, "chunk_profiles")
    )
    return abundance.compute_rank_composition(
        sample_profiles, load(spark, sf_dir, "run_manifest")
    )


RANK_COMPOSITION_BY_GROUP_SQL = f"""WITH {species_sql()},
used AS (
    SELECT *, count(DISTINCT sample_id) OVER (PARTITION BY sample_title) AS n_samples
    FROM shares JOIN run_manifest ON run_accession = sample_id WHERE sample_title IS NOT NULL)
SELECT sample_title, clade_name, rank_no, n_samples, count(*) / n_samples AS prevalence,
       sum(share_rank) / n_samples AS mean_share
FROM used WHERE share_rank > 0 GROUP BY 1, 2, 3, 4"""


def build_abundance_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the clade-by-sample matrix as a wide table and return it in long format."""
    return profiles.build_matrix(
        spark, table_path(sf_dir, "chunk_profiles"), new_scratch_path(spark, "matrix")
    )


BUILD_ABUNDANCE_MATRIX_SQL = f"""WITH {species_sql()}
SELECT clade_name, sample_id, sample_id || '_profile' AS column_name, coalesce(value, 0) AS relative_abundance
FROM (SELECT DISTINCT clade_name FROM means) CROSS JOIN (SELECT DISTINCT sample_id FROM means)
LEFT JOIN means USING (clade_name, sample_id)"""


def species_observations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per species and sample, for samples with a known condition."""
    return community.export_observations(
        spark, *profile_inputs(sf_dir), new_scratch_path(spark, "observations")
    )


SPECIES_OBSERVATIONS_SQL = (
    f"WITH {species_sql()} SELECT *, ln(1 + abundance) AS log_abundance FROM titled"
)


def sample_species_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one species abundance vector per sample."""
    return community.export_species_table(
        spark, table_path(sf_dir, "chunk_profiles"), new_scratch_path(spark, "vectors")
    )


SAMPLE_SPECIES_VECTORS_SQL = f"""WITH {species_sql()}
SELECT sample_id, list(abundance ORDER BY species) AS abundances, count(*) FILTER (abundance > 0)::INT AS n_present
FROM dense GROUP BY 1"""


def species_group_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of normalised abundance per species and condition."""
    return abundance.compute_species_summary(
        load_abundance(spark, sf_dir), load(spark, sf_dir, "run_manifest")
    )


SPECIES_GROUP_SUMMARY_SQL = f"WITH {species_sql()} SELECT * FROM summary"


def species_heatmap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the species heatmap cells, with samples ordered by condition and values clipped to the colour scale."""
    return community.export_heatmap(
        spark, *profile_inputs(sf_dir), new_scratch_path(spark, "heatmap")
    )


SPECIES_HEATMAP_SQL = f"""WITH {species_sql()}
SELECT species, sample_id, sample_title, dense_rank() OVER (ORDER BY sample_title NULLS LAST, sample_id) AS sample_pos,
       least(greatest(abundance, 0.003), 0.05) AS cell_value
FROM dense"""


def stream_sample_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Process all chunk profiles as a stream and return the final mean profile of each sample."""
    return stream_profiles(
        spark,
        table_path(sf_dir, "chunk_profiles"),
        new_scratch_path(spark, "profile-stream"),
    )


STREAM_SAMPLE_PROFILES_SQL = f"""WITH {species_sql()}
SELECT sample_id, clade_name, count(*) AS n_values, avg(relative_abundance) AS relative_abundance,
       max(written_at)::DATE AS latest_day
FROM valid GROUP BY ALL"""


def upsert_sample_profiles(
    spark: SparkSession, sf_dir: str, n_loads: int = 3
) -> DataFrame:
    """Upsert chunk profiles in time-based batches, keeping each chunk's latest file, and return the sample profiles."""
    chunk_profiles = load(spark, sf_dir, "chunk_profiles")
    profile_store = ProfileStore(spark, new_scratch_path(spark, "profile-store"))
    min_ts, max_ts = chunk_profiles.agg(
        F.min("written_at"), F.max("written_at")
    ).first()
    if min_ts is not None:
        batch_interval = (max_ts - min_ts) / n_loads + timedelta(seconds=1)
        bounds = [
            F.lit(str(min_ts + index * batch_interval)).cast("timestamp_ntz")
            for index in range(n_loads + 1)
        ]
        for start, end in zip(bounds, bounds[1:]):
            profile_store.apply(
                chunk_profiles.filter(
                    (F.col("written_at") >= start) & (F.col("written_at") < end)
                )
            )
    return profile_store.read()


UPSERT_SAMPLE_PROFILES_SQL = """WITH newest AS (
    SELECT * FROM chunk_profiles QUALIFY written_at = max(written_at) OVER (PARTITION BY sample_id, chunk)),
chunks AS (
    SELECT sample_id, chunk, clade_name, avg(DISTINCT relative_abundance) AS value
    FROM newest WHERE isfinite(relative_abundance) AND relative_abundance >= 0 GROUP BY ALL)
SELECT sample_id, clade_name, count(*) AS n_chunks, avg(value) AS relative_abundance FROM chunks GROUP BY ALL"""
