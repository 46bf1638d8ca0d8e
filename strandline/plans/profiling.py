"""Query plans for k-mer counting, marker gene matching and taxonomic profiling of reads."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.jobs import community, profiles
from strandline.operators import kmer_counts, read_sketches, taxonomy
from strandline.operators.annotation import ortholog_matcher
from strandline.plans.abundance import species_sql
from strandline.plans.reads import CLEANED_READS_SQL
from strandline.runtime import run_concurrently, new_scratch_path
from strandline.sources.tables import load, table_path
from strandline.streaming.reads import stream_species


def _kmers_sql(table: str, key: str) -> str:
    return f"""(
    SELECT {key}, least(stretch, reverse(translate(stretch, 'ACGT', 'TGCA'))) AS kmer
    FROM (SELECT {key}, unnest([upper(substr(seq, i, 21)) FOR i IN range(1, length(seq) - 19)]) AS stretch FROM {table})
    WHERE regexp_full_match(stretch, '[ACGT]+'))"""


def _hits_sql(reads: str) -> str:
    return f"""
shared AS (
    SELECT read_idx, sample_id, marker_id, clade_name, count(DISTINCT kmer) AS n_shared
    FROM {_kmers_sql(reads, "read_idx, sample_id")} JOIN {_kmers_sql("markers", "marker_id, clade_name")} USING (kmer)
    GROUP BY ALL),
hits AS (SELECT * FROM shared QUALIFY row_number() OVER (PARTITION BY read_idx ORDER BY -n_shared, marker_id) = 1),
weighted AS (
    SELECT * FROM hits
    JOIN (SELECT clade_name, 1 / sum(length(seq)) AS weight FROM markers GROUP BY 1) USING (clade_name)
    JOIN (SELECT read_idx, (row_number() OVER (PARTITION BY sample_id ORDER BY read_idx) - 1) // 1000000 AS chunk
          FROM {reads}) USING (read_idx)),
percents AS (
    SELECT *, string_split(clade_name, '|') AS parts,
           100 * weight / sum(weight) OVER (PARTITION BY sample_id, chunk) AS share
    FROM weighted),
profiled AS (
    SELECT sample_id, chunk, array_to_string(parts[1:depth], '|') AS clade_name, sum(share) AS relative_abundance
    FROM (SELECT *, generate_subscripts(parts, 1) AS depth FROM percents) GROUP BY 1, 2, 3)"""


def count_kmers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each sample's solid 21-mers (those seen more than once), which form its assembly graph edges."""
    return kmer_counts.count_solid_kmers(load(spark, sf_dir, "seq_reads"))


_KMER_COUNTS = f"SELECT sample_id, kmer, count(*) AS n FROM {_kmers_sql('seq_reads', 'sample_id')} GROUP BY ALL"
COUNT_KMERS_SQL = f"{_KMER_COUNTS} HAVING n > 1"


def kmer_spectrum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each sample's 21-mer frequency spectrum to assess sequencing depth and errors before assembly."""
    return kmer_counts.kmer_spectrum(load(spark, sf_dir, "seq_reads"))


KMER_SPECTRUM_SQL = f"SELECT sample_id, n AS multiplicity, count(*) AS n_kmers FROM ({_KMER_COUNTS}) GROUP BY ALL"


def approx_distinct_kmers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct 21-mers per sample, for sizing its assembly."""
    return read_sketches.estimate_distinct_kmers(load(spark, sf_dir, "seq_reads"))


def marker_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the best-matching marker gene for each read."""
    return taxonomy.find_marker_hits(
        load(spark, sf_dir, "seq_reads"), load(spark, sf_dir, "markers")
    )


MARKER_HITS_SQL = f"WITH {_hits_sql('seq_reads')} SELECT * FROM hits"


def indexed_marker_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each read's best-matching marker via a persisted index, as used for catalogues too large to broadcast."""
    reads = load(spark, sf_dir, "seq_reads")
    markers = load(spark, sf_dir, "markers")
    return taxonomy.find_marker_hits(
        reads, markers, index_folder=new_scratch_path(spark, "marker-index")
    )


INDEXED_MARKER_HITS_SQL = MARKER_HITS_SQL


def catalogue_search_effort(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the shards and postings scanned by the indexed marker and ortholog searches, for job sizing."""

    def measure_search_effort(
        prepare: Callable, catalogue_table: str, query_table: str
    ) -> DataFrame:
        matcher = prepare(
            load(spark, sf_dir, catalogue_table),
            index_folder=new_scratch_path(spark, "index"),
        )
        return matcher.effort(load(spark, sf_dir, query_table)).select(
            F.lit(catalogue_table).alias("catalogue"), "*"
        )

    searches = [
        (taxonomy.marker_matcher, "markers", "seq_reads"),
        (ortholog_matcher, "orthologs", "proteins"),
    ]
    return DataFrame.union(
        *run_concurrently(
            spark, *[partial(measure_search_effort, *search) for search in searches]
        )
    )


def _read_and_marker_paths(sf_dir: str) -> tuple[str, str]:
    return table_path(sf_dir, "seq_reads"), table_path(sf_dir, "markers")


def profile_taxa(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute relative abundance (percent) at all seven taxonomic ranks for each chunk of reads."""
    return profiles.profile_taxa(
        spark, *_read_and_marker_paths(sf_dir), new_scratch_path(spark, "profiles")
    )


PROFILE_TAXA_SQL = f"WITH {_hits_sql('seq_reads')} SELECT * FROM profiled"


def supported_species_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each sample's species by the trimmed mean depth of their species-specific markers.

    This prevents spurious hits to a single gene from producing a false-positive species call.
    """
    output_path = new_scratch_path(spark, "species")
    index_path = new_scratch_path(spark, "marker-index")
    return profiles.profile_species(
        spark, *_read_and_marker_paths(sf_dir), output_path, index_folder=index_path
    )


_MARKER_SPECIFICITY = f"""WITH owned AS (
    SELECT DISTINCT marker_id, kmer, count(DISTINCT clade_name) OVER (PARTITION BY kmer) AS n_clades
    FROM {_kmers_sql("markers", "marker_id, clade_name")})
SELECT marker_id, clade_name, length(seq) AS n_bases, count(kmer) AS n_kmers,
       count(*) FILTER (n_clades > 1) AS n_foreign, 1 - n_foreign / nullif(n_kmers, 0) AS specificity
FROM markers LEFT JOIN owned USING (marker_id) GROUP BY 1, 2, 3"""
SUPPORTED_SPECIES_PROFILE_SQL = f"""WITH {_hits_sql("seq_reads")},
judged AS (SELECT *, n_kmers > 0 AND 5 * n_foreign <= n_kmers AS is_specific FROM ({_MARKER_SPECIFICITY})),
grid AS (
    SELECT sample_id, clade_name, is_specific, n_bases, coalesce(n, 0) AS n
    FROM (SELECT DISTINCT sample_id, clade_name FROM hits) JOIN judged USING (clade_name)
    LEFT JOIN (SELECT sample_id, marker_id, count(*) AS n FROM hits GROUP BY ALL) USING (sample_id, marker_id)),
species AS (
    SELECT sample_id, clade_name, count(*) FILTER (is_specific) AS n_markers,
           count(*) FILTER (is_specific AND n > 0) AS n_markers_hit, sum(if(is_specific, n, 0))::BIGINT AS n_reads,
           sum(if(is_specific, 0, n))::BIGINT AS n_ambiguous,
           list_sort(list(n / n_bases) FILTER (is_specific)) AS depths
    FROM grid GROUP BY 1, 2),
measured AS (
    SELECT * EXCLUDE (depths), coalesce(list_avg(depths[n_markers // 5 + 1:n_markers - n_markers // 5]), 0) AS depth,
           depth > 0 AND 2 * n_markers_hit >= n_markers AS is_supported
    FROM species)
SELECT *, if(is_supported, 100 * depth / sum(depth) FILTER (is_supported) OVER (PARTITION BY sample_id), 0)
    AS relative_abundance
FROM measured"""


def stream_species_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Process all reads as a stream and return each sample's final species profile."""
    return stream_species(
        spark,
        *_read_and_marker_paths(sf_dir),
        new_scratch_path(spark, "species-stream"),
    )


STREAM_SPECIES_HITS_SQL = f"""WITH {_hits_sql("seq_reads")}
SELECT sample_id, clade_name, count(*) AS n_reads,
       100 * sum(weight) / sum(sum(weight)) OVER (PARTITION BY sample_id) AS relative_abundance
FROM weighted GROUP BY 1, 2"""


def community_analysis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the end-to-end community workflow, from raw reads to species abundance per condition."""
    input_paths = *_read_and_marker_paths(sf_dir), table_path(sf_dir, "run_manifest")
    return community.community_workflow(
        spark, *input_paths, new_scratch_path(spark, "community")
    )


COMMUNITY_ANALYSIS_SQL = f"WITH {CLEANED_READS_SQL}, {_hits_sql('cleaned')}, {species_sql('profiled')} FROM summary"
