"""Plans for assembly, gene prediction, functional annotation and pathway analysis."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.jobs import functional as jobs
from strandline.operators import annotation, assembly, domains, genes
from strandline.runtime import run_concurrently, new_scratch_path
from strandline.sources.tables import load, table_path


def assemble_contigs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assemble each sample and return the contigs of at least 500 bases, also writing them as FASTA."""
    contigs = jobs.assemble_contigs(
        spark, table_path(sf_dir, "seq_reads"), new_scratch_path(spark, "assembly")
    )
    return contigs.select("sample_id", "seq", "n_bases")


def assemble_with_error_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assemble longer contigs by removing the graph tips and bubbles caused by sequencing errors."""
    reads_path = table_path(sf_dir, "seq_reads")
    output_dir = new_scratch_path(spark, "assembly")
    contigs = jobs.assemble_contigs(spark, reads_path, output_dir, cleaning_passes=3)
    return contigs.select("sample_id", "contig_id", "seq", "n_bases", "mean_depth")


def deep_assembly_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare assembly statistics with and without error removal for deeply sequenced samples."""
    reads = load(spark, sf_dir, "deep_reads")

    def compute_stats(n_passes: int) -> DataFrame:
        contigs = assembly.assemble(reads, cleaning_passes=n_passes)
        return assembly.assembly_stats(contigs).withColumn(
            "cleaning_passes", F.lit(n_passes)
        )

    return DataFrame.unionByName(
        *run_concurrently(spark, partial(compute_stats, 0), partial(compute_stats, 3))
    )


def assembly_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-sample assembly statistics: contig count, total length, longest contig, N50 and GC content."""
    return assembly.assembly_stats(load(spark, sf_dir, "contigs"))


ASSEMBLY_STATS_SQL = """WITH ranked AS (
    SELECT sample_id, seq, length(seq) AS n, row_number() OVER longest_first AS place,
           2 * sum(length(seq)) OVER longest_first >= sum(length(seq)) OVER (PARTITION BY sample_id) AS past_half
    FROM contigs WHERE length(seq) >= 500
    WINDOW longest_first AS (PARTITION BY sample_id ORDER BY length(seq) DESC, contig_id))
SELECT sample_id, count(*) AS n_contigs, sum(n)::BIGINT AS n_bases, max(n) AS max_length,
       max(n) FILTER (past_half) AS n50, min(place) FILTER (past_half) AS l50,
       sum(length(regexp_replace(seq, '[^GCgc]', '', 'g'))) / sum(n) AS gc_share
FROM ranked GROUP BY 1"""


def samples_without_contigs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sequenced samples that gene prediction must skip because they have no contigs."""
    return assembly.samples_without_contigs(
        load(spark, sf_dir, "seq_reads"), load(spark, sf_dir, "contigs")
    )


SAMPLES_WITHOUT_CONTIGS_SQL = """
SELECT sample_id, count(*) AS n_reads FROM seq_reads
WHERE sample_id NOT IN (SELECT sample_id FROM contigs WHERE seq <> '') GROUP BY 1"""


def find_orfs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each contig's open reading frames (ORFs) in all six frames, with their nucleotide sequences."""
    orfs = genes.find_orfs(load(spark, sf_dir, "contigs"), ["contig_id", "sample_id"])
    return orfs.select(
        "contig_id", "strand", "start_pos", "end_pos", "frame", "sample_id", "seq"
    )


FIND_ORFS_SQL = """WITH strands AS (
    SELECT contig_id, sample_id, length(seq) AS n, unnest(['+', '-']) AS strand,
           unnest([upper(seq), reverse(translate(upper(seq), 'ACGT', 'TGCA'))]) AS bases
    FROM contigs),
frames AS (
    SELECT contig_id, strand, frame, regexp_extract_all(substr(bases, frame + 1), '...') AS triplets
    FROM strands, (VALUES (0), (1), (2)) AS phases (frame)),
codons AS (
    SELECT contig_id, strand, frame, 3 * generate_subscripts(triplets, 1) + frame AS last, unnest(triplets) AS codon
    FROM frames),
spans AS (
    SELECT contig_id, strand, frame, min(starts.last) - 2 AS first, stops.last
    FROM (FROM codons WHERE codon = 'ATG') starts
    ASOF JOIN (FROM codons WHERE codon IN ('TAA', 'TAG', 'TGA')) stops (c, s, f, last)
         ON contig_id = c AND strand = s AND frame = f AND starts.last < stops.last
    GROUP BY ALL)
SELECT contig_id, strand, if(strand = '+', first, n + 1 - last) AS start_pos,
       if(strand = '+', last, n + 1 - first) AS end_pos, frame, sample_id, bases[first:last] AS seq
FROM spans JOIN strands USING (contig_id, strand) WHERE last - first + 1 >= 90"""


def _peptides_sql(table: str, key: str) -> str:
    return f"""(
    SELECT DISTINCT * FROM (
        SELECT {key}, unnest([upper(substr(seq, i, 5)) FOR i IN range(1, length(seq) - 3)]) AS kmer FROM {table})
    WHERE regexp_full_match(kmer, '[ACDEFGHIKLMNPQRSTVWY]+'))"""


ORTHOLOG_MATCHES_SQL = f"""
shared AS (
    SELECT protein_id, sample_id, ortholog_id, count(*) AS n_shared
    FROM {_peptides_sql("proteins", "protein_id, sample_id")}
    JOIN {_peptides_sql("orthologs", "ortholog_id")} USING (kmer)
    GROUP BY ALL),
matches AS (
    SELECT * FROM shared JOIN orthologs USING (ortholog_id)
    QUALIFY row_number() OVER (PARTITION BY protein_id ORDER BY -n_shared, ortholog_id) = 1),
members AS (SELECT ortholog_id, unnest(list_distinct(pathways)) AS pathway FROM orthologs),
titled AS (SELECT * FROM matches JOIN run_manifest ON run_accession = sample_id WHERE sample_title IS NOT NULL)"""


def indexed_protein_annotations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each protein's best ortholog match using the on-disk index meant for catalogues too large to broadcast."""
    proteins = load(spark, sf_dir, "proteins").drop("protein_name")
    orthologs = load(spark, sf_dir, "orthologs")
    return annotation.annotate(
        proteins, orthologs, index_folder=new_scratch_path(spark, "ortholog-index")
    )


INDEXED_PROTEIN_ANNOTATIONS_SQL = f"""WITH {ORTHOLOG_MATCHES_SQL}
SELECT protein_id, proteins.sample_id, chunk, ortholog_id, coalesce(n_shared, 0) AS n_shared, function_name
FROM proteins LEFT JOIN matches USING (protein_id)"""


def protein_domains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Locate all ortholog domains in each protein, so that fusion genes are annotated with all their functions."""
    return domains.find_protein_domains(
        load(spark, sf_dir, "proteins"), load(spark, sf_dir, "orthologs")
    )


PROTEIN_DOMAINS_SQL = f"""WITH RECURSIVE unmasked AS (
    SELECT protein_id, 1 AS domain_no, ortholog_id, pos, kmer
    FROM (SELECT *, unnest(range(1, length(seq) - 3)) AS pos FROM proteins)
    JOIN {_peptides_sql("orthologs", "ortholog_id")} ON kmer = upper(substr(seq, pos, 5))
    UNION ALL
    SELECT protein_id, domain_no + 1, ortholog_id, pos, kmer FROM (
        SELECT *, dense_rank() OVER (PARTITION BY protein_id ORDER BY -n_shared, ortholog_id) AS place
        FROM (SELECT *, count(DISTINCT kmer) OVER (PARTITION BY protein_id, ortholog_id) AS n_shared FROM unmasked)
        WHERE n_shared >= 15)
    QUALIFY min(place) OVER (PARTITION BY protein_id ORDER BY pos RANGE BETWEEN 4 PRECEDING AND 4 FOLLOWING) > 1),
candidates AS (
    SELECT protein_id, domain_no, ortholog_id, count(DISTINCT kmer) AS n_shared,
           min(pos) AS start_pos, max(pos) + 4 AS end_pos
    FROM unmasked GROUP BY ALL HAVING n_shared >= 15)
SELECT protein_id, sample_id, domain_no, ortholog_id, function_name, n_shared, start_pos, end_pos
FROM candidates JOIN proteins USING (protein_id) JOIN orthologs USING (ortholog_id)
QUALIFY row_number() OVER (PARTITION BY protein_id, domain_no ORDER BY -n_shared, ortholog_id) = 1"""


def fused_functions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count pairs of functions that are adjacent within a protein, which suggests a functional association."""
    return domains.count_function_fusions(protein_domains(spark, sf_dir))


FUSED_FUNCTIONS_SQL = f"""WITH pairs AS (
    SELECT *, lead(function_name) OVER along AS next_function FROM ({PROTEIN_DOMAINS_SQL})
    WINDOW along AS (PARTITION BY protein_id ORDER BY start_pos + end_pos, domain_no))
SELECT function_name, next_function, count(DISTINCT protein_id) AS n_proteins, count(DISTINCT sample_id) AS n_samples
FROM pairs WHERE function_name <> next_function GROUP BY ALL"""


def _load_counts_and_orthologs(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    orthologs = load(spark, sf_dir, "orthologs")
    return (
        annotation.ortholog_counts(
            annotation.match_orthologs(load(spark, sf_dir, "proteins"), orthologs)
        ),
        orthologs,
    )


def function_share_by_group(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each function's share of a sample's annotated proteins, averaged per condition."""
    return annotation.function_shares(
        *_load_counts_and_orthologs(spark, sf_dir), load(spark, sf_dir, "run_manifest")
    )


FUNCTION_SHARE_BY_GROUP_SQL = f"""WITH {ORTHOLOG_MATCHES_SQL},
counts AS (
    SELECT sample_id, sample_title, function_name, count(*) AS n
    FROM titled WHERE function_name IS NOT NULL GROUP BY ALL)
SELECT function_name, sample_title, count(*) AS n_samples, sum(coalesce(n, 0))::BIGINT AS n_proteins,
       avg(coalesce(n, 0) / n_all) AS mean_share, stddev_samp(coalesce(n, 0) / n_all) AS sd_share
FROM (SELECT sample_id, sample_title, sum(n) AS n_all FROM counts GROUP BY ALL)
CROSS JOIN (SELECT DISTINCT function_name FROM counts)
LEFT JOIN counts USING (sample_id, sample_title, function_name) GROUP BY ALL"""


def function_anova(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run an ANOVA per gene function to test whether its share differs between conditions."""
    return annotation.function_anova(
        *_load_counts_and_orthologs(spark, sf_dir), load(spark, sf_dir, "run_manifest")
    )


def pathway_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the protein count and pathway coverage for each sample and pathway."""
    return annotation.pathway_counts(*_load_counts_and_orthologs(spark, sf_dir))


PATHWAY_COUNTS_SQL = f"""WITH {ORTHOLOG_MATCHES_SQL}
SELECT sample_id, pathway, count(*) AS n_proteins, count(DISTINCT ortholog_id) AS n_orthologs,
       n_orthologs / max(n_known) AS coverage
FROM matches JOIN (SELECT *, count(*) OVER (PARTITION BY pathway) AS n_known FROM members) USING (ortholog_id)
GROUP BY 1, 2"""


def pathway_network(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a pathway network per condition, with edges between pathways that share annotated proteins."""
    return annotation.pathway_network(
        *_load_counts_and_orthologs(spark, sf_dir), load(spark, sf_dir, "run_manifest")
    )


PATHWAY_NETWORK_SQL = f"""WITH {ORTHOLOG_MATCHES_SQL},
roles AS (
    SELECT *, count(*) OVER (PARTITION BY sample_title, pathway) AS size FROM titled JOIN members USING (ortholog_id))
SELECT a.sample_title, a.pathway AS pathway_a, b.pathway AS pathway_b, count(*) AS n_proteins,
       count(DISTINCT a.ortholog_id) AS n_orthologs, count(DISTINCT a.sample_id) AS n_samples,
       max(a.size) AS n_proteins_a, max(b.size) AS n_proteins_b,
       n_proteins / (n_proteins_a + n_proteins_b - n_proteins) AS jaccard
FROM roles a JOIN roles b ON a.protein_id = b.protein_id AND a.pathway < b.pathway GROUP BY 1, 2, 3"""


def functional_analysis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the end-to-end functional workflow, from raw reads through contigs and proteins to functions per sample."""
    input_paths = table_path(sf_dir, "seq_reads"), table_path(sf_dir, "orthologs")
    return jobs.functional_workflow(
        spark, *input_paths, new_scratch_path(spark, "functional")
    )


def species_functions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attribute gene functions to species per condition, using marker hits on contigs assembled from raw reads."""
    input_paths = [
        table_path(sf_dir, table)
        for table in ("seq_reads", "markers", "orthologs", "run_manifest")
    ]
    return jobs.find_species_functions(
        spark, *input_paths, new_scratch_path(spark, "species-functions")
    )


def function_abundance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute gene function abundance per sample, weighting assembled genes by the reads mapped to their contigs."""
    input_paths = [
        table_path(sf_dir, table)
        for table in ("seq_reads", "orthologs", "run_manifest")
    ]
    return jobs.quantify_functions(
        spark, *input_paths, new_scratch_path(spark, "function-abundance")
    )
