"""Input table schemas and a common reader for all supported formats."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.runtime import run_concurrently, repartition_scan
from strandline.sources import blocked_fastq, fasta, fastq, matrices, profiles
from strandline.sources.delimited import read_delimited
from strandline.sources.versions import resolve

TABLE_SCHEMAS = {
    "run_manifest": (
        "run_accession string, sample_title string, submitted_ftp string, fastq_ftp string, study_accession string"
    ),
    "seq_reads": "read_idx long, sample_id string, read_id string, seq string, qual string, sequenced_at timestamp_ntz",
    "deep_reads": "read_idx long, sample_id string, seq string, qual string",
    "chunk_profiles": (
        "sample_id string, chunk long, clade_name string, ncbi_tax_id string, relative_abundance double, "
        "additional_species string, written_at timestamp_ntz"
    ),
    "contigs": "contig_id long, sample_id string, chunk long, contig_name string, seq string",
    "proteins": "protein_id long, sample_id string, chunk long, protein_name string, seq string",
    "markers": "marker_id long, clade_name string, seq string",
    "orthologs": "ortholog_id long, seq string, function_name string, pathways array<string>",
    "variant_summary": (
        "row_id long, allele_id long, variant_type string, variant_name string, gene_id long, gene_symbol string, "
        "clinical_significance string, phenotype_list string, origin_simple string, genome_build string, "
        "chromosome string, position_vcf long, number_submitters int, reference_allele string, "
        "alternate_allele string, reference_allele_vcf string, alternate_allele_vcf string, oncogenicity string, "
        "oncogenicity_scvs string"
    ),
    "holdout_scores": "case_id long, model_name string, true_label int, score double",
}

# Maps ClinVar variant summary headers to column names, so downloads can be read without preprocessing.
CLINVAR_HEADINGS = {
    "#AlleleID": "allele_id",
    "Type": "variant_type",
    "Name": "variant_name",
    "GeneID": "gene_id",
    "GeneSymbol": "gene_symbol",
    "ClinicalSignificance": "clinical_significance",
    "PhenotypeList": "phenotype_list",
    "OriginSimple": "origin_simple",
    "Assembly": "genome_build",
    "Chromosome": "chromosome",
    "ReferenceAllele": "reference_allele",
    "AlternateAllele": "alternate_allele",
    "NumberSubmitters": "number_submitters",
    "PositionVCF": "position_vcf",
    "ReferenceAlleleVCF": "reference_allele_vcf",
    "AlternateAlleleVCF": "alternate_allele_vcf",
    "Oncogenicity": "oncogenicity",
    "SCVsForAggregateOncogenicityClassification": "oncogenicity_scvs",
}

# Variant files have no row ID column, and exported subsets omit two columns.
# A single-study manifest may omit the study accession.
_TEXT_LAYOUTS = {
    "variant_summary": {
        "headings": CLINVAR_HEADINGS,
        "position": "row_id",
        "optional": ("reference_allele", "alternate_allele"),
    },
    "run_manifest": {"optional": ("study_accession",)},
}
_DELIMITED = {
    "tsv": {"separator": "\t"},
    "csv": {"separator": ","},
    "multiline-tsv": {"separator": "\t", "multiline": True},
    "multiline-csv": {"separator": ",", "multiline": True},
}
_FOLDER_READERS = {
    ("seq_reads", "fastq"): fastq.read_fastq,
    ("seq_reads", "any-fastq"): partial(fastq.read_fastq, with_plain=True),
    ("seq_reads", "blocked-fastq"): blocked_fastq.read_blocked_fastq,
    ("seq_reads", "records"): fastq.read_ingested,
    ("contigs", "fasta"): fasta.read_contigs,
    ("proteins", "fasta"): fasta.read_proteins,
    ("chunk_profiles", "profiles"): profiles.read_chunk_profiles,
    ("chunk_profiles", "matrices"): matrices.read_matrix_profiles,
}
_FORMATS = {
    "parquet",
    *_DELIMITED,
    *(source_format for _, source_format in _FOLDER_READERS),
}
# Sequences are processed per character, so even small files benefit from repartitioning across all cores.
_SEQUENCE_TABLES = {"seq_reads", "deep_reads", "contigs", "proteins"}


def table_path(folder: str, table: str) -> str:
    """Return the path of a table in a study folder."""
    return f"{folder}/{table}.parquet"


def _resolve_source(spark: SparkSession, source: str) -> tuple[str, str]:
    source_format, _, path = source.partition(":")
    return (
        (source_format, resolve(spark, path))
        if source_format in _FORMATS
        else ("parquet", resolve(spark, source))
    )


def source_digest(spark: SparkSession, source: str) -> int | None:
    """Hash the source's file metadata to detect added, removed or rewritten files without reading their contents."""
    files = spark.read.format("binaryFile").load(
        _resolve_source(spark, source)[1], recursiveFileLookup=True
    )
    return files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def read_table(spark: SparkSession, table: str, source: str) -> DataFrame:
    """Read a table from a `[format:]path` source.

    All tables support `parquet` (the default), `tsv` and `csv`, plus `multiline-tsv` and `multiline-csv` for fields
    with line breaks. Reads also support folders of `fastq` (gzipped), `any-fastq` (gzipped or uncompressed) or
    `blocked-fastq` files, and tables of ingested `records`. Contigs and proteins support folders of `fasta` files.
    Chunk profiles support folders of `profiles` or merged `matrices`.
    """
    source_format, path = _resolve_source(spark, source)
    if source_format == "parquet":
        df = spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)
    elif source_format in _DELIMITED:
        df = read_delimited(
            spark,
            path,
            TABLE_SCHEMAS[table],
            **_DELIMITED[source_format],
            **_TEXT_LAYOUTS.get(table, {}),
        )
    elif (table, source_format) in _FOLDER_READERS:
        df = _FOLDER_READERS[table, source_format](spark, path)
    else:
        raise ValueError(f"{table} cannot be read from {source_format} files")
    return repartition_scan(df) if table in _SEQUENCE_TABLES else df


def load(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Load a table from a study folder."""
    return read_table(spark, table, table_path(folder, table))


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back, so downstream steps do not recompute it."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store_all(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write tables concurrently to `<folder>/<name>` using `store`, and return them by name."""
    spark = next(iter(tables.values())).sparkSession
    stored = run_concurrently(
        spark, *[partial(store, df, f"{folder}/{name}") for name, df in tables.items()]
    )
    return dict(zip(tables, stored))
