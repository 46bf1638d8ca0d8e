"""Read and write FASTA files. Each record is a `>` header line followed by a line-wrapped sequence."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strandline.sources import filesystem, text_files

CONTIG_SUFFIX = ".contigs.fa"
PROTEIN_SUFFIX = ".faa"
# Name of the contigs file in each assembler output folder.
ASSEMBLY_FILE = "final.contigs.fa"
LINE_WIDTH = 60
# Starting ID for records without an explicit one, well above any ID parsed from a header.
FIRST_GENERATED_ID = 1 << 62
_ID_TAG = "id="


def _scan_records(
    spark: SparkSession,
    folder: str,
    suffixes: Sequence[str],
    nested_name: str | None = None,
) -> DataFrame:
    """Return one row per record. Files are split across tasks at record boundaries."""
    reader = spark.read.format("text").option("lineSep", "\n>")
    return text_files.scan_files(spark, reader, folder, suffixes, nested_name).filter(
        F.col("value").rlike(r"\S")
    )


def _parse_header_and_seq() -> tuple[Column, Column]:
    """Return the header and `seq` (null if empty). The line separator consumes `>` in all but a file's first header."""
    parts = F.split(F.replace("value", F.lit("\r")), "\n", 2)
    return parts[0], F.nullif(F.replace(F.get(parts, 1), F.lit("\n")), F.lit("")).alias(
        "seq"
    )


def _parse_sample_and_chunk(stem: Column) -> list[Column]:
    """Parse the sample ID and chunk number from `<sample>` or `<sample>_chunk_<n>`."""
    sample_id = text_files.extract_sample_id(stem, text_files.CHUNK_MARK)
    return [
        sample_id.alias("sample_id"),
        F.coalesce(text_files.extract_chunk_number(stem), F.lit(0)).alias("chunk"),
    ]


def _parse_records(scan: DataFrame, kind: str) -> DataFrame:
    """Parse records into `<kind>_id`, `sample_id`, `chunk`, `<kind>_name` and `seq`.

    Files are named `<sample>.*` or `<sample>_chunk_<n>*`; for an ASSEMBLY_FILE, the folder name is used instead.
    IDs written by `build_header_with_id` are preserved. Other headers may not be unique, so their records get
    sequential IDs in file order.
    """
    file_name, (header, seq) = text_files.scanned_file_name(), _parse_header_and_seq()
    stem = F.regexp_replace(file_name, rf"\..*?(?={text_files.CHUNK_MARK}|$)", "")
    stem = F.when(
        file_name == ASSEMBLY_FILE, text_files.scanned_folder_name()
    ).otherwise(stem)
    header = F.regexp_replace(header, "^>", "")
    header_id = F.regexp_extract(header, rf"^{_ID_TAG}(-?\d+)(?: |$)", 1).try_cast(
        "long"
    )
    record_id, observation = header_id, Observation()
    observed = scan.observe(
        observation, F.bool_or(header_id.isNull()).alias("lacks_ids")
    )
    records = text_files.materialize_scan(
        observed, F.struct(stem.alias("stem"), file_name)
    )
    if observation.get["lacks_ids"]:
        records = text_files.add_row_numbers(records, "place", per_file=False)
        record_id = F.coalesce(header_id, FIRST_GENERATED_ID + F.col("place"))
    return records.select(
        record_id.alias(f"{kind}_id"),
        *_parse_sample_and_chunk(F.col("file_name.stem")),
        F.when(header_id.isNull(), header)
        .otherwise(F.regexp_replace(header, r"^\S+ ?", ""))
        .alias(f"{kind}_name"),
        seq,
    )


def read_contigs(spark: SparkSession, folder: str) -> DataFrame:
    """Read contigs from a folder's `.fa`, `.fna` and `.fasta` files and from each subfolder's ASSEMBLY_FILE."""
    return _parse_records(
        _scan_records(spark, folder, [".fa", ".fna", ".fasta"], ASSEMBLY_FILE), "contig"
    )


def read_proteins(spark: SparkSession, folder: str) -> DataFrame:
    """Read proteins from a folder's `.faa` files."""
    return _parse_records(_scan_records(spark, folder, [PROTEIN_SUFFIX]), "protein")


def read_assemblies(spark: SparkSession, parent: str) -> DataFrame:
    """The records of every `<sample>_chunk_<n>/final.contigs.fa`, with their `folder` and `record_no` from 1."""
    folder = text_files.scanned_folder_name()
    scan = _scan_records(spark, parent, [f"/{ASSEMBLY_FILE}"], ASSEMBLY_FILE).filter(
        folder.contains(text_files.CHUNK_MARK)
    )
    records = text_files.with_row_position(
        scan, "record_no", file_name=folder
    ).withColumnRenamed("file_name", "folder")
    header, seq = _parse_header_and_seq()
    name = F.when(
        F.col("record_no") == 1, F.regexp_replace(header, "^>", "")
    ).otherwise(header)
    return records.select(
        "folder",
        *_parse_sample_and_chunk(F.col("folder")),
        "record_no",
        name.alias("contig_name"),
        seq,
    )


def list_assembly_folders(spark: SparkSession, parent: str) -> DataFrame:
    """List folders matching the assembly naming pattern, including empty ones, with their sample and chunk."""
    names = [
        path.rpartition("/")[2]
        for path in filesystem.matching(
            spark, f"{parent}/*{text_files.CHUNK_MARK}*[0-9]"
        )
    ]
    folders = spark.createDataFrame(pa.table({"folder": pa.array(names, pa.string())}))
    return folders.select("folder", *_parse_sample_and_chunk(F.col("folder")))


def build_header_with_id(id_column: str, description: Column | str) -> Column:
    """Build a header that embeds the record ID so `read_contigs` and `read_proteins` can recover it."""
    return F.concat(F.lit(_ID_TAG), id_column, F.lit(" "), description)


def format_record(header: Column) -> Column:
    """Format a FASTA record from `header` and the line-wrapped `seq` column."""
    wrapped = F.regexp_extract_all("seq", F.lit(f"(?s).{{1,{LINE_WIDTH}}}"), 0)
    return F.concat_ws("\n", F.concat(F.lit(">"), header), wrapped)


def write_fasta(
    df: DataFrame, folder: str, suffix: str, header: Column, order_by: Sequence[str]
) -> None:
    """Write `header` and `seq` as FASTA, one file per sample, or per sample and chunk if `df` has a `chunk` column."""
    text_files.write_by_sample(df, folder, order_by, suffix, format_record(header))
