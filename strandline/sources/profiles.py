"""Read and write taxonomic profiles: `#` header lines, then tab-separated clade, taxonomy ID and percent abundance."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.functions.values import parse_decimal
from strandline.sources import text_files

SUFFIX = "_profile.txt"


def _read(spark: SparkSession, folder: str) -> DataFrame:
    lines = text_files.scan_text(spark, folder, [SUFFIX])
    fields = F.split("value", "\t")
    return lines.filter(
        (F.col("value") != "") & ~F.col("value").startswith("#")
    ).select(
        text_files.scanned_file_name().alias("file_name"),
        fields[0].alias("clade_name"),
        parse_decimal(F.get(fields, 2)).alias("relative_abundance"),
    )


def read_chunk_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Read all data rows from `<sample>_chunk_<n>_profile.txt` files. Unparsable abundances are null."""
    file_name = F.col("file_name")
    sample_id = text_files.extract_sample_id(file_name, text_files.CHUNK_MARK)
    chunk = text_files.extract_chunk_number(file_name)
    df = _read(spark, folder).filter(file_name.contains(text_files.CHUNK_MARK))
    return df.select(
        sample_id.alias("sample_id"),
        chunk.alias("chunk"),
        "clade_name",
        "relative_abundance",
    )


def read_sample_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Read all data rows from `<sample>_profile.txt` files."""
    sample_id = text_files.extract_sample_id(F.col("file_name"), SUFFIX)
    return _read(spark, folder).select(
        sample_id.alias("sample_id"), "clade_name", "relative_abundance"
    )


def _write(profiles: DataFrame, folder: str, stem: Column, description: str) -> None:
    header = F.concat(
        F.lit(f"#strandline taxonomic profile\n#{description}\n#SampleID\t"),
        stem,
        F.lit("\n#clade_name\tNCBI_tax_id\trelative_abundance"),
    )
    line = F.concat(
        "clade_name", F.lit("\t0\t"), F.col("relative_abundance").cast("string")
    )
    text_files.write_files(
        profiles, folder, stem, SUFFIX, ["clade_name"], line, header, in_one_part=True
    )


def write_chunk_profiles(profiles: DataFrame, folder: str) -> None:
    """Write one file per sample and chunk. A row with a null clade represents a chunk with no detected clades."""
    _write(
        profiles, folder, text_files.chunk_stem(), "percent abundance from marker hits"
    )


def write_sample_profiles(profiles: DataFrame, folder: str) -> None:
    """Write one file per sample."""
    _write(
        profiles,
        folder,
        text_files.sample_stem(),
        "percent abundance, mean over chunks",
    )
