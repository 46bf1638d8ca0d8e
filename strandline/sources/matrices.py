"""Read and write wide-format TSV abundance tables. Within Spark, the data stays in long format."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.functions.values import parse_decimal
from strandline.operators.joins import to_dense_rows, skew_safe_join
from strandline.runtime import materialize, get_shuffle_partitions
from strandline.sources import text_files

COLUMN_SUFFIX = "_profile"


def read_abundance_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's clade-by-sample matrices and unpivot to one row per cell. Sample columns can vary by file.

    A file's header is its first line that is neither empty nor a `#` comment. Sample columns have `profile`
    in their name. Cells that are unparsable, or missing from a short line, are null.
    """
    lines = text_files.with_row_position(
        text_files.scan_text(spark, folder, lineSep="\n"), "line_no"
    )
    lines = lines.filter((F.col("value") != "") & ~F.col("value").startswith("#"))
    headers = lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_no"),
        F.min_by("value", "line_no").alias("header"),
    )
    # Repartition to avoid skew: Spark packs the largest files into the same task, and wide lines are costly to parse.
    repartitioned = lines.repartition(
        get_shuffle_partitions(spark), "file_name", "line_no"
    )
    body = skew_safe_join(repartitioned, headers, ["file_name"]).filter(
        F.col("line_no") > F.col("header_no")
    )
    fields = F.arrays_zip(
        F.split("header", "\t").alias("heading"), F.split("value", "\t").alias("text")
    )
    clade = F.substring_index("value", "\t", 1).alias("clade_name")
    return (
        body.select("file_name", "line_no", clade, fields.alias("fields"))
        .select(
            "file_name",
            "line_no",
            "clade_name",
            F.posexplode_outer("fields").alias("index", "field"),
        )
        .filter((F.col("index") > 0) & F.col("field.heading").contains("profile"))
        .select(
            "file_name",
            "line_no",
            (F.col("index") + 1).alias("column_no"),
            F.substring_index("field.heading", "_", 1).alias("sample_id"),
            "clade_name",
            parse_decimal(F.col("field.text")).alias("relative_abundance"),
        )
    )


def read_matrix_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's matrices as chunk profiles, treating each of a sample's columns as a separate chunk."""
    chunk = F.xxhash64("file_name", "column_no").alias("chunk")
    return read_abundance_matrices(spark, folder).select(
        "sample_id", chunk, "clade_name", "relative_abundance"
    )


def _write_table(
    header: DataFrame, body: DataFrame, folder: str, stem: str, suffix: str
) -> None:
    """Write the header `line`, followed by the body lines sorted by `key`."""
    # Materialize to avoid building expensive wide lines twice, since the writer samples its input first.
    lines = materialize(body.unionByName(header, allowMissingColumns=True))
    text_files.write_files(lines, folder, F.lit(stem), suffix, ["key"], F.col("line"))


def _format_tsv_line(*fields: Column | str) -> Column:
    return F.concat_ws("\t", *fields).alias("line")


def write_abundance_matrix(profiles: DataFrame, folder: str) -> None:
    """Write `merged_abundance.txt` with one row per clade and one `<sample>_profile` column per sample.

    Every row includes all samples, with missing values filled with 0. Rows are distributed across tasks.
    """
    samples = profiles.select("sample_id").distinct()
    column_names = F.transform(
        F.sort_array(F.collect_list("sample_id")),
        lambda sample_id: F.concat(sample_id, F.lit(COLUMN_SUFFIX)),
    )
    cells = profiles.select("sample_id", "clade_name", "relative_abundance")
    abundances = F.array_join(
        F.col("cells.relative_abundance").cast("array<string>"), "\t", "0"
    )
    clades = to_dense_rows(cells, samples, ["clade_name"], "sample_id")
    body = clades.select(
        F.col("clade_name").alias("key"),
        _format_tsv_line("clade_name", F.lit("0"), abundances),
    )
    _write_table(
        samples.agg(_format_tsv_line(F.lit("clade_name\tNCBI_tax_id"), column_names)),
        body,
        folder,
        "merged_abundance",
        ".txt",
    )


def write_species_table(vectors: DataFrame, folder: str) -> None:
    """Write `species.abundance.tsv`: a line per sample, from its parallel arrays `species` and `abundances`."""
    header = vectors.limit(1).select(_format_tsv_line(F.lit("sample_id"), "species"))
    abundances = F.col("abundances").cast("array<string>")
    body = vectors.select(
        F.col("sample_id").alias("key"), _format_tsv_line("sample_id", abundances)
    )
    _write_table(header, body, folder, "species", ".abundance.tsv")
