"""Read and write folders of text files with keys encoded in the file names, as sequencing tools expect.

Readers accept plain files and entries named `file=<name>`, which represent the logical file `<name>`. Outputs of any
size use the latter layout: a folder `file=<name>` whose part files, concatenated in numeric order, form the file.
"""

import logging
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from strandline.operators.joins import skew_safe_join
from strandline.runtime import materialize, get_shuffle_partitions
from strandline.sources import filesystem

log = logging.getLogger(__name__)

CHUNK_MARK = "_chunk_"
NAME_TAG = "file="
_EMPTY_KEY = "%00"
# Outputs are intermediate files for downstream tools. Use the fastest gzip level to cut write time, and skip the
# hidden checksum files that Hadoop would otherwise write on a local disk, since no tool needs them.
_WRITING = {
    "maxRecordsPerFile": 0,
    "zlib.compress.level": "BEST_SPEED",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}
_PATH = "_metadata.file_path"


def escape_name(key: Column) -> Column:
    """Escape a key for use in a file name, percent-encoding anything that would split, hide or empty the name."""
    escaped = F.when(key == "", _EMPTY_KEY).otherwise(F.url_encode(key))
    for character, code in (("+", "%20"), (".", "%2E"), ("*", "%2A")):
        escaped = F.replace(escaped, F.lit(character), F.lit(code))
    return F.regexp_replace(escaped, "^_|_(?=chunk)", "%5F")


def unescape_name(name: Column) -> Column:
    """Decode a percent-encoded name. Names with invalid encoding are returned unchanged."""
    decoded = F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.coalesce(F.when(name.contains("%"), decoded), name)


def scanned_folder_name() -> Column:
    """Return the parent folder name of each scanned row's source file."""
    return unescape_name(F.substring_index(F.substring_index(_PATH, "/", -2), "/", 1))


def _is_part() -> Column:
    return F.substring_index(_PATH, "/", -2).startswith(NAME_TAG)


def scanned_file_name() -> Column:
    """Return the logical file name of each scanned row."""
    entry = F.when(_is_part(), scanned_folder_name()).otherwise(
        unescape_name(F.col("_metadata.file_name"))
    )
    return F.when(
        entry.startswith(NAME_TAG),
        unescape_name(F.substr(entry, F.lit(len(NAME_TAG) + 1))),
    ).otherwise(entry)


def scanned_part() -> Column:
    """Return each scanned row's part number, zero-padded for sorting, or null for a plain file."""
    part_number = F.substring_index(
        F.substring_index("_metadata.file_name", "-", 2), "-", -1
    )
    return F.when(_is_part(), F.lpad(part_number, 10, "0"))


def scan_files(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    suffixes: Sequence[str] = ("",),
    nested_name: str | None = None,
) -> DataFrame:
    """Load the files in `folder` that match one of `suffixes`, plus the file `nested_name` in each subfolder.

    Other files are never opened. Spark cannot read names that start with `_` or `.`, so those trigger a warning.
    """
    hidden_paths = filesystem.matching(spark, f"{folder}/[_.]*")
    if skipped := [
        path
        for path in hidden_paths
        if path.endswith(tuple(suffixes)) and not path.endswith("/_SUCCESS")
    ]:
        log.warning(
            "skipping %d hidden files such as %s; put %s before their names",
            len(skipped),
            skipped[0],
            NAME_TAG,
        )
    depth = filesystem.qualify_path(spark, folder).count("/") + 1
    entry, subentry = (F.substring_index(_PATH, "/", depth + level) for level in (1, 2))
    has_suffix = reduce(or_, [entry.endswith(suffix) for suffix in suffixes])
    path_filter = has_suffix & (
        (entry == F.col(_PATH)) | (subentry == F.col(_PATH)) & _is_part()
    )
    if nested_name:
        path_filter |= subentry.endswith(f"/{nested_name}")
    return reader.load(folder, recursiveFileLookup=True).filter(path_filter)


def scan_text(
    spark: SparkSession, folder: str, suffixes: Sequence[str] = ("",), **options: str
) -> DataFrame:
    """Read text files with `scan_files`, one row per line."""
    return scan_files(
        spark, spark.read.format("text").options(**options), folder, suffixes
    )


def line_separator_options(separator: bytes) -> dict[str, str]:
    """Return text reader options that use an arbitrary byte sequence as the line separator."""
    return {"lineSep": separator.decode("latin-1"), "encoding": "ISO-8859-1"}


def no_decompression_options(suffix: str) -> dict[str, str]:
    """Return text reader options that disable decompression for files with the given suffix."""
    config_key = "io.compress.passthrough.extension"
    # The Hadoop client bundled with Spark uses a shaded version of the config key.
    config_keys = config_key, f"org.apache.hadoop.shaded.{config_key}"
    return {
        "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec"
    } | dict.fromkeys(config_keys, suffix)


def extract_sample_id(file_name: Column, delimiter: str = ".") -> Column:
    """Extract the sample ID, which is the file name up to the first delimiter."""
    stem = F.substring_index(file_name, delimiter, 1)
    return F.when(stem == _EMPTY_KEY, "").otherwise(unescape_name(stem))


def extract_chunk_number(file_name: Column) -> Column:
    """Extract `<n>` from a file name starting with `<sample>_chunk_<n>`, or null if it does not match."""
    return F.regexp_extract(file_name, rf"{CHUNK_MARK}(-?\d+)", 1).try_cast("long")


def sample_stem() -> Column:
    """Return the `<sample>` file name stem for each row."""
    return escape_name(F.col("sample_id"))


def chunk_stem() -> Column:
    """Return the `<sample>_chunk_<n>` file name stem for each row."""
    return F.concat(sample_stem(), F.lit(CHUNK_MARK), F.col("chunk"))


def materialize_scan(scan_df: DataFrame, file_name: Column | None = None) -> DataFrame:
    """Materialize a file scan with `file_name` and the helper columns required by `add_row_numbers`.

    Input splits vary with the number of executors, so the scan is materialized once to keep row numbers consistent.
    """
    return materialize(
        scan_df.select(
            "*",
            (scanned_file_name() if file_name is None else file_name).alias(
                "file_name"
            ),
            F.coalesce(scanned_part(), F.xxhash64(_PATH).cast("string")).alias("_part"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.monotonically_increasing_id().alias("_id"),
        )
    )


def add_row_numbers(df: DataFrame, output_col: str, per_file: bool = True) -> DataFrame:
    """Number the rows from `materialize_scan`. Each split is numbered locally and offset by the preceding row count."""
    split_cols = ["file_name", "_part", "_start"]
    split_stats = df.groupBy(*split_cols).agg(
        F.max("_id").alias("_last_id"), F.count("*").alias("_n")
    )
    running_count = F.sum("_n").over(
        Window.partitionBy(*(["file_name"] if per_file else [])).orderBy(*split_cols)
    )
    offsets = split_stats.select(
        *split_cols, (running_count - F.col("_last_id")).alias("_shift")
    )
    data_cols = df.drop("_part", "_start", "_id").columns
    return skew_safe_join(df, offsets, split_cols).select(
        *data_cols, (F.col("_id") + F.col("_shift")).alias(output_col)
    )


def with_row_position(
    scan_df: DataFrame,
    output_col: str,
    per_file: bool = True,
    file_name: Column | None = None,
) -> DataFrame:
    """Add `file_name` and a 1-based row number in file order to a file scan, without shuffling its rows."""
    return add_row_numbers(materialize_scan(scan_df, file_name), output_col, per_file)


def write_files(
    df: DataFrame,
    folder: str,
    stem: Column,
    suffix: str,
    order_by: Sequence[str],
    text: Column,
    header: Column | None = None,
    in_one_part: bool = False,
) -> None:
    """Write `<stem><suffix>` files to a new folder, each with its `header` followed by `text` sorted by `order_by`.

    Rows with null text are skipped, which allows header-only files. A `.gz` suffix compresses each part; concatenated
    gzip parts are still a valid gzip file. Rows are range-partitioned so that large files are written in parallel.
    `in_one_part` writes each file in a single task instead, and should only be used for files of bounded size.
    """
    file_name = F.concat(stem, F.lit(suffix)).alias("file")
    order_aliases = [f"place_{index}" for index in range(len(order_by))]
    lines = df.select(file_name, text, F.lit(True), *order_by).toDF(
        "file", "text", "is_body", *order_aliases
    )
    if header is not None:
        lines = lines.unionByName(
            df.select(file_name, header.alias("text")).distinct(),
            allowMissingColumns=True,
        )
    n_partitions = get_shuffle_partitions(df.sparkSession)
    sort_cols = ["file", "is_body", *order_aliases]
    lines = lines.dropna(subset=["text"])
    partitioned = (
        lines.repartition(n_partitions, "file")
        if in_one_part
        else lines.repartitionByRange(n_partitions, *sort_cols)
    )
    writer = (
        partitioned.sortWithinPartitions(*sort_cols)
        .select("file", "text")
        .write.partitionBy("file")
    )
    writer.options(**_WRITING).text(
        folder, "gzip" if suffix.endswith(".gz") else "none"
    )


def write_by_sample(
    df: DataFrame,
    folder: str,
    order_by: Sequence[str],
    suffix: str,
    text: Column,
    header: Column | None = None,
) -> None:
    """Write one file per sample with `write_files`, or one per sample and chunk if `df` has a `chunk` column."""
    write_files(
        df,
        folder,
        chunk_stem() if "chunk" in df.columns else sample_stem(),
        suffix,
        order_by,
        text,
        header,
    )
