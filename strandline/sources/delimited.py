"""Read and write CSV and TSV files with headers, preserving whitespace, quotes, and empty strings versus nulls."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strandline.sources.text_files import with_row_position

_QUOTING_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Spark reads a quoted empty string as null unless nullValue is set to a distinct sentinel.
_NULL_SENTINEL = "\0"


def read_delimited(
    spark: SparkSession,
    path: str,
    columns: str,
    separator: str = ",",
    headings: Mapping[str, str] | None = None,
    position: str | None = None,
    optional: Sequence[str] = (),
    multiline: bool = False,
) -> DataFrame:
    """Read the columns of the DDL schema `columns` by header name, ignoring column order and extra columns.

    Values that cannot be cast to their type become null. `headings` maps header aliases to column names. If the
    column named by `position` is missing, it is filled with the row's position in the file. Missing `optional`
    columns are null. `multiline` allows line breaks in quoted fields, but each file is then read by a single task.
    """
    options = _QUOTING_OPTIONS | {
        "nullValue": _NULL_SENTINEL,
        "sep": separator,
        "header": True,
        "multiLine": multiline,
    }
    df = spark.read.options(**options).csv(path)
    if position and position not in df.columns:
        df = with_row_position(df, position, per_file=False)
    df = df.withColumnsRenamed(dict(headings or {}))
    df = df.withColumns(
        {name: F.lit(None) for name in optional if name not in df.columns}
    )
    schema = StructType.fromDDL(columns)
    missing = [name for name in schema.names if name not in df.columns]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return df.select(
        *[
            F.col(field.name).try_cast(field.dataType).alias(field.name)
            for field in schema
        ]
    )


def write_delimited(df: DataFrame, path: str, separator: str = ",") -> None:
    """Write one delimited file per partition, each with a header row."""
    df.write.options(**_QUOTING_OPTIONS).csv(path, sep=separator, header=True)


def delimited_line(fields: Sequence[Column | str], separator: str = "\t") -> Column:
    """Format fields as one delimited line, with the same quoting as `write_delimited`."""
    return F.to_csv(F.struct(*fields), _QUOTING_OPTIONS | {"sep": separator})
