"""Versioned outputs with atomic commits.

Each run writes a new `version=<number>-<token>` folder and then commits it with a marker file. The latest finished
version is the current output, so a rerun replaces it atomically and a failed run leaves it untouched. Versions are
never deleted: cleanup of superseded versions is left to the storage retention policy.
"""

import logging
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.sources import filesystem

log = logging.getLogger(__name__)

LATEST = "latest"
_MARKER = "_FINISHED-"
_VERSION_PATH = re.compile(r".*/version=(\d+)-\w+")


class Version(NamedTuple):
    """A finished output version. `label` is an identifier chosen by the writer."""

    path: str
    number: int
    label: str


def _list_started_versions(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    matches = map(
        _VERSION_PATH.fullmatch, filesystem.matching(spark, f"{folder}/version=*")
    )
    return [(match[0], int(match[1])) for match in matches if match]


def iter_versions_newest_first(spark: SparkSession, folder: str) -> Iterator[Version]:
    """Yield the finished versions of an output, newest first. Commit markers are checked lazily."""
    for path, number in reversed(_list_started_versions(spark, folder)):
        for marker in filesystem.matching(spark, f"{path}/{_MARKER}*"):
            yield Version(
                path, number, unquote(marker.removeprefix(f"{path}/{_MARKER}"))
            )


def get_latest_version(spark: SparkSession, folder: str) -> Version | None:
    """Return the latest finished version of an output, or None if no run has finished."""
    return next(iter_versions_newest_first(spark, folder), None)


def list_finished_versions(spark: SparkSession, folder: str) -> list[Version]:
    """Return all finished versions of an output, oldest first."""
    return list(iter_versions_newest_first(spark, folder))[::-1]


@contextmanager
def new_version(
    spark: SparkSession, folder: str, label: str = "run", number: int | None = None
) -> Iterator[str]:
    """Yield the path of the next version, and mark it as finished if the block succeeds.

    Pass `number` (the latest finished version number plus one) to avoid listing the existing versions.
    """
    number = (
        number
        or max(
            (version_no for _, version_no in _list_started_versions(spark, folder)),
            default=0,
        )
        + 1
    )
    path = f"{folder}/version={number:08d}-{uuid.uuid4().hex[:8]}"
    yield path
    filesystem.touch(spark, f"{path}/{_MARKER}{quote(label, safe='')}")
    log.info("finished %s", path)


def resolve(spark: SparkSession, path: str) -> str:
    """Resolve the `latest` path segment, as in `out/latest/report`, to the latest finished version of `out`."""
    folder, separator, subpath = f"{path}/".rpartition(f"/{LATEST}/")
    version = get_latest_version(spark, folder) if separator else None
    return f"{version.path}/{subpath}".rstrip("/") if version else path


def read_versions(
    spark: SparkSession, versions: Sequence[Version], table_name: str, schema: str
) -> DataFrame:
    """Read a Parquet table from multiple versions in a single scan, adding a `version_no` column."""
    if not versions:
        return spark.createDataFrame([], f"{schema}, version_no long").limit(0)
    folder = versions[0].path.rpartition("/")[0]
    reader = spark.read.schema(f"{schema}, version string").option("basePath", folder)
    df = reader.parquet(*[f"{version.path}/{table_name}" for version in versions])
    return df.withColumn(
        "version_no", F.substring_index("version", "-", 1).cast("long")
    ).drop("version")
