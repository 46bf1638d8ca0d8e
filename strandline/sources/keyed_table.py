"""Upserts on plain Parquet."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strandline.sources.versions import (
    Version,
    new_version,
    iter_versions_newest_first,
    read_versions,
    resolve,
)

_SNAPSHOT, _CHANGES = "snapshot", "changes"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in which each upsert replaces all rows for the incoming keys.

    An upsert writes only those keys as a new version, so it is atomic and idempotent. Every `snapshot_every`-th
    upsert writes a full snapshot instead, which limits the number of versions a read must merge. Versions older
    than the latest snapshot are ignored. A table has a single writer at a time, so each instance lists the versions
    once and then tracks its own writes. This keeps micro-batch cost independent of how long a stream has run.
    """

    spark: SparkSession
    folder: str
    columns: str
    key: Sequence[str]
    snapshot_every: int = 32

    @classmethod
    def open(cls, spark: SparkSession, folder: str, key: Sequence[str]) -> "KeyedTable":
        """Open an existing table using the schema of its latest version."""
        return cls(
            spark,
            folder,
            spark.read.parquet(resolve(spark, f"{folder}/latest/rows")).schema.toDDL(),
            key,
        )

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined with `among`, whose columns must be a subset of the key."""
        versions = self._live_versions
        df = read_versions(self.spark, versions, "rows", self.columns)
        if among is not None:
            df = df.join(among, among.columns, "semi").select(df.columns)
        return self._newest(df) if len(versions) > 1 else df.drop("version_no")

    def upsert(self, df: DataFrame) -> None:
        """Insert the rows of `df`, replacing all existing rows with the same keys."""
        df = df.to(StructType.fromDDL(self.columns))
        is_snapshot = len(self._live_versions) >= self.snapshot_every
        if is_snapshot:
            existing = self.read().withColumn("version_no", F.lit(0))
            df = self._newest(
                existing.unionByName(df.withColumn("version_no", F.lit(1)))
            )
        versions = self._live_versions
        label = _SNAPSHOT if is_snapshot else _CHANGES
        version_no = versions[0].number + 1 if versions else 1
        with new_version(self.spark, self.folder, label, version_no) as path:
            df.write.parquet(f"{path}/rows")
        versions[:] = [
            Version(path, version_no, label),
            *([] if is_snapshot else versions),
        ]

    @cached_property
    def _live_versions(self) -> list[Version]:
        versions = []
        for version in iter_versions_newest_first(self.spark, self.folder):
            versions.append(version)
            if version.label == _SNAPSHOT:
                break
        return versions

    def _newest(self, df: DataFrame) -> DataFrame:
        version_rank = F.rank().over(
            Window.partitionBy(*self.key).orderBy(F.desc("version_no"))
        )
        return (
            df.withColumn("_age", version_rank)
            .filter(F.col("_age") == 1)
            .drop("_age", "version_no")
        )
