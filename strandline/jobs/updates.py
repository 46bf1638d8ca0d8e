"""Incremental updates of stored tables from batches of chunk profiles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strandline.operators.abundance import (
    has_valid_abundance,
    build_sample_profiles,
    compute_species_abundance,
)
from strandline.operators.chunks import CHUNK_KEYS
from strandline.operators.distances import (
    incremental_bray_curtis,
    build_community_vectors,
)
from strandline.operators.joins import skew_safe_join
from strandline.runtime import materialize
from strandline.sources.keyed_table import KeyedTable
from strandline.sources.tables import read_table, store
from strandline.sources.versions import (
    list_finished_versions,
    new_version,
    read_versions,
)


class ProfileStore:
    """Stores sample profiles computed from the latest file for each chunk, regardless of arrival order.

    Chunks are upserted before the profiles derived from them. Each upsert is atomic and idempotent, so a
    batch that fails midway leaves the previous profiles intact and can safely be retried.
    """

    _CHUNKS = "sample_id string, chunk long, written_at timestamp_ntz, clade_name string, relative_abundance double"
    _PROFILES = (
        "sample_id string, clade_name string, n_chunks long, relative_abundance double"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self._chunks = KeyedTable(spark, f"{folder}/chunks", self._CHUNKS, CHUNK_KEYS)
        self._profiles = KeyedTable(
            spark, f"{folder}/profiles", self._PROFILES, ["sample_id"]
        )

    def read(self) -> DataFrame:
        """Return the current profiles, with one row per sample and clade."""
        return self._profiles.read().dropna(subset=["clade_name"])

    def apply(self, batch: DataFrame) -> None:
        """Upsert a batch of chunk profiles, rewriting only the samples that it contains."""
        batch_keys = materialize(batch.select(CHUNK_KEYS).distinct())
        sample_ids = batch_keys.select("sample_id").distinct()
        existing_chunks = self._chunks.read(among=sample_ids)
        is_latest = F.col("written_at") == F.max("written_at").over(
            Window.partitionBy(CHUNK_KEYS)
        )
        combined_chunks = existing_chunks.unionByName(
            batch.select(existing_chunks.columns)
        ).distinct()
        latest_chunks = materialize(
            combined_chunks.withColumn("is_newest", is_latest).filter("is_newest")
        )
        self._chunks.upsert(latest_chunks.join(batch_keys, CHUNK_KEYS, "semi"))

        grouped = latest_chunks.filter(has_valid_abundance()).groupBy(
            *CHUNK_KEYS, "clade_name"
        )
        chunk_abundance = grouped.agg(
            F.avg("relative_abundance").alias("relative_abundance")
        )
        profiles = build_sample_profiles(chunk_abundance).withColumnRenamed(
            "n_values", "n_chunks"
        )
        # A placeholder row with a null clade replaces a sample's old rows even if it has no valid values left.
        self._profiles.upsert(
            profiles.unionByName(sample_ids, allowMissingColumns=True)
        )


class DistanceStore:
    """Stores an incrementally updated Bray-Curtis distance matrix.

    Each batch writes its own sums per sample and clade, and the distances of only the affected pairs. A stored
    pair is current unless a later batch has updated one of its samples.
    """

    _SUMS = "sample_id string, clade_name string, total double, n_values long"
    _PAIRS = "sample_a string, sample_b string, distance double"

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def read(self) -> DataFrame:
        """Return the current pairwise distances. `refreshed` flags those computed by the latest batch."""
        versions = list_finished_versions(self._spark, self._folder)
        sums = read_versions(self._spark, versions, "sums", self._SUMS)
        latest_sample_versions = materialize(
            sums.groupBy("sample_id").agg(F.max("version_no"))
        )
        pairs = read_versions(self._spark, versions, "pairs", self._PAIRS)
        for join_key in ("sample_a", "sample_b"):
            pairs = skew_safe_join(
                pairs, latest_sample_versions.toDF(join_key, "touched_in"), [join_key]
            )
            pairs = pairs.filter(F.col("version_no") >= F.col("touched_in")).drop(
                "touched_in"
            )
        is_refreshed = F.col("version_no").isin(
            [version.number for version in versions[-1:]]
        )
        return pairs.select(
            "sample_a", "sample_b", "distance", is_refreshed.alias("refreshed")
        )

    def apply(self, batch: DataFrame, batch_name: str) -> None:
        """Apply a batch, skipping it if one with the same name has already been applied."""
        versions = list_finished_versions(self._spark, self._folder)
        if batch_name in {version.label for version in versions}:
            return
        valid_abundance = F.when(has_valid_abundance(), F.col("relative_abundance"))
        sums = batch.groupBy("sample_id", "clade_name").agg(
            F.sum(valid_abundance).alias("total"),
            F.count(valid_abundance).alias("n_values"),
        )
        with new_version(self._spark, self._folder, batch_name) as folder:
            new_sums = store(sums, f"{folder}/sums")
            all_sums = (
                read_versions(self._spark, versions, "sums", self._SUMS)
                .drop("version_no")
                .unionByName(new_sums)
            )
            mean_abundance = (F.sum("total") / F.sum("n_values")).alias(
                "relative_abundance"
            )
            profiles = (
                all_sums.filter(F.col("n_values") > 0)
                .groupBy("sample_id", "clade_name")
                .agg(mean_abundance)
            )
            changed_samples = new_sums.select(
                "sample_id", F.lit(True).alias("changed")
            ).distinct()
            samples = build_community_vectors(compute_species_abundance(profiles)).join(
                changed_samples, "sample_id", "left"
            )
            store(incremental_bray_curtis(materialize(samples)), f"{folder}/pairs")


def update_profiles(spark: SparkSession, chunk_profiles: str, out: str) -> DataFrame:
    """Merge new, late-arriving and reprocessed chunk profiles into the sample profiles stored in `out`."""
    profile_store = ProfileStore(spark, out)
    profile_store.apply(read_table(spark, "chunk_profiles", chunk_profiles))
    return profile_store.read()


def update_distances(
    spark: SparkSession, chunk_profiles: str, load_name: str, out: str
) -> DataFrame:
    """Apply a named batch of chunk profiles to the Bray-Curtis matrix stored in `out`."""
    distance_store = DistanceStore(spark, out)
    distance_store.apply(read_table(spark, "chunk_profiles", chunk_profiles), load_name)
    return distance_store.read()
