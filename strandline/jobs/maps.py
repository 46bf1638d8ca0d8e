"""A persisted ordination map of communities. Projecting new samples leaves existing coordinates unchanged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.jobs.community import read_abundance
from strandline.operators.distances import build_community_vectors
from strandline.operators.landmarks import (
    DEFAULT_LANDMARKS,
    PROJECTION_SCHEMA,
    fit_landmark_projection,
    project_samples,
)
from strandline.runtime import materialize
from strandline.sources.tables import store
from strandline.sources.versions import (
    Version,
    new_version,
    iter_versions_newest_first,
    read_versions,
)

_DRAWN, _EXTENDED = "drawn", "extended"


class MapStore:
    """Stores a map as a base version (landmarks and initial coordinates) plus one version per incremental load."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def _versions(self) -> list[Version]:
        """Return the latest base version and the incremental versions after it, oldest first."""
        versions = []
        for version in iter_versions_newest_first(self._spark, self._folder):
            versions.insert(0, version)
            if version.label == _DRAWN:
                return versions
        raise ValueError(f"{self._folder} holds no map")

    def draw(
        self, samples: DataFrame, n_landmarks: int = DEFAULT_LANDMARKS, seed: int = 0
    ) -> None:
        """Fit a new map to `samples` and write it as a base version, superseding any previous map."""
        samples = materialize(samples)
        with new_version(self._spark, self._folder, _DRAWN) as folder:
            landmarks = store(
                fit_landmark_projection(samples, n_landmarks=n_landmarks, seed=seed),
                f"{folder}/landmarks",
            )
            store(project_samples(samples, landmarks), f"{folder}/coordinates")

    def extend(self, samples: DataFrame) -> None:
        """Project and append the samples that have no coordinates yet. Existing data is not rewritten."""
        landmarks = self._spark.read.schema(PROJECTION_SCHEMA).parquet(
            f"{self._versions()[0].path}/landmarks"
        )
        new_samples = samples.join(self.read(), "sample_id", "anti")
        with new_version(self._spark, self._folder, _EXTENDED) as folder:
            store(project_samples(new_samples, landmarks), f"{folder}/coordinates")

    def read(self) -> DataFrame:
        """Return `pc1` and `pc2` for each `sample_id`. `is_new` flags samples added after the base version."""
        versions = self._versions()
        coordinates = read_versions(
            self._spark,
            versions,
            "coordinates",
            "sample_id string, pc1 double, pc2 double",
        )
        return coordinates.select(
            "sample_id",
            (F.col("version_no") > versions[0].number).alias("is_new"),
            "pc1",
            "pc2",
        )


def map_communities(
    spark: SparkSession,
    chunk_profiles: str,
    out: str,
    n_landmarks: int = DEFAULT_LANDMARKS,
    seed: int = 0,
) -> DataFrame:
    """Project a cohort of any size onto two approximate principal coordinates, without a full distance matrix.

    Writes the fitted projection as `landmarks`, and per-sample `coordinates`.
    """
    map_store = MapStore(spark, out)
    map_store.draw(
        build_community_vectors(read_abundance(spark, chunk_profiles)),
        n_landmarks,
        seed,
    )
    return map_store.read()


def place_samples(
    spark: SparkSession, chunk_profiles: str, map_folder: str
) -> DataFrame:
    """Project new samples onto the map written by `map-communities`. Existing samples keep their coordinates.

    Adds a version with the new samples' `coordinates` to the map's folder, and returns the coordinates of all samples.
    """
    map_store = MapStore(spark, map_folder)
    map_store.extend(build_community_vectors(read_abundance(spark, chunk_profiles)))
    return map_store.read()
