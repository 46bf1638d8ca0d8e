"""Checkpointed workflow stages, so that an interrupted run resumes where it left off."""

import hashlib
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from strandline.sources.versions import new_version, get_latest_version

log = logging.getLogger(__name__)


class StageRunner:
    """Runs the stages of a workflow, writing each to its own versioned folder under `out`.

    A completed stage is labelled with a fingerprint of its settings, its input files and the versions of its
    upstream stages. Its output is reused while the fingerprint matches, and recomputed when any of these change.
    """

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        all_stages: Sequence[str],
        selected_stages: Sequence[str],
    ):
        if unknown := set(selected_stages) - set(all_stages):
            raise ValueError(
                f"unknown stages {sorted(unknown)}; choose from {', '.join(all_stages)}"
            )
        self._spark = spark
        self._out = out
        self._chosen = selected_stages
        self._finished: dict[str, str] = {}

    def run(
        self,
        name: str,
        write: Callable[[str], None],
        needs: Sequence[str] = (),
        uses: Sequence = (),
    ) -> None:
        """Call `write(folder)` if the stage is selected and has no up-to-date output.

        `needs` lists upstream stages, and `uses` lists the settings and input digests to fingerprint.
        """
        if missing := [stage for stage in needs if stage not in self._finished]:
            if name in self._chosen:
                raise ValueError(
                    f"stage {name} needs {', '.join(missing)} to be run first"
                )
            return
        fingerprint_inputs = [
            *(self._finished[stage].rpartition("/")[2] for stage in needs),
            *uses,
        ]
        fingerprint = hashlib.sha256(repr(fingerprint_inputs).encode()).hexdigest()[:16]
        latest_version = get_latest_version(self._spark, f"{self._out}/{name}")
        if latest_version and latest_version.label == fingerprint:
            log.info("stage %s is already finished", name)
            self._finished[name] = latest_version.path
        elif name in self._chosen:
            log.info("running stage %s", name)
            with new_version(self._spark, f"{self._out}/{name}", fingerprint) as folder:
                write(folder)
            self._finished[name] = folder

    def table(self, stage: str, name: str) -> DataFrame | None:
        """Read an output table of a completed stage, or return None if the stage has not been run."""
        return (
            self._spark.read.parquet(f"{self._finished[stage]}/{name}")
            if stage in self._finished
            else None
        )
