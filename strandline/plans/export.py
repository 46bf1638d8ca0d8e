"""Plan discovery and execution by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from strandline.plans import (
    abundance,
    functional,
    profiling,
    reads,
    statistics,
    variants,
)
from strandline.sources.tables import store
from strandline.sources.versions import new_version


def available_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the plan modules' public functions whose first parameters are `(spark, sf_dir)`, keyed by name."""
    return {
        name: function
        for module in (reads, profiling, abundance, statistics, functional, variants)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "sf_dir"]
    }


def export_plan(spark: SparkSession, plan: str, study: str, out: str) -> DataFrame:
    """Run any named analysis on a study folder.

    Writes `result`.
    """
    plans = available_plans()
    if plan not in plans:
        raise ValueError(f"unknown plan {plan}; choose from {', '.join(sorted(plans))}")
    with new_version(spark, out) as version_dir:
        return store(plans[plan](spark, study), f"{version_dir}/result")
