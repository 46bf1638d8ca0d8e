import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from strandline.operators import (
    chunks,
    kmer_counts,
    matching,
    tiles,
)
from strandline.runtime import SESSION_DEFAULTS
from tests.awkward_study import build_edge_case_tables
from tests.support import write_study


@pytest.fixture(scope="session")
def spark():
    # Retry failed tasks once to mimic a cluster.
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config(map=SESSION_DEFAULTS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a large UTC offset to expose date logic that depends on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def study() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_study(spark, tmp_path_factory) -> str:
    return write_study(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(params=["study", "awkward_study"])
def any_study(request) -> str:
    return request.getfixturevalue(request.param)
