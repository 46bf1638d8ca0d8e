"""Session-level helpers: shared scratch storage, lineage truncation and concurrent actions."""

import tempfile
import uuid
import warnings
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.sources import filesystem

Materializer = Callable[[DataFrame], DataFrame]

MAX_CONCURRENT_ACTIONS = 8
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
BATCH_BYTES = 4 << 20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Defaults for sessions started by the CLI. They do not affect results, and `--conf` overrides them.
SESSION_DEFAULTS = {
    # Clean up this session's checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Workflows and loops reuse generated code and exceed the default codegen cache size of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A job has one session and adds no JARs, so generated code does not need remote class loading.
    "spark.sql.artifact.isolation.enabled": "false",
    # Disable the Spark UI unless explicitly enabled.
    "spark.ui.enabled": "false",
}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: `spark.checkpoint.dir`.

    Only a local session that names no such folder falls back to a temporary one.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    is_local = sc.master.partition("[")[0] == "local"
    if not folder:
        if not is_local:
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="strandline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    if not is_local and sc.getCheckpointDir().startswith("file:"):
        warnings.warn(
            f"spark.checkpoint.dir is the local path {folder}; it must be mounted on every machine"
        )
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet, for iterative state and large tables that are read repeatedly.

    A checkpoint inherits its plan's size estimate, which every join multiplies. In a loop, the estimate's digit count
    doubles each iteration until planning stalls. Reading back from Parquet resets the estimate to the actual size.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that writes temporary tables to the shared directory, and delete those tables on exit.

    Call `materialize` inside the `with` block on any result that is needed afterwards.
    """

    def write_temp_table(df: DataFrame) -> DataFrame:
        path = f"{folder}/table-{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    with filesystem.staging_folder(spark, get_shared_folder(spark)) as folder:
        yield write_temp_table


def repartition_scan(df: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores. Skip the shuffle if it already uses more than half of them."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = df.rdd.getNumPartitions()
    if (
        n_cores / 2 < n_partitions <= 2 * n_cores
        and 0 < len(df.inputFiles()) < n_partitions
    ):
        # Count non-empty partitions: Parquet files are split by size, and a split with no row group is empty.
        n_partitions = df.select(F.spark_partition_id()).distinct().count()
    return df if n_partitions > n_cores / 2 else df.repartition(n_cores)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured partition count, but at least one per core, for shuffles not sized by AQE."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(SHUFFLE_PARTITIONS, None) or 0),
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to BATCH_BYTES, unless the session already sets a limit.

    Several copies of each batch are held off-heap, so Spark's default size exhausts memory on small executors.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, BATCH_BYTES)


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
