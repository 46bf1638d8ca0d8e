"""Apply array kernels to groups of rows, either before a shuffle (partial aggregation) or after one."""

import itertools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strandline.functions.arrays import split_batches_by_size
from strandline.runtime import BATCH_BYTES, limit_arrow_batches, get_shuffle_partitions

Kernel = Callable[[dict, Iterator[pa.RecordBatch]], Iterator[dict]]


def _runs(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[dict, pa.RecordBatch]]:
    for batch in batches:
        run_ends = np.unique(
            np.concatenate(
                [pc.run_end_encode(batch[key]).run_ends.to_numpy() for key in keys]
            )
        )
        for start, end in itertools.pairwise([0, *run_ends]):
            yield {key: batch[key][start].as_py() for key in keys}, batch[start:end]


def fold_runs(
    rows: DataFrame,
    keys: Sequence[str],
    kernel: Kernel,
    columns: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Call `kernel(key, batches)` for each run of consecutive rows with equal keys, streaming the run's batches.

    The kernel yields dictionaries of equal-length arrays that match the DDL schema in `columns`. The key columns, or
    the subset listed in `keep`, are prepended to the output.
    """
    limit_arrow_batches(rows.sparkSession)
    keep = keys if keep is None else keep
    schema = StructType(
        [*(rows.schema[name] for name in keep), *StructType.fromDDL(columns)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, runs in itertools.groupby(_runs(batches, keys), lambda run: run[0]):
            for result in kernel(key, (batch for _, batch in runs)):
                if n_rows := len(next(iter(result.values()))):
                    key_arrays = {
                        name: pa.repeat(
                            pa.scalar(key[name], arrow_schema.field(name).type), n_rows
                        )
                        for name in keep
                    }
                    yield pa.record_batch(key_arrays | result, schema=arrow_schema)

    return rows.mapInArrow(apply_kernel, schema)


def fold_within_partitions(
    rows: DataFrame, keys: Sequence[str], kernel: Kernel, columns: str
) -> DataFrame:
    """Call the kernel on each group within each partition, without a shuffle. Results are partial aggregates."""
    return fold_runs(
        rows.sortWithinPartitions(F.xxhash64(*keys)), keys, kernel, columns
    )


def _repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], min_tasks: int, number: Column | None
) -> DataFrame:
    n_tasks = max(get_shuffle_partitions(rows.sparkSession), min_tasks)
    return (
        rows.repartition(n_tasks, *keys)
        if number is None
        else rows.repartitionById(n_tasks, number.cast("int"))
    )


def fold_groups(
    rows: DataFrame,
    keys: Sequence[str],
    kernel: Kernel,
    columns: str,
    keep: Sequence[str] | None = None,
    min_tasks: int = 0,
    number: Column | None = None,
) -> DataFrame:
    """Shuffle by `keys` and call the kernel once per group. The caller must bound the group size.

    The partition count is fixed because kernels are far more expensive than their input size suggests, and adaptive
    query execution would otherwise coalesce the partitions. Set `min_tasks` if the input size is known. If `number`
    gives a sequential group id, groups are assigned round-robin, which avoids the skew of hash partitioning.
    """
    grouped = _repartition_by_keys(rows, keys, min_tasks, number).sortWithinPartitions(
        *keys
    )
    return fold_runs(grouped, keys, kernel, columns, keep)


def fold_cogroups(
    build_df: DataFrame,
    probe_df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.Table, Iterator[pa.RecordBatch]], Iterator[dict]],
    columns: str,
    min_tasks: int = 0,
    number: Column | None = None,
) -> DataFrame:
    """Call the kernel for each key present in both inputs, buffering `build_df` rows and streaming `probe_df` rows.

    Streamed batches are limited to BATCH_BYTES. See `fold_groups` for `min_tasks` and `number`.
    """

    def process_cogroup(_: dict, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        build_table = None
        for side, runs in itertools.groupby(
            _runs(batches, ["_passes"]), lambda run: run[0]
        ):
            if not side["_passes"]:
                build_table = pa.Table.from_batches(batch for _, batch in runs)
            elif build_table is not None:
                yield from kernel(
                    build_table,
                    split_batches_by_size((batch for _, batch in runs), BATCH_BYTES),
                )

    sides = [
        df.withColumn("_passes", F.lit(df is probe_df)) for df in (build_df, probe_df)
    ]
    unioned = _repartition_by_keys(
        DataFrame.unionByName(*sides, allowMissingColumns=True), keys, min_tasks, number
    )
    return fold_runs(
        unioned.sortWithinPartitions(*keys, "_passes"),
        keys,
        process_cogroup,
        columns,
        keep=[],
    )


def sum_matrices(
    rows: DataFrame,
    kernel: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the matrices that the kernel returns for each batch. Spark aggregates them, so only the total is collected."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = sum(
            (kernel(batch) for batch in batches if len(batch)), np.zeros(shape)
        ).ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(cells), "value": cells[cells != 0]}
        )

    cells = rows.mapInArrow(sum_partition, "cell long, value double")
    sums = cells.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.ravel()[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total
