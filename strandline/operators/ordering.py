"""Row numbers, running sums and lead values over ordered groups of any size.

A standard window processes a whole group in one task. Here large groups are range-partitioned into blocks at sampled
keys, windows run within each block, and one summary row per block carries the sums across block boundaries. A row's
block depends only on its key, so task retries are deterministic.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

ROWS_PER_BLOCK = 250_000
MAX_BLOCKS = 1 << 16
SAMPLES_PER_BLOCK = 16


def _sort_key(columns: Sequence[Column]) -> Column:
    return F.struct(*[col.alias(f"k{index}") for index, col in enumerate(columns)])


@dataclass(frozen=True)
class Ordering:
    """An ascending sort order within groups, with the range boundaries that split it into blocks."""

    group: tuple[str, ...]
    order: tuple[Column, ...]
    boundaries: Column | None = None
    n_boundaries: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group: Sequence[str],
        order: Sequence[Column | str],
        rows_per_block: int | None = None,
    ) -> "Ordering":
        """Sample `df` to split large groups at up to about MAX_BLOCKS boundaries. `order` must be unique per group."""
        group, order = tuple(group), tuple(
            F.col(col) if isinstance(col, str) else col for col in order
        )
        n_rows = df.count()
        n_blocks = min(n_rows / (rows_per_block or ROWS_PER_BLOCK), MAX_BLOCKS)
        if n_blocks <= 1:
            return cls(group, order)
        keys = df.select(*group, _sort_key([*map(F.col, group), *order]).alias("_key"))
        sampled = keys.sample(min(1.0, n_blocks * SAMPLES_PER_BLOCK / n_rows), seed=0)
        group_bounds = F.filter(
            F.sort_array(F.collect_list("_key")),
            lambda _, index: (index + 1) % SAMPLES_PER_BLOCK == 0,
        )
        bounds = F.sort_array(F.flatten(F.collect_list("_cuts")))
        bounds_json, n_bounds = (
            sampled.groupBy(*group)
            .agg(group_bounds.alias("_cuts"))
            .agg(F.to_json(bounds), F.size(bounds))
            .first()
        )
        return cls(
            group,
            order,
            F.from_json(F.lit(bounds_json), ArrayType(keys.schema["_key"].dataType)),
            n_bounds,
        )

    def block(self) -> Column:
        """Return a row's block id: the number of boundaries at or below its key, found by binary search.

        The search is a single `aggregate`. Catalyst would inline chained columns into an exponentially large expression.
        """
        if not self.n_boundaries:
            return F.lit(0)
        key = _sort_key([*map(F.col, self.group), *self.order])

        def advance(position: Column, step: Column) -> Column:
            return F.when(
                F.try_element_at(self.boundaries, position + step) <= key,
                position + step,
            ).otherwise(position)

        steps = [1 << bit for bit in reversed(range(self.n_boundaries.bit_length()))]
        return F.aggregate(F.lit(steps), F.lit(0), advance)

    def scan(
        self,
        df: DataFrame,
        running: Mapping[str, Column] | None = None,
        total: Mapping[str, Column] | None = None,
        following: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add window columns: cumulative sums (`running`), group totals (`total`) and lead values (`following`).

        Each argument maps output column names to input expressions. Summed values must not be null.
        """
        running, total, following = running or {}, total or {}, following or {}
        block_keys = [*self.group, "_block"]
        block_window = Window.partitionBy(*block_keys)
        ordered_window = block_window.orderBy(*self.order)
        running_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        new_columns = {
            name: F.sum(value).over(running_window) for name, value in running.items()
        }
        new_columns |= {
            name: F.sum(value).over(block_window) for name, value in total.items()
        }
        new_columns |= {
            name: F.lead(value).over(ordered_window)
            for name, value in following.items()
        }
        blocked_df = df.withColumn("_block", self.block())
        if self.n_boundaries:
            carry_df = self._carried(blocked_df, running, total, following)
            blocked_df = blocked_df.join(
                F.broadcast(carry_df), F.struct(*block_keys) == F.col("_at"), "left"
            )
            is_block_end = F.lead(F.col("_block")).over(ordered_window).isNull()
            carry = F.col("_carry")
            new_columns |= {
                name: new_columns[name] + F.coalesce(carry[name], F.lit(0))
                for name in (*running, *total)
            }
            new_columns |= {
                name: F.when(is_block_end, carry[name]).otherwise(new_columns[name])
                for name in following
            }
        return blocked_df.select(
            *df.columns, *[value.alias(name) for name, value in new_columns.items()]
        )

    def _carried(
        self,
        blocked_df: DataFrame,
        running: Mapping,
        total: Mapping,
        following: Mapping,
    ) -> DataFrame:
        """Compute the sum offsets and lead values that each block needs from the other blocks in its group.

        Only groups that span a boundary are included, so there are at most two rows per boundary.
        """
        summary = blocked_df.groupBy(*self.group, "_block").agg(
            *[F.sum(value).alias(name) for name, value in {**running, **total}.items()],
            *[
                F.min_by(value, _sort_key(self.order)).alias(name)
                for name, value in following.items()
            ],
        )
        group_window = Window.partitionBy(*self.group)
        ordered_window = group_window.orderBy("_block")
        preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        carry = F.struct(
            *[F.sum(name).over(preceding_window).alias(name) for name in running],
            *[
                (F.sum(name).over(group_window) - F.col(name)).alias(name)
                for name in total
            ],
            *[F.lead(name).over(ordered_window).alias(name) for name in following],
        )
        spans_blocks = F.count("*").over(group_window) > 1
        join_key = F.struct(*self.group, "_block")
        return summary.select(
            join_key.alias("_at"), carry.alias("_carry"), spans_blocks.alias("_spans")
        ).filter("_spans")


def with_row_number(
    df: DataFrame, name: str, group: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based bigint row number within each group, in ascending order."""
    return Ordering.of(df, group, order).scan(df, running={name: F.lit(1)})
