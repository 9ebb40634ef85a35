"""Distributed running totals and lag for window partitions too large for one task.

Spark processes each window partition in a single task: the whole table for a global order, or all
rows of a hot key for a per-key order. This module splits the rows into evenly sized ranges instead.
The window runs within each range, and state from earlier ranges is joined in as one row per range.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gleanery.sources.scratch import materialize

RANGE_COLUMN = "_range"
# Ranges are hash-partitioned, so keep them small enough that each task gets many and load is even.
ROWS_PER_RANGE = 1 << 16


@dataclass(frozen=True)
class Ordering:
    """An ascending, nulls-last sort on the `by` columns, partitioned by the `per` columns.

    Together the columns must uniquely identify a row, and `per` columns must not be null.
    """

    by: Sequence[str]
    per: Sequence[str] = ()

    def split(self, df: DataFrame) -> DataFrame:
        """Add `RANGE_COLUMN`, a range id that follows the sort order. The other methods require it.

        Spark samples `df` to choose range boundaries, so materialize expensive input first.
        The result is materialized because resampling would produce different ranges.
        """
        sorted_df = df.orderBy(*map(F.asc_nulls_last, (*self.per, *self.by)))
        range_id = F.expr(f"monotonically_increasing_id() DIV {ROWS_PER_RANGE}")
        return materialize(sorted_df.withColumn(RANGE_COLUMN, range_id))

    def with_totals_before(
        self, ranged_df: DataFrame, amounts: Mapping[str, Column]
    ) -> DataFrame:
        """Add a running total for each entry in `amounts`, excluding the current row."""
        range_totals = ranged_df.groupBy(RANGE_COLUMN, *self.per).agg(
            *(F.sum(amount).alias(name) for name, amount in amounts.items())
        )
        preceding_ranges = _preceding_rows(
            Window.partitionBy(*self.per).orderBy(RANGE_COLUMN)
        )
        # Only a range's first key can appear in earlier ranges, so there is at most one row per range.
        carryover_df = range_totals.select(
            RANGE_COLUMN,
            *self.per,
            F.when(
                F.count("*").over(preceding_ranges) > 0,
                F.struct(
                    *(
                        F.sum(name).over(preceding_ranges).alias(name)
                        for name in amounts
                    )
                ),
            ).alias("_carried"),
        ).filter(F.isnotnull("_carried"))
        preceding_rows = _preceding_rows(self._within_range())
        windowed_df = ranged_df.withColumns(
            {
                name: F.sum(amount).over(preceding_rows)
                for name, amount in amounts.items()
            }
        )
        totals = {
            name: F.zeroifnull(f"_carried.{name}") + F.zeroifnull(name)
            for name in amounts
        }
        return (
            self._with_carried(windowed_df, carryover_df)
            .withColumns(totals)
            .drop("_carried")
        )

    def with_previous(
        self, ranged_df: DataFrame, input_col: str, output_col: str
    ) -> DataFrame:
        """Add the previous row's `input_col` as `output_col`; null for the first row of each key.

        Neither `input_col` nor the `by` columns may be null.
        """
        last_row = F.max_by(
            F.struct(*self.per, input_col), F.struct(*self.per, *self.by)
        )
        # Carry the last row of each range over to the next range.
        carryover_df = (
            ranged_df.groupBy(RANGE_COLUMN)
            .agg(last_row.alias("_last"))
            .select(
                F.lead(RANGE_COLUMN)
                .over(Window.orderBy(RANGE_COLUMN))
                .alias(RANGE_COLUMN),
                "_last.*",
            )
            .withColumnRenamed(input_col, "_carried")
        )
        windowed_df = ranged_df.withColumn(
            output_col, F.lag(input_col).over(self._within_range())
        )
        previous = F.coalesce(output_col, "_carried")
        return (
            self._with_carried(windowed_df, carryover_df)
            .withColumn(output_col, previous)
            .drop("_carried")
        )

    def _within_range(self) -> WindowSpec:
        return Window.partitionBy(RANGE_COLUMN, *self.per).orderBy(
            *map(F.asc_nulls_last, self.by)
        )

    def _with_carried(self, ranged_df: DataFrame, carryover_df: DataFrame) -> DataFrame:
        """Join the carryover rows on the window's partition keys, so `ranged_df` isn't reshuffled."""
        return ranged_df.join(carryover_df, [RANGE_COLUMN, *self.per], "left")


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
