"""Skew-resistant window operations over recordings of any length.

A window partitioned by recording sends the whole recording to one task, and a continuously running
kiosk can account for a third of a table. Instead, each recording is split into blocks of adjacent
positions. Window functions run within each block, each block is aggregated to one summary row, and
a window over the summaries computes the state carried into each block.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    last,
    lead,
    max_by,
    min_by,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from gazeloom.operators.reshape import union_by_name

# A block spans 2 ** BLOCK_BITS positions.
BLOCK_BITS = 16


def _through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class Series:
    """Rows ordered within each ``keys`` group. Create instances with :meth:`of`."""

    frame: DataFrame
    keys: tuple[str, ...]
    position: str
    shuffled: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        position: str,
        block_bits: int = BLOCK_BITS,
        coarse: Column | None = None,
    ) -> Series:
        """Create a series ordered by an integer position that is unique per key.

        Rows with a null key or position are dropped. Running sums, forward fills and run numbering
        read the input a second time for block summaries, so materialize expensive inputs. If given,
        ``coarse`` is used to assign blocks and must be non-decreasing in ``position``.
        """
        block_id = shiftright(position if coarse is None else coarse, block_bits)
        blocks_df = df.withColumn("_block", block_id)
        not_null_filter = " AND ".join(
            f"{column} IS NOT NULL" for column in (*keys, "_block")
        )
        return cls(blocks_df.where(not_null_filter), tuple(keys), position)

    @property
    def rows(self) -> DataFrame:
        """The current DataFrame, without the internal block column."""
        return self.frame.drop("_block")

    def where(self, condition: str) -> Series:
        """Filter rows, preserving their block assignment."""
        return replace(self, frame=self.frame.where(condition))

    def settle_ties(self, tiebreaker: str) -> Series:
        """Deduplicate positions by keeping the smallest ``tiebreaker``, reusing the block shuffle."""
        prev_position = lag(self.position).over(
            self._inside.orderBy(self.position, tiebreaker)
        )
        flagged_df = self._blocks.withColumn(
            "_tied", prev_position.eqNullSafe(col(self.position))
        )
        return replace(
            self,
            frame=flagged_df.where("NOT _tied").drop("_tied", tiebreaker),
            shuffled=True,
        )

    def running_sum(self, **values: Column) -> Series:
        """Add cumulative sums of ``values``, including the current row. Values must not be null."""
        totals_df = self._per_block(
            self.frame, *(F.sum(v).alias(name) for name, v in values.items())
        )
        preceding_blocks = _preceding_rows(self._across)
        carry = struct(
            *(F.sum(name).over(preceding_blocks).alias(name) for name in values)
        )
        partial_df = self._blocks.withColumns(
            {
                name: F.sum(value).over(_through_current_row(self._inside))
                for name, value in values.items()
            }
        )
        result_exprs = {
            name: col(name) + zeroifnull(col("_carry")[name]) for name in values
        }
        return self._carry(
            partial_df, totals_df, when(self._has_predecessor, carry), result_exprs
        )

    def fill_down(self, column: str) -> Series:
        """Forward-fill nulls with the most recent non-null value."""
        non_null_position = when(col(column).isNotNull(), col(self.position))
        last_values_df = self._per_block(
            self.frame, max_by(column, non_null_position).alias("last")
        )
        carry = last("last", ignorenulls=True).over(_preceding_rows(self._across))
        last_non_null = last(column, ignorenulls=True).over(
            _through_current_row(self._inside)
        )
        partial_df = self._blocks.withColumn(column, last_non_null)
        return self._carry(
            partial_df, last_values_df, carry, {column: coalesce(column, "_carry")}
        )

    def previous(self, output_col: str, column: str) -> DataFrame:
        """Add the previous row's value (lag) of ``column``, which must not contain nulls."""
        return union_by_name(self._neighbour(output_col, column, -1))

    def following(self, output_col: str, column: str) -> DataFrame:
        """Add the next row's value (lead) of ``column``, which must not contain nulls."""
        return union_by_name(self._neighbour(output_col, column, 1))

    def following_apart(
        self, output_col: str, column: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Return ``following`` split into rows with a successor in their block and block-end rows."""
        return self._neighbour(output_col, column, 1)

    def number_runs(self, output_col: str, column: str) -> Series:
        """Number runs of consecutive equal ``column`` values from 0, using null-safe equality."""
        value = col(column)
        has_previous = lag(self.position).over(self._inside).isNotNull()
        has_changed = has_previous & ~value.eqNullSafe(lag(value).over(self._inside))
        flagged_df = self._blocks.withColumn("_changed", has_changed)
        continues_run = col("first").eqNullSafe(lag("last").over(self._across))
        summary_df = self._per_block(
            flagged_df,
            min_by(value, self.position).alias("first"),
            max_by(value, self.position).alias("last"),
            count_if("_changed").alias("n_changes"),
        ).withColumn("opens_run", self._has_predecessor & ~continues_run)
        changes_before = F.sum("n_changes").over(_preceding_rows(self._across))
        carry = changes_before + count_if("opens_run").over(
            _through_current_row(self._across)
        )
        partial_df = flagged_df.withColumn(
            output_col, count_if("_changed").over(_through_current_row(self._inside))
        )
        run_id = col(output_col) + zeroifnull("_carry")
        return self._carry(
            partial_df.drop("_changed"), summary_df, carry, {output_col: run_id}
        )

    @property
    def _blocks(self) -> DataFrame:
        """The rows explicitly partitioned by block, so Spark cannot reuse a key-only partitioning."""
        return (
            self.frame
            if self.shuffled
            else self.frame.repartition(*self.keys, "_block")
        )

    @property
    def _inside(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_block").orderBy(self.position)

    @property
    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("_block")

    @property
    def _has_predecessor(self) -> Column:
        return lag("_block").over(self._across).isNotNull()

    def _per_block(self, df: DataFrame, *agg_exprs: Column) -> DataFrame:
        return df.groupBy(*self.keys, "_block").agg(*agg_exprs)

    def _carry(
        self,
        partial_df: DataFrame,
        summary_df: DataFrame,
        carry: Column,
        result_exprs: dict[str, Column],
    ) -> Series:
        """Join each block's carried-over state as ``_carry``, then apply ``result_exprs``."""
        block_keys = [*self.keys, "_block"]
        carry_df = summary_df.select(*block_keys, carry.alias("_carry")).where(
            "_carry IS NOT NULL"
        )
        joined_df = partial_df.join(carry_df, block_keys, "left").withColumns(
            result_exprs
        )
        return replace(self, frame=joined_df.drop("_carry"), shuffled=True)

    def _neighbour(
        self, output_col: str, column: Column | str, offset: int
    ) -> tuple[DataFrame, DataFrame]:
        """Compute lead or lag within blocks, then across blocks using only their boundary rows."""
        neighbour = lead(column, offset)
        partial_df = self._blocks.withColumns(
            {
                output_col: neighbour.over(self._inside),
                "_lacks": neighbour.over(self._inside).isNull(),
                "_offers": lag(self.position, offset).over(self._inside).isNull(),
            }
        )
        series_window = Window.partitionBy(*self.keys).orderBy(self.position)
        boundary_df = partial_df.where("_lacks OR _offers").withColumn(
            output_col, neighbour.over(series_window)
        )
        temp_cols = ("_block", "_lacks", "_offers")
        return partial_df.where("NOT _lacks").drop(*temp_cols), boundary_df.where(
            "_lacks"
        ).drop(*temp_cols)
