"""Running sums, lag and lead over groups that are too large for one task.

A plain window processes each group in a single task. Here the rows are first range-partitioned into blocks of
roughly equal size. Windows run within each block, and a second window over one summary row per group and
block computes the values that carry over between blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quayside.operators.pinning import checkpoint

_BLOCK_COLUMN = "_block"
_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


@dataclass(frozen=True)
class OrderedRows:
    """Rows range-partitioned into blocks. ``keys`` must be non-null, and ``order`` must be unique within a group."""

    blocks: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    n_blocks: int

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedRows:
        """Range-partition ``df`` into blocks. Range bounds are sampled, so a checkpoint keeps the blocks stable."""
        blocks = checkpoint(
            df.repartitionByRange(*keys, *order).withColumn(
                _BLOCK_COLUMN, F.spark_partition_id()
            )
        )
        return cls(blocks, tuple(keys), tuple(order), blocks.rdd.getNumPartitions())

    @property
    def rows(self) -> DataFrame:
        """The rows with all the columns added so far."""
        return self.blocks.drop(_BLOCK_COLUMN)

    def where(self, condition: Column) -> OrderedRows:
        """Filter the rows. Subsequent window operations see only the remaining rows."""
        return replace(self, blocks=self.blocks.where(condition))

    def with_running_sum(
        self, value: Column, name: str, total: str | None = None
    ) -> OrderedRows:
        """Add the inclusive running sum of ``value`` as ``name``, and optionally the group's sum as ``total``."""
        df = self._with_carries(
            F.sum(value),
            lambda block_sum: {
                "_earlier": F.sum(block_sum).over(
                    self._across_blocks.rowsBetween(_FIRST, -1)
                ),
                "_total": F.sum(block_sum).over(
                    self._across_blocks.rowsBetween(_FIRST, _LAST)
                ),
            },
        )
        sums = {
            name: F.zeroifnull("_earlier")
            + F.sum(value).over(self._inside_block.rowsBetween(_FIRST, 0))
        }
        if total:
            sums[total] = F.coalesce(
                "_total",
                F.sum(value).over(self._inside_block.rowsBetween(_FIRST, _LAST)),
            )
        return replace(self, blocks=df.withColumns(sums).drop("_earlier", "_total"))

    def with_row_number(self, name: str, total: str | None = None) -> OrderedRows:
        """Add the 1-based row number within each group as ``name``, and optionally the group's size as ``total``."""
        return self.with_running_sum(F.lit(1), name, total)

    def with_previous(self, value: Column, name: str) -> OrderedRows:
        """Add the previous row's ``value`` as ``name``, or null for a group's first row. ``value`` must be non-null."""
        return self._with_neighbour(value, name, F.lag, F.max_by)

    def with_next(self, value: Column, name: str) -> OrderedRows:
        """Add the next row's ``value`` as ``name``, or null for a group's last row. ``value`` must be non-null."""
        return self._with_neighbour(value, name, F.lead, F.min_by)

    @property
    def _inside_block(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _BLOCK_COLUMN).orderBy(*self.order)

    @property
    def _across_blocks(self) -> WindowSpec:
        """The window over a group's block summaries. Without keys, all summaries form a single group."""
        return Window.partitionBy(*self.keys or [F.col(_BLOCK_COLUMN) >= 0]).orderBy(
            _BLOCK_COLUMN
        )

    def _with_neighbour(
        self, value: Column, name: str, offset_fn: Callable, boundary_agg: Callable
    ) -> OrderedRows:
        df = self._with_carries(
            boundary_agg(value, F.struct(*self.order)),
            lambda boundary_value: {
                "_neighbour": offset_fn(boundary_value).over(self._across_blocks)
            },
        )
        result = df.withColumn(
            name, F.coalesce(offset_fn(value).over(self._inside_block), "_neighbour")
        )
        return replace(self, blocks=result.drop("_neighbour"))

    def _with_carries(
        self,
        summary: Column,
        build_carry_columns: Callable[[Column], dict[str, Column]],
    ) -> DataFrame:
        """Add the carry-over columns that ``build_carry_columns`` derives from each group's per-block ``summary``.

        Only groups that span blocks need them, and only the first and last group of a block can do so. The
        broadcast therefore holds at most two rows per block, regardless of the number of rows and groups.
        """
        # With a single block, this constant filter lets the optimiser prune the whole summary.
        summary_input = self.blocks.where(F.lit(self.n_blocks > 1))
        n_blocks_spanned = F.count("*").over(
            self._across_blocks.rowsBetween(_FIRST, _LAST)
        )
        carry_values = (
            summary_input.groupBy(*self.keys, _BLOCK_COLUMN)
            .agg(summary.alias("_summary"))
            .withColumns(
                {
                    **build_carry_columns(F.col("_summary")),
                    "_n_spanned": n_blocks_spanned,
                }
            )
            .where("_n_spanned > 1")
            .drop("_summary", "_n_spanned")
        )
        # Keep one block per task. The downstream window would hash-partition them and give some tasks several.
        repartitioned = self.blocks.repartitionById(
            max(self.n_blocks, 1), _BLOCK_COLUMN
        )
        return repartitioned.join(
            F.broadcast(carry_values), [*self.keys, _BLOCK_COLUMN], "left"
        )
