"""Running aggregates and lag/lead values for groups that are too large for one task.

A window function sends a whole group to one task, so each group is split into consecutive blocks
instead. The blocks are summarized with map-side aggregation, a window over those few summaries
computes each block's carry-in from the others, and the carry-in is added to it as one extra row.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from indexwake.functions.dates import day_number
from indexwake.functions.sql import (
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_FRAME,
    assign,
    alias_expressions,
    over,
)
from indexwake.limits import get_max_rows_per_task
from indexwake.scratch import checkpoint, materialize_with_metrics

BLOCK_DAYS = 32

_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class _Scan:
    """An associative aggregate of ``value`` over a ``frame``; ``{}`` is the argument placeholder."""

    value: str
    function: str
    block_summary: str
    frame: str
    direction: str = "ASC"

    def window(
        self,
        value: str,
        partition_by: Sequence[str],
        order_by: Sequence[str],
        frame: str,
    ) -> str:
        return f"{self.function.format(value)} {over(partition_by, order_by, frame)}"

    def directed(self, order_by: Sequence[str]) -> list[str]:
        return [f"{column} {self.direction}" for column in order_by]


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``, with ``ties`` as tiebreakers.

    ``rows`` has a ``_block`` column that is non-decreasing in ``order``.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    ties: Sequence[str] = ()
    is_one_block: bool = False

    @classmethod
    def by_time(
        cls, df: DataFrame, keys: Sequence[str], time_col: str, ties: Sequence[str] = ()
    ) -> Self:
        """Split into blocks by calendar period. Expects only a few rows per key and timestamp."""
        with_blocks = df.selectExpr(
            "*", f"{day_number(time_col)} DIV {BLOCK_DAYS} AS _block"
        )
        return cls(with_blocks, keys, [time_col], ties)

    @classmethod
    def by_range(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Self:
        """Range partition into similarly sized blocks. Rows must be unique on keys and sort columns.

        Range boundaries come from a sample, so the blocks are checkpointed to keep them stable
        across task retries.
        """
        df, metrics = materialize_with_metrics(
            checkpoint, assign(df, _block="0"), total="count(*)"
        )
        block_count = math.ceil(
            metrics["total"] / get_max_rows_per_task(df.sparkSession)
        )
        if block_count > 1:
            partitioned = df.repartitionByRange(block_count, *keys, *order_by)
            df = checkpoint(assign(partitioned, _block="spark_partition_id()"))
        return cls(df, keys, order_by, is_one_block=block_count <= 1)

    def running(
        self,
        sums: Mapping[str, str] | None = None,
        maxima: Mapping[str, str] | None = None,
        totals: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add running sums and maxima (including the current row) and group totals.

        Each argument maps new column names to the expressions to aggregate.
        """
        aggregate_specs = [
            (sums, "sum({})", CUMULATIVE_FRAME),
            (maxima, "max({})", CUMULATIVE_FRAME),
            (totals, "sum({})", _UNBOUNDED_FRAME),
        ]
        return self._scan(
            {
                name: _Scan(value, function, function, frame)
                for columns, function, frame in aggregate_specs
                for name, value in (columns or {}).items()
            }
        )

    def neighbours(
        self,
        previous: Mapping[str, str] | None = None,
        following: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add the nearest non-null value of an expression strictly before or after each row."""
        sort_key = (
            self.order[0]
            if len(self.order) == 1
            else f"struct({', '.join(self.order)})"
        )
        scans = {}
        for columns, aggregate, direction in [
            (previous, "max", "ASC"),
            (following, "min", "DESC"),
        ]:
            summary = (
                f"{aggregate}_by({{0}}, {sort_key}) FILTER (WHERE {{0}} IS NOT NULL)"
            )
            for name, value in (columns or {}).items():
                scans[name] = _Scan(
                    value, "last({}, true)", summary, PRECEDING_ROWS_FRAME, direction
                )
        return self._scan(scans)

    def _scan(self, scans: Mapping[str, _Scan]) -> DataFrame:
        df = assign(
            self.rows, _is_row="true", **{name: s.value for name, s in scans.items()}
        )
        if not self.is_one_block:
            df = df.unionByName(self._inheritance(df, scans), allowMissingColumns=True)
        partition_by = [*self.keys, "_block"]
        order_by = [*self.order, *self.ties]
        window_exprs = {
            name: scan.window(
                name, partition_by, ["_is_row", *scan.directed(order_by)], scan.frame
            )
            for name, scan in scans.items()
        }
        return assign(df, **window_exprs).filter("_is_row").drop("_is_row", "_block")

    def _inheritance(self, df: DataFrame, scans: Mapping[str, _Scan]) -> DataFrame:
        """Return one carry-in row per block, aggregating the group's other blocks for each scan."""
        summaries = {
            name: scan.block_summary.format(name) for name, scan in scans.items()
        }
        blocks = df.groupBy(*self.keys, "_block").agg(*alias_expressions(**summaries))
        carry_in_exprs = {
            name: (
                f"sum({name}) {over(self.keys)} - coalesce({name}, 0)"
                if scan.frame == _UNBOUNDED_FRAME
                else scan.window(
                    name, self.keys, scan.directed(["_block"]), PRECEDING_ROWS_FRAME
                )
            )
            for name, scan in scans.items()
        }
        return assign(blocks, _is_row="false", **carry_in_exprs)


def add_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str = "position",
) -> DataFrame:
    """Add a ``row_number`` for groups of any size. ``order_by`` must be unique within a group."""
    return OrderedGroups.by_range(df, keys, order_by).running(sums={output_col: "1L"})
