"""Range join between time intervals and the points they contain."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from indexwake.functions.dates import day_number
from indexwake.limits import coalesce_if_small
from indexwake.operators.calendar_ring import (
    explode_periods,
    period_index_expr,
    ring_position_expr,
)
from indexwake.operators.day_filter import FILTER_WORDS, DayBloomFilter
from indexwake.operators.lookup import Lookup, null_safe_join

SLOT_DAYS = 16

# With this many half-filled slots per filter word, about an eighth of its bits remain unset.
_PIECES_PER_WORD = 16


class Intervals:
    """Time intervals from column ``after`` to column ``until``, prepared for joining on ``keys``.

    The start is exclusive and the end inclusive. A slot (a cyclic time bucket) is added to the
    join key. A point maps to one slot and an interval to every slot it overlaps, so there are no
    duplicate pairs, a hot key spreads over many tasks, and a short interval is compared with few
    points. The intervals are broadcast if small enough; otherwise hot (key, slot) pairs are salted.

    Attributes:
        rows: The materialized intervals, excluding those that end before they start.
        count: The number of intervals in ``rows``.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], after: str, until: str):
        self.keys = keys
        self.after = after
        self.until = until
        is_first_segment = f"_period = {_period_expr(after)}"
        segments = Lookup.of(
            explode_periods(rows, after, until, SLOT_DAYS),
            count=f"count_if({is_first_segment})",
            first=f"string(min({after}))",
            last=f"string(max({until}))",
        )
        self.count, *self._ends = segments.metrics.values()
        self.rows = (
            coalesce_if_small(segments.table, segments.row_count)
            .filter(is_first_segment)
            .drop("_period")
        )
        bucketed = segments.table.selectExpr(
            "* EXCEPT (_period)", _slot_expr("_period")
        )
        self._pieces = replace(segments, table=bucketed)
        self._on = [*keys, "_slot"]

    def join(self, points: DataFrame, time_col: str) -> DataFrame:
        """Join each interval to the points with the same key whose ``time_col`` falls within it."""
        joined = self._pieces.joined_with(self._slotted(points, time_col), self._on)
        return joined.filter(self._covers(time_col)).drop("_slot")

    def candidates(
        self, points: DataFrame, time_col: str, will_shuffle: bool = False
    ) -> DataFrame:
        """Prefilter ``points`` without a shuffle, dropping most of those outside every interval.

        Every point is still read. Points outside the intervals' overall range are dropped first.
        The rest are filtered further if the caller (``will_shuffle``) or the join will shuffle
        them: with a semi join if the intervals are broadcast anyway, and otherwise with day and
        slot Bloom filters. The day filter is more selective; the slot filter still helps once the
        day filter is saturated.
        """
        min_time, max_time = (lit(bound).cast("timestamp_ntz") for bound in self._ends)
        points = points.filter(col(time_col).between(min_time, max_time))
        if self._pieces.is_small and will_shuffle:
            bucketed = self._slotted(points, time_col)
            segments = broadcast(self._pieces.table)
            return null_safe_join(
                bucketed, segments, self._on, "left_semi", self._covers(time_col)
            ).drop("_slot")
        if self._pieces.is_small:
            return points
        if self._pieces.row_count <= _PIECES_PER_WORD * FILTER_WORDS:
            points = DayBloomFilter(
                self.rows, self.keys, self.after, self.until
            ).marked(points, time_col)
        return (
            self._pieces.key_filter(self._on)
            .marked(self._slotted(points, time_col))
            .drop("_slot")
        )

    def _slotted(self, points: DataFrame, time_col: str) -> DataFrame:
        return points.selectExpr("*", _slot_expr(_period_expr(time_col))).dropna(
            subset=self._on
        )

    def _covers(self, time_col: str) -> str:
        return f"{self.after} < {time_col} AND {time_col} <= {self.until}"


def _period_expr(time_col: str) -> str:
    return period_index_expr(day_number(time_col), SLOT_DAYS)


def _slot_expr(period: str) -> str:
    return f"{ring_position_expr(period, SLOT_DAYS)} AS _slot"
