"""Prefilter a large time series at scan time to the days covered by a smaller table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from indexwake.functions.dates import day_number
from indexwake.functions.sql import alias_expressions
from indexwake.operators.calendar_ring import (
    explode_periods,
    period_index_expr,
    ring_position_expr,
)

# The filter is broadcast, so it is capped at this many rows of two integers for any input size.
FILTER_WORDS = 1 << 20

_DAYS_PER_WORD = 64
_BIT_INDEX_EXPR = f"pmod(_day, {_DAYS_PER_WORD})"
_IS_BIT_SET = f"bit_get(_days, {_BIT_INDEX_EXPR}) = 1"


class DayBloomFilter:
    """A Bloom filter of the days that ``spans`` overlap, with one bit per key and day.

    There are no false negatives. Exceeding the filter's capacity adds false positives, which only
    makes it less selective.
    """

    def __init__(self, spans: DataFrame, keys: Sequence[str], start: str, end: str):
        self._keys = keys
        first_bit = f"({day_number(start)} - _period * {_DAYS_PER_WORD})"
        last_bit = f"({day_number(end)} - _period * {_DAYS_PER_WORD})"
        day_mask = (
            f"shiftleft(-1L, greatest({first_bit}, 0)) "
            f"& shiftrightunsigned(-1L, greatest({_DAYS_PER_WORD - 1} - {last_bit}, 0))"
        )
        # A span may cover only part of its first word, so a full cycle needs one extra word.
        self._words = broadcast(
            explode_periods(spans, start, end, _DAYS_PER_WORD, extra=1)
            .groupBy(*alias_expressions(_word=self._word("_period")))
            .agg(*alias_expressions(_days=f"bit_or({day_mask})"))
        )

    def marked(self, points: DataFrame, time_col: str) -> DataFrame:
        """Return the points whose ``time_col`` falls on a day that passes the filter."""
        return (
            self._look_up(points, time_col, "inner")
            .filter(_IS_BIT_SET)
            .drop("_day", "_word", "_days")
        )

    def nearest_to_marks(
        self, points: DataFrame, time_col: str, pick: str
    ) -> DataFrame:
        """Return distinct keys and times on days that pass the filter, plus one time per gap.

        With ``pick="min"`` the result includes the next time after any instant on those days.
        With ``pick="max"`` it includes the latest time before it.
        """
        gap_keys = alias_expressions(
            _period=period_index_expr("_day", _DAYS_PER_WORD),
            _marks_ahead=f"bit_count(shiftrightunsigned(_days, {_BIT_INDEX_EXPR}))",
            _marked_time=f"IF({_IS_BIT_SET}, {time_col}, NULL)",
        )
        return (
            self._look_up(points, time_col, "left")
            .groupBy(*self._keys, *gap_keys)
            .agg(*alias_expressions(**{time_col: f"{pick}({time_col})"}))
            .selectExpr(*self._keys, time_col)
        )

    def _look_up(self, points: DataFrame, time_col: str, how: str) -> DataFrame:
        join_condition = expr(
            f"_word = {self._word(period_index_expr('_day', _DAYS_PER_WORD))}"
        )
        return points.selectExpr("*", f"{day_number(time_col)} AS _day").join(
            self._words, join_condition, how
        )

    def _word(self, period: str) -> str:
        # Cast keys to strings so that equal numbers of different types get the same hash.
        hash_inputs = [
            *(f"string({key})" for key in self._keys),
            ring_position_expr(period, _DAYS_PER_WORD),
        ]
        return f"pmod(hash({', '.join(hash_inputs)}), {FILTER_WORDS})"
