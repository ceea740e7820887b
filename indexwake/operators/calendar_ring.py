"""Cyclic time bucketing: split the calendar into fixed-length periods for use as join keys.

Buckets wrap around every ``RING_DAYS``, so even an interval with a sentinel end such as 9999-12-31
maps to a bounded number of them. Days are day numbers, and period lengths are powers of two.
"""

from pyspark.sql import DataFrame

from indexwake.functions.dates import day_number

RING_DAYS = 2_048


def period_index_expr(day: str, period_days: int) -> str:
    """Return SQL for the index of the period containing ``day``."""
    return f"shiftright({day}, {period_days.bit_length() - 1})"


def ring_position_expr(period: str, period_days: int) -> str:
    """Return SQL for a period's bucket: its index modulo the number of periods per cycle."""
    return f"pmod({period}, {RING_DAYS // period_days})"


def explode_periods(
    intervals: DataFrame, start: str, end: str, period_days: int, extra: int = 0
) -> DataFrame:
    """Emit one row per interval and overlapping ``_period``, up to one cycle plus ``extra`` periods."""
    first, last = (
        period_index_expr(day_number(bound), period_days) for bound in (start, end)
    )
    periods = f"sequence({first}, least({last}, {first} + {RING_DAYS // period_days - 1 + extra}))"
    return intervals.filter(f"{start} <= {end}").selectExpr(
        "*", f"explode({periods}) AS _period"
    )
