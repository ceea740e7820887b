"""Load statistics for bars: loaded and dropped row counts, and the date range."""

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, Observation

from indexwake.functions.dates import DATE_FORMATS, parse_date_columns
from indexwake.functions.sql import assign, alias_expressions, make_temp_column_name
from indexwake.sources.bars import parse_bars, rename_bar_columns

log = logging.getLogger(__name__)

# monotonically_increasing_id starts each partition's IDs at a multiple of this value.
_IDS_PER_PARTITION = 2**33


class BarReport(NamedTuple):
    """Statistics on bars loaded with a valid date and bars dropped without one.

    The loaded count includes duplicates and blank symbols.
    """

    bar_count: int
    first_bar_date: datetime | None
    last_bar_date: datetime | None
    dropped_bars: int

    @staticmethod
    def totals(rows: str) -> dict[str, str]:
        """Return SQL aggregates for the fields, weighting each date by the ``rows`` expression."""
        return {
            "bar_count": f"coalesce(sum(nvl2(date, {rows}, 0)), 0)",
            "first_bar_date": "string(min(date))",
            "last_bar_date": "string(max(date))",
            "dropped_bars": f"coalesce(sum(nvl2(date, 0, {rows})), 0)",
        }

    @classmethod
    def of(cls, totals: Mapping) -> Self:
        """Build a report from the results of the :meth:`totals` aggregates."""
        count, first, last, dropped = (totals[name] for name in cls._fields)
        return cls(
            count,
            *(bound and datetime.fromisoformat(bound) for bound in (first, last)),
            dropped,
        )

    def combined(self, other: Self) -> Self:
        """Merge the reports of two deliveries."""
        date_bounds = [
            bound for report in (self, other) for bound in report[1:3] if bound
        ]
        return BarReport(
            self.bar_count + other.bar_count,
            min(date_bounds, default=None),
            max(date_bounds, default=None),
            self.dropped_bars + other.dropped_bars,
        )

    def logged(self) -> Self:
        """Log and return the report, with a warning if no bars were loaded."""
        log.info(
            "Loaded %d bars dated from %s to %s; dropped %d without a valid date", *self
        )
        if not self.bar_count:
            log.warning("No bar with a valid date was loaded")
        return self


def report_bars(
    bars: DataFrame, date_formats: Sequence[str] = DATE_FORMATS
) -> BarReport:
    """Scan raw, cleaned or deduplicated bars, then log and return their report.

    Only the dates are read, and for raw bars each distinct date string is parsed only once.
    """
    count_expr = f"sum({_rows_per_bar_expr(bars)})"
    date_counts = (
        rename_bar_columns(bars)
        .groupBy("date")
        .agg(*alias_expressions(bars=count_expr))
    )
    dates = parse_date_columns(date_counts, "date", formats=date_formats)
    return BarReport.of(
        dates.agg(*alias_expressions(**BarReport.totals("bars"))).first()
    ).logged()


class ObservedBars:
    """Cleaned ``bars`` whose report metrics are collected by the first job that scans them."""

    def __init__(self, raw: DataFrame, date_formats: Sequence[str] = DATE_FORMATS):
        self._raw = raw
        self._date_formats = date_formats
        self._observation = Observation()
        parsed = parse_bars(raw, date_formats=date_formats)
        row_id = make_temp_column_name("row", parsed)
        first_row_id = f"IF({row_id} % {_IDS_PER_PARTITION} = 0, {row_id}, NULL)"
        totals = alias_expressions(
            **BarReport.totals(_rows_per_bar_expr(parsed)),
            repeated=f"count({first_row_id}) - size(collect_set({first_row_id}))",
        )
        self.bars = (
            assign(parsed, **{row_id: "monotonically_increasing_id()"})
            .observe(self._observation, *totals)
            .filter("date IS NOT NULL")
            .drop(row_id)
        )

    def report(self, was_scanned: bool) -> BarReport:
        """Log and return the report, reusing observed metrics if a job has scanned all the bars.

        When an executor is lost, Spark recomputes some partitions and their rows are counted twice.
        Duplicate IDs on the partitions' first rows reveal this, and the dates are then rescanned.
        """
        if was_scanned and not (totals := self._observation.get)["repeated"]:
            return BarReport.of(totals).logged()
        return report_bars(self._raw, self._date_formats)


def _rows_per_bar_expr(bars: DataFrame) -> str:
    return "bar_rows" if "bar_rows" in bars.columns else "1L"
