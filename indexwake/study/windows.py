"""Holding windows: a symbol's bars from announcement (exclusive) to effective date (inclusive).

A position is bought at the open of the window's first bar and sold at the close of its last. Each
symbol has its own trading calendar, defined by the dates on which it has a bar.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

from indexwake.errors import require_columns
from indexwake.functions.dates import parse_date_columns
from indexwake.functions.numbers import finite
from indexwake.functions.sql import alias_expressions
from indexwake.operators.intervals import Intervals
from indexwake.operators.lookup import Lookup
from indexwake.sources.bar_cells import in_cells_of
from indexwake.sources.bars import first_bars

WINDOW_KEYS = ("symbol", "ann_date", "eff_date")


def distinct_windows(
    actions: DataFrame, symbols: Sequence[Column | str] = ("ticker",)
) -> DataFrame:
    """Return the actions' distinct holding windows for the given symbol columns."""
    symbol = explode(array(*symbols)).alias("symbol")
    return actions.select(symbol, "ann_date", "eff_date").distinct()


def join_series_to_windows(windows: DataFrame, series: DataFrame) -> DataFrame:
    """Range-join each window to the time series rows inside it, on ``symbol`` and ``date``."""
    intervals = Intervals(windows, ["symbol"], "ann_date", "eff_date")
    return intervals.join(
        intervals.candidates(in_cells_of(series, intervals), "date"), "date"
    )


def join_bars_to_windows(windows: DataFrame, bars: DataFrame) -> DataFrame:
    """Range-join each window to its bars, deduplicated to the first per symbol and date.

    Most non-matching bars are filtered out during the scan, before any shuffle. For stored bars,
    they are pruned without being read.
    """
    require_columns(bars, ["date", "symbol", "open", "close"], "the daily bars")
    intervals = Intervals(windows, ["symbol"], "ann_date", "eff_date")
    needs_deduplication = "bar_rows" not in bars.columns
    pruned_bars = in_cells_of(parse_date_columns(bars, "date"), intervals)
    candidate_bars = intervals.candidates(
        pruned_bars, "date", will_shuffle=needs_deduplication
    )
    return intervals.join(first_bars(candidate_bars), "date")


def compute_window_quotes(
    windows: DataFrame, bars: DataFrame, **measures: str
) -> DataFrame:
    """Compute entry and exit dates and prices for each distinct window that contains a bar.

    A missing price never shifts the entry or exit to another bar. The ``bar_rows`` count includes
    duplicates. ``measures`` are additional aggregates over the window's deduplicated bars.
    """
    return aggregate_window_bars(join_bars_to_windows(windows, bars), **measures)


def aggregate_window_bars(window_bars: DataFrame, **measures: str) -> DataFrame:
    """Like :func:`compute_window_quotes`, for deduplicated bars already joined to their windows."""
    quote_exprs = alias_expressions(
        entry_date="min(date)",
        exit_date="max(date)",
        entry_open=finite("min_by(open, date)"),
        entry_close=finite("min_by(close, date)"),
        exit_close=finite("max_by(close, date)"),
        bar_rows="sum(bar_rows)",
        **measures,
    )
    return window_bars.groupBy(*WINDOW_KEYS).agg(*quote_exprs)


def join_window_results(
    actions: DataFrame,
    window_results: Lookup,
    symbol: str = "ticker",
    how: str = "left",
) -> DataFrame:
    """Join per-window results to the actions on symbol, announcement date and effective date."""
    join_keys = {symbol: "symbol", "ann_date": "ann_date", "eff_date": "eff_date"}
    return window_results.attach_to(actions, join_keys, how)
