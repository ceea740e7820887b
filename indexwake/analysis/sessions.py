"""Trading sessions and daily returns, used by all event-time analyses.

A *session* is the first bar for a symbol and date, provided its close is positive. Prices are not
adjusted for splits or dividends.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, explode, lit

from indexwake.functions.numbers import relative_change
from indexwake.functions.sql import alias_expressions
from indexwake.operators.lookup import Lookup, prepare_lookup_table
from indexwake.operators.series import series_window
from indexwake.sources.bar_cells import filter_by_symbol_table, filter_by_symbols
from indexwake.sources.bars import first_bars
from indexwake.study.hedges import DEFAULT_BENCHMARK


def filter_bars_for_actions(
    bars: DataFrame, actions: DataFrame, benchmark: str = DEFAULT_BENCHMARK
) -> DataFrame:
    """Filter bars to the benchmark and the actions' tickers. Apply before any shuffle or sort."""
    required_symbols = explode(array("ticker", lit(benchmark))).alias("symbol")
    return filter_by_symbol_table(bars, actions.select(required_symbols).distinct())


def get_valid_sessions(bars: DataFrame) -> DataFrame:
    """Deduplicate to the first bar per symbol and date, then keep those with a positive close."""
    return first_bars(bars).filter("close > 0")


def join_benchmark(
    series: DataFrame, benchmark: str, *columns: str, on: str = "date"
) -> DataFrame:
    """Left join the benchmark's ``columns`` on each row's exact date, as ``benchmark_<name>``."""
    return series.join(
        prepare_lookup_table(_select_benchmark_series(series, benchmark, on, *columns)),
        on,
        "left",
    )


def compute_daily_returns(bars: DataFrame) -> DataFrame:
    """Compute close-to-close returns between consecutive sessions, regardless of date gaps."""
    returns = _compute_period_returns(get_valid_sessions(bars), daily_return="close")
    return returns.filter("prev_date IS NOT NULL")


def compute_session_returns(
    bars: DataFrame, benchmark: str = DEFAULT_BENCHMARK
) -> DataFrame:
    """Compute returns net of the benchmark for all sessions, keeping each symbol's first session.

    ``benchmark_return`` covers exactly the same two dates as ``daily_return``, and is null unless
    the benchmark has a session on both. ``abnormal_return`` is the difference.
    """
    sessions = get_valid_sessions(bars)
    benchmark_closes = Lookup.of(
        _select_benchmark_series(sessions, benchmark, "date", "close")
    )
    if benchmark_closes.is_small:
        # Join after repartitioning for the window, so benchmark prices stay out of the shuffle.
        closes = sessions.repartition("symbol").join(
            broadcast(benchmark_closes.table), "date", "left"
        )
    else:
        closes = sessions.join(benchmark_closes.table, "date", "left")
    returns = _compute_period_returns(
        closes, daily_return="close", benchmark_return="benchmark_close"
    )
    return returns.selectExpr("*", "daily_return - benchmark_return AS abnormal_return")


def compute_daily_abnormal_returns(
    bars: DataFrame, benchmark: str = DEFAULT_BENCHMARK
) -> DataFrame:
    """Run :func:`compute_session_returns` and drop each symbol's first session (no return)."""
    return compute_session_returns(bars, benchmark).filter("prev_date IS NOT NULL")


def _select_benchmark_series(
    series: DataFrame, benchmark: str, on: str, *columns: str
) -> DataFrame:
    prefixed_columns = [f"{name} AS benchmark_{name}" for name in columns]
    return filter_by_symbols(series, [benchmark]).selectExpr(on, *prefixed_columns)


def _compute_period_returns(series: DataFrame, **price_columns: str) -> DataFrame:
    lag_exprs = [
        f"lag({name}) {series_window()} AS prev_{name}"
        for name in ["date", *price_columns.values()]
    ]
    return_exprs = {
        name: relative_change(f"prev_{price}", price)
        for name, price in price_columns.items()
    }
    return series.selectExpr("*", *lag_exprs).select(
        "symbol", "date", "prev_date", *alias_expressions(**return_exprs)
    )
