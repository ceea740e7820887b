"""Quality checks for bars: invalid or stale prices, price jumps, duplicates and missing days."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from indexwake.analysis.adjustments import add_adjustment_factors
from indexwake.analysis.sessions import get_valid_sessions
from indexwake.functions.numbers import relative_change
from indexwake.functions.sql import CUMULATIVE_FRAME, double, alias_expressions
from indexwake.operators.intervals import Intervals
from indexwake.operators.lookup import Lookup, null_safe_join, join_lookup
from indexwake.operators.series import series_window
from indexwake.scratch import checkpoint, scratch_table
from indexwake.sources.bars import first_bars
from indexwake.study.hedges import DEFAULT_BENCHMARK
from indexwake.study.windows import (
    WINDOW_KEYS,
    join_window_results,
    distinct_windows,
    compute_window_quotes,
)


def bad_price_report(
    bars: DataFrame, actions: DataFrame, benchmark: str = DEFAULT_BENCHMARK
) -> DataFrame:
    """Report each missing, zero or negative open or close, with the number of affected actions."""
    bad_prices = bars.selectExpr(
        "bar_id",
        "symbol",
        "date",
        "stack(2, 'open', open, 'close', close) AS (field, price)",
    ).filter("price IS NULL OR price <= 0")
    usage_counts = _count_price_usage(actions, bars, benchmark)
    problem_expr = "CASE WHEN price = 0 THEN 'zero' WHEN price < 0 THEN 'negative' ELSE 'missing' END"
    return null_safe_join(bad_prices, usage_counts, ["bar_id", "field"]).selectExpr(
        "bar_id",
        "field",
        "symbol",
        "date",
        f"{problem_expr} AS problem",
        "price",
        "coalesce(uses, 0) AS actions_affected",
    )


def _count_price_usage(
    actions: DataFrame, bars: DataFrame, benchmark: str
) -> DataFrame:
    """Count the actions whose stock or hedge leg enters at each open or exits at each close."""
    quotes = compute_window_quotes(
        distinct_windows(actions, ["ticker", lit(benchmark)]),
        bars,
        entry_bar="min_by(bar_id, date)",
        exit_bar="max_by(bar_id, date)",
    )
    quotes = Lookup.of(quotes.select(*WINDOW_KEYS, "entry_bar", "exit_bar"))
    hedge_quotes = quotes.table.filter(col("symbol") == benchmark).selectExpr(
        "ann_date",
        "eff_date",
        "entry_bar AS hedge_entry_bar",
        "exit_bar AS hedge_exit_bar",
    )
    # An action on the benchmark itself uses the same bars for both legs, so count it only once.
    stack_expr = (
        "stack(4, entry_bar, 'open', nullif(hedge_entry_bar, entry_bar), 'open', "
        "exit_bar, 'close', nullif(hedge_exit_bar, exit_bar), 'close') AS (bar_id, field)"
    )
    return (
        join_lookup(
            join_window_results(actions, quotes, how="inner"),
            hedge_quotes,
            ["ann_date", "eff_date"],
        )
        .selectExpr(stack_expr)
        .groupBy("bar_id", "field")
        .agg(*alias_expressions(uses="count(*)"))
    )


def duplicate_bars_report(bars: DataFrame) -> DataFrame:
    """Report each duplicated symbol and date, with the retained bar and any price differences."""
    return (
        bars.filter("symbol <> ''")
        .groupBy("symbol", "date", "open", "close")
        .agg(*alias_expressions(copies="count(*)", first_id="min(bar_id)"))
        .groupBy("symbol", "date")
        .agg(
            *alias_expressions(
                row_count="sum(copies)",
                kept_bar_id="min(first_id)",
                price_versions="count(*)",
                min_close="min(close)",
                max_close="max(close)",
            )
        )
        .filter("row_count > 1")
    )


def missing_bar_gaps(bars: DataFrame, benchmark: str = DEFAULT_BENCHMARK) -> DataFrame:
    """Find runs of benchmark trading days missing between a symbol's consecutive bars.

    Most date gaps are weekends shared by all symbols, so only distinct gaps are joined to the
    trading calendar.
    """
    symbol_dates = (
        bars.filter("symbol <> ''")
        .selectExpr("symbol", "date(date) AS date")
        .distinct()
    )
    is_market_day = col("symbol") == benchmark
    follows_gap = expr("previous < date - 1")
    lagged_dates = symbol_dates.selectExpr(
        "*", f"lag(date) {series_window()} AS previous"
    )
    lagged_dates = scratch_table(lagged_dates.filter(is_market_day | follows_gap))
    market_days = lagged_dates.filter(is_market_day).selectExpr("date AS market_day")
    date_gaps = lagged_dates.filter(follows_gap).selectExpr(
        "symbol", "previous", "date - 1 AS pause_end"
    )

    gap_keys = ["previous", "pause_end"]
    missing_days = Intervals(
        date_gaps.select(*gap_keys).distinct(), [], *gap_keys
    ).join(market_days, "market_day")
    gap_stats = missing_days.groupBy(*gap_keys).agg(
        *alias_expressions(
            gap_start="min(market_day)",
            gap_end="max(market_day)",
            missing_days="count(*)",
        )
    )
    return join_lookup(date_gaps, gap_stats, gap_keys, how="inner").drop(*gap_keys)


def stale_price_runs(bars: DataFrame, min_bars: int = 3) -> DataFrame:
    """Find runs of identical prices in the deduplicated bars, e.g. from a stale feed or a halt.

    A window within such a run shows a return of exactly zero that was not tradable.
    """
    prices = "struct(open, close)"
    is_unchanged = f"close IS NOT NULL AND {prices} <=> lag({prices}) {series_window()}"
    return (
        first_bars(bars)
        .selectExpr(
            "symbol", "date", "close", f"IF({is_unchanged}, NULL, date) AS change"
        )
        .selectExpr("*", f"max(change) {series_window(CUMULATIVE_FRAME)} AS run_start")
        .filter("change IS NULL")
        .groupBy("symbol", "run_start")
        .agg(
            *alias_expressions(
                run_end="max(date)", bar_count="count(*) + 1", close="min(close)"
            )
        )
        .filter(f"bar_count >= {min_bars}")
    )


def price_jump_report(
    bars: DataFrame, corporate_actions: DataFrame, factor: float = 1.4
) -> DataFrame:
    """Report sessions whose close-to-close ratio is above ``factor`` or below ``1 / factor``.

    ``is_explained`` is true if the ratio is within that range after adjusting for splits and
    dividends since the previous session. Other jumps indicate missing corporate actions, bad
    prints or real news.
    """

    def is_jump(return_expr: str) -> str:
        return f"(1 + {return_expr} > {double(factor)} OR (1 + {return_expr}) * {double(factor)} < 1)"

    lag_exprs = [
        f"lag({name}) {series_window()} AS prev_{name}" for name in ("date", "close")
    ]
    jumps = (
        get_valid_sessions(bars)
        .selectExpr("symbol", "date", "close", *lag_exprs)
        .selectExpr("*", f"{relative_change('prev_close', 'close')} AS daily_return")
        .filter(is_jump("daily_return"))
    )
    adjusted_return = relative_change("prev_close", "close * split_factor + dividends")
    return (
        add_adjustment_factors(
            checkpoint(jumps), corporate_actions, "symbol", "prev_date", "date"
        )
        .selectExpr(
            "symbol",
            "date",
            "prev_date",
            "daily_return",
            f"{adjusted_return} AS adjusted_return",
        )
        .selectExpr("*", f"NOT {is_jump('adjusted_return')} AS is_explained")
    )
