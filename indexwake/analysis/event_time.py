"""Event-time analysis of returns and volume, with offsets in each stock's own trading days.

These functions sort all input bars by symbol and date, so prefilter with ``filter_bars_for_actions``.
"""

from pyspark.sql import DataFrame

from indexwake.analysis.sessions import get_valid_sessions, join_benchmark
from indexwake.functions.numbers import holding_return, relative_change
from indexwake.functions.sql import assign, alias_expressions, over
from indexwake.operators.lookup import Lookup, join_lookup
from indexwake.operators.series import (
    series_window,
    add_surrounding_rows,
    add_trailing_mean,
)
from indexwake.scratch import checkpoint
from indexwake.sources.bars import first_bars
from indexwake.study.enrichment import HAS_EXCESS
from indexwake.study.hedges import DEFAULT_BENCHMARK
from indexwake.study.windows import (
    WINDOW_KEYS,
    join_window_results,
    distinct_windows,
    join_series_to_windows,
)


def compute_abnormal_return_curve(
    enriched: DataFrame, returns: DataFrame, days_before: int = 10, days_after: int = 20
) -> DataFrame:
    """Compute the mean and cumulative abnormal return per classification and ``day_offset``.

    ``returns`` holds each session's ``abnormal_return``, as produced by ``compute_session_returns``.
    Offset 0 is the stock's first session after the announcement. An action with missing offsets
    still contributes to the others.
    """
    announcements = (
        enriched.filter(HAS_EXCESS)
        .groupBy("classification", "ticker", "ann_date")
        .agg(*alias_expressions(n="count(*)"))
    )
    returns = returns.select("symbol", "date", "abnormal_return")
    event_windows = add_surrounding_rows(
        announcements, returns, "ticker", "ann_date", days_before, days_after + 1
    )
    curve = (
        event_windows.selectExpr(
            "classification",
            "n",
            "array_size(earlier) AS day_zero",
            "posexplode(concat(earlier, later).abnormal_return) AS (day, abnormal_return)",
        )
        .filter("abnormal_return IS NOT NULL")
        .selectExpr("*", "day - day_zero AS day_offset")
        .groupBy("classification", "day_offset")
        .agg(
            *alias_expressions(
                event_count="sum(n)",
                mean_abnormal_return="sum(n * abnormal_return) / sum(n)",
            )
        )
    )
    cumulative_window = over(["classification"], ["day_offset"])
    return assign(
        curve,
        cumulative_abnormal_return=f"sum(mean_abnormal_return) {cumulative_window}",
    )


def compute_announcement_gaps(
    actions: DataFrame, bars: DataFrame, benchmark: str = DEFAULT_BENCHMARK
) -> DataFrame:
    """Add the gap return from the last close at or before the announcement to the entry open.

    This part of the reaction is not tradable and is excluded from the study. The benchmark return
    uses exactly the same two dates. Only actions with an entry bar and a preceding bar are
    returned.
    """
    prices = _get_prices_with_benchmark(bars, benchmark)
    stock_return = holding_return("eve.close", "entry.open")
    benchmark_return = holding_return("eve.benchmark_close", "entry.benchmark_open")
    keys = ["ticker", "ann_date"]
    gaps = (
        add_surrounding_rows(
            actions.select(*keys).distinct(), prices, *keys, before=1, after=1
        )
        .selectExpr(*keys, "get(earlier, 0) AS eve", "get(later, 0) AS entry")
        .filter("eve IS NOT NULL")
        .selectExpr(
            *keys,
            "eve.date AS last_close_date",
            "entry.date AS entry_date",
            f"{stock_return} AS gap_return",
            f"{stock_return} - {benchmark_return} AS excess_gap_return",
        )
    )
    return join_lookup(actions, gaps, keys).filter("entry_date <= eff_date")


def compute_post_effective_reversal(
    enriched: DataFrame,
    bars: DataFrame,
    days: int = 10,
    benchmark: str = DEFAULT_BENCHMARK,
) -> DataFrame:
    """Add the excess return over the ``days`` sessions after the exit, and a reversal flag.

    Only actions with an excess return and a positive exit price are returned.
    """

    def build_forward_return(price_col: str) -> str:
        return relative_change(
            price_col, f"lead({price_col}, {days}) {series_window()}"
        )

    forward_returns = join_benchmark(
        get_valid_sessions(bars), benchmark, "close"
    ).selectExpr(
        "symbol AS ticker",
        "date AS exit_date",
        f"lead(date, {days}) {series_window()} AS post_date",
        f"{build_forward_return('close')} - {build_forward_return('benchmark_close')} AS post_excess_return",
    )
    closed_positions = checkpoint(enriched.filter(f"{HAS_EXCESS} AND exit_close > 0"))
    keys = ["ticker", "exit_date"]
    exit_lookup = Lookup.of(closed_positions.select(*keys).distinct())
    with_forward_returns = join_lookup(
        closed_positions, exit_lookup.matching(forward_returns, keys), keys
    )
    return assign(
        with_forward_returns,
        reversed="sign(excess_return) * sign(post_excess_return) < 0",
    )


def compute_abnormal_volume(
    actions: DataFrame, bars: DataFrame, baseline_days: int = 60
) -> DataFrame:
    """Add the ratios of entry, exit and mean event-window volume to baseline volume.

    The baseline is the mean over the ``baseline_days`` bars before the entry. Negative volumes are
    treated as null. Only actions with at least one bar in their event window are returned.
    """
    cleaned_volumes = first_bars(bars).selectExpr(
        "symbol", "date", "IF(volume >= 0, volume, NULL) AS volume"
    )
    volumes = add_trailing_mean(
        cleaned_volumes, "volume", baseline_days, name="normal_volume"
    )
    baseline = "min_by(normal_volume, date)"
    ratios = (
        join_series_to_windows(distinct_windows(actions), volumes)
        .groupBy(*WINDOW_KEYS)
        .agg(
            *alias_expressions(
                baseline_volume=baseline,
                entry_ratio=f"try_divide(min_by(volume, date), {baseline})",
                exit_ratio=f"try_divide(max_by(volume, date), {baseline})",
                window_ratio=f"try_divide(avg(volume), {baseline})",
            )
        )
    )
    return join_window_results(actions, Lookup.of(ratios), how="inner")


def compute_timing_grid(
    actions: DataFrame,
    bars: DataFrame,
    max_entry_delay: int = 3,
    max_exit_shift: int = 2,
    benchmark: str = DEFAULT_BENCHMARK,
) -> DataFrame:
    """Summarize excess returns per classification for each entry delay and earlier or later exit.

    Delays and shifts are measured in the stock's own bars. The benchmark uses exactly the same dates.
    """
    prices = _get_prices_with_benchmark(bars, benchmark)
    event_windows = actions.groupBy(
        "classification", "ticker", "ann_date", "eff_date"
    ).agg(*alias_expressions(n="count(*)"))
    with_entries = (
        add_surrounding_rows(
            event_windows, prices, "ticker", "ann_date", after=max_entry_delay + 1
        )
        .filter("get(later, 0).date <= eff_date")
        .selectExpr(*event_windows.columns, "later AS entries")
    )
    stock_return = holding_return("bought.open", "sold.close")
    benchmark_return = holding_return("bought.benchmark_open", "sold.benchmark_close")
    return (
        add_surrounding_rows(
            with_entries,
            prices,
            "ticker",
            "eff_date",
            max_exit_shift + 1,
            max_exit_shift,
        )
        .selectExpr("*", "posexplode(concat(earlier, later)) AS (exit_position, sold)")
        .selectExpr("*", "exit_position + 1 - array_size(earlier) AS exit_shift")
        .selectExpr("*", "posexplode(entries) AS (entry_delay, bought)")
        .selectExpr("*", f"{stock_return} - {benchmark_return} AS excess_return")
        .filter(
            f"exit_shift <= {max_exit_shift} AND bought.date <= sold.date AND {HAS_EXCESS}"
        )
        .groupBy("classification", "entry_delay", "exit_shift")
        .agg(
            *alias_expressions(
                event_count="sum(n)",
                mean_excess_return="sum(n * excess_return) / sum(n)",
                win_rate="sum(IF(excess_return > 0, n, 0)) / sum(n)",
            )
        )
    )


def _get_prices_with_benchmark(bars: DataFrame, benchmark: str) -> DataFrame:
    prices = first_bars(bars).select("symbol", "date", "open", "close")
    return join_benchmark(prices, benchmark, "open", "close")
