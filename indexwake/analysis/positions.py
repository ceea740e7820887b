"""Position-level risk metrics and portfolio simulation for index actions."""

from pyspark.sql import DataFrame

from indexwake.analysis.sessions import compute_session_returns
from indexwake.functions.numbers import relative_change
from indexwake.functions.sql import CUMULATIVE_FRAME, alias_expressions, over
from indexwake.operators.intervals import Intervals
from indexwake.operators.lookup import Lookup
from indexwake.operators.ordered import OrderedGroups
from indexwake.study.hedges import DEFAULT_BENCHMARK
from indexwake.study.windows import (
    WINDOW_KEYS,
    join_window_results,
    join_bars_to_windows,
    distinct_windows,
)


def compute_window_excursions(actions: DataFrame, bars: DataFrame) -> DataFrame:
    """Add the best and worst interim return and the maximum drawdown of a long position.

    The price path consists of the window's positive closes. Actions without a price path or a
    positive entry price are dropped. Each distinct window is processed once and contains at most
    one bar per date.
    """
    cumulative_window = over(WINDOW_KEYS, ["date"], CUMULATIVE_FRAME)
    price_path = (
        join_bars_to_windows(distinct_windows(actions), bars)
        .selectExpr(
            "*",
            f"first(open) {cumulative_window} AS paid",
            f"max(close) {cumulative_window} AS highest_close",
        )
        .filter("paid > 0 AND close > 0")
    )
    peak = "greatest(paid, highest_close)"
    excursions = price_path.groupBy(*WINDOW_KEYS).agg(
        *alias_expressions(
            best_return=relative_change("min(paid)", "max(close)"),
            worst_return=relative_change("min(paid)", "min(close)"),
            worst_date="min(struct(close, date)).date",
            max_drawdown=f"max(({peak} - close) / {peak})",
        )
    )
    return join_window_results(actions, Lookup.of(excursions), how="inner")


def simulate_long_short_portfolio(
    enriched: DataFrame, bars: DataFrame, benchmark: str = DEFAULT_BENCHMARK
) -> DataFrame:
    """Compute the daily performance of an equal-weighted long/short portfolio.

    The portfolio is long every pending addition and short every pending deletion. Positions open
    at the entry day's close and earn abnormal returns. Returns are not compounded.
    """
    positions = (
        enriched.selectExpr("ticker AS symbol", "entry_date", "exit_date", "action")
        .groupBy("symbol", "entry_date", "exit_date")
        .agg(
            *alias_expressions(
                longs="count_if(action = 'add')", shorts="count_if(action = 'del')"
            )
        )
        .filter("longs + shorts > 0")
    )
    returns = compute_session_returns(bars, benchmark).filter(
        "abnormal_return IS NOT NULL"
    )
    holding_periods = Intervals(positions, ["symbol"], "entry_date", "exit_date")
    daily_results = (
        holding_periods.join(holding_periods.candidates(returns, "date"), "date")
        .groupBy("date")
        .agg(
            *alias_expressions(
                long_count="sum(longs)",
                short_count="sum(shorts)",
                portfolio_return="sum((longs - shorts) * abnormal_return) / sum(longs + shorts)",
            )
        )
    )
    with_cumulative_return = OrderedGroups.by_range(
        daily_results, [], ["date"]
    ).running(sums={"cumulative_return": "portfolio_return"})
    with_peak = OrderedGroups.by_range(with_cumulative_return, [], ["date"]).running(
        maxima={"peak": "cumulative_return"}
    )
    return with_peak.selectExpr(
        "* EXCEPT (peak)", "greatest(peak, 0) - cumulative_return AS drawdown"
    )
