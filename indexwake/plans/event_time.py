"""Jobs that analyze daily prices and volumes around index actions."""

from pyspark.sql import DataFrame, SparkSession

from indexwake.analysis import event_time, flows, positions, sessions
from indexwake.plans.market_data import MarketData, resolve_output_folder
from indexwake.session import run_concurrently
from indexwake.sources.files import write_parquet
from indexwake.study.enrichment import enrich
from indexwake.study.hedges import NoHedge


def daily_abnormal_returns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a table of each symbol's close-to-close returns, net of the benchmark."""
    returns = sessions.compute_daily_abnormal_returns(
        MarketData(spark, data_dir).bars()
    )
    folder = resolve_output_folder(spark, output_dir, "returns")
    return write_parquet(returns, folder, "daily_abnormal_returns.parquet")


def abnormal_return_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's mean and cumulative abnormal return around the announcement."""
    actions, bars = MarketData(spark, data_dir).actions_with_bars()
    enriched, returns = run_concurrently(
        spark,
        lambda: enrich(actions, bars),
        lambda: sessions.compute_session_returns(bars),
    )
    return event_time.compute_abnormal_return_curve(enriched, returns)


def announcement_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overnight price gap after each announcement, which occurs too early to trade."""
    actions, bars = MarketData(spark, data_dir).actions_with_bars()
    return event_time.compute_announcement_gaps(actions, bars).select(
        "event_id",
        "action",
        "last_close_date",
        "entry_date",
        "gap_return",
        "excess_gap_return",
    )


def post_effective_reversal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether each stock's return reverses in the ten sessions after the effective date."""
    actions, bars = MarketData(spark, data_dir).actions_with_bars()
    return event_time.compute_post_effective_reversal(
        enrich(actions, bars), bars
    ).select(
        "event_id",
        "action",
        "excess_return",
        "post_date",
        "post_excess_return",
        "reversed",
    )


def abnormal_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the volume in each action's window with the stock's pre-event baseline."""
    data = MarketData(spark, data_dir)
    return event_time.compute_abnormal_volume(data.actions(), data.bars()).select(
        "event_id",
        "action",
        "baseline_volume",
        "entry_ratio",
        "exit_ratio",
        "window_ratio",
    )


def net_index_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net estimated flows across indexes per stock and day, in days of normal turnover."""
    data = MarketData(spark, data_dir)
    return flows.compute_net_index_flows(data.actions("index_code"), data.bars())


def entry_exit_timing_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's returns over a grid of entry delays and exit offsets."""
    actions, bars = MarketData(spark, data_dir).actions_with_bars()
    return event_time.compute_timing_grid(actions, bars)


def window_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each action's best and worst interim returns and maximum drawdown."""
    data = MarketData(spark, data_dir)
    return positions.compute_window_excursions(data.actions(), data.bars()).select(
        "event_id",
        "action",
        "best_return",
        "worst_return",
        "worst_date",
        "max_drawdown",
    )


def long_short_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a hedged calendar-time portfolio that is long additions and short deletions."""
    actions, bars = MarketData(spark, data_dir).actions_with_bars()
    return positions.simulate_long_short_portfolio(
        enrich(actions, bars, NoHedge()), bars
    )
