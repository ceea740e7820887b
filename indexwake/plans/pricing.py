"""Jobs that price the stock actions under various hedges and adjustments."""

from pyspark.sql import DataFrame, SparkSession

from indexwake.analysis import adjustments, peers, renames, sectors, trading_days
from indexwake.functions.sql import alias_expressions
from indexwake.plans.market_data import MarketData, resolve_output_folder
from indexwake.study.enrichment import enrich
from indexwake.study.hedges import NoHedge, basket_hedge, benchmark_returns
from indexwake.study.runner import checkpoint_and_report

_RETURN_COLUMNS = ("stock_return", "hedge_return", "excess_return")


def events_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each action with its entry, exit, holding period and benchmark-hedged returns."""
    return checkpoint_and_report(MarketData(spark, data_dir).enriched()).actions


def asof_entry_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first trading day after the announcement for each action's stock."""
    data = MarketData(spark, data_dir)
    actions = data.actions().select("event_id", "action", "ticker", "ann_date")
    return trading_days.add_next_trading_day(
        actions, data.bars(), "ann_date", "entry_date"
    )


def asof_exit_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the last trading day on or before the effective date for each action's stock."""
    data = MarketData(spark, data_dir)
    actions = data.actions().select("event_id", "action", "ticker", "eff_date")
    return trading_days.add_latest_trading_day(
        actions, data.bars(), "eff_date", "exit_date"
    )


def price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each action's prices on its exact announcement and effective dates."""
    data = MarketData(spark, data_dir)
    priced = trading_days.add_event_date_prices(data.actions(), data.bars())
    return priced.select(
        "event_id", "action", "ticker", "ann_close", "eff_open", "eff_close"
    )


def benchmark_window_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the benchmark's return for each distinct event window, on its own trading calendar."""
    data = MarketData(spark, data_dir)
    windows = (
        data.actions()
        .groupBy("ann_date", "eff_date")
        .agg(*alias_expressions(action_count="count(*)"))
    )
    return benchmark_returns(windows, data.bars())


def hedge_custom_basket(
    spark: SparkSession, data_dir: str, members: tuple[str, ...] = ("QQQ", "ZBROAD")
) -> DataFrame:
    """Hedge each action with an equal-weight fund basket, using the stock's entry and exit dates."""
    data = MarketData(spark, data_dir)
    enriched = enrich(data.actions(), data.bars(), basket_hedge(members))
    return enriched.select(
        "event_id", "action", "entry_date", "exit_date", *_RETURN_COLUMNS
    )


def hedge_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hedge each action with the fund for its stock's sector as of the announcement date."""
    data = MarketData(spark, data_dir)
    hedged = sectors.hedge_by_sector(
        data.actions(), data.bars(), data.table("listings"), data.table("sector_hedges")
    )
    return hedged.select(
        "event_id", "action", "sector", "hedge_symbol", *_RETURN_COLUMNS
    )


def hedge_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the benchmark and all sector funds as hedges by residual return variance."""
    data = MarketData(spark, data_dir)
    funds = sectors.candidate_funds(data.table("sector_hedges"))
    return sectors.compare_hedges(data.actions(), data.bars(), funds)


def matched_peer_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hedge each action with the sector peer that has the closest turnover."""
    data = MarketData(spark, data_dir)
    bars = data.stored_bars("volume")
    hedged = peers.hedge_with_peers(data.actions(), bars, data.table("listings"))
    return hedged.filter("stock_return IS NOT NULL").selectExpr(
        "event_id",
        "action",
        "match_date",
        "peer_symbol",
        "hedge_return AS peer_return",
        "excess_return AS peer_excess_return",
    )


def adjusted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each stock return for splits and dividends within its holding window."""
    data = MarketData(spark, data_dir)
    enriched = enrich(data.actions(), data.bars(), NoHedge())
    return adjustments.compute_adjusted_returns(
        enriched, data.table("corporate_actions")
    ).select(
        "event_id",
        "action",
        "stock_return",
        "split_factor",
        "dividends",
        "adjusted_return",
    )


def adjusted_price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all bars back-adjusted for splits and dividends, for use as study input."""
    data = MarketData(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "adjusted-bars")
    return adjustments.write_adjusted_bars(
        data.bars(), data.table("corporate_actions"), folder
    )


def enrich_across_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each action using its stock's combined price history across ticker changes."""
    data = MarketData(spark, data_dir)
    symbol_changes = data.table("symbol_changes")
    return renames.enrich_across_renames(
        data.actions(), data.bars(), symbol_changes
    ).select(
        "event_id",
        "action",
        "ticker",
        "family_symbol",
        "entry_date",
        "exit_date",
        "stock_return",
        "excess_return",
    )
