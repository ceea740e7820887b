"""Jobs that profile the inputs and report data quality issues."""

from pyspark.sql import DataFrame, SparkSession

from indexwake.plans.market_data import MarketData, resolve_output_folder
from indexwake.quality import (
    coverage,
    prices,
    profiles,
    reconciliation,
    rejects,
    workbooks,
)
from indexwake.sources.feeds import parse_feed_actions
from indexwake.sources.files import write_parquet
from indexwake.sources.workbooks import scan_workbooks
from indexwake.study import classification


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the events and bars as a dry run, and report their sizes and date ranges."""
    data = MarketData(spark, data_dir)
    return profiles.input_profile(data.events(), data.delivered_bars())


def input_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first ten actions, five bars and twenty symbols, in input order."""
    data = MarketData(spark, data_dir)
    return profiles.input_preview(data.actions(), data.delivered_bars())


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct event tickers, raw event types and bar symbols, in sorted order."""
    data = MarketData(spark, data_dir)
    return profiles.distinct_values(data.table("index_events"), data.delivered_bars())


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the actions by action, by event type and by label, most frequent first."""
    return profiles.value_counts(MarketData(spark, data_dir).actions())


def approx_top_tickers(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """List the most frequently added or deleted tickers, which have the most weight in the study."""
    top_tickers = profiles.top_tickers(MarketData(spark, data_dir).actions(), count)
    return top_tickers.withColumnRenamed("action_count", "approx_count")


def approx_bar_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the symbol count and typical volume per month in a single scan."""
    return profiles.approx_bar_profile(MarketData(spark, data_dir).delivered_bars())


def workbook_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each input workbook is readable, its columns, and what it would load."""
    scan = scan_workbooks(MarketData(spark, data_dir).table("event_workbooks"))
    report = workbooks.validate_workbooks(scan)
    return report.withColumnRenamed("has_optional_columns", "has_trade_estimate")


def unknown_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the event types and actions in the feed that the classifier does not recognize."""
    feed = MarketData(spark, data_dir).table("action_feed")
    return classification.unknown_categories(feed, action_column="action_text")


def rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine events and bars rejected during loading, with the full row and the reason."""
    data = MarketData(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "quarantine")

    def quarantine(source: str, rejected_df: DataFrame, id_column: str) -> DataFrame:
        return write_parquet(
            rejected_df, folder, f"rejected_{source}.parquet"
        ).selectExpr(
            f"'{source}' AS source", f"{id_column} AS source_id", "reason", "raw_value"
        )

    rejected_events = rejects.find_rejected_events(data.table("index_events"))
    rejected_bars = rejects.find_rejected_bars(data.table("daily_bars"))
    return quarantine("index_events", rejected_events, "event_id").union(
        quarantine("daily_bars", rejected_bars, "bar_id")
    )


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the actions with and without an excess return."""
    return coverage.enrichment_coverage(MarketData(spark, data_dir).enriched())


def unenriched_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each action that is missing an excess return, with the reason."""
    data = MarketData(spark, data_dir)
    reasons = coverage.unenriched_reasons(data.actions(), data.bars())
    return reasons.select("event_id", "action", "ticker", "reason")


def bad_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing, zero and negative prices, and the number of results each one affects."""
    data = MarketData(spark, data_dir)
    return prices.bad_price_report(data.delivered_bars(), data.actions())


def duplicate_bars_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate bars, the record that is kept, and whether the duplicates conflict."""
    return prices.duplicate_bars_report(MarketData(spark, data_dir).delivered_bars())


def missing_bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of consecutive trading days on which a symbol has no bar."""
    return prices.missing_bar_gaps(MarketData(spark, data_dir).bars())


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List runs of three or more consecutive bars in which a symbol's prices are unchanged."""
    return prices.stale_price_runs(MarketData(spark, data_dir).bars())


def price_jump_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List extreme daily price moves, and whether a split or dividend explains each one."""
    data = MarketData(spark, data_dir)
    return prices.price_jump_report(data.bars(), data.table("corporate_actions"))


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find index changes that are missing from the sheets or the feed, or have mismatched dates."""
    data = MarketData(spark, data_dir)
    feed = parse_feed_actions(data.table("action_feed")).distinct()
    return reconciliation.reconcile_sources(data.actions("index_code"), feed)
