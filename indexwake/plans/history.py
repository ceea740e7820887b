"""Jobs that reconstruct index and ticker history. No price data is required."""

from pyspark.sql import DataFrame, SparkSession

from indexwake.analysis import index_history, renames
from indexwake.plans.market_data import MarketData, resolve_output_folder
from indexwake.sources.files import write_parquet


def overlapping_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each action, count the other index changes pending on its stock at the same time."""
    return index_history.count_overlapping_actions(
        MarketData(spark, data_dir).actions()
    )


def index_membership_spells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a table of membership intervals for each stock and index."""
    intervals = index_history.build_membership_intervals(
        MarketData(spark, data_dir).actions("index_code")
    )
    folder = resolve_output_folder(spark, output_dir, "membership")
    return write_parquet(intervals, folder, "index_membership_spells.parquet")


def replacement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the chains of constituents that replaced one another in each index."""
    return index_history.trace_replacement_chains(MarketData(spark, data_dir).events())


def symbol_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers linked by symbol changes and identify each group's current ticker."""
    return renames.build_symbol_families(
        MarketData(spark, data_dir).table("symbol_changes")
    )
