"""Backfill jobs that replay a table's full history through a streaming job and return the result.

When rerun with the same ``output_dir``, a backfill resumes where it stopped and processes any data
added to the table since. To process a source continuously, start the corresponding job from
``indexwake.streaming`` on it.
"""

from pyspark.sql import DataFrame, SparkSession

from indexwake.plans.market_data import BAR_STORE, MarketData, resolve_output_folder
from indexwake.sources.bar_store import SMALL_STORE_BARS, CleanBarStore
from indexwake.sources.files import join_path
from indexwake.sources.streams import STREAM_SCHEMAS, stream_table
from indexwake.streaming.action_feed import LiveSummary, OutlierAlerts
from indexwake.streaming.events import EventPricing, WorkbookIngest
from indexwake.streaming.job import StreamJob
from indexwake.streaming.positions import PositionTracking
from indexwake.streaming.price_feed import (
    CurrentCorrections,
    FeedHealth,
    StoreCorrections,
)


def _run_backfill(job: StreamJob, data: MarketData, *tables: str) -> DataFrame:
    def read_stream(table: str) -> DataFrame:
        staging_dir = join_path(job.folder, f"pieces/{table}")
        return stream_table(
            data.spark, data.path(table), STREAM_SCHEMAS[table], staging_dir
        )

    return job.catch_up(*map(read_stream, tables))


def _get_static_bars(data: MarketData) -> DataFrame:
    """Return the stored bars if available, otherwise raw bars for the job to build its own store."""
    return store.bars() if (store := data.bar_store()) else data.raw_bars()


def stream_workbook_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the workbooks into a table of classified actions, quarantining invalid files."""
    data = MarketData(spark, data_dir)
    job = WorkbookIngest(
        spark, resolve_output_folder(spark, output_dir, "workbook-ingest")
    )
    return _run_backfill(job, data, "event_workbooks")


def stream_events_enrich(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the events into a table of actions priced against the stored bars."""
    data = MarketData(spark, data_dir)
    job = EventPricing(
        spark,
        resolve_output_folder(spark, output_dir, "pricing"),
        _get_static_bars(data),
    )
    return _run_backfill(job, data, "index_events")


def stream_group_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the action feed into the group summary, deduplicating messages."""
    data = MarketData(spark, data_dir)
    job = LiveSummary(
        spark,
        resolve_output_folder(spark, output_dir, "live-summary"),
        _get_static_bars(data),
    )
    return _run_backfill(job, data, "action_feed")


def stream_outlier_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the action feed, alerting on returns that are outliers relative to the batch study."""
    data = MarketData(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "alerts")
    job = OutlierAlerts(spark, folder, _get_static_bars(data), history=data.actions())
    return _run_backfill(job, data, "action_feed")


def stream_bar_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the price feed into a table with the latest version of each corrected bar."""
    data = MarketData(spark, data_dir)
    job = CurrentCorrections(
        spark, resolve_output_folder(spark, output_dir, "corrections")
    )
    return _run_backfill(job, data, "bar_corrections")


def stream_store_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the price feed into ``<output_dir>/bar_store``, building the store if it is missing."""
    data = MarketData(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "live-store")
    store = CleanBarStore(spark, join_path(folder, BAR_STORE))
    if not store.exists():
        store.build(data.raw_bars(), pack_below=SMALL_STORE_BARS)
    return _run_backfill(
        StoreCorrections(spark, folder, store), data, "bar_corrections"
    )


def stream_feed_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the price feed into daily counts of deliveries, cancellations and late arrivals."""
    data = MarketData(spark, data_dir)
    job = FeedHealth(spark, resolve_output_folder(spark, output_dir, "feed-health"))
    return _run_backfill(job, data, "bar_corrections")


def stream_position_tracking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream events and bars into a table of each action's status and return to date."""
    data = MarketData(spark, data_dir)
    job = PositionTracking(spark, resolve_output_folder(spark, output_dir, "positions"))
    return _run_backfill(job, data, "index_events", "daily_bars")
