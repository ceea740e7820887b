"""Jobs that persist cleaned bars to a reusable table, and jobs that read prices only from it.

A store built in ``<data_dir>/bar_store`` is also used by all other jobs that need prices.
"""

from pyspark.sql import DataFrame, SparkSession

from indexwake.maintenance.corrections import append_new_days
from indexwake.maintenance.store_changes import find_changed_bars, find_changed_results
from indexwake.plans.market_data import MarketData, resolve_output_folder
from indexwake.sources.bar_manifests import Manifest
from indexwake.sources.bar_store import CleanBarStore
from indexwake.sources.bars import write_clean_bars
from indexwake.sources.feeds import clean_corrections
from indexwake.sources.files import Location
from indexwake.study.enrichment import enrich
from indexwake.study.runner import EventStudy, StudyConfig, checkpoint_and_report


def _store(data: MarketData, folder: Location | None) -> CleanBarStore:
    """Return the store in ``folder``, building it if it does not exist."""
    store = CleanBarStore(
        data.spark, resolve_output_folder(data.spark, folder, "bar-store")
    )
    return store if store.exists() else store.build(data.raw_bars())


def _resolve_input_store(data: MarketData, folder: Location | None) -> CleanBarStore:
    """Get or build the input store, preferring the data directory's when ``folder`` is None."""
    return (data.bar_store() if folder is None else None) or _store(data, folder)


def _apply_store_corrections(
    data: MarketData, folder: Location | None
) -> CleanBarStore:
    return _store(data, folder).correct(
        clean_corrections(data.table("bar_corrections"))
    )


def _get_baseline_manifest(store: CleanBarStore, version: int | None) -> Manifest:
    """Return the manifest for ``version``, defaulting to the version the store was built in."""
    return store.manifest(version or store.manifest().built_in or 1)


def bar_store_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Build or replace the clean bar store and list its contents by symbol and month."""
    store = CleanBarStore(spark, resolve_output_folder(spark, output_dir, "bar-store"))
    return store.build(
        MarketData(spark, data_dir).raw_bars(), buckets=buckets
    ).catalogue()


def bar_store_extend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new days from the price feed to the store and list its contents."""
    data = MarketData(spark, data_dir)
    store = _store(data, output_dir)
    append_new_days(store, clean_corrections(data.table("bar_corrections")))
    return store.catalogue()


def bar_store_correct(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the price feed's updates, inserts and deletes to the store and list its contents."""
    return _apply_store_corrections(MarketData(spark, data_dir), output_dir).catalogue()


def bar_store_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: int | None = None,
) -> DataFrame:
    """Apply corrections and list bars changed since the store's build or version ``since``."""
    store = _apply_store_corrections(MarketData(spark, data_dir), output_dir)
    return find_changed_bars(store, _get_baseline_manifest(store, since))


def stored_study_restatement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: int | None = None,
) -> DataFrame:
    """Apply corrections and list results changed since the store's build or version ``since``."""
    data = MarketData(spark, data_dir)
    store = _apply_store_corrections(data, output_dir)
    return find_changed_results(
        data.actions(), store, _get_baseline_manifest(store, since)
    )


def bars_clean_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all clean bars, including duplicates, to a table optimized for symbol lookups."""
    bars = MarketData(spark, data_dir).delivered_bars()
    return write_clean_bars(
        bars, resolve_output_folder(spark, output_dir, "clean-bars"), "bars.parquet"
    )


def stored_events_enrich(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Enrich each action with stored prices, reading only the cells that overlap its windows."""
    data = MarketData(spark, data_dir)
    bars = _resolve_input_store(data, store_dir).bars()
    return checkpoint_and_report(enrich(data.actions(), bars)).actions


def stored_event_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Run the full study against the bar store and return every action with its outlier flag."""
    data = MarketData(spark, data_dir)
    bars_path = _resolve_input_store(data, store_dir).folder
    folder = resolve_output_folder(spark, output_dir, "study")
    return (
        EventStudy(StudyConfig(data.path("index_events"), bars_path, folder))
        .run(spark)
        .flagged
    )
