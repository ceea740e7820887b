"""Streaming ingestion of workbooks and event rows."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from indexwake.sources.bar_cells import get_bucket_count
from indexwake.sources.bar_store import SMALL_STORE_BARS, CleanBarStore
from indexwake.sources.events import (
    EVENT_COLUMNS,
    checkpoint_actions,
    clean_events,
    to_actions,
)
from indexwake.sources.files import Location, join_path
from indexwake.sources.tables import AppendTable
from indexwake.sources.workbooks import SheetSpec, scan_workbooks
from indexwake.streaming.job import StreamJob
from indexwake.study.classification import classify
from indexwake.study.enrichment import enrich
from indexwake.study.hedges import BenchmarkHedge, Hedge


class WorkbookIngest(StreamJob):
    """Converts a stream of workbooks into classified actions and quarantines rejected workbooks."""

    def __init__(
        self, spark: SparkSession, folder: Location, spec: SheetSpec = SheetSpec()
    ):
        super().__init__(spark, folder)
        self.spec = spec
        self.actions = self.append_table("actions")
        self.quarantine = self.append_table("quarantine")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        scan = scan_workbooks(batch_df, self.spec)
        actions_df = to_actions(
            clean_events(scan.events), keep=["workbook_id", "sheet_row"]
        )
        self.actions.write(classify(actions_df), batch_id)
        self.quarantine.write(batch_df.join(scan.refused, "workbook_id"), batch_id)

    def result(self) -> DataFrame:
        return self.actions.read()


class PricingJob(StreamJob):
    """Base class for jobs that price incoming actions against static bars.

    Unless the bars come from a :class:`CleanBarStore`, the first run builds one in the job's
    directory, and restarts reuse it without reading ``bars``. Each batch reads only the months and
    buckets that its windows overlap.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: Location,
        bars: DataFrame,
        hedge: Hedge = BenchmarkHedge(),
    ):
        super().__init__(spark, folder)
        if not get_bucket_count(bars):
            store = CleanBarStore(spark, join_path(folder, "bar_store"))
            bars = (
                store
                if store.exists()
                else store.build(bars, pack_below=SMALL_STORE_BARS)
            ).bars()
        self.bars = bars
        self.hedge = hedge

    def price(self, actions_df: DataFrame) -> DataFrame:
        """Classify and enrich one batch of actions."""
        return enrich(classify(actions_df), self.bars, self.hedge)


class EventPricing(PricingJob):
    """Converts a stream of raw events into a table of enriched actions."""

    @cached_property
    def actions(self) -> AppendTable:
        """The output table of enriched actions."""
        return self.append_table("actions")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return clean_events(stream).select("event_id", *EVENT_COLUMNS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.actions.write(
            self.price(checkpoint_actions(batch_df, keep=["event_id"]).actions),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.actions.read()
