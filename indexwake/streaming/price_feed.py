"""Streaming jobs that track bar corrections, apply them to a store and monitor feed health."""

from pyspark.sql import DataFrame, SparkSession

from indexwake.functions.dates import seconds_between
from indexwake.functions.sql import alias_expressions
from indexwake.sources.bar_store import SMALL_STORE_BARS, CleanBarStore
from indexwake.sources.bars import BAR_KEYS
from indexwake.sources.feeds import CURRENT_VERSION, clean_corrections
from indexwake.sources.files import Location
from indexwake.streaming.job import AggregateJob, StreamJob, deduplicate_stream

LATE_AFTER_SECONDS = 3_600


class CurrentCorrections(AggregateJob):
    """Maintains each corrected bar's current version. Cancelled bars are kept with null prices."""

    table_name = "corrections"
    keys = ["symbol", "trade_day"]

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            deduplicate_stream(clean_corrections(stream), "correction_id")
            .groupBy(*BAR_KEYS)
            .agg(*alias_expressions(version_count="count(*)", version=CURRENT_VERSION))
            .selectExpr(
                "symbol",
                "date(date) AS trade_day",
                "version_count",
                "version.correction_id",
                "version.issued_at",
                "version.is_cancel",
                "IF(version.is_cancel, NULL, version.open) AS open",
                "IF(version.is_cancel, NULL, version.close) AS close",
            )
        )


class StoreCorrections(StreamJob):
    """Applies corrections to a bar store as they arrive, so that studies use up-to-date prices.

    The stream is stateless. The store records which correction was applied to each bar, so writes
    are idempotent under message redelivery and micro-batch replay. The store is compacted once it
    has more than ``most_parts`` parts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: Location,
        bar_store: CleanBarStore,
        most_parts: int = 256,
    ):
        super().__init__(spark, folder)
        self.bar_store = bar_store
        self.most_parts = most_parts

    def prepare(self, stream: DataFrame) -> DataFrame:
        return clean_corrections(stream)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        manifest = self.bar_store.correct(batch_df).manifest()
        if len(manifest.parts) > self.most_parts:
            self.bar_store.compact(
                manifest.buckets,
                pack_below=SMALL_STORE_BARS if manifest.is_packed else 0,
            )

    def result(self) -> DataFrame:
        return self.bar_store.catalogue()


class FeedHealth(AggregateJob):
    """Counts deliveries, distinct messages, cancellations and late arrivals per issue date."""

    table_name = "daily_counts"
    keys = ["issue_day"]

    def prepare(self, stream: DataFrame) -> DataFrame:
        deliveries = stream.selectExpr(
            "correction_id",
            "date(issued_at) AS issue_day",
            "is_cancel",
            f"{seconds_between('issued_at', 'received_at')} AS delay",
        )
        # Union a date-only row per delivery with a full row per deduplicated message.
        combined = deliveries.select("issue_day").unionByName(
            deduplicate_stream(deliveries, "correction_id"), allowMissingColumns=True
        )
        return combined.groupBy("issue_day").agg(
            *alias_expressions(
                delivery_count="count_if(correction_id IS NULL)",
                message_count="count(correction_id)",
                cancel_count="count_if(is_cancel)",
                late_count=f"count_if(delay > {LATE_AFTER_SECONDS})",
                max_delay_seconds="max(bigint(floor(delay)))",
            )
        )
