"""Base classes and helpers for streaming jobs with checkpointing and exactly-once writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from indexwake.sources.files import Location, join_path
from indexwake.sources.tables import AppendTable, KeyedTable, SortOrder

DEDUPLICATION_SALT_BUCKETS = 64

_ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that maintains tables in ``folder``.

    Spark checkpoints to the same directory and replays an unfinished micro-batch with the same
    batch ID. The tables skip IDs that are already committed, so restarting a job on the same
    directory neither loses nor duplicates data.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: Location):
        self.spark = spark
        self.folder = folder

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start the job. Keyword arguments are passed to ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", join_path(self.folder, "progress"))
            .foreachBatch(self.store)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, stop, and return :meth:`result`."""
        self.start(*streams, availableNow=True).awaitTermination()
        return self.result()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def append_table(self, name: str, order: SortOrder = ()) -> AppendTable:
        """Return an append-only table in the job's directory."""
        return AppendTable(
            self.spark, join_path(self.folder, name), order, consecutive=True
        )

    def keyed_table(
        self, name: str, keys: list[str], order: SortOrder = ()
    ) -> KeyedTable:
        """Return a table in the job's directory that upserts rows by ``keys``."""
        return KeyedTable(
            self.spark,
            join_path(self.folder, name),
            keys,
            order=order,
            consecutive=True,
        )


class AggregateJob(StreamJob):
    """A streaming aggregation whose changed groups are upserted into one table."""

    output_mode = "update"
    table_name: str
    keys: list[str]

    def __init__(self, spark: SparkSession, folder: Location):
        super().__init__(spark, folder)
        self.table = self.keyed_table(self.table_name, self.keys)

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        with _use_state_store_settings(streams[0].sparkSession):
            return super().start(*streams, **trigger)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.table.write(batch_df, batch_id):
            # An already committed batch must still be evaluated to advance the state store.
            batch_df.write.format("noop").mode("append").save()

    def result(self) -> DataFrame:
        return self.table.read()


def deduplicate_stream(stream: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate a stream by ``id_col``, no matter how often or how late duplicates arrive.

    Streaming deduplication has no map-side combine, so all duplicates of a hot key would reach one
    task. A salted first pass reduces them to one row per salt bucket. Call this before any shuffle
    so that a retried task assigns the same salt to each row.
    """
    salted_df = stream.selectExpr(
        "*", f"int(rand(0) * {DEDUPLICATION_SALT_BUCKETS}) AS _lane"
    )
    return (
        salted_df.dropDuplicates([id_col, "_lane"])
        .drop("_lane")
        .dropDuplicates([id_col])
    )


@contextmanager
def _use_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Apply the session settings that a stateful query copies at startup, restoring them on exit.

    State that never expires outgrows the heap, so default to RocksDB unless a provider is set.
    State partitions are never coalesced, so in local mode having more than one per core only adds
    overhead.
    """
    conf, sc = spark.conf, spark.sparkContext
    settings = {name: conf.get(name, value) for name, value in _ROCKSDB_STATE.items()}
    if sc.master.startswith("local"):
        settings["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    original_settings = {name: conf.get(name, None) for name in settings}
    for name, value in settings.items():
        conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)
