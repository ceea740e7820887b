"""Jobs that incrementally update stored bars and results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from indexwake.maintenance.corrections import BarStore, find_restated_results
from indexwake.maintenance.refresh import StudyStore
from indexwake.plans.market_data import MarketData, resolve_output_folder
from indexwake.sources.feeds import clean_corrections
from indexwake.sources.streams import split_by_arrival_time


def bars_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Store one clean bar per symbol and date, then upsert corrections in arrival order."""
    data = MarketData(spark, data_dir)
    store = BarStore(spark, resolve_output_folder(spark, output_dir, "bars"))
    store.initialize(data.bars())
    for batch in split_by_arrival_time(
        data.table("bar_corrections"), "received_at", batches
    ):
        store.merge(clean_corrections(batch))
    return store.bars()


def study_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the published results that change once the price corrections are applied."""
    data = MarketData(spark, data_dir)
    corrections = clean_corrections(data.table("bar_corrections"))
    return find_restated_results(data.actions(), data.bars(), corrections)


def study_quarterly_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut: str = "2022-10-01",
) -> DataFrame:
    """Store the study as of the start of a quarter, then refresh it with later data."""
    data = MarketData(spark, data_dir)
    actions = data.actions("received_at")
    bars = data.bars()
    received_before_cutoff = col("received_at") < cut
    traded_before_cutoff = col("date") < cut

    store = StudyStore(spark, resolve_output_folder(spark, output_dir, "refresh"))
    store.refresh(
        actions.filter(received_before_cutoff).drop("received_at"),
        bars.filter(traded_before_cutoff),
        run=0,
    )
    store.refresh(
        actions.filter(~received_before_cutoff).drop("received_at"),
        bars.filter(~traded_before_cutoff),
        run=1,
    )
    return store.results()
