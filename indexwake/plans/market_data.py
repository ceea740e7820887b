"""Access to a directory of market data tables and the study stages shared by most jobs."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from indexwake.analysis.sessions import filter_bars_for_actions
from indexwake.scratch import checkpoint, new_shared_path, scratch_table
from indexwake.session import run_concurrently
from indexwake.sources.bar_cells import get_bucket_count
from indexwake.sources.bar_runs import get_sorted_first_bars
from indexwake.sources.bar_store import CleanBarStore
from indexwake.sources.bars import clean_bars, read_raw_bars
from indexwake.sources.events import clean_events, to_actions
from indexwake.sources.files import Location, join_path, read_parquet
from indexwake.study.classification import classify
from indexwake.study.enrichment import enrich

log = logging.getLogger(__name__)

BAR_STORE = "bar_store"

_PRICE_COLUMNS = ("symbol", "date", "open", "close", "bar_rows")


@dataclass(frozen=True)
class MarketData:
    """Reader for the tables at ``<folder>/<name>.parquet``, each a Parquet file or directory.

    Prices are read from ``<folder>/bar_store`` if that store has been built.
    """

    spark: SparkSession
    folder: Location

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return join_path(self.folder, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        """Read a table without transforming it."""
        return read_parquet(self.spark, self.path(name), name)

    def events(self) -> DataFrame:
        """Return the cleaned index events."""
        return clean_events(self.table("index_events"))

    def actions(self, *extra_columns: str) -> DataFrame:
        """Return the classified stock actions with ``event_id`` and any extra event columns."""
        return classify(to_actions(self.events(), ["event_id", *extra_columns]))

    def raw_bars(self) -> DataFrame:
        """Read the raw daily bars."""
        return read_raw_bars(self.spark, self.path("daily_bars"))

    def delivered_bars(self) -> DataFrame:
        """Return all cleaned daily bars, including duplicates and blank symbols."""
        return clean_bars(self.raw_bars())

    def bar_store(self) -> CleanBarStore | None:
        """Return the store of cleaned bars, or ``None`` if it has not been built."""
        store = CleanBarStore(self.spark, join_path(self.folder, BAR_STORE))
        return store if store.exists() else None

    def bars_path(self) -> str:
        """Return the path that :meth:`bars` reads from."""
        return store.folder if (store := self.bar_store()) else self.path("daily_bars")

    def bars(self) -> DataFrame:
        """Return bars for pricing from the store, falling back to :meth:`delivered_bars`."""
        return store.bars() if (store := self.bar_store()) else self.delivered_bars()

    def stored_bars(self, *extra_columns: str) -> DataFrame:
        """Materialize cleaned prices for reuse, keeping the first bar per symbol and date."""
        return _materialize_bars(self.bars(), *extra_columns)

    def actions_with_bars(self) -> tuple[DataFrame, DataFrame]:
        """Return checkpointed actions and :meth:`stored_bars` for their tickers and the benchmark."""
        actions, bars = run_concurrently(
            self.spark, lambda: checkpoint(self.actions()), self.bars
        )
        return actions, _materialize_bars(filter_bars_for_actions(bars, actions))

    def enriched(self, *extra_columns: str) -> DataFrame:
        """Return the actions priced against the default benchmark."""
        return enrich(self.actions(*extra_columns), self.bars())

    def results(self, *columns: str) -> DataFrame:
        """Select columns from the enriched actions and checkpoint them for multi-pass statistics."""
        return checkpoint(self.enriched().selectExpr(*columns))


def resolve_output_folder(
    spark: SparkSession, output_dir: Location | None, job_name: str
) -> Location:
    """Return ``output_dir`` if provided, otherwise a new path on shared storage."""
    if output_dir is None:
        output_dir = new_shared_path(spark, job_name)
        log.info("Writing to %s", output_dir)
    return output_dir


def _materialize_bars(bars: DataFrame, *extra_columns: str) -> DataFrame:
    if get_bucket_count(bars):
        return bars.select(*_PRICE_COLUMNS, *extra_columns, "stored_in")
    pruned_bars = bars if "volume" in extra_columns else bars.drop("volume")
    deduplicated_bars = get_sorted_first_bars(pruned_bars).select(
        *_PRICE_COLUMNS, *extra_columns
    )
    return scratch_table(deduplicated_bars, {"compression": "zstd"})
