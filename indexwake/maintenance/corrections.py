"""Apply bar corrections (restatements, inserts and cancellations) and find the affected results."""

from pyspark.sql import DataFrame, SparkSession

from indexwake.functions.sql import assign, alias_expressions
from indexwake.operators.day_filter import DayBloomFilter
from indexwake.operators.lookup import null_safe_join
from indexwake.scratch import scratch_table
from indexwake.sources.bar_runs import get_sorted_first_bars
from indexwake.sources.bar_store import CleanBarStore
from indexwake.sources.bars import BAR_KEYS, first_bars
from indexwake.sources.feeds import get_latest_corrections
from indexwake.sources.files import Location
from indexwake.sources.tables import KeyedTable
from indexwake.study.enrichment import enrich
from indexwake.study.hedges import DEFAULT_BENCHMARK, BenchmarkHedge, Hedge
from indexwake.study.windows import distinct_windows

_CLEAN_COLUMNS = [*BAR_KEYS, "open", "close", "volume", "correction_id"]


def apply_corrections(bars: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the deduplicated bars with all corrections applied, without persisting anything."""
    latest_corrections = get_latest_corrections(corrections)
    uncorrected_bars = _to_versioned_bars(bars).join(
        latest_corrections, BAR_KEYS, "left_anti"
    )
    return _standing(uncorrected_bars.unionByName(latest_corrections))


def append_new_days(store: CleanBarStore, corrections: DataFrame) -> None:
    """Append the feed's current bars that are dated after the store's last loaded date.

    Existing bars are not restated. The call is idempotent, as a rerun finds no later dates.
    """
    manifest = store.manifest()
    if last_date := manifest.report.last_bar_date:
        corrections = corrections.filter(f"date > timestamp_ntz'{last_date}'")
    new_bars = get_latest_corrections(corrections).filter("NOT is_cancel")
    store.add(
        new_bars, delivery=f"new days {len(manifest.deliveries) + 1}, after {last_date}"
    )


class BarStore:
    """A persisted table with one bar per symbol and date, into which corrections are upserted.

    Rows are versioned and cancelled bars are kept as tombstones, so a late-arriving older
    correction cannot overwrite a newer one or restore a cancelled bar.
    """

    def __init__(self, spark: SparkSession, path: Location):
        self.table = KeyedTable(spark, path, BAR_KEYS)

    def initialize(self, bars: DataFrame) -> None:
        """Write the deduplicated bars as the initial batch, unless it already exists."""
        self.table.write(_to_versioned_bars(get_sorted_first_bars(bars)), batch=0)

    def merge(self, corrections: DataFrame) -> None:
        """Idempotently upsert the clean corrections that are newer than the stored versions."""
        corrected = self.table.read().filter("correction_id IS NOT NULL")
        versions = corrected.selectExpr(
            *BAR_KEYS, "struct(issued_at, correction_id) AS _stored"
        )
        updates = null_safe_join(
            get_latest_corrections(corrections), versions, BAR_KEYS
        ).filter("_stored IS NULL OR _stored < struct(issued_at, correction_id)")
        self.table.write(updates.drop("_stored"), batch=self.table.batches()[-1] + 1)

    def bars(self) -> DataFrame:
        """Return the current, uncancelled bars. ``correction_id`` is null if never corrected."""
        return _standing(self.table.read())


def find_restated_results(
    actions: DataFrame,
    bars: DataFrame,
    corrections: DataFrame,
    benchmark: str = DEFAULT_BENCHMARK,
) -> DataFrame:
    """Return the actions whose stock or benchmark trade changes once corrections are applied.

    A single scan selects the bars near the actions' windows, and is reused to price both versions.
    """
    hedge = BenchmarkHedge(benchmark)
    windows = distinct_windows(actions, ["ticker", *hedge.symbols()])
    pruned_bars = DayBloomFilter(windows, ["symbol"], "ann_date", "eff_date").marked(
        bars, "date"
    )
    published = scratch_table(first_bars(pruned_bars).drop("bar_id", "volume"))
    corrected = assign(apply_corrections(published, corrections), bar_rows="1L")
    return differing_results(actions, published, corrected, hedge)


def differing_results(
    actions: DataFrame, published: DataFrame, corrected: DataFrame, hedge: Hedge
) -> DataFrame:
    """Return the actions whose stock or hedge trade differs between two bar tables."""
    join_keys = ["event_id", "action", "ticker"]

    def price_actions(bars: DataFrame, prefix: str) -> DataFrame:
        return enrich(actions, bars, hedge).selectExpr(
            *join_keys,
            f"struct(entry_date, exit_date, entry_open, exit_close) AS {prefix}_stock",
            f"struct(hedge_entry_open, hedge_exit_close) AS {prefix}_hedge",
            f"excess_return AS {prefix}_excess_return",
        )

    return (
        price_actions(published, "old")
        .join(price_actions(corrected, "new"), join_keys)
        .selectExpr(
            *join_keys,
            "old_stock IS DISTINCT FROM new_stock AS stock_changed",
            "old_hedge IS DISTINCT FROM new_hedge AS hedge_changed",
            "old_excess_return",
            "new_excess_return",
        )
        .filter("stock_changed OR hedge_changed")
    )


def _to_versioned_bars(bars: DataFrame) -> DataFrame:
    volume_expr = "volume" if "volume" in bars.columns else "NULL"
    return first_bars(bars).selectExpr(
        *BAR_KEYS,
        "CAST(NULL AS timestamp_ntz) AS issued_at",
        "bigint(NULL) AS correction_id",
        "false AS is_cancel",
        "open",
        "close",
        f"double({volume_expr}) AS volume",
    )


def _standing(versioned_bars: DataFrame) -> DataFrame:
    return versioned_bars.filter("NOT is_cancel").select(*_CLEAN_COLUMNS)
