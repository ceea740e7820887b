"""Incrementally refresh a persisted study as new events and bars arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from indexwake.functions.sql import assign
from indexwake.scratch import checkpoint
from indexwake.sources.bar_cells import (
    CELL_ORDER,
    add_pruning_metadata,
    deduplicate_bars_by_cell,
)
from indexwake.sources.bars import compute_bar_extent
from indexwake.sources.files import Location, join_path
from indexwake.sources.tables import AppendTable, KeyedTable
from indexwake.study.enrichment import ENRICHMENT_COLUMNS, enrich
from indexwake.study.hedges import BenchmarkHedge, Hedge
from indexwake.study.outliers import DEFAULT_THRESHOLD, flag_outliers
from indexwake.study.runner import write_summary
from indexwake.study.summary import group_summary

ACTION_KEYS = ["event_id", "action"]


class StudyStore:
    """Stores enriched actions, their source bars and their summary in one folder."""

    def __init__(
        self, spark: SparkSession, folder: Location, hedge: Hedge = BenchmarkHedge()
    ):
        self.folder = folder
        self.hedge = hedge
        self.bars = AppendTable(spark, join_path(folder, "bars"), CELL_ORDER)
        self.actions = KeyedTable(spark, join_path(folder, "actions"), ACTION_KEYS)

    def refresh(self, new_actions: DataFrame, new_bars: DataFrame, run: int) -> None:
        """Ingest a batch of classified actions and clean bars, and rewrite the summary.

        Only new actions and stored actions whose window overlaps the new bars' date range are
        priced, using the stored bars in their windows. Run numbers must increase; repeating a run
        is idempotent.
        """
        incomplete_runs = set(self.bars.batches()) - {run, *self.actions.batches()}
        if incomplete_runs:
            raise ValueError(
                f"Run {min(incomplete_runs)} was stopped, and has to be repeated first"
            )
        deduped = deduplicate_bars_by_cell(new_bars).withColumnRenamed(
            "bar_rows", "bar_copies"
        )
        self.bars.write(deduped, run)
        if run not in self.actions.batches():
            self.actions.write(
                assign(self._changes(new_actions, run), run=str(run)), run
            )
        write_summary(group_summary(self.actions.read()), self.folder)

    def results(self, outlier_threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
        """Return all actions with outliers flagged across runs and the latest run's ``change``."""
        latest_run = max(self.actions.batches(), default=0)
        change_expr = f"IF(run = {latest_run}, change, 'unchanged') AS change"
        flagged = flag_outliers(self.actions.read(), outlier_threshold)
        return flagged.selectExpr("* EXCEPT (run, change)", change_expr)

    def _changes(self, new_actions: DataFrame, run: int) -> DataFrame:
        bars = add_pruning_metadata(self.bars.read())
        if not self.actions.batches():
            return assign(enrich(new_actions, bars, self.hedge), change="'inserted'")

        stored_actions = self.actions.read()
        extent = checkpoint(compute_bar_extent(self.bars.read_batch(run)))
        overlapping = stored_actions.filter(
            (col("eff_date") >= extent.select("first_bar_date").scalar())
            & (col("ann_date") < extent.select("last_bar_date").scalar())
        )
        stale = overlapping.join(new_actions, ACTION_KEYS, "left_anti").select(
            *new_actions.columns
        )
        actions_to_price = checkpoint(new_actions.union(stale))

        priced = enrich(actions_to_price, bars, self.hedge)
        values_expr = (
            f"struct({', '.join([*new_actions.columns, *ENRICHMENT_COLUMNS])})"
        )
        previous_values = stored_actions.selectExpr(
            *ACTION_KEYS, f"{values_expr} AS _before"
        )
        return (
            priced.join(previous_values, ACTION_KEYS, "left")
            .filter(f"_before IS DISTINCT FROM {values_expr}")
            .selectExpr(
                *priced.columns, "nvl2(_before, 'updated', 'inserted') AS change"
            )
        )
