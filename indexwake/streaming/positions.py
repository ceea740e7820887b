"""Track a position for each announced action from the event and bar streams."""

from pyspark.sql import DataFrame, SparkSession

from indexwake.functions.dates import month_number
from indexwake.functions.numbers import holding_return
from indexwake.functions.sql import assign, alias_expressions
from indexwake.operators.lookup import Lookup, null_safe_join, join_lookup
from indexwake.operators.pruning import compute_covering_ranges, in_ranges_expr
from indexwake.scratch import checkpoint
from indexwake.sources.bar_cells import (
    CELL_ORDER,
    add_pruning_metadata,
    deduplicate_bars_by_cell,
)
from indexwake.sources.bars import clean_bars
from indexwake.sources.events import clean_events, to_actions
from indexwake.sources.files import Location
from indexwake.streaming.job import StreamJob
from indexwake.study.windows import (
    WINDOW_KEYS,
    join_window_results,
    distinct_windows,
    join_series_to_windows,
)

_ACTION_COLUMNS = ["event_id", "action", "ticker", "ann_date", "eff_date"]


class PositionTracking(StreamJob):
    """Maintains each action's status and return to date. Takes two streams: events, then bars.

    A position's state holds only its earliest and latest bars, each with a ``bar_id`` to break ties
    between duplicates. Merging new bars into this state is order-independent, so existing positions
    are joined only to the current micro-batch's bars. Because an event may arrive after its prices,
    bars are also persisted, sorted by symbol bucket and month, and new positions read only the
    pages that overlap their windows. Each symbol's latest bar date determines when a window ends.
    """

    def __init__(self, spark: SparkSession, folder: Location):
        super().__init__(spark, folder)
        self.bars = self.append_table("bars", order=CELL_ORDER)
        self.horizons = self.keyed_table("horizons", ["symbol"])
        self.positions = self.keyed_table(
            "positions", ["event_id", "action"], order="last_month"
        )

    def prepare(self, events: DataFrame, bars: DataFrame) -> DataFrame:
        actions = assign(
            to_actions(clean_events(events), keep=["event_id"]).select(
                *_ACTION_COLUMNS
            ),
            first_month=month_number("ann_date"),
            last_month=month_number("eff_date"),
        )
        return actions.unionByName(
            bars.selectExpr("struct(*) AS bar"), allowMissingColumns=True
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_bars = clean_bars(batch_df.filter("bar IS NOT NULL").select("bar.*"))
        self.bars.write(
            deduplicate_bars_by_cell(incoming_bars.drop("volume")), batch_id
        )
        new_bars = self.bars.read_batch(batch_id)
        self.horizons.write(self._later_horizons(new_bars), batch_id)

        new_actions = checkpoint(batch_df.filter("bar IS NULL").drop("bar"))
        upserts = _add_boundary_bars(
            new_actions, add_pruning_metadata(self.bars.read())
        )
        if self.positions.batches():
            upserts = upserts.unionByName(self._advanced(new_bars))
        self.positions.write(upserts, batch_id)

    def result(self) -> DataFrame:
        positions = join_lookup(
            self.positions.read(), self.horizons.read(), {"ticker": "symbol"}
        )
        return assign(
            positions, is_over="eff_date <= greatest(ann_date, horizon)"
        ).selectExpr(
            "event_id",
            "action",
            "ticker",
            "IF(earliest IS NULL, IF(is_over, 'missed', 'waiting'), IF(is_over, 'closed', 'open')) "
            "AS status",
            "earliest.date AS entry_date",
            "latest.date AS last_date",
            f"{holding_return('earliest.open', 'latest.close')} AS return_so_far",
        )

    def _later_horizons(self, new_bars: DataFrame) -> DataFrame:
        """Return the latest bar date of each symbol whose high-water mark the new bars advance."""
        horizons = new_bars.groupBy("symbol").agg(
            *alias_expressions(horizon="max(date)")
        )
        if not self.horizons.batches():
            return horizons
        stored_horizons = self.horizons.read().withColumnRenamed("horizon", "known")
        return null_safe_join(
            horizons, stored_horizons, ["symbol"], "left_anti", "known >= horizon"
        )

    def _advanced(self, new_bars: DataFrame) -> DataFrame:
        """Merge the new bars into the stored positions and return only the changed rows."""
        state_expr = "struct(earliest, latest)"
        month_ranges = compute_covering_ranges(
            new_bars, month_number("date"), month_number("date")
        )
        existing = self.positions.read(
            in_ranges_expr("first_month", month_ranges, "last_month")
        ).selectExpr("* EXCEPT (earliest, latest)", f"{state_expr} AS before")
        merged = assign(
            _add_boundary_bars(checkpoint(existing), new_bars),
            earliest="least(earliest, before.earliest)",
            latest="greatest(latest, before.latest)",
        )
        return merged.filter(f"before IS DISTINCT FROM {state_expr}").drop("before")


def _add_boundary_bars(actions: DataFrame, bars: DataFrame) -> DataFrame:
    """Add the ``earliest`` and ``latest`` bars in each action's window as struct columns."""
    boundary_bars = (
        join_series_to_windows(distinct_windows(actions), bars)
        .groupBy(*WINDOW_KEYS)
        .agg(
            *alias_expressions(
                earliest="min(struct(date, bar_id, open))",
                latest="max(struct(date, ~bar_id AS precedence, close))",
            )
        )
    )
    return join_window_results(actions, Lookup.of(boundary_bars))
