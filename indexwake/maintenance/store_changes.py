"""Diff the bars in two snapshots of a bar store, and the results priced from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit

from indexwake.maintenance.corrections import differing_results
from indexwake.operators.lookup import Lookup
from indexwake.scratch import checkpoint
from indexwake.sources.bar_cells import prune_by_symbol_months
from indexwake.sources.bar_manifests import Manifest
from indexwake.sources.bar_store import CleanBarStore
from indexwake.sources.bars import BAR_KEYS
from indexwake.study.hedges import DEFAULT_BENCHMARK, BenchmarkHedge
from indexwake.study.windows import (
    WINDOW_KEYS,
    join_window_results,
    distinct_windows,
    join_series_to_windows,
)

_VALUE_TYPES = {
    "open": "double",
    "close": "double",
    "volume": "double",
    "bar_rows": "bigint",
}

_CHANGE_TYPE_EXPR = """
    CASE WHEN old_bar_rows IS NULL THEN 'inserted'
         WHEN new_bar_rows IS NULL THEN 'removed'
         WHEN NOT (old_open <=> new_open AND old_close <=> new_close AND old_volume <=> new_volume)
             THEN 'restated'
         WHEN old_bar_rows <> new_bar_rows THEN 'recounted' END"""


def find_changed_bars(
    store: CleanBarStore, old: Manifest, new: Manifest | None = None
) -> DataFrame:
    """Return each symbol and date whose bar differs between two snapshots, with old and new values.

    ``change`` is ``inserted``, ``removed``, ``restated``, or ``recounted`` if only the source row
    count differs. ``new`` defaults to the latest snapshot, and may predate ``old``.

    Only bars edited between the snapshots are compared, and only their cells are read. If the store
    was rebuilt in between, any bar may differ, so all bars are compared.
    """
    new = new or store.manifest()
    snapshots = [store.bars(old), store.bars(new)]
    if not old.built_in or old.built_in != new.built_in:
        return _diff_bars(*snapshots)
    edited = Lookup.of(store.edited_keys(old, new).union(store.edited_keys(new, old)))
    pruned = [
        prune_by_symbol_months(bars, edited.table, since="date", until="date")
        for bars in snapshots
    ]
    if edited.is_small:
        return _diff_bars(*(edited.matching(bars, BAR_KEYS) for bars in pruned))
    # The filter has false positives, which a snapshot with different bucketing may not have read.
    # Pass the exact keys so that the diff drops them.
    return _diff_bars(
        *map(edited.key_filter(BAR_KEYS).marked, pruned), among=edited.table
    )


def find_changed_results(
    actions: DataFrame,
    store: CleanBarStore,
    old: Manifest,
    new: Manifest | None = None,
    benchmark: str = DEFAULT_BENCHMARK,
) -> DataFrame:
    """Return the actions whose stock or benchmark trade differs between two store snapshots.

    Actions are keyed by ``event_id``, ``action`` and ``ticker``. An action is priced only if its
    stock or benchmark window contains a changed bar, so the cost scales with the number of changes
    rather than the size of the store.
    """
    new = new or store.manifest()
    hedge = BenchmarkHedge(benchmark)
    actions = checkpoint(
        actions.select("event_id", "action", "ticker", "ann_date", "eff_date")
    )
    changes = (
        find_changed_bars(store, old, new)
        .filter("change <> 'recounted'")
        .select(*BAR_KEYS)
    )
    symbols = ["ticker", *hedge.symbols()]
    window_changes = join_series_to_windows(distinct_windows(actions, symbols), changes)
    changed_windows = Lookup.of(window_changes.select(*WINDOW_KEYS).distinct())
    legs = actions.withColumn("held", explode(array(*symbols)))
    affected = (
        join_window_results(legs, changed_windows, "held", "left_semi")
        .drop("held")
        .distinct()
    )
    return differing_results(
        checkpoint(affected), store.bars(old), store.bars(new), hedge
    )


def _diff_bars(
    old: DataFrame, new: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Diff two bar tables in a single shuffle, restricted to the keys in ``among`` if given."""
    combined = _select_prefixed_values(old, "old").unionByName(
        _select_prefixed_values(new, "new"), allowMissingColumns=True
    )
    value_aggs = [
        F.max(name).alias(name) for name in combined.columns if name not in BAR_KEYS
    ]
    combined = combined.withColumn("is_wanted", lit(among is None))
    if among is not None:
        requested_keys = among.withColumn("is_wanted", lit(True))
        combined = combined.unionByName(requested_keys, allowMissingColumns=True)
    return (
        # No task holds both versions of a bar, so map-side aggregation would not help.
        combined.repartition(*BAR_KEYS)
        .groupBy(*BAR_KEYS)
        .agg(*value_aggs, F.max("is_wanted").alias("is_wanted"))
        .filter("is_wanted AND nvl(old_bar_rows, new_bar_rows) IS NOT NULL")
        .selectExpr(
            *BAR_KEYS,
            f"{_CHANGE_TYPE_EXPR} AS change",
            "* EXCEPT (symbol, date, is_wanted)",
        )
        .filter("change IS NOT NULL")
    )


def _select_prefixed_values(bars: DataFrame, side: str) -> DataFrame:
    value_exprs = [
        f"{dtype}({name}) AS {side}_{name}" for name, dtype in _VALUE_TYPES.items()
    ]
    return bars.selectExpr(*BAR_KEYS, *value_exprs)
