"""Index history derived from events alone: overlaps, membership intervals and replacement chains."""

from pyspark.sql import DataFrame

from indexwake.functions.sql import alias_expressions
from indexwake.operators.asof import asof_join
from indexwake.operators.graph import find_roots
from indexwake.operators.lookup import join_lookup
from indexwake.operators.ordered import OrderedGroups
from indexwake.sources.events import HAS_DATES


def deduplicate_index_changes(actions: DataFrame, *value_cols: str) -> DataFrame:
    """Return one row per index change, with the lowest ``event_id`` and that row's ``value_cols``.

    Rows are duplicates if they match on index, ticker, action, announcement date and effective date.
    """
    dedup_keys = ["index_code", "ticker", "action", "ann_date", "eff_date"]
    first_value_exprs = {name: f"min_by({name}, event_id)" for name in value_cols}
    return actions.groupBy(*dedup_keys).agg(
        *alias_expressions(event_id="min(event_id)", **first_value_exprs)
    )


def count_overlapping_actions(actions: DataFrame) -> DataFrame:
    """For each action, count other events' actions on its ticker with an overlapping pending period.

    Avoids a pairwise join by using two running totals per ticker: the overlap count is the number
    of intervals that start before this one ends, minus those that end at or before its start.
    """
    endpoints = actions.selectExpr(
        "event_id",
        "ticker",
        "action",
        "ann_date < eff_date AS is_pending",
        "stack(2, ann_date, true, eff_date, false) AS (moment, is_start)",
    )
    # Compute each count for all actions and for additions only; deletions are the difference.
    subset_filters = {"all": "is_pending", "adds": "is_pending AND action = 'add'"}
    count_exprs, overlap_exprs = {}, {}
    for name, predicate in subset_filters.items():
        count_exprs[f"{name}_starts"] = f"count_if({predicate} AND is_start)"
        count_exprs[f"{name}_ends"] = f"count_if({predicate} AND NOT is_start)"
        prior_starts = f"{name}_starts_so_far - {name}_starts"
        overlap_exprs[name] = (
            f"max(IF(is_start, 0, {prior_starts})) - max(IF(is_start, {name}_ends_so_far, 0)) "
            f"- count_if({predicate} AND is_start)"
        )

    endpoint_counts = endpoints.groupBy("ticker", "moment").agg(
        *alias_expressions(**count_exprs)
    )
    running_totals = OrderedGroups.by_time(
        endpoint_counts, ["ticker"], "moment"
    ).running(sums={f"{name}_so_far": name for name in count_exprs})
    # An event that adds and deletes the same ticker is one group, so it never overlaps itself.
    return (
        join_lookup(endpoints, running_totals, ["ticker", "moment"])
        .groupBy("event_id", "ticker", "is_pending")
        .agg(*alias_expressions(**overlap_exprs, actions="collect_set(action)"))
        .selectExpr("*", "explode(actions) AS action")
        .selectExpr(
            "event_id",
            "action",
            "ticker",
            "IF(is_pending, `all`, 0) AS overlap_count",
            "IF(is_pending, IF(action = 'add', `all` - adds, adds), 0) AS opposite_count",
        )
    )


def build_membership_intervals(actions: DataFrame) -> DataFrame:
    """Build ``member_from`` to ``member_until`` intervals per index and ticker.

    ``member_until`` is null for current members. On the same date, deletions apply before additions.
    Adding a member or deleting a non-member is a no-op, so a ticker is a member after a change date
    if and only if it was added on that date.
    """
    keys = ["index_code", "ticker"]
    changes_by_date = (
        actions.filter("index_code IS NOT NULL")
        .groupBy(*keys, "eff_date")
        .agg(
            *alias_expressions(
                added="bool_or(action = 'add')", deleted="bool_or(action = 'del')"
            )
        )
    )
    return (
        OrderedGroups.by_time(changes_by_date, keys, "eff_date")
        .neighbours(
            previous={"was_member": "added"},
            following={"member_until": "IF(deleted, eff_date, NULL)"},
        )
        .filter("added AND (deleted OR was_member IS NOT TRUE)")
        .selectExpr(*keys, "eff_date AS member_from", "member_until")
    )


def trace_replacement_chains(events: DataFrame) -> DataFrame:
    """Trace each cleaned event back to the root of its ticker replacement chain.

    The predecessor is the latest strictly earlier addition of the deleted ticker to the same index,
    with ties broken by lowest ``event_id``. ``depth`` is the number of steps to ``root_event_id``.
    """
    changes = events.filter(f"index_code IS NOT NULL AND {HAS_DATES}")
    additions = (
        changes.filter("add_ticker <> ''")
        .groupBy("index_code", "add_ticker", "eff_date")
        .agg(*alias_expressions(first_id="min(event_id)"))
    )
    edges = asof_join(
        changes,
        additions,
        keys={"index_code": "index_code", "del_ticker": "add_ticker"},
        time="eff_date",
        history_time="eff_date",
        values={"predecessor_id": "first_id"},
        inclusive=False,
    )
    with_roots = find_roots(
        edges.select("event_id", "predecessor_id"), "event_id", "predecessor_id"
    )
    return with_roots.withColumnRenamed("root", "root_event_id")
