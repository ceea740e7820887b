"""Reconcile the event sheets with the action feed, an independent source of the same changes."""

from pyspark.sql import DataFrame

from indexwake.functions.sql import assign, alias_expressions


def reconcile_sources(event_actions: DataFrame, feed_actions: DataFrame) -> DataFrame:
    """Return one row per index, announcement date, ticker and action found in either source.

    ``status`` indicates whether the key is in only one source or, if it is in both, whether the
    latest effective dates match. A union and one aggregation replace a full outer join to avoid
    fan-out on duplicate keys.
    """
    keys = ["index_code", "date(ann_date) AS ann_day", "ticker", "action"]
    event_changes = event_actions.selectExpr(*keys, "date(eff_date) AS in_events")
    feed_changes = feed_actions.selectExpr(*keys, "date(eff_date) AS in_feed")
    changes = (
        event_changes.unionByName(feed_changes, allowMissingColumns=True)
        .filter("index_code IS NOT NULL AND action IN ('add', 'del')")
        .groupBy("index_code", "ann_day", "ticker", "action")
        .agg(
            *alias_expressions(
                event_rows="count(in_events)",
                feed_rows="count(in_feed)",
                event_eff_day="max(in_events)",
                feed_eff_day="max(in_feed)",
            )
        )
    )
    status_expr = (
        "CASE WHEN feed_rows = 0 THEN 'only_events' WHEN event_rows = 0 THEN 'only_feed' "
        "WHEN event_eff_day = feed_eff_day THEN 'match' ELSE 'date_differs' END"
    )
    return assign(changes, status=status_expr)
