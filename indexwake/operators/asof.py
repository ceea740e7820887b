"""As-of join: match each row to the nearest row in time from another table, at any distance."""

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import DataFrame

from indexwake.operators.lookup import join_lookup
from indexwake.operators.ordered import OrderedGroups


def asof_join(
    df: DataFrame,
    history: DataFrame,
    *,
    keys: Mapping[str, str],
    time: str,
    history_time: str,
    values: Mapping[str, str],
    direction: Literal["backward", "forward"] = "backward",
    inclusive: bool = True,
) -> DataFrame:
    """Add ``values`` from the history row nearest to each row's ``time``.

    Only the distinct (key, time) pairs of ``df`` are unioned with the history, and the combined
    timeline is scanned in calendar blocks, so the work is linear and no task gets a whole key.

    Args:
        history: At most one row per key and time.
        keys: Join keys of ``df``, mapped to those of ``history``. Null keys never match.
        values: New column names, mapped to expressions on ``history``. Null for unmatched rows.
        direction: Whether to look for the latest earlier row or the earliest later one.
        inclusive: Whether a history row at exactly ``time`` matches.
    """
    if direction not in ("backward", "forward"):
        raise ValueError(
            f"direction must be 'backward' or 'forward', not {direction!r}"
        )
    is_backward = direction == "backward"

    # Wrap values in a struct so nulls are not skipped. The time is never null and is faster unwrapped.
    if list(values.values()) == [history_time]:
        pack_expr = history_time
        unpack_expr = f"_match AS {next(iter(values))}"
    else:
        fields = ", ".join(f"{value} AS {name}" for name, value in values.items())
        pack_expr = f"struct({fields})"
        unpack_expr = "_match.*"

    probe_rows = df.selectExpr(*keys, time).distinct().selectExpr("*", "0 AS _side")
    history_rows = history.selectExpr(
        *[f"{right_key} AS {left_key}" for left_key, right_key in keys.items()],
        f"{history_time} AS {time}",
        f"{-1 if is_backward == inclusive else 1} AS _side",
        f"{pack_expr} AS _match",
    )
    timeline = probe_rows.unionByName(history_rows, allowMissingColumns=True).filter(
        " AND ".join(f"{name} IS NOT NULL" for name in [*keys, time])
    )
    ordered = OrderedGroups.by_time(timeline, list(keys), time, ties=["_side"])
    if is_backward:
        scanned = ordered.neighbours(previous={"_match": "_match"})
    else:
        scanned = ordered.neighbours(following={"_match": "_match"})
    matches = scanned.filter("_side = 0").selectExpr(*keys, time, unpack_expr)
    return join_lookup(df, matches, [*keys, time])
