"""Graph algorithms whose iteration count is logarithmic in the path length."""

from itertools import cycle

from pyspark.sql import DataFrame

from indexwake.functions.sql import alias_expressions
from indexwake.operators.lookup import join_lookup
from indexwake.scratch import (
    materialize_with_metrics,
    release_scratch_tables,
    scratch_table,
)


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return one row per ``node`` with an edge, labelled with the smallest node in its ``component``.

    This is the alternating large-star and small-star algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), written with ``min`` aggregates and salted joins so
    that the neighbours of a high-degree node are never collected. Self-loops are ignored.
    """
    edges = scratch_table(
        input_edges.filter(f"{src_col} <> {dst_col}")
        .selectExpr(
            f"greatest({src_col}, {dst_col}) AS high",
            f"least({src_col}, {dst_col}) AS low",
        )
        .distinct()
    )

    steps = cycle([_large_star, _small_star])
    unchanged_steps = 0
    while unchanged_steps < 2:
        updated = next(steps)(edges.select("high", "low"))
        deduplicated = updated.groupBy("high", "low").agg(
            *alias_expressions(moved="any(moved)")
        )
        previous, (edges, counts) = edges, materialize_with_metrics(
            scratch_table, deduplicated, moved="count_if(moved)"
        )
        release_scratch_tables(previous)
        unchanged_steps = 0 if counts["moved"] else unchanged_steps + 1
    return edges.selectExpr(
        "explode(array(high, low)) AS node", "low AS component"
    ).distinct()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(*alias_expressions(lowest="min(low)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that node's minimum neighbour, if smaller still."""
    return join_lookup(edges, _get_min_neighbours(edges), {"low": "high"}).selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    return join_lookup(edges, _get_min_neighbours(edges), ["high"]).selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low", "low <> lowest AS moved"
    )


def find_roots(forest: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Add each node's ``root`` and ``depth``. Parent references must not form a cycle.

    Uses pointer jumping: each iteration follows the ancestor's pointer, doubling the distance.
    """
    paths = forest.selectExpr(
        "*",
        f"coalesce({parent_col}, {node_col}) AS root",
        f"int({parent_col} IS NOT NULL) AS depth",
        f"{parent_col} IS NOT NULL AS _open",
    )
    paths, counts = materialize_with_metrics(
        scratch_table, paths, open="count_if(_open)"
    )
    while counts["open"]:
        ancestors = paths.selectExpr(
            node_col, "root AS _root", "depth AS _depth", "_open AS _goes_on"
        )
        extended_paths = join_lookup(
            paths.filter("_open"), ancestors, {"root": node_col}
        ).selectExpr(
            "* EXCEPT (root, depth, _open, _root, _depth, _goes_on)",
            "coalesce(_root, root) AS root",
            "depth + coalesce(_depth, 0) AS depth",
            "coalesce(_goes_on, false) AS _open",
        )
        merged = paths.filter("NOT _open").unionByName(extended_paths).hint("rebalance")
        previous, (paths, counts) = paths, materialize_with_metrics(
            scratch_table, merged, open="count_if(_open)"
        )
        release_scratch_tables(previous)
    return paths.drop("_open")
