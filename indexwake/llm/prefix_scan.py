"""Parallel prefix scan for any associative SQL operation, which window functions do not support."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame

from indexwake.functions.sql import alias_expressions
from indexwake.scratch import checkpoint

BLOCK_ITEMS = 64


def prefix_scan(
    items: DataFrame, combine: Callable[[str, str], str], longest: int
) -> DataFrame:
    """Replace each ``value`` with the inclusive prefix aggregate of its ``series``.

    ``number`` is an item's zero-based index in its series, and ``longest`` is the maximum series
    length. Blocks are scanned in parallel, their totals are scanned recursively, and each block is
    then combined with the total of the preceding blocks. No task needs more than one block at once.
    """
    append_expr = f"array_append(done, {combine('element_at(done, -1)', 'item')})"
    scan_expr = f"aggregate(slice(own, 2, size(own)), slice(own, 1, 1), (done, item) -> {append_expr})"
    blocks = (
        items.groupBy("series", *alias_expressions(block=f"number DIV {BLOCK_ITEMS}"))
        .agg(
            *alias_expressions(
                own="sort_array(collect_list(struct(number, value))).value"
            )
        )
        .selectExpr("series", "block", f"{scan_expr} AS running")
    )
    prefixes_expr = "running"
    if longest > BLOCK_ITEMS:
        blocks = checkpoint(blocks)
        totals = blocks.selectExpr(
            "series", "block AS number", "element_at(running, -1) AS value"
        )
        scanned_totals = prefix_scan(totals, combine, math.ceil(longest / BLOCK_ITEMS))
        carries = scanned_totals.selectExpr(
            "series", "number + 1 AS block", "value AS carry"
        )
        blocks = blocks.join(carries.hint("merge"), ["series", "block"], "left")
        prefixes_expr = f"IF(block = 0, running, transform(running, own -> {combine('carry', 'own')}))"
    exploded = blocks.selectExpr(
        "series", "block", f"posexplode({prefixes_expr}) AS (place, value)"
    )
    return exploded.selectExpr(
        "series", f"block * {BLOCK_ITEMS} + place AS number", "value"
    )
