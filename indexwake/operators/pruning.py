"""Range predicates for Parquet data skipping when reading a subset of a sorted table.

They match every required row but may also match others, so they must be followed by a join.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from indexwake.functions.sql import alias_expressions

MAX_RANGES = 64


def compute_covering_ranges(
    df: DataFrame, low: str, high: str, bucket_width: int = 1
) -> list[tuple[int, int]]:
    """Return at most ``MAX_RANGES`` integer ranges that cover every row's ``[low, high]``.

    Rows whose ``low`` falls in the same bucket of size ``bucket_width`` share a range.
    """
    buckets = (
        df.filter(f"{low} <= {high}")
        .groupBy(
            *alias_expressions(cell=f"pmod({low} DIV {bucket_width}, {MAX_RANGES})")
        )
        .agg(*alias_expressions(start=f"min({low})", end=f"max({high})"))
    )
    return merge_ranges(buckets.drop("cell").collect())


def merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort inclusive integer ranges and merge those that overlap or are adjacent."""
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def in_ranges_expr(
    column: str, ranges: Sequence[tuple[int, int]], end_col: str | None = None
) -> str:
    """Return SQL testing whether ``column``, or ``[column, end_col]``, overlaps any of the ranges."""
    predicates = [
        f"{column} <= {end} AND {end_col or column} >= {start}" for start, end in ranges
    ]
    return " OR ".join(predicates) or "false"
