"""Partition pruning and data skipping for bars stored by month and symbol bucket.

A *cell* holds the bars for one (bucket, month) pair. Stored bars identify their cell in the struct
column ``stored_in``, and a predicate on it lets the scan skip other cells. This module builds those
predicates. The functions also accept any other bars, including stored bars that were filtered,
joined, or had their symbols or dates replaced: anything that cannot be pruned safely is read.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import pairwise
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from indexwake.functions.dates import year_month
from indexwake.functions.sql import (
    add_column_metadata,
    assign,
    alias_expressions,
    string_literal,
)
from indexwake.limits import coalesce_if_small
from indexwake.operators.intervals import Intervals
from indexwake.operators.lookup import Lookup
from indexwake.operators.pruning import merge_ranges
from indexwake.sources.bar_runs import get_sorted_first_bars

# Maximum number of symbols pushed down as an IN filter, which lets the scan skip pages in a cell.
LISTED_SYMBOLS = 1_000

# Cells stored as ranges of sorted files, rather than directories, add no overhead and can be many.
SORTED_BUCKETS = 256
CELL_ORDER = ("bucket", "month")

# Column metadata on symbol and date, so it is dropped when either is replaced by an expression.
_BUCKETS_METADATA_KEY = "indexwake.buckets"
_ANY_MONTH = 10**9

# In sorted files the cell predicate is evaluated per row, so a long one is slow. Above this many
# (bucket, month range) pairs, filter on a few covering blocks instead.
_MAX_LISTED_RANGES = 64
_MAX_COVERING_BLOCKS = 8


class _CellBlock(NamedTuple):
    """The cells in ``buckets`` from month ``low`` to month ``high``, inclusive."""

    low: int
    high: int
    buckets: frozenset[int]

    @property
    def cell_count(self) -> int:
        first, last = (
            month // 100 * 12 + month % 100 for month in (self.low, self.high)
        )
        return (last - first + 1) * len(self.buckets)

    @property
    def condition(self) -> str:
        bucket_ids = sorted(self.buckets)
        return (
            f"stored_in.month >= {self.low} AND stored_in.month <= {self.high} "
            f"AND stored_in.bucket >= {bucket_ids[0]} AND stored_in.bucket <= {bucket_ids[-1]} "
            f"AND array_contains(array({', '.join(map(str, bucket_ids))}), stored_in.bucket)"
        )

    def joined(self, other: Self) -> Self:
        low = min(self.low, other.low)
        high = max(self.high, other.high)
        return _CellBlock(low, high, self.buckets | other.buckets)


def bucket_expr(symbol: str, buckets: int) -> str:
    """Return a SQL expression for the hash bucket of a cleaned symbol."""
    return f"int(pmod(xxhash64(string({symbol})), {buckets}))"


def add_cell_columns(bars: DataFrame, buckets: int = SORTED_BUCKETS) -> DataFrame:
    """Append the ``month`` and ``bucket`` columns that determine where cleaned bars are stored."""
    cell_exprs = {"month": year_month("date"), "bucket": bucket_expr("symbol", buckets)}
    return assign(bars.drop("stored_in"), **cell_exprs)


def deduplicate_bars_by_cell(bars: DataFrame) -> DataFrame:
    """Deduplicate bars and add the cell columns. The same shuffle clusters and sorts each cell."""
    return add_cell_columns(
        get_sorted_first_bars(bars, [bucket_expr("symbol", SORTED_BUCKETS), "month"])
    )


def add_pruning_metadata(table: DataFrame, buckets: int = SORTED_BUCKETS) -> DataFrame:
    """Enable cell pruning on a table that was written with :func:`add_cell_columns`."""
    cell_expr = f"struct(month, bucket, {buckets} AS buckets) AS stored_in"
    bars = table.selectExpr("* EXCEPT (month, bucket)", cell_expr)
    return add_column_metadata(
        bars, ["symbol", "date"], {_BUCKETS_METADATA_KEY: buckets}
    )


def get_bucket_count(bars: DataFrame) -> int | None:
    """Return the bucket count if ``stored_in`` still matches the symbols and dates, else None."""
    bucket_counts = {
        field.name: field.metadata.get(_BUCKETS_METADATA_KEY) for field in bars.schema
    }
    return (
        bucket_counts.get("symbol")
        if "stored_in" in bucket_counts and bucket_counts.get("date")
        else None
    )


def filter_by_symbols(bars: DataFrame, symbols: Sequence[str]) -> DataFrame:
    """Filter bars to a short list of symbols. For stored bars, only matching buckets are read."""
    if buckets := get_bucket_count(bars):
        bucket_exprs = (
            bucket_expr(string_literal(symbol), buckets) for symbol in symbols
        )
        bars = _filter_cells(bars, [_in_buckets_expr(bucket_exprs)] if symbols else [])
    return bars.filter(col("symbol").isin(*symbols))


def filter_by_symbol_table(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Like :func:`filter_by_symbols`, for a DataFrame of any size with a ``symbol`` column."""
    buckets = get_bucket_count(bars)
    lookup = Lookup.of(
        symbols, own=f"collect_set({bucket_expr('symbol', buckets or 1)})"
    )
    if buckets and lookup.row_count:
        bars = _filter_cells(bars, [_in_buckets_expr(lookup.metrics["own"])])
    return lookup.attach_to(bars, ["symbol"], "left_semi")


def in_cells_of(bars: DataFrame, windows: Intervals) -> DataFrame:
    """Prune stored bars to the cells that overlap a window for some ``symbol``.

    Months are selected per bucket, so a window that ends in 2099 widens the scan only for its own
    symbol's bucket.
    """
    if not get_bucket_count(bars):
        return bars
    first_month = year_month(f"{windows.after} + INTERVAL 1 MICROSECOND")
    spans = windows.rows.filter(f"{windows.after} < {windows.until}")
    months = spans.select(
        "symbol", *alias_expressions(low=first_month, high=year_month(windows.until))
    )
    return _prune_by_spans(bars, months, windows.count)


def prune_by_symbol_months(
    bars: DataFrame,
    requests: DataFrame,
    since: str | None = None,
    until: str | None = None,
) -> DataFrame:
    """Prune stored bars to the cells of each requested ``symbol`` from ``since`` to ``until``.

    Both bounds are evaluated on ``requests`` and are inclusive. An omitted bound is unbounded.
    """
    if not get_bucket_count(bars):
        return bars
    low = year_month(since) if since else str(-_ANY_MONTH)
    high = year_month(until) if until else str(_ANY_MONTH)
    months = Lookup.of(
        requests.select("symbol", *alias_expressions(low=low, high=high)).distinct()
    )
    return _prune_by_spans(
        bars, coalesce_if_small(months.table, months.row_count), months.row_count
    )


def _prune_by_spans(bars: DataFrame, spans: DataFrame, span_count: int) -> DataFrame:
    """Prune bars to the cells that cover the per-symbol month ranges in ``spans``.

    The driver collects at most one row per span when symbols are pushed down, and otherwise one
    per bucket and month of the century.
    """
    push_down_symbols = span_count <= LISTED_SYMBOLS
    group_keys = alias_expressions(
        listed="string(symbol)" if push_down_symbols else "''",
        bucket=bucket_expr("symbol", get_bucket_count(bars)),
        month_of_century="low % 10000",
    )
    groups = spans.filter("symbol IS NOT NULL AND low <= high").groupBy(*group_keys)
    range_rows = groups.agg(
        *alias_expressions(low="min(low)", high="max(high)")
    ).collect()

    ranges_by_bucket = defaultdict(list)
    buckets_by_range = defaultdict(list)
    for row in range_rows:
        ranges_by_bucket[row.bucket].append((row.low, row.high))
    for bucket, month_ranges in sorted(ranges_by_bucket.items()):
        for month_range in merge_ranges(month_ranges):
            buckets_by_range[month_range].append(bucket)
    range_count = sum(map(len, buckets_by_range.values()))
    if get_bucket_count(bars) == SORTED_BUCKETS and range_count > _MAX_LISTED_RANGES:
        blocks = [
            _CellBlock(*bounds, frozenset(bucket_ids))
            for bounds, bucket_ids in buckets_by_range.items()
        ]
        predicates = [block.condition for block in _merge_blocks(blocks)]
    else:
        predicates = [
            f"stored_in.month >= {low} AND stored_in.month <= {high} AND {_in_buckets_expr(bucket_ids)}"
            for (low, high), bucket_ids in buckets_by_range.items()
        ]
    bars = _filter_cells(bars, predicates)
    if push_down_symbols and range_rows:
        return bars.filter(
            f"symbol IN ({', '.join(sorted({string_literal(r.listed) for r in range_rows}))})"
        )
    return bars


def _merge_blocks(blocks: Iterable[_CellBlock]) -> list[_CellBlock]:
    """Greedily merge the adjacent blocks that add the fewest extra cells until within the limit."""

    def get_merge_costs(candidates: Sequence[_CellBlock]) -> list[int]:
        return [
            a.joined(b).cell_count - a.cell_count - b.cell_count
            for a, b in pairwise(candidates)
        ]

    blocks = sorted(blocks)
    costs = get_merge_costs(blocks)
    while len(blocks) > _MAX_COVERING_BLOCKS:
        index = costs.index(min(costs))
        blocks[index : index + 2] = [blocks[index].joined(blocks[index + 1])]
        affected = slice(max(index - 1, 0), index + 2)
        costs[affected] = get_merge_costs(blocks[affected])
    return blocks


def _in_buckets_expr(buckets: Iterable[int | str]) -> str:
    return f"stored_in.bucket IN ({', '.join(map(str, buckets))})"


def _filter_cells(bars: DataFrame, predicates: Sequence[str]) -> DataFrame:
    """Keep rows that match any cell predicate, plus all rows unioned in from other sources.

    For the stored rows, constant folding removes the check on their source.
    """
    is_external = f"stored_in.buckets IS DISTINCT FROM {get_bucket_count(bars)}"
    return bars.filter(" OR ".join([is_external, *predicates]))
