"""Row-based windows and as-of lookups over each symbol's daily time series."""

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from indexwake.functions.dates import day_number
from indexwake.functions.sql import (
    PRECEDING_ROWS_FRAME,
    assign,
    count_at_most,
    alias_expressions,
    over,
    quoted,
)
from indexwake.limits import get_max_rows_per_task
from indexwake.operators.lookup import Lookup


def series_window(frame: str = "") -> str:
    """Build a window clause partitioned by symbol and ordered by date.

    Use it only on tables already deduplicated to one row per symbol and date. Partition size is
    then bounded by the trading calendar, regardless of the symbol's raw row count.
    """
    return over(["symbol"], ["date"], frame)


def add_trailing_mean(
    series: DataFrame, column: str, window_size: int, name: str
) -> DataFrame:
    """Append the mean of ``column`` over the preceding ``window_size`` rows, ignoring nulls.

    Spark recomputes a sliding frame for every row. Integer columns instead use a running total of
    the values entering and leaving the frame, computed in decimals to avoid overflow and drift.
    """
    if not isinstance(series.schema[column].dataType, IntegralType):
        frame = series_window(f"ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING")
        return series.selectExpr("*", f"avg({column}) {frame} AS {name}")
    delta = f"CAST(coalesce({column}, 0) AS decimal(19, 0)) - coalesce(_leaving, 0)"
    total = f"sum({delta}) {series_window(PRECEDING_ROWS_FRAME)}"
    count = f"sum(int({column} IS NOT NULL) - int(_leaving IS NOT NULL)) {series_window(PRECEDING_ROWS_FRAME)}"
    return series.selectExpr(
        "*", f"lag({column}, {window_size}) {series_window()} AS _leaving"
    ).selectExpr(
        "* EXCEPT (_leaving)", f"try_divide(double({total}), {count}) AS {name}"
    )


def add_surrounding_rows(
    anchors: DataFrame,
    series: DataFrame,
    symbol: str,
    time: str,
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Append the series rows around each anchor's ``time``, as arrays sorted by date.

    ``earlier`` holds the last ``before`` rows dated at or before ``time``, and ``later`` holds the
    next ``after`` rows. The arrays are shorter at the ends of a series, and null for a symbol with
    no series. ``series`` must have one row per ``symbol`` and ``date``.

    Each series is sliced into pages, and only the pages that anchors reference are built. A page
    covers all anchors within a range of a few days, so each anchor needs exactly one page and no
    window function. Pages overlap and are larger in total than the series, so large anchor tables
    are shuffled by symbol to avoid moving the pages. For skewed symbols with more anchors than fit
    in one task, the pages are joined to the anchors instead.
    """
    page_days = 1 + (before + after) // 4
    page_start = f"date({time}) - pmod({day_number(time)}, {page_days})"
    paged_anchors = Lookup.of(
        assign(anchors, _page=f"CAST({page_start} AS timestamp_ntz)")
    )
    page_bounds = f"_page, _page + INTERVAL {page_days} DAYS AS end"

    def join_with_pages(anchor_lookup: Lookup, series_df: DataFrame) -> DataFrame:
        page_requests = anchor_lookup.table.groupBy(symbol).agg(
            *alias_expressions(pages=f"collect_set(struct({page_bounds}))")
        )
        pages = _build_pages(page_requests, series_df, symbol, before, after)
        return anchor_lookup.joined_with(
            pages.select(symbol, "page._page", "_items"), [symbol, "_page"]
        )

    def colocate_with_pages(anchors_df: DataFrame) -> DataFrame:
        anchor_columns = ", ".join(map(quoted, anchors_df.columns))
        page_requests = (
            anchors_df.repartition(symbol)
            .groupBy(symbol, "_page")
            .agg(*alias_expressions(anchors=f"collect_list(struct({anchor_columns}))"))
            .groupBy(symbol)
            .agg(
                *alias_expressions(
                    pages=f"collect_list(struct({page_bounds}, anchors))"
                )
            )
        )
        pages = _build_pages(page_requests, series, symbol, before, after)
        return pages.selectExpr("inline(page.anchors)", "_items")

    if paged_anchors.is_small:
        joined = join_with_pages(paged_anchors, series)
    else:
        is_skewed = f"count > {get_max_rows_per_task(anchors.sparkSession)}"
        skewed_symbols = Lookup.of(
            paged_anchors.table.groupBy(symbol).count().filter(is_skewed).select(symbol)
        )
        joined = colocate_with_pages(
            skewed_symbols.attach_to(paged_anchors.table, [symbol], "left_anti")
        )
        if skewed_symbols.row_count:
            skewed_anchors = Lookup.of(
                skewed_symbols.attach_to(paged_anchors.table, [symbol], "left_semi")
            )
            skewed_series = skewed_symbols.attach_to(
                series, {"symbol": symbol}, "left_semi"
            )
            joined = joined.unionByName(join_with_pages(skewed_anchors, skewed_series))
    with_offsets = assign(joined, _passed=count_at_most("_items", "date", time))
    return with_offsets.selectExpr(
        *anchors.columns,
        f"slice(_items, greatest(_passed - {before}, 0) + 1, least(_passed, {before})) AS earlier",
        f"slice(_items, _passed + 1, {after}) AS later",
    )


def _build_pages(
    page_requests: DataFrame, series: DataFrame, symbol: str, before: int, after: int
) -> DataFrame:
    """Return one row per symbol and requested ``page``, with its series slice in ``_items``."""
    fields = ", ".join(
        ["date", *(c for c in series.columns if c not in ("symbol", "date"))]
    )
    start = f"greatest({count_at_most('items', 'date', 'page._page')} - {before}, 0)"
    stop = f"{count_at_most('items', 'date', 'page.end')} + {after}"
    page_slices = f"""zip_with(pages, transform(pages, page -> {start}), (page, first) -> struct(
        page, nvl2(page._page, slice(items, first + 1, {stop} - first), NULL) AS _items))"""
    return (
        series.groupBy(*alias_expressions(**{symbol: "symbol"}))
        .agg(*alias_expressions(items=f"sort_array(collect_list(struct({fields})))"))
        # Use a sort-merge join: both sides have one row per symbol, but size estimates ignore array lengths.
        .join(page_requests.hint("merge"), symbol, "right")
        .selectExpr(symbol, f"inline({page_slices})")
    )
