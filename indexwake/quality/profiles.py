"""Input profiling before a run: row counts, date ranges, distinct values and previews."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from indexwake.functions.sql import alias_expressions
from indexwake.operators.ordered import add_row_number
from indexwake.scratch import checkpoint
from indexwake.sources.bars import compute_bar_extent
from indexwake.sources.events import (
    HAS_DATES,
    clean_events,
    rename_event_columns,
    to_actions,
)


def input_profile(events: DataFrame, bars: DataFrame) -> DataFrame:
    """Return one row of counts and date ranges for the clean events, their actions and the bars."""
    extent = checkpoint(compute_bar_extent(bars))
    bar_stats = {name: extent.select(name).scalar() for name in extent.columns}
    profile = (
        to_actions(events)
        .withColumn("is_early", col("ann_date") < bar_stats["first_bar_date"])
        .agg(
            *alias_expressions(
                action_count="count(*)",
                ticker_count="count(DISTINCT ticker)",
                first_ann_date="min(ann_date)",
                last_ann_date="max(ann_date)",
                actions_before_bars="count_if(is_early)",
            )
        )
    )
    event_count = events.filter(HAS_DATES).selectExpr("count(*)").scalar()
    return profile.withColumns({"event_count": event_count, **bar_stats}).selectExpr(
        "event_count",
        "* EXCEPT (event_count, actions_before_bars)",
        "actions_before_bars",
    )


def distinct_values(raw_events: DataFrame, bars: DataFrame) -> DataFrame:
    """List the distinct tickers, raw event types and bar symbols, numbered in sorted order."""
    renamed = rename_event_columns(raw_events)
    events = clean_events(renamed.selectExpr("*", "event_type AS raw_type"))
    field_dfs = [
        to_actions(events).selectExpr("'ticker' AS field", "ticker AS value"),
        events.filter(HAS_DATES).selectExpr("'raw_event_type'", "raw_type"),
        bars.selectExpr("'bar_symbol'", "symbol"),
    ]
    values = (
        reduce(DataFrame.union, field_dfs)
        .distinct()
        .selectExpr("*", "value IS NULL AS is_last")
    )
    return add_row_number(values, ["field"], ["is_last", "value"]).select(
        "field", "position", "value"
    )


def value_counts(
    actions: DataFrame,
    fields: tuple[str, ...] = ("action", "event_type", "classification"),
) -> DataFrame:
    """Count actions per non-null value of each field, ranked by descending frequency."""
    stack_args = ", ".join(f"'{field}', {field}" for field in fields)
    counts = (
        actions.selectExpr(f"stack({len(fields)}, {stack_args}) AS (field, value)")
        .filter("value IS NOT NULL")
        .groupBy("field", "value")
        .agg(*alias_expressions(action_count="count(*)", rarity="-count(*)"))
    )
    return add_row_number(counts, ["field"], ["rarity", "value"]).selectExpr(
        "field", "value", "action_count", "int(position) AS position"
    )


def top_tickers(actions: DataFrame, count: int = 20) -> DataFrame:
    """Return the tickers with the most actions.

    Map-side aggregation makes exact counts no more expensive than approximate ones.
    """
    counts = (
        actions.groupBy("ticker")
        .agg(*alias_expressions(rarity="-count(*)"))
        .select("rarity", "ticker")
    )
    return _take_first_rows(counts, count).selectExpr(
        "position", "ticker", "-rarity AS action_count"
    )


def input_preview(
    actions: DataFrame,
    bars: DataFrame,
    action_count: int = 10,
    bar_count: int = 5,
    symbol_count: int = 20,
) -> DataFrame:
    """Return the first actions, bars and distinct symbols in input order, based on their IDs."""
    symbols = (
        bars.filter("symbol <> ''")
        .groupBy("symbol")
        .agg(*alias_expressions(bar_id="min(bar_id)", date="min_by(date, bar_id)"))
    )
    action_columns = [
        "event_id AS source_id",
        "action",
        "ticker AS symbol",
        "ann_date AS date",
    ]
    bar_columns = ["bar_id AS source_id", "symbol", "date"]
    sections = {
        "actions": _take_first_rows(actions.selectExpr(*action_columns), action_count),
        "bars": _take_first_rows(bars.selectExpr(*bar_columns), bar_count),
        "symbols": _take_first_rows(symbols.selectExpr(*bar_columns), symbol_count),
    }
    section_dfs = [
        df.selectExpr(
            f"'{section}' AS section", "position", "source_id", "symbol", "date"
        )
        for section, df in sections.items()
    ]
    return reduce(DataFrame.union, section_dfs)


def approx_bar_profile(bars: DataFrame) -> DataFrame:
    """Count bars and estimate distinct symbols and median volume, per month and overall (``all``).

    Uses mergeable sketches in a single scan, with about 1% error in the distinct count and 0.1%
    rank error in the median.
    """
    return (
        bars.selectExpr("trunc(date(date), 'month') AS month", "symbol", "volume")
        .rollup("month")
        .agg(
            *alias_expressions(
                bar_count="count(*)",
                approx_symbols="hll_sketch_estimate(hll_sketch_agg(nullif(symbol, ''), 14))",
                approx_median_volume="percentile_approx(IF(volume >= 0, volume, NULL), 0.5, 1000)",
            )
        )
        .filter("bar_count > 0")
        .selectExpr(
            "coalesce(left(string(month), 7), 'all') AS period", "* EXCEPT (month)"
        )
    )


def _take_first_rows(df: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` rows sorted by all columns, with a 1-based ``position``."""
    first_rows = df.orderBy(*df.columns).limit(count)
    return (
        first_rows.selectExpr("sort_array(collect_list(struct(*))) AS items")
        .selectExpr("posexplode(items) AS (index, item)")
        .selectExpr("index + 1 AS position", "item.*")
    )
