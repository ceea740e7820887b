"""Split and dividend adjustments for unadjusted bars and their returns."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, desc, expr, last, lit, product

from indexwake.functions.numbers import relative_change
from indexwake.functions.sql import assign, alias_expressions
from indexwake.operators.intervals import Intervals
from indexwake.operators.lookup import join_lookup
from indexwake.scratch import materialize_with_metrics
from indexwake.sources.bars import first_bars
from indexwake.sources.files import Location, write_parquet
from indexwake.sources.securities import distinct_notices, share_adjustments

log = logging.getLogger(__name__)

ADJUSTED_BARS_TABLE = "adjusted_bars.parquet"


def add_adjustment_factors(
    holdings: DataFrame,
    corporate_actions: DataFrame,
    symbol_col: str,
    entry_col: str,
    exit_col: str,
) -> DataFrame:
    """Add the holding period's cumulative ``split_factor`` and ``dividends`` per share bought.

    A corporate action applies if its ex-date is after the day of ``entry_col`` and on or before the
    day of ``exit_col``. Dividends are paid on the share count after all splits up to their ex-date
    and are not reinvested.
    """
    keys = [symbol_col, "_day_bought", "_day_sold"]
    positions = assign(
        holdings, _day_bought=f"date({entry_col})", _day_sold=f"date({exit_col})"
    )
    notices = share_adjustments(corporate_actions).withColumnRenamed(
        "symbol", symbol_col
    )
    adjustments = (
        Intervals(
            positions.select(*keys).distinct(), [symbol_col], "_day_bought", "_day_sold"
        )
        .join(notices, "ex_date")
        .withColumn(
            "shares",
            product("ratio").over(Window.partitionBy(*keys).orderBy("ex_date")),
        )
        .groupBy(*keys)
        .agg(
            *alias_expressions(
                split_factor="max_by(shares, ex_date)", dividends="sum(cash * shares)"
            )
        )
    )
    adjusted = join_lookup(positions, adjustments, keys).drop(
        "_day_bought", "_day_sold"
    )
    return adjusted.fillna({"split_factor": 1.0, "dividends": 0.0})


def compute_adjusted_returns(
    enriched: DataFrame, corporate_actions: DataFrame
) -> DataFrame:
    """Return actions that have a stock return, with adjustment factors and ``adjusted_return``."""
    holdings = enriched.filter("stock_return IS NOT NULL")
    return assign(
        add_adjustment_factors(
            holdings, corporate_actions, "ticker", "entry_date", "exit_date"
        ),
        adjusted_return=relative_change(
            "entry_open", "exit_close * split_factor + dividends"
        ),
    )


def write_adjusted_bars(
    bars: DataFrame, corporate_actions: DataFrame, output_dir: Location
) -> DataFrame:
    """Write and return deduplicated, back-adjusted bars. The latest prices are unchanged.

    Prices are divided by the ``split_factor`` of all later splits, and volumes multiplied by it.
    Prices are also multiplied by ``dividend_factor``, the product of ``1 - dividend / close`` over
    all later dividends, using the last positive close before each. A dividend is skipped if there
    is no such close or it is at least as large as that close. Skipped dividends are included in the
    logged count of unusable notices.
    """

    def write(timeline: DataFrame) -> DataFrame:
        adjusted = timeline.filter("is_bar").selectExpr(
            "symbol",
            "date",
            "try_divide(open * dividend_factor, split_factor) AS open",
            "try_divide(close * dividend_factor, split_factor) AS close",
            "volume * split_factor AS volume",
            "split_factor",
            "dividend_factor",
        )
        return write_parquet(adjusted, output_dir, ADJUSTED_BARS_TABLE)

    skipped_expr = "coalesce(sum(IF(retained IS NULL, dividend_notices, 0)), 0)"
    adjusted_bars, metrics = materialize_with_metrics(
        write, _build_factor_timeline(bars, corporate_actions), skipped=skipped_expr
    )
    invalid_count = distinct_notices(corporate_actions).filter("NOT is_usable").count()
    if unused_count := invalid_count + metrics["skipped"]:
        log.warning(
            "%d notices could not be used; %d of them are invalid",
            unused_count,
            invalid_count,
        )
    return adjusted_bars


def _build_factor_timeline(bars: DataFrame, corporate_actions: DataFrame) -> DataFrame:
    """Union deduplicated bars with ex-dates and compute adjustment factors per symbol.

    Each window partition is bounded by the length of the calendar.
    """
    prices = first_bars(bars).selectExpr(
        "symbol", "date", "open", "close", "volume", "true AS is_bar"
    )
    ex_dates = share_adjustments(corporate_actions).selectExpr(
        "* EXCEPT (ex_date)",
        "CAST(ex_date AS timestamp_ntz) AS date",
        "false AS is_bar",
    )
    # An ex-date row sorts before bars on the same day.
    symbol_window = Window.partitionBy("symbol").rowsBetween(
        Window.unboundedPreceding, 0
    )
    ascending_window = symbol_window.orderBy("date", "is_bar")
    descending_window = symbol_window.orderBy(desc("date"), desc("is_bar"))

    def reverse_cumprod(factor_col: str) -> Column:
        return coalesce(product(factor_col).over(descending_window), lit(1.0))

    valid_close = expr("IF(close > 0, struct(close, split_factor), NULL)")
    prev_close = (
        "try_divide(eve.close, ratio * try_divide(eve.split_factor, split_factor))"
    )
    return (
        prices.unionByName(ex_dates, allowMissingColumns=True)
        .withColumn("split_factor", reverse_cumprod("ratio"))
        .withColumn("eve", last(valid_close, ignorenulls=True).over(ascending_window))
        .withColumn(
            "retained", expr(f"IF(cash < {prev_close}, 1 - cash / {prev_close}, NULL)")
        )
        .withColumn("dividend_factor", reverse_cumprod("retained"))
    )
