"""Least-squares models for market betas, hedge weights and the drivers of excess returns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, first, lit, posexplode

from indexwake.analysis.sessions import (
    compute_daily_abnormal_returns,
    compute_daily_returns,
)
from indexwake.functions.numbers import has_variation
from indexwake.functions.sql import assign, alias_expressions
from indexwake.operators.lookup import join_lookup, prepare_lookup_table
from indexwake.operators.regression import fit_least_squares
from indexwake.operators.series import add_surrounding_rows
from indexwake.scratch import checkpoint, materialize_with_metrics
from indexwake.study.enrichment import HAS_EXCESS
from indexwake.study.hedges import DEFAULT_BENCHMARK

EXPLANATORY_TERMS = {
    "is_annual": "double(event_type = 'annual')",
    "log_trade_est": "ln(trade_est_mm)",
    "log_holding": "ln(holding_period_trading_days)",
}


def add_market_model_returns(
    enriched: DataFrame,
    bars: DataFrame,
    lookback: int = 120,
    min_observations: int = 30,
    benchmark: str = DEFAULT_BENCHMARK,
) -> DataFrame:
    """Append each stock's ``alpha``, ``beta`` and beta-hedged return.

    The regression is fitted to the latest ``lookback`` daily returns up to the announcement, once
    per distinct ticker and announcement date. Only actions with an excess return are returned.
    """
    keys = ["ticker", "ann_date"]
    results = enriched.filter(HAS_EXCESS)
    returns = (
        compute_daily_abnormal_returns(bars, benchmark)
        .filter("benchmark_return IS NOT NULL")
        .selectExpr("symbol", "date", "daily_return AS y", "benchmark_return AS x")
    )
    announcements = results.select(*keys).distinct()
    slope = f"IF(count(*) >= {min_observations} AND {has_variation('x')}, regr_slope(y, x), NULL)"
    coefficients = (
        add_surrounding_rows(
            announcements, returns, "ticker", "ann_date", before=lookback
        )
        .selectExpr(*keys, "inline(earlier)")
        .groupBy(*keys)
        .agg(
            *alias_expressions(
                observation_count="count(*)",
                alpha=f"avg(y) - {slope} * avg(x)",
                beta=slope,
            )
        )
    )
    return assign(
        join_lookup(results, coefficients, keys),
        observation_count="coalesce(observation_count, 0)",
        beta_hedged_return="stock_return - beta * hedge_return",
    )


def fit_hedge_weights(
    actions: DataFrame,
    bars: DataFrame,
    candidates: DataFrame,
    min_observations: int = 60,
) -> DataFrame:
    """Regress the returns of each ticker in ``actions`` on fund returns to get fund weights.

    The funds are the ``symbol`` values in ``candidates`` that have returns. Tickers with too few
    observations or no unique solution are excluded.
    An observation requires all funds to have a return over the same date interval as the ticker.
    """
    date_keys = ["date", "prev_date"]
    fund_returns, metrics = materialize_with_metrics(
        checkpoint,
        compute_daily_returns(join_lookup(bars, candidates, ["symbol"], "left_semi")),
        funds="sort_array(collect_set(symbol))",
    )
    # If no fund has returns, a placeholder symbol yields an empty result with the correct schema.
    funds = list(metrics["funds"]) or [""]
    terms = [f"fund_{i}" for i in range(len(funds))]
    pivoted_returns = (
        fund_returns.groupBy(*date_keys)
        .pivot("symbol", funds)
        .agg(first("daily_return"))
        .toDF(*date_keys, *terms)
        .dropna()
    )
    stocks = (
        actions.selectExpr("ticker AS symbol")
        .filter(~col("symbol").isin(funds))
        .distinct()
    )
    stock_bars = join_lookup(bars, stocks, ["symbol"], "left_semi")
    observations = compute_daily_returns(stock_bars).join(
        prepare_lookup_table(pivoted_returns), date_keys
    )
    return (
        fit_least_squares(observations, ["symbol"], "daily_return", terms)
        .filter(f"observation_count >= {min_observations} AND coefficients IS NOT NULL")
        .select("*", posexplode(lit(funds)).alias("number", "hedge_symbol"))
        .selectExpr(
            "symbol AS ticker",
            "hedge_symbol",
            "observation_count",
            "coefficients[number + 1] AS weight",
            "r_squared",
        )
    )


def regress_excess_returns(enriched: DataFrame) -> DataFrame:
    """Regress excess returns on ``EXPLANATORY_TERMS``, separately for additions and deletions."""
    sample = enriched.filter(
        f"{HAS_EXCESS} AND event_type IN ('adhoc', 'annual') AND trade_est_mm > 0"
    )
    terms = list(EXPLANATORY_TERMS)
    return (
        fit_least_squares(
            assign(sample, **EXPLANATORY_TERMS), ["action"], "excess_return", terms
        )
        .filter("coefficients IS NOT NULL")
        .select("*", posexplode(lit(["intercept", *terms])).alias("number", "term"))
        .selectExpr(
            "action",
            "term",
            "observation_count AS event_count",
            "coefficients[number] AS coefficient",
            "std_errors[number] AS std_error",
        )
    )
