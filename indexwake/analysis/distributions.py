"""Distributions and correlations of excess returns.

Actions without an excess return are ignored. Classifications can be heavily skewed, so ranks and
cumulative shares use :class:`OrderedGroups` rather than a window over the whole group.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from indexwake.functions.numbers import correlation, sample_std, win_rate
from indexwake.functions.sql import double, alias_expressions, over
from indexwake.operators.lookup import Lookup
from indexwake.operators.ordered import OrderedGroups
from indexwake.operators.quantiles import aggregate_with_quantiles
from indexwake.study.enrichment import HAS_EXCESS

CORRELATED_VARIABLES = (
    "first_day_return",
    "hedge_return",
    "holding_period_trading_days",
    "trade_est_mm",
)


def summarize_return_distribution(enriched: DataFrame) -> DataFrame:
    """Return one row of overall count, mean, sample standard deviation, min, max and exact quartiles."""
    summary = aggregate_with_quantiles(
        enriched,
        keys=[],
        value="excess_return",
        quantiles={"p25": 0.25, "p50": 0.5, "p75": 0.75},
        measures={
            "event_count": "count(excess_return)",
            "mean_return": "avg(excess_return)",
            "std_return": sample_std("excess_return"),
            "min_return": "min(excess_return)",
            "max_return": "max(excess_return)",
        },
    )
    return summary.selectExpr("* EXCEPT (max_return)", "max_return")


def compute_approx_group_quantiles(
    enriched: DataFrame,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles per classification in one pass. Rank error is about ``1 / accuracy``."""
    quantiles_sql = ", ".join(double(percentile / 100) for percentile in percentiles)
    estimates_expr = (
        f"percentile_approx(excess_return, array({quantiles_sql}), {accuracy})"
    )
    percentile_map = (
        f"map_from_arrays(array({', '.join(map(str, percentiles))}), estimates)"
    )
    return (
        enriched.filter(HAS_EXCESS)
        .groupBy("classification")
        .agg(*alias_expressions(event_count="count(*)", estimates=estimates_expr))
        .selectExpr("*", f"explode({percentile_map}) AS (percentile, approx_value)")
        .select("classification", "percentile", "event_count", "approx_value")
    )


def compute_excess_return_histogram(
    enriched: DataFrame, bins_per_unit: int = 100
) -> DataFrame:
    """Return counts and cumulative shares per classification and bin.

    The default bin width is one percentage point.
    """
    counts = (
        enriched.filter(HAS_EXCESS)
        .selectExpr("classification", f"floor({bins_per_unit} * excess_return) AS bin")
        .groupBy("classification", "bin")
        .agg(*alias_expressions(event_count="count(*)"))
    )
    return (
        OrderedGroups.by_range(counts, ["classification"], ["bin"])
        .running(sums={"so_far": "event_count"}, totals={"total": "event_count"})
        .selectExpr(
            "classification", "bin", "event_count", "so_far / total AS cumulative_share"
        )
    )


def get_top_movers(enriched: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top and bottom ``top_n`` actions by excess return for each classification.

    Ties are broken by lowest ``event_id``. Spark applies the limit within each input partition
    first, so only ``top_n`` rows per group and partition are shuffled.
    """
    unpivot_expr = (
        "stack(2, 'best', -excess_return, 'worst', excess_return) AS (side, sort_key)"
    )
    rank_expr = (
        f"row_number() {over(['classification', 'side'], ['sort_key', 'event_id'])}"
    )
    return (
        enriched.filter(HAS_EXCESS)
        .selectExpr("*", unpivot_expr)
        .selectExpr(
            "classification",
            "side",
            f"{rank_expr} AS position",
            "event_id",
            "ticker",
            "ann_date",
            "excess_return",
        )
        .filter(f"position <= {top_n}")
    )


def compute_return_correlations(
    enriched: DataFrame, variables: Sequence[str] = CORRELATED_VARIABLES
) -> DataFrame:
    """Compute Pearson and Spearman correlations of excess return with each variable, per group.

    Only pairs with both values non-null are ranked. Ties get their average rank.
    """
    group_keys = ["classification", "variable"]
    stack_args = ", ".join(f"'{name}', double({name})" for name in variables)
    pairs = enriched.selectExpr(
        "classification",
        f"stack({len(variables)}, {stack_args}) AS (variable, x)",
        "excess_return AS y",
    ).filter("x IS NOT NULL AND y IS NOT NULL")

    value_counts = (
        pairs.selectExpr(*group_keys, "stack(2, 'x', x, 'y', y) AS (side, value)")
        .groupBy(*group_keys, "side", "value")
        .agg(*alias_expressions(ties="count(*)"))
    )
    ordered = OrderedGroups.by_range(value_counts, [*group_keys, "side"], ["value"])
    ranks = Lookup.of(ordered.running(sums={"last": "ties"}))

    def compute_average_ranks(side: str, ranked: DataFrame) -> DataFrame:
        return ranked.filter(f"side = '{side}'").selectExpr(
            *group_keys, f"value AS {side}", f"last - (ties - 1) / 2 AS {side}_rank"
        )

    for side in ("x", "y"):
        pairs = ranks.narrowed(partial(compute_average_ranks, side)).attach_to(
            pairs, [*group_keys, side]
        )

    return pairs.groupBy(*group_keys).agg(
        *alias_expressions(
            pair_count="count(*)",
            pearson=correlation("x", "y"),
            spearman=correlation("x_rank", "y_rank"),
        )
    )


def summarize_by_trade_size_quintile(enriched: DataFrame) -> DataFrame:
    """Summarize returns by quintile of positive trade estimates. Equal estimates share a quintile."""
    stats_by_size = (
        enriched.filter(f"{HAS_EXCESS} AND trade_est_mm > 0")
        .groupBy("classification", "trade_est_mm")
        .agg(
            *alias_expressions(
                n="count(*)", mean="avg(excess_return)", wins=win_rate("excess_return")
            )
        )
    )
    return (
        OrderedGroups.by_range(stats_by_size, ["classification"], ["trade_est_mm"])
        .running(sums={"so_far": "n"}, totals={"total": "n"})
        .selectExpr("*", "int(1 + (5 * (so_far - n)) DIV total) AS quintile")
        .groupBy("classification", "quintile")
        .agg(
            *alias_expressions(
                event_count="sum(n)",
                min_trade_est_mm="min(trade_est_mm)",
                max_trade_est_mm="max(trade_est_mm)",
                mean_excess_return="sum(n * mean) / sum(n)",
                weighted_excess_return="sum(n * trade_est_mm * mean) / sum(n * trade_est_mm)",
                win_rate="sum(n * wins) / sum(n)",
            )
        )
    )
