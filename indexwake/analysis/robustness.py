"""Alternative outlier detection methods for sensitivity analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from indexwake.functions.numbers import (
    sample_std,
    standard_score,
    has_variation,
    win_rate,
)
from indexwake.functions.sql import (
    PRECEDING_ROWS_FRAME,
    assign,
    double,
    alias_expressions,
    over,
)
from indexwake.operators.lookup import Lookup, join_lookup
from indexwake.operators.quantiles import aggregate_with_quantiles
from indexwake.study.enrichment import HAS_EXCESS
from indexwake.study.outliers import (
    DEFAULT_THRESHOLD,
    exceeds_threshold,
    score_outliers,
)

# Scales the median absolute deviation (MAD) to the standard deviation for normal data.
MAD_TO_STD = 1.4826

SWEPT_THRESHOLDS = (1.5, 2.0, 2.5, 3.0, 4.0, 5.0)

_GROUP_COLUMNS = ["classification"]


def flag_mad_outliers(
    enriched: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``robust_z`` and ``is_outlier`` using the outlier-resistant median and MAD."""

    def add_group_median(
        df: DataFrame, value_expr: str, output_column: str
    ) -> DataFrame:
        medians = aggregate_with_quantiles(
            df, _GROUP_COLUMNS, value_expr, {output_column: 0.5}
        )
        return join_lookup(df, medians, _GROUP_COLUMNS)

    with_median = add_group_median(enriched, "excess_return", "_centre")
    with_mad = add_group_median(with_median, "abs(excess_return - _centre)", "_mad")
    score = standard_score("excess_return", "_centre", f"{double(MAD_TO_STD)} * _mad")
    scored = assign(
        with_mad, robust_z=score, is_outlier=exceeds_threshold(score, threshold)
    )
    return scored.drop("_centre", "_mad")


def sweep_outlier_thresholds(
    enriched: DataFrame, thresholds: Sequence[float] = SWEPT_THRESHOLDS
) -> DataFrame:
    """Count outliers and summarize the remaining returns per classification and threshold."""
    inlier_return = "IF(is_beyond, NULL, excess_return)"
    return (
        score_outliers(enriched.filter(HAS_EXCESS))
        .selectExpr(
            "*", f"explode(array({', '.join(map(double, thresholds))})) AS threshold"
        )
        .selectExpr("*", "coalesce(abs(z_score) > threshold, false) AS is_beyond")
        .groupBy("classification", "threshold")
        .agg(
            *alias_expressions(
                outlier_count="count_if(is_beyond)",
                kept_count=f"count({inlier_return})",
                kept_mean_excess=f"avg({inlier_return})",
                kept_win_rate=win_rate(inlier_return),
            )
        )
    )


def flag_trailing_outliers(
    enriched: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Score each action against those in its group that exited earlier, avoiding look-ahead bias.

    Returns are first aggregated to moments per exit date, so the window runs over trading days
    rather than actions. Moments are summed relative to the first day's mean to avoid catastrophic
    cancellation.
    """
    returns = enriched.filter(HAS_EXCESS)
    daily_stats = returns.groupBy("classification", "exit_date").agg(
        *alias_expressions(
            n="count(*)",
            mean="avg(excess_return)",
            variance="var_pop(excess_return)",
            lowest="min(excess_return)",
            highest="max(excess_return)",
        )
    )
    trailing_window = over(_GROUP_COLUMNS, ["exit_date"], PRECEDING_ROWS_FRAME)
    trailing_sums = daily_stats.selectExpr(
        "*", f"first(mean) {over(_GROUP_COLUMNS, ['exit_date'])} AS origin"
    ).selectExpr(
        "classification",
        "exit_date",
        "origin",
        f"sum(n) {trailing_window} AS size",
        f"sum(n * (mean - origin)) {trailing_window} AS shifts",
        f"sum(n * (variance + pow(mean - origin, 2))) {trailing_window} AS squares",
        f"min(lowest) {trailing_window} < max(highest) {trailing_window} AS varies",
    )
    std_expr = "sqrt(greatest(squares - shifts * shifts / size, 0) / (size - 1))"
    trailing_stats = trailing_sums.selectExpr(
        "classification",
        "exit_date",
        "coalesce(size, 0) AS history_count",
        "origin + shifts / size AS _mean",
        f"CASE WHEN varies THEN {std_expr} WHEN size > 1 THEN 0D END AS _std",
    )
    score = standard_score("excess_return", "_mean", "_std")
    joined = join_lookup(returns, trailing_stats, ["classification", "exit_date"])
    return assign(
        joined, z_score=score, is_outlier=exceeds_threshold(score, threshold)
    ).drop("_mean", "_std")


def compute_sigma_clipped_summary(
    enriched: DataFrame, threshold: float = 3.0
) -> DataFrame:
    """Iteratively remove each group's outliers until none remain, and summarize the inliers.

    All groups are clipped together, with one map-side aggregate per iteration. A group's inliers
    always form a range of values, so only one row per group is carried between iterations.
    """
    if threshold < 1:
        raise ValueError(
            "A threshold below one standard deviation could remove every value"
        )

    def is_outlier(value: str) -> str:
        max_deviation = f"{double(threshold)} * nullif(std_excess_return, 0)"
        return f"coalesce(abs({value} - mean_excess_return) > {max_deviation}, false)"

    def compute_group_stats(inliers: DataFrame, **counter_exprs: str) -> Lookup:
        aggregates = alias_expressions(
            **counter_exprs,
            kept_count="count(*)",
            mean_excess_return=f"IF({has_variation('value')}, avg(value), min(value))",
            std_excess_return=sample_std("value"),
            low="min(value)",
            high="max(value)",
        )
        unconverged_count = f"count_if({is_outlier('low')} OR {is_outlier('high')})"
        return Lookup.of(
            inliers.groupBy(*_GROUP_COLUMNS).agg(*aggregates),
            unfinished=unconverged_count,
        )

    returns = enriched.filter(HAS_EXCESS).selectExpr(
        *_GROUP_COLUMNS, "excess_return AS value"
    )
    group_stats = compute_group_stats(returns, rounds="0", removed_count="0L")
    clipped_count = "min(kept_count) - count(*)"
    is_inlier = f"value BETWEEN low AND high AND NOT {is_outlier('value')}"
    while group_stats.metrics["unfinished"]:
        group_stats = compute_group_stats(
            group_stats.attach_to(returns, _GROUP_COLUMNS, "inner").filter(is_inlier),
            rounds=f"min(rounds) + int({clipped_count} > 0)",
            removed_count=f"min(removed_count) + {clipped_count}",
        )
    return group_stats.table.select(
        *_GROUP_COLUMNS,
        "rounds",
        "kept_count",
        "removed_count",
        "mean_excess_return",
        "std_excess_return",
    )
