"""Flag outlier actions by the z-score of their excess return within their classification."""

from dataclasses import replace

from pyspark.sql import DataFrame

from indexwake.functions.numbers import finite, sample_std, standard_score
from indexwake.functions.sql import (
    assign,
    double,
    alias_expressions,
    over,
    make_temp_column_name,
)
from indexwake.operators.lookup import Lookup

# Standard deviations from the group's mean beyond which an action is an outlier.
DEFAULT_THRESHOLD = 2.0


def exceeds_threshold(score: str, threshold: float) -> str:
    """Build a SQL predicate for ``abs(score) > threshold`` that is false for a null score."""
    return f"coalesce(abs({score}) > {double(threshold)}, false)"


def compute_group_baseline(enriched: DataFrame) -> Lookup:
    """Build a lookup of the excess return's mean and sample standard deviation per classification.

    A null classification has a null baseline. The ``largest_group`` metric is the maximum number
    of returns in any classification.
    """
    excess_expr = finite("excess_return")
    stats_expr = f"struct(avg({excess_expr}) AS mean, {sample_std(excess_expr)} AS std)"
    group_stats = enriched.groupBy("classification").agg(
        *alias_expressions(
            baseline=f"nvl2(classification, {stats_expr}, NULL)",
            size=f"count({excess_expr})",
        )
    )
    return Lookup.of(group_stats, largest_group="coalesce(max(size), 0)")


def score_outliers(
    enriched: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    baseline: Lookup | None = None,
) -> DataFrame:
    """Add ``z_score`` and a non-null ``is_outlier`` flag.

    The score is null for a missing return, a single-row group, or an input that lacks the
    ``classification`` or ``excess_return`` column; it is 0 in a zero-variance group. By default the
    ``baseline`` is computed from ``enriched``, which is then read twice. Classification has low
    cardinality, so a window function would skew most rows into a few tasks, whereas joining the
    baseline avoids shuffling them.
    """
    return _add_outlier_scores(enriched, "z_score", threshold, baseline)


def flag_outliers(
    enriched: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    baseline: Lookup | None = None,
) -> DataFrame:
    """Add only ``is_outlier``, leaving other columns unchanged; see :func:`score_outliers`."""
    score_column = make_temp_column_name("z_score", enriched)
    return _add_outlier_scores(enriched, score_column, threshold, baseline).drop(
        score_column
    )


def flag_few_outliers(
    enriched: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Like :func:`flag_outliers`, but use a window function, for inputs known to fit one task."""
    if not has_baseline_columns(enriched):
        return flag_outliers(enriched)
    excess_expr = finite("nvl2(classification, excess_return, NULL)")
    over_clause = over(["classification"])
    score = standard_score(
        excess_expr,
        f"avg({excess_expr}) {over_clause}",
        sample_std(excess_expr, over_clause),
    )
    return assign(enriched, is_outlier=exceeds_threshold(score, threshold))


def has_baseline_columns(enriched: DataFrame) -> bool:
    """Return whether the DataFrame has the columns required to compute a baseline."""
    return {"classification", "excess_return"} <= set(enriched.columns)


def _add_outlier_scores(
    enriched: DataFrame, score_column: str, threshold: float, baseline: Lookup | None
) -> DataFrame:
    if not has_baseline_columns(enriched):
        return assign(enriched, **{score_column: "double(NULL)"}, is_outlier="false")
    baseline = baseline or compute_group_baseline(enriched)
    stats_column = make_temp_column_name("baseline", enriched)
    renamed = baseline.table.selectExpr("classification", f"baseline AS {stats_column}")
    joined = replace(baseline, table=renamed).attach_to(enriched, ["classification"])
    score = standard_score(
        finite("excess_return"), f"{stats_column}.mean", f"{stats_column}.std"
    )
    return assign(
        joined, **{score_column: score}, is_outlier=exceeds_threshold(score, threshold)
    ).drop(stats_column)
