"""Per-group statistics of enriched actions.

Exact medians scan their input more than once, so pass a materialized or checkpointed DataFrame.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from indexwake.errors import require_columns
from indexwake.functions.numbers import finite, win_rate
from indexwake.functions.sql import assign
from indexwake.operators.quantiles import aggregate_with_quantiles
from indexwake.sources.files import Location, read_csv
from indexwake.study.enrichment import HAS_EXCESS

log = logging.getLogger(__name__)

MEASURED_COLUMNS = ("excess_return", "holding_period_trading_days", "first_day_return")
MEASURE_TYPES = {
    "event_count": "bigint",
    "mean_excess_return": "double",
    "median_excess_return": "double",
    "win_rate": "double",
    "avg_holding_period_trading_days": "double",
    "avg_first_day_return": "double",
}
SUMMARY_SCHEMA = ", ".join(
    ["classification string", *map(" ".join, MEASURE_TYPES.items())]
)


def group_summary(
    enriched: DataFrame,
    keys: Sequence[str] = ("classification",),
    largest_group: int | None = None,
) -> DataFrame:
    """Compute the count, mean, exact median and win rate of the excess return per group.

    Also averages the holding period and first-day return, yielding null if the column is missing.
    Only actions with an excess return are aggregated, and groups without any are omitted. Null keys
    form their own group. If known, pass the maximum number of returns per group as
    ``largest_group`` to skip counting them.
    """
    require_columns(enriched, [*keys, "excess_return"], "the actions to summarize")
    return _aggregate_measures(
        enriched.filter(f"{finite('excess_return')} IS NOT NULL"), keys, largest_group
    )


def summarize_with_totals(enriched: DataFrame) -> DataFrame:
    """Summarize at each aggregation ``level``: label, event type, action and grand total.

    Groups without an excess return are kept, and the total row is present even for an empty input.
    """
    require_columns(
        enriched, ["event_type", "action", "excess_return"], "the actions to summarize"
    )
    keys = ["level", "event_type", "action"]
    stacked = enriched.selectExpr(
        "stack(4, 'label', event_type, action, 'type', event_type, NULL, 'action', NULL, action, "
        f"'total', NULL, NULL) AS ({', '.join(keys)})",
        *[name for name in MEASURED_COLUMNS if name in enriched.columns],
        "true AS is_action",
    )
    total_placeholder = enriched.sparkSession.sql(
        "SELECT 'total' AS level, false AS is_action"
    )
    combined = stacked.unionByName(total_placeholder, allowMissingColumns=True)
    return _aggregate_measures(combined, keys, action_count="count_if(is_action)")


def _aggregate_measures(
    df: DataFrame,
    keys: Sequence[str],
    largest_group: int | None = None,
    **extra_measures: str,
) -> DataFrame:
    input_columns = df.columns
    df = assign(
        df, **{c: finite(c if c in input_columns else "NULL") for c in MEASURED_COLUMNS}
    )
    excess_filter = f"FILTER (WHERE {HAS_EXCESS})"
    measures = {
        **extra_measures,
        "event_count": "count(excess_return)",
        "mean_excess_return": "avg(excess_return)",
        "win_rate": win_rate("excess_return"),
        "avg_holding_period_trading_days": f"avg(holding_period_trading_days) {excess_filter}",
        "avg_first_day_return": f"avg(first_day_return) {excess_filter}",
    }
    quantiles = {"median_excess_return": 0.5}
    summary = aggregate_with_quantiles(
        df, keys, "excess_return", quantiles, measures, largest_group
    )
    return summary.selectExpr(*keys, *extra_measures, *MEASURE_TYPES)


def read_summary(spark: SparkSession, path: Location) -> DataFrame:
    """Read a saved summary CSV. If it is missing, log a warning and return an empty summary."""
    try:
        return read_csv(spark, path, SUMMARY_SCHEMA, "summary")
    except FileNotFoundError as error:
        log.warning("%s. Run the study first.", error)
        return spark.createDataFrame([], SUMMARY_SCHEMA)


def build_chart_series(summary: DataFrame) -> DataFrame:
    """Unpivot mean excess return and win rate per classification, with no-effect baselines."""
    return summary.selectExpr(
        "classification",
        "stack(2, 'mean_excess_return', mean_excess_return, 0D, 'win_rate', win_rate, 0.5D) "
        "AS (metric, value, baseline)",
    )
