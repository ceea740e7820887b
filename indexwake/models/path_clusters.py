"""K-means clustering of actions by their cumulative abnormal return paths."""

from pyspark.sql import DataFrame

from indexwake.analysis.sessions import compute_session_returns
from indexwake.functions.sql import assign, double
from indexwake.operators.kmeans import refine_clusters
from indexwake.operators.lookup import join_lookup
from indexwake.operators.quantiles import aggregate_with_quantiles
from indexwake.operators.series import add_surrounding_rows
from indexwake.scratch import checkpoint
from indexwake.study.enrichment import HAS_EXCESS
from indexwake.study.hedges import DEFAULT_BENCHMARK


def cluster_return_paths(
    enriched: DataFrame,
    bars: DataFrame,
    days: int = 10,
    cluster_count: int = 4,
    benchmark: str = DEFAULT_BENCHMARK,
) -> DataFrame:
    """Append ``final_return``, ``cluster`` and ``squared_distance`` to actions with a full path.

    A path is the cumulative abnormal return over the first ``days`` sessions after the
    announcement, negated for deletions. Clusters are initialized from quantile buckets of the final
    return, and refinement never worsens the fit. Results are deterministic.
    """
    returns = compute_session_returns(bars, benchmark).select(
        "symbol", "date", "abnormal_return"
    )
    results = enriched.filter(HAS_EXCESS)
    keys = ["ticker", "ann_date"]
    event_returns = (
        add_surrounding_rows(
            results.select(*keys).distinct(), returns, "ticker", "ann_date", after=days
        )
        .selectExpr(*keys, "array_compact(later.abnormal_return) AS _moves")
        .filter(f"array_size(_moves) = {days}")
    )
    return_exprs = [f"_moves[{day}]" for day in range(days)]
    feature_cols = [*(f"_day_{day}" for day in range(1, days)), "final_return"]
    path_exprs = {
        name: f"IF(action = 'del', -1, 1) * ({' + '.join(return_exprs[:day])})"
        for day, name in enumerate(feature_cols, start=1)
    }
    paths = checkpoint(
        assign(join_lookup(results, event_returns, keys, "inner"), **path_exprs).drop(
            "_moves"
        )
    )
    initial_cluster_expr = _quantile_bucket_expr(paths, "final_return", cluster_count)
    clustered = refine_clusters(
        paths, feature_cols, initial_cluster_expr, cluster_count
    )
    return clustered.drop(*feature_cols[:-1])


def _quantile_bucket_expr(df: DataFrame, column: str, num_buckets: int) -> str:
    """Build a SQL expression that assigns each row a zero-based quantile bucket of ``column``."""
    probabilities = {f"top_{i}": i / num_buckets for i in range(1, num_buckets + 1)}
    *edges, _ = aggregate_with_quantiles(df, [], column, probabilities).first()
    return " + ".join(
        [
            "0",
            *(f"int({column} > {double(edge)})" for edge in edges if edge is not None),
        ]
    )
