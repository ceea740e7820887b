"""Lloyd's k-means from a given initial assignment, which MLlib's estimator does not support.

Each iteration is one aggregation with no shuffle of the input rows. Only the k centroids are
collected to the driver.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from indexwake.functions.sql import assign, double, alias_expressions

# Squared distances below this are floating-point error from averaging identical rows.
_ROUNDING_TOLERANCE = 1e-24

Centroids = Mapping[int, Sequence[float]]


def refine_clusters(
    df: DataFrame,
    feature_cols: Sequence[str],
    first_split: str,
    cluster_count: int,
    tolerance: float = 0.02,
) -> DataFrame:
    """Add each row's ``cluster`` and its ``squared_distance`` to that cluster's exact centroid.

    ``first_split`` is an SQL expression for the initial zero-based cluster ID, and the result is
    never worse than that assignment. Iteration stops when the fraction of rows closer to another
    centroid is at most ``tolerance``. An empty cluster is reseeded at the row farthest from its
    nearest centroid. ``df`` is scanned once per iteration.
    """
    assignment = first_split
    centroid_expr = f"array({', '.join(f'avg({name})' for name in feature_cols)})"

    def update_centroids(new_assignment: str) -> tuple[Centroids, float]:
        """Return the new centroids and the fraction of rows that changed cluster."""
        clusters = (
            assign(df, _old=assignment, _new=new_assignment)
            .groupBy("_new")
            .agg(
                *alias_expressions(
                    mean=centroid_expr, size="count(*)", moved="count_if(_old <> _new)"
                )
            )
            .collect()
        )
        reassigned_fraction = sum(row.moved for row in clusters) / max(
            1, sum(row.size for row in clusters)
        )
        return {row["_new"]: row.mean for row in clusters}, reassigned_fraction

    centroids, _ = update_centroids(assignment)
    if not centroids:
        return assign(df, cluster="0", squared_distance="0D")

    # Every iteration that reassigns a row lowers the total squared distance, so the loop terminates.
    while True:
        reseeded_centroids = _reseed_empty_cluster(
            df, feature_cols, centroids, cluster_count
        )
        nearest_cluster = _nearest_centroid_expr(feature_cols, reseeded_centroids)
        new_centroids, reassigned_fraction = update_centroids(nearest_cluster)
        if reassigned_fraction <= tolerance and len(reseeded_centroids) == len(
            centroids
        ):
            break
        assignment, centroids = nearest_cluster, new_centroids

    cases = [
        f"WHEN {cluster_id} THEN {_squared_distance_expr(feature_cols, centroid)}"
        for cluster_id, centroid in centroids.items()
    ]
    clustered = assign(df, cluster=f"int({assignment})")
    return assign(clustered, squared_distance=f"CASE cluster {' '.join(cases)} END")


def _reseed_empty_cluster(
    df: DataFrame, feature_cols: Sequence[str], centroids: Centroids, cluster_count: int
) -> Centroids:
    """Return ``centroids`` with one empty cluster, if any, reseeded at the farthest eligible row."""
    empty_ids = set(range(cluster_count)) - set(centroids)
    if not empty_ids:
        return centroids
    min_distance = f"array_min(array({', '.join(_squared_distance_expr(feature_cols, centroid) for centroid in centroids.values())}))"
    candidates = assign(df.select(*feature_cols), _gap=min_distance).filter(
        col("_gap") > _ROUNDING_TOLERANCE
    )
    farthest = candidates.orderBy(desc("_gap"), *feature_cols).first()
    return (
        centroids if farthest is None else {**centroids, min(empty_ids): farthest[:-1]}
    )


def _nearest_centroid_expr(feature_cols: Sequence[str], centroids: Centroids) -> str:
    candidates = [
        f"struct({_squared_distance_expr(feature_cols, centroid)} AS distance, {cluster_id} AS number)"
        for cluster_id, centroid in centroids.items()
    ]
    return f"array_min(array({', '.join(candidates)})).number"


def _squared_distance_expr(
    feature_cols: Sequence[str], centroid: Sequence[float]
) -> str:
    offsets = [
        f"({name} - {double(value)})" for name, value in zip(feature_cols, centroid)
    ]
    return " + ".join(f"{offset} * {offset}" for offset in offsets)
