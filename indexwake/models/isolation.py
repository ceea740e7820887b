"""Multivariate outlier detection with one isolation forest (Liu, Ting and Zhou, 2008) per group.

Random splits isolate anomalies sooner than normal points, and work best on samples of a few hundred
points. Each group is therefore randomly partitioned into shards of that size, and each shard builds
trees on all of its rows. Every row appears in the same number of trees, regardless of group size,
and is scored by its mean path length in those trees.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from indexwake.functions.sql import assign, double, alias_expressions
from indexwake.operators.lookup import null_safe_join
from indexwake.operators.sharding import assign_shards, compute_shard_counts
from indexwake.study.enrichment import HAS_EXCESS

# Holding periods and trade sizes span orders of magnitude, so they are split on a log scale.
FEATURES = {
    "excess_return": "excess_return",
    "first_day_return": "first_day_return",
    "log_holding": "ln(holding_period_trading_days)",
    "log_trade_est": "asinh(trade_est_mm)",
}


def flag_isolation_forest_outliers(
    enriched: DataFrame,
    threshold: float = 0.6,
    num_rounds: int = 4,
    trees_per_round: int = 25,
    rows_per_shard: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Append ``anomaly_score`` and ``is_outlier`` to the actions that have an excess return.

    Scores range from 0 to 1, and normal points score 0.5 or less. Missing features are imputed with
    the shard median so that they do not trigger a flag. Only single-row groups get a null score,
    and they are never flagged. Results are deterministic.
    """
    group_cols = ["classification"]
    id_cols = ["event_id", "action"]
    results = enriched.where(HAS_EXCESS)
    points = assign(results, **FEATURES).selectExpr(
        *group_cols, *id_cols, *FEATURES, f"explode(sequence(1, {num_rounds})) AS deal"
    )
    shard_counts = compute_shard_counts(results, group_cols, rows_per_shard)
    sharded = assign_shards(
        points, shard_counts, group_cols, [str(seed), "deal", *id_cols]
    )

    def score_shard(key: tuple, shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(id_cols)
        values = shard[list(FEATURES)].astype(float).dropna(axis=1, how="all")
        rng = np.random.default_rng([seed, *key[1:]])
        lengths = compute_path_lengths(
            values.fillna(values.median()).to_numpy(), trees_per_round, rng
        )
        return shard[id_cols].assign(path_length=lengths)

    scores = (
        sharded.groupBy(*group_cols, "deal", "shard")
        .applyInPandas(
            score_shard,
            points.selectExpr(*id_cols, "double(NULL) AS path_length").schema,
        )
        .groupBy(*id_cols)
        .agg(*alias_expressions(anomaly_score="pow(2, -avg(path_length))"))
    )
    is_outlier = f"coalesce(anomaly_score > {double(threshold)}, false)"
    return assign(null_safe_join(results, scores, id_cols), is_outlier=is_outlier)


def compute_path_lengths(
    points: np.ndarray, num_trees: int, rng: np.random.Generator
) -> np.ndarray:
    """Return each point's mean path length divided by the expected length; NaN for a single point.

    All trees are built together, one level at a time, from each node's minimum and maximum values.
    """
    num_points = len(points)
    if num_points < 2:
        return np.full(num_points, np.nan)

    tree, point = np.ogrid[:num_trees, :num_points]
    node = np.zeros((num_trees, num_points), int)
    depth = np.zeros((num_trees, num_points))
    for level in range((num_points - 1).bit_length()):
        low = np.full((num_trees, 1 << level, points.shape[1]), np.inf)
        high = -low
        np.minimum.at(low, (tree, node), points)
        np.maximum.at(high, (tree, node), points)
        feature = np.argmax((low < high) * rng.random(low.shape), axis=2)
        low, high = (
            np.take_along_axis(bound, feature[..., None], 2)[..., 0]
            for bound in (low, high)
        )
        can_split = low < high
        split_value = np.full(can_split.shape, np.inf)
        split_value[can_split] = rng.uniform(low[can_split], high[can_split])

        depth += can_split[tree, node]
        node = 2 * node + (points[point, feature[tree, node]] > split_value[tree, node])

    leaf_sizes = np.zeros((num_trees, 2 * num_points))
    np.add.at(leaf_sizes, (tree, node), 1)
    lengths = depth + _expected_depth(leaf_sizes[tree, node])
    return lengths.mean(axis=0) / _expected_depth(np.array(num_points))


def _expected_depth(size: np.ndarray) -> np.ndarray:
    """Return the expected number of random splits needed to isolate one of ``size`` points."""
    harmonic = np.log(np.maximum(size - 1, 1)) + np.euler_gamma
    return np.where(size > 2, 2 * harmonic - 2 * (size - 1) / size, size - 1)
