"""Statistical inference: significance tests, bootstrap confidence intervals and placebo tests."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from indexwake.analysis.index_history import (
    deduplicate_index_changes,
    count_overlapping_actions,
)
from indexwake.functions.sql import assign, double, alias_expressions, over
from indexwake.operators.lookup import null_safe_join
from indexwake.operators.ordered import OrderedGroups
from indexwake.scratch import checkpoint
from indexwake.study.enrichment import HAS_EXCESS, enrich
from indexwake.study.hedges import BenchmarkHedge, Hedge
from indexwake.study.summary import MEASURED_COLUMNS, group_summary

MIN_BOOTSTRAP_SIZE = 30


def run_significance_tests(enriched: DataFrame) -> DataFrame:
    """Compute a t statistic, day-clustered standard error and sign test per classification.

    Actions announced on the same day share market shocks, so the plain t statistic overstates
    significance. All statistics are derived from a single daily aggregation.
    """
    daily_stats = (
        enriched.where(HAS_EXCESS)
        .selectExpr("classification", "date(ann_date) AS day", "excess_return")
        .groupBy("classification", "day")
        .agg(
            *alias_expressions(
                n="count(*)",
                total="sum(excess_return)",
                variance="var_pop(excess_return)",
                lowest="min(excess_return)",
                highest="max(excess_return)",
                gains="count_if(excess_return > 0)",
                losses="count_if(excess_return < 0)",
            )
        )
    )
    group_window = over(["classification"])
    residual = f"total - n * sum(total) {group_window} / sum(n) {group_window}"
    stddev = "sqrt(sum(n * variance + residual * residual / n) / (sum(n) - 1))"
    has_variance = "min(lowest) < max(highest)"
    cluster_sum_squares = f"IF({has_variance}, sum(residual * residual), 0)"
    return (
        assign(daily_stats, residual=residual)
        .groupBy("classification")
        .agg(
            *alias_expressions(
                event_count="sum(n)",
                mean_excess_return="sum(total) / sum(n)",
                t_stat=f"IF({has_variance}, try_divide(sum(total) / sqrt(sum(n)), {stddev}), NULL)",
                cluster_count="count(*)",
                clustered_std_error=(
                    f"sqrt({cluster_sum_squares} * try_divide(count(*), count(*) - 1)) / sum(n)"
                ),
                sign_z="try_divide(sum(gains - losses), sqrt(sum(gains + losses)))",
            )
        )
    )


def run_signed_rank_tests(enriched: DataFrame) -> DataFrame:
    """Run a Wilcoxon signed-rank test per classification. Unlike a t test, it is robust to outliers.

    Non-zero excess returns are ranked by absolute value, and ties get their average rank.
    ``signed_rank_z`` is the signed rank sum divided by its standard deviation under the null
    hypothesis that gains and losses are equally likely.
    """
    abs_return_counts = (
        enriched.where("excess_return <> 0")
        .groupBy("classification", *alias_expressions(size="abs(excess_return)"))
        .agg(*alias_expressions(ties="count(*)", gains="count_if(excess_return > 0)"))
    )
    return (
        OrderedGroups.by_range(abs_return_counts, ["classification"], ["size"])
        .running(sums={"last": "ties"})
        .selectExpr("*", "last - (ties - 1) / 2 AS rank")
        .groupBy("classification")
        .agg(
            *alias_expressions(
                event_count="sum(ties)",
                gain_rank_sum="sum(gains * rank)",
                signed_rank_z="sum((2 * gains - ties) * rank) / sqrt(sum(ties * rank * rank))",
            )
        )
    )


def summarize_unconfounded_sample(enriched: DataFrame) -> DataFrame:
    """Return group summaries for ``all`` actions and for a ``clean`` sample.

    The clean sample deduplicates index changes and excludes any that overlap another pending change
    for the same stock. A difference between the two summaries indicates confounding.
    """
    non_overlapping = count_overlapping_actions(
        checkpoint(deduplicate_index_changes(enriched))
    ).where("overlap_count = 0")
    join_keys = ["event_id", "action"]
    samples = (
        null_safe_join(
            enriched.where(HAS_EXCESS),
            non_overlapping.select(*join_keys, "overlap_count"),
            join_keys,
        )
        .selectExpr("*", "explode(array('all', 'clean')) AS sample")
        .where("sample = 'all' OR overlap_count = 0")
    )
    group_keys = ["sample", "classification"]
    return group_summary(
        checkpoint(samples.select(*group_keys, *MEASURED_COLUMNS)), group_keys
    )


def run_placebo_study(
    actions: DataFrame,
    bars: DataFrame,
    shifts: Sequence[int] = (0, 28, 56, 84),
    hedge: Hedge = BenchmarkHedge(),
) -> DataFrame:
    """Return group summaries with actions shifted ``shift_days`` earlier, when no effect is expected.

    All shifts are priced in one pass over the bars.
    """
    shifted = assign(
        actions.selectExpr(
            "*", f"explode(array({', '.join(map(str, shifts))})) AS shift_days"
        ),
        ann_date="ann_date - make_dt_interval(shift_days)",
        eff_date="eff_date - make_dt_interval(shift_days)",
    )
    group_keys = ["shift_days", "classification"]
    results = (
        enrich(shifted, bars, hedge)
        .where(HAS_EXCESS)
        .select(*group_keys, *MEASURED_COLUMNS)
    )
    return group_summary(checkpoint(results), group_keys)


def bootstrap_mean_interval(
    enriched: DataFrame,
    num_resamples: int = 2_000,
    confidence: float = 0.95,
    seed: int = 0,
    shard_rows: int = 10_000,
) -> DataFrame:
    """Bootstrap a percentile interval and standard error for each group's mean excess return.

    Groups smaller than ``MIN_BOOTSTRAP_SIZE`` are skipped. Every resample draws from the whole
    group. Groups are sharded and each shard computes its multinomial share of the draws, so rows
    are not replicated per resample. Results are deterministic for a given seed.
    """
    sort_cols = ["excess_return", "event_id", "action"]
    returns = enriched.where(HAS_EXCESS).select("classification", *sort_cols)
    shards = (
        OrderedGroups.by_range(returns, ["classification"], sort_cols)
        .running(sums={"position": "1L"}, totals={"group_size": "1L"})
        .where(f"group_size >= {MIN_BOOTSTRAP_SIZE}")
        .selectExpr("*", f"(position - 1) DIV {shard_rows} AS shard")
    )

    def resample_shard(key: tuple, shard: pd.DataFrame) -> pd.DataFrame:
        classification, group_size, shard_id = key
        entropy = [seed, *str(classification).encode()]
        draw_counts = _sample_shard_draw_counts(
            int(shard_id), int(group_size), shard_rows, num_resamples, entropy
        )
        rng = np.random.default_rng([shard_id, shard_id + 1, *entropy])
        values = np.sort(shard["excess_return"].to_numpy())
        resample_sums = [
            values[rng.integers(len(values), size=num_draws)].sum()
            for num_draws in draw_counts
        ]
        return pd.DataFrame(
            {"resample": range(num_resamples), "drawn": resample_sums}
        ).assign(classification=classification, size=len(values), observed=values.sum())

    schema = "classification string, resample int, drawn double, size bigint, observed double"
    tail_prob = (1 - confidence) / 2
    return (
        shards.select("classification", "group_size", "shard", "excess_return")
        .groupBy("classification", "group_size", "shard")
        .applyInPandas(resample_shard, schema)
        .groupBy("classification", "resample")
        .agg(
            *alias_expressions(
                n="sum(size)",
                mean="sum(observed) / sum(size)",
                draw="sum(drawn) / sum(size)",
            )
        )
        .groupBy("classification")
        .agg(
            *alias_expressions(
                event_count="min(n)",
                mean_excess_return="min(mean)",
                std_error="stddev_samp(draw)",
                ci_low=f"percentile(draw, {double(tail_prob)})",
                ci_high=f"percentile(draw, {double(1 - tail_prob)})",
            )
        )
    )


def _sample_shard_draw_counts(
    shard_id: int,
    group_size: int,
    shard_rows: int,
    num_resamples: int,
    entropy: list[int],
) -> np.ndarray:
    """Return how many of each resample's ``group_size`` draws are allocated to one shard.

    The shard range is repeatedly bisected and the draws split binomially between the halves. All
    shards use the same seed for a given split, so counts sum to ``group_size`` without coordination.
    """
    draw_counts = np.full(num_resamples, group_size)
    start, stop = 0, -(-group_size // shard_rows)
    while stop - start > 1:
        mid = (start + stop) // 2
        num_rows = min(stop * shard_rows, group_size) - start * shard_rows
        rng = np.random.default_rng([start, stop, *entropy])
        left_counts = rng.binomial(draw_counts, (mid - start) * shard_rows / num_rows)
        if shard_id < mid:
            draw_counts, stop = left_counts, mid
        else:
            draw_counts = draw_counts - left_counts
            start = mid
    return draw_counts
