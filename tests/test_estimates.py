"""Tests that approximate and resampled results stay within their stated error bounds."""

import numpy as np
import pandas as pd
from pytest import approx

from indexwake.analysis.distributions import compute_approx_group_quantiles
from indexwake.analysis.inference import (
    _sample_shard_draw_counts,
    bootstrap_mean_interval,
)
from indexwake.analysis.robustness import compute_sigma_clipped_summary
from indexwake.plans import quality, sql, statistics
from indexwake.quality.profiles import approx_bar_profile
from tests.builders import index_rows_by, table, tuples
from tests.comparison import run_sql


def results(spark, groups: dict):
    rows = [(label, x) for label, values in groups.items() for x in [*values, None]]
    schema = (
        "event_id bigint, action string, classification string, excess_return double"
    )
    return table(
        spark, schema, [(event_id, "add", *row) for event_id, row in enumerate(rows)]
    )


def assert_rank_within(values, estimate, quantile, relative_error):
    assert min(values) <= estimate <= max(values)
    assert np.sum(values < estimate) <= (quantile + relative_error) * len(values) + 1
    assert np.sum(values <= estimate) >= (quantile - relative_error) * len(values) - 1


def test_approximate_quantiles_are_within_rank_error(spark):
    rng = np.random.default_rng(1)
    groups = {
        "wide": rng.standard_cauchy(60_000),
        "tied": rng.choice([0.0, 1.0, 2.0], 500),
        "one": np.ones(1),
    }
    actual = compute_approx_group_quantiles(
        results(spark, {**groups, "none": []}).repartition(5)
    ).collect()
    assert len(actual) == 7 * len(groups)
    for row in actual:
        values = groups[row.classification]
        assert row.event_count == len(values)
        assert_rank_within(values, row.approx_value, row.percentile / 100, 0.001)


def test_bar_profile_estimates_symbol_cardinality_and_ignores_invalid_volumes(spark):
    bars = spark.range(200_000).selectExpr(
        "timestamp_ntz'2020-06-01' AS date",
        "string(id % 80000) AS symbol",
        "-1L AS volume",
    )
    row = approx_bar_profile(bars).first()
    assert (row.approx_symbols, row.approx_median_volume) == (
        approx(80_000, rel=0.03),
        None,
    )
    assert approx_bar_profile(bars.limit(0)).isEmpty()


def test_sharded_bootstrap_matches_whole_group_resampling(spark):
    rng = np.random.default_rng(2)
    groups = {
        "sharded": np.sort(rng.normal(0.01, 0.05, 3_000)),
        "one extreme": np.append(rng.normal(0, 0.01, 39), 5),
        None: rng.exponential(size=30),
    }
    df = results(spark, {**groups, "too small": np.arange(29.0)})
    actual = index_rows_by(
        bootstrap_mean_interval(df, shard_rows=500), "classification"
    )

    assert actual.keys() == groups.keys()
    for label, values in groups.items():
        row = actual[label]
        means = rng.choice(values, (5_000, len(values))).mean(axis=1)
        assert (row.event_count, row.mean_excess_return) == (
            len(values),
            approx(values.mean()),
        )
        assert row.std_error == approx(values.std() / np.sqrt(len(values)), rel=0.07)
        assert np.quantile(means, 0.01) < row.ci_low < np.quantile(means, 0.045)
        assert np.quantile(means, 0.955) < row.ci_high < np.quantile(means, 0.99)

    rerun = index_rows_by(
        bootstrap_mean_interval(df.repartition(7), shard_rows=500), "classification"
    )
    assert all(
        rerun[label][1:] == approx(actual[label][1:], rel=1e-12) for label in groups
    )


def test_shard_draw_counts_follow_multinomial_distribution():
    draws = np.array(
        [_sample_shard_draw_counts(shard, 450, 100, 20_000, [1]) for shard in range(5)]
    )
    probs = np.array([100, 100, 100, 100, 50]) / 450
    assert (draws.sum(axis=0) == 450).all()
    assert np.cov(draws) == approx(
        450 * (np.diag(probs) - np.outer(probs, probs)), abs=2.5
    )


def test_quantile_and_bootstrap_jobs_handle_dirty_market_data(spark, awkward_market):
    enriched = run_sql(sql.get_job_sql("events_enrich"), awkward_market).to_pandas()
    priced = enriched.dropna(subset="excess_return")
    groups = dict(list(priced.groupby("classification").excess_return))

    quantiles = statistics.approx_group_quantiles(spark, awkward_market).collect()
    assert len(quantiles) == 7 * len(groups)
    for label, percentile, _, estimate in quantiles:
        assert_rank_within(groups[label], estimate, percentile / 100, 0.001)

    intervals = index_rows_by(
        statistics.bootstrap_mean_interval(spark, awkward_market), "classification"
    )
    assert intervals.keys() == {
        label for label, values in groups.items() if len(values) >= 30
    }
    for label, row in intervals.items():
        assert row.ci_low < groups[label].mean() < row.ci_high
        assert row.std_error == approx(groups[label].sem(ddof=0), rel=0.07)


def test_sigma_clipping_matches_across_small_and_large_table_strategies(
    spark, strained
):
    groups = {
        "heavy tails": np.random.default_rng(3).standard_cauchy(2_000),
        "ends flat": [0.1] * 200 + [5, 50],
        None: [0.1] * 150,
        "one": [1.0],
        "right on the limit": [2.0] * 17 + [1.0, 3.0],
    }
    small = tuples(compute_sigma_clipped_summary(results(spark, groups)))
    large = tuples(compute_sigma_clipped_summary(results(strained, groups)))
    assert large == [approx(row) for row in small]
    assert small[:2] == [
        (None, 0, 150, 0, 0.1, 0.0),
        ("ends flat", 2, 200, 2, 0.1, 0.0),
    ]
    assert small[2][1] > 5 and small[3] == ("one", 0, 1, 0, 1.0, None)
    assert small[4][1:4] == (0, 19, 0)
