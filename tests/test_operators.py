"""Tests for the generic operators against brute-force implementations on random data."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from indexwake.operators import day_filter, graph
from indexwake.operators.asof import asof_join
from indexwake.operators.day_filter import DayBloomFilter
from indexwake.operators.intervals import Intervals
from indexwake.operators.kmeans import refine_clusters
from indexwake.operators.lookup import null_safe_join
from indexwake.operators.ordered import OrderedGroups, add_row_number
from indexwake.operators.quantiles import aggregate_with_quantiles
from indexwake.operators.regression import fit_least_squares
from indexwake.operators.series import add_surrounding_rows, add_trailing_mean
from tests.builders import index_rows_by, table, tuples

# Times of day: mostly midnight, sometimes 16:00.
SECONDS = [0, 0, 57_600]


def random_keyed_timestamps(
    seed: int, count: int, keys: str = "ab", days: int = 150
) -> list[tuple]:
    """Generate random (key, timestamp) pairs around the Unix epoch, where day numbers change sign."""
    rng = random.Random(seed)
    offsets = [
        timedelta(rng.randint(-days, days), rng.choice(SECONDS)) for _ in range(count)
    ]
    return [(rng.choice(keys), datetime(1970, 1, 1) + offset) for offset in offsets]


def test_null_safe_join_matches_null_keys_and_preserves_left_rows(spark):
    df = table(spark, "k string, x int", [("a", 1), ("a", 1), (None, 2), ("b", 3)])
    lookup_df = table(spark, "name string, y int", [("a", 10), (None, 20)])
    joined_df = null_safe_join(df, lookup_df, {"k": "name"})
    assert tuples(joined_df) == [
        (None, 2, 20),
        ("a", 1, 10),
        ("a", 1, 10),
        ("b", 3, None),
    ]


@pytest.mark.parametrize("filter_words", [3, 1 << 20])
@pytest.mark.parametrize("session", ["spark", "strained"])
def test_interval_join_matches_each_covered_point_once(
    session, request, monkeypatch, filter_words
):
    spark = request.getfixturevalue(session)
    monkeypatch.setattr(day_filter, "FILTER_WORDS", filter_words)
    lengths = [-5, 0, 1, 15, 16, 17, 63, 64, 65, 2_030, 2_047, 2_048, 2_100, 2_900_000]
    starts = random_keyed_timestamps(1, len(lengths), days=3_000)
    spans = [
        (str(n), start, start + timedelta(n)) for n, (_, start) in zip(lengths, starts)
    ]
    points = [
        (key, start + timedelta(hours=hours))
        for key, start, _ in spans
        for hours in range(-2_400, 2_200 * 24, 24 if int(key) > 65 else 8)
    ]
    schema = "k string, since timestamp_ntz, until timestamp_ntz"
    intervals_df = table(
        spark, schema, [*spans, (None, *spans[-1][1:]), ("1", None, None)]
    )
    intervals = Intervals(intervals_df, ["k"], "since", "until")
    points_df = table(spark, "k string, t timestamp_ntz", points)
    candidates_df = intervals.candidates(points_df, "t", will_shuffle=True)

    expected = [
        (k, t) for k, lo, hi in spans for key, t in points if key == k and lo < t <= hi
    ]
    assert tuples(intervals.join(candidates_df, "t"), "k", "t") == sorted(expected)
    if filter_words > 3:
        assert candidates_df.count() < 1.3 * len(expected)


def test_pruned_history_keeps_nearest_timestamp_in_each_direction(spark):
    history = random_keyed_timestamps(2, 900, days=2_500)
    queries = random_keyed_timestamps(3, 25, "abc", days=2_500)
    queries += history[:10]
    schema = "k string, t timestamp_ntz"
    bloom_filter = DayBloomFilter(table(spark, schema, queries), ["k"], "t", "t")
    for agg, predicate in [(min, datetime.__gt__), (max, datetime.__le__)]:
        pruned = tuples(
            bloom_filter.nearest_to_marks(
                table(spark, schema, history), "t", agg.__name__
            )
        )
        assert len(set(pruned)) == len(pruned) < len(history) / 3
        for key, time in queries:
            nearest, expected = (
                agg(
                    (t for k, t in rows if k == key and predicate(t, time)),
                    default=None,
                )
                for rows in (pruned, history)
            )
            assert nearest == expected


@pytest.mark.parametrize("direction", ["backward", "forward"])
@pytest.mark.parametrize("inclusive", [True, False])
def test_asof_join_matches_nearest_row_even_if_value_is_null(
    spark, direction, inclusive
):
    history = [
        (k, t, n if n % 3 else None)
        for n, (k, t) in enumerate(sorted(set(random_keyed_timestamps(4, 14))))
    ]
    queries = random_keyed_timestamps(5, 60, "abc") + [row[:2] for row in history] * 2
    queries_df = table(
        spark,
        "k string, t timestamp_ntz",
        [*queries, (None, queries[0][1]), ("a", None)],
    )
    joined = asof_join(
        queries_df,
        table(
            spark,
            "key string, since timestamp_ntz, v int",
            [*history, (None, queries[0][1], 1)],
        ),
        keys={"k": "key"},
        time="t",
        history_time="since",
        values={"found_at": "since", "found": "v"},
        direction=direction,
        inclusive=inclusive,
    ).collect()

    assert len(joined) == len(queries) + 2
    for row in joined:
        candidates = [
            (since, value)
            for key, since, value in history
            if key == row.k and row.t is not None
            if (
                inclusive
                if since == row.t
                else (since < row.t) == (direction == "backward")
            )
        ]
        expected = (max if direction == "backward" else min)(
            candidates, default=(None, None)
        )
        assert (row.found_at, row.found) == expected


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_running_aggregates_and_lag_lead_cross_block_boundaries(request, session):
    rng = random.Random(6)
    groups = {
        "a": rng.choices(range(-9, 10), k=700),
        None: rng.choices(range(-9, 10), k=90),
    }
    rows = [(key, n, x) for key, values in groups.items() for n, x in enumerate(values)]
    df = table(request.getfixturevalue(session), "k string, n int, x int", rows)
    ordered = OrderedGroups.by_range(df, ["k"], ["n"])
    sparse_expr = "IF(n % 250 = 30, n, NULL)"

    running = ordered.running(
        sums={"s": "x"}, maxima={"m": "x"}, totals={"t": "x"}
    ).collect()
    assert len(running) == len(rows)
    for row in running:
        values = groups[row.k]
        prefix = values[: row.n + 1]
        assert (row.s, row.m, row.t) == (sum(prefix), max(prefix), sum(values))
    for row in ordered.neighbours(
        {"before": sparse_expr}, {"after": sparse_expr}
    ).collect():
        non_null_positions = range(30, len(groups[row.k]), 250)
        assert row.before == max(
            (n for n in non_null_positions if n < row.n), default=None
        )
        assert row.after == min(
            (n for n in non_null_positions if n > row.n), default=None
        )


def test_rows_are_numbered_in_code_point_order(strained):
    words = sorted({f"{letter}{n}" for letter in "aZé\uffff😀" for n in range(60)})
    df = table(strained, "word string", [(word,) for word in reversed(words)])
    assert tuples(add_row_number(df, [], ["word"]), "position", "word") == list(
        enumerate(words, 1)
    )


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_quantiles_are_exact_for_any_distribution(request, session):
    rng = np.random.default_rng(7)
    groups = {
        "heavy tails": rng.standard_cauchy(30_000),
        "one hot value": np.where(rng.random(9_001) < 0.4, 0, rng.normal(size=9_001)),
        "two values": np.repeat([1.0, 3.0], 400),
        "nearly equal": 1 + rng.integers(0, 5_000, 6_000) * 2.0**-52,
        "single": np.array([4.0]),
        None: rng.normal(size=150),
    }
    rows = [(key, x) for key, values in groups.items() for x in [*values, None]] + [
        ("none", None)
    ]
    df = table(
        request.getfixturevalue(session), "k string, x double", rows
    ).repartition(5)
    quantiles = {"lowest": 0, "p1": 0.01, "p50": 0.5, "p75": 0.75, "highest": 1}
    actual = index_rows_by(
        aggregate_with_quantiles(df, ["k"], "x", quantiles, {"n": "count(x)"}), "k"
    )

    assert actual["none"].p50 is None
    for key, values in groups.items():
        assert actual[key].n == len(values)
        expected = np.quantile(values, list(quantiles.values()))
        np.testing.assert_allclose(
            [actual[key][name] for name in quantiles], expected, rtol=1e-14
        )


@pytest.mark.parametrize("before, after", [(3, 2), (0, 5), (70, 0), (64, 64)])
def test_adds_preceding_and_following_rows_per_series(spark, before, after):
    series = sorted(set(random_keyed_timestamps(8, 600)))
    anchors = random_keyed_timestamps(9, 80, "abc", days=160) + series[60:70]
    actual_df = add_surrounding_rows(
        table(spark, "k string, t timestamp_ntz", anchors),
        table(spark, "symbol string, date timestamp_ntz", series),
        symbol="k",
        time="t",
        before=before,
        after=after,
    ).selectExpr("k", "t", "earlier.date", "later.date")

    def build_expected_row(key, time):
        if key == "c":
            return key, time, None, None
        earlier = [t for k, t in series if k == key and t <= time]
        later = [t for k, t in series if k == key and t > time]
        return key, time, earlier[max(0, len(earlier) - before) :], later[:after]

    assert tuples(actual_df) == [
        build_expected_row(*anchor) for anchor in sorted(anchors)
    ]


@pytest.mark.parametrize("kind, huge", [("bigint", 2**63 - 1), ("double", 1e300)])
def test_trailing_mean_is_accurate_after_extreme_values_leave_window(spark, kind, huge):
    values = [huge, huge, 1, None, 5, None, None, 7]
    rows = [("a", datetime(2020, 1, day), x) for day, x in enumerate(values, 1)]
    df = table(spark, f"symbol string, date timestamp_ntz, x {kind}", rows)
    means = [
        mean
        for _, mean in tuples(add_trailing_mean(df, "x", 2, "mean"), "date", "mean")
    ]
    assert means == pytest.approx([None, huge, huge, huge / 2, 1, 5, 5, None])


def test_connected_components_of_long_chains_cycles_and_stars(spark):
    nodes = random.Random(10).sample(range(1_000), 300)
    chain = nodes[:150]
    cycle = nodes[150:170]
    star = nodes[170:]
    edges = [*zip(chain, chain[1:]), *zip(cycle, cycle[1:] + cycle[:1])]
    edges += (
        [(max(star), node) for node in star] + edges[:5] + [(None, 1), (2_000, 2_000)]
    )

    components_df = graph.connected_components(
        table(spark, "a int, b int", edges), "a", "b"
    )
    expected = [
        (node, min(component))
        for component in (chain, cycle, star)
        for node in component
    ]
    assert tuples(components_df) == sorted(expected)


def test_finds_roots_and_depths_in_deep_forest(spark):
    chain = [(n, n - 1 if n else None) for n in range(70)]
    extra_nodes = [(100, None), (101, 0), (102, 35), (103, 35)]
    roots_df = graph.find_roots(
        table(spark, "id int, parent int", chain + extra_nodes), "id", "parent"
    )
    expected = [(n, 0, n) for n in range(70)] + [(100, 100, 0), (101, 0, 1)]
    assert tuples(roots_df, "id", "root", "depth") == [
        *expected,
        (102, 0, 36),
        (103, 0, 36),
    ]


def test_least_squares_matches_numpy_and_returns_null_for_degenerate_fits(spark):
    rng = np.random.default_rng(11)
    a = 1e3 + rng.normal(size=50)
    b = 1e-3 * rng.normal(size=50)
    noise = rng.normal(size=50)
    groups = {
        "good": (a, b, 2 + a - 500 * b + noise),
        "flat target": (a, b, np.full(50, 0.1)),
        "collinear": (a, 3 * a + 1, noise),
        "constant term": (a, np.full(50, 0.1), noise),
        "too few": (a[:3], b[:3], noise[:3]),
    }
    rows = [
        (key, *values) for key, columns in groups.items() for values in zip(*columns)
    ]
    df = table(spark, "k string, a double, b double, y double", rows)
    fits = index_rows_by(fit_least_squares(df, ["k"], "y", ["a", "b"]), "k")

    design = np.c_[np.ones(50), a, b]
    target = groups["good"][2]
    coefficients, (rss,), *_ = np.linalg.lstsq(design, target)
    std_errors = np.sqrt(rss / 47 * np.diag(np.linalg.inv(design.T @ design)))
    assert fits["good"].coefficients == pytest.approx(coefficients)
    assert fits["good"].std_errors == pytest.approx(std_errors)
    assert fits["good"].r_squared == pytest.approx(1 - rss / 50 / target.var())
    assert fits["flat target"].coefficients == pytest.approx([0.1, 0, 0])
    assert fits["flat target"].r_squared is None
    assert all(
        fits[k].coefficients is None for k in ("collinear", "constant term", "too few")
    )


@pytest.mark.parametrize(
    "values, used", [([0.1] * 90 + [5, 6, 20], 4), ([0.1] * 7 + [0.7] * 3, 2)]
)
def test_kmeans_uses_one_cluster_per_distinct_row(spark, values, used):
    df = table(spark, "x double", [(x,) for x in values])
    clustered = refine_clusters(df, ["x"], first_split="0", cluster_count=4).collect()
    assert len({row.cluster for row in clustered}) == used
    assert sum(row.squared_distance for row in clustered) < 1e-20
