import statistics

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from indexwake import (
    flag_outliers,
    group_summary,
    read_summary,
    score_outliers,
    summarize,
)
from indexwake.study.runner import SUMMARY_CSV, write_summary
from indexwake.study.summary import (
    MEASURE_TYPES,
    build_chart_series,
    summarize_with_totals,
)
from tests.builders import index_rows_by, table, tuples

SCHEMA = "classification string, excess_return double"
LABELS = st.text("ab_", max_size=2)


def returns(spark, groups: dict):
    return table(
        spark, SCHEMA, [(label, x) for label, values in groups.items() for x in values]
    )


def test_measures_exclude_actions_without_excess_return(spark):
    rows = [
        ("gain", 0.0, 2, None),
        ("gain", 0.01, 4, 0.02),
        ("gain", 0.03, 4, 0.04),
        ("gain", 0.2, 6, float("nan")),
        ("gain", None, 99, 0.9),
        ("gain", float("nan"), 99, 0.9),
        ("unpriced", None, 1, 0.1),
        (None, -0.5, 1, None),
    ]
    schema = f"{SCHEMA}, holding_period_trading_days bigint, first_day_return double"
    assert tuples(group_summary(table(spark, schema, rows))) == [
        (None, 1, -0.5, -0.5, 0.0, 1.0, None),
        ("gain", 4, approx(0.06), approx(0.02), 0.75, 4.0, approx(0.03)),
    ]


def test_missing_optional_columns_average_to_null(spark):
    summary = group_summary(returns(spark, {"a": [0.5]}))
    assert summary.first() == ("a", 1, 0.5, 0.5, 1.0, None, None)


@pytest.mark.parametrize("column", ["classification", "excess_return"])
def test_missing_required_column_fails_summary_and_flags_no_outliers(spark, column):
    df = returns(spark, {"a": [0] * 9 + [1]}).drop(column)
    with pytest.raises(ValueError, match=rf"\['{column}'\]"):
        summarize(df)
    assert set(tuples(flag_outliers(df), "is_outlier")) == {(False,)}


def test_empty_input_produces_empty_summary_but_keeps_total_row(spark):
    empty_df = table(spark, f"{SCHEMA}, event_type string, action string", [])
    summary = group_summary(empty_df)
    assert summary.isEmpty() and summary.dtypes[1:] == list(MEASURE_TYPES.items())
    assert tuples(summarize_with_totals(empty_df)) == [
        ("total", None, None, 0, 0, *[None] * 5)
    ]


@pytest.mark.parametrize("threshold, flagged", [(2.0, 1), (2.1, 0), (0, 6)])
def test_z_scores_use_sample_standard_deviation(spark, threshold, flagged):
    df = flag_outliers(returns(spark, {"a": [0, 0, 0, 0, 0, 1]}), threshold)
    assert df.filter("is_outlier").count() == flagged


def test_degenerate_groups_are_never_flagged(spark):
    groups = {
        "one": [1],
        "equal": [0.1] * 7,
        "unpriced": [None, float("nan")],
        None: [0] * 9 + [1],
    }
    scored_df = (
        score_outliers(returns(spark, groups), threshold=0)
        .drop("excess_return")
        .distinct()
    )
    assert tuples(scored_df) == [
        (None, None, False),
        ("equal", 0.0, False),
        ("one", None, False),
        ("unpriced", None, False),
    ]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(LABELS, st.lists(st.floats(-1, 9), min_size=1), min_size=3))
def test_summary_matches_statistics_module(spark, groups):
    summary = index_rows_by(group_summary(returns(spark, groups)), "classification")
    assert summary.keys() == groups.keys()
    for label, values in groups.items():
        win_rate = statistics.mean(value > 0 for value in values)
        expected = (
            len(values),
            statistics.mean(values),
            statistics.median(values),
            win_rate,
        )
        assert summary[label][1:5] == approx(expected)


def test_summary_csv_round_trip_is_lossless(spark, tmp_path):
    labels = [
        'a, "b"_add',
        " révision _del",
        "x\ny",
        "x\r\ny",
        "x\ry",
        "back\\",
        "#_",
        "",
        None,
    ]
    summary = group_summary(
        returns(spark, {label: [1 / 3, 1e-17, 0.1] for label in labels})
    )
    write_summary(summary, tmp_path)
    assert tuples(read_summary(spark, tmp_path / SUMMARY_CSV)) == tuples(summary)


def test_missing_summary_is_logged_and_produces_empty_chart_series(
    spark, tmp_path, caplog
):
    series_df = build_chart_series(read_summary(spark, tmp_path / SUMMARY_CSV))
    assert series_df.isEmpty() and series_df.columns == [
        "classification",
        "metric",
        "value",
        "baseline",
    ]
    assert SUMMARY_CSV in caplog.text
