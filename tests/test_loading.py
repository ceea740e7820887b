import logging

import pandas as pd
import pytest

from indexwake import (
    DataQualityError,
    EventLoader,
    classify,
    clean_bars,
    clean_events,
    first_bars,
    load_bars,
    to_actions,
)
from indexwake.sources.bar_reports import report_bars
from indexwake.study.classification import classify_and_report
from tests.builders import HEADER, parse_datetime, make_bars, table, tuples

SHEET_SCHEMA = (
    ", ".join(f"`{name}` string" for name in HEADER[:-1]) + f", `{HEADER[-1]}` double"
)
RAW_BAR_SCHEMA = (
    "Date string, Symbol string, open_daily double, close_daily double, venue string"
)


@pytest.fixture
def raw_events(spark):
    rows = [
        ("2020-06-01", "06/10/2020", " aaa", "NA", "ANNUAL ", 5.0),
        ("2020-06-01", "06/10/2020", " aaa", " ", None, float("nan")),
        ("2020-06-20", "2020-06-10 16:00:00", None, "ccc", "adhoc", -1.0),
        ("soon", "2020-06-10", "ddd", "eee", "adhoc", 1.0),
        ("2020-06-01", None, "ddd", "eee", "adhoc", 1.0),
    ]
    return table(spark, SHEET_SCHEMA, rows)


def save_table(df, output_dir) -> str:
    df.write.parquet(str(output_dir / "table"))
    return str(output_dir / "table")


def test_each_event_produces_one_action_per_ticker(spark, raw_events, tmp_path, caplog):
    assert tuples(EventLoader()(spark, save_table(raw_events, tmp_path))) == [
        (
            parse_datetime("2020-06-01"),
            parse_datetime("2020-06-10"),
            "AAA",
            "add",
            "",
            None,
        ),
        (
            parse_datetime("2020-06-01"),
            parse_datetime("2020-06-10"),
            "AAA",
            "add",
            "annual",
            5.0,
        ),
        (
            parse_datetime("2020-06-01"),
            parse_datetime("2020-06-10"),
            "NA",
            "del",
            "annual",
            5.0,
        ),
        (
            parse_datetime("2020-06-20"),
            parse_datetime("2020-06-10 16:00"),
            "CCC",
            "del",
            "adhoc",
            -1.0,
        ),
    ]
    assert "Dropped 2 events" in caplog.text


def test_preserves_duplicate_events(raw_events):
    assert to_actions(clean_events(raw_events.union(raw_events))).count() == 8


def test_empty_events_produce_empty_actions_with_same_schema(raw_events):
    empty_df, full_df = (
        to_actions(clean_events(df)) for df in (raw_events.limit(0), raw_events)
    )
    assert empty_df.isEmpty() and empty_df.dtypes == full_df.dtypes


@pytest.mark.parametrize("column", HEADER[:-1])
def test_required_column_error_lists_missing_and_found_columns(raw_events, column):
    with pytest.raises(
        DataQualityError, match=rf"\['{column}'\]. Found: .*TRADE EST MM"
    ):
        clean_events(raw_events.withColumnRenamed(column, column.swapcase()))


def test_missing_trade_estimate_only_warns(raw_events, caplog):
    actions = to_actions(clean_events(raw_events.drop("TRADE EST MM")))
    assert dict(actions.dtypes)["trade_est_mm"] == "double"
    assert set(tuples(actions, "trade_est_mm")) == {(None,)}
    assert "TRADE EST MM" in caplog.text


def test_required_and_optional_columns_are_configurable(
    spark, raw_events, tmp_path, caplog
):
    path = save_table(raw_events.drop("del"), tmp_path)
    additions_loader = EventLoader(
        required_columns=HEADER[:3], optional_columns=["del"]
    )
    assert set(tuples(additions_loader(spark, path), "action")) == {("add",)}
    assert "'del'" in caplog.text
    with pytest.raises(DataQualityError, match="approved by"):
        EventLoader(required_columns=["approved by"])(spark, path)


@pytest.mark.parametrize("name", ["absent.parquet", "absent.xlsx"])
def test_missing_path_error_identifies_input(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError, match=f"events input .*{name}"):
        EventLoader()(spark, tmp_path / name)
    with pytest.raises(FileNotFoundError, match=f"daily bars input .*{name}"):
        load_bars(spark, tmp_path / name)


def test_bars_are_renamed_cleaned_and_reported(spark, caplog):
    rows = [
        ("2020-06-02", " qqq", float("nan"), -1.0, "x"),
        ("06/03/2020", " ", 0.0, float("inf"), "y"),
        ("2020-06-04 16:00:00", None, 1.0, 2.0, None),
        ("TBD", "QQQ", 1.0, 2.0, None),
    ]
    with caplog.at_level(logging.INFO, "indexwake"):
        assert report_bars(table(spark, RAW_BAR_SCHEMA, rows)).dropped_bars == 1
    bars = clean_bars(table(spark, RAW_BAR_SCHEMA, rows))
    assert bars.columns == ["date", "symbol", "open", "close", "venue"]
    assert tuples(bars) == tuples(clean_bars(bars))
    assert tuples(bars) == [
        (parse_datetime("2020-06-02"), "QQQ", None, -1.0, "x"),
        (parse_datetime("2020-06-03"), "", 0.0, None, "y"),
        (parse_datetime("2020-06-04 16:00"), None, 1.0, 2.0, None),
    ]
    assert "3 bars dated from 2020-06-02 00:00:00 to 2020-06-04 16:00:00" in caplog.text


@pytest.mark.parametrize(
    "schema, column_map, message",
    [
        ("x int, y int", None, r"expected columns \['Date'.*Found: \['x', 'y'\]"),
        ("DAY date", {"day": "date"}, "none of the expected"),
        ("day date, ticker string", {"day": "date"}, r"\['symbol'\]"),
        ("Date date, bar_date date, Symbol string", None, "repeats a name"),
    ],
)
def test_rejects_bars_with_invalid_schema(spark, schema, column_map, message):
    with pytest.raises(DataQualityError, match=message):
        clean_bars(table(spark, schema, []), column_map)


def test_loads_pandas_parquet_files_in_order(spark, tmp_path):
    for name, opens in [("a", [9.0, 1.0]), ("b", [0.5])]:
        key_columns = {
            "Date": pd.to_datetime(["2020-06-02"] * len(opens)),
            "Symbol": "x",
        }
        pd.DataFrame({**key_columns, "open_daily": opens}).to_parquet(
            tmp_path / f"{name}.parquet"
        )
    bars = first_bars(load_bars(spark.newSession(), tmp_path))
    assert tuples(bars, "symbol", "date", "open", "bar_rows") == [
        ("X", parse_datetime("2020-06-02"), 9.0, 3)
    ]


def test_deduplication_keeps_first_bar_even_with_null_price(spark):
    bars = make_bars(
        spark, ("A", "2020-06-02", None, 7), *[("A", "2020-06-02", 1, 2)] * 2
    )
    deduped_splits = first_bars(bars.where("bar_id > 0")).union(
        first_bars(bars.where("bar_id = 0"))
    )
    combined = deduped_splits.withColumnRenamed("bar_rows", "bar_copies")
    for df in (bars, first_bars(bars), combined, bars.drop("bar_id")):
        assert tuples(first_bars(df), "open", "close", "bar_rows") == [(None, 7, 3)]


def test_classification_labels_every_row_and_warns_of_unknown_values(spark, caplog):
    labels = {
        ("ANNUAL", "Drop"): "annual_del",
        (" adhoc", "addition"): "adhoc_add",
        ("Merger", "hold"): "merger_hold",
        (None, "add"): "_add",
        (None, None): "_",
    }
    classified = classify_and_report(
        table(spark, "event_type string, action string", labels)
    )
    assert {row[:2]: row.classification for row in classified.collect()} == labels
    assert "event_type values: 1 in 1 rows, most often 'Merger'" in caplog.text
    assert "action values: 1 in 1 rows, most often 'hold'" in caplog.text


def test_reports_unknown_action_despite_many_unknown_event_types(
    spark, caplog, tmp_path
):
    rows = [(f"type {i}", "add") for i in range(60)] * 2 + [("adhoc", "swap")]
    classify_and_report(
        table(spark, "event_type string, action string", rows), output_dir=tmp_path
    )
    assert (
        "event_type values: 60 in 120 rows" in caplog.text and "'swap'" in caplog.text
    )
    assert len(pd.read_parquet(tmp_path / "unknown_categories.parquet")) == 61


def test_classification_error_identifies_missing_column(spark):
    with pytest.raises(ValueError, match=r"\['event_type'\]"):
        classify(table(spark, "action string", []))
