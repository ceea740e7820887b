"""Tests that the bar store gives the same results as raw bars and prunes partitions on read."""

import logging
import random
from datetime import timedelta
from pathlib import Path

import pandas as pd
import pytest

from indexwake import (
    CleanBarStore,
    DataQualityError,
    EventStudy,
    StudyConfig,
    clean_bars,
    cli,
    enrich,
    first_bars,
    load_bars,
    mark_clean,
)
from indexwake.functions.sql import assign
from indexwake.plans import sql, storage
from indexwake.sources import bar_cells, bar_manifests, bar_store
from indexwake.sources.bar_cells import (
    prune_by_symbol_months,
    filter_by_symbol_table,
    filter_by_symbols,
)
from indexwake.sources.bar_reports import report_bars
from indexwake.sources.bars import write_clean_bars
from indexwake.streaming.events import EventPricing
from tests.builders import make_actions, parse_datetime, make_bars, table, tuples
from tests.metrics import count_spark_jobs, pushed_filters, scanned

RAW_BAR_SCHEMA = "bar_id bigint, bar_date string, symbol string, open_daily double, close_daily double"
STORED_COLUMNS = ["symbol", "date", "bar_id", "open", "close", "bar_rows"]
SYMBOLS = ["QQQ", *(f"S{number}" for number in range(23))]
MONTHS, BUCKETS = 12, 4
WEEK = ("2020-06-08", "2020-06-12")


@pytest.fixture(scope="module")
def year(spark):
    """Return raw bars for every symbol on every third day of 2020."""
    days = [
        f"{parse_datetime('2020-01-01') + timedelta(day):%m/%d/%Y}"
        for day in range(0, 366, 3)
    ]
    keys = [(day, f" {symbol.lower()}") for day in days for symbol in SYMBOLS]
    return table(
        spark,
        RAW_BAR_SCHEMA,
        [(n, *key, 1 + n % 7, 1 + n % 11) for n, key in enumerate(keys)],
    )


@pytest.fixture(scope="module")
def store(spark, year, tmp_path_factory):
    return CleanBarStore(spark, tmp_path_factory.mktemp("store")).build(
        year, buckets=BUCKETS
    )


@pytest.fixture(scope="module")
def buckets(store) -> dict[str, int]:
    return dict(tuples(store.bars().select("symbol", "stored_in.bucket").distinct()))


def dirty_bars(num_rows: int) -> list[tuple]:
    rng = random.Random(num_rows)
    dates = [
        "2019-12-31",
        "01/02/2020",
        "2020-01-02",
        "2020-01-02 16:00:00",
        "2020-03-05",
        "TBD",
    ]
    symbols = ["A", " a", "B'", "C", "", None]
    prices = [None, float("nan"), 0, -1, 2, 3]
    return [
        (bar_id, rng.choice(dates), rng.choice(symbols), *rng.choices(prices, k=2))
        for bar_id in range(num_rows)
    ]


class TestWriting:
    def test_writes_one_file_per_month_and_bucket(self, store):
        files = list(Path(store.folder).glob("bars/*/month=2020*/bucket=*/*.parquet"))
        assert len(files) == len({file.parent for file in files}) == MONTHS * BUCKETS

    def test_incremental_loads_match_full_build(self, spark, tmp_path):
        rows = dirty_bars(60)
        incremental_store = CleanBarStore(spark, tmp_path / "a [b]").build(
            table(spark, RAW_BAR_SCHEMA, rows[:8])
        )
        for start, stop in [(8, 14), (8, 14), (14, 14), (14, 60)]:
            incremental_store.add(
                table(spark, RAW_BAR_SCHEMA, rows[start:stop]),
                delivery=f"{start} to {stop}",
            )
        all_bars = table(spark, RAW_BAR_SCHEMA, rows)
        assert tuples(incremental_store.bars(), *STORED_COLUMNS) == tuples(
            first_bars(clean_bars(all_bars)), *STORED_COLUMNS
        )
        assert incremental_store.manifest().report == report_bars(all_bars)

    def test_incremental_load_rewrites_only_affected_partitions(self, spark, tmp_path):
        rows = [("A", "2020-05-04", 1, 2), ("A", "2020-06-02", 1, 2)]
        incremental_store = CleanBarStore(spark, tmp_path).build(
            make_bars(spark, *rows)
        )
        initial_bars = incremental_store.bars()
        incremental_store.add(
            make_bars(spark, ("A", "2020-06-02", 9, 9), ("A", "2020-06-03", 3, 4)),
            "late",
        )
        assert len(list(tmp_path.glob("bars/*/month=202005"))) == 1
        assert scanned(incremental_store.bars()) == (2, 3)
        assert tuples(incremental_store.bars(), "open", "bar_rows") == [
            (1, 1),
            (1, 2),
            (3, 1),
        ]
        assert tuples(initial_bars, "open", "bar_rows") == [(1, 1), (1, 1)]

    def test_rebuild_replaces_all_data_atomically(self, spark, tmp_path):
        def build(symbol: str, date: str) -> CleanBarStore:
            return CleanBarStore(spark, tmp_path).build(
                make_bars(spark, (symbol, date, 1, 2))
            )

        def fail_publish(*_):
            raise RuntimeError("stopped by the test")

        original_store = build("OLD", "2020-05-04")
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            RuntimeError, match="stopped"
        ):
            patch.setattr(bar_manifests, "publish_text", fail_publish)
            build("LOST", "2020-06-02")
        assert tuples(original_store.catalogue(), "symbol", "month") == [
            ("OLD", 202005)
        ]
        build("NEW", "2021-01-04")
        assert tuples(original_store.catalogue(), "symbol", "month") == [
            ("NEW", 202101)
        ]
        assert len(original_store.unused_folders()) == 2

    @pytest.mark.parametrize(
        "rows", [[], [(1, "TBD", "A", 1, 2), (2, None, "A", 1, 2)]]
    )
    def test_build_without_valid_bars_creates_empty_store(
        self, spark, tmp_path, caplog, rows
    ):
        empty_store = CleanBarStore(spark, tmp_path).build(
            table(spark, RAW_BAR_SCHEMA, rows)
        )
        assert (
            empty_store.manifest().report == (0, None, None, len(rows))
            and "No bar" in caplog.text
        )
        assert empty_store.catalogue().isEmpty()
        enriched = enrich(make_actions(spark, ("A", *WEEK)), empty_store.bars())
        assert tuples(enriched, "entry_date") == [(None,)]

    def test_bucket_count_scales_with_row_count(self, spark, tmp_path, monkeypatch):
        monkeypatch.setattr(bar_store, "BARS_PER_BUCKET", 2)
        new_store = CleanBarStore(spark, tmp_path).build(
            table(spark, RAW_BAR_SCHEMA, dirty_bars(22))
        )
        assert new_store.manifest().buckets == 11

    def test_missing_price_column_raises_and_creates_no_store(
        self, spark, year, tmp_path
    ):
        with pytest.raises(DataQualityError, match="close"):
            CleanBarStore(spark, tmp_path).build(year.drop("close_daily"))
        with pytest.raises(FileNotFoundError, match="No bar store"):
            CleanBarStore(spark, tmp_path).bars()

    def test_extend_appends_new_feed_days_idempotently(self, spark, tmp_path):
        table(spark, RAW_BAR_SCHEMA, [(1, "2020-06-30", "A", 1, 2)]).write.parquet(
            str(tmp_path / "daily_bars.parquet")
        )
        days = [
            parse_datetime(day).date()
            for day in ("2020-06-30", "2020-07-01", "2020-07-01", "2020-07-02")
        ]
        versions = {
            "correction_id": range(4),
            "issued_at": 0,
            "is_cancel": [False] * 3 + [True],
        }
        prices = {
            "trade_day": days,
            "ticker": "a",
            "px_open": [5.0, 6, 7, 8],
            "px_close": 9.0,
        }
        feed = pd.DataFrame(versions | prices).assign(shares_traded=100.0)
        feed.to_parquet(tmp_path / "bar_corrections.parquet")
        for _ in range(2):
            catalogue = storage.bar_store_extend(
                spark, str(tmp_path), str(tmp_path / "store")
            )
            months = tuples(catalogue, "month", "bar_count", "first_open")
            assert months == [(202006, 1, 1), (202007, 1, 7)]

    def test_cli_builds_store_and_adds_bars(self, spark, tmp_path):
        extract = {
            "Date": ["6/2/2020"],
            "Symbol": "a",
            "open_daily": 1.0,
            "close_daily": 2.0,
        }
        pd.DataFrame(extract).to_parquet(tmp_path / "extract.parquet")
        command = [
            "store",
            str(tmp_path / "store"),
            "--bars",
            str(tmp_path / "extract.parquet"),
        ]
        for options in (["--buckets", "2"], ["--add", "again"]):
            assert cli.main([*command, "--date-format", "M/d/yyyy", *options]) == 0
        assert tuples(load_bars(spark, tmp_path / "store"), "symbol", "bar_rows") == [
            ("A", 2)
        ]


class TestReading:
    def test_first_bars_skips_shuffle_and_cleaning(self, spark, store):
        bars = first_bars(clean_bars(load_bars(spark.newSession(), store.folder)))
        plan = bars._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "Generate" not in plan

    def test_one_week_study_scans_one_month(
        self, spark, year, store, bar_scans, caplog
    ):
        actions = make_actions(spark, *[(symbol, *WEEK) for symbol in SYMBOLS])
        config = StudyConfig("events", store.folder)
        study = EventStudy(
            config, event_loader=lambda *_: actions, classifier=lambda df: df
        )
        with caplog.at_level(logging.INFO, "indexwake"):
            enriched = study.run(spark).enriched
        assert list(map(scanned, bar_scans)) == [(BUCKETS, 10 * len(SYMBOLS))]
        assert tuples(enriched) == tuples(enrich(actions, clean_bars(year)))
        assert f"Loaded {year.count()} bars dated from 2020-01-01" in caplog.text
        assert count_spark_jobs(spark, store.manifest) == 0

    @pytest.mark.parametrize("listed", [0, bar_cells.LISTED_SYMBOLS])
    @pytest.mark.parametrize(
        "window, more_months",
        [(("1970-01-01", WEEK[1]), 5), ((WEEK[0], "2099-12-31"), 6)],
    )
    def test_placeholder_date_widens_scan_only_for_ticker_and_hedge_buckets(
        self,
        spark,
        year,
        store,
        buckets,
        bar_scans,
        monkeypatch,
        window,
        more_months,
        listed,
    ):
        monkeypatch.setattr(bar_cells, "LISTED_SYMBOLS", listed)
        ticker = next(symbol for symbol in SYMBOLS if buckets[symbol] != buckets["QQQ"])
        actions = make_actions(
            spark, (ticker, *window), *[(symbol, *WEEK) for symbol in SYMBOLS]
        )
        enriched = enrich(actions, store.bars())
        assert scanned(bar_scans[0]).files == BUCKETS + 2 * more_months
        assert tuples(enriched) == tuples(enrich(actions, clean_bars(year)))

    def test_empty_windows_scan_no_files(self, spark, store, bar_scans):
        empty_windows = [
            ("S1", *reversed(WEEK)),
            ("S1", WEEK[0], WEEK[0]),
            ("S1", None, WEEK[1]),
        ]
        enriched = enrich(make_actions(spark, *empty_windows), store.bars())
        assert tuples(enriched, "entry_date") == [(None,)] * 3 and scanned(
            bar_scans[0]
        ) == (0, 0)

    def test_lookup_prunes_by_bucket_and_date_bounds(self, spark, store):
        lookups = table(
            spark, "symbol string, day timestamp_ntz", [("S1", WEEK[0]), ("S2", None)]
        )
        ranges = [("day", "day"), ("day", None), (None, "day")]
        file_counts = [
            scanned(prune_by_symbol_months(store.bars(), lookups, *bounds)).files
            for bounds in ranges
        ]
        assert file_counts == [1, 7, 6]

    def test_symbol_filters_scan_only_matching_buckets(self, spark, store):
        symbols_df = table(spark, "symbol string", [("QQQ",)])
        for bars in (
            filter_by_symbols(store.bars(), ["QQQ"]),
            filter_by_symbol_table(store.bars(), symbols_df),
        ):
            assert (
                scanned(bars).files == MONTHS
                and tuples(bars, "symbol") == [("QQQ",)] * 122
            )
        assert filter_by_symbols(store.bars(), []).isEmpty()

    @pytest.mark.parametrize(
        "change",
        [
            lambda bars: assign(bars.where("symbol = 'S1'"), symbol="'NEW'"),
            lambda bars: assign(bars, date="date + INTERVAL 90 DAYS"),
            lambda bars: bars.unionByName(
                first_bars(make_bars(bars.sparkSession, ("NEW", WEEK[1], 1, 2))), True
            ),
        ],
    )
    def test_bars_with_stale_or_missing_partition_values_are_not_pruned(
        self, spark, store, change
    ):
        actions = make_actions(spark, ("NEW", *WEEK), ("S2", *WEEK))
        bars = change(store.bars())
        enriched = enrich(actions, bars)
        assert tuples(enriched) == tuples(enrich(actions, bars.drop("stored_in")))
        assert not enriched.where("stock_return IS NOT NULL").isEmpty()

    def test_stream_prunes_partitions_of_existing_store(
        self, spark, store, bar_scans, tmp_path
    ):
        job = EventPricing(spark, tmp_path, store.bars())
        schema = (
            "event_id bigint, ann_date string, eff_date string, add_ticker string, "
        )
        schema += "del_ticker string, event_type string"
        events = [(n, *WEEK, symbol, None, "") for n, symbol in enumerate(SYMBOLS)]
        open_ended_event = (99, WEEK[0], "2099-12-31", "QQQ", None, "")
        job.store(job.prepare(table(spark, schema, [*events, open_ended_event])), 0)
        assert scanned(bar_scans[0]).files == BUCKETS + 6
        assert (
            job.result().where("excess_return IS NOT NULL").count() == len(SYMBOLS) + 1
        )
        assert not (tmp_path / "bar_store").exists()

    def test_restarted_stream_reuses_its_store(self, spark, tmp_path):
        bars = make_bars(spark, ("A", "2020-06-02", 1, 2))
        EventPricing(spark, tmp_path, bars)
        restarted = EventPricing(
            spark, tmp_path, bars.where("raise_error('read again') IS NULL")
        )
        assert tuples(restarted.bars, "symbol") == [("A",)]
        assert len(list(tmp_path.glob("bar_store/bars/*"))) == 1


class TestCleanMarks:
    def test_store_filters_are_pushed_down_to_parquet(self, spark, store):
        bars = clean_bars(load_bars(spark, store.folder)).where(
            "symbol = 'QQQ' AND close > 5"
        )
        assert "EqualTo(symbol,QQQ), GreaterThan(close,5.0)" in pushed_filters(bars)

    def test_clean_marker_is_persisted_with_table(self, spark, year, tmp_path):
        write_clean_bars(clean_bars(year), tmp_path, "marked")
        clean_bars(year).write.parquet(str(tmp_path / "unmarked"))
        marked, unmarked = (
            load_bars(spark.newSession(), tmp_path / name).where("symbol = 'QQQ'")
            for name in ("marked", "unmarked")
        )
        assert "EqualTo(symbol,QQQ)" in pushed_filters(marked)
        assert "symbol" not in pushed_filters(unmarked) and tuples(marked) == tuples(
            unmarked
        )

    def test_recomputed_columns_are_cleaned_again(self, spark):
        marked = mark_clean(make_bars(spark, ("A", "2020-06-02", 1, 2)))
        recomputed = assign(marked, symbol="lower(symbol)", open="open * double('nan')")
        assert tuples(clean_bars(recomputed), "symbol", "open", "close") == [
            ("A", None, 2)
        ]
