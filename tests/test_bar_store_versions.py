"""Tests for bar store corrections, version diffs, compaction and restores."""

import random
from collections import Counter
from pathlib import Path

import pandas as pd
import pytest

from indexwake import CleanBarStore, EventStudy, StudyConfig, cli, enrich, load_bars
from indexwake.functions.sql import assign
from indexwake.maintenance import store_changes
from indexwake.maintenance.corrections import find_restated_results
from indexwake.maintenance.store_changes import find_changed_bars, find_changed_results
from indexwake.streaming.events import EventPricing
from indexwake.streaming.price_feed import StoreCorrections
from tests.builders import make_actions, parse_datetime, make_bars, table, tuples
from tests.metrics import pushed_filters, scanned

CORRECTIONS_SCHEMA = (
    "symbol string, date timestamp_ntz, issued_at timestamp_ntz, correction_id bigint, "
    "is_cancel boolean, open double, close double, volume double"
)
COMPARED_COLUMNS = ("symbol", "date", "open", "close", "bar_rows")
MAY = "2020-05-04"
JUNE = "2020-06-02"
JULY = "2020-07-06"
ALWAYS = 10**9


def correction(
    symbol, date, correction_id, close=None, issued=1, is_cancel=False
) -> tuple:
    return symbol, date, f"2020-08-0{issued}", correction_id, is_cancel, 1, close, None


def make_corrections(spark, *corrections):
    return table(spark, CORRECTIONS_SCHEMA, corrections)


@pytest.fixture
def quarter(spark, tmp_path) -> CleanBarStore:
    """Build a single-bucket store with one bar per month for two symbols over three months."""
    rows = [(symbol, day, 1, 2) for symbol in ("A", "QQQ") for day in (MAY, JUNE, JULY)]
    return CleanBarStore(spark, tmp_path / "store").build(
        make_bars(spark, *rows), buckets=1
    )


def reference_bars(delivered: list[tuple], corrections: list[tuple]) -> dict:
    """Map (symbol, date) to (open, close, row count), applying corrections last and in order."""
    counts = Counter(bar[:2] for bar in delivered)
    prices = {bar[:2]: bar[2:] for bar in reversed(delivered)}
    for symbol, date, _, _, is_cancel, *new_prices, _ in sorted(
        corrections, key=lambda row: row[2:4]
    ):
        prices[symbol, date] = None if is_cancel else new_prices
    return {
        (s, parse_datetime(day)): (*values, counts[s, day] or 1)
        for (s, day), values in prices.items()
        if values
    }


def reference_changes(old: dict, new: dict) -> list[tuple]:
    def get_change_type(key) -> str:
        if key in old and key in new:
            return "recounted" if old[key][:2] == new[key][:2] else "restated"
        return "removed" if key in old else "inserted"

    return sorted(
        (*key, get_change_type(key))
        for key in old | new
        if old.get(key) != new.get(key)
    )


@pytest.mark.parametrize("session, pack_below", [("spark", 0), ("strained", ALWAYS)])
def test_random_deliveries_and_corrections_match_reference_model(
    request, tmp_path, session, pack_below
):
    spark = request.getfixturevalue(session)
    rng = random.Random(pack_below)
    keys = [
        (symbol, day)
        for symbol in "ABCDE"
        for day in (MAY, JUNE, f"{JUNE} 16:00", JULY)
    ]
    correction_ids = iter(rng.sample(range(99), 99))

    def generate_bars() -> list[tuple]:
        return [(*key, 1, rng.choice([None, 2, 3])) for key in rng.choices(keys, k=9)]

    def generate_corrections() -> list[tuple]:
        rows = [
            correction(
                *key,
                next(correction_ids),
                *map(rng.choice, ([None, 2, 4], [1, 2])),
                n % 3 == 0,
            )
            for n, key in enumerate(rng.choices(keys, k=10))
        ]
        return rows + rows[:2]

    delivered, corrections = generate_bars(), []
    store = CleanBarStore(spark, tmp_path)
    store.build(make_bars(spark, *delivered), buckets=2, pack_below=pack_below)
    expected = {1: reference_bars(delivered, corrections)}
    for step in ("correct", "add", "compact", "correct", "add"):
        if step == "correct":
            store.correct(make_corrections(spark, *(new := generate_corrections())))
            corrections += new
        elif step == "add":
            store.add(
                make_bars(spark, *(new := generate_bars())),
                delivery=str(len(delivered)),
            )
            delivered += new
        else:
            store.compact(buckets=3, pack_below=ALWAYS - pack_below)
        expected[store.manifest().version] = reference_bars(delivered, corrections)

    for version, expected_bars in expected.items():
        actual = tuples(store.bars(store.manifest(version)), *COMPARED_COLUMNS)
        assert {row[:2]: row[2:] for row in actual} == expected_bars and len(
            actual
        ) == len(expected_bars)
    for old, new in [(2, 3), (6, 1)]:
        changes = find_changed_bars(store, store.manifest(old), store.manifest(new))
        actual = tuples(changes, "symbol", "date", "change")
        assert actual and actual == reference_changes(expected[old], expected[new])


class TestCorrections:
    def test_writes_only_cells_with_effective_corrections(self, spark, quarter):
        quarter.correct(make_corrections(spark, correction("A", MAY, 2, close=5)))
        quarter.correct(
            make_corrections(
                spark, correction("A", MAY, 1, 9), correction("A", JUNE, 3, 6)
            )
        )
        write_counts = Counter(
            path.name for path in Path(quarter.folder).glob("bars/*/month=*")
        )
        assert write_counts == {"month=202005": 2, "month=202006": 2, "month=202007": 1}
        bars = quarter.bars().where("symbol = 'A'")
        assert tuples(bars, "close") == [(2,), (5,), (6,)]
        assert "EqualTo(symbol,A)" in pushed_filters(bars)

    def test_stale_corrections_are_no_ops_and_redelivery_keeps_bar_cancelled(
        self, spark, quarter
    ):
        cancel = correction("A", MAY, 1, issued=2, is_cancel=True)
        for batch in ([cancel], [cancel], [correction("A", MAY, 2, close=5)], []):
            quarter.correct(make_corrections(spark, *batch))
        assert [manifest.operation for manifest in quarter.history()] == [
            "correct",
            "build",
        ]
        quarter.add(make_bars(spark, ("A", MAY, 1, 2)), "sent again")
        assert tuples(quarter.catalogue().where("month = 202005"), "symbol") == [
            ("QQQ",)
        ]

    def test_stream_is_idempotent_and_compacts_store(self, spark, quarter, tmp_path):
        job = StoreCorrections(spark, tmp_path, quarter, most_parts=2)
        for batch_id, day in [(0, MAY), (0, MAY), (1, JUNE)]:
            job.store(
                make_corrections(spark, correction("A", day, batch_id, close=7)),
                batch_id,
            )
        assert [manifest.operation for manifest in quarter.history(3)] == [
            "compact",
            *["correct"] * 2,
        ]
        assert tuples(job.result().where("symbol = 'A'"), "last_close") == [
            (2,),
            (7,),
            (7,),
        ]
        assert [
            len(quarter.unused_folders(keep_versions)) for keep_versions in (1, 2)
        ] == [3, 0]


class TestVersions:
    def test_study_reads_pinned_version_and_restore_reverts_correction(
        self, spark, quarter
    ):
        def compute_stock_return(**overrides) -> float:
            actions = assign(
                make_actions(spark, ("A", "2020-06-01", "2020-06-05")), event_type="''"
            )
            study = EventStudy(
                StudyConfig("events", quarter.folder), lambda *_: actions
            )
            return (
                study.run(spark, with_summary=False, **overrides)
                .enriched.first()
                .stock_return
            )

        bad_correction = make_corrections(spark, correction("A", JUNE, 1, close=9))
        quarter.correct(bad_correction)
        assert (compute_stock_return(), compute_stock_return(bars_version=1)) == (8, 1)
        with pytest.raises(FileNotFoundError, match="no version 7"):
            compute_stock_return(bars_version=7)
        reverted = find_changed_bars(quarter.restore(1), quarter.manifest(2))
        assert tuples(reverted, "change", "old_close", "new_close") == [
            ("restated", 9, 2)
        ]
        assert quarter.correct(bad_correction).manifest().version == 4

    def test_restore_fails_when_parts_are_missing(self, spark, quarter, tmp_path):
        (manifest,) = Path(quarter.folder).glob("_manifests/*.json")
        (tmp_path / "_manifests").mkdir()
        (tmp_path / "_manifests" / manifest.name).write_text(manifest.read_text())
        with pytest.raises(FileNotFoundError, match="is gone"):
            CleanBarStore(spark, tmp_path).restore(1)

    def test_conflicting_write_fails_without_losing_updates(
        self, spark, quarter, monkeypatch
    ):
        stale_writer = CleanBarStore(spark, quarter.folder)
        stale_manifest = quarter.manifest()
        monkeypatch.setattr(stale_writer, "manifest", lambda: stale_manifest)
        quarter.add(make_bars(spark, ("B", MAY, 1, 2)), "first")
        with pytest.raises(FileExistsError):
            stale_writer.add(make_bars(spark, ("C", MAY, 1, 2)), "second")
        assert quarter.manifest().deliveries == ["first"]

    def test_diff_scans_only_edited_cells_unless_store_was_rebuilt(
        self, spark, quarter
    ):
        initial_manifest = quarter.manifest()
        quarter.correct(make_corrections(spark, correction("A", JUNE, 1, close=9)))
        assert (
            scanned(quarter.edited_keys(quarter.manifest(), initial_manifest)).files
            == 1
        )
        assert scanned(find_changed_bars(quarter, initial_manifest)).files == 2
        quarter.build(make_bars(spark, ("A", MAY, 1, 2), ("B", MAY, 1, 2)))
        change_counts = Counter(
            row.change for row in find_changed_bars(quarter, initial_manifest).collect()
        )
        assert change_counts == {"removed": 5, "inserted": 1}

    def test_reprices_only_actions_with_changed_bars_in_window(
        self, spark, quarter, monkeypatch
    ):
        actions = make_actions(
            spark, *[("A", f"2020-0{n}-01", f"2020-0{n}-09") for n in (5, 6, 7)]
        )
        corrections = make_corrections(
            spark,
            correction("A", MAY, 1, 3),
            correction("QQQ", JULY, 2, is_cancel=True),
        )
        expected = tuples(find_restated_results(actions, quarter.bars(), corrections))
        repriced_ids = []
        original_compare = store_changes.differing_results

        def record_and_compare(affected, *args):
            repriced_ids.extend(tuples(affected, "event_id"))
            return original_compare(affected, *args)

        monkeypatch.setattr(store_changes, "differing_results", record_and_compare)
        actual = find_changed_results(
            actions, quarter.correct(corrections), quarter.manifest(1)
        )
        assert tuples(actual) == expected and repriced_ids == [(0,), (2,)]


def test_batch_scans_few_files_and_rows_of_small_stream_store(
    spark, tmp_path, bar_scans
):
    bars = spark.range(300 * 366).selectExpr(
        "IF(id % 300 = 0, 'QQQ', concat('S', id % 300)) AS symbol",
        "timestamp_ntz'2020-01-01' + make_dt_interval(int(id DIV 300)) AS date",
        "1D + id % 7 AS open",
        "1D + id % 11 AS close",
    )
    one_week_actions = [(f"S{i}", "2020-06-08", "2020-06-12") for i in range(1, 40)]
    actions = make_actions(spark, *one_week_actions, ("S1", "2020-06-08", "2099-12-31"))
    priced = enrich(actions, EventPricing(spark, tmp_path, bars).bars)
    files_scanned, rows_scanned = scanned(bar_scans[0])
    assert files_scanned <= 3 and rows_scanned < 300 * 366 / 3
    assert tuples(priced) == tuples(enrich(actions, bars))


def test_cli_corrects_compacts_and_restores(spark, quarter, tmp_path, capsys):
    metadata = {
        "correction_id": [1],
        "issued_at": parse_datetime(JULY),
        "is_cancel": False,
        "ticker": " a",
    }
    bar = {
        "trade_day": parse_datetime(MAY).date(),
        "px_open": 1.0,
        "px_close": 8.0,
        "shares_traded": 5.0,
    }
    pd.DataFrame(metadata | bar).to_parquet(tmp_path / "feed.parquet")

    def run_and_get_max_close(*options: str) -> float:
        assert cli.main(["store", quarter.folder, *options]) == 0
        return max(tuples(load_bars(spark, quarter.folder), "close"))[0]

    assert run_and_get_max_close("--corrections", str(tmp_path / "feed.parquet")) == 8
    assert (
        run_and_get_max_close("--compact", "--buckets", "2") == 8
        and quarter.manifest().buckets == 2
    )
    assert run_and_get_max_close("--restore", "1") == 2
    assert capsys.readouterr().out.endswith(
        "4: restore 1\n3: compact\n2: correct\n1: build\n"
    )
    assert cli.main(["store", str(tmp_path / "none")]) == 1
    with pytest.raises(SystemExit):
        cli.main(["store", quarter.folder, "--add", "without bars"])
