"""Tests that sparse updates stored as merge-on-read patches read like rewritten partitions."""

import random
from datetime import timedelta
from itertools import count, pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from indexwake import CleanBarStore, enrich, first_bars
from indexwake.maintenance.store_changes import find_changed_bars
from indexwake.sources import bar_manifests
from indexwake.sources.bar_patches import BARS_PER_CHANGE, Patch, split_patches
from tests.builders import make_actions, parse_datetime, make_bars, tuples
from tests.metrics import scanned
from tests.test_bar_store_versions import (
    ALWAYS,
    COMPARED_COLUMNS,
    correction,
    make_corrections,
    reference_bars,
    reference_changes,
)

SYMBOLS = ["QQQ", *(f"S{number}" for number in range(9))]
DAYS = [
    f"{parse_datetime('2020-05-01') + timedelta(day):%Y-%m-%d}" for day in range(92)
]
QUARTER_BARS = [(symbol, day, 1, 2) for symbol in SYMBOLS for day in DAYS]
JUNE_BAR_COUNT = 30 * len(SYMBOLS)
SCATTERED_CORRECTIONS = [
    correction("S1", "2020-05-04", 1, close=5),
    correction("S1", "2020-06-09", 2, is_cancel=True),
    correction("QQQ", "2020-06-12", 3, close=3),
    correction("NEW", "2020-07-06", 4, close=7),
]


@pytest.fixture
def store(spark, tmp_path) -> CleanBarStore:
    """Build a store with three monthly partitions of about 300 bars each."""
    return CleanBarStore(spark, tmp_path).build(
        make_bars(spark, *QUARTER_BARS), buckets=1
    )


def rows_written(store: CleanBarStore) -> int:
    """Count the rows in all files written after the initial build."""
    files = Path(store.folder).rglob("*.parquet")
    return sum(pq.read_metadata(file).num_rows for file in files) - len(QUARTER_BARS)


def assert_bars_equal(bars, expected: dict) -> None:
    actual = tuples(bars, *COMPARED_COLUMNS)
    assert {row[:2]: row[2:] for row in actual} == expected and len(actual) == len(
        expected
    )


def test_sparse_corrections_and_late_rows_write_only_changed_rows(spark, store):
    store.correct(make_corrections(spark, *SCATTERED_CORRECTIONS))
    assert rows_written(store) == len(SCATTERED_CORRECTIONS)
    late_bar = ("S1", "2020-05-04", 8, 8)
    store.add(make_bars(spark, late_bar), "late").correct(
        make_corrections(spark, *SCATTERED_CORRECTIONS)
    )
    assert (
        rows_written(store) == len(SCATTERED_CORRECTIONS) + 1
        and store.manifest().version == 3
    )
    assert_bars_equal(
        store.bars(), reference_bars([*QUARTER_BARS, late_bar], SCATTERED_CORRECTIONS)
    )
    assert not store.unused_folders()


def test_partition_is_rewritten_when_patched_rows_reach_threshold(spark, store):
    store.correct(make_corrections(spark, *SCATTERED_CORRECTIONS))
    num_corrections = JUNE_BAR_COUNT // BARS_PER_CHANGE - 1
    extra_corrections = [
        correction(symbol, "2020-06-12", 9, close=4)
        for symbol in SYMBOLS[:num_corrections]
    ]
    manifest = store.correct(make_corrections(spark, *extra_corrections)).manifest()
    assert list(manifest.rewritten.values()) == [[202006]]
    assert manifest.patched_rows == {202005: 1, 202007: 1}
    assert rows_written(store) == len(SCATTERED_CORRECTIONS) + JUNE_BAR_COUNT
    assert_bars_equal(
        store.bars(),
        reference_bars(QUARTER_BARS, SCATTERED_CORRECTIONS + extra_corrections),
    )


def test_adding_last_day_of_month_rewrites_partition_without_patch(spark, tmp_path):
    initial_rows = [bar for bar in QUARTER_BARS if bar[1] < DAYS[-1]]
    store = CleanBarStore(spark, tmp_path).build(
        make_bars(spark, *initial_rows), buckets=1
    )
    store.add(
        make_bars(spark, *[(symbol, DAYS[-1], 1, 2) for symbol in SYMBOLS]), "last day"
    )
    assert not store.manifest().patches


@pytest.mark.parametrize("session, is_shuffled", [("spark", False), ("strained", True)])
def test_study_of_patched_bars_scans_only_matching_partition_and_patch(
    request, spark, store, bar_scans, session, is_shuffled
):
    store.correct(make_corrections(spark, *SCATTERED_CORRECTIONS))
    reader_session = request.getfixturevalue(session)
    bars = CleanBarStore(reader_session, store.folder).bars()
    enriched = enrich(
        make_actions(reader_session, ("S1", "2020-06-08", "2020-06-12")), bars
    )
    columns = ("entry_date", "holding_period_trading_days", "excess_return")
    assert tuples(enriched, *columns) == [(parse_datetime("2020-06-10"), 3, -1)]
    # A broadcast join scans the patch twice: once for its keys and once for its rows.
    assert scanned(bar_scans[0]).files == (2 if is_shuffled else 3)
    plan = first_bars(bars)._jdf.queryExecution().executedPlan().toString()
    assert ("hashpartitioning" in plan, "Broadcast" in plan) == (
        is_shuffled,
        not is_shuffled,
    )


@pytest.mark.parametrize("session, pack_below", [("spark", ALWAYS), ("strained", 0)])
def test_mixed_patches_and_rewrites_match_reference(
    request, tmp_path, session, pack_below
):
    spark = request.getfixturevalue(session)
    rng = random.Random(1)
    counter = count()
    keys = [(symbol, day) for symbol in ("S1", "S2", "NEW") for day in DAYS[::8]]
    loaded_rows, corrections = list(QUARTER_BARS), []
    store = CleanBarStore(spark, tmp_path)
    store.build(make_bars(spark, *loaded_rows), buckets=1, pack_below=pack_below)
    expected = {1: reference_bars(loaded_rows, corrections)}
    steps = [("correct", keys[::2]), ("add", keys[::7]), ("correct", keys[::28])]
    for operation, affected_keys in [*steps, ("add", keys[:7] + keys[28:29])]:
        if operation == "correct":
            batch = [
                correction(
                    *key, next(counter), rng.choice([None, 3, 4]), is_cancel=n % 3 == 1
                )
                for n, key in enumerate(affected_keys)
            ]
            store.correct(make_corrections(spark, *batch))
            corrections += batch
        else:
            batch = [(*key, 1, rng.choice([None, 5])) for key in affected_keys]
            store.add(make_bars(spark, *batch), delivery=str(len(loaded_rows)))
            loaded_rows += batch
        expected[store.manifest().version] = reference_bars(loaded_rows, corrections)
    assert len(store.manifest(4).patches) == 3 and store.manifest(5).rewritten
    assert not store.compact(buckets=2).manifest().patches
    expected[6], expected[store.restore(3).manifest().version] = (
        expected[5],
        expected[3],
    )

    for version, expected_bars in expected.items():
        assert_bars_equal(store.bars(store.manifest(version)), expected_bars)
    for old, batch in [(2, 5), (6, 7)]:
        changes = find_changed_bars(store, store.manifest(old), store.manifest(batch))
        actual = tuples(changes, "symbol", "date", "change")
        assert actual and actual == reference_changes(expected[old], expected[batch])


def test_unpublished_patch_is_not_visible_to_readers(spark, store, monkeypatch):
    def fail_publish(*_):
        raise InterruptedError

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(bar_manifests, "publish_text", fail_publish)
        store.correct(make_corrections(spark, *SCATTERED_CORRECTIONS))
    assert_bars_equal(store.bars(), reference_bars(QUARTER_BARS, []))
    assert len(store.unused_folders()) == 1


def test_patch_count_and_write_amplification_are_bounded():
    rng, patches, input_rows, written_rows = random.Random(0), [], 0, 0
    for _ in range(5_000):
        batch_size = rng.randint(1, 100)
        retained, to_merge = split_patches(patches, batch_size)
        merged_size = batch_size + sum(patch.row_count for patch in to_merge)
        patches = [*retained, Patch("part", {0: merged_size}, longest_symbol=4)]
        input_rows = input_rows + batch_size
        written_rows = written_rows + merged_size
        assert all(old.row_count > 2 * new.row_count for old, new in pairwise(patches))
    assert written_rows < 12 * input_rows
