"""Tests for batch-written tables and the BarStore and StudyStore built on them."""

from itertools import permutations

import pytest

from indexwake import enrich, group_summary, read_summary
from indexwake.maintenance.corrections import BarStore
from indexwake.maintenance.refresh import StudyStore
from indexwake.sources import tables
from indexwake.sources.streams import split_by_arrival_time
from indexwake.sources.tables import AppendTable, KeyedTable
from indexwake.study.runner import SUMMARY_CSV
from tests.builders import make_actions, parse_datetime, make_bars, table, tuples

KEY_VALUE_SCHEMA = "k string, v int"
CORRECTIONS_SCHEMA = (
    "correction_id bigint, symbol string, date timestamp_ntz, issued_at timestamp_ntz, "
    "is_cancel boolean, open double, close double, volume double"
)


def test_batch_writes_are_idempotent_and_atomic(spark, tmp_path):
    append_table = AppendTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        append_table.read()
    assert append_table.write(table(spark, KEY_VALUE_SCHEMA, [("a", 1)]), 0)
    assert not append_table.write(table(spark, KEY_VALUE_SCHEMA, [("a", 2)]), 0)

    # Simulate an interrupted write of batch 1; the file content is a placeholder.
    partial_dir = tmp_path / "batch=1" / "part=rows-0"
    partial_dir.mkdir(parents=True)
    (partial_dir / "part-0.parquet").write_bytes(b"PAR1")
    assert append_table.batches() == [0]

    append_table.write(table(spark, KEY_VALUE_SCHEMA, [("a", 3)]), 1)
    assert tuples(append_table.read()) == [("a", 1), ("a", 3)]
    assert tuples(append_table.read_batch(1)) == [("a", 3)]


def test_writer_compacts_old_batches_without_relisting_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MERGED_PARTS", 2)
    writer = AppendTable(spark, tmp_path, order="v", consecutive=True)
    writer.write(table(spark, KEY_VALUE_SCHEMA, [("a", 0)]), 0)
    with monkeypatch.context() as patch:
        patch.setattr(tables, "matching_paths", None)
        for batch_id in range(1, 6):
            writer.write(table(spark, KEY_VALUE_SCHEMA, [("a", batch_id)]), batch_id)

    for reader in (writer, AppendTable(spark, tmp_path)):
        assert tuples(reader.read(), "v") == [
            (batch_id,) for batch_id in reader.batches()
        ]
        assert (
            len({path.rpartition("/")[0] for path in reader.read().inputFiles()}) == 3
        )
    assert writer.batches() == list(range(6)) and tuples(writer.read_batch(3)) == [
        ("a", 3)
    ]
    AppendTable(spark, tmp_path).write(table(spark, KEY_VALUE_SCHEMA, []), 6)
    assert writer.batches()[-1] == 6


def test_keyed_table_keeps_latest_row_per_key_across_snapshots(spark, tmp_path):
    keyed_table = KeyedTable(spark, tmp_path / "a [b]", ["k"], snapshot_every=3)
    expected = {}
    for batch_id, keys in enumerate(
        [["a", None], ["b", "a"], [], [None], ["a", "c"], ["c"]], start=7
    ):
        keyed_table.write(
            table(spark, KEY_VALUE_SCHEMA, [(key, batch_id) for key in keys]), batch_id
        )
        expected |= dict.fromkeys(keys, batch_id)
        assert dict(
            tuples(keyed_table.read())
        ) == expected and keyed_table.read().count() == len(expected)
    assert not any("batch=9" in path for path in keyed_table.read().inputFiles())
    with pytest.raises(ValueError, match="cannot follow"):
        keyed_table.write(table(spark, KEY_VALUE_SCHEMA, []), 2)


def test_split_by_arrival_time_returns_ordered_batches(spark):
    df = table(
        spark, "t timestamp_ntz", [(f"2020-01-{day:02}",) for day in range(1, 31)] * 2
    )
    batches = [tuples(batch_df) for batch_df in split_by_arrival_time(df, "t", 3)]
    assert all(batches) and sum(batches, []) == tuples(df)


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2])
def test_correction_merge_is_order_independent_and_idempotent(spark, tmp_path, order):
    day = "2020-06-01"

    def make_correction(correction_id, symbol, issue_day, close, is_cancel=False):
        return (
            correction_id,
            symbol,
            day,
            f"2020-07-0{issue_day}",
            is_cancel,
            None,
            close,
            None,
        )

    batches = [
        [make_correction(1, "CANCELLED", 1, 11), make_correction(9, "RESTATED", 1, 12)],
        [
            make_correction(2, "CANCELLED", 2, 13, is_cancel=True),
            make_correction(3, "RESTATED", 2, 14),
        ],
        [make_correction(4, "RESTATED", 2, 15), make_correction(5, "NEW", 1, 16)],
    ]
    store = BarStore(spark, tmp_path)
    symbols = ["CANCELLED", "RESTATED", "SAME"]
    store.initialize(make_bars(spark, *[(symbol, day, 1, 2) for symbol in symbols]))
    for batch_index in [*order, order[0]]:
        store.merge(table(spark, CORRECTIONS_SCHEMA, batches[batch_index]))

    assert store.table.read_batch(store.table.batches()[-1]).isEmpty()
    assert tuples(store.bars(), "symbol", "open", "close", "correction_id") == [
        ("NEW", None, 16, 5),
        ("RESTATED", None, 15, 4),
        ("SAME", 1, 2, None),
    ]


def test_refresh_upserts_only_changed_rows_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    closes = {"2020-06-02": 11, "2020-06-29": 12, "2020-07-02": 13}
    bars = make_bars(
        spark, *[(s, day, 10, closes[day]) for s in ("A", "QQQ") for day in closes]
    )
    actions = make_actions(
        spark,
        ("A", "2020-06-01", "2020-06-05"),
        ("A", "2020-06-25", "2020-07-02"),
        ("UNLISTED", "2020-06-25", "2020-07-05"),
        ("A", "2020-06-01", "2020-06-30"),
    )
    first_batch = actions.filter("event_id < 3"), bars.filter("date < '2020-07-01'")
    second_batch = actions.filter("event_id = 3"), bars.filter("date >= '2020-07-01'")
    store = StudyStore(spark, tmp_path)
    store.refresh(*first_batch, run=0)
    assert tuples(store.results().filter("event_id = 1"), "exit_date") == [
        (parse_datetime("2020-06-29"),)
    ]

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(store.actions, "write", lambda *_: 1 / 0)
        store.refresh(*second_batch, run=1)
    with pytest.raises(ValueError, match="Run 1 was stopped"):
        store.refresh(*second_batch, run=2)
    for _ in range(2):
        StudyStore(spark, tmp_path).refresh(*second_batch, run=1)

    expected_df = enrich(actions, bars)
    assert tuples(store.results(), *expected_df.columns) == tuples(expected_df)
    changes = [change for _, change in tuples(store.results(), "event_id", "change")]
    assert changes == ["unchanged", "updated", "unchanged", "inserted"]
    assert tuples(store.actions.read_batch(1), "event_id") == [(1,), (3,)]
    assert tuples(read_summary(spark, tmp_path / SUMMARY_CSV)) == tuples(
        group_summary(expected_df)
    )
