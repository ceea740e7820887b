"""Tests that streaming jobs produce correct results despite worst-case failures and restarts."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from indexwake import classify, clean_events, to_actions
from indexwake.plans import backfills, sql
from indexwake.plans.catalog import get_all_jobs
from indexwake.plans.market_data import MarketData
from indexwake.sources.bar_manifests import ManifestLog
from indexwake.sources.streams import STREAM_SCHEMAS, read_stream, stream_table
from indexwake.sources.tables import AppendTable, KeyedTable
from indexwake.sources.workbooks import scan_workbooks
from indexwake.streaming.events import EventPricing, WorkbookIngest
from indexwake.streaming.positions import PositionTracking
from indexwake.streaming.price_feed import FeedHealth
from tests.builders import HEADER, table, tuples, make_workbook
from tests.comparison import assert_same_rows, run_sql
from tests.metrics import scanned


def make_stream(df, schema, work_dir):
    pq.write_table(df.toArrow(), work_dir / "input.parquet")
    return stream_table(
        df.sparkSession, work_dir / "input.parquet", schema, work_dir / "pieces"
    )


@pytest.fixture
def finish_despite_stops(monkeypatch):
    """Inject write failures and return a function that restarts a job until it completes.

    The job fails right after each write of its second batch, before Spark commits the batch.
    """
    original_write = AppendTable.write
    original_publish = ManifestLog.publish

    def write_then_fail(self, rows, batch):
        has_written = original_write(self, rows, batch)
        if has_written and batch == 1:
            raise RuntimeError("stopped by the test")
        return has_written

    def publish_then_fail(self, state):
        original_publish(self, state)
        if len(state.edits) == 2:
            raise RuntimeError("stopped by the test")

    def run_with_restarts(run_job):
        for restart_count in count():
            try:
                result = run_job()
            except StreamingQueryException as error:
                assert "stopped by the test" in str(error)
            else:
                assert restart_count
                return result

    monkeypatch.setattr(AppendTable, "write", write_then_fail)
    monkeypatch.setattr(ManifestLog, "publish", publish_then_fail)
    return run_with_restarts


def test_out_of_order_rows_are_processed_exactly_once_across_restarts(
    spark, awkward_market, tmp_path, finish_despite_stops, subtests
):
    # Rows are streamed in storage order, which is random.
    def run_job(job):
        attempt = partial(
            get_all_jobs()[job], spark.newSession(), awkward_market, str(tmp_path / job)
        )
        return finish_despite_stops(attempt).toArrow()

    jobs = [job for job in sql.list_sql_jobs() if job.startswith("stream_")]
    with ThreadPoolExecutor(len(jobs)) as pool:
        for job, future in [(job, pool.submit(run_job, job)) for job in jobs]:
            with subtests.test(job):
                assert_same_rows(
                    future.result(), run_sql(sql.get_job_sql(job), awkward_market)
                )


def test_workbooks_are_ingested_or_quarantined_exactly_once(
    spark, tmp_path, finish_despite_stops
):
    valid_file = make_workbook(
        {"Events": [HEADER, ["2020-06-01", "2020-06-10", "aaa", "bbb", "adhoc"]]}
    )
    files = [
        valid_file,
        b"",
        valid_file,
        make_workbook({"Events": []}),
        valid_file,
        None,
    ]
    schema = "workbook_id bigint, file_bytes binary"
    workbooks_df = table(spark, schema, enumerate(files))

    job = WorkbookIngest(spark, tmp_path)
    stream = make_stream(workbooks_df, schema, tmp_path)
    actions = finish_despite_stops(partial(job.catch_up, stream))
    events = clean_events(scan_workbooks(workbooks_df).events)
    assert tuples(actions) == tuples(
        classify(to_actions(events, ["workbook_id", "sheet_row"]))
    )
    assert tuples(job.quarantine.read(), "workbook_id", "status", "file_bytes") == [
        (1, "unreadable", b""),
        (3, "missing_columns", files[3]),
        (5, "unreadable", None),
    ]


def test_stateful_job_preserves_state_across_snapshots(spark, awkward_market, tmp_path):
    class FrequentSnapshotFeedHealth(FeedHealth):
        def keyed_table(self, name, keys):
            return KeyedTable(self.spark, tmp_path / name, keys, snapshot_every=2)

    feed_df = MarketData(spark, awkward_market).table("bar_corrections")
    stream = make_stream(feed_df, STREAM_SCHEMAS["bar_corrections"], tmp_path)
    original_conf = spark.conf.getAll
    result_df = FrequentSnapshotFeedHealth(spark, tmp_path).catch_up(stream)

    assert len(list(tmp_path.glob("daily_counts/*/part=snapshot-*"))) == 2
    assert_same_rows(
        result_df.toArrow(),
        run_sql(sql.get_job_sql("stream_feed_health"), awkward_market),
    )
    assert spark.conf.getAll == original_conf


def test_dropped_stream_events_are_logged(spark, awkward_market, tmp_path, caplog):
    data = MarketData(spark, awkward_market)
    undated_df = data.table("index_events").filter("ann_date_after_close IS NULL")
    undated_df.write.parquet(str(tmp_path / "events"))
    stream = read_stream(spark, tmp_path / "events", STREAM_SCHEMAS["index_events"])
    assert EventPricing(spark, tmp_path, data.bars()).catch_up(stream).isEmpty()
    assert f"Dropped {undated_df.count()} events" in caplog.text


def test_position_status_transitions_as_files_arrive(spark, tmp_path):
    schemas = {
        "events": "event_id bigint, ann_date string, eff_date string, add_ticker string, "
        "del_ticker string, event_type string",
        "bars": "bar_id bigint, date string, symbol string, open double, close double",
    }
    for name in schemas:
        (tmp_path / name).mkdir()
    streams = [
        read_stream(spark, tmp_path / name, schema) for name, schema in schemas.items()
    ]

    def append_and_process(source, row):
        table(spark, schemas[source], [row]).write.mode("append").parquet(
            str(tmp_path / source)
        )
        positions = PositionTracking(spark, tmp_path / "job").catch_up(*streams)
        return tuples(positions, "status", "return_so_far")

    assert append_and_process(
        "events", (1, "2020-06-01", "2020-06-05", "A", None, "")
    ) == [("waiting", None)]
    assert append_and_process("bars", (5, "2020-06-02", "A", 10, 15)) == [("open", 0.5)]
    assert append_and_process("bars", (6, "2020-06-08", "A", 1, 1)) == [("closed", 0.5)]
    assert append_and_process("bars", (4, "2020-06-02", "A", 10, 20)) == [
        ("closed", 1.0)
    ]


@pytest.mark.parametrize("is_folder", [True, False])
def test_rerun_ingests_new_rows(spark, awkward_market, tmp_path, is_folder):
    feed = pq.read_table(f"{awkward_market}/bar_corrections.parquet")
    source_path = tmp_path / "bar_corrections.parquet"

    def ingest_and_count(start, stop):
        if is_folder:
            source_path.mkdir(exist_ok=True)
            pq.write_table(feed[start:stop], source_path / f"{start}.parquet")
        else:
            pq.write_table(feed[:stop].sort_by("received_at"), source_path)
        counts_df = backfills.stream_feed_health(
            spark, str(tmp_path), str(tmp_path / "job")
        )
        return sum(count for (count,) in tuples(counts_df, "delivery_count"))

    assert (ingest_and_count(0, 100), ingest_and_count(100, 354)) == (100, 354)
    assert (tmp_path / "job" / "pieces").exists() != is_folder


def test_batch_scans_only_stored_bars_required_by_its_events(
    spark, tmp_path, bar_scans
):
    event_schema = (
        "event_id bigint, ann_date string, eff_date string, add_ticker string, "
    )
    event_schema += "del_ticker string, event_type string"
    job = PositionTracking(spark, tmp_path)

    def process_and_count_scanned(batch_id, new_events, new_bars) -> int:
        job.store(
            job.prepare(table(spark, event_schema, new_events), new_bars), batch_id
        )
        return scanned(
            [bars for bars in bar_scans if "stored_in" in bars.columns][-1]
        ).rows

    all_bars = spark.range(200 * 366).selectExpr(
        "id AS bar_id",
        "string(date'2020-01-01' + int(id % 366)) AS date",
        "string(id DIV 366) AS symbol",
        "1D AS open",
        "2D AS close",
    )
    events = [
        (1, "2020-06-01", "2020-07-01", "1", None, ""),
        (2, "2020-11-30", "2099-12-31", "2", None, ""),
    ]
    assert process_and_count_scanned(0, [], all_bars) == 0
    assert (
        0
        < process_and_count_scanned(1, events, all_bars.limit(0))
        < all_bars.count() / 5
    )
    scanned_bars = [bars for bars in bar_scans if "stored_in" in bars.columns][-1]
    months = tuples(scanned_bars.select("symbol", "stored_in.month").distinct())
    assert months == [("1", 202006), ("1", 202007), ("2", 202011), ("2", 202012)]
    assert tuples(job.result(), "status", "return_so_far") == [
        ("closed", 1.0),
        ("open", 1.0),
    ]
