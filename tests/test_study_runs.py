"""End-to-end tests for the event study and other jobs that write output files."""

import csv
import logging
from types import SimpleNamespace

import pandas as pd
import pytest
from pytest import approx

from indexwake import (
    EventLoader,
    EventStudy,
    NoHedge,
    StudyConfig,
    cli,
    enrich,
    load_bars,
)
from indexwake.plans import quality, sql, studies
from indexwake.plans.catalog import get_all_jobs
from indexwake.sources import bar_reports
from indexwake.study import runner
from indexwake.study.runner import ACTIONS_CSV, SUMMARY_CSV
from tests.builders import (
    HEADER,
    make_actions,
    parse_datetime,
    make_bars,
    index_rows_by,
    tuples,
    make_workbook,
)
from tests.metrics import count_spark_jobs


@pytest.fixture
def config(tmp_path):
    events = [
        ["2020-06-01", "2020-06-03", "up", "down", "ANNUAL", 10],
        ["2020-06-01", "2020-06-03", "up", "unlisted", 'odd, "one"', None],
        ["TBD", "2020-06-03", "up", "down", "adhoc", 10],
    ]
    (tmp_path / "events.xlsx").write_bytes(
        make_workbook({"Changes": [HEADER, *events]})
    )
    closes = {"UP": 110.0, "DOWN": 80.0, "QQQ": 104.0, "ZBROAD": 101.0}
    bars = {"Date": "2020-06-02", "Symbol": list(closes), "open_daily": 100.0}
    pd.DataFrame({**bars, "close_daily": closes.values()}).to_parquet(
        tmp_path / "bars.parquet"
    )
    return StudyConfig(
        tmp_path / "events.xlsx", tmp_path / "bars.parquet", tmp_path / "new/out"
    )


def read_csv_rows(csv_dir) -> list[dict]:
    part_files = sorted(csv_dir.glob("part-*.csv"))
    return [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]


def test_run_writes_both_outputs_and_logs_excluded_rows(spark, config, caplog):
    with caplog.at_level(logging.INFO, "indexwake"):
        result = EventStudy(config).run(spark)

    summary = read_csv_rows(config.output_dir / SUMMARY_CSV)
    labels = [row["classification"] for row in summary]
    assert labels == ["annual_add", "annual_del", 'odd, "one"_add']
    assert [float(row["mean_excess_return"]) for row in summary] == approx(
        [0.06, -0.24, 0.06]
    )
    actions = read_csv_rows(config.output_dir / ACTIONS_CSV)
    assert len(actions) == 4 and list(actions[0]) == [
        *result.enriched.columns,
        "is_outlier",
    ]
    assert actions[0]["ann_date"] == "2020-06-01 00:00:00"

    assert "Dropped 1 events" in caplog.text and "Unknown event_type" in caplog.text
    assert "1 of 4 actions have no excess return" in caplog.text
    assert "Loaded 4 bars dated from 2020-06-02 00:00:00 to 2020-06-02" in caplog.text
    assert len(pd.read_parquet(config.output_dir / "unknown_categories.parquet")) == 1


def test_study_limits_spark_job_count_and_scans_bars_once(
    spark, tiny_market, monkeypatch
):
    monkeypatch.setattr(
        bar_reports, "report_bars", lambda *_: pytest.fail("a second scan")
    )
    run_study = studies.event_study_summary
    assert (
        count_spark_jobs(spark, lambda: run_study(spark, tiny_market).collect()) <= 15
    )


def test_bar_metrics_are_collected_during_column_pruned_scan(spark, awkward_market):
    raw_df = spark.read.parquet(f"{awkward_market}/daily_bars.parquet")
    observed = bar_reports.ObservedBars(raw_df)
    closes_df = observed.bars.where("symbol = 'QQQ'").select("close")
    closes_df.collect()
    assert (
        "volume_daily" not in closes_df._jdf.queryExecution().executedPlan().toString()
    )
    assert count_spark_jobs(spark, lambda: observed.report(was_scanned=True)) == 0
    assert observed.report(was_scanned=True) == bar_reports.report_bars(raw_df)


def test_bars_are_recounted_if_partition_was_scanned_twice(spark):
    observed = bar_reports.ObservedBars(make_bars(spark, ("A", "2020-06-02", 1, 2)))
    observed._observation = SimpleNamespace(get={"bar_count": 2, "repeated": 1})
    assert observed.report(was_scanned=True).bar_count == 1


def test_csv_output_preserves_user_columns_and_microseconds(spark, tmp_path):
    user_columns = [
        "z_score",
        "group_mean",
        "group_std",
        "hedge_entry_date",
        "_baseline",
        "_key0",
        "a.b",
    ]
    actions = make_actions(
        spark, ("A", "2020-06-01 09:30:00.000250", "2020-06-03")
    ).selectExpr("*", *[f"'mine' AS `{name}`" for name in user_columns])
    bars = make_bars(spark, ("A", "2020-06-02", 10, 12), ("QQQ", "2020-06-02", 10, 11))
    runner.summarize(enrich(actions, bars), tmp_path)
    (row,) = read_csv_rows(tmp_path / ACTIONS_CSV)
    assert [row[name] for name in user_columns] == ["mine"] * len(user_columns)
    assert parse_datetime(row["ann_date"]) == parse_datetime(
        "2020-06-01 09:30:00.000250"
    )
    assert float(row["excess_return"]) == approx(0.1)


def test_rerun_overwrites_outputs_and_removes_stale_files(spark, config):
    study = EventStudy(config)
    study.run(spark)
    (config.output_dir / SUMMARY_CSV / "part-99999.csv").write_text(
        "classification\nstale"
    )
    study.run(spark, hedge="no_hedge")
    means = [
        float(row["mean_excess_return"])
        for row in read_csv_rows(config.output_dir / SUMMARY_CSV)
    ]
    assert means == approx([0.1, -0.2, 0.1])
    assert len(read_csv_rows(config.output_dir / ACTIONS_CSV)) == 4


def test_run_arguments_override_config_without_mutating_it(spark, config, tmp_path):
    study = EventStudy(config)
    result = study.run(spark, hedge_symbol="ZBROAD", output_dir=tmp_path / "other")
    assert index_rows_by(result.summary, "classification")[
        "annual_add"
    ].mean_excess_return == approx(0.09)
    assert (
        read_csv_rows(tmp_path / "other" / SUMMARY_CSV)
        and not config.output_dir.exists()
    )
    assert study.config == config


def test_run_without_summary_flags_actions_and_writes_nothing(spark, config):
    result = EventStudy(config).run(spark, with_summary=False)
    assert result.summary is None and not config.output_dir.exists()
    assert tuples(result.flagged, "is_outlier") == [(False,)] * 4


def test_run_without_output_dir_writes_nothing(spark, config, monkeypatch):
    monkeypatch.setattr(
        runner, "write_csv", lambda *_: pytest.fail("an output was written")
    )
    assert EventStudy(config).run(spark, output_dir=None).summary.count() == 3


def test_every_stage_can_be_overridden(spark, config):
    study = EventStudy(
        config,
        event_loader=lambda spark, path: EventLoader()(spark, path).where(
            "action = 'add'"
        ),
        bar_loader=lambda spark, path: load_bars(spark, path).where("symbol <> 'QQQ'"),
        classifier=lambda actions: actions.selectExpr("*", "ticker AS classification"),
        enricher=lambda actions, bars: enrich(actions, bars, NoHedge()),
        summarizer=lambda enriched: enriched.groupBy("classification").sum(
            "excess_return"
        ),
    )
    assert tuples(study.run(spark).summary) == [("UP", approx(0.2))]
    assert len(read_csv_rows(config.output_dir / SUMMARY_CSV)) == 1


def test_invalid_parameters_raise_before_writing_output(spark, config):
    with pytest.raises(ValueError, match="no hedge named"):
        EventStudy(config).run(spark, hedge="options")
    with pytest.raises(ValueError, match="bars_path"):
        EventStudy(config).run(spark, bars_path=None)
    assert not config.output_dir.exists()


def test_quarantine_preserves_complete_raw_rows(spark, awkward_market, tmp_path):
    quality.rejected_rows(spark, awkward_market, str(tmp_path))
    for source in ("index_events", "daily_bars"):
        raw_df = spark.read.parquet(f"{awkward_market}/{source}.parquet")
        rejected_df = spark.read.parquet(str(tmp_path / f"rejected_{source}.parquet"))
        assert rejected_df.columns == [*raw_df.columns, "reason", "raw_value"]
        assert (
            not rejected_df.isEmpty()
            and rejected_df.select(raw_df.columns).subtract(raw_df).isEmpty()
        )


def test_rerun_overwrites_parquet_outputs(spark, awkward_market, tiny_market, tmp_path):
    studies.summary_with_totals(spark, awkward_market, str(tmp_path))
    summary = studies.summary_with_totals(spark, tiny_market, str(tmp_path))
    saved_df = spark.read.parquet(str(tmp_path / "enriched_events.parquet"))
    assert tuples(summary.where("level = 'total'"), "action_count") == [
        (saved_df.count(),)
    ]


@pytest.mark.usefixtures("spark")
class TestCommandLine:
    def test_study_command_prints_summary_and_writes_actions(self, config, capsys):
        paths = ["--events", config.events_path, "--bars", config.bars_path]
        options = ["--sheet", "0", "--output-dir", config.output_dir]
        assert cli.main(["study", *map(str, paths + options)]) == 0
        assert "annual_del" in capsys.readouterr().out
        assert len(read_csv_rows(config.output_dir / ACTIONS_CSV)) == 4

    def test_missing_input_exits_with_error(self, config, caplog):
        assert (
            cli.main(["study", "--events", str(config.events_path), "--bars", "absent"])
            == 1
        )
        assert "daily bars input does not exist" in caplog.text

    def test_run_command_saves_job_result(self, tiny_market, tmp_path):
        assert (
            cli.main(
                ["run", "value_counts", tiny_market, "--output-dir", str(tmp_path)]
            )
            == 0
        )
        assert len(pd.read_parquet(tmp_path / "value_counts.parquet"))

    def test_jobs_command_lists_all_jobs_with_descriptions(self, capsys):
        assert cli.main(["jobs"]) == 0
        lines = capsys.readouterr().out.splitlines()
        assert len(lines) == len(get_all_jobs()) and all(
            line.endswith(".") for line in lines
        )
