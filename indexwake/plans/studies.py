"""Jobs that run the full study, or its summary, and write the outputs."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from indexwake.analysis.sectors import with_sector
from indexwake.functions.dates import DATE_FORMATS
from indexwake.plans.market_data import MarketData, resolve_output_folder
from indexwake.scratch import checkpoint
from indexwake.sources.feeds import parse_feed_actions
from indexwake.sources.files import join_path, read_parquet, write_parquet
from indexwake.study import summary
from indexwake.study.enrichment import HAS_EXCESS
from indexwake.study.markets import run_market_studies
from indexwake.study.outliers import DEFAULT_THRESHOLD
from indexwake.study.runner import (
    SUMMARY_CSV,
    EventStudy,
    StudyConfig,
    summarize,
    write_summary,
)


class Market(NamedTuple):
    """A market's event and bar table names and its accepted date formats."""

    events: str
    bars: str
    date_formats: Sequence[str] = DATE_FORMATS


MARKETS = {
    "main": Market("index_events", "daily_bars"),
    "venture": Market(
        "venture_events",
        "venture_bars",
        (*DATE_FORMATS, "yyyy-MM-ddTHH:mm:ss", "M/d/yyyy"),
    ),
}


def _build_config(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    events: str = "index_events",
) -> StudyConfig:
    data = MarketData(spark, data_dir)
    output_dir = resolve_output_folder(spark, output_dir, "study")
    return StudyConfig(data.path(events), data.bars_path(), output_dir)


def event_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **parameters
) -> DataFrame:
    """Run the study on the source workbooks and return every action with its outlier flag.

    ``parameters`` override fields of :class:`StudyConfig`, such as the hedge or outlier threshold.
    """
    config = _build_config(spark, data_dir, output_dir, events="event_workbooks")
    return EventStudy(config).run(spark, **parameters).flagged


def event_study_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the study on the ingested events and return its summary by type of index change."""
    return EventStudy(_build_config(spark, data_dir, output_dir)).run(spark).summary


def event_study_no_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich and flag the ingested events for downstream use, without a summary or output files."""
    data = MarketData(spark, data_dir)
    config = StudyConfig(data.path("index_events"), data.bars_path())
    return EventStudy(config).run(spark, with_summary=False).flagged


def event_study_unhedged(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the study on raw stock returns, with no hedge."""
    return (
        EventStudy(_build_config(spark, data_dir, output_dir))
        .run(spark, hedge="no_hedge")
        .flagged
    )


def event_study_other_benchmark(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hedge_symbol: str = "ZBROAD",
    outlier_threshold: float = 3.0,
) -> DataFrame:
    """Run the study, overriding the configured benchmark and outlier threshold."""
    study = EventStudy(_build_config(spark, data_dir, output_dir))
    return study.run(
        spark, hedge_symbol=hedge_symbol, outlier_threshold=outlier_threshold
    ).flagged


def event_study_custom_stages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the study on the action feed, grouped by sector, using a custom loader and classifier."""

    def load_feed(spark: SparkSession, path: str) -> DataFrame:
        return parse_feed_actions(read_parquet(spark, path, "action feed")).distinct()

    def classify_by_sector(actions: DataFrame) -> DataFrame:
        listings = MarketData(spark, data_dir).table("listings")
        return checkpoint(with_sector(actions, listings, name="classification"))

    config = _build_config(spark, data_dir, output_dir, events="action_feed")
    study = EventStudy(config, event_loader=load_feed, classifier=classify_by_sector)
    return study.run(spark).summary_with_outlier_counts()


def multi_market_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    markets: Mapping[str, Market] = MARKETS,
) -> DataFrame:
    """Run the study for each market and write a report of each run's inputs and outputs."""
    data = MarketData(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "markets")
    configs = {
        name: StudyConfig(data.path(events), data.path(bars), date_formats=date_formats)
        for name, (events, bars, date_formats) in markets.items()
    }
    report = run_market_studies(spark, configs, folder).coalesce(1)
    return write_parquet(report, folder, "market_report.parquet")


def summarize_enriched(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    outlier_threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Save the enriched actions, then summarize and flag outliers using only the saved table."""
    folder = resolve_output_folder(spark, output_dir, "summary")
    enriched = write_parquet(
        MarketData(spark, data_dir).enriched(), folder, "enriched_events.parquet"
    )
    return summarize(enriched, folder, outlier_threshold).summary_with_outlier_counts()


def chart_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the summary as CSV and build the series for its two bar charts from that file."""
    folder = resolve_output_folder(spark, output_dir, "charts")
    results = MarketData(spark, data_dir).results(
        "classification", *summary.MEASURED_COLUMNS
    )
    write_summary(summary.group_summary(results), folder)
    return summary.build_chart_series(
        summary.read_summary(spark, join_path(folder, SUMMARY_CSV))
    )


def summary_with_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the enriched actions and a summary with subtotals and a grand total to Parquet."""
    folder = resolve_output_folder(spark, output_dir, "totals")
    enriched = write_parquet(
        MarketData(spark, data_dir).enriched(), folder, "enriched_events.parquet"
    )
    return write_parquet(
        summary.summarize_with_totals(enriched), folder, "summary_with_totals.parquet"
    )


def summary_by_index_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize by index and quarter to show how the effect varies across indices and over time."""
    results = MarketData(spark, data_dir).enriched("index_code").filter(HAS_EXCESS)
    quarter_expr = "trunc(date(ann_date), 'quarter') AS quarter_start"
    with_quarter = results.selectExpr(
        "index_code", quarter_expr, "classification", *summary.MEASURED_COLUMNS
    )
    group_keys = ["index_code", "quarter_start", "classification"]
    return summary.group_summary(checkpoint(with_quarter), group_keys)
