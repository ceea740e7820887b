"""The end-to-end study pipeline, from input paths to CSV outputs, with pluggable stages."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from indexwake.errors import require_columns
from indexwake.functions.dates import DATE_FORMATS
from indexwake.functions.sql import alias_expressions
from indexwake.limits import get_max_rows_per_task
from indexwake.operators.lookup import Lookup, null_safe_join
from indexwake.scratch import checkpoint, materialize_with_metrics
from indexwake.session import run_concurrently
from indexwake.sources.bar_reports import BarReport, ObservedBars, report_bars
from indexwake.sources.bar_store import CleanBarStore
from indexwake.sources.bars import clean_bars, read_raw_bars
from indexwake.sources.files import Location, write_csv
from indexwake.sources.loader import EventLoader
from indexwake.study.classification import classify_and_report
from indexwake.study.enrichment import enrich
from indexwake.study.hedges import DEFAULT_BENCHMARK, Hedge, hedge_by_name
from indexwake.study.outliers import (
    DEFAULT_THRESHOLD,
    has_baseline_columns,
    flag_few_outliers,
    flag_outliers,
    compute_group_baseline,
)
from indexwake.study.summary import group_summary

log = logging.getLogger(__name__)

# Names of the two CSV outputs in the output directory.
ACTIONS_CSV = "enriched_events.csv"
SUMMARY_CSV = "summary_by_group.csv"


@dataclass(frozen=True)
class StudyConfig:
    """Configuration for a study run.

    Attributes:
        events_path: Workbooks or a table of events; see :class:`EventLoader`.
        bars_path: Daily bars in Parquet, or a :class:`CleanBarStore` directory.
        output_dir: Directory for the two CSV outputs and the reports of rejected workbooks and
            unknown categories. If unset, no output is written.
        outlier_threshold: Standard deviations beyond which an excess return is flagged.
        hedge: ``single_benchmark``, ``no_hedge``, or any :class:`Hedge`.
        hedge_symbol: The benchmark symbol for ``single_benchmark``.
        sheet: The sheet to read in each workbook, by name or zero-based index.
        keep: Additional event columns to pass through to the actions.
        date_formats: Accepted date formats for events and bars; see ``parse_date``.
        bars_version: The bar store version to read; defaults to the latest. Pin it to reproduce a
            published study after its bars have been corrected.
    """

    events_path: Location | None = None
    bars_path: Location | None = None
    output_dir: Location | None = None
    outlier_threshold: float = DEFAULT_THRESHOLD
    hedge: str | Hedge = "single_benchmark"
    hedge_symbol: str = DEFAULT_BENCHMARK
    sheet: str | int = 0
    keep: Sequence[str] = ()
    date_formats: Sequence[str] = DATE_FORMATS
    bars_version: int | None = None

    def event_loader(self) -> EventLoader:
        """Create an :class:`EventLoader` from this config."""
        return EventLoader(
            self.sheet,
            keep=self.keep,
            date_formats=self.date_formats,
            output_dir=self.output_dir,
        )


class EnrichedActions(NamedTuple):
    """Checkpointed enriched actions, their row count, and the count with an excess return."""

    actions: DataFrame
    total: int
    with_excess: int


class StudyResult(NamedTuple):
    """The enriched actions, their summary if requested, and the actions with outlier flags."""

    enriched: DataFrame
    summary: DataFrame | None
    flagged: DataFrame

    def summary_with_outlier_counts(self) -> DataFrame:
        """Return the summary with the number of outliers in each group."""
        groups = self.flagged.groupBy("classification")
        counts = groups.agg(*alias_expressions(outlier_count="count_if(is_outlier)"))
        return null_safe_join(self.summary, counts, ["classification"])


@dataclass(frozen=True)
class EventStudy:
    """Pipeline that loads, classifies, enriches, summarizes, flags and writes actions.

    Every stage is a plain function on DataFrames. Omitted stages use defaults based on ``config``.
    """

    config: StudyConfig = StudyConfig()
    event_loader: Callable[[SparkSession, Location], DataFrame] | None = None
    bar_loader: Callable[[SparkSession, Location], DataFrame] | None = None
    classifier: Callable[[DataFrame], DataFrame] | None = None
    enricher: Callable[[DataFrame, DataFrame], DataFrame] | None = None
    summarizer: Callable[[DataFrame], DataFrame] | None = None

    def run(
        self, spark: SparkSession, *, with_summary: bool = True, **overrides
    ) -> StudyResult:
        """Run the study. Keyword arguments override :class:`StudyConfig` fields for this run only.

        If ``with_summary`` is false, no output is written, but outliers are still flagged.
        """
        return self.run_with_extent(spark, with_summary=with_summary, **overrides)[0]

    def run_with_extent(
        self, spark: SparkSession, *, with_summary: bool = True, **overrides
    ) -> tuple[StudyResult, BarReport]:
        """Like :meth:`run`, but also return the :class:`BarReport` logged during the run."""
        config = replace(self.config, **overrides)
        if config.events_path is None or config.bars_path is None:
            raise ValueError("A study needs both events_path and bars_path")
        if self.bar_loader and config.bars_version is not None:
            raise ValueError(
                "A study with its own bar_loader cannot be given a bars_version"
            )
        if not with_summary:
            config = replace(config, output_dir=None)
        hedge = config.hedge
        output_dir = config.output_dir
        if isinstance(hedge, str):
            hedge = hedge_by_name(hedge, config.hedge_symbol)
        event_loader = self.event_loader or config.event_loader()
        classifier = self.classifier or partial(
            classify_and_report, output_dir=output_dir
        )
        enricher = self.enricher or partial(enrich, hedge=hedge)

        (bars, get_bar_report), actions = run_concurrently(
            spark,
            partial(self._open_bars, spark, config),
            partial(event_loader, spark, config.events_path),
        )
        enriched, action_count, excess_return_count = checkpoint_and_report(
            enricher(classifier(actions), bars)
        )
        bar_report = get_bar_report(excess_return_count > 0)
        threshold = config.outlier_threshold
        if not with_summary:
            flag_fn = (
                flag_few_outliers
                if action_count <= get_max_rows_per_task(spark)
                else flag_outliers
            )
            return StudyResult(enriched, None, flag_fn(enriched, threshold)), bar_report
        return (
            summarize(enriched, output_dir, threshold, self.summarizer, action_count),
            bar_report,
        )

    def _open_bars(
        self, spark: SparkSession, config: StudyConfig
    ) -> tuple[DataFrame, Callable[[bool], BarReport]]:
        """Return the bars and a report callback that takes whether pricing matched any bars.

        A store's report comes from its manifest, and raw bar metrics are observed during the
        pricing scan. A custom stage may read any subset of the bars, so in that case the report
        scans their dates separately.
        """
        if self.bar_loader:
            bars = self.bar_loader(spark, config.bars_path)
            return bars, lambda _: report_bars(bars, config.date_formats)
        store = CleanBarStore(spark, config.bars_path)
        if store.exists() or config.bars_version is not None:
            manifest = store.manifest(config.bars_version)
            log.info(
                "Pricing on version %d of the bar store in %s",
                manifest.version,
                store.folder,
            )
            return store.bars(manifest), lambda _: manifest.report.logged()
        raw_bars = read_raw_bars(spark, config.bars_path)
        formats = config.date_formats
        if self.enricher or not isinstance(config.hedge, str):
            return clean_bars(raw_bars, date_formats=formats), lambda _: report_bars(
                raw_bars, formats
            )
        observed = ObservedBars(raw_bars, formats)
        return observed.bars, observed.report


def checkpoint_and_report(enriched: DataFrame) -> EnrichedActions:
    """Checkpoint enriched actions, and warn how many of them have no excess return."""
    require_columns(enriched, ["excess_return"], "the enriched actions")
    enriched, counts = materialize_with_metrics(
        checkpoint,
        enriched,
        missing="count_if(excess_return IS NULL)",
        total="count(*)",
    )
    if counts["missing"]:
        log.warning("%(missing)d of %(total)d actions have no excess return", counts)
    return EnrichedActions(
        enriched, counts["total"], counts["total"] - counts["missing"]
    )


def summarize(
    enriched: DataFrame,
    output_dir: Location | None = None,
    outlier_threshold: float = DEFAULT_THRESHOLD,
    summarizer: Callable[[DataFrame], DataFrame] | None = None,
    action_count: int | None = None,
) -> StudyResult:
    """Summarize materialized enriched actions and flag outliers.

    If ``output_dir`` is set, both CSV outputs in it are overwritten. If ``action_count`` is known
    and the rows fit in one task, each output takes a single Spark job.
    """
    spark = enriched.sparkSession
    if (
        not summarizer
        and action_count is not None
        and action_count <= get_max_rows_per_task(spark)
    ):
        summary = Lookup(
            group_summary(enriched.coalesce(1), largest_group=action_count), True
        )
        flagged = flag_few_outliers(enriched.coalesce(1), outlier_threshold)
    else:
        baseline = (
            compute_group_baseline(enriched) if has_baseline_columns(enriched) else None
        )
        max_group_size = baseline and baseline.metrics["largest_group"]
        summarizer = summarizer or partial(group_summary, largest_group=max_group_size)
        summary = Lookup.of(summarizer(enriched))
        flagged = flag_outliers(enriched, outlier_threshold, baseline)

    if output_dir is not None:
        # Coalesce a small summary to one partition so that sorting needs no sampling or shuffle.
        summary_df = summary.table.coalesce(1) if summary.is_small else summary.table
        write_actions = partial(write_csv, flagged, output_dir, ACTIONS_CSV)
        run_concurrently(
            spark, partial(write_summary, summary_df, output_dir), write_actions
        )
        log.info("Wrote %s and %s in %s", ACTIONS_CSV, SUMMARY_CSV, output_dir)
    return StudyResult(enriched, summary.table, flagged)


def write_summary(summary: DataFrame, output_dir: Location) -> None:
    """Overwrite the summary CSV, sorted by its first column with nulls last."""
    write_csv(
        summary.orderBy(asc_nulls_last(summary.columns[0])), output_dir, SUMMARY_CSV
    )
