"""Run the study for multiple markets, each with its own inputs, and compare the runs."""

import logging
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from indexwake.sources.files import Location, join_path
from indexwake.study.runner import EventStudy, StudyConfig

log = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "market string, dropped_events bigint, dropped_bars bigint, bar_count bigint, "
    "first_bar_date timestamp_ntz, last_bar_date timestamp_ntz, action_count bigint, "
    "enriched_count bigint, outlier_count bigint, mean_excess_return double, group_count bigint"
)


def run_market_studies(
    spark: SparkSession, markets: Mapping[str, StudyConfig], output_dir: Location
) -> DataFrame:
    """Run each study and return one row per market with its loaded, dropped and output metrics.

    Each market's outputs are written to a subdirectory named after it. A market with no remaining
    actions logs a warning and writes empty outputs without blocking the others.
    """
    reports = [
        _run_market(
            spark, name, replace(config, output_dir=join_path(output_dir, name))
        )
        for name, config in markets.items()
    ]
    return spark.createDataFrame(reports, REPORT_SCHEMA)


def _run_market(spark: SparkSession, market: str, config: StudyConfig) -> dict:
    actions, dropped_events = config.event_loader().load(spark, config.events_path)
    study = EventStudy(config, event_loader=lambda *_: actions)
    result, bar_report = study.run_with_extent(spark)
    metrics = result.flagged.selectExpr(
        "count(*) AS action_count",
        "count(excess_return) AS enriched_count",
        "count_if(is_outlier) AS outlier_count",
        "avg(excess_return) AS mean_excess_return",
    ).first()
    if not metrics.action_count:
        log.warning("The market %r is left without actions", market)
    counts = {"dropped_events": dropped_events, "group_count": result.summary.count()}
    return {"market": market, **counts, **bar_report._asdict(), **metrics.asDict()}
