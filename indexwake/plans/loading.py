"""Jobs that load and classify the input data."""

from pyspark.sql import DataFrame, SparkSession

from indexwake.plans.market_data import MarketData, resolve_output_folder
from indexwake.sources.bar_reports import report_bars
from indexwake.sources.bars import clean_bars
from indexwake.sources.feeds import CORRECTION_COLUMN_MAP
from indexwake.sources.loader import EventLoader
from indexwake.sources.workbooks import EXTRA_COLUMNS, scan_workbooks
from indexwake.study.classification import classify_and_report

_SHEET_ROW_KEYS = ("workbook_id", "sheet_row")


def events_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw index events and convert them to one row per added or deleted stock."""
    return EventLoader()(spark, MarketData(spark, data_dir).path("index_events"))


def bars_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily bars, normalize column names, dates, symbols and prices, and log a summary."""
    raw_bars = MarketData(spark, data_dir).raw_bars()
    bars = clean_bars(raw_bars)
    report_bars(raw_bars)
    return bars


def bars_load_mapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the price feed, mapping its column names and types to the bar schema."""
    return clean_bars(
        MarketData(spark, data_dir).table("bar_corrections"), CORRECTION_COLUMN_MAP
    )


def events_classify(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify action feed messages by event type and action, and report unknown categories."""
    feed = MarketData(spark, data_dir).table("action_feed")
    folder = resolve_output_folder(spark, output_dir, "classification")
    return classify_and_report(feed, action_column="action_text", output_dir=folder)


def workbook_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the first sheet of each input workbook into a single table of raw events."""
    scan = scan_workbooks(MarketData(spark, data_dir).table("event_workbooks"))
    return scan.report(resolve_output_folder(spark, output_dir, "workbooks")).events


def workbook_named_sheet_load(
    spark: SparkSession,
    data_dir: str,
    sheet: str | int = "Pending",
    output_dir: str | None = None,
) -> DataFrame:
    """Load the stock actions from the specified sheet of each input workbook."""
    folder = resolve_output_folder(spark, output_dir, "workbooks")
    loader = EventLoader(sheet=sheet, keep=_SHEET_ROW_KEYS, output_dir=folder)
    return loader(spark, MarketData(spark, data_dir).path("event_workbooks"))


def workbook_extra_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the headers and values of the extra sheet columns for each workbook action.

    To include any of these columns in a study's actions, pass their names in its ``keep`` parameter.
    """
    folder = resolve_output_folder(spark, output_dir, "workbooks")
    loader = EventLoader(keep=[*_SHEET_ROW_KEYS, *EXTRA_COLUMNS], output_dir=folder)
    actions = loader(spark, MarketData(spark, data_dir).path("event_workbooks"))
    return actions.select(*_SHEET_ROW_KEYS, "action", "ticker", *EXTRA_COLUMNS)
