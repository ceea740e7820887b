"""Parse the two message feeds: stock actions from a secondary source, and price bar corrections.

Both feeds can redeliver messages as exact duplicates. Cleaning is stateless, so it works for both
batch and streaming input. Deduplication is left to the caller.
"""

from pyspark.sql import DataFrame

from indexwake.errors import require_columns
from indexwake.functions.dates import parse_date_columns
from indexwake.functions.numbers import finite
from indexwake.functions.sql import assign, alias_expressions
from indexwake.functions.text import clean_action, clean_category, clean_symbol
from indexwake.sources.bars import BAR_KEYS, clean_bars
from indexwake.sources.events import HAS_DATES

# Maps price feed columns to canonical bar columns.
CORRECTION_COLUMN_MAP = {
    "trade_day": "date",
    "ticker": "symbol",
    "px_open": "open",
    "px_close": "close",
    "shares_traded": "volume",
}

# Aggregate that selects a bar's current version: latest issued_at, then highest correction_id.
CURRENT_VERSION = (
    "max(struct(issued_at, correction_id, is_cancel, open, close, volume))"
)


def parse_feed_actions(feed: DataFrame) -> DataFrame:
    """Parse messages that have both dates and a ticker into actions. Unknown actions are kept."""
    id_columns = ["action_id", "index_code", "ann_date", "eff_date"]
    value_columns = ["ticker", "action_text", "event_type", "trade_est_mm"]
    require_columns(feed, id_columns + value_columns, "the action feed")
    return (
        parse_date_columns(feed, "ann_date", "eff_date")
        .selectExpr(
            *id_columns,
            f"{clean_symbol('ticker')} AS ticker",
            f"{clean_action('action_text')} AS action",
            f"{clean_category('event_type')} AS event_type",
            f"{finite('trade_est_mm')} AS trade_est_mm",
        )
        .filter(f"{HAS_DATES} AND ticker <> ''")
    )


def clean_corrections(feed: DataFrame) -> DataFrame:
    """Normalize corrections to the bar schema, dropping those without a symbol or valid date."""
    require_columns(
        feed, ["correction_id", "issued_at", "is_cancel"], "the bar corrections"
    )
    corrections = clean_bars(feed, CORRECTION_COLUMN_MAP).filter("symbol <> ''")
    return assign(corrections, is_cancel="coalesce(is_cancel, false)")


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest clean correction for each symbol and date, regardless of arrival order."""
    latest_df = corrections.groupBy(*BAR_KEYS).agg(
        *alias_expressions(version=CURRENT_VERSION)
    )
    return latest_df.select(*BAR_KEYS, "version.*")
