"""Rows rejected during loading, with all their raw columns and the rejection reason."""

from pyspark.sql import DataFrame

from indexwake.functions.dates import parse_date_columns
from indexwake.sources.bars import rename_bar_columns
from indexwake.sources.events import HAS_DATES, clean_events, rename_event_columns

# Maps each rejection reason to its column and a SQL condition evaluated on the cleaned event.
_EVENT_REJECT_REASONS = {
    "invalid_ann_date": ("ann_date", "ann_date IS NULL"),
    "invalid_eff_date": ("eff_date", "eff_date IS NULL"),
    "blank_add_ticker": (
        "add_ticker",
        f"{HAS_DATES} AND coalesce(add_ticker, '') = ''",
    ),
    "blank_del_ticker": (
        "del_ticker",
        f"{HAS_DATES} AND coalesce(del_ticker, '') = ''",
    ),
}


def find_rejected_events(raw_events: DataFrame) -> DataFrame:
    """Return one row per rejected event and ``reason``, with the original ``raw_value``."""
    original_fields = ", ".join(
        f"string({name}) AS {name}" for name, _ in _EVENT_REJECT_REASONS.values()
    )
    renamed = rename_event_columns(raw_events.selectExpr("*", "struct(*) AS _row"))
    events = clean_events(
        renamed.selectExpr("*", f"struct({original_fields}) AS _original")
    )
    stack_args = ", ".join(
        f"{condition}, '{reason}', _original.{name}"
        for reason, (name, condition) in _EVENT_REJECT_REASONS.items()
    )
    stack_expr = f"stack({len(_EVENT_REJECT_REASONS)}, {stack_args}) AS (applies, reason, raw_value)"
    rejected = events.selectExpr("_row", stack_expr).filter("applies")
    return rejected.select("_row.*", "reason", "raw_value")


def find_rejected_bars(raw_bars: DataFrame) -> DataFrame:
    """Return raw bars without a valid date, in the same format as :func:`find_rejected_events`."""
    bars = rename_bar_columns(raw_bars.selectExpr("*", "struct(*) AS _row"))
    return (
        parse_date_columns(
            bars.selectExpr("_row", "date", "string(date) AS raw_value"), "date"
        )
        .filter("date IS NULL")
        .selectExpr("_row.*", "'invalid_bar_date' AS reason", "raw_value")
    )
