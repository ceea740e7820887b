"""Validate index event columns and unpivot events into one row per stock action.

An *event* is one index change, with up to one added and one deleted ticker. An *action* is one of
those two sides.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from indexwake.errors import require_columns
from indexwake.functions.dates import DATE_FORMATS, parse_date_columns
from indexwake.functions.numbers import finite
from indexwake.functions.sql import assign, quoted
from indexwake.functions.text import clean_category, clean_symbol
from indexwake.limits import coalesce_if_small
from indexwake.scratch import checkpoint, materialize_with_metrics

log = logging.getLogger(__name__)

EVENT_COLUMNS = (
    "ann_date",
    "eff_date",
    "add_ticker",
    "del_ticker",
    "event_type",
    "trade_est_mm",
)
HAS_DATES = "ann_date IS NOT NULL AND eff_date IS NOT NULL"


class LoadedActions(NamedTuple):
    """Loaded actions and the number of events dropped for an invalid date."""

    actions: DataFrame
    dropped_events: int


@dataclass(frozen=True)
class EventLayout:
    """Column mapping for an event source.

    Attributes:
        columns: Mapping from source column names to ``EVENT_COLUMNS``.
        required: Source columns that raise an error if missing.
        optional: Source columns that only log a warning if missing.
    """

    columns: Mapping[str, str]
    required: Sequence[str]
    optional: Sequence[str]

    @classmethod
    def of(cls, *names: str) -> "EventLayout":
        """Build a layout mapping ``names`` to ``EVENT_COLUMNS``. The trade estimate is optional."""
        return cls(dict(zip(names, EVENT_COLUMNS, strict=True)), names[:-1], names[-1:])


# Column headers in an event worksheet.
SHEET_LAYOUT = EventLayout.of(
    "ANN DATE AFTER CLOSE", "EFF DATE MORNING OF", "add", "del", "type", "TRADE EST MM"
)
# Column names in the landing table for worksheet rows.
LANDED_LAYOUT = EventLayout.of(
    "ann_date_after_close",
    "eff_date_morning_of",
    "add_ticker",
    "del_ticker",
    "event_type",
    "trade_est_mm",
)
OWN_LAYOUT = EventLayout.of(*EVENT_COLUMNS)


def detect_layout(columns: Sequence[str]) -> EventLayout:
    """Return the known layout that matches the most names in ``columns``."""
    layouts = (SHEET_LAYOUT, LANDED_LAYOUT, OWN_LAYOUT)
    return max(layouts, key=lambda layout: len(set(layout.columns) & set(columns)))


def rename_event_columns(
    raw_df: DataFrame, layout: EventLayout | None = None
) -> DataFrame:
    """Validate the columns, rename them to canonical names, and add missing ones as null."""
    layout = layout or detect_layout(raw_df.columns)
    require_columns(raw_df, layout.required, "the events")
    for name in layout.optional:
        if name not in raw_df.columns:
            log.warning("The events lack the optional column %r", name)
    events = raw_df.toDF(*[layout.columns.get(name, name) for name in raw_df.columns])
    missing = [name for name in EVENT_COLUMNS if name not in events.columns]
    return (
        assign(events, **dict.fromkeys(missing, "string(NULL)")) if missing else events
    )


def clean_events(
    raw_df: DataFrame,
    layout: EventLayout | None = None,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Normalize event values. Invalid dates become null."""
    return assign(
        parse_date_columns(
            rename_event_columns(raw_df, layout),
            "ann_date",
            "eff_date",
            formats=date_formats,
        ),
        add_ticker=clean_symbol("add_ticker"),
        del_ticker=clean_symbol("del_ticker"),
        event_type=clean_category("event_type"),
        trade_est_mm=finite("trade_est_mm"),
    )


def to_actions(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot clean events that have both dates into one row per non-blank ticker.

    Both sides get the full trade estimate. Events are not deduplicated. Extra columns listed in
    ``keep`` are passed through.
    """
    return (
        events.filter(HAS_DATES)
        .selectExpr(
            *map(quoted, keep),
            "ann_date",
            "eff_date",
            "stack(2, add_ticker, 'add', del_ticker, 'del') AS (ticker, action)",
            "event_type",
            "trade_est_mm",
        )
        .filter("ticker <> ''")
    )


def checkpoint_actions(events: DataFrame, keep: Sequence[str] = ()) -> LoadedActions:
    """Eagerly checkpoint the events, apply :func:`to_actions`, and warn about dropped events."""
    selected_df = events.selectExpr(*map(quoted, keep), *EVENT_COLUMNS)
    checkpointed_df, counts = materialize_with_metrics(
        checkpoint,
        selected_df,
        total="count(*)",
        dropped=f"count_if(NOT ({HAS_DATES}))",
        usable=f"count_if({HAS_DATES} AND (add_ticker <> '' OR del_ticker <> ''))",
    )
    if counts["dropped"]:
        log.warning("Dropped %d events for an invalid date", counts["dropped"])
    if not counts["usable"]:
        log.warning("No action is left: no event has both dates and a ticker")
    return LoadedActions(
        to_actions(coalesce_if_small(checkpointed_df, counts["total"]), keep),
        counts["dropped"],
    )
