"""Classify actions by type of index change, such as ``annual_add`` or ``adhoc_del``."""

import logging

from pyspark.sql import DataFrame

from indexwake.errors import require_columns
from indexwake.functions.sql import assign, alias_expressions, quoted
from indexwake.functions.text import clean_action, clean_category
from indexwake.sources.files import Location
from indexwake.sources.reports import save_report

log = logging.getLogger(__name__)

# The event types and actions that the study expects, in canonical form.
KNOWN_EVENT_TYPES = ("adhoc", "annual")
KNOWN_ACTIONS = ("add", "del")

UNKNOWN_CATEGORIES_TABLE = "unknown_categories.parquet"


def classify(
    actions: DataFrame, type_column: str = "event_type", action_column: str = "action"
) -> DataFrame:
    """Add a ``classification`` column: the canonical event type and action, separated by ``_``.

    Unknown values are kept in the label and missing values become empty strings, so the label is
    never null and no rows are dropped. The input columns are unchanged.
    """
    require_columns(actions, [type_column, action_column], "the actions to classify")
    event_type = clean_category(quoted(type_column))
    action = clean_action(quoted(action_column))
    return assign(actions, classification=f"concat({event_type}, '_', {action})")


def unknown_categories(
    actions: DataFrame, type_column: str = "event_type", action_column: str = "action"
) -> DataFrame:
    """Count rows per raw value for unrecognized, non-null event types and actions."""
    require_columns(actions, [type_column, action_column], "the actions to classify")
    event_type = quoted(type_column)
    action = quoted(action_column)
    stack_args = f"'event_type', string({event_type}), 'action', string({action})"
    is_known = (
        f"IF(field = 'action', {clean_action('raw_value')} IN {KNOWN_ACTIONS}, "
        f"{clean_category('raw_value')} IN {KNOWN_EVENT_TYPES})"
    )
    return (
        actions.selectExpr(f"stack(2, {stack_args}) AS (field, raw_value)")
        .filter(f"raw_value IS NOT NULL AND NOT {is_known}")
        .groupBy("field", "raw_value")
        .agg(*alias_expressions(row_count="count(*)"))
    )


def classify_and_report(
    actions: DataFrame,
    type_column: str = "event_type",
    action_column: str = "action",
    output_dir: Location | None = None,
) -> DataFrame:
    """Run :func:`classify`, saving :func:`unknown_categories` and warning per affected field."""
    most_frequent_template = (
        "max(IF(field = '{0}', struct(row_count, raw_value), NULL))"
    )
    totals_template = (
        "struct(count_if(field = '{0}') AS values, sum(IF(field = '{0}', row_count, 0)) AS rows, "
        f"{most_frequent_template}.raw_value AS commonest)"
    )
    report = save_report(
        unknown_categories(actions, type_column, action_column),
        output_dir,
        UNKNOWN_CATEGORIES_TABLE,
        **{field: totals_template.format(field) for field in ("event_type", "action")},
    )
    message = "Unknown %s values: %d in %d rows, most often %r; all are listed in %s"
    for field, (value_count, *details) in report.totals.items():
        if value_count:
            log.warning(message, field, value_count, *details, report.path)
    return classify(actions, type_column, action_column)
