"""Validation of source workbooks before a run."""

from pyspark.sql import DataFrame

from indexwake.functions.sql import alias_expressions
from indexwake.sources.events import HAS_DATES, clean_events
from indexwake.sources.workbooks import WorkbookScan


def validate_workbooks(scan: WorkbookScan) -> DataFrame:
    """Return each workbook's status and, if accepted, its row, invalid-date and action counts."""
    count_exprs = {
        "row_count": "count(*)",
        "invalid_date_rows": f"count_if(NOT ({HAS_DATES}))",
        "action_count": (
            f"count_if({HAS_DATES} AND add_ticker <> '') "
            f"+ count_if({HAS_DATES} AND del_ticker <> '')"
        ),
    }
    workbook_counts = (
        clean_events(scan.events)
        .groupBy("workbook_id")
        .agg(*alias_expressions(**count_exprs))
    )
    return scan.verdicts.join(workbook_counts, "workbook_id", "left").selectExpr(
        *scan.verdicts.drop("error").columns,
        *[
            f"IF(status = 'ok', coalesce({name}, 0), NULL) AS {name}"
            for name in count_exprs
        ],
    )
