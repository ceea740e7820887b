"""Detail reports for warnings. Logs show totals and examples; the report table has every row."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from indexwake.scratch import materialize_with_metrics, scratch_folder
from indexwake.sources.files import Location, join_path, write_parquet

MAX_LOGGED_EXAMPLES = 20


class Report(NamedTuple):
    """A saved report: its ``rows``, output ``path`` and aggregate ``totals``."""

    rows: DataFrame
    path: str
    totals: dict


def save_report(
    rows: DataFrame, folder: Location | None, name: str, **totals: str
) -> Report:
    """Overwrite the table ``name`` in ``folder``, computing the SQL ``totals`` in the same pass.

    Without a folder, the table goes to scratch storage that lasts only as long as the application.
    """
    folder = folder or scratch_folder(rows.sparkSession, "report")
    saved_df, metrics = materialize_with_metrics(
        lambda df: write_parquet(df, folder, name), rows, **totals
    )
    return Report(saved_df, join_path(folder, name), metrics)
