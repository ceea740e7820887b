"""Load events and bars from a path in any supported storage format."""

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession

from indexwake.errors import DataQualityError
from indexwake.functions.dates import DATE_FORMATS
from indexwake.functions.sql import assign, string_literal
from indexwake.sources.bar_store import CleanBarStore
from indexwake.sources.bars import clean_bars, read_raw_bars
from indexwake.sources.events import (
    OWN_LAYOUT,
    SHEET_LAYOUT,
    EventLayout,
    LoadedActions,
    checkpoint_actions,
    clean_events,
    detect_layout,
)
from indexwake.sources.files import Location, join_path, has_glob_match, read_parquet
from indexwake.sources.workbooks import (
    NULL_MARKERS,
    WORKBOOK_PATTERN,
    SheetSpec,
    WorkbookScan,
    describe_rejection,
    read_workbook_files,
    scan_workbooks,
)


def load_bars(
    spark: SparkSession,
    path: Location,
    column_map: Mapping[str, str] | None = None,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Load deduplicated bars if ``path`` is a bar store; otherwise read and clean raw Parquet."""
    store = CleanBarStore(spark, path)
    if store.exists():
        return store.bars()
    return clean_bars(read_raw_bars(spark, path), column_map, date_formats)


@dataclass(frozen=True)
class EventLoader:
    """Loads xlsx files, a Parquet table of binary workbooks, or a Parquet table of event rows.

    Attributes:
        sheet: The sheet to read in each workbook, by name or by position in tab order.
        required_columns: Source columns that raise an error if missing. Defaults to the layout's five.
        optional_columns: Source columns that log a warning if missing. Defaults to the trade estimate.
        null_markers: Cell values to treat as null. Leave ``NA`` out if it is a ticker.
        keep: Extra columns, such as an id, to pass through to the actions. For workbooks these are
            ``workbook_id``, ``sheet_row`` or any other header, which is read as a string, or null
            if a sheet lacks it. ``extra_names`` and ``extra_values`` list all such columns.
        date_formats: Accepted formats for date strings; see ``parse_date``.
        output_dir: Directory for the report of rejected workbooks.
    """

    sheet: str | int = 0
    required_columns: Sequence[str] | None = None
    optional_columns: Sequence[str] | None = None
    null_markers: frozenset[str] = NULL_MARKERS
    keep: Sequence[str] = ()
    date_formats: Sequence[str] = DATE_FORMATS
    output_dir: Location | None = None

    def __call__(self, spark: SparkSession, path: Location) -> DataFrame:
        """Return one row per stock action, logging the count of events dropped for invalid dates."""
        return self.load(spark, path).actions

    def load(self, spark: SparkSession, path: Location) -> LoadedActions:
        """Return the actions and the number of dropped events."""
        return checkpoint_actions(self.events(spark, path), self.keep)

    def events(self, spark: SparkSession, path: Location) -> DataFrame:
        """Return one clean row per event, including those with invalid dates.

        When loading multiple workbooks, rejected ones are reported and skipped. If the path names a
        single workbook, rejection raises an error instead, since no data would remain.
        """
        path = os.fspath(path)
        is_workbook_path = fnmatchcase(path, WORKBOOK_PATTERN)
        if is_workbook_path or has_glob_match(spark, join_path(path, WORKBOOK_PATTERN)):
            scan = self._scan(read_workbook_files(spark, path))
            if is_workbook_path and not set(path) & set("*?[{"):
                _require_accepted(scan)
            return self._sheet_events(scan)

        raw_df = read_parquet(spark, path, "events")
        if "file_bytes" in raw_df.columns:
            return self._sheet_events(self._scan(raw_df))
        return clean_events(
            raw_df, self._adjusted(detect_layout(raw_df.columns)), self.date_formats
        )

    def _scan(self, workbooks: DataFrame) -> WorkbookScan:
        with_extras = not set(self.keep) <= {"workbook_id", "sheet_row"}
        layout = self._adjusted(SHEET_LAYOUT)
        spec = SheetSpec(
            self.sheet, layout, self.null_markers, self.date_formats, with_extras
        )
        return scan_workbooks(workbooks, spec).report(self.output_dir)

    def _sheet_events(self, scan: WorkbookScan) -> DataFrame:
        events = clean_events(scan.events, OWN_LAYOUT)
        extra_exprs = {
            name: f"get(extra_values, int(array_position(extra_names, {string_literal(name)})) - 1)"
            for name in self.keep
            if name not in events.columns
        }
        return assign(events, **extra_exprs)

    def _adjusted(self, layout: EventLayout) -> EventLayout:
        if self.required_columns is not None:
            layout = replace(layout, required=self.required_columns)
        if self.optional_columns is not None:
            layout = replace(layout, optional=self.optional_columns)
        return layout


def _require_accepted(scan: WorkbookScan) -> None:
    rejection = scan.refused.first()
    if rejection:
        raise DataQualityError(describe_rejection(rejection))
