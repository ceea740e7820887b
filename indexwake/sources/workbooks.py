"""Decode xlsx event workbooks in parallel into a single table of raw events.

A bad file never fails the job. Each workbook gets a validation result; only valid ones emit events.
"""

import logging
import math
import os
import posixpath
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from indexwake.errors import require_columns
from indexwake.functions.dates import DATE_FORMATS, parse_date
from indexwake.functions.sql import assign
from indexwake.limits import get_max_broadcast_bytes
from indexwake.scratch import checkpoint
from indexwake.sources.events import EVENT_COLUMNS, SHEET_LAYOUT, EventLayout
from indexwake.sources.files import (
    Location,
    join_path,
    load,
    get_fs_and_path,
    matching_paths,
    read_bytes,
)
from indexwake.sources.reports import MAX_LOGGED_EXAMPLES, save_report
from indexwake.sources.xlsx import Cell, Value, Workbook

log = logging.getLogger(__name__)

# Cell strings that are treated as null.
NULL_MARKERS = frozenset(
    {"", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None"}
)

WORKBOOK_PATTERN = "*.[xX][lL][sS][xXmM]"
REJECTED_WORKBOOKS_TABLE = "refused_workbooks.parquet"
EXTRA_COLUMNS = ("extra_names", "extra_values")

_ROWS_PER_BATCH = 10_000
_TEXT = ("string", pa.string())
_TEXTS = ("array<string>", pa.list_(pa.string()))
_VALIDATION_COLUMNS = {
    "status": _TEXT,
    "missing_columns": _TEXTS,
    "found_columns": _TEXTS,
    "has_optional_columns": ("boolean", pa.bool_()),
    "error": _TEXT,
}
# Dates stored as text stay in their original column; all other dates go to the mapped column.
_TYPED_DATES = {"ann_date": "typed_ann_date", "eff_date": "typed_eff_date"}
_DECODED_COLUMNS = {
    **_VALIDATION_COLUMNS,
    "sheet_row": ("int", pa.int32()),
    **dict.fromkeys(EVENT_COLUMNS, _TEXT),
    "trade_est_mm": ("double", pa.float64()),
    **dict.fromkeys(_TYPED_DATES.values(), ("timestamp_ntz", pa.timestamp("us"))),
    **dict.fromkeys(EXTRA_COLUMNS, _TEXTS),
}


@dataclass(frozen=True)
class SheetSpec:
    """Options for reading the events sheet, which is selected by name or tab index.

    ``with_extras`` also keeps additional columns that have a header, as name and value arrays.
    """

    sheet: str | int = 0
    layout: EventLayout = SHEET_LAYOUT
    null_markers: frozenset[str] = NULL_MARKERS
    date_formats: Sequence[str] = DATE_FORMATS
    with_extras: bool = False


@dataclass(frozen=True)
class WorkbookScan:
    """Decoded workbooks. ``decoded`` contains both validation results and event rows."""

    decoded: DataFrame
    spec: SheetSpec

    @property
    def events(self) -> DataFrame:
        """One typed row per non-empty sheet row in each workbook. Strings are not trimmed."""
        date_exprs = {
            name: f"coalesce({typed_col}, {parse_date(name, self.spec.date_formats)})"
            for name, typed_col in _TYPED_DATES.items()
        }
        extra_columns = EXTRA_COLUMNS if self.spec.with_extras else ()
        return (
            assign(self.decoded.filter("status IS NULL"), **date_exprs)
            .selectExpr("workbook_id", "sheet_row", *EVENT_COLUMNS, *extra_columns)
            .dropna(how="all", subset=EVENT_COLUMNS)
        )

    @property
    def verdicts(self) -> DataFrame:
        """One validation result per workbook.

        ``status`` is ``ok``, ``unreadable``, ``missing_sheet`` or ``missing_columns``.
        """
        return self.decoded.filter("status IS NOT NULL").select(
            "workbook_id", *_VALIDATION_COLUMNS
        )

    @property
    def refused(self) -> DataFrame:
        """Validation results for the rejected workbooks."""
        return self.verdicts.filter("status <> 'ok'").drop("has_optional_columns")

    def report(self, output_dir: Location | None = None) -> "WorkbookScan":
        """Save the rejection report and warn about rejected files and missing optional columns."""
        if incomplete_count := self.verdicts.filter(
            "status = 'ok' AND NOT has_optional_columns"
        ).count():
            log.warning("%d workbooks lack an optional column", incomplete_count)
        rejections = save_report(
            self.refused, output_dir, REJECTED_WORKBOOKS_TABLE, count="count(*)"
        )
        if count := rejections.totals["count"]:
            for row in rejections.rows.orderBy("workbook_id").take(MAX_LOGGED_EXAMPLES):
                log.warning("%s", describe_rejection(row))
            log.warning(
                "%d workbooks were refused; all are listed in %s",
                count,
                rejections.path,
            )
        return self


def read_workbook_files(spark: SparkSession, path: Location) -> DataFrame:
    """Read xlsx files from a file path, directory or glob, using each URI as ``workbook_id``.

    Spark skips empty files and hidden files (names starting with ``_`` or ``.``). These get a row
    with null ``file_bytes``, so they are rejected like any other unreadable file. A hidden workbook
    is still read if ``path`` points directly to it and it is small enough to broadcast.
    """
    if hidden_workbook := _read_hidden_workbook(spark, os.fspath(path)):
        return spark.createDataFrame(
            [hidden_workbook], "workbook_id string, file_bytes binary"
        )
    reader = spark.read.format("binaryFile").option("pathGlobFilter", WORKBOOK_PATTERN)
    files_df = load(reader, path, "events")
    loaded_df = files_df.selectExpr(
        "input_file_name() AS workbook_id", "content AS file_bytes"
    )

    # Keep the file names in the JVM, where Spark's file index already holds them.
    names = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files_df._jdf.inputFiles()
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    listed_df = DataFrame(
        spark._jsparkSession.createDataset(names, encoder).toDF(), spark
    )
    skipped_df = listed_df.toDF("workbook_id").subtract(loaded_df.drop("file_bytes"))
    if hidden_paths := _list_hidden_workbooks(spark, os.fspath(path)):
        skipped_df = skipped_df.union(spark.createDataFrame(hidden_paths, "string"))
    return loaded_df.unionByName(skipped_df, allowMissingColumns=True)


def _read_hidden_workbook(spark: SparkSession, path: str) -> tuple[str, bytes] | None:
    fs, file_path = get_fs_and_path(spark, path)
    if not (file_path.getName().startswith(("_", ".")) and fs.isFile(file_path)):
        return None
    status = fs.getFileStatus(file_path)
    if status.getLen() > get_max_broadcast_bytes(spark):
        return None
    return status.getPath().toUri().toString(), read_bytes(spark, path)


def _list_hidden_workbooks(spark: SparkSession, path: str) -> list[str]:
    hidden_pattern = f"[_.]{WORKBOOK_PATTERN}"
    parent_dir, name = posixpath.split(path.rstrip("/"))
    matches_name = spark._jvm.org.apache.hadoop.fs.GlobPattern(name).matches
    siblings = matching_paths(spark, posixpath.join(parent_dir, hidden_pattern))
    matched_paths = [
        sibling for sibling in siblings if matches_name(posixpath.basename(sibling))
    ]
    return matched_paths + matching_paths(spark, join_path(path, hidden_pattern))


def describe_rejection(rejection: Row) -> str:
    """Format a row of :attr:`WorkbookScan.refused` as a human-readable message."""
    message = f"Refused workbook {rejection.workbook_id} as {rejection.status}"
    if rejection.missing_columns:
        return f"{message}. Missing: {rejection.missing_columns}. Found: {rejection.found_columns}"
    return f"{message}. {rejection.error}" if rejection.error else message


def scan_workbooks(
    workbooks_df: DataFrame, spec: SheetSpec = SheetSpec()
) -> WorkbookScan:
    """Decode each file in a DataFrame of ``workbook_id`` and ``file_bytes`` exactly once."""
    require_columns(workbooks_df, ["workbook_id", "file_bytes"], "the workbooks")
    files_df = workbooks_df.select("workbook_id", "file_bytes")
    # Decoding is far more expensive than reading, so repartition small inputs to use all cores.
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    if files_df.rdd.getNumPartitions() < parallelism:
        files_df = files_df.repartition(parallelism, "workbook_id")
    columns = [f"{name} {sql_type}" for name, (sql_type, _) in _DECODED_COLUMNS.items()]
    schema = ", ".join(
        [f"workbook_id {dict(files_df.dtypes)['workbook_id']}", *columns]
    )
    return WorkbookScan(
        checkpoint(files_df.mapInArrow(partial(_decode_files, spec), schema)), spec
    )


def _decode_files(
    spec: SheetSpec, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    columns = [(name, arrow_type) for name, (_, arrow_type) in _DECODED_COLUMNS.items()]
    for batch in batches:
        schema = pa.schema([batch.schema.field("workbook_id"), *columns])
        records = (
            {"workbook_id": workbook_id.as_py(), **record}
            for workbook_id, content in zip(*batch.columns)
            for record in _decode_file(content.as_py(), spec)
        )
        while chunk := list(islice(records, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema)


def _decode_file(content: bytes | None, spec: SheetSpec) -> list[dict]:
    """Return a file's validation result and events. Any decoding error discards all its events."""
    if not content:
        error = (
            "It has no content, or a name that begins with _ or . hides it from Spark"
        )
        return [{"status": "unreadable", "error": error}]
    try:
        return list(_iter_records(Workbook(content), spec))
    except Exception as error:
        # Each codec and parser raises its own exceptions, and one bad file must not fail the job.
        return [{"status": "unreadable", "error": ascii(error)}]


def _iter_records(workbook: Workbook, spec: SheetSpec) -> Iterator[dict]:
    sheet_part = workbook.find_sheet(spec.sheet)
    if sheet_part is None:
        yield {"status": "missing_sheet"}
        return

    rows = workbook.rows(sheet_part)
    row_number, cells = next(rows, (1, {}))
    header_cells = {
        idx: cells[idx]
        for idx in sorted(cells)
        if row_number == 1 and cells[idx].value != ""
    }
    header = [(idx, _as_text(cell.value)) for idx, cell in header_cells.items()]
    found_columns = [name for _, name in header]
    missing_columns = [
        name for name in spec.layout.required if name not in found_columns
    ]
    yield {
        "status": "missing_columns" if missing_columns else "ok",
        "missing_columns": missing_columns,
        "found_columns": found_columns,
        "has_optional_columns": all(
            name in found_columns for name in spec.layout.optional
        ),
    }

    column_mapping = {} if missing_columns else spec.layout.columns
    column_indices = {
        column_mapping[name]: idx
        for idx, name in reversed(header)
        if name in column_mapping
    }
    extra_columns = _find_extra_columns(header_cells, spec) if spec.with_extras else {}
    for row_number, cells in rows:
        event = dict(
            _convert_cell_value(column, cells[idx].value, workbook)
            for column, idx in column_indices.items()
            if idx in cells and cells[idx].value not in spec.null_markers
        )
        if event:
            values = [
                _format_extra_cell(cells.get(idx), spec)
                for idx in extra_columns.values()
            ]
            yield {
                "sheet_row": row_number,
                **event,
                "extra_names": [*extra_columns],
                "extra_values": values,
            }


def _find_extra_columns(
    header_cells: dict[int, Cell], spec: SheetSpec
) -> dict[str, int]:
    """Map each header that is not in the layout to the column number of its first occurrence."""
    extra_columns = {}
    for idx, cell in header_cells.items():
        name = _format_extra_cell(cell, spec)
        if name is not None and name not in spec.layout.columns:
            extra_columns.setdefault(name, idx)
    return extra_columns


def _format_extra_cell(cell: Cell | None, spec: SheetSpec) -> str | None:
    """Return a cell's raw text, formatting whole numbers as plain integers."""
    if cell is None or cell.text in spec.null_markers:
        return None
    if isinstance(cell.value, float) and cell.value.is_integer():
        exact_value = Decimal(cell.text)
        return str(int(exact_value)) if exact_value == int(exact_value) else cell.text
    return cell.text


def _convert_cell_value(
    column: str, value: Value, workbook: Workbook
) -> tuple[str, Value]:
    """Return the target column and converted value. Spark validates and parses text dates later."""
    if column == "trade_est_mm":
        return column, (
            value if isinstance(value, float) and math.isfinite(value) else None
        )
    if column in _TYPED_DATES and isinstance(value, float):
        return _TYPED_DATES[column], workbook.serial_to_datetime(value)
    if column in _TYPED_DATES and isinstance(value, datetime):
        return _TYPED_DATES[column], value.replace(microsecond=0)
    return column, _as_text(value)


def _as_text(value: Value) -> str | None:
    if isinstance(value, datetime):
        return value.isoformat(sep=" ", timespec="seconds")
    if isinstance(value, float):
        return str(int(value)) if value.is_integer() else repr(value)
    return value
