"""Helpers for building small test inputs and collecting results."""

import io
import zipfile
from datetime import datetime
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

parse_datetime = datetime.fromisoformat

HEADER = [
    "ANN DATE AFTER CLOSE",
    "EFF DATE MORNING OF",
    "add",
    "del",
    "type",
    "TRADE EST MM",
]

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples. Timestamps may be given as ISO 8601 strings."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    timestamp_cols = [
        field.name for field in arrow_schema if pa.types.is_timestamp(field.type)
    ]
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    for record in records:
        record.update(
            {
                name: parse_datetime(record[name])
                for name in timestamp_cols
                if isinstance(record[name], str)
            }
        )
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), spark_schema
    )


def make_bars(spark: SparkSession, *rows) -> DataFrame:
    """Create cleaned bars from (symbol, date, open, close) tuples, with sequential IDs."""
    schema = (
        "bar_id bigint, symbol string, date timestamp_ntz, open double, close double"
    )
    return table(spark, schema, [(bar_id, *row) for bar_id, row in enumerate(rows)])


def make_actions(spark: SparkSession, *rows) -> DataFrame:
    """Create classified additions from (ticker, ann_date, eff_date) tuples, with sequential IDs."""
    schema = (
        "event_id bigint, action string, classification string, ticker string, "
        "ann_date timestamp_ntz, eff_date timestamp_ntz"
    )
    return table(
        spark, schema, [(i, "add", "adhoc_add", *row) for i, row in enumerate(rows)]
    )


def tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    collected = [
        tuple(row) for row in (rows.select(*columns) if columns else rows).collect()
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def index_rows_by(rows: DataFrame, key_col: str) -> dict:
    """Collect rows into a dict keyed by a unique column."""
    collected = rows.collect()
    rows_by_key = {row[key_col]: row for row in collected}
    assert len(rows_by_key) == len(collected)
    return rows_by_key


class RawXmlCell(str):
    """A cell's attributes and content as raw XML, such as ``t="e"><v>#N/A</v>``."""


def make_workbook(
    sheets: dict[str, list], shared_strings: str = "", from_1904: bool = False
) -> bytes:
    """Build an XLSX file. ``None`` skips a row or cell. Sheet files are numbered in reverse."""
    sheet_paths = {
        name: f"worksheets/sheet{len(sheets) - i}.xml" for i, name in enumerate(sheets)
    }
    tabs_xml = "".join(
        f'<sheet name={quoteattr(tab)} r:id="link{i}"/>' for i, tab in enumerate(sheets)
    )
    relationships = [("worksheet", path) for path in sheet_paths.values()] + [
        ("sharedStrings", "/xl/texts.xml")
    ]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(
            "_rels/.rels", _relationships_xml([("officeDocument", "xl/workbook.xml")])
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", _relationships_xml(relationships)
        )
        archive.writestr("xl/texts.xml", f"<sst {_MAIN_XMLNS}>{shared_strings}</sst>")
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{from_1904:d}"/>'
            f"<sheets>{tabs_xml}</sheets></workbook>",
        )
        for name, rows in sheets.items():
            rows_xml = "".join(
                _row_xml(i, cells)
                for i, cells in enumerate(rows, 1)
                if cells is not None
            )
            sheet_xml = f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
            archive.writestr(f"xl/{sheet_paths[name]}", sheet_xml)
    return buffer.getvalue()


def _relationships_xml(targets: list[tuple[str, str]]) -> str:
    elements = "".join(
        f'<Relationship Id="link{i}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for i, (rel_type, target) in enumerate(targets)
    )
    return f"<Relationships>{elements}</Relationships>"


def _row_xml(row_number: int, cells: list) -> str:
    def serialize_cell(cell) -> str:
        if isinstance(cell, RawXmlCell):
            return cell
        if isinstance(cell, str):
            return f't="inlineStr"><is><t>{escape(cell)}</t></is>'
        return f"><v>{cell}</v>"

    elements = [
        f'<c r="{"A" * (i // 26)}{chr(ord("A") + i % 26)}{row_number}" {serialize_cell(cell)}</c>'
        for i, cell in enumerate(cells)
        if cell is not None
    ]
    return f'<row r="{row_number}">{"".join(elements)}</row>'
