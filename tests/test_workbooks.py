"""Round-trip tests for workbook ingestion, including deliberately corrupted files."""

import io
import random
import zipfile
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from indexwake import DataQualityError, EventLoader
from indexwake.plans import backfills, loading, quality, sql, studies
from indexwake.quality.workbooks import validate_workbooks
from indexwake.sources.events import LANDED_LAYOUT
from indexwake.sources.workbooks import (
    NULL_MARKERS,
    REJECTED_WORKBOOKS_TABLE,
    SheetSpec,
    scan_workbooks,
)
from tests.builders import (
    HEADER,
    RawXmlCell,
    parse_datetime,
    table,
    tuples,
    make_workbook,
)
from tests.comparison import assert_same_rows, run_sql

EVENT = ["2020-06-01", "06/10/2020", "aaa", "bbb", "adhoc", 1.5]


def scan(spark, *files, spec=SheetSpec()):
    workbooks_df = table(
        spark, "workbook_id bigint, file_bytes binary", enumerate(files)
    )
    return scan_workbooks(workbooks_df, spec)


def edit_workbook_part(content: bytes, part_name: str, edit) -> bytes:
    edited = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as source, zipfile.ZipFile(
        edited, "w"
    ) as target:
        for part in source.namelist():
            target.writestr(
                part,
                edit(source.read(part)) if part == part_name else source.read(part),
            )
    return edited.getvalue()


def test_parses_all_cell_types(spark):
    shared_strings = "<si><t> x </t></si><si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></si>"
    plain_text = RawXmlCell('t="s"><v>0</v>')
    rich_text = RawXmlCell('t="s"><v>1</v>')
    formula, error = RawXmlCell('t="str"><f>A1</f><v>a_x000D_</v>'), RawXmlCell(
        't="e"><v>#REF!</v>'
    )
    rows = [
        HEADER,
        [
            43983,
            43992.6666666,
            plain_text,
            rich_text,
            formula,
            RawXmlCell("><f>1+1</f><v>2</v>"),
        ],
        None,
        [" 06/01/2020 ", "soon", 7203, 1.5, RawXmlCell('t="b"><v>1</v>'), "12"],
        [
            RawXmlCell('t="d"><v>2020-06-01T09:30:00Z</v>'),
            1e30,
            "NA",
            "na",
            error,
            RawXmlCell(">"),
        ],
        ["junk", "", "n/a", None, error, "text"],
    ]
    assert tuples(
        scan(spark, make_workbook({"Events": rows}, shared_strings)).events.drop(
            "workbook_id"
        )
    ) == [
        (
            2,
            parse_datetime("2020-06-01"),
            parse_datetime("2020-06-10 16:00"),
            " x ",
            "rich",
            "a\r",
            2.0,
        ),
        (4, parse_datetime("2020-06-01"), None, "7203", "1.5", "TRUE", None),
        (5, parse_datetime("2020-06-01 09:30"), None, None, "na", None, None),
    ]


def test_random_events_round_trip_in_any_column_order(spark):
    rng, files, expected = random.Random(1), [], []
    for workbook_id in range(25):
        from_1904 = rng.random() < 0.5
        epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)
        col_indices = rng.sample(range(40), len(HEADER))
        rows = [HEADER]
        for sheet_row in range(2, rng.randrange(2, 12)):
            dates = [
                parse_datetime("2019-01-01") + timedelta(seconds=rng.randrange(10**8))
                for _ in range(2)
            ]
            texts = ["".join(rng.choices('aÉ <&">\t😀', k=4)) for _ in range(3)]
            estimate = rng.uniform(-5, 500)
            date_cells = [
                rng.choice([str(date), (date - epoch) / timedelta(1)]) for date in dates
            ]
            rows.append([*date_cells, *texts, estimate])
            expected.append((workbook_id, sheet_row, *dates, *texts, estimate))
        sparse_rows = [
            [dict(zip(col_indices, row)).get(col_index) for col_index in range(40)]
            for row in rows
        ]
        files.append(
            make_workbook({"Z": sparse_rows, "A": [HEADER, EVENT]}, from_1904=from_1904)
        )
    assert tuples(scan(spark, *files).events) == expected


def test_duplicate_headers_use_leftmost_column(spark):
    content = make_workbook({"Events": [[*HEADER, "add"], [*EVENT, "zzz"]]})
    assert tuples(scan(spark, content).events, "add_ticker") == [("aaa",)]


def test_null_markers_are_configurable(spark):
    content = make_workbook({"Events": [HEADER, [*EVENT[:2], "NA"]]})
    events_df = scan(
        spark, content, spec=SheetSpec(null_markers=NULL_MARKERS - {"NA"})
    ).events
    assert tuples(events_df, "add_ticker") == [("NA",)]


@pytest.mark.parametrize(
    "sheet, found", [("Pending", 1), (1, 1), ("pending", 0), (2, 0)]
)
def test_selects_sheet_by_exact_name_or_index(spark, caplog, sheet, found):
    content = make_workbook({"Cover": [], "Pending": [HEADER, EVENT]})
    with_corrupt_cover = edit_workbook_part(
        content, "xl/worksheets/sheet2.xml", lambda part: part[:20]
    )
    assert (
        scan(spark, with_corrupt_cover, spec=SheetSpec(sheet)).report().events.count()
        == found
    )
    assert ("missing_sheet" in caplog.text) != bool(found)


def test_invalid_workbooks_are_reported_without_failing_scan(spark, caplog):
    valid_workbook = make_workbook(
        {"Events": [HEADER, EVENT, ["TBD", *EVENT[1:]], [*EVENT[:3], " "]]}
    )
    files = [
        valid_workbook,
        make_workbook({"Events": [HEADER[:5]]}),
        make_workbook({"Events": [["Add", None, 5, *HEADER[:2], "type "], EVENT]}),
        make_workbook({"Events": [None, HEADER, EVENT]}),
        None,
        b"add,del",
        valid_workbook[:-40],
        edit_workbook_part(
            valid_workbook, "xl/worksheets/sheet1.xml", lambda part: part[:-30]
        ),
    ]
    scan_result = scan(spark, *files).report()
    found_columns = ["Add", "5", *HEADER[:2], "type "]
    assert tuples(validate_workbooks(scan_result)) == [
        (0, "ok", [], HEADER, True, 3, 1, 3),
        (1, "ok", [], HEADER[:5], False, 0, 0, 0),
        (
            2,
            "missing_columns",
            ["add", "del", "type"],
            found_columns,
            False,
            None,
            None,
            None,
        ),
        (3, "missing_columns", HEADER[:5], [], False, None, None, None),
        *[(workbook_id, "unreadable", *[None] * 6) for workbook_id in range(4, 8)],
    ]
    assert set(tuples(scan_result.events, "workbook_id")) == {(0,)}
    assert caplog.text.count("Refused workbook") == 6
    assert "1 workbooks lack an optional column" in caplog.text


def test_scan_tolerates_random_archive_and_part_corruption(spark):
    rng = random.Random(2)
    valid_workbook = make_workbook({"Events": [HEADER, EVENT, [43983, 43990.5, 7203]]})

    def corrupt_bytes(content: bytes) -> bytes:
        offset = rng.randrange(len(content))
        replacement = rng.choice([rng.randbytes(1), b"\xff\xff", b"9" * 12, b"-", b""])
        return (
            content[:offset]
            + replacement
            + content[offset + rng.choice([0, 1, len(replacement)]) :]
        )

    parts = zipfile.ZipFile(io.BytesIO(valid_workbook)).namelist()
    files = [corrupt_bytes(valid_workbook) for _ in range(2_000)]
    files += [
        edit_workbook_part(valid_workbook, rng.choice(parts), corrupt_bytes)
        for _ in range(2_000)
    ]
    status_counts = Counter(
        status for (status,) in tuples(scan(spark, *files).verdicts, "status")
    )
    assert (
        status_counts.total() == len(files)
        and status_counts["ok"]
        and status_counts["unreadable"]
    )


def test_corrupt_lzma_member_is_rejected_with_error_details(spark):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_LZMA) as archive:
        archive.writestr("_rels/.rels", "<Relationships/>" * 50)
    content = buffer.getvalue()
    offset = content.index(b"_rels/.rels") + len("_rels/.rels") + 9
    corrupted = content[:offset] + b"\xff" * 8 + content[offset + 8 :]
    (rejection,) = scan(
        spark, corrupted, make_workbook({"Events": [HEADER, EVENT]})
    ).refused.collect()
    assert rejection.status == "unreadable" and "LZMAError" in rejection.error


@pytest.mark.parametrize("refusals", [0, 30])
def test_report_writes_all_rejections(spark, tmp_path, refusals):
    scan(spark, make_workbook({"Events": [HEADER]}), *[b""] * refusals).report(tmp_path)
    assert pq.read_table(tmp_path / REJECTED_WORKBOOKS_TABLE).num_rows == refusals


def test_hidden_file_is_rejected_unless_small_and_loaded_by_explicit_path(
    spark, strained, tmp_path, caplog
):
    for name in ("_x.xlsx", "y.xlsx"):
        (tmp_path / name).write_bytes(make_workbook({"Events": [HEADER, EVENT]}))
    for path in (tmp_path, tmp_path / "*.xlsx", tmp_path / "y*.xlsx"):
        assert EventLoader()(spark, path).count() == 2
    assert caplog.text.count("_x.xlsx as unreadable") == 2
    assert EventLoader()(spark, tmp_path / "_x.xlsx").count() == 2
    with pytest.raises(DataQualityError, match="hides it"):
        EventLoader()(strained, tmp_path / "_x.xlsx")


def test_extra_columns_preserve_raw_values_and_can_be_retained(spark, tmp_path):
    extra_columns = {
        "remark": " two\nlines ",
        "Add": RawXmlCell("><v>1.50</v>"),
        2024: RawXmlCell("><v>12345678901234567890</v>"),
        "N/A": "lost with its header",
        "add": "zzz",
        "flag": RawXmlCell('t="b"><v>1</v>'),
        "index.code": "null",
    }
    sheet = [
        [*HEADER, *extra_columns, "remark"],
        [*EVENT, *extra_columns.values(), "repeated"],
    ]
    files = [
        make_workbook({"Events": sheet}),
        make_workbook({"Events": [HEADER, EVENT[:3]]}),
        b"",
    ]
    path = tmp_path / "event_workbooks.parquet"
    pq.write_table(pa.table({"workbook_id": [1, 2, 3], "file_bytes": files}), path)

    expected_names = ["remark", "Add", "2024", "flag", "index.code"]
    expected_values = [" two\nlines ", "1.50", "12345678901234567890", "1", None]
    assert tuples(loading.workbook_extra_columns(spark, str(tmp_path))) == [
        (1, 2, "add", "AAA", expected_names, expected_values),
        (1, 2, "del", "BBB", expected_names, expected_values),
        (2, 2, "add", "AAA", [], []),
    ]
    additions_df = EventLoader(keep=["2024", "index.code"])(spark, path).filter(
        "action = 'add'"
    )
    assert tuples(additions_df, "2024", "`index.code`") == [
        (None, None),
        (expected_values[2], None),
    ]


def test_loads_from_file_directory_or_glob(spark, tmp_path, caplog):
    for name in ("first quarter.xlsx", "SECOND.XLSX"):
        (tmp_path / name).write_bytes(make_workbook({"Events": [HEADER, EVENT]}))
    (tmp_path / "wrong.xlsx").write_bytes(make_workbook({"Events": [HEADER[1:]]}))
    (tmp_path / "empty.xlsx").touch()
    (tmp_path / "notes.txt").write_text("not a workbook")

    loader = EventLoader()
    assert loader(spark, tmp_path / "first quarter.xlsx").count() == 2
    assert loader(spark, tmp_path / "*.xlsx").count() == 2
    caplog.clear()
    assert loader(spark, tmp_path).count() == 4
    assert (
        caplog.text.count("Refused") == 2 and "empty.xlsx as unreadable" in caplog.text
    )
    with pytest.raises(DataQualityError, match=r"Missing: \['ANN DATE AFTER CLOSE'\]"):
        loader(spark, tmp_path / "wrong.xlsx")


def test_workbook_jobs_match_event_study_on_equivalent_landed_table(
    spark, tiny_market, tmp_path
):
    scanned_df = loading.workbook_scan(spark, tiny_market)
    landed_df = scanned_df.toDF(
        "workbook_id", "sheet_row", *LANDED_LAYOUT.columns
    ).selectExpr(
        "*", "0 AS event_id", "'' AS index_code", "ann_date_after_close AS received_at"
    )
    string_casts = {
        name: landed_df[name].cast("string") for name in list(LANDED_LAYOUT.columns)[:2]
    }
    pq.write_table(
        landed_df.withColumns(string_casts).toArrow(), tmp_path / "index_events.parquet"
    )
    (tmp_path / "daily_bars.parquet").symlink_to(
        Path(tiny_market) / "daily_bars.parquet"
    )

    study_table = studies.event_study(spark, tiny_market).toArrow()
    assert_same_rows(
        study_table, run_sql(sql.get_job_sql("event_study_no_summary"), tmp_path)
    )

    streamed_df = backfills.stream_workbook_ingest(spark, tiny_market).drop(
        "workbook_id", "sheet_row"
    )
    assert_same_rows(streamed_df.toArrow(), study_table.select(streamed_df.columns))

    report_df = quality.workbook_validation(spark, tiny_market)
    totals = report_df.selectExpr("sum(row_count)", "sum(action_count)").first()
    assert totals == (scanned_df.count(), study_table.num_rows)


def test_named_sheet_job_preserves_action_lineage(spark, tmp_path):
    files = [
        make_workbook({"Done": [HEADER, EVENT], "Pending": [HEADER, None, EVENT[:3]]}),
        b"",
    ]
    workbooks_table = pa.table({"workbook_id": [7, 8], "file_bytes": files})
    pq.write_table(workbooks_table, tmp_path / "event_workbooks.parquet")
    assert tuples(loading.workbook_named_sheet_load(spark, str(tmp_path))) == [
        (
            7,
            3,
            parse_datetime("2020-06-01"),
            parse_datetime("2020-06-10"),
            "AAA",
            "add",
            "",
            None,
        )
    ]
