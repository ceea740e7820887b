"""Tests for looking up surrounding rows when the anchor table is too large to broadcast."""

from indexwake import limits
from indexwake.operators.series import add_surrounding_rows
from tests.builders import index_rows_by
from tests.metrics import shuffled_bytes

START = "timestamp_ntz'2020-01-01'"
SERIES_ROWS = 20 * 400


def get_rows_around_anchors(spark, symbol_expr: str):
    series = spark.range(SERIES_ROWS).selectExpr(
        "string(id % 20) AS symbol",
        f"{START} + make_dt_interval(id DIV 20) AS date",
        "id AS value",
    )
    anchors = spark.range(400).selectExpr(
        "id",
        f"string({symbol_expr}) AS ticker",
        f"{START} + make_dt_interval(nullif(id, 7)) AS time",
    )
    return add_surrounding_rows(anchors, series, "ticker", "time", before=60, after=2)


def test_overlapping_pages_are_not_shuffled(cramped):
    assert (
        shuffled_bytes(lambda: get_rows_around_anchors(cramped, "id % 20"))
        < 60 * SERIES_ROWS
    )


def test_skewed_unknown_and_null_anchors_match_with_and_without_broadcast(spark):
    session = spark.newSession()
    session.conf.set(limits.BROADCAST_BYTES_KEY, "1000")
    session.conf.set(limits.ROWS_PER_TASK_KEY, "100")
    symbol_expr = "IF(id % 2 = 0, 0, nullif(id % 23, 22))"
    assert index_rows_by(
        get_rows_around_anchors(session, symbol_expr), "id"
    ) == index_rows_by(get_rows_around_anchors(spark, symbol_expr), "id")
