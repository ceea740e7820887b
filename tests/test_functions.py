import random
import re
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from indexwake.functions.dates import (
    DATE_FORMATS,
    parse_date,
    parse_date_columns,
    seconds_between,
    count_weekdays,
)
from indexwake.functions.numbers import correlation, finite, holding_return, sample_std
from indexwake.functions.text import (
    WHITE_SPACE,
    clean_action,
    clean_category,
    clean_symbol,
)
from tests.builders import parse_datetime, table


def evaluate_on_values(spark, build_expr, data_type, values) -> list:
    df = table(spark, f"x {data_type}", [(value,) for value in values])
    return [row[0] for row in df.selectExpr(build_expr("x")).collect()]


def test_clean_symbol_trims_only_unicode_whitespace(spark):
    cases = {
        f"{WHITE_SPACE}ab c{WHITE_SPACE}": "AB C",
        "brk.b\u00a0": "BRK.B",
        "\u200bx": "\u200bX",
        "straße": "STRASSE",
        "~a~": "~A~",
        WHITE_SPACE: "",
        None: None,
    }
    assert evaluate_on_values(spark, clean_symbol, "string", cases) == list(
        cases.values()
    )


def test_clean_symbol_accepts_numeric_input(spark):
    assert evaluate_on_values(spark, clean_symbol, "int", [7203]) == ["7203"]


def test_clean_category_never_returns_null(spark):
    assert evaluate_on_values(
        spark, clean_category, "string", [" RÉVISION\t", None]
    ) == ["révision", ""]


def test_clean_action_normalizes_aliases(spark):
    aliases = ["Addition", "add", " DROP", "delete", "deletion", "hold", None]
    expected = ["add", "add", "del", "del", "del", "hold", ""]
    assert evaluate_on_values(spark, clean_action, "string", aliases) == expected


def test_parse_date_handles_default_formats_in_any_time_zone(strained):
    cases = {
        "2020-02-29": parse_datetime("2020-02-29"),
        "\u00a006/01/2020\n": parse_datetime("2020-06-01"),
        "2022-03-13 02:30:00": parse_datetime("2022-03-13 02:30"),
        "0001-01-01": parse_datetime("0001-01-01"),
        "1582-10-10": parse_datetime("1582-10-10"),
        "9999-12-31 23:59:59": parse_datetime("9999-12-31 23:59:59"),
    }
    assert evaluate_on_values(strained, parse_date, "string", cases) == list(
        cases.values()
    )


def test_parse_date_returns_null_for_invalid_strings(spark):
    invalid = [
        "2021-02-29",
        "2020-6-1",
        "6/1/2020",
        "44197",
        "2020-06-01T00:00:00",
        "13/01/2020",
    ]
    invalid += [
        "2020-06-01 24:00:00",
        "2020-06-01 10:00",
        "0000-01-01",
        "２０２０-06-01",
        "",
        None,
    ]
    assert evaluate_on_values(spark, parse_date, "string", invalid) == [None] * len(
        invalid
    )


def test_parse_date_matches_python_on_fuzzed_input(spark):
    formats = {
        "%Y-%m-%d": "9999-99-99",
        "%Y-%m-%d %H:%M:%S": "9999-99-99 99:99:99",
        "%m/%d/%Y": "99/99/9999",
    }
    rng, samples = random.Random(1), []
    for _ in range(60_000):
        characters = list(
            parse_datetime("2020-02-19 10:20:30").strftime(rng.choice(list(formats)))
        )
        for index in rng.sample(range(len(characters)), rng.choice([1, 2, 3])):
            characters[index] = rng.choice([*"00129-+:/.TZ \t\x00\x7f\u00a0", "", "0 "])
        samples.append("".join(characters))

    def parse_strict(text: str) -> datetime | None:
        mask = re.sub("[0-9]", "9", text)
        try:
            return datetime.strptime(
                text, next(f for f in formats if formats[f] == mask)
            )
        except (StopIteration, ValueError):
            return None

    expected = [parse_strict(text.strip(WHITE_SPACE)) for text in samples]
    assert evaluate_on_values(spark, parse_date, "string", samples) == expected


def test_converts_date_and_epoch_nanosecond_columns(spark):
    df = table(
        spark, "day date, nanos bigint", [(date(2020, 6, 1), 1_591_027_200_000_001_999)]
    )
    converted = parse_date_columns(df, "day", "nanos").first()
    assert converted == (
        parse_datetime("2020-06-01"),
        parse_datetime("2020-06-01 16:00:00.000001"),
    )


def test_custom_date_formats_are_as_strict_as_defaults(spark):
    cases = {
        " 2020-06-01T16:00:00\u00a0": parse_datetime("2020-06-01 16:00"),
        "6/1/2020": parse_datetime("2020-06-01"),
        "06/01/2020": parse_datetime("2020-06-01"),
        "1.6.2020 9:30": parse_datetime("2020-06-01 09:30"),
        **dict.fromkeys(["2/30/2020", "6/1/20", "6/1/0000", "2020-06-01T24:00:00"]),
        "1x6x2020 9:30": None,
    }
    formats = (*DATE_FORMATS, "yyyy-MM-ddTHH:mm:ss", "M/d/yyyy", "d.M.yyyy H:mm")
    assert evaluate_on_values(
        spark, lambda x: parse_date(x, formats), "string", cases
    ) == list(cases.values())
    day_first = evaluate_on_values(
        spark, lambda x: parse_date(x, ["dd/MM/yyyy"]), "string", cases
    )
    assert day_first[:3] == [None, None, parse_datetime("2020-01-06")]
    with pytest.raises(ValueError, match="needs a year"):
        parse_date("x", ["MM/dd"])


def test_zoned_timestamps_use_utc_regardless_of_session_time_zone(strained):
    df = strained.sql("SELECT timestamp'2020-06-01 00:00:00.5Z' AS date")
    assert parse_date_columns(df, "date").first().date == parse_datetime(
        "2020-06-01 00:00:00.5"
    )


def test_seconds_between_ignores_dst_transitions(strained):
    schema = "a timestamp_ntz, b timestamp_ntz"
    df = table(strained, schema, [("2022-03-13 01:30", "2022-03-13 03:30:00.25")])
    assert df.selectExpr(seconds_between("a", "b")).first()[0] == 7200.25


def test_count_weekdays_matches_numpy(spark):
    days = [date(1969, 12, 20) + timedelta(offset) for offset in range(25)]
    date_ranges = [(start, end) for start in days for end in days if start <= end]
    counts_df = table(spark, "a date, b date", date_ranges).selectExpr(
        count_weekdays("a", "b")
    )
    expected = [
        np.busday_count(start, end + timedelta(1)) for start, end in date_ranges
    ]
    assert [row[0] for row in counts_df.collect()] == expected


def test_finite_replaces_nan_and_infinity_with_null(spark):
    values = [float("nan"), float("inf"), -float("inf"), None, 0.0, -2.0]
    assert evaluate_on_values(spark, finite, "double", values) == [
        None,
        None,
        None,
        None,
        0.0,
        -2.0,
    ]


def test_holding_return_is_null_for_zero_entry_or_exit_price(spark):
    prices = table(
        spark, "a double, b double", [(100, 110), (0, 5), (5, 0), (None, 5), (-4, 2)]
    )
    returns = [row[0] for row in prices.selectExpr(holding_return("a", "b")).collect()]
    assert returns == [pytest.approx(0.1), None, None, None, -1.5]


def test_constant_column_has_exactly_zero_std_and_null_correlation(spark):
    df = spark.range(0, 1001, numPartitions=7).selectExpr(
        "0.1D + 0 * id AS x", "id AS y"
    )
    assert df.selectExpr(sample_std("x"), correlation("x", "y")).first() == (0.0, None)
