"""Date parsing and arithmetic. All dates are ``timestamp_ntz``, and time of day is significant."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, LongType, TimestampNTZType, TimestampType

from indexwake.functions.sql import (
    assign,
    prevent_filter_pushdown,
    quoted,
    string_literal,
)
from indexwake.functions.text import byte_at, trim_whitespace

DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "MM/dd/yyyy")

_ISO_DATE_PATTERN = r"r'\A(?!0000)\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d)?\z'"
_US_DATE_PATTERN = r"r'\A(\d\d)/(\d\d)/(\d{4})\z'"

_FORMAT_FIELD_PATTERN = re.compile("(yyyy|MM?|dd?|HH?|mm|ss)")
_DIGIT_PATTERNS_BY_WIDTH = {1: r"(\d\d?)", 2: r"(\d\d)", 4: r"((?!0000)\d{4})"}


def parse_date(text: str, formats: Sequence[str] = DATE_FORMATS) -> str:
    """Trim and parse ``text``, returning null unless it is a valid date in one of the ``formats``.

    A format must contain ``yyyy``, ``MM`` and ``dd``, and may contain ``HH``, ``mm`` and ``ss``. A
    single ``M``, ``d`` or ``H`` matches one or two digits. Other characters match literally.

    The format is validated first because a plain cast is too lenient: it reads ``44197`` as a year.
    """
    if not formats:
        raise ValueError("At least one date format is needed")
    if tuple(formats[: len(DATE_FORMATS)]) == DATE_FORMATS:
        iso_exprs = [
            _default_formats_to_iso(text),
            *(_format_to_iso(text, fmt) for fmt in formats[len(DATE_FORMATS) :]),
        ]
    else:
        iso_exprs = [_format_to_iso(text, fmt) for fmt in formats]
    return f"coalesce({', '.join(f'try_cast({iso} AS timestamp_ntz)' for iso in iso_exprs)})"


def _default_formats_to_iso(text: str) -> str:
    """Convert to ISO format like :func:`_format_to_iso`, but for all ``DATE_FORMATS`` at once.

    Nearly all values are ``yyyy-MM-dd`` dates, which a few byte comparisons detect faster than a
    regex. The cast then validates their digits.
    """
    first_dash, second_dash, last_byte = (
        byte_at(text, position) for position in (5, 8, 10)
    )
    is_date_only = (
        f"octet_length({text}) = 10 AND {text} >= '0001' AND {first_dash} = binary('-') "
        f"AND {second_dash} = binary('-') AND {last_byte} >= binary('0') AND {last_byte} <= binary('9')"
    )
    is_iso = f"{is_date_only} OR {text} RLIKE {_ISO_DATE_PATTERN}"
    iso_expr = (
        f"regexp_replace({trim_whitespace(text)}, {_US_DATE_PATTERN}, '$3-$1-$2')"
    )
    return f"IF({is_iso}, {text}, regexp_extract({iso_expr}, {_ISO_DATE_PATTERN}, 0))"


def _format_to_iso(text: str, fmt: str) -> str:
    """Convert ``text`` from ``fmt`` to ISO field order for casting; null if it does not match."""
    parts = _FORMAT_FIELD_PATTERN.split(fmt.replace("'", ""))
    group_refs = {field[0]: f"${index}" for index, field in enumerate(parts[1::2], 1)}
    if not group_refs.keys() >= set("yMd"):
        raise ValueError(f"The date format {fmt!r} needs a year, a month and a day")
    parts[::2] = map(re.escape, parts[::2])
    parts[1::2] = [_DIGIT_PATTERNS_BY_WIDTH[len(field)] for field in parts[1::2]]
    pattern = string_literal(r"\A" + "".join(parts) + r"\z")
    replacement = "{y}-{M}-{d} {H}:{m}:{s}".format_map(
        dict.fromkeys("Hms", "00") | group_refs
    )
    trimmed = trim_whitespace(text)
    return f"IF({trimmed} RLIKE {pattern}, regexp_replace({trimmed}, {pattern}, '{replacement}'), NULL)"


def day_number(timestamp: str) -> str:
    """Return the number of calendar days since 1970-01-01."""
    return f"unix_date(date({timestamp}))"


def month_number(timestamp: str) -> str:
    """Return the number of calendar months since year zero."""
    return f"(12 * year({timestamp}) + month({timestamp}))"


def year_month(timestamp: str) -> str:
    """Return the year and month as a ``yyyyMM`` integer, such as 202006."""
    return f"(100 * year({timestamp}) + month({timestamp}))"


def count_weekdays(start: str, end: str) -> str:
    """Count weekdays (Monday to Friday) between the dates of ``start`` and ``end``, inclusive."""

    def count_weekdays_before(day: str) -> str:
        # Day 0 (1970-01-01) was a Thursday.
        return f"(5 * floor(({day} + 3) / 7) + least(pmod({day} + 3, 7), 5))"

    return f"({count_weekdays_before(day_number(end) + ' + 1')} - {count_weekdays_before(day_number(start))})"


def seconds_between(start: str, end: str) -> str:
    """Return the exact seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return f"CAST({end} - {start} AS decimal(20, 6))"


def parse_date_columns(
    df: DataFrame,
    *column_names: str,
    strict: bool = False,
    formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Convert the given columns to ``timestamp_ntz``, regardless of their source type.

    Unparseable strings become null, or fail the job if ``strict``. Longs are treated as the
    nanosecond timestamps that pandas writes to Parquet. Timezone-aware timestamps are read in UTC.
    """
    for field in [df.schema[name] for name in column_names]:
        column = quoted(field.name)
        if isinstance(field.dataType, TimestampNTZType):
            continue
        if isinstance(field.dataType, DateType):
            value = f"CAST({column} AS timestamp_ntz)"
        elif isinstance(field.dataType, TimestampType):
            value = _timestamp_from_micros(f"unix_micros({column})")
        elif isinstance(field.dataType, LongType):
            value = _timestamp_from_micros(f"{column} DIV 1000")
        else:
            text = f"string({column})"
            parsed = parse_date(text, formats)
            value = prevent_filter_pushdown(
                _fail_if_unparsed(parsed, text) if strict else parsed
            )
        df = assign(df, **{field.name: value})
    return df


def _timestamp_from_micros(microseconds: str) -> str:
    return f"timestamp_ntz'1970-01-01' + ({microseconds}) * INTERVAL 1 MICROSECOND"


def _fail_if_unparsed(parsed: str, text: str) -> str:
    error_expr = f"raise_error(concat('Cannot read as a date: ', {text}))"
    return f"IF({text} IS NULL, NULL, coalesce({parsed}, {error_expr}))"
