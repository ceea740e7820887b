"""Glue between SQL expressions and the DataFrame API."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def quoted(name: str) -> str:
    """A column name as SQL, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(value: str) -> str:
    """Text as an SQL literal, whatever characters it holds."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float) -> str:
    """A Python number as an SQL double, without loss. A bare literal would be a decimal."""
    return f"double('{float(value)!r}')"


def alias_expressions(**expressions: str) -> list[Column]:
    """Columns for ``agg`` or ``select``, one per keyword."""
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def assign(table: DataFrame, /, **expressions: str) -> DataFrame:
    """Add columns, or replace them where they stand."""
    return table.withColumns({name: expr(sql) for name, sql in expressions.items()})


def add_column_metadata(
    table: DataFrame, names: Collection[str], notes: Mapping[str, object]
) -> DataFrame:
    """Add to the metadata of the named columns. Parquet keeps it; computing a column drops it."""
    columns = {field.name: col(quoted(field.name)) for field in table.schema}
    for name in columns.keys() & names:
        columns[name] = columns[name].alias(
            name, metadata={**table.schema[name].metadata, **notes}
        )
    return table.select(*columns.values())


def make_temp_column_name(base: str, *tables: DataFrame) -> str:
    """A name for a temporary column that none of the tables has, in any case."""
    taken = {name.lower() for table in tables for name in table.columns}
    name = f"_{base}"
    while name in taken:
        name = f"_{name}"
    return name


def count_at_most(ordered: str, field: str, value: str) -> str:
    """How many structs of an array sorted by ``field`` have at most ``value``; a binary search."""
    bits = f"sequence(int(log2(greatest(array_size({ordered}), 0) + 1)), 0, -1)"
    ahead = "(passed + shiftleft(1, bit))"
    step = f"IF(get({ordered}, {ahead} - 1).{field} <= {value}, {ahead}, passed)"
    return f"aggregate({bits}, 0, (passed, bit) -> {step})"


def over(partition: Sequence[str], order: Sequence[str] = (), frame: str = "") -> str:
    """The ``OVER`` clause of a window function."""
    clauses = [
        f"PARTITION BY {', '.join(partition)}" if partition else "",
        f"ORDER BY {', '.join(order)}" if order else "",
        frame,
    ]
    return f"OVER ({' '.join(filter(None, clauses))})"


def prevent_filter_pushdown(expression: str) -> str:
    """Keep a costly expression from being repeated inside the filters on its result.

    Filters are pushed below projections by copying the projected expression, but they stay
    above a generator.
    """
    return f"explode(array({expression}))"
