"""Read and clean daily price bars, and deduplicate them by symbol and date."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from indexwake.errors import DataQualityError, require_columns
from indexwake.functions.dates import DATE_FORMATS, parse_date_columns
from indexwake.functions.numbers import finite
from indexwake.functions.sql import (
    add_column_metadata,
    assign,
    prevent_filter_pushdown,
    alias_expressions,
)
from indexwake.functions.text import clean_symbol
from indexwake.sources.files import Location, read_parquet, write_parquet

# Maps column names in vendor extracts and the landing table to canonical names.
DEFAULT_COLUMN_MAP = {
    "Date": "date",
    "Symbol": "symbol",
    "open_daily": "open",
    "close_daily": "close",
    "volume_daily": "volume",
    "bar_date": "date",
}

BAR_KEYS = ["symbol", "date"]

_CLEAN_METADATA_KEY = "indexwake.clean"
_CLEANED_COLUMNS = ("symbol", "open", "close", "volume")


def read_raw_bars(spark: SparkSession, path: Location) -> DataFrame:
    """Read raw bars with a ``bar_id`` column that orders duplicates.

    If the files lack that column, it is derived from the file path and row index.
    """
    raw_df = read_parquet(spark, path, "daily bars")
    if "bar_id" in raw_df.columns:
        return raw_df
    return raw_df.selectExpr(
        "*", "struct(_metadata.file_path, _metadata.row_index) AS bar_id"
    )


def clean_bars(
    raw_df: DataFrame,
    column_map: Mapping[str, str] | None = None,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Rename the columns, drop rows without a valid date, and clean symbols and numbers.

    NaN and infinite numbers become null. Duplicates, blank symbols, zero and negative prices and
    unmapped columns are all kept. Columns tagged by :func:`mark_clean` are not cleaned again.
    """
    return parse_bars(raw_df, column_map, date_formats).filter("date IS NOT NULL")


def parse_bars(
    raw_df: DataFrame,
    column_map: Mapping[str, str] | None = None,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Clean bars like :func:`clean_bars`, but set invalid dates to null and keep their rows."""
    bars = rename_bar_columns(raw_df, column_map)
    clean_exprs = {
        field.name: finite(field.name)
        for field in bars.schema
        if field.name in _CLEANED_COLUMNS
        and not field.metadata.get(_CLEAN_METADATA_KEY)
        and not (field.name == "volume" and isinstance(field.dataType, IntegralType))
    }
    if "symbol" in clean_exprs:
        # Clean the symbol first, so rows removed by a symbol filter skip date parsing.
        clean_exprs["symbol"] = prevent_filter_pushdown(clean_symbol("symbol"))
    return parse_date_columns(assign(bars, **clean_exprs), "date", formats=date_formats)


def mark_clean(bars: DataFrame) -> DataFrame:
    """Add column metadata declaring that symbols are trimmed and uppercase, and numbers finite.

    Cleaning skips tagged columns, so filters on them are pushed down to the Parquet reader. The
    metadata is saved with the table and lost when a column is recomputed. A union inherits the
    metadata of its first input, so clean other bars before unioning them with tagged ones.
    """
    require_columns(bars, ["date", "symbol"], "the bars to mark as clean")
    return add_column_metadata(bars, _CLEANED_COLUMNS, {_CLEAN_METADATA_KEY: True})


def write_clean_bars(bars: DataFrame, folder: Location, name: str) -> DataFrame:
    """Overwrite the table ``name`` in ``folder`` with bars tagged as clean, and read it back.

    All rows and columns are kept. Files are sorted by symbol, so symbol filters skip most pages.
    """
    return write_parquet(
        mark_clean(bars).sortWithinPartitions("symbol", "date"), folder, name
    )


def rename_bar_columns(
    raw_df: DataFrame, column_map: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename columns by exact match, and check that the result has ``date`` and ``symbol``.

    Without a map, both the default source names and the canonical names are accepted.
    """
    bars = raw_df.toDF(*_map_column_names(raw_df.columns, column_map))
    require_columns(bars, ["date", "symbol"], "the renamed daily bars")
    return bars


def _map_column_names(
    columns: list[str], column_map: Mapping[str, str] | None
) -> list[str]:
    if column_map is None:
        column_map = DEFAULT_COLUMN_MAP | {
            name: name for name in DEFAULT_COLUMN_MAP.values()
        }
    if not any(name in column_map for name in columns):
        raise DataQualityError(
            f"The daily bars have none of the expected columns {list(column_map)}. Found: {columns}"
        )
    renamed = [column_map.get(name, name) for name in columns]
    if len(set(renamed)) < len(renamed):
        raise DataQualityError(
            f"Renaming the bar columns {columns} repeats a name: {renamed}"
        )
    return renamed


def compute_bar_extent(bars: DataFrame) -> DataFrame:
    """Return a single row with the bar count and the first and last date."""
    return bars.agg(
        *alias_expressions(
            bar_count="count(*)", first_bar_date="min(date)", last_bar_date="max(date)"
        )
    )


def first_bars(bars: DataFrame) -> DataFrame:
    """Keep the bar with the lowest ``bar_id`` per non-blank symbol and date, even with null prices.

    Without ``bar_id``, the lowest prices are a deterministic tiebreaker. Rows are aggregated
    map-side and shuffled by symbol and date, so a benchmark in every extract is not a hot key.

    ``bar_rows`` is the source row count for each bar. Input that already has this column is
    returned unchanged, so deduplicated bars can be stored once and passed to any function that
    takes bars. To combine several such tables, rename the column to ``bar_copies``.
    """
    require_columns(bars, ["date", "symbol"], "the daily bars")
    if "bar_rows" in bars.columns:
        return bars
    return deduplicate_bars(
        parse_date_columns(bars, "date").filter("symbol <> '' AND date IS NOT NULL")
    )


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Deduplicate as in :func:`first_bars`, without filtering out null or blank keys."""
    columns = bars.columns
    value_columns = [name for name in ("open", "close", "volume") if name in columns]
    if "bar_id" in columns:
        agg_exprs = {"bar_id": "min(bar_id)"} | {
            name: f"min_by({name}, bar_id)" for name in value_columns
        }
    else:
        agg_exprs = {
            name: f"min(struct({', '.join(value_columns)})).{name}"
            for name in value_columns
        }
    row_count_expr = "sum(bar_copies)" if "bar_copies" in columns else "count(*)"
    return bars.groupBy("symbol", "date").agg(
        *alias_expressions(**agg_exprs, bar_rows=row_count_expr)
    )
