"""The error raised for unusable input, and the column check that raises it."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class DataQualityError(ValueError):
    """An input does not have the shape that a stage needs."""


def require_columns(table: DataFrame, required: Iterable[str], what: str) -> None:
    """Fail, before any job runs, unless ``table`` has every required column. Case matters."""
    found = table.columns
    missing = [name for name in required if name not in found]
    if missing:
        raise DataQualityError(f"Missing columns in {what}: {missing}. Found: {found}")
