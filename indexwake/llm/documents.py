"""Shared helpers for operators on document tables."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from indexwake.functions.sql import quoted
from indexwake.sources.files import Location, join_path, read_parquet

TEXT_SQL = "coalesce(text, '')"
TEXT_BYTES_SQL = f"binary({TEXT_SQL})"

# With doc_id, this forms a join key that works even if ids are null or shared by different texts.
TEXT_HASH_SQL = f"xxhash64({TEXT_SQL})"
ROW_KEY = ("doc_id", "text_hash")


def read_table(
    spark: SparkSession, directory: Location, name: str = "documents"
) -> DataFrame:
    """Read the table ``<directory>/<name>.parquet``."""
    return read_parquet(spark, join_path(directory, f"{name}.parquet"), name)


def get_passthrough_columns(
    keep: Sequence[str], result_columns: Iterable[str]
) -> list[str]:
    """Return the ``keep`` columns that are not replaced by a result column."""
    reserved_names = {name.lower() for name in result_columns}
    return [name for name in dict.fromkeys(keep) if name.lower() not in reserved_names]


def nest_documents(
    docs: DataFrame, *select_exprs: str, keep: Sequence[str] | None = None
) -> DataFrame:
    """Nest each row in a ``document`` struct alongside ``select_exprs``, avoiding name collisions.

    A shuffle moves the whole struct, regardless of which fields are read later. Use ``keep`` to
    prune its fields.
    """
    fields = "*" if keep is None else ", ".join(map(quoted, keep))
    return docs.selectExpr(f"struct({fields}) AS document", *select_exprs)


def unnest_documents(df: DataFrame, text: str | None = None) -> DataFrame:
    """Flatten the struct created by :func:`nest_documents`.

    If given, the SQL expression ``text`` replaces each non-null text, and ``n_chars`` is updated.
    """
    fields = df.schema["document"].dataType
    columns = {name: f"document.{quoted(name)}" for name in fields.names}
    if text is not None:
        df = df.selectExpr(
            "document", f"IF(document.text IS NULL, NULL, {text}) AS text"
        )
        columns["text"] = "text"
        if "n_chars" in columns:
            length = (
                f"CAST(length(text) AS {fields['n_chars'].dataType.simpleString()})"
            )
            columns["n_chars"] = (
                f"IF(text <=> document.text, document.n_chars, {length})"
            )
    return df.selectExpr(*[f"{sql} AS {quoted(name)}" for name, sql in columns.items()])


def concat_binary(array_sql: str) -> str:
    """Build SQL that concatenates an array of binary values in one pass. The casts are lossless."""
    return f"binary(array_join(CAST({array_sql} AS array<string>), ''))"


def bind_variables(body: str, **bindings: str) -> str:
    """Build SQL that evaluates ``body`` with the given variables bound in order.

    Within a lambda, a column may be recomputed or copied for each element. Binding avoids this.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body
