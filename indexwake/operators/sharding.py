"""Split groups into task-sized shards for processing with NumPy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from indexwake.functions.sql import alias_expressions
from indexwake.operators.lookup import null_safe_join, prepare_lookup_table


def compute_shard_counts(
    df: DataFrame, keys: Sequence[str], rows_per_shard: int
) -> DataFrame:
    """Compute each group's ``group_size`` and ``shard_count``, targeting ``rows_per_shard``."""
    aggregates = alias_expressions(
        group_size="count(*)", shard_count=f"ceil(count(*) / {rows_per_shard})"
    )
    return prepare_lookup_table(df.groupBy(*keys).agg(*aggregates))


def assign_shards(
    df: DataFrame,
    shard_counts: DataFrame,
    keys: Sequence[str],
    id_columns: Sequence[str],
) -> DataFrame:
    """Append the columns of ``shard_counts`` and a ``shard`` number.

    The shard is a hash of ``id_columns``, which must uniquely identify each row. The assignment is
    therefore deterministic across runs and task retries.
    """
    shard_expr = f"pmod(xxhash64({', '.join(id_columns)}), shard_count) AS shard"
    return null_safe_join(df, shard_counts, keys, how="inner").selectExpr(
        "*", shard_expr
    )
