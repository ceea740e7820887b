"""Skew-tolerant lookup joins for attaching per-key results to their source rows."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from indexwake.functions.sql import alias_expressions, quoted, make_temp_column_name
from indexwake.limits import get_max_broadcast_bytes, get_max_rows_per_task
from indexwake.operators.key_filter import KeyBloomFilter
from indexwake.scratch import checkpoint, materialize_with_metrics

# Join keys shared by both sides, or a mapping from left-side to right-side column names.
JoinKeys = Sequence[str] | Mapping[str, str]


@dataclass(frozen=True)
class Lookup:
    """A checkpointed lookup table whose measured size determines the join strategy."""

    table: DataFrame
    is_small: bool
    row_count: int | None = None
    metrics: Mapping[str, object] | None = None

    @classmethod
    def of(cls, lookup_df: DataFrame, **metrics: str) -> Self:
        """Materialize ``lookup_df``, computing its size and the SQL ``metrics`` in the same pass."""
        row_bytes = " + ".join(map(_field_size_expr, lookup_df.schema))
        size_metrics = {
            "_rows": "count(*)",
            "_bytes": f"coalesce(sum(8 + {row_bytes}), 0)",
        }
        table, observed = materialize_with_metrics(
            checkpoint, lookup_df, **size_metrics, **metrics
        )
        is_small = observed["_bytes"] <= get_max_broadcast_bytes(lookup_df.sparkSession)
        return cls(
            table,
            is_small,
            observed["_rows"],
            {name: observed[name] for name in metrics},
        )

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply a filter or projection, re-measuring the result only if the table was large."""
        subset = transform(self.table)
        return Lookup(subset, is_small=True) if self.is_small else Lookup.of(subset)

    def attach_to(self, rows: DataFrame, on: JoinKeys, how: str = "left") -> DataFrame:
        """Run :func:`null_safe_join`, broadcasting this table if small and salting hot keys if not."""
        if self.is_small:
            return null_safe_join(rows, broadcast(self.table), on, how)
        return salted_join(rows, self.table, on, how)

    def joined_with(self, large_df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Inner join with ``large_df``, which is too large to materialize and has no hot keys.

        This table is broadcast if small; otherwise its hot keys are salted.
        """
        if self.is_small:
            return null_safe_join(large_df, broadcast(self.table), on, "inner")
        return salted_join(self.table, large_df, on, "inner")

    def key_filter(self, on: Sequence[str]) -> KeyBloomFilter:
        """Build a Bloom filter of this table's keys. Requires ``row_count`` to be set."""
        return KeyBloomFilter(self.table.select(*map(quoted, on)), self.row_count)

    def matching(self, rows: DataFrame, on: Sequence[str]) -> DataFrame:
        """Semi join ``rows`` to this table, shuffling few unmatched rows. Assumes no hot keys."""
        if self.is_small:
            return self.attach_to(rows, on, "left_semi")
        return null_safe_join(
            self.key_filter(on).marked(rows), self.table.hint("merge"), on, "left_semi"
        )

    def unmatched(self, rows: DataFrame, on: Sequence[str]) -> DataFrame:
        """Return the ``rows`` that :meth:`matching` excludes (an anti join), shuffling few of them."""
        if self.is_small:
            return self.attach_to(rows, on, "left_anti")
        candidates, non_candidates = self.key_filter(on).split(rows)
        return non_candidates.unionByName(
            null_safe_join(candidates, self.table.hint("merge"), on, "left_anti")
        )


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, on: JoinKeys, how: str = "left"
) -> DataFrame:
    """Measure ``lookup_df`` and join its non-key columns to ``rows``; see :class:`Lookup`."""
    return Lookup.of(lookup_df).attach_to(rows, on, how)


def prepare_lookup_table(
    lookup_df: DataFrame, fallback_hint: str | None = None
) -> DataFrame:
    """Checkpoint one side of a custom join and add a broadcast hint if it is small enough.

    Above the broadcast limit, ``fallback_hint`` is used as the join hint if given.
    """
    lookup = Lookup.of(lookup_df)
    hint = "broadcast" if lookup.is_small else fallback_hint
    return lookup.table.hint(hint) if hint else lookup.table


def null_safe_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    how: str = "left",
    condition: str = "true",
) -> DataFrame:
    """Lazily join the non-key columns of ``lookup_df`` to ``rows``. Null keys match each other.

    Adaptive query execution (AQE) splits skewed partitions only when both sides come directly from
    a shuffle. After a plain equi-join, an aggregate on the join keys would reuse the partitioning
    and disable that optimization. Null-safe keys force a separate shuffle for the aggregate.
    """
    key_mapping = _normalize_join_keys(on)
    aliases = {
        name: make_temp_column_name(f"key{index}", rows, lookup_df)
        for index, name in enumerate(key_mapping.values())
    }
    key_conditions = [
        f"{quoted(left_key)} <=> {aliases[right_key]}"
        for left_key, right_key in key_mapping.items()
    ]
    aliased_lookup = lookup_df.toDF(
        *[aliases.get(name, name) for name in lookup_df.columns]
    )
    joined = rows.join(
        aliased_lookup, expr(" AND ".join([*key_conditions, f"({condition})"])), how
    )
    return joined.drop(*aliases.values())


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, on: JoinKeys, how: str
) -> DataFrame:
    """Join by salting keys that exceed the per-task row limit and replicating their lookup rows.

    AQE detects skew by compressed size and so misses large numbers of identical rows; this counts
    rows instead. The salt comes from the partition ID, which unlike a random number is stable
    across task retries.
    """
    on = _normalize_join_keys(on)
    salt_col, salt_count_col = (
        make_temp_column_name(name, rows, lookup_df) for name in ("lane", "lanes")
    )
    salt_count_expr = f"ceil(count(*) / {get_max_rows_per_task(rows.sparkSession)})"
    salt_counts = rows.groupBy(*map(quoted, on)).agg(
        *alias_expressions(**{salt_count_col: salt_count_expr})
    )
    hot_keys = prepare_lookup_table(salt_counts.filter(f"{salt_count_col} > 1"))
    # Spark's size estimates ignore growth from explode and arrays, so prevent an automatic broadcast.
    if hot_keys.isEmpty():
        return null_safe_join(rows, lookup_df.hint("merge"), on, how)

    salted = null_safe_join(rows, hot_keys, list(on)).selectExpr(
        f"* EXCEPT ({salt_count_col})",
        f"spark_partition_id() % coalesce({salt_count_col}, 1) AS {salt_col}",
    )
    replicated = null_safe_join(
        lookup_df, hot_keys, {right_key: left_key for left_key, right_key in on.items()}
    ).selectExpr(
        f"* EXCEPT ({salt_count_col})",
        f"explode(sequence(0L, coalesce({salt_count_col}, 1) - 1)) AS {salt_col}",
    )
    return null_safe_join(
        salted, replicated.hint("merge"), {**on, salt_col: salt_col}, how
    ).drop(salt_col)


def _normalize_join_keys(on: JoinKeys) -> dict[str, str]:
    return dict(on) if isinstance(on, Mapping) else {name: name for name in on}


def _field_size_expr(field: StructField) -> str:
    name = quoted(field.name)
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({name}), 0)"
    if isinstance(field.dataType, AtomicType):
        return "8"
    return f"16 + coalesce(4 * octet_length(to_json({name})), 0)"
