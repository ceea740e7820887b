"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. Clamping the values to
a bracket around the quantile reduces their cardinality without changing the result. For groups
above a size limit, a bracket is computed first and iteratively narrowed with mergeable sketches
until it contains few values. No pass shuffles or sorts the input rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from indexwake.functions.sql import assign, double, alias_expressions
from indexwake.limits import get_max_rows_per_task
from indexwake.operators.lookup import null_safe_join, prepare_lookup_table

# Each pass splits the bracket into _STEPS bins, with a rank error of one tenth of a bin, and keeps
# at most four bins. This shrinks the bracket by a factor greater than _NARROWING_FACTOR.
_STEPS = 250
_NARROWING_FACTOR = 50


def aggregate_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    measures: Mapping[str, str] | None = None,
    largest_group: int | None = None,
) -> DataFrame:
    """Group ``df`` and compute exact, linearly interpolated quantiles of a finite ``value``.

    ``quantiles`` maps output column names to probabilities, and ``measures`` maps them to
    additional aggregates. Nulls are ignored. ``df`` is scanned several times, so checkpoint it if
    it is expensive to compute. Passing ``largest_group``, the number of values in the largest
    group, saves one scan.
    """
    # _is_null excludes nulls from the brackets and provides a join key when there are no keys.
    df = assign(df, _value=f"double({value})", _is_null=f"({value}) IS NULL")
    group_keys = [*keys, "_is_null"]
    brackets = _find_quantile_brackets(
        df.filter("NOT _is_null"), group_keys, quantiles, largest_group
    )
    if brackets is None:
        clamped = dict.fromkeys(quantiles, "_value")
    else:
        df = null_safe_join(df, brackets, group_keys)
        clamped = {
            name: f"least(greatest(_value, _{name}.low), _{name}.high)"
            for name in quantiles
        }
    quantile_exprs = {
        name: f"percentile({clamped[name]}, {double(p)})"
        for name, p in quantiles.items()
    }
    return df.groupBy(*keys).agg(
        *alias_expressions(**(measures or {}), **quantile_exprs)
    )


def _find_quantile_brackets(
    df: DataFrame,
    group_keys: Sequence[str],
    quantiles: Mapping[str, float],
    max_group_size: int | None,
) -> DataFrame | None:
    """Return (low, high) bounds per quantile and oversized group, or ``None`` if all groups fit."""
    max_values = get_max_rows_per_task(df.sparkSession)
    oversized = (
        df.groupBy(*group_keys)
        .agg(*alias_expressions(_size="count(*)"))
        .filter(f"_size > {max_values}")
    )
    if max_group_size is None:
        max_group_size = max(
            [0, *(row["_size"] for row in oversized.orderBy(desc("_size")).take(1))]
        )
    if max_group_size <= max_values:
        return None

    unbounded = "struct(double('-inf') AS low, double('inf') AS high)"
    brackets = oversized.selectExpr(
        *group_keys, *[f"{unbounded} AS _{name}" for name in quantiles]
    )
    bracket_size = max_group_size
    while bracket_size > max_values:
        bracketed = null_safe_join(
            df, prepare_lookup_table(brackets), group_keys, how="inner"
        )
        narrowed = {
            f"_{name}": _narrow_bracket_expr(f"_{name}", p)
            for name, p in quantiles.items()
        }
        brackets = bracketed.groupBy(*group_keys).agg(*alias_expressions(**narrowed))
        bracket_size //= _NARROWING_FACTOR
    return prepare_lookup_table(brackets)


def _narrow_bracket_expr(bracket: str, probability: float) -> str:
    """Build an aggregate that narrows the bracket, keeping both values adjacent to the quantile."""
    in_bracket = f"_value > {bracket}.low AND _value < {bracket}.high"
    fractions = ", ".join(f"{step / _STEPS}D" for step in range(_STEPS + 1))
    bin_edges = f"percentile_approx(IF({in_bracket}, _value, NULL), array({fractions}), {10 * _STEPS})"
    rank = f"{double(probability)} * (count(*) - 1) - count_if(_value <= {bracket}.low)"
    steps_per_value = f"try_divide({_STEPS}, count_if({in_bracket}))"
    low_index = f"floor(floor({rank}) * {steps_per_value}) - 1"
    high_index = f"ceil((ceil({rank}) + 1) * {steps_per_value}) + 1"
    new_low = f"get({bin_edges}, int(greatest(least({low_index}, {_STEPS}), -1)))"
    new_high = f"get({bin_edges}, int(least(greatest({high_index}, 0), {_STEPS + 1})))"
    return (
        f"struct(coalesce({new_low}, min({bracket}.low)) AS low, "
        f"coalesce({new_high}, min({bracket}.high)) AS high)"
    )
