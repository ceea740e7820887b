"""Deduplicate and sort a full table of bars for storage in a single shuffle.

A *run* is one symbol's bars for one month. Each map task deduplicates its input locally and emits
every run as one row of arrays, which is smaller than one row per bar. The reduce task then merges
the partial runs. As a result, a symbol repeated in every extract does not become a hot key, and
neither side holds a table of all its bars, which would spill.

Within a run, IDs are encoded as offsets from the first ID, which compress better than raw IDs.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from indexwake.errors import require_columns
from indexwake.functions.dates import parse_date_columns, year_month
from indexwake.functions.sql import assign
from indexwake.sources.bars import deduplicate_bars

_RUN_KEYS = ["symbol", "month"]
_BARS_PER_CHUNK = 1 << 18


def get_sorted_first_bars(
    bars: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of ``first_bars``, partitioned and sorted by :func:`deduplicate_and_sort`.

    Input that is already deduplicated is returned unchanged.
    """
    require_columns(bars, ["date", "symbol"], "the daily bars")
    if "bar_rows" in bars.columns:
        return bars
    valid_bars = parse_date_columns(bars, "date").filter(
        "symbol <> '' AND date IS NOT NULL"
    )
    return deduplicate_and_sort(valid_bars, partition_by)


def deduplicate_and_sort(
    bars: DataFrame, partition_by: Sequence[str] = (), num_partitions: int | None = None
) -> DataFrame:
    """Return the rows of ``deduplicate_bars``, repartitioned and sorted within partitions.

    ``partition_by`` holds SQL expressions over ``symbol`` and ``month`` and defaults to those two
    columns. Bars with equal values share a partition, which is sorted by these expressions, then
    symbol and date. Drop any unneeded price columns beforehand.
    """
    deduplicated = deduplicate_bars(bars)
    partition_keys = [F.expr(expr) for expr in partition_by or _RUN_KEYS]
    repartition_args = (
        [num_partitions, *partition_keys] if num_partitions else partition_keys
    )
    if "bar_id" not in bars.columns or not isinstance(
        bars.schema["bar_id"].dataType, IntegralType
    ):
        partitioned = assign(deduplicated, month=year_month("date")).repartition(
            *repartition_args
        )
        return partitioned.sortWithinPartitions(*partition_keys, "symbol", "date").drop(
            "month"
        )

    value_columns = [
        name for name in ("open", "close", "volume") if name in bars.columns
    ]
    flat_bars = bars.selectExpr(
        "symbol",
        f"{year_month('date')} AS month",
        "date",
        "bar_id",
        *[f"nvl2(bar_id, {name}, NULL) AS {name}" for name in value_columns],
        f"bigint({'bar_copies' if 'bar_copies' in bars.columns else 1}) AS bar_rows",
    )
    array_exprs = [
        f"array({name}) AS {name}"
        for name in flat_bars.columns
        if name not in _RUN_KEYS
    ]
    return (
        flat_bars.mapInArrow(
            _encode_runs,
            flat_bars.selectExpr(*_RUN_KEYS, *array_exprs).schema.toNullable(),
        )
        .repartition(*repartition_args)
        .sortWithinPartitions(*partition_keys, *_RUN_KEYS)
        .mapInArrow(_merge_runs, deduplicated.schema)
    )


def _encode_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for bars in _steps(batches):
        deduplicated = _deduplicate_arrow_bars(
            bars, bars["symbol"].combine_chunks().dictionary_encode().indices
        )
        starts = np.flatnonzero(_is_group_start(deduplicated.select(_RUN_KEYS)))
        offsets = pa.array(np.append(starts, len(deduplicated)), pa.int32())
        runs = deduplicated.select(_RUN_KEYS).take(starts)
        for name in deduplicated.column_names[len(_RUN_KEYS) :]:
            values = deduplicated[name].combine_chunks()
            if name == "bar_id":
                values = _offset_by_first_id(values, starts, np.subtract)
            runs = runs.append_column(name, pa.ListArray.from_arrays(offsets, values))
        yield from runs.to_batches()


def _merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode sorted partial runs and merge them into deduplicated bars.

    The last run of each batch is buffered because it may continue in the next batch.
    """
    pending = []
    for runs in filter(len, batches):
        run_indices = pc.list_parent_indices(runs["date"])
        columns = {
            name: (
                runs[name].take(run_indices)
                if name in _RUN_KEYS
                else runs[name].flatten()
            )
            for name in runs.column_names
        }
        starts = np.flatnonzero(np.diff(run_indices.to_numpy(), prepend=-1))
        columns["bar_id"] = _offset_by_first_id(columns["bar_id"], starts, np.add)
        bars = pa.concat_tables([*pending, pa.table(columns)]).combine_chunks()
        deduplicated = _deduplicate_arrow_bars(
            bars, pa.array(np.cumsum(_is_group_start(bars.select(_RUN_KEYS))))
        )
        last_run_start = np.flatnonzero(
            _is_group_start(deduplicated.select(_RUN_KEYS))
        )[-1]
        yield from deduplicated[:last_run_start].drop_columns("month").to_batches()
        pending = [deduplicated[last_run_start:]]
    for deduplicated in pending:
        yield from deduplicated.drop_columns("month").to_batches()


def _offset_by_first_id(ids: pa.Array, starts: np.ndarray, op: Callable) -> pa.Array:
    """Subtract each run's first ID from the rest, or add it back. Overflow wraps reversibly."""
    values = ids.fill_null(0).to_numpy()
    base_ids = np.repeat(values[starts], np.diff(starts, append=len(values)))
    base_ids[starts] = 0
    return pa.array(
        op(values, base_ids), mask=ids.is_null().to_numpy(zero_copy_only=False)
    )


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= _BARS_PER_CHUNK:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _deduplicate_arrow_bars(bars: pa.Table, group_ids: pa.Array) -> pa.Table:
    """Keep the bar with the lowest ID per (group, date), in key order, summing ``bar_rows``."""
    keys = pa.table(
        {"group": group_ids, "date": bars["date"], "bar_id": bars["bar_id"]}
    )
    order = pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    starts = np.flatnonzero(_is_group_start(keys.drop_columns("bar_id").take(order)))
    row_counts = bars["bar_rows"].take(order)
    bar_rows = pa.array(
        np.add.reduceat(row_counts.fill_null(0).to_numpy(), starts),
        mask=np.logical_and.reduceat(row_counts.is_null().to_numpy(), starts),
    )
    deduplicated = bars.drop_columns("bar_rows").take(order.take(starts))
    return deduplicated.append_column("bar_rows", bar_rows)


def _is_group_start(keys: pa.Table) -> np.ndarray:
    """Return a mask of rows that differ from the previous row, using null-safe equality."""
    differs = np.zeros(len(keys) - 1, bool)
    for column in keys.columns:
        previous, current = column[:-1], column[1:]
        null_mismatch = pc.xor(previous.is_null(), current.is_null())
        differs |= (
            pc.coalesce(pc.not_equal(previous, current), null_mismatch)
            .to_numpy()
            .astype(bool)
        )
    return np.append(True, differs)
