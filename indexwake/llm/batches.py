"""Apply Python functions to texts in size-limited batches."""

import sys
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from itertools import pairwise
from types import ModuleType
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, inline
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from indexwake.functions.sql import quoted
from indexwake.llm.documents import TEXT_BYTES_SQL, get_passthrough_columns

BATCH_BYTES = 1 << 20
TRANSFER_BYTES = 4 << 20

T = TypeVar("T")


def map_texts(
    docs: DataFrame,
    batch_fn: Callable[[list[bytes]], Iterable],
    schema: str,
    keep: Sequence[str],
    text_expr: str = TEXT_BYTES_SQL,
) -> DataFrame:
    """Return the ``keep`` columns followed by the ``schema`` columns computed by ``batch_fn``.

    ``batch_fn`` receives about a megabyte of UTF-8 encoded texts and returns one sequence of values
    per column of ``schema``. ``text_expr`` is the SQL for those bytes and must not return null.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    @arrow_udf(output_schema)
    def process_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches_by_bytes(
            (pa.record_batch([array], ["text"]) for array in arrays), "text"
        ):
            results = zip(batch_fn(batch["text"].to_pylist()), fields, strict=True)
            columns = [pa.array(values, field.type) for values, field in results]
            yield pa.StructArray.from_arrays(columns, fields=fields)

    passthrough_columns = map(
        quoted, get_passthrough_columns(keep, output_schema.names)
    )
    return docs.select(
        *passthrough_columns, inline(F.array(process_batches(expr(text_expr))))
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``max_bytes`` bytes in ``column``, not counting the last row."""
    for batch in batches:
        sizes = get_byte_lengths(batch[column])
        slice_ids = (np.cumsum(sizes) - sizes) // max_bytes
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, stop in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, stop - start)


def get_byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or zero for nulls."""
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def cache_per_worker(key: Hashable, factory: Callable[[], T]) -> T:
    """Return the result of ``factory``, cached across a Python worker's tasks until ``key`` changes.

    The library's code is shipped with every task, so its own globals do not persist across tasks.
    """
    cache = sys.modules.setdefault("indexwake_worker", ModuleType("indexwake_worker"))
    if getattr(cache, "key", None) != key:
        cache.key = cache.value = None
        cache.value, cache.key = factory(), key
    return cache.value
