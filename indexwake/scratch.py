"""Intermediate results, persisted to the cluster's shared storage to survive executor loss.

All data is written under the folder configured in ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession

from indexwake.functions.sql import alias_expressions
from indexwake.sources.files import get_fs_and_path

# Maps each table returned by scratch_table to its folder. Only these tables can be released.
_TABLE_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SCOPE: ContextVar[list[DataFrame]] = ContextVar("scratch_scope")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    If none is configured in local mode, fall back to a temporary folder that is deleted on exit.
    """
    sc = spark.sparkContext
    configured_folder = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_folder and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = configured_folder or _delete_on_exit(
            spark, tempfile.mkdtemp(prefix="indexwake-")
        )
        sc.setCheckpointDir(folder)
    return (configured_folder or sc.getCheckpointDir()).rstrip("/")


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage."""
    return f"{get_checkpoint_folder(spark)}/indexwake/{label}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder at a :func:`new_shared_path` that is deleted when the application exits."""
    return _delete_on_exit(spark, new_shared_path(spark, label))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` so that repeated reads do not recompute them."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(
    rows: DataFrame, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialize ``rows`` as a Parquet table that is deleted when the application exits.

    This has more overhead than :func:`checkpoint`, but enables column pruning, predicate pushdown
    and accurate size statistics. Use it for data as large as the bars and for iterative jobs.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, "table")
    rows.write.mode("append").options(**(options or {})).parquet(folder)
    table = spark.read.schema(rows.schema).parquet(folder)
    _TABLE_FOLDERS[table] = folder
    _SCOPE.get([]).append(table)
    return table


@contextmanager
def scratch_scope() -> Iterator[list[DataFrame]]:
    """Track scratch tables created in the block for a later :func:`release_scratch_tables` call."""
    token = _SCOPE.set([])
    try:
        yield _SCOPE.get()
    finally:
        _SCOPE.reset(token)


def release_scratch_tables(*tables: DataFrame) -> None:
    """Delete tables created by :func:`scratch_table` without waiting for the application to exit.

    Later computations must not depend on them. Any other table is ignored.
    """
    for table in tables:
        if folder := _TABLE_FOLDERS.pop(table, None):
            file_system, path = get_fs_and_path(table.sparkSession, folder)
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)


def materialize_with_metrics(
    materialize: Callable[[DataFrame], DataFrame], rows: DataFrame, **metrics: str
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and return them with SQL aggregate metrics observed in the same pass."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, *alias_expressions(**metrics)))
    return materialized, observation.get


def _delete_on_exit(spark: SparkSession, folder: str) -> str:
    file_system, path = get_fs_and_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder
