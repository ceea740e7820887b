"""Test helpers for measuring Spark file scans, shuffle sizes and job counts."""

import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame


class ScanMetrics(NamedTuple):
    files: int
    rows: int


def scanned(rows: DataFrame) -> ScanMetrics:
    """Execute a DataFrame and return the total files read and rows output by its file scans."""
    rows.collect()
    metrics = [
        scan.metrics()
        for scan in _file_scans(rows._jdf.queryExecution().executedPlan())
    ]
    metric_names = ("numFiles", "numOutputRows")
    return ScanMetrics(
        *(sum(m.apply(name).value() for m in metrics) for name in metric_names)
    )


def pushed_filters(rows: DataFrame) -> str:
    """Return the filters pushed down to Parquet. The plan must have exactly one file scan."""
    (scan,) = _file_scans(rows._jdf.queryExecution().executedPlan())
    return scan.metadata().apply("PushedFilters")


def count_spark_jobs(spark: SparkSession, func: Callable[[], object]) -> int:
    """Call `func` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        func()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def shuffled_bytes(func: Callable[[], DataFrame]) -> int:
    """Sum the uncompressed shuffle bytes of `func`'s result, Parquet writes and checkpoints."""
    sizes = []
    write = DataFrameWriter.parquet
    checkpoint = ClassicDataFrame.checkpoint

    def record_shuffle_sizes(rows: DataFrame) -> None:
        execution = rows._jdf.queryExecution()
        execution.toRdd()
        sizes.extend(_shuffle_sizes(execution.executedPlan()))

    def instrumented_write(writer, *args, **kwargs):
        record_shuffle_sizes(writer._df)
        return write(writer, *args, **kwargs)

    def instrumented_checkpoint(rows):
        checkpointed_df = checkpoint(rows)
        record_shuffle_sizes(rows)
        return checkpointed_df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", instrumented_write)
        patch.setattr(ClassicDataFrame, "checkpoint", instrumented_checkpoint)
        record_shuffle_sizes(func())
    return sum(sizes)


def _shuffle_sizes(plan) -> Iterator[int]:
    node_type = plan.getClass().getSimpleName()
    if node_type == "ShuffleExchangeExec":
        yield plan.metrics().apply("dataSize").value()
    if node_type == "AdaptiveSparkPlanExec":
        yield from _shuffle_sizes(plan.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from _shuffle_sizes(plan.plan())
    children = plan.children()
    for child in map(children.apply, range(children.size())):
        yield from _shuffle_sizes(child)


def _file_scans(plan) -> Iterator:
    leaves = plan.collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        node_type = leaf.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            yield leaf
        elif node_type == "AdaptiveSparkPlanExec":
            yield from _file_scans(leaf.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            yield from _file_scans(leaf.plan())
