"""Streaming sources for landing directories and existing Parquet tables."""

import math
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from indexwake.errors import require_columns
from indexwake.functions.sql import double
from indexwake.limits import get_max_batch_bytes
from indexwake.sources.files import (
    Location,
    join_path,
    has_glob_match,
    escape_glob,
    get_fs_and_path,
    read_parquet,
)

# Split even a small backlog into roughly this many batches to limit the work lost on interruption.
MIN_BATCHES = 3

# Streaming sources cannot infer a schema up front, so each input's schema is declared.
STREAM_SCHEMAS = {
    "index_events": (
        "event_id bigint, ann_date_after_close string, eff_date_morning_of string, "
        "add_ticker string, del_ticker string, event_type string, trade_est_mm double, "
        "received_at timestamp_ntz"
    ),
    "event_workbooks": (
        "workbook_id bigint, file_name string, file_bytes binary, received_at timestamp_ntz"
    ),
    "action_feed": (
        "action_id bigint, index_code string, ann_date timestamp_ntz, eff_date timestamp_ntz, "
        "ticker string, action_text string, event_type string, trade_est_mm double, "
        "received_at timestamp_ntz"
    ),
    "bar_corrections": (
        "correction_id bigint, trade_day date, ticker string, px_open double, px_close double, "
        "shares_traded double, is_cancel boolean, issued_at timestamp_ntz, "
        "received_at timestamp_ntz"
    ),
    "daily_bars": (
        "bar_id bigint, bar_date string, symbol string, open_daily double, close_daily double, "
        "volume_daily bigint"
    ),
}


def read_stream(
    spark: SparkSession, path: Location, schema: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``path``. See ``STREAM_SCHEMAS`` for common schemas."""
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    reader = reader.option(
        "maxBytesPerTrigger", bytes_per_batch or get_max_batch_bytes(spark)
    )
    return reader.parquet(os.fspath(path))


def stream_table(
    spark: SparkSession, path: Location, schema: str, staging_dir: Location
) -> DataFrame:
    """Stream a Parquet table in size-bounded micro-batches, picking up new rows on restart.

    A directory is read in place. Spark cannot split a file across micro-batches, so a single-file
    table is first split into smaller files in ``staging_dir``, without a shuffle.
    """
    table_df = read_parquet(spark, path, "stream")
    columns = StructType.fromDDL(schema).names
    require_columns(table_df, columns, "the table to stream")

    fs, source_path = get_fs_and_path(spark, path)
    if fs.isFile(source_path):
        status = fs.getFileStatus(source_path)
        version = f"{status.getModificationTime()}-{status.getLen()}"
        path = _stage_new_rows(table_df.select(columns), version, staging_dir)
        fs, source_path = get_fs_and_path(spark, staging_dir)
    batch_bytes = math.ceil(fs.getContentSummary(source_path).getLength() / MIN_BATCHES)
    return read_stream(
        spark, path, schema, min(batch_bytes, get_max_batch_bytes(spark))
    )


def _stage_new_rows(df: DataFrame, version: str, staging_dir: Location) -> str:
    """Stage the rows absent from a file's earlier versions and return a glob for all versions."""
    spark = df.sparkSession
    pattern = join_path(escape_glob(os.fspath(staging_dir)), "version-*")
    fs, version_path = get_fs_and_path(
        spark, join_path(staging_dir, f"version-{version}")
    )
    if not fs.exists(version_path):
        rows_per_file = math.ceil(df.count() / MIN_BATCHES)
        if has_glob_match(spark, pattern):
            df = df.exceptAll(spark.read.parquet(pattern))
        temp_path = join_path(staging_dir, f"draft-{uuid.uuid4().hex}")
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(temp_path)
        if not fs.rename(get_fs_and_path(spark, temp_path)[1], version_path):
            raise OSError(f"Cannot publish the pieces in {temp_path}")
    return pattern


def split_by_arrival_time(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into consecutive, similarly sized batches by the non-null ``arrival_col``."""
    if num_batches < 2:
        return [df]
    quantiles = ", ".join(double(i / num_batches) for i in range(1, num_batches))
    boundaries_expr = f"CAST(percentile_approx({arrival_col}, array({quantiles}), 100) AS array<string>)"
    boundaries = df.selectExpr(boundaries_expr).first()[0] or []
    batch_index_expr = " + ".join(
        ["0", *(f"int({arrival_col} > '{bound}')" for bound in boundaries)]
    )
    return [df.filter(f"{batch_index_expr} = {i}") for i in range(len(boundaries) + 1)]
