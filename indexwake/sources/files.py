"""Parquet and CSV I/O for any file system that Spark supports."""

import os
import re
import uuid
from contextlib import closing

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from indexwake.functions.sql import assign, quoted

Location = str | os.PathLike

# Standard CSV with quotes escaped by doubling, for compatibility with spreadsheets and pandas.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}

# Parquet options for megabyte-sized rows. By default the writer buffers 100 rows before checking
# their size, and a reader loads a whole row group at once.
LARGE_ROW_OPTIONS = {
    "parquet.block.size": str(8 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

# Small pages make page skipping more selective on sorted tables.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


def load(reader: DataFrameReader, path: Location, input_name: str) -> DataFrame:
    """Load ``path``, raising a ``FileNotFoundError`` that mentions ``input_name`` if missing."""
    try:
        return reader.load(os.fspath(path))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(
                f"The {input_name} input does not exist: {path}"
            ) from None
        raise


def read_parquet(spark: SparkSession, path: Location, input_name: str) -> DataFrame:
    """Read a Parquet file or folder.

    Spark rejects the nanosecond timestamps that pandas writes unless the session reads them as
    integers. That setting is enabled on demand and does not affect files that were already readable.
    """
    try:
        return load(spark.read.format("parquet"), path, input_name)
    except AnalysisException as error:
        if "TIMESTAMP(NANOS" not in str(error):
            raise
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    return load(spark.read.format("parquet"), path, input_name)


def write_parquet(rows: DataFrame, folder: Location, name: str) -> DataFrame:
    """Overwrite ``folder/name`` with ``rows`` as Parquet, and read the result back."""
    path = join_path(folder, name)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def write_csv(rows: DataFrame, folder: Location, name: str) -> None:
    """Overwrite ``folder/name`` with ``rows`` as CSV. Each part file has a header."""
    # Cast timestamps to strings so fractional seconds are written only when nonzero.
    timestamp_columns = [
        column for column, dtype in rows.dtypes if dtype == "timestamp_ntz"
    ]
    rows = assign(
        rows, **{column: f"string({quoted(column)})" for column in timestamp_columns}
    )
    rows.write.mode("overwrite").options(**_CSV_DIALECT).csv(join_path(folder, name))


def read_csv(
    spark: SparkSession, path: Location, schema: str, input_name: str
) -> DataFrame:
    """Read the output of :func:`write_csv`. A mismatched header or malformed row fails the job."""
    reader = spark.read.format("csv").schema(schema).options(**_CSV_DIALECT)
    # With a null marker that never occurs, an empty field is null and a quoted one stays empty.
    strict_options = {
        "multiLine": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
        "nullValue": "\0",
    }
    return load(
        reader.options(**strict_options), escape_glob(os.fspath(path)), input_name
    )


def publish_text(spark: SparkSession, location: Location, text: str) -> None:
    """Atomically create a small text file, failing if it already exists."""
    file_system, path = get_fs_and_path(spark, location)
    temp_path = path.suffix(f".draft-{uuid.uuid4().hex}")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(bytearray(text.encode()))
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(
            f"Cannot write {location}; another writer may have done so"
        )


def read_text(spark: SparkSession, location: Location) -> str:
    """Read a small file as text."""
    return read_bytes(spark, location).decode()


def read_bytes(spark: SparkSession, location: Location) -> bytes:
    """Read a small file as bytes."""
    file_system, path = get_fs_and_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes())


def join_path(folder: Location, name: str) -> str:
    """Return the path of ``name`` inside ``folder``, which may be a URI."""
    return f"{os.fspath(folder).rstrip('/')}/{name}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark treats every input path as a pattern."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern. Intended for small listings."""
    file_system, path = get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    file_system, path = get_fs_and_path(spark, pattern)
    return bool(file_system.globStatus(path))


def get_fs_and_path(spark: SparkSession, location: Location) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(os.fspath(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
