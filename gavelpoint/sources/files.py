"""Helpers for small control files on any Hadoop-compatible file system."""

import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.functions import unix_millis


class Version(NamedTuple):
    """A file version, identified by modification time, size and path."""

    modified: int
    length: int
    path: str


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves the same way everywhere."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_data_files(spark: SparkSession, pattern: str) -> set[Version]:
    """Return the current version of every data file matching a path or glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    if not matches:
        return set()
    if len(matches) == 1 and (status := matches[0]).isFile():
        return {
            Version(
                status.getModificationTime(),
                status.getLen(),
                status.getPath().toString(),
            )
        }
    files_df = spark.read.format("binaryFile").load(pattern)
    versions_df = files_df.select(unix_millis("modificationTime"), "length", "path")
    return {Version(*row) for row in versions_df.collect()}


def parquet_layout(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Read the Parquet schema and, if present, the Spark schema from a Parquet file's footer."""
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    converter = getattr(
        spark._jvm, "org.apache.parquet.format.converter.ParquetMetadataConverter"
    )
    conf = spark._jsc.hadoopConfiguration()
    hadoop_path = _get_fs_and_path(spark, path)[1]
    footer = reader.readFooter(
        conf, hadoop_path, converter.SKIP_ROW_GROUPS
    ).getFileMetaData()
    spark_schema = footer.getKeyValueMetaData().get(
        "org.apache.spark.sql.parquet.row.metadata"
    )
    return footer.getSchema().toString(), spark_schema


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. Raises ``FileExistsError`` if ``path`` already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def rename(spark: SparkSession, draft: str, path: str) -> None:
    """Move a file or directory to its final path. Raises ``FileExistsError`` if ``path`` exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path.getParent())
    if fs.exists(hadoop_path) or not fs.rename(
        _get_fs_and_path(spark, draft)[1], hadoop_path
    ):
        raise FileExistsError(path)
