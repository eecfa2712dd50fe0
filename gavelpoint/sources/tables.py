"""Read and validate input tables, each a Parquet file or directory named ``<table>.parquet``."""

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gavelpoint.session import run_concurrently
from gavelpoint.sources import files
from gavelpoint.sources.schemas import SCHEMAS

# Number of Parquet footers to read concurrently before comparing their schemas.
FOOTER_BATCH_SIZE = 256


class SchemaError(ValueError):
    """Raised when a stored table is missing or does not match its declared schema."""


class Tables(Protocol):
    """A lookup of DataFrames by table name, such as a directory of tables or a plain dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...

    def __contains__(self, name: str, /) -> bool: ...


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read the Parquet data at ``path``, validating it against the schema of table ``name``."""
    if not verify_schema(spark, name, str(path)):
        raise SchemaError(f"table {name} is missing: no file lies at {path}")
    return _scan(spark, name, str(path))


def verify_schema(
    spark: SparkSession,
    name: str,
    path: str,
    columns: Iterable[str] | None = None,
    verified: Iterable[files.Version] = (),
) -> set[files.Version]:
    """Validate the files at ``path`` against the declared schema of table ``name``.

    Raises ``SchemaError`` on the first mismatch. A plain read is not enough, because Spark fills
    missing columns with nulls. Only ``columns`` are checked, if given. Returns all file versions;
    pass them as ``verified`` to a later call to read only the footers of new and modified files.
    """
    versions = files.list_data_files(spark, path)
    required = list(columns or SCHEMAS[name].fieldNames())
    for version in _distinct_schema_files(spark, sorted(versions.difference(verified))):
        actual_types = _read_column_types(spark, version)
        for column in required:
            expected_type = SCHEMAS[name][column].dataType.simpleString()
            if column not in actual_types:
                raise SchemaError(
                    f"table {name} lacks column {column} at {version.path}"
                )
            if actual_types[column] != expected_type:
                raise SchemaError(
                    f"table {name} has column {column} as {actual_types[column]}, not {expected_type}, "
                    f"at {version.path}"
                )
    return versions


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the declared schema of table ``name``."""
    columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in SCHEMAS[name]
    ]
    return spark.range(0, numPartitions=1).select(columns)


class InputTables:
    """The input tables in one directory, each validated on first read."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = str(folder).rstrip("/")
        self._verified: set[str] = set()

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._verified:
            return _scan(self.spark, name, self.path(name))
        df = read_table(self.spark, name, self.path(name))
        self._verified.add(name)
        return df

    def __contains__(self, name: str) -> bool:
        return name in SCHEMAS and files.exists(self.spark, self.path(name))

    def verify(self, *names: str) -> None:
        """Raise ``SchemaError`` unless these tables have all their declared columns and types."""
        run_concurrently(
            self.spark, *(partial(self.__getitem__, name) for name in names)
        )

    def path(self, name: str) -> str:
        """Return the path of table ``name``."""
        return f"{self._folder}/{name}.parquet"


def _scan(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read only the declared columns, dropping any others added by partition discovery."""
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    declared_cols = SCHEMAS[name].fieldNames()
    return df if df.columns == declared_cols else df.select(declared_cols)


def _distinct_schema_files(
    spark: SparkSession, versions: list[files.Version]
) -> Iterator[files.Version]:
    """Read every file's footer and yield the first file for each distinct schema."""
    seen_schemas = set()
    for start in range(0, len(versions), FOOTER_BATCH_SIZE):
        batch = versions[start : start + FOOTER_BATCH_SIZE]
        read_tasks = (
            partial(files.parquet_layout, spark, version.path) for version in batch
        )
        for version, schema in zip(batch, run_concurrently(spark, *read_tasks)):
            if schema not in seen_schemas:
                seen_schemas.add(schema)
                yield version


@lru_cache(maxsize=256)
def _read_column_types(spark: SparkSession, version: files.Version) -> dict[str, str]:
    return dict(spark.read.parquet(version.path).dtypes)
