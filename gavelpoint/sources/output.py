"""An output directory with atomic commits across multiple Parquet tables.

Every commit writes to a new subdirectory and then creates one small manifest, which lists the
directories that make up each table and records the job's progress::

    <folder>/00000002-1f0c9a7e/auction/part-*.parquet
    <folder>/00000002-1f0c9a7e/bid/part-*.parquet
    <folder>/_commits/00000002.json

Readers use the latest manifest, so partial writes from an interrupted job are never visible. No
file is ever overwritten or deleted. Each output directory supports one writer at a time.
"""

import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from gavelpoint.session import new_shared_path, run_concurrently
from gavelpoint.sources import files
from gavelpoint.sources.tables import InputTables, Tables

logger = logging.getLogger(__name__)

COMMITS = "_commits"
# Once a table has this many change sets, the next upsert compacts it with a full rewrite.
MAX_CHANGE_SETS = 16


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with ``rows``."""

    rows: DataFrame


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to the table, partitioned by the ``partition_by`` columns if given."""

    rows: DataFrame
    partition_by: Sequence[str] = ()


@dataclass(frozen=True)
class Upsert:
    """Upsert ``rows`` by ``key``. Only ``rows`` are written, and they are merged on read."""

    rows: DataFrame
    key: Sequence[str]


Change = Replace | Append | Upsert


@dataclass(frozen=True)
class _ManifestEntry:
    """A table's manifest entry, listing its data directories and subsequent upserts."""

    schema: dict
    parts: Sequence[str]
    partition_by: Sequence[str] = ()
    upserts: Sequence[str] = ()
    key: Sequence[str] = ()


class OutputFolder:
    """The committed tables in ``folder``, or in a new directory under the shared checkpoint path.

    A table that has not been written here yet is read from the input tables in ``base``, and
    appends and upserts are layered on top of it. The base is never copied or modified. Its path is
    stored with each commit, so an output directory can be the input of any report or job.
    If ``base`` is itself an output directory, a new ``folder`` branches from its current snapshot.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None, base: str | None = None
    ):
        self.spark = spark
        self.folder = files.qualify_path(
            spark, str(folder or new_shared_path(spark, "output"))
        )
        base = base and files.qualify_path(spark, str(base))
        base_manifest = base and _read_latest_manifest(spark, base)
        manifest = _read_latest_manifest(spark, self.folder) or base_manifest or {}
        # The versions of the latest commit and of the latest reset.
        self.version: int = manifest.get("version", 0)
        self._reset_version: int = manifest.get("reset_version", 0)
        # Progress metadata that jobs have stored with their commits.
        self.progress: Mapping[str, object] = manifest.get("progress", {})
        self._tables = {
            name: _ManifestEntry(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }
        self._base = (
            base_manifest["base"]
            if base_manifest
            else base or manifest.get("base", self.folder)
        )
        self.inputs = InputTables(spark, self._base)

    @property
    def paths(self) -> dict[str, list[str]]:
        """The directories currently referenced by each committed table."""
        return {
            name: [*entry.parts, *entry.upserts] for name, entry in self._tables.items()
        }

    @property
    def workspace(self) -> str:
        """The working directory for files tied to committed progress; a reset starts a new one."""
        return f"{self.folder}/work-{self._reset_version}"

    def __contains__(self, name: str) -> bool:
        return name in self._tables or name in self.inputs

    def __getitem__(self, name: str) -> DataFrame:
        entry = self._tables.get(name)
        if entry is None:
            return self.inputs[name]
        df = self._read(entry, entry.parts)
        if not entry.upserts:
            return df
        change_sets = [self._read(entry, [path]) for path in entry.upserts]
        return _apply_upsert(df, _get_latest_per_key(change_sets, entry.key), entry.key)

    def commit(
        self,
        changes: Mapping[str, Change],
        progress: Mapping[str, object] | None = None,
        reset: bool = False,
    ) -> None:
        """Commit ``changes`` and ``progress`` atomically; ``reset`` drops all other state.

        Raises ``FileExistsError`` if another writer has committed since this one last did.
        """
        version = self.version + 1
        commit_dir = f"{self.folder}/{version:08d}-{uuid.uuid4().hex[:8]}"
        write_tasks = [
            partial(self._write, name, changes[name], commit_dir) for name in changes
        ]
        new_entries = dict(zip(changes, run_concurrently(self.spark, *write_tasks)))
        entries = new_entries if reset else self._tables | new_entries
        manifest = {
            "version": version,
            "reset_version": version if reset else self._reset_version,
            "base": self._base,
            "tables": {name: asdict(entry) for name, entry in entries.items()},
            "progress": {**({} if reset else self.progress), **(progress or {})},
        }
        manifest_path = f"{self.folder}/{COMMITS}/{version:08d}.json"
        files.create_text(self.spark, manifest_path, json.dumps(manifest))
        self.version, self._reset_version = version, manifest["reset_version"]
        self._tables, self.progress = entries, manifest["progress"]
        logger.info("published %s in %s", ", ".join(changes), commit_dir)

    def _write(self, name: str, change: Change, commit_dir: str) -> _ManifestEntry:
        """Write one change and return the table's new manifest entry."""
        df = change.rows
        entry = self._tables.get(name)
        path = f"{commit_dir}/{name}"
        if not entry and not isinstance(change, Replace) and name in self.inputs:
            entry = _ManifestEntry(
                self.inputs[name].schema.jsonValue(), [self.inputs.path(name)]
            )
        if entry and isinstance(change, Append):
            entry = replace(entry, parts=[*entry.parts, path])
        elif (
            entry
            and isinstance(change, Upsert)
            and len(entry.upserts) < MAX_CHANGE_SETS
        ):
            entry = replace(entry, upserts=[*entry.upserts, path], key=change.key)
        else:
            if entry and isinstance(change, Upsert):
                df = _apply_upsert(self[name], df, change.key)
            partition_by = change.partition_by if isinstance(change, Append) else ()
            entry = _ManifestEntry(df.schema.jsonValue(), [path], partition_by)
        schema = StructType.fromJson(entry.schema)
        if dict(df.dtypes) != {
            field.name: field.dataType.simpleString() for field in schema
        }:
            raise ValueError(f"rows for table {name} must be {schema.simpleString()}")
        df.write.parquet(path, partitionBy=list(entry.partition_by) or None)
        return entry

    def _read(self, table: _ManifestEntry, parts: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        reader = self.spark.read.schema(schema)
        # Partition discovery works on one root path at a time, and a base table may be partitioned.
        path_groups = (
            [[path] for path in parts] if table.partition_by else [parts[:1], parts[1:]]
        )
        dfs = (
            reader.parquet(*paths).select(schema.fieldNames())
            for paths in path_groups
            if paths
        )
        return reduce(DataFrame.union, dfs)


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """Open the tables in ``folder``, which may hold plain input tables or a job's output."""
    return OutputFolder(spark, folder)


def _read_latest_manifest(spark: SparkSession, folder: str) -> dict | None:
    names = [
        name
        for name in files.list_names(spark, f"{folder}/{COMMITS}")
        if name.endswith("json")
    ]
    return (
        json.loads(files.read_text(spark, f"{folder}/{COMMITS}/{names[-1]}"))
        if names
        else None
    )


def _apply_upsert(rows: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    return (
        rows.join(updates, list(key), "left_anti")
        .unionByName(updates)
        .select(rows.columns)
    )


def _get_latest_per_key(
    change_sets: Sequence[DataFrame], key: Sequence[str]
) -> DataFrame:
    if len(change_sets) == 1:
        return change_sets[0]
    indexed_dfs = [
        df.select(*key, struct("*").alias("row"), lit(index).alias("change_set"))
        for index, df in enumerate(change_sets)
    ]
    latest_row = max_by("row", "change_set").alias("row")
    return (
        reduce(DataFrame.union, indexed_dfs)
        .groupBy(*key)
        .agg(latest_row)
        .select("row.*")
    )
