"""Parquet tables with atomic commits.

Plain Parquet directories cannot be overwritten safely during concurrent reads, or by a job that may fail midway. This
is a minimal solution: Spark writes every change to new directories, and then a small manifest lists the directories
that make up the new version. To use Delta Lake or Iceberg instead, only the ``Table`` class needs to change.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from sonolake.operators.layout import cluster_by_partition
from sonolake.operators.skew import get_slice_rows
from sonolake.sources import files
from sonolake.workspace import DENSE_PARQUET, materialize, read_by_file, create_small_df

_PARTITION_COLUMN = "part"
_STORED_BYTES_PER_ROW = 4
# Data directories written by the current run, keyed by path.
_own_writes: dict[str, files.ManagedFolder] = {}


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its schema, data directories and writer-maintained counters."""

    columns: dict[str, Any]
    number: int = 0
    folders: list[str] = field(default_factory=list)
    counters: dict[str, int] = field(default_factory=dict)


class Table:
    """A versioned, single-writer Parquet table at ``path``.

    ``schema`` applies only to a new table; an existing table keeps its declared schema. ``partition`` is a
    low-cardinality expression, such as a row's week, that lets an update read and rewrite only the affected partitions.
    Files are sorted by the columns in ``order``. Replaced directories are retained for in-flight readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition: Column | None = None,
        order: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition = lit("all") if partition is None else partition
        self.order = order

    @property
    def name(self) -> str:
        """The name of the table's directory."""
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.version().number > 0

    def version(self) -> TableVersion:
        """Return the latest snapshot, or an empty one if nothing has been committed."""
        names = [
            name
            for name in files.list_directory(self.spark, f"{self.path}/versions")
            if name.endswith(".json")
        ]
        if not names:
            return TableVersion(self.schema.jsonValue())
        return TableVersion(
            **json.loads(
                files.read_text(self.spark, f"{self.path}/versions/{names[-1]}")
            )
        )

    def declare(self) -> None:
        """Create an empty table with the configured schema if it does not exist."""
        current = self.version()
        if not current.number:
            self._commit(current, [], {})

    def counter(self, name: str, default: int = 0) -> int:
        """Return the last committed value of the counter ``name``."""
        return self.version().counters.get(name, default)

    def partitions(self) -> set[str]:
        """Return the values of all non-empty partitions."""
        return {_parse_partition_value(folder) for folder in self.version().folders}

    def is_empty(self) -> bool:
        """Return whether the table has no rows."""
        return not self.partitions()

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``."""
        paths, table_schema = self._locate(partitions)
        return (
            self.spark.read.schema(table_schema).parquet(*paths)
            if paths
            else create_small_df(self.spark, [], table_schema)
        )

    def read_by_size(
        self, partitions: Collection[str] | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Read non-empty partitions as two DataFrames: large files (about a slice or more, one task each) and the rest."""
        paths, table_schema = self._locate(partitions)
        min_bytes = get_slice_rows(self.spark) * _STORED_BYTES_PER_ROW
        small_files_df = (
            self.spark.read.schema(table_schema)
            .parquet(*paths)
            .filter(col("_metadata.file_size") < min_bytes)
        )
        return read_by_file(self.spark, paths, table_schema, min_bytes), small_files_df

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of ``rows``."""
        partitions_df = rows.select(self.partition.alias(_PARTITION_COLUMN)).distinct()
        return {
            name
            for (name,) in partitions_df.select(
                col(_PARTITION_COLUMN).cast("string")
            ).collect()
        }

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select, reorder and cast the columns of ``rows`` to match the table schema."""
        table_schema = StructType.fromJson(self.version().columns)
        return rows.select(
            *[col(column.name).cast(column.dataType) for column in table_schema]
        )

    def unseen(
        self, rows: DataFrame, key: str, like: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows whose key is not in the table. ``rows`` must be unique by ``key``.

        Keys increase over time, so filtering on the incoming key range skips most stored files and often avoids the
        anti join. If given, ``like`` supplies the range: a cheaper DataFrame that contains every key in ``rows``.
        """
        if self.is_empty():
            return rows
        min_key, max_key = (
            (rows if like is None else like).agg(F.min(key), F.max(key)).first()
        )
        existing_keys = (
            self.read().filter(col(key).between(min_key, max_key)).select(key)
        )
        return (
            materialize(rows.join(existing_keys, key, "anti"))
            if existing_keys.count()
            else rows
        )

    def append(
        self,
        rows: DataFrame,
        id_column: str | None = None,
        rebalance: bool = True,
        **counters: int,
    ) -> None:
        """Append rows, matching columns by name. Nothing is committed if the input is empty.

        If ``id_column`` names a column generated by ``with_sequential_id``, only rows that are not already clustered
        by partition are shuffled. For ``rebalance``, see ``replace``.
        """
        current = self.version()
        if new_folders := self._write(self._laid_out(rows, rebalance, id_column)):
            self._commit(current, current.folders + new_folders, counters)

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        rebalance: bool = True,
        **counters: int,
    ) -> None:
        """Overwrite the whole table, or only the given ``partitions``, with ``rows``.

        Pass ``rebalance=False`` to skip the shuffle when the rows are already evenly distributed across tasks.
        """
        current = self.version()
        retained_folders = (
            []
            if partitions is None
            else [
                f
                for f in current.folders
                if _parse_partition_value(f) not in partitions
            ]
        )
        self._commit(
            current,
            retained_folders + self._write(self._laid_out(rows, rebalance)),
            counters,
        )

    def compact(
        self, transform: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> None:
        """Rewrite partitions that span multiple directories, applying ``transform``. Requires exclusive table access.

        Replaced directories written by this run are then released. Those from earlier runs stay in ``unused_folders``.
        """
        folder_counts = Counter(map(_parse_partition_value, self.version().folders))
        if fragmented := {
            partition for partition, count in folder_counts.items() if count > 1
        }:
            self.replace(transform(self.read(fragmented)), fragmented)
        for folder in self.unused_folders():
            write_path, _, partition_dir = folder.rpartition("/")
            if write_path in _own_writes:
                _own_writes[write_path].release_part(partition_dir)

    def unused_folders(self) -> list[str]:
        """List directories not referenced by the current version. They can be deleted once no job is running."""
        write_dirs = [
            f"data/{name}"
            for name in files.list_directory(self.spark, f"{self.path}/data")
        ]
        unused = {
            folder for write_dir in write_dirs for folder in self._folders(write_dir)
        } - set(self.version().folders)
        return sorted(f"{self.path}/{folder}" for folder in unused)

    def _locate(
        self, partitions: Collection[str] | None
    ) -> tuple[list[str], StructType]:
        current = self.version()
        folders = [
            folder
            for folder in current.folders
            if partitions is None or _parse_partition_value(folder) in partitions
        ]
        return [f"{self.path}/{folder}" for folder in folders], StructType.fromJson(
            current.columns
        )

    def _folders(self, write_dir: str) -> list[str]:
        names = files.list_directory(self.spark, f"{self.path}/{write_dir}")
        return [
            f"{write_dir}/{name}"
            for name in names
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]

    def _laid_out(
        self, rows: DataFrame, rebalance: bool, id_column: str | None = None
    ) -> DataFrame:
        """Partition rows for writing. Rebalancing minimizes the file count and splits large partitions across tasks."""
        output_df = self.conform(rows).withColumn(_PARTITION_COLUMN, self.partition)
        if id_column:
            return cluster_by_partition(output_df, _PARTITION_COLUMN, id_column)
        return (
            output_df.hint("rebalance", _PARTITION_COLUMN) if rebalance else output_df
        )

    def _write(self, df: DataFrame) -> list[str]:
        write_dir = files.ManagedFolder(self.spark, f"{self.path}/data", "write")
        _own_writes[write_dir.path] = write_dir
        writer = df.sortWithinPartitions(_PARTITION_COLUMN, *self.order).write.options(
            **DENSE_PARQUET
        )
        writer.parquet(write_dir.path, "append", _PARTITION_COLUMN)
        return self._folders(f"data/{write_dir.name}")

    def _commit(
        self, base: TableVersion, folders: list[str], counters: dict[str, int]
    ) -> None:
        """Commit the version after ``base``. Raise ``FileExistsError`` if a concurrent writer committed it first."""
        version = TableVersion(
            base.columns, base.number + 1, folders, base.counters | counters
        )
        temp_path = f"{self.path}/versions/{uuid4().hex}.draft"
        files.write_text(self.spark, temp_path, json.dumps(asdict(version)))
        files.rename(
            self.spark, temp_path, f"{self.path}/versions/{version.number:012d}.json"
        )


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
