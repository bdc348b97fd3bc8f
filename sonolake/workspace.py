"""Scratch directories on shared storage, plus I/O and concurrency utilities for jobs.

Intermediate results that are read more than once are written under the directory configured in
``spark.checkpoint.dir``. Losing an executor then reruns one task instead of recomputing the upstream lineage.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import ContextVar, copy_context
from threading import Lock
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sonolake.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Write options for large numeric tables. Parquet v2 delta-encodes ascending ids and timestamps.
DENSE_PARQUET = {"compression": "zstd", "parquet.writer.version": "v2"}

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)
_setup_lock = Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    with _setup_lock:
        shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
                )
            shared_dir = TemporaryFolder(
                spark, f"file:{tempfile.gettempdir()}", "sonolake"
            ).path
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory on shared storage that lasts until the enclosing scope or the application ends."""
    scratch_dir = TemporaryFolder(spark, get_shared_dir(spark), label)
    if (scoped_dirs := _scope.get()) is not None:
        scoped_dirs.append(scratch_dir)
    return scratch_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Release the scratch directories created in the block on exit, so long-running jobs do not leak them."""
    scoped_dirs: list[TemporaryFolder] = []
    token = _scope.set(scoped_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for scratch_dir in scoped_dirs:
            scratch_dir.release()


def store(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Overwrite ``path`` with ``rows`` as Parquet and return a DataFrame that reads the written files."""
    rows.write.mode("overwrite").options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in a scratch directory. Later reads benefit from column pruning."""
    return store(
        rows, f"{create_scratch_dir(rows.sparkSession, 'step')}/rows", **options
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType
) -> DataFrame:
    """Create a small single-partition DataFrame that can be read without a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
    return df.coalesce(1) if records else df


def read_by_file(
    spark: SparkSession, paths: Sequence[str], schema: StructType, min_bytes: int = 0
) -> DataFrame:
    """Read the Parquet files of at least ``min_bytes``, using one task per file.

    Spark sizes input partitions by bytes, which can mean tens of millions of rows per task for highly compressed
    files. The config that prevents this is set in a separate session, so the caller's other query plans are unaffected.
    """
    scan_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        # Application-wide configs cannot be set at runtime, but the new session inherits them anyway.
        with suppress(AnalysisException):
            scan_session.conf.set(key, value)
    scan_session.conf.set(
        "spark.sql.files.openCostInBytes",
        scan_session.conf.get("spark.sql.files.maxPartitionBytes"),
    )
    scan_df = (
        scan_session.read.schema(schema)
        .parquet(*paths)
        .where(col("_metadata.file_size") >= min_bytes)
    )
    return create_small_df(spark, [], schema).union(scan_df)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so one step's straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
