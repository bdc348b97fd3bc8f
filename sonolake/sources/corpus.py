"""Read a directory tree of text files into a DataFrame of documents.

Spark's file sources skip empty files and names that start with a dot or an underscore, such as
``_index.md``. A knowledge base needs all of them, so tasks list and read the files directly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sonolake.sources import files
from sonolake.workspace import materialize

MARKDOWN_SUFFIX = ".md"

# Directories down to this depth are distributed across tasks; each task then lists its own subtrees recursively.
_FAN_OUT_DEPTH = 2
_FILES_PER_BATCH = 256
_FILES_PER_TASK = 10_000


def open_filesystem(root: str) -> fs.FileSystem:
    """Return a PyArrow file system for use on executors, with paths relative to the absolute URI ``root``."""
    scheme, _, location = re.sub(r"^s3[an]:", "s3:", root).partition(":")
    filesystem, base_path = fs.FileSystem.from_uri(
        f"{scheme}:{quote(location, safe='/:@')}"
    )
    return fs.SubTreeFileSystem(base_path, filesystem)


def _expand_directories(entries_df: DataFrame, root: str, recursive: bool) -> DataFrame:
    """Replace each directory in ``entries_df`` with its contents."""

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = open_filesystem(root)
        for batch in batches:
            yield batch.filter(batch["is_file"])
            for entry in batch.to_pylist():
                if not entry["is_file"]:
                    children = filesystem.get_file_info(
                        fs.FileSelector(entry["path"], recursive=recursive)
                    )
                    infos = [
                        info
                        for info in children
                        if info.type in (fs.FileType.File, fs.FileType.Directory)
                    ]
                    yield pa.record_batch(
                        [[i.path for i in infos], [i.is_file for i in infos]],
                        schema=batch.schema,
                    )

    return entries_df.mapInArrow(list_directories, "path string, is_file boolean")


def read_documents(
    spark: SparkSession, root: str, suffix: str = MARKDOWN_SUFFIX
) -> DataFrame:
    """Return the relative ``source_path`` and unmodified UTF-8 ``body`` of every file whose name ends in ``suffix``.

    Raises ``FileNotFoundError`` if no file matches.
    """
    root = files.qualify_path(spark, files.require_path(spark, root, "document folder"))
    parallelism = spark.sparkContext.defaultParallelism
    entries_df = spark.range(1, numPartitions=1).select(
        lit("").alias("path"), lit(False).alias("is_file")
    )
    for _ in range(_FAN_OUT_DEPTH):
        entries_df = _expand_directories(entries_df, root, recursive=False).repartition(
            parallelism, "path"
        )
    entries_df = _expand_directories(entries_df, root, recursive=True)
    paths_df = materialize(
        entries_df.filter(col("is_file") & col("path").endswith(suffix)).select("path")
    )
    file_count = paths_df.count()
    if not file_count:
        raise FileNotFoundError(f"No {suffix} files under {root}")

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = open_filesystem(root)
        for batch in batches:
            for offset in range(0, len(batch), _FILES_PER_BATCH):
                paths = batch["path"].slice(offset, _FILES_PER_BATCH)
                bodies = []
                for path in paths.to_pylist():
                    with filesystem.open_input_file(path) as file:
                        bodies.append(file.read().decode())
                yield pa.record_batch(
                    {"source_path": paths, "body": pa.array(bodies, pa.string())}
                )

    repartitioned_df = paths_df.repartition(
        max(parallelism, file_count // _FILES_PER_TASK), "path"
    )
    return repartitioned_df.mapInArrow(read_files, "source_path string, body string")
