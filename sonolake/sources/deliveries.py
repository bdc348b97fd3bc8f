"""Ingest CSV feeds and track which files have already been loaded into a table.

A file is identified by its inbox-relative path and its content, and a row by its file and position in that file. A
row's ``arrival_no`` encodes the file number and that position. A file whose content changes is treated as a new file.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    substr,
    unix_micros,
    xxhash64,
)

from sonolake.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DELIVERY_SCHEMA,
    FEED_SCHEMAS,
    INPUT_SCHEMAS,
    STRING,
    schema,
)
from sonolake.sources import files
from sonolake.sources.formats import csv_header, parse_csv
from sonolake.sources.tables import Table
from sonolake.workspace import materialize, create_small_df

_RECORD_BITS = 36
# Keeps generated arrival numbers well above those supplied by pre-numbered feeds.
_FIRST_FILE_NO = 1 << 14

_FILE_SCHEMA = schema(source_file=STRING, size=BIGINT, modified=BIGINT)
_FILE_LISTING_SCHEMA = schema(
    _FILE_SCHEMA, location=STRING, source_uri=STRING, batch_date=DATE, is_dated=BOOLEAN
)
_FILE_LOG_SCHEMA = schema(
    _FILE_SCHEMA, digest=STRING, file_no=BIGINT, is_loaded=BOOLEAN
)
_BLOCK_SCHEMA = schema(source_uri=STRING, block_start=BIGINT)


def record_no() -> Column:
    """Return a row's 1-based position in its source CSV file, for feeds that are not pre-numbered."""
    return col("arrival_no") % (1 << _RECORD_BITS)


def delivery_columns(spark: SparkSession, inbox: str) -> list[Column]:
    """Return metadata columns for a ``binaryFile`` scan of ``inbox``, without reading file contents.

    A file's ``batch_date`` is the last date in its path, falling back to its modification date.
    """
    root = files.qualify_path(spark, inbox)
    path_date = regexp_extract("path", r".*([0-9]{4}-[0-9]{2}-[0-9]{2})", 1).try_cast(
        "date"
    )
    return [
        substr("path", lit(len(root) + 2)).alias("source_file"),
        col("length").alias("size"),
        unix_micros("modificationTime").alias("modified"),
        col("path").alias("location"),
        col("_metadata.file_path").alias("source_uri"),
        coalesce(path_date, col("modificationTime").cast("date")).alias("batch_date"),
        path_date.isNotNull().alias("is_dated"),
    ]


def feed_pattern(inbox: str, name: str) -> str:
    """Return a glob pattern for ``<name>.csv``, ``<date>/<name>.csv`` and the directory ``<name>`` in ``inbox``."""
    return f"{files.escape_glob(inbox)}/{{{name},{name}.csv,????-??-??/{name}.csv}}"


def list_files(spark: SparkSession, inbox: str, pattern: str) -> DataFrame:
    """Return ``delivery_columns`` for files in ``inbox`` that match ``pattern`` or are under a matching directory."""
    return spark.read.load(pattern, "binaryFile", recursiveFileLookup=True).select(
        *delivery_columns(spark, inbox)
    )


@dataclass(frozen=True)
class _CsvScan:
    """A feed's files in arrival order, their staged records, and the record count and hash of each input split."""

    name: str
    listed: list[Row]
    staged: DataFrame
    blocks: dict[str, list[Row]]

    @classmethod
    def of(
        cls, files_df: DataFrame, name: str, stage: Callable[[DataFrame], DataFrame]
    ) -> _CsvScan:
        spark = files_df.sparkSession
        listing = sorted(
            files_df.collect(), key=lambda f: (f.batch_date, f.source_file)
        )
        if not listing:
            return cls(
                name,
                [],
                stage(
                    create_small_df(
                        spark,
                        [],
                        schema(FEED_SCHEMAS[name], _BLOCK_SCHEMA, scan_no=BIGINT),
                    )
                ),
                {},
            )
        is_prenumbered = (
            csv_header(spark, listing[0].location)[: len(DELIVERY_SCHEMA)]
            == DELIVERY_SCHEMA.names
        )
        csv_schema = INPUT_SCHEMAS[name] if is_prenumbered else FEED_SCHEMAS[name]
        lineage = {
            "source_uri": col("_metadata.file_path"),
            "block_start": col("_metadata.file_block_start"),
            "scan_no": monotonically_increasing_id(),
        }
        staged = parse_csv(
            spark,
            [f.location for f in listing],
            csv_schema,
            lambda df: stage(df.withColumns(lineage)),
        )
        row_hash = xxhash64(*csv_schema.names, *map(isnull, csv_schema.names)).cast(
            "decimal(38, 0)"
        )
        aggregates = [
            F.min("scan_no").alias("first"),
            count("*").alias("records"),
            F.sum(row_hash).alias("content"),
        ]
        blocks = sorted(staged.groupBy(*_BLOCK_SCHEMA.names).agg(*aggregates).collect())
        return cls(
            name,
            listing,
            staged,
            {
                uri: list(group)
                for uri, group in groupby(blocks, lambda b: b.source_uri)
            },
        )

    def digest(self, file: Row) -> str:
        """Return a checksum of the file's records that is independent of how the file was split across tasks."""
        blocks = self.blocks.get(file.source_uri, [])
        return f"{sum(block.records for block in blocks)}:{sum(int(block.content) for block in blocks)}"

    def rows(self, file_nos: Mapping[Row, int]) -> DataFrame:
        """Return the feed rows of the files in ``file_nos``, adding ``arrival_no`` and ``batch_date`` if absent."""
        offsets = []
        for file, file_no in file_nos.items():
            arrival_no = (file_no << _RECORD_BITS) + 1
            for block in self.blocks.get(file.source_uri, []):
                offsets.append(
                    (
                        block.source_uri,
                        block.block_start,
                        arrival_no - block.first,
                        file.batch_date,
                    )
                )
                arrival_no += block.records
        # Small enough to broadcast: one row per input split, as in the scan's own plan.
        offsets = broadcast(
            create_small_df(
                self.staged.sparkSession,
                offsets,
                schema(_BLOCK_SCHEMA, shift=BIGINT, day=DATE),
            )
        )
        df = self.staged.join(offsets, _BLOCK_SCHEMA.names)
        if "arrival_no" not in df.columns:
            df = df.withColumns(
                {"arrival_no": col("scan_no") + col("shift"), "batch_date": col("day")}
            )
        return df.select(*INPUT_SCHEMAS[self.name].names)


def read_csv_feed(spark: SparkSession, inbox: str, name: str) -> DataFrame:
    """Read a feed's CSV files, numbering rows by date, path and line unless they start with ``arrival_no, batch_date``.

    Generated arrival numbers are not stable across reads. Use a ``FileLog`` for rows that will be persisted.
    """
    scan = _CsvScan.of(
        list_files(spark, inbox, feed_pattern(inbox, name)), name, materialize
    )
    return scan.rows(
        {file: file_no for file_no, file in enumerate(scan.listed, _FIRST_FILE_NO)}
    )


@dataclass(frozen=True)
class IncrementalExtract:
    """The ``rows`` not yet loaded into a table. Call ``finish`` after loading so they are not extracted again."""

    rows: DataFrame
    finish: Callable[[], None] = lambda: None


class FileLog:
    """An ingestion log of the source files for ``table`` and their stable file numbers.

    A file is assigned its number before its rows are loaded and is marked as loaded afterwards. If the job stops in
    between, the rows are replayed with the same ``arrival_no``, which lets the load deduplicate them.
    """

    def __init__(self, table: Table):
        self.table = Table(table.spark, f"{table.path}/files", _FILE_LOG_SCHEMA)

    def extract(
        self, files_df: DataFrame, name: str, stage: Callable[[DataFrame], DataFrame]
    ) -> IncrementalExtract:
        """Stage the files in ``files_df`` that have not been loaded yet for feed ``name``.

        A loaded file with a date in its path is skipped if its size and modification time are unchanged. All other
        files are read and compared by checksum.
        """
        log_df = self.table.read()
        loaded_df = log_df.filter("is_loaded").select(
            *_FILE_SCHEMA.names, lit(True).alias("is_dated")
        )
        scan = _CsvScan.of(
            files_df.join(loaded_df, loaded_df.columns, "anti").select(
                *_FILE_LISTING_SCHEMA.names
            ),
            name,
            stage,
        )

        entries = log_df.filter(
            col("source_file").isin([file.source_file for file in scan.listed])
        )
        entries = (
            entries.groupBy("source_file", "digest")
            .agg(F.max("file_no"), F.max("is_loaded"))
            .collect()
        )
        logged = {
            (path, digest): (file_no, is_loaded)
            for path, digest, file_no, is_loaded in entries
        }
        last_file_no, file_nos, pending = (
            self.table.counter("last_file_no", _FIRST_FILE_NO - 1),
            {},
            {},
        )
        for file in scan.listed:
            file_nos[file], is_loaded = logged.get(
                (file.source_file, scan.digest(file)), (last_file_no + 1, False)
            )
            last_file_no = max(last_file_no, file_nos[file])
            if not is_loaded:
                pending[file] = file_nos[file]

        def log_files(listing: Sequence[Row], is_loaded: bool) -> None:
            rows = [
                (
                    f.source_file,
                    f.size,
                    f.modified,
                    scan.digest(f),
                    file_nos[f],
                    is_loaded,
                )
                for f in listing
            ]
            if rows:
                self.table.append(
                    create_small_df(self.table.spark, rows, _FILE_LOG_SCHEMA),
                    last_file_no=last_file_no,
                )

        log_files(list(pending), is_loaded=False)
        return IncrementalExtract(
            scan.rows(pending), lambda: log_files(scan.listed, is_loaded=True)
        )
