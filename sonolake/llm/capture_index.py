"""A two-level index from URLs to the archive records that captured them.

Each capture is a line of text prefixed with its URL key. The lines are globally sorted and stored in independently
compressed blocks. Each block file has a sidecar sparse index with the first key of every block, and a manifest lists
the first key of every file. A lookup binary-searches the manifest and the sparse index, then reads only the byte
ranges of the blocks that may contain its key.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from contextlib import closing
from functools import lru_cache, partial
from itertools import batched, chain
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    inline,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    substr,
    to_json,
    trim,
)
from pyspark.sql.types import StructType

from sonolake.llm.shared_files import GzipMemberReader, GzipMemberWriter
from sonolake.sources import files
from sonolake.workspace import materialize

_BEFORE_HOST = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?"
_URL_PARTS = _BEFORE_HOST + r"(\[[^\]/]*\]|[^:/?#]*)([^/?#]*)([^?#]*)\??([^#]*)"
_MANIFEST = "manifest.json"
_BLOCKS_SUFFIX = ".cdxj.gz"
_DIRECTORY_SUFFIX = ".idx"
_COMPRESSION_LEVEL = 4
_BATCH_ROWS = 4096
_PROBE_SCHEMA = pa.schema(
    {
        "key": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


def url_key(url: Column) -> Column:
    """Build a SURT-style key that sorts the pages of a site together: ``org,example,blog)/path?a=1&b=2``.

    Case, scheme, credentials, a leading ``www``, default ports, query parameter order and the fragment are ignored.
    Spaces and control characters become ``%20``, and a null URL is treated as empty.
    """
    normalized_url = regexp_replace(
        lower(trim(coalesce(url, lit("")))), r"[\x00-\x20]", "%20"
    )
    host, port, path, query = (
        regexp_extract(normalized_url, _URL_PARTS, group) for group in (1, 2, 3, 4)
    )
    return concat(
        array_join(reverse(split(host, r"\.")), ","),
        regexp_replace(port, "^:(80|443)?$", ""),
        lit(")/"),
        substr(path, lit(2)),
        regexp_replace(array_join(sort_array(split(query, "&")), "&"), "^(?=.)", "?"),
    )


def write_index(captures: DataFrame, folder: str, block_lines: int) -> None:
    """Index ``captures`` by ``url``, storing all columns. The manifest is written last."""
    line = concat_ws(" ", url_key(col("url")), to_json(struct("*"))).alias("line")
    # Sort by the full line so that the captures of a single URL can span multiple files.
    lines = materialize(captures.select(line)).orderBy("line")
    write_partition = partial(_write_blocks, folder=folder, block_lines=block_lines)
    manifest = lines.mapInArrow(
        write_partition, "first_key string, file string"
    ).collect()
    files.write_text(
        captures.sparkSession, f"{folder}/.{_MANIFEST}", json.dumps(manifest)
    )
    files.rename(
        captures.sparkSession, f"{folder}/.{_MANIFEST}", f"{folder}/{_MANIFEST}"
    )


def has_index(spark: SparkSession, folder: str) -> bool:
    """Check whether ``folder`` contains a complete index."""
    return files.exists(spark, f"{folder}/{_MANIFEST}")


def find_captures(
    urls: DataFrame, folder: str, capture_schema: StructType
) -> DataFrame:
    """Look up the captures whose key matches a ``url`` in ``urls``. Each is returned once, with its ``url_key``."""
    spark = urls.sparkSession
    manifest = json.loads(
        files.read_text(
            spark, files.require_path(spark, f"{folder}/{_MANIFEST}", "capture index")
        )
    )
    keys = urls.select(url_key(col("url")).alias("key")).distinct().orderBy("key")
    locate_blocks = partial(_locate_blocks, folder=folder, manifest=manifest)
    probes = keys.mapInArrow(
        locate_blocks, "key string, file string, offset long, length long"
    )
    probes = probes.repartition("file", "offset").sortWithinPartitions("file", "offset")
    lines = probes.mapInArrow(
        partial(_read_blocks, folder=folder), "url_key string, capture string"
    )
    return lines.select("url_key", inline(array(from_json("capture", capture_schema))))


def _write_blocks(
    batches: Iterator[pa.RecordBatch], folder: str, block_lines: int
) -> Iterator[pa.RecordBatch]:
    writer, sparse_index = None, []
    for block in batched(
        chain.from_iterable(batch["line"].to_pylist() for batch in batches), block_lines
    ):
        writer = writer or GzipMemberWriter(folder, _COMPRESSION_LEVEL)
        sparse_index.append(
            (
                block[0].partition(" ")[0],
                *writer.append("\n".join([*block, ""]).encode()),
            )
        )
    if writer:
        name = writer.publish(_BLOCKS_SUFFIX)
        index_writer = GzipMemberWriter(folder, _COMPRESSION_LEVEL)
        index_writer.append(json.dumps(sparse_index).encode())
        index_writer.publish(_DIRECTORY_SUFFIX, stem=name)
        yield pa.record_batch({"first_key": [sparse_index[0][0]], "file": [name]})


def _find_covering_entries(entries: list[list], key: str) -> list[list]:
    """Return the entries whose key range may contain ``key``. The input must be sorted by first key."""
    first_key = itemgetter(0)
    return entries[
        max(bisect_left(entries, key, key=first_key) - 1, 0) : bisect_right(
            entries, key, key=first_key
        )
    ]


def _locate_blocks(
    batches: Iterator[pa.RecordBatch], folder: str, manifest: list[list]
) -> Iterator[pa.RecordBatch]:
    with closing(GzipMemberReader(folder)) as reader:
        read_sparse_index = lru_cache(2)(
            lambda name: json.loads(reader.read(name + _DIRECTORY_SUFFIX))
        )
        probes = (
            (key, name, offset, length)
            for batch in batches
            for key in batch["key"].to_pylist()
            for _, name in _find_covering_entries(manifest, key)
            for _, offset, length in _find_covering_entries(
                read_sparse_index(name), key
            )
        )
        for rows in batched(probes, _BATCH_ROWS):
            yield pa.record_batch(list(zip(*rows)), schema=_PROBE_SCHEMA)


def _read_blocks(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    with closing(GzipMemberReader(folder)) as reader:
        read_block = lru_cache(1)(
            lambda *location: reader.read(*location).decode().split("\n")[:-1]
        )

        def find_matches(key: str, *location: str | int) -> Iterator[tuple[str, str]]:
            lines = read_block(*location)
            matching_lines = lines[
                bisect_left(lines, f"{key} ") : bisect_left(lines, f"{key}!")
            ]
            return ((key, line[len(key) + 1 :]) for line in matching_lines)

        probes = (
            probe for batch in batches for probe in zip(*batch.to_pydict().values())
        )
        for rows in batched(
            chain.from_iterable(find_matches(*probe) for probe in probes), _BATCH_ROWS
        ):
            yield pa.record_batch(list(zip(*rows)), names=["url_key", "capture"])
