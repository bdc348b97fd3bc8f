"""Write WARC 1.1 web archives with payload deduplication, and read pages back by URL.

An archive is a directory with ``warc/*.warc.gz``, one gzip member per record, and a ``capture_index`` under ``index/``.
Tasks read and write the files directly, so the directory must be on storage accessible to both Spark and Arrow.
The index references only files from successful task attempts, and writing it commits the archive.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from contextlib import closing
from datetime import UTC, datetime
from functools import lru_cache, partial
from itertools import chain, islice
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    sha1,
    shiftright,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from sonolake.llm.capture_index import find_captures, has_index, write_index
from sonolake.llm.groups import shuffle_partitions, with_group_aggregates
from sonolake.llm.shared_files import GzipMemberReader, GzipMemberWriter
from sonolake.sources import files
from sonolake.workspace import materialize, scratch_scope

_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS_PER_FILE = 200_000
_READ_SPAN_BITS = 20

_LOCATION_TYPE = pa.struct(
    {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
_WRITTEN_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "digest": pa.binary(),
        "is_revisit": pa.bool_(),
        "record": _LOCATION_TYPE,
    }
)
_CAPTURE_SCHEMA = pa.schema(
    {"url": pa.string(), "record": _LOCATION_TYPE, "original": _LOCATION_TYPE}
)
_PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


class WebArchive:
    """A WARC archive stored in the directory ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = files.qualify_path(spark, path)

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 0,
        file_bytes: int = 1 << 30,
        block_lines: int = 256,
        level: int = 1,
    ) -> WebArchive:
        """Write one record per row of ``page_id``, ``url`` and ``html``, dated ``captured_at`` (default: now).

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` becomes the
        response record and the others become revisit records. Rows with a null id, or the same id as the response,
        are also written as responses. Null ``html`` and ``url`` values are treated as empty. Other columns are
        ignored, and empty input produces an empty archive. Raises ``FileExistsError`` if the archive already exists.
        """
        if has_index(self.spark, f"{self.path}/index"):
            raise FileExistsError(f"There is an archive at {self.path}")
        payload = coalesce("html", lit("")).cast("binary")
        digest = unhex(sha1(payload))
        df = pages.select(
            col("page_id").cast("long"),
            "url",
            payload.alias("payload"),
            digest.alias("digest"),
        )
        page_ref = when(col("page_id").isNotNull(), struct("page_id", "url"))
        df = with_group_aggregates(df, "digest", "page_id", original=(F.min, page_ref))
        is_revisit = (col("page_id") > col("original.page_id")) & (
            length("payload") >= min_revisit_bytes
        )
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        write_partition = partial(
            _write_files,
            folder=f"{self.path}/warc",
            date=date,
            file_bytes=file_bytes,
            level=level,
        )
        df = df.withColumn("original", when(is_revisit, col("original")))
        with scratch_scope():
            written_df = materialize(
                df.mapInArrow(write_partition, from_arrow_schema(_WRITTEN_SCHEMA))
            )
            write_index(
                _resolve_revisits(written_df), f"{self.path}/index", block_lines
            )
        return self

    def captures(self, urls: DataFrame) -> DataFrame:
        """Return the index entries for each ``url``: the ``record`` location and, for revisits, the ``original``."""
        return find_captures(
            urls, f"{self.path}/index", from_arrow_schema(_CAPTURE_SCHEMA)
        )

    def read(self, urls: DataFrame) -> DataFrame:
        """Read each record whose URL key matches a ``url`` in ``urls`` exactly once. Unknown URLs are skipped.

        Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest`` (Base32 SHA-1) and the full
        ``payload``, which for a revisit is read from the original response. A digest mismatch raises an error.
        """
        payload_location = coalesce("original", "record")
        partition_keys = [
            col("record.file"),
            shiftright("record.offset", _READ_SPAN_BITS),
        ]
        captures = (
            self.captures(urls)
            .drop("url_key")
            .repartition(shuffle_partitions(self.spark), *partition_keys)
        )
        captures = captures.sortWithinPartitions(
            payload_location["file"], payload_location["offset"]
        )
        return captures.mapInArrow(
            partial(_read_pages, folder=f"{self.path}/warc"),
            from_arrow_schema(_PAGE_SCHEMA),
        )


def _resolve_revisits(written_df: DataFrame) -> DataFrame:
    """Resolve each revisit to the location of a response with the same payload digest."""
    response_location = when(~col("is_revisit"), col("record"))
    resolved_df = with_group_aggregates(
        written_df, "digest", "record", original=(F.min, response_location)
    )
    return resolved_df.select(
        "url", "record", when(col("is_revisit"), col("original")).alias("original")
    )


def _target_uri(url: str | None) -> str:
    return quote(url, safe=punctuation) if url else "about:blank"


def _record_id(page: dict, digest: str, date: str) -> str:
    name = f"{page['url']} {page['page_id']} {digest} {date}"
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, name)}>"


def format_record(page: dict, date: str) -> bytes:
    """Serialize a page as a response record, or as a revisit record if it has an ``original``."""
    payload = page["payload"]
    original = page["original"]
    digest = base64.b32encode(page["digest"]).decode()
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    block = http_headers + _BLANK_LINE + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return _BLANK_LINE.join(["\r\n".join(lines).encode(), block, b""])


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record containing an HTTP response into its WARC header fields and the response body."""
    end = record.index(_BLANK_LINE)
    version, *lines = record[:end].decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    start = end + len(_BLANK_LINE)
    end = start + int(fields["Content-Length"])
    if not version.startswith("WARC/") or record[end:] != _BLANK_LINE:
        raise ValueError(f"Record {fields.get('WARC-Record-ID')} is damaged")
    return fields, record[record.index(_BLANK_LINE, start) + len(_BLANK_LINE) : end]


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    file_bytes: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    pages = chain.from_iterable(batch.to_pylist() for batch in batches)
    for first_page in pages:
        writer = GzipMemberWriter(folder, level)
        entries = []
        for page in chain([first_page], islice(pages, _RECORDS_PER_FILE - 1)):
            span = writer.append(format_record(page, date))
            entries.append(
                (page["url"], page["digest"], page["original"] is not None, span)
            )
            if writer.size >= file_bytes:
                break
        file_name = writer.publish(".warc.gz")
        *columns, spans = zip(*entries)
        yield pa.record_batch(
            [*columns, [(file_name, *span) for span in spans]], schema=_WRITTEN_SCHEMA
        )


def _parse_optional_int(field: str | None) -> int | None:
    return None if field is None else int(field)


def _read_pages(
    batches: Iterator[pa.RecordBatch], folder: str, batch_bytes: int = 1 << 22
) -> Iterator[pa.RecordBatch]:
    with closing(GzipMemberReader(folder)) as revisit_reader, closing(
        GzipMemberReader(folder)
    ) as response_reader:

        @lru_cache(1)
        def read_response(*location: str | int) -> tuple[dict[str, str], bytes, str]:
            fields, payload = parse_record(response_reader.read(*location))
            return (
                fields,
                payload,
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            )

        pages, buffered_bytes = [], 0
        for capture in chain.from_iterable(batch.to_pylist() for batch in batches):
            fields, payload, digest = read_response(
                *(capture["original"] or capture["record"]).values()
            )
            if capture["original"]:
                fields, _ = parse_record(
                    revisit_reader.read(*capture["record"].values())
                )
            if fields["WARC-Payload-Digest"] != f"sha1:{digest}":
                raise ValueError(
                    f"The payload of record {fields['WARC-Record-ID']} does not match its digest"
                )
            page_id, refers_to = _parse_optional_int(
                fields.get("WARC-Page-ID")
            ), _parse_optional_int(fields.get("WARC-Refers-To-Page-ID"))
            pages.append(
                (
                    page_id,
                    capture["url"],
                    fields["WARC-Type"],
                    refers_to,
                    digest,
                    payload,
                )
            )
            buffered_bytes += len(payload) + capture["record"]["length"]
            if buffered_bytes >= batch_bytes:
                yield pa.record_batch(list(zip(*pages)), schema=_PAGE_SCHEMA)
                pages, buffered_bytes = [], 0
        if pages:
            yield pa.record_batch(list(zip(*pages)), schema=_PAGE_SCHEMA)
