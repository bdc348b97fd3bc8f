"""Round-trip tests for WARC archives, read with both this library and a plain sequential reader."""

import gzip
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from sonolake.llm.capture_index import url_key
from sonolake.llm.queries import archived_pages
from sonolake.llm.queries_sql import PAGE_RECORDS
from sonolake.llm.warc import WebArchive
from tests.llm.corpus import random_text, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    frame,
    records,
    run_sql,
    settings,
    collect_tuples,
)

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic pages, including a URL that attempts header injection and a payload that resembles a WARC record.
PAGES = [
    *[
        (n, f"https://host{n % 7}.example.org/{n}", f"<p>é {n % 90}</p>")
        for n in range(120)
    ],
    *[(n, "http://busy.example.com/", f"<p>version {n}</p>") for n in range(200, 260)],
    (300, None, None),
    (301, "", ""),
    (302, "http://example.com/a b\r\nWARC-Type: forged", "WARC/1.1\r\n\r\n\0\r\n\r\n"),
    (303, "http://😀.example/￿", random_text(1, 200_000)),
    (304, "http://example.com/twice", "twice"),
    (304, "http://example.com/twice", "twice"),
    (None, "http://example.com/nameless", "twice"),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    pages_df = with_conflicting_columns(spark, PAGES, PAGE_SCHEMA)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        return WebArchive(spark, str(tmp_path_factory.mktemp("archive"))).write(
            pages_df, file_bytes=4000, block_lines=5
        )


def get_archive_dir(archive):
    return Path(archive.path.removeprefix("file:"))


def make_url_df(spark, *urls):
    return frame(spark, list(zip(urls)), "url string")


def test_pages_round_trip_and_identical_payloads_are_deduplicated(spark, archive):
    def build_expected_row(page_id, url, html):
        first_id = min(
            other_id
            for other_id, _, body in PAGES
            if (body or "") == (html or "") and other_id is not None
        )
        type_and_ref = (
            ("response", None) if page_id in (None, first_id) else ("revisit", first_id)
        )
        return page_id, url, *type_and_ref, (html or "").encode()

    actual = records(
        archive.read(make_url_df(spark, *[page[1] for page in PAGES])).drop(
            "payload_digest"
        )
    )
    assert Counter(tuple(row.values()) for row in actual) == Counter(
        build_expected_row(*page) for page in PAGES
    )


def test_warc_files_are_valid_for_a_sequential_reader(archive):
    headers = []
    for path in (get_archive_dir(archive) / "warc").glob("*.warc.gz"):
        with gzip.open(path) as file:
            while version := file.readline():
                headers.append(
                    dict(
                        line.decode().strip().split(": ", 1)
                        for line in iter(file.readline, b"\r\n")
                    )
                )
                block = file.read(int(headers[-1]["Content-Length"]))
                assert (version, block[:8], file.read(4)) == (
                    b"WARC/1.1\r\n",
                    b"HTTP/1.1",
                    b"\r\n\r\n",
                )
    assert len(headers) == len(PAGES)
    responses = {
        h["WARC-Record-ID"]: h["WARC-Payload-Digest"]
        for h in headers
        if h["WARC-Type"] == "response"
    }
    revisits = [header for header in headers if header["WARC-Type"] != "response"]
    assert revisits and all(
        responses[h["WARC-Refers-To"]] == h["WARC-Payload-Digest"] for h in revisits
    )


def test_lookup_returns_exactly_the_captures_of_requested_urls(spark, archive):
    urls_df = make_url_df(
        spark,
        "HTTP://www.Host3.example.org:80/10#top",
        "busy.example.com",
        "http://unknown.example/",
    )
    assert collect_tuples(archive.read(urls_df), "page_id") == [
        (n,) for n in (10, *range(200, 260))
    ]
    files = [
        gzip.decompress(path.read_bytes()).splitlines()
        for path in get_archive_dir(archive).glob("index/*.cdxj.gz")
    ]
    lines = [line for file in sorted(files) for line in file]
    assert len(files) > 1 and lines == sorted(lines)


def test_url_key_reverses_host_and_sorts_query_parameters(spark):
    expected_keys = {
        "https://me@www2.Blog.Example.org:443/A?z=1&a=2#top": "org,example,blog)/a?a=2&z=1",
        "http://example.org:8080": "org,example:8080)/",
        None: ")/",
    }
    assert (
        dict(
            make_url_df(spark, *expected_keys)
            .withColumn("key", url_key(col("url")))
            .collect()
        )
        == expected_keys
    )


def test_empty_archive_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    empty_archive = WebArchive(spark, str(tmp_path)).write(
        frame(spark, [], PAGE_SCHEMA)
    )
    assert empty_archive.read(make_url_df(spark, "http://example.com/")).isEmpty()
    with pytest.raises(FileExistsError):
        empty_archive.write(frame(spark, PAGES[:1], PAGE_SCHEMA))


def test_archived_pages_match_reference_sql(spark, sample_dir):
    assert_same_rows(
        archived_pages(spark, sample_dir), run_sql(sample_dir, PAGE_RECORDS)
    )
