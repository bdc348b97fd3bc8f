"""Incremental secret scanning across every version of every file.

Texts are keyed by SHA-256 and rules by a digest of their definition. A cache on shared storage records which
(text, rule) pairs have been scanned, along with their findings. Each run scans only uncached pairs, so a new file
version is scanned once and a new rule needs one pass with just that rule. Findings are then joined back to every path
with that content. The cache stores only offsets, never the secrets themselves.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    element_at,
    flatten,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from sonolake.functions.names import unique_column_name
from sonolake.operators.sieve import split_by_bloom_filter
from sonolake.operators.skew import lookup_join
from sonolake.sources import files
from sonolake.workspace import materialize, create_scratch_dir, scratch_scope

_SPAN_FIELDS = ("start", "end", "match_start", "match_end")
_SPAN = ", ".join(f"{field}: long" for field in _SPAN_FIELDS)
_ENTRY_SCHEMA = (
    f"blob binary, scanned array<string>, found array<struct<version: string, {_SPAN}>>"
)
_FINDINGS_TYPE = pa.list_(
    pa.struct({"version": pa.string(), **dict.fromkeys(_SPAN_FIELDS, pa.int64())})
)


@dataclass(frozen=True)
class Rule:
    """A regex rule for detecting secrets.

    A secret is capture group ``group`` of a leftmost, non-overlapping match of ``pattern``, provided it is at least
    ``min_length`` characters long. ``hint`` is an RE2 prefilter used to skip texts quickly; it must match every text
    that contains such a secret.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    hint: str = ""

    @property
    def version(self) -> str:
        """A hash that changes whenever the rule definition or the cached span fields change."""
        return hashlib.sha256(repr((astuple(self), _SPAN_FIELDS)).encode()).hexdigest()[
            :12
        ]

    def spans(self, text: str) -> list[tuple[int, int, int, int]]:
        """Return the start and exclusive end offsets, in code points, of each secret and its full match."""
        spans = (
            (match.span(self.group), match.span())
            for match in re.finditer(self.pattern, text, re.ASCII)
        )
        return [
            (start, end, *match_span)
            for (start, end), match_span in spans
            if end - start >= self.min_length
        ]


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", _ASSIGNMENT, group=2, min_length=12, hint=_ASSIGNMENT),
    Rule("access", "AKIA[A-Z0-9]+", min_length=18, hint="AKIA"),
    Rule("hex", "[0-9a-f]{16,}", hint="[0-9a-f]{16}"),
)
# Credentials in standard formats: PEM keys, JSON Web Tokens, passwords in URLs and HTTP bearer tokens.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----)?",
        hint="PRIVATE KEY-----",
    ),
    Rule(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}", hint=r"\.eyJ"
    ),
    Rule(
        "url_password",
        r"://[^\s:/@]+:([^\s/@]+)@",
        group=1,
        min_length=4,
        hint=r"://[^/]+@",
    ),
    Rule("bearer", r"\bBearer +([\w.~+/-]+=*)", group=1, min_length=20, hint="Bearer "),
)
RULES = BASE_RULES + FORMAT_RULES


def _blob() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256))


def _scan_batches(
    batches: Iterator[pa.RecordBatch], rules: Sequence[Rule]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, pending = batch["text"].fill_null(""), batch["due"]
        row_indices = pc.list_parent_indices(pending)
        findings = [[] for _ in range(batch.num_rows)]
        for rule in rules:
            version = rule.version
            pending_rows = row_indices.filter(
                pc.equal(pending.flatten(), version)
            ).to_numpy()
            matches_hint = pc.match_substring_regex(texts.take(pending_rows), rule.hint)
            for row in pending_rows[np.asarray(matches_hint, bool)]:
                findings[row] += [
                    (version, *span) for span in rule.spans(texts[row].as_py())
                ]
        yield pa.record_batch(
            {
                "blob": batch["blob"],
                "scanned": pending,
                "found": pa.array(findings, _FINDINGS_TYPE),
            }
        )


class ScanCache:
    """A cache of scan results stored under ``path``, which defaults to a new scratch directory.

    Each run's entries are committed atomically. Concurrent runs may record the same pair twice, which is harmless.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        rules: Sequence[Rule] = RULES,
    ):
        self.spark = spark
        self.path = path or create_scratch_dir(spark, "ledger")
        self.rules = tuple(rules)

    def entries(self) -> DataFrame:
        """Return one row per blob and run, with the rule versions ``scanned`` and the spans ``found``."""
        runs = [
            f"{self.path}/{name}"
            for name in files.list_directory(self.spark, self.path)
            if name.startswith("scan-")
        ]
        return self.spark.read.schema(_ENTRY_SCHEMA).parquet(*runs)

    def scan(
        self, file_versions: DataFrame, path_columns: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Update the cache and return ``path_columns`` and ``findings`` for every row of ``file_versions``.

        ``findings`` lists each secret's ``kind``, ``start`` and ``end``, sorted by start and then by rule order.
        ``match_start`` and ``match_end`` delimit the full match, such as an assignment including its variable name.
        The list is empty for a null or empty text. Null and duplicate paths are handled like any others.
        """
        paths = self._update(
            file_versions.select(struct(*path_columns).alias("path"), "text")
        )
        joined = lookup_join(paths, self._findings(), "blob", "left")
        return joined.select("path.*", coalesce("findings", array()).alias("findings"))

    def redact(self, docs: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
        """Replace each secret in ``docs`` with ``mask``, preserving all rows and columns.

        Texts without secrets are unchanged, and a Bloom filter lets most of them bypass the join with the findings.
        """
        paths = self._update(docs.select(struct("doc_id").alias("path"), "text"))
        blob_col = unique_column_name("_blob", docs)
        findings_col = unique_column_name("_findings", docs)

        @arrow_udf("string")
        def mask_secrets(texts: pa.Array, findings: pa.Array) -> pa.Array:
            pairs = zip(texts.to_pylist(), findings.to_pylist(), strict=True)
            return pa.array(
                [
                    _mask_spans(text, spans, mask) if spans else None
                    for text, spans in pairs
                ],
                pa.string(),
            )

        findings = self._findings()
        affected = lookup_join(paths, findings, "blob", "semi").select(
            xxhash64("path.doc_id").alias("holder")
        )
        candidates, clean_docs = split_by_bloom_filter(
            docs, xxhash64("doc_id"), materialize(affected)
        )
        candidates = candidates.withColumn(blob_col, _blob())
        joined = lookup_join(
            candidates,
            findings.toDF(blob_col, findings_col),
            blob_col,
            "left",
            deal_by=["doc_id"],
        )
        text = coalesce(
            mask_secrets(
                when(col(findings_col).isNotNull(), col("text")), findings_col
            ),
            "text",
        )
        return (
            joined.withColumn("text", text)
            .drop(blob_col, findings_col)
            .unionByName(clean_docs)
        )

    def _versions(self) -> Column:
        return lit([rule.version for rule in self.rules])

    def _update(self, file_versions: DataFrame) -> DataFrame:
        """Scan the uncached (blob, rule) pairs and return the ``blob`` hash of each ``path``.

        Each blob's text is read from just one of its paths, so heavily duplicated files do not cause skew. Once most
        blobs are cached, a Bloom filter also drops their texts before the shuffle.
        """
        paths = materialize(file_versions.select("path", _blob().alias("blob")))
        path_hash = xxhash64("path")
        blobs = paths.select("blob", path_hash.alias("holder")).unionByName(
            self.entries(), allowMissingColumns=True
        )
        pending_rules = array_except(self._versions(), flatten(collect_set("scanned")))
        blobs = blobs.groupBy("blob").agg(
            F.min("holder").alias("holder"), pending_rules.alias("due")
        )
        with scratch_scope():
            pending_blobs = materialize(
                blobs.filter(col("holder").isNotNull() & (size("due") > 0))
            )
            if pending_count := pending_blobs.count():
                if 2 * pending_count < paths.count():
                    file_versions = split_by_bloom_filter(
                        file_versions, path_hash, pending_blobs.select("holder")
                    ).likely
                texts = file_versions.select(
                    _blob().alias("blob"), path_hash.alias("holder"), "text"
                )
                to_scan = texts.join(pending_blobs, ["holder", "blob"]).select(
                    "blob", "due", "text"
                )
                run = f"scan-{uuid4().hex}"
                to_scan.mapInArrow(
                    partial(_scan_batches, rules=self.rules), _ENTRY_SCHEMA
                ).write.parquet(f"{self.path}/_{run}")
                files.rename(self.spark, f"{self.path}/_{run}", f"{self.path}/{run}")
        return paths

    def _findings(self) -> DataFrame:
        """Return the findings of the current rules per blob, omitting blobs that have none."""
        spans = self.entries().select("blob", inline("found"))
        spans = spans.withColumn(
            "rule", array_position(self._versions(), col("version")).cast("int")
        )
        kinds = lit([rule.kind for rule in self.rules])

        def to_finding(span: Column) -> Column:
            kind = element_at(kinds, span["rule"])
            return struct(
                kind.alias("kind"),
                *(span[field].alias(field) for field in _SPAN_FIELDS),
            )

        findings = transform(
            sort_array(collect_set(struct("start", "rule", *_SPAN_FIELDS[1:]))),
            to_finding,
        )
        return materialize(
            spans.filter(col("rule") > 0)
            .groupBy("blob")
            .agg(findings.alias("findings"))
        )


def _mask_spans(text: str, spans: Sequence[dict], mask: str) -> str:
    """Replace the sorted ``spans`` in ``text`` with ``mask``, merging overlapping or adjacent spans."""
    parts, masked_end = [], 0
    for span in spans:
        if span["start"] > masked_end or not parts:
            parts += [text[masked_end : span["start"]], mask]
        masked_end = max(masked_end, span["end"])
    return "".join(parts) + text[masked_end:]
