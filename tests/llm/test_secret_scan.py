"""Test secret detection, redaction and scan caching. All credentials here are fake."""

import hashlib
import re
from collections import Counter

from sonolake.llm.queries import secret_findings
from sonolake.llm.secret_scan import BASE_RULES, RULES, ScanCache, Rule
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import (
    frame,
    index_by,
    physical_plan,
    records,
    run_sql,
    collect_tuples,
)

HEX = "0123456789abcdef"
SECRETS = {
    f'😀 ToKeN\' : "{HEX}"': [("assign", HEX), ("hex", HEX)],
    "password=short API_KEY=twelve.chars": [("assign", "twelve.chars")],
    "toKen=not-an-ascii-name": [],
    f"AKIA{'X' * 13} AKIA{'X' * 14} {HEX[1:]} {HEX.upper()}": [
        ("access", "AKIA" + "X" * 14)
    ],
    "see ftp://me:hunter-two@example.invalid/": [("url_password", "hunter-two")],
    f"{random_text(1, 80_000, 'xyz')} {HEX}": [("hex", HEX)],
}
ROWS = [
    (i, text, "en", "web") for i, text in enumerate(SECRETS)
] + edge_case_documents()


def test_scan_returns_every_row_with_code_point_offsets(spark, at_scale):
    texts = {row[0]: row[1] for row in ROWS}
    scanned = records(ScanCache(spark).scan(with_conflicting_columns(spark, ROWS)))
    assert len(scanned) == len(ROWS)
    for row in scanned:
        text = texts[row["doc_id"]]
        assert [
            (s["kind"], text[s["start"] : s["end"]]) for s in row["findings"]
        ] == SECRETS.get(text, [])
    assert ScanCache(spark).scan(with_conflicting_columns(spark, [])).isEmpty()


def test_redaction_masks_only_secrets(spark):
    texts, redacted_df = {row[0]: row[1] for row in ROWS}, ScanCache(spark).redact(
        with_conflicting_columns(spark, ROWS), "#"
    )
    assert redacted_df.count() == len(ROWS)
    for row in records(redacted_df):
        expected = texts[row["doc_id"]]
        for _, secret in SECRETS.get(expected, []):
            expected = expected.replace(secret, "#")
        assert [row[name] for name in ("text", *CONFLICTING_COLUMNS)] == [
            expected,
            *CONFLICTING_COLUMNS,
        ]


def test_redaction_masks_all_duplicate_texts_and_preserves_columns(spark, at_scale):
    docs = with_conflicting_columns(
        spark, [(n, f"key {HEX}", "en", "web") for n in range(200)]
    )
    redacted_df = ScanCache(spark).redact(docs, "#")
    assert redacted_df.columns == docs.columns
    assert collect_tuples(redacted_df, "doc_id", "text", *CONFLICTING_COLUMNS) == [
        (n, "key #", *CONFLICTING_COLUMNS) for n in range(200)
    ]


def test_redaction_does_not_shuffle_clean_documents(spark, at_scale):
    rows = [(n, f"note {n} {HEX * (n % 50 == 0)}", "en", "web") for n in range(200)]
    rows += [
        (0, "clean under a shared id", "en", "web"),
        (None, f"lost {HEX}", "en", "web"),
        (None, None, None, None),
    ]
    redacted_df = ScanCache(spark).redact(with_conflicting_columns(spark, rows), "#")
    assert re.search("BroadcastHashJoin .* LeftAnti", physical_plan(redacted_df))
    expected = Counter(
        (doc_id, text and text.replace(HEX, "#")) for doc_id, text, *_ in rows
    )
    assert Counter(collect_tuples(redacted_df, "doc_id", "text")) == expected


def test_incremental_scan_finds_all_new_texts_in_mostly_cached_input(
    spark, tmp_path, at_scale
):
    cached_rows = [(n, f"note {n}", "en", "web") for n in range(300)]
    new_rows = [
        (doc_id, f"{doc_id} {HEX}", "en", "web")
        for doc_id in (None, 7, *range(300, 330))
    ]
    cache = ScanCache(spark, str(tmp_path))
    cache.scan(with_conflicting_columns(spark, cached_rows))
    findings_df = cache.scan(
        with_conflicting_columns(spark, cached_rows + new_rows)
    ).filter("size(findings) > 0")
    assert collect_tuples(findings_df, "doc_id") == [row[:1] for row in new_rows]
    assert cache.entries().count() == len(cached_rows + new_rows)


def test_scans_only_uncached_blob_and_rule_version_pairs(spark, tmp_path):
    def scan(history, rules):
        cache = ScanCache(spark, str(tmp_path), rules)
        findings_df = cache.scan(
            frame(spark, history, "path string, revision int, text string"),
            ["path", "revision"],
        )
        kinds = [
            [span["kind"] for span in spans]
            for *_, spans in collect_tuples(findings_df, "path", "revision", "findings")
        ]
        return kinds, sum(len(entry["scanned"]) for entry in records(cache.entries()))

    history = [("a", 1, HEX), ("a", 2, "pin 1234"), ("b", 1, HEX)]
    assert scan(history, BASE_RULES) == ([["hex"], [], ["hex"]], 6)
    history += [("c", 1, HEX), ("c", 2, "new")]
    assert scan(history, BASE_RULES) == ([["hex"], [], ["hex"], ["hex"], []], 9)
    updated_rules = [
        *BASE_RULES[:2],
        Rule("hex", "[0-9a-f]{32}"),
        Rule("pin", r"pin (\d+)", group=1),
    ]
    assert scan(history, updated_rules) == ([[], ["pin"], [], [], []], 15)


def test_findings_match_reference_regex_scan_on_sample_data(spark, training_dir):
    patterns = [
        (RULES[0].pattern, 2, 12),
        ("AKIA[A-Z0-9]+", 0, 18),
        ("[0-9a-f]+", 0, 16),
    ]
    findings = index_by(records(secret_findings(spark, training_dir)), "doc_id")
    for doc in run_sql(training_dir, "FROM documents"):
        spans = sorted(
            (match.start(), i, match.end())
            for i, (pattern, group, min_length) in enumerate(patterns)
            for match in re.finditer(pattern, doc["text"], re.ASCII)
            if len(match[group]) >= min_length
        )
        serialized_spans = ",".join(
            f"{RULES[i].kind}:{start}:{end}" for start, i, end in spans
        )
        row = findings.pop(doc["doc_id"])
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(spans)
    assert not findings


def test_assignment_span_starts_at_variable_name(spark, tmp_path):
    docs = frame(
        spark,
        [(1, f'😀 token = "{HEX}" ftp://me:hunter-two@host')],
        "doc_id long, text string",
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    base_spans = "assign:2:27,hex:11:27"
    assert collect_tuples(
        secret_findings(spark, str(tmp_path)),
        "n_assign",
        "n_hex",
        "base_sha256",
        "spans",
    ) == [
        (
            1,
            1,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            f"{base_spans},url_password:38:48",
        )
    ]
