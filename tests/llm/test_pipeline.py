"""End-to-end tests that each corpus pipeline stage is applied to the previous stage's output."""

import zlib
from collections import Counter

import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from sonolake import cli
from sonolake.llm.__main__ import JOBS
from sonolake.llm.queries import materialize_sequences, sequence_layout
from sonolake.llm.tokens import ID_BYTES
from tests.llm.corpus import edge_case_documents, random_text, with_conflicting_columns
from tests.support import index_by, records, collect_tuples


def run(spark, tmp_path, rows):
    docs = with_conflicting_columns(spark, rows).selectExpr(
        "*", "CAST(length(text) AS long) AS n_chars"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages")
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/stages/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    return [records(df) for df in stage_dfs]


def ids(rows):
    return Counter(row["doc_id"] for row in rows)


def test_pipeline_applies_each_stage_and_keeps_clean_documents(spark, tmp_path):
    clean_rows = [(n, random_text(n, 300), "en", "abc"[n % 3]) for n in range(30)]
    # A near-duplicate and a document containing a fake password.
    dirty_rows = [
        (40, clean_rows[0][1] + " more", "en", "a"),
        (41, "my password = correct-horse-battery", "en", "b"),
    ]
    rows = clean_rows + dirty_rows + edge_case_documents()
    language_filtered, deduplicated, redacted, mixed, packed = run(
        spark, tmp_path, rows
    )

    assert Counter(row[0] for row in rows) - ids(language_filtered) == dict.fromkeys(
        [9000, 9001, 9002, -(2**63)], 1
    )
    assert ids(language_filtered) - ids(deduplicated) == {40: 1, 9005: 1, 9006: 1}
    assert [row["text"] for row in redacted if row not in deduplicated] == [
        "my password = [REDACTED]"
    ]
    assert ids(redacted) == ids(deduplicated)
    words_before, words_after = (
        sum(len(row["text"].encode().split()) for row in stage)
        for stage in (redacted, mixed)
    )
    assert abs(words_after - 1.5 * words_before) <= 3 and max(ids(mixed).values()) == 2
    assert all(row["n_chars"] == len(row["text"]) for row in mixed)
    assert ids(row for row in packed if row["piece"] == 0) == ids(mixed)

    sequences = index_by(
        records(corpus_pipeline.training_sequences(spark, f"{tmp_path}/stages")),
        "sequence_id",
    )
    assert sum(len(row["ids"]) for row in sequences.values()) == ID_BYTES * sum(
        row["length"] for row in packed
    )
    for piece in packed:
        tokens = sequences[piece["sequence_id"]]["ids"][ID_BYTES * piece["offset"] :][
            : ID_BYTES * piece["length"]
        ]
        assert zlib.crc32(tokens) == piece["ids_crc32"]


def test_materialize_sequences_raises_if_text_changed_since_layout(spark):
    original_df, modified_df = (
        with_conflicting_columns(spark, [(1, text, "en", "web")])
        for text in ("one text", "two texts")
    )
    with pytest.raises(PySparkException, match="No text gives the piece"):
        materialize_sequences(sequence_layout(original_df), modified_df).collect()


def test_interrupted_run_resumes_after_last_completed_stage_and_ignores_stale_output(
    spark, tmp_path, monkeypatch
):
    started_stages = []
    failing_stages = set()
    output_dir = f"{tmp_path}/stages"

    def make_stage(name):
        def append_stage_name(spark, docs, sf_dir):
            started_stages.append(name)
            if name in failing_stages:
                raise InterruptedError(name)
            return docs.selectExpr(f"concat(text, '{name}') AS text")

        return name, append_stage_name

    def run_with_text(text, **options):
        with_conflicting_columns(spark, [(1, text, "en", "web")]).write.parquet(
            f"{tmp_path}/{text}/documents.parquet"
        )
        return corpus_pipeline.run(spark, f"{tmp_path}/{text}", output_dir, **options)

    monkeypatch.setattr(corpus_pipeline, "STAGES", [make_stage(name) for name in "abc"])
    assert collect_tuples(run_with_text("old", resume=True), "text") == [("oldabc",)]
    failing_stages.add("b")
    with pytest.raises(InterruptedError):
        run_with_text("new")
    with pytest.raises(FileNotFoundError):
        corpus_pipeline.training_sequences(spark, output_dir)
    failing_stages.clear()
    assert collect_tuples(
        corpus_pipeline.run(spark, f"{tmp_path}/new", output_dir, resume=True), "text"
    ) == [("newabc",)]
    assert started_stages == [*"abc", *"ab", *"bc"]


def test_corpus_jobs_run_from_cli(spark, tmp_path, sample_dir):
    cli.main(
        ["secret_findings", "--data-dir", sample_dir, "--save", f"{tmp_path}/found"],
        spark,
        JOBS,
    )
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/found"), "doc_id"
    ) == collect_tuples(docs, "doc_id")
    assert (
        cli.build_parser([corpus_pipeline.run])
        .parse_args(["run", "--sf-dir", sample_dir, "--resume"])
        .resume
    )


def test_every_stage_handles_empty_input(spark, tmp_path):
    assert run(spark, tmp_path, []) == [[]] * len(corpus_pipeline.STAGES)
