"""Round-trip tests for the CSV, JSON and JDBC sources."""

import csv
import json
from datetime import date
from itertools import product

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from sonolake.schemas import FEED_SCHEMAS, PATIENT_SCHEMA
from sonolake.sources.formats import read_csv, read_json, write_csv
from sonolake.sources.inputs import read_input
from sonolake.sources.jdbc import SETTINGS_PREFIX, JdbcDatabase, embedded_database
from tests.support import assert_same_rows, frame, records, settings, collect_tuples


@pytest.mark.parametrize("name", FEED_SCHEMAS)
def test_feed_round_trips_through_csv(spark, odd_dir, tmp_path, name):
    feed_df = read_input(spark, odd_dir, name)
    write_csv(feed_df, f"{tmp_path}/{name}")
    assert_same_rows(read_input(spark, str(tmp_path), name), feed_df)


def test_special_characters_round_trip_with_spark_and_python_csv_readers(
    spark, tmp_path
):
    # Synthetic data: every string of up to three characters that are prone to break CSV parsing.
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product('\r\n\0\t ,"\\#\ufeffa', repeat=length)
    ]
    df = frame(
        spark,
        [(text, n) for n, text in enumerate([*texts, None])],
        "text string, id int",
    )
    write_csv(df.coalesce(1), f"{tmp_path}/texts")
    assert_same_rows(read_csv(spark, f"{tmp_path}/texts", df.schema), df)
    with open(next(tmp_path.glob("texts/*.csv")), newline="", encoding="utf-8") as file:
        assert [row["text"] for row in csv.DictReader(file)] == [*texts, ""]


def test_csv_arrival_order_matches_line_order_across_file_splits(
    spark, tmp_path, at_scale
):
    lines = [",".join(PATIENT_SCHEMA.names), *[f"{n},40,F,low" for n in range(600)]]
    (tmp_path / "patients/2026-03-02").mkdir(parents=True)
    (tmp_path / "patients/2026-03-02/feed.csv").write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        feed_df = read_input(spark, str(tmp_path), "patients")
    actual = [
        row[1:]
        for row in collect_tuples(feed_df, "arrival_no", "batch_date", "patient_id")
    ]
    assert actual == [(date(2026, 3, 2), n) for n in range(600)]


def test_csv_read_fails_on_type_mismatch(spark, tmp_path):
    (tmp_path / "patients.csv").write_text(
        "patient_id,age,sex,risk_category\n1,forty,F,low\n"
    )
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_csv(spark, f"{tmp_path}/patients.csv", PATIENT_SCHEMA).collect()


def test_read_json_supports_top_level_array(spark, tmp_path):
    patients = [
        {"patient_id": 2**63 - 1, "age": None, "sex": 'é"', "risk_category": ""}
    ] * 2
    (tmp_path / "patients.json").write_text(json.dumps(patients, indent=2))
    assert (
        records(
            read_json(spark, f"{tmp_path}/patients.json", PATIENT_SCHEMA, as_array=True)
        )
        == patients
    )


def test_jdbc_append_skips_existing_keys(spark):
    df = frame(
        spark,
        [(-(2**63), "é😀 "), (0, None), (2**63 - 1, "x" * 40_000)],
        "id bigint, note string",
    )
    with embedded_database(spark) as database:
        database.create_table("notes", df.schema, "id")
        database.append_new("notes", df.filter("id = 0"), "id")
        database.create_table("notes", df.schema, "id")
        database.append_new("notes", df.select("note", "id"), "id")
        stored_df = database.read("notes", "id")
        assert stored_df.rdd.getNumPartitions() > 1
        assert_same_rows(stored_df, df)


def test_jdbc_append_retries_missing_rows_after_partial_failure(spark, monkeypatch):
    df = spark.range(100)

    def write_half_and_fail(_, url, table, **options):
        monkeypatch.undo()
        df.filter("id < 50").write.jdbc(url, table, **options)
        raise PySparkException("an executor was lost")

    with embedded_database(spark) as database:
        database.create_table("numbers", df.schema, "id")
        monkeypatch.setattr(DataFrameWriter, "jdbc", write_half_and_fail)
        database.append_new("numbers", df, "id")
        assert_same_rows(database.read("numbers", "id", like=df), df)


def test_jdbc_settings_load_from_session_and_repr_hides_password(spark):
    # Dummy URL and password; no connection is opened.
    jdbc_conf = {
        f"{SETTINGS_PREFIX}url": "jdbc:postgresql://example.invalid/db",
        f"{SETTINGS_PREFIX}password": "made-up",
    }
    with settings(spark, jdbc_conf):
        database = JdbcDatabase.from_settings(spark)
    assert (database.url, database.properties) == (
        "jdbc:postgresql://example.invalid/db",
        {"password": "made-up"},
    )
    assert "made-up" not in repr(database)
    assert JdbcDatabase.from_settings(spark) is None
