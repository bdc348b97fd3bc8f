"""End-to-end tests for training on the exported dataset, saving the best model and scoring requests."""

import json
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from sonolake.models.followup import load_classifier
from sonolake.operators.requests import REQUEST_FIELDS
from sonolake.plans import experiments, followup, modeling, streams
from sonolake.sources.formats import read_csv
from sonolake.sources.runs import read_runs
from sonolake.streaming.scoring import PredictionLog
from tests.odd_tables import REQUEST, make_edge_case_tables
from tests.support import (
    assert_same_rows,
    index_by,
    records,
    collect_tuples,
    write_tables,
)


def failed_fields(payload):
    """Return the request fields that fail validation, using a pure Python reference implementation."""

    def reject_constant(constant):
        raise ValueError(constant)

    def parse_number(name):
        value = body.get(name)
        is_numeric_string = isinstance(value, str) and re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", value
        )
        return (
            float(value) if is_numeric_string or isinstance(value, int | float) else -1
        )

    try:
        body = json.loads(payload, parse_constant=reject_constant)
    except (TypeError, ValueError):
        body = None
    if not isinstance(body, dict):
        return ["payload"]
    field_checks = {
        "age": parse_number("age") in range(121),
        "sex": body.get("sex") in ["M", "F"],
        "risk_category": body.get("risk_category") in ["low", "medium", "high"],
        "device_id": isinstance(body.get("device_id"), str),
        "exam_type": body.get("exam_type")
        in ["abdominal", "cardiac", "obstetric", "vascular"],
        "image_quality_score": 0 <= parse_number("image_quality_score") <= 1,
    }
    return [name for name, is_valid in field_checks.items() if not is_valid]


@pytest.fixture(scope="module")
def experiment_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("experiment"))


@pytest.fixture(scope="module")
def comparison(spark, sample_dir, experiment_dir):
    modeling.modeling_dataset(spark, sample_dir, experiment_dir)
    return records(
        followup.train_from_dataset(
            spark, f"{experiment_dir}/modeling_dataset", experiment_dir
        )
    )


@pytest.fixture(scope="module")
def model_path(comparison, experiment_dir):
    return f"{experiment_dir}/models"


def test_request_validation_matches_reference(spark, odd_dir, tmp_path):
    payloads = {
        request_id: payload
        for request_id, _, payload in make_edge_case_tables()["prediction_requests"]
    }
    results = index_by(
        records(followup.validate_requests(spark, odd_dir, str(tmp_path))), "request_id"
    )
    assert results.keys() == payloads.keys()
    for request_id, payload in payloads.items():
        expected = failed_fields(payload)
        assert (
            results[request_id]["failed_fields"],
            results[request_id]["is_valid"],
        ) == (expected, not expected)

    valid = index_by(records(spark.read.parquet(f"{tmp_path}/valid")), "request_id")
    rejected = dict(
        collect_tuples(
            spark.read.parquet(f"{tmp_path}/rejected"), "request_id", "payload"
        )
    )
    assert valid[0] == {"request_id": 0, **REQUEST}
    assert rejected == {
        request_id: payload
        for request_id, payload in payloads.items()
        if request_id not in valid
    }


def test_both_runs_are_recorded_with_their_models(spark, comparison, experiment_dir):
    assert_same_rows(read_csv(spark, f"{experiment_dir}/model_comparison"), comparison)
    ranked_runs = collect_tuples(
        experiments.compare_runs(spark, experiment_dir),
        "model_type",
        "f1_score",
        "f1_rank",
    )
    assert ranked_runs == [
        (row["model"], row["f1_score"], 2 - row["is_best"]) for row in comparison
    ]
    for name, path in collect_tuples(
        read_runs(spark, experiment_dir), "run_name", "model_path"
    ):
        assert load_classifier(spark, path).name == name


def test_saved_best_model_reproduces_confusion_matrix(
    spark, sample_dir, comparison, model_path
):
    (best_run,) = [row for row in comparison if row["is_best"]]
    test_df = modeling.stratified_split(spark, sample_dir).filter("split_name = 'test'")
    scored_df = followup.score_table(spark, sample_dir, model_path)
    confusion = Counter(
        collect_tuples(
            scored_df.join(test_df, "exam_id"), "target", "predicted_followup"
        )
    )
    assert [confusion[1, 1], confusion[0, 1], confusion[1, 0], confusion[0, 0]] == [
        best_run[name] for name in ("tp", "fp", "fn", "tn")
    ]
    assert best_run["train_rows"] + best_run["test_rows"] == scored_df.count()
    assert best_run["f1_score"] == max(row["f1_score"] for row in comparison)


def test_upload_scoring_preserves_columns_and_matches_request_scoring(
    spark, odd_dir, model_path, tmp_path
):
    upload = {"ward": "007", **dict(reversed(REQUEST.items()))}
    (tmp_path / "upload.csv").write_text(
        f"{','.join(upload)}\n{','.join(map(str, upload.values()))}\n"
    )
    (scored_row,) = records(
        followup.score_table(spark, odd_dir, model_path, f"{tmp_path}/upload.csv")
    )
    prediction = (
        followup.score_requests(spark, odd_dir, model_path)
        .filter("request_id = 0")
        .first()
    )
    assert scored_row == upload | {
        "predicted_followup": int(prediction["follow_up_required"])
    }


@pytest.mark.parametrize("name", ["logistic_regression", "random_forest"])
def test_upload_scoring_allows_any_column_name_and_treats_nan_as_missing(
    spark, comparison, experiment_dir, tmp_path, name
):
    model_path = dict(
        collect_tuples(read_runs(spark, experiment_dir), "run_name", "model_path")
    )[name]
    upload = REQUEST | dict.fromkeys(
        ["probability", "follow_up_probability", "_level", "record", "a.b"], "mine"
    )
    lines = [
        upload,
        upload.values(),
        (upload | {"image_quality_score": "NaN"}).values(),
    ]
    (tmp_path / "upload.csv").write_text(
        "\n".join(",".join(map(str, line)) for line in lines)
    )
    scored_rows = records(
        followup.score_table(spark, "", model_path, f"{tmp_path}/upload.csv")
    )
    assert [row.pop("predicted_followup") is None for row in scored_rows] == [
        False,
        True,
    ]
    assert scored_rows[0] == upload


def test_missing_feature_raises_with_column_name(spark, odd_dir, model_path, tmp_path):
    (tmp_path / "upload.csv").write_text(
        ",".join(name for name in REQUEST_FIELDS.names if name != "exam_type")
    )
    with pytest.raises(ValueError, match="exam_type"):
        followup.score_table(spark, odd_dir, model_path, f"{tmp_path}/upload.csv")


def test_missing_model_raises(spark, odd_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="saved model"):
        followup.score_requests(spark, odd_dir, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="saved model"):
        streams.stream_scoring(spark, odd_dir, f"{tmp_path}/answers", str(tmp_path))


def test_only_valid_requests_are_scored(spark, odd_dir, model_path):
    predictions_df = followup.score_requests(spark, odd_dir, model_path)
    not_null_flags = [
        col(name).isNotNull().alias(name) for name in predictions_df.columns[2:]
    ]
    assert sorted(
        predictions_df.select("is_valid", *not_null_flags).distinct().collect()
    ) == [(False,) * 4, (True,) * 4]
    for required, probability in collect_tuples(
        predictions_df.dropna(), "follow_up_required", "follow_up_probability"
    ):
        assert probability == round(probability, 4)
        assert required == (probability > 0.5) or probability == 0.5


def test_stream_scores_each_request_exactly_once_across_restarts(
    spark, odd_dir, model_path, tmp_path
):
    requests = make_edge_case_tables()["prediction_requests"]
    for batch_id in range(3):
        write_tables(
            tmp_path / f"inbox/{batch_id}", prediction_requests=requests[batch_id::3]
        )
        streams.stream_scoring(
            spark, f"{tmp_path}/inbox", f"{tmp_path}/answers", model_path
        ).awaitTermination()
    streamed_df = (
        PredictionLog(spark, f"{tmp_path}/answers", model_path)
        .read()
        .drop("failed_fields")
    )
    assert_same_rows(streamed_df, followup.score_requests(spark, odd_dir, model_path))
