"""Check the train/test split, both classifiers and their metrics against brute-force reference implementations."""

import math
from dataclasses import replace
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from sonolake.models import encoding
from sonolake.models.followup import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    load_classifier,
)
from sonolake.models.logistic import Logistic
from sonolake.models.newton import NotConvergedError
from sonolake.models.random_forest import RandomForest
from sonolake.models.training_set import TrainingSet
from sonolake.operators.evaluation import evaluate
from sonolake.operators.splitting import with_stratified_split
from sonolake.plans import common, followup, modeling
from sonolake.plans.common_sql import LABELLED_EXAMS
from sonolake.plans.modeling_sql import BASELINE_RISK
from sonolake.workspace import materialize
from tests.support import (
    assert_same_rows,
    frame,
    index_by,
    records,
    run_sql,
    collect_tuples,
)

EXAMPLE_SCHEMA = "id int, kind string, size int, target int"


def area_under_curve(scores, targets):
    scores = np.array(scores)
    targets = np.array(targets)
    return np.mean(
        (np.sign(np.subtract.outer(scores[targets == 1], scores[targets == 0])) + 1) / 2
    )


def newton_probabilities(exams, categorical_cols=CATEGORICAL_FEATURES):
    """Fit a class-balanced, L2-regularised logistic regression to its optimum and return the fitted probabilities."""
    exams_pdf = pd.DataFrame(exams)
    level_codes = [
        pd.factorize(exams_pdf[name], use_na_sentinel=False)[0]
        for name in categorical_cols
    ]
    one_hot = [np.eye(codes.max() + 1)[codes] for codes in level_codes]
    matrix = np.column_stack(
        [np.ones(len(exams_pdf)), *one_hot, exams_pdf[list(NUMERIC_FEATURES)]]
    )
    target = exams_pdf["target"].to_numpy()
    weight = len(target) / (2 * np.bincount(target))[target]
    penalty = np.diag([0.0] + [1.0] * (matrix.shape[1] - 1))
    coefficients = np.zeros(matrix.shape[1])
    for _ in range(12):
        probs = 1 / (1 + np.exp(-matrix @ coefficients))
        gradient = matrix.T @ (weight * (probs - target)) + penalty @ coefficients
        coefficients -= np.linalg.solve(
            matrix.T * (weight * probs * (1 - probs)) @ matrix + penalty, gradient
        )
    return probs


@pytest.fixture(scope="module")
def examples(spark):
    """Build labelled rows whose target is 1 when kind is ``a`` or size is at least 70."""
    rng = Random(3)
    rows = [
        (n, rng.choice(["a", "b", "c", None]), rng.randrange(100)) for n in range(3000)
    ]
    return frame(
        spark,
        [(n, kind, size, int(kind == "a" or size >= 70)) for n, kind, size in rows],
        EXAMPLE_SCHEMA,
    )


@pytest.fixture(scope="module")
def training(examples):
    return TrainingSet.of(examples, "id", ["kind"], ["size"])


@pytest.mark.parametrize(
    ("zeros", "ones", "test_ones"),
    [(730, 271, 54), (5, 5, 1), (3, 1, 0), (0, 1, 1), (0, 0, 0)],
)
def test_stratified_split_has_exact_class_proportions_and_balanced_weights(
    spark, zeros, ones, test_ones
):
    df = spark.range(zeros + ones).withColumn("target", (col("id") < ones).cast("int"))
    split_rows = records(with_stratified_split(df, "id"))
    test = [row["target"] for row in split_rows if row["split_name"] == "test"]
    train = [row["target"] for row in split_rows if row["split_name"] == "train"]
    assert (len(test), sum(test)) == (math.ceil((zeros + ones) / 5), test_ones)
    weights = {
        target: len(train) / (len(set(train)) * train.count(target))
        for target in set(train)
    }
    assert all(row["class_weight"] == weights.get(row["target"]) for row in split_rows)


def test_split_depends_on_seed_but_not_partitioning(spark, training_dir):
    def get_test_ids(df):
        return {
            exam_id
            for (exam_id,) in collect_tuples(df.where("split_name = 'test'"), "exam_id")
        }

    split_df = modeling.stratified_split(spark, training_dir)
    default_ids = get_test_ids(split_df)
    reseeded_ids = get_test_ids(modeling.stratified_split(spark, training_dir, seed=1))
    assert (
        get_test_ids(
            with_stratified_split(split_df.repartition(3, "target"), "exam_id")
        )
        == default_ids
    )
    assert len(reseeded_ids) == len(default_ids)
    assert len(reseeded_ids & default_ids) / len(default_ids) == pytest.approx(
        0.2, abs=0.05
    )


@pytest.mark.parametrize("tables", ["odd_dir", "training_dir"])
def test_logistic_regression_converges_to_reference_solution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    _, probs = zip(
        *collect_tuples(
            followup.train_logistic(spark, data_dir), "exam_id", "follow_up_probability"
        )
    )
    assert probs == pytest.approx(
        newton_probabilities(run_sql(data_dir, f"{LABELLED_EXAMS} ORDER BY 1")),
        rel=1e-3,
    )


def test_logistic_regression_matches_reference_with_limited_dense_levels(
    spark, sample_dir
):
    exams_df = common.load_labelled_exams(spark, sample_dir)
    exams_df = materialize(
        exams_df.union(
            exams_df.orderBy("exam_id").limit(1).withColumn("exam_type", lit("stray"))
        )
    )
    training = TrainingSet.of(
        exams_df, "exam_id", CATEGORICAL_FEATURES, NUMERIC_FEATURES
    )
    estimator = Logistic(
        dense_levels=training.encoding.n_levels
        - training.encoding.level_counts["device_id"]
        - 1
    )
    predictions = records(estimator.fit(training).transform(exams_df))
    assert [row["probability"] for row in predictions] == pytest.approx(
        newton_probabilities(predictions), rel=1e-3
    )


def test_fit_raises_when_not_converged(training):
    with pytest.raises(NotConvergedError):
        Logistic(max_iter=1).fit(training)


def test_single_class_training_set_raises(examples):
    with pytest.raises(ValueError, match="both classes"):
        TrainingSet.of(examples.where("target = 1"), "id", ["kind"], ["size"])


def test_decision_stumps_split_at_class_boundaries(training):
    model = RandomForest(n_estimators=30, max_depth=1).fit(training)
    feature_names = dict(collect_tuples(model.encoding.features, "position", "feature"))
    roots = model.nodes[model.nodes["node_depth"] == 0].assign(
        name=lambda nodes: nodes["feature"].map(feature_names)
    )
    informative_roots = roots[roots["name"].isin(["kind_a", "size"])]
    assert set(informative_roots["name"]) == {"kind_a", "size"}
    assert set(model.nodes["probability"][informative_roots["left_node"] + 1]) == {1}
    assert set(roots["split_low"][roots["name"] == "size"]) == {4 + 70}
    assert model.book.split_points == [[size + 0.5 for size in range(99)]]


def test_numeric_feature_with_more_values_than_bins_splits_at_quantiles(training):
    model = RandomForest(n_estimators=1, max_depth=0, max_bins=4).fit(training)
    assert model.book.split_points == [[12.5, 37.5, 62.5]]


def test_random_forest_learns_target_rule_regardless_of_row_order(
    spark, examples, training, tmp_path
):
    estimator = RandomForest(n_estimators=40, max_depth=4)
    model = estimator.fit(training)
    predictions_df = model.transform(examples)
    assert predictions_df.where("(probability > 0.5) != (target = 1)").isEmpty()
    assert model.nodes.equals(
        estimator.fit(
            replace(training, rows=training.rows.repartition(3, "target"))
        ).nodes
    )

    importances = dict(collect_tuples(model.importances(), "feature", "importance"))
    assert sum(importances.values()) == pytest.approx(1)
    assert set(sorted(importances, key=importances.get)[-2:]) == {"kind_a", "size"}

    model.save(spark, str(tmp_path))
    assert_same_rows(
        load_classifier(spark, str(tmp_path)).transform(examples), predictions_df
    )


@pytest.mark.parametrize(
    "estimator", [Logistic(), RandomForest(n_estimators=5, max_depth=2)], ids=repr
)
def test_unseen_levels_score_equally_and_null_numeric_feature_scores_null(
    spark, training, estimator
):
    df = frame(
        spark,
        [(1, "new", 20, 0), (2, "other", 20, 0), (3, "a", None, 0), (4, "a", 10**6, 0)],
        EXAMPLE_SCHEMA,
    )
    scores = dict(
        collect_tuples(estimator.fit(training).transform(df), "id", "probability")
    )
    assert scores[1] == scores[2] < scores[4] <= 1
    assert scores[3] is None


def test_encoding_is_unchanged_when_levels_exceed_broadcast_threshold(
    examples, training, at_scale, monkeypatch
):
    broadcast_rows = records(training.encoding.with_hot_positions(examples))
    monkeypatch.setattr(encoding, "BROADCAST_BYTES", 0)
    assert_same_rows(training.encoding.with_hot_positions(examples), broadcast_rows)


def test_random_forest_held_out_auc_is_comparable_to_baseline(spark, training_dir):
    held_out = records(
        followup.train_random_forest(spark, training_dir).where("split_name = 'test'")
    )
    baseline = index_by(run_sql(training_dir, BASELINE_RISK), "exam_id")
    targets = [row["target"] for row in held_out]
    baseline_auc = area_under_curve(
        [baseline[row["exam_id"]]["follow_up_probability"] for row in held_out], targets
    )
    assert (
        area_under_curve([row["follow_up_probability"] for row in held_out], targets)
        > baseline_auc - 0.05
    )
    assert all(
        row["predicted_followup"] == (row["follow_up_probability"] > 0.5)
        for row in held_out
    )


def test_features_are_ranked_by_importance(spark, sample_dir):
    ranked = collect_tuples(
        followup.feature_importance(spark, sample_dir),
        "importance_rank",
        "feature",
        "importance",
    )
    assert [rank for rank, _, _ in ranked] == list(range(1, 16))
    assert ranked == sorted(ranked, key=lambda row: (-row[2], row[1]))
    assert {"age", "image_quality_score", "risk_category_high"} < {
        feature for _, feature, _ in ranked[:5]
    }


def test_best_model_is_selected_by_f1_rather_than_accuracy(spark):
    confusion_counts = {"first": (19, 61, 21, 59), "second": (3, 8, 37, 112)}
    cells = [(0.9, 1), (0.9, 0), (0.5, 1), (0.5, 0)]
    rows = [
        (model, *cell)
        for model in confusion_counts
        for cell, count in zip(cells, confusion_counts[model])
        for _ in range(count)
    ]
    metrics_df = evaluate(
        frame(spark, rows, "model string, score double, target int"),
        list(confusion_counts),
    )
    first, second = collect_tuples(
        metrics_df, "model", "accuracy", "precision", "recall", "f1_score", "is_best"
    )
    assert first == pytest.approx(
        ("first", 0.4875, 0.2375, 0.475, 0.316667, True), abs=1e-6
    )
    assert second == pytest.approx(
        ("second", 0.71875, 0.272727, 0.075, 0.117647, False), abs=1e-6
    )


def test_roc_auc_matches_pairwise_reference(spark, at_scale):
    rng = Random(2)
    rows = [("model", round(rng.gauss(n % 2, 2), 2), n % 2) for n in range(2000)]
    ((auc,),) = collect_tuples(
        evaluate(
            frame(spark, rows, "model string, score double, target int"), ["model"]
        ),
        "roc_auc",
    )
    assert auc == pytest.approx(
        area_under_curve([row[1] for row in rows], [row[2] for row in rows]), abs=1e-12
    )
