"""Jobs that train and apply the follow-up classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
)

from sonolake.models import followup
from sonolake.models.followup import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    Classifier,
    load_classifier,
)
from sonolake.models.logistic import Logistic
from sonolake.models.random_forest import RandomForest, RandomForestModel
from sonolake.models.training_set import TrainingSet
from sonolake.operators.exams import LABELLED_EXAM_SCHEMA
from sonolake.operators.requests import (
    REQUEST_FIELDS,
    with_request_validation,
    deduplicate_requests,
)
from sonolake.operators.skew import repartition_if_small
from sonolake.operators.splitting import with_stratified_split
from sonolake.plans import common
from sonolake.sources.formats import write_csv
from sonolake.sources.inputs import read_input, read_records
from sonolake.sources.runs import Experiment, Run
from sonolake.workspace import (
    run_concurrently,
    materialize,
    create_scratch_dir,
    scratch_scope,
    create_small_df,
    store,
)

RECORDED_METRICS = ["accuracy", "precision", "recall", "f1_score", "roc_auc"]

_TRAINING_COLUMNS = ["exam_id", "target", *CATEGORICAL_FEATURES, *NUMERIC_FEATURES]


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        common.load_labelled_exams(spark, data_dir).select(*_TRAINING_COLUMNS)
    )


def _filter_split(split_df: DataFrame, name: str) -> DataFrame:
    return split_df.filter(col("split_name") == name)


def _save_and_reload(
    spark: SparkSession, model: Classifier, output: str | None
) -> Classifier:
    path = output or create_scratch_dir(spark, model.name)
    model.save(spark, path)
    return load_classifier(spark, path)


def train_logistic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a class-balanced logistic model on all labelled exams, and return each exam's probability."""
    examples_df = _load_examples(spark, data_dir)
    model = _save_and_reload(
        spark, Logistic().fit(followup.build_training_set(examples_df)), output
    )
    return followup.with_prediction(model, examples_df).select(
        "exam_id", "target", "follow_up_probability"
    )


def _split_and_fit_forest(
    spark: SparkSession, data_dir: str
) -> tuple[RandomForestModel, DataFrame]:
    split_df = with_stratified_split(_load_examples(spark, data_dir), "exam_id")
    return (
        RandomForest().fit(
            followup.build_training_set(_filter_split(split_df, "train"))
        ),
        split_df,
    )


def train_random_forest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a class-balanced random forest on the training split, then score the training and test splits."""
    forest, split_df = _split_and_fit_forest(spark, data_dir)
    predictions_df = followup.with_prediction(
        _save_and_reload(spark, forest, output), repartition_if_small(split_df)
    )
    return predictions_df.select(
        "exam_id", "target", "split_name", "follow_up_probability", "predicted_followup"
    )


def feature_importance(spark: SparkSession, data_dir: str, top: int = 15) -> DataFrame:
    """Return the ``top`` encoded features, ranked by random forest feature importance."""
    forest, _ = _split_and_fit_forest(spark, data_dir)
    top_features_df = (
        forest.importances().orderBy(desc("importance"), "feature").limit(top)
    )
    sorted_features = sort_array(
        collect_list(struct(-col("importance"), "feature", "importance"))
    )
    ranked_df = top_features_df.agg(sorted_features.alias("features")).select(
        posexplode("features")
    )
    return ranked_df.select(
        (col("pos") + 1).alias("importance_rank"), "col.feature", "col.importance"
    )


def _evaluate_models(
    models: Sequence[Classifier], test_df: DataFrame, train_count: int
) -> DataFrame:
    """Return one row of test metrics per model, computed once and kept in memory."""
    metrics_df = followup.compare_models(models, repartition_if_small(test_df))
    size_cols = [
        lit(train_count).cast("bigint").alias("train_rows"),
        expr("tp + fp + fn + tn").alias("test_rows"),
    ]
    metrics_df = metrics_df.select(
        "model", *size_cols, *metrics_df.drop("model").columns
    )
    return create_small_df(
        test_df.sparkSession, sorted(metrics_df.collect()), metrics_df.schema
    )


def _build_run(
    estimator: Logistic | RandomForest, result: Row, experiment: Experiment
) -> Run:
    params = {
        "model_type": result["model"],
        "class_weight": "balanced",
        **asdict(estimator),
    }
    metrics = {name: result[name] for name in RECORDED_METRICS}
    return Run(
        result["model"], params, metrics, f"{experiment.artifacts}/{result['model']}"
    )


def train_from_dataset(
    spark: SparkSession, dataset_path: str, output: str | None = None
) -> DataFrame:
    """Train both classifiers on a stored modeling dataset (Parquet or CSV) and compare them on the test split.

    Writes both runs, their models and the comparison CSV to ``output``. The best model by F1 is saved under ``models``.
    """
    root = output or create_scratch_dir(spark, "experiments")
    experiment = Experiment(spark, root, "follow-up")
    # Order matters: ties go to the last estimator, the random forest.
    estimators = [Logistic(), RandomForest()]

    def fit_and_save(
        estimator: Logistic | RandomForest, training_set: TrainingSet
    ) -> Classifier:
        model = estimator.fit(training_set)
        model.save(spark, f"{experiment.artifacts}/{model.name}")
        return model

    with scratch_scope():
        dataset_df = read_records(spark, dataset_path, LABELLED_EXAM_SCHEMA).select(
            *_TRAINING_COLUMNS
        )
        split_df = with_stratified_split(dataset_df, "exam_id")
        training_set = followup.build_training_set(_filter_split(split_df, "train"))
        models = run_concurrently(
            spark,
            *[
                partial(fit_and_save, estimator, training_set)
                for estimator in estimators
            ],
        )
        comparison_df = _evaluate_models(
            models, _filter_split(split_df, "test"), training_set.size
        )

        results = {row["model"]: row for row in comparison_df.collect()}
        best_model = next(model for model in models if results[model.name]["is_best"])
        runs = [
            _build_run(estimator, results[model.name], experiment)
            for estimator, model in zip(estimators, models)
        ]
        run_concurrently(
            spark,
            lambda: experiment.record(runs),
            lambda: followup.save_best_model(spark, best_model, f"{root}/models"),
            lambda: write_csv(comparison_df, f"{root}/model_comparison"),
        )
    return comparison_df


def train_followup_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the modeling dataset, train and compare both classifiers on it, log the runs and save the best model."""
    root = output or create_scratch_dir(spark, "experiments")
    store(
        common.load_labelled_exams(spark, data_dir), f"{root}/modeling_dataset.parquet"
    )
    return train_from_dataset(spark, f"{root}/modeling_dataset.parquet", root)


def train_best_model(spark: SparkSession, data_dir: str) -> str:
    """Train the classifiers in scratch space and return the best model's path, for callers without a saved model."""
    root = create_scratch_dir(spark, "experiments")
    train_followup_models(spark, data_dir, root)
    return f"{root}/models"


def validate_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each prediction request and list its invalid fields.

    Writes valid requests as typed rows, and rejected requests with their payload, to ``output``.
    """
    root = output or create_scratch_dir(spark, "requests")
    validated_df = materialize(
        with_request_validation(
            deduplicate_requests(read_input(spark, data_dir, "prediction_requests"))
        )
    )
    valid_df = validated_df.filter("is_valid").select(
        "request_id", *REQUEST_FIELDS.names
    )
    rejected_df = validated_df.filter(~col("is_valid")).select(
        "request_id", "payload", "failed_fields"
    )
    run_concurrently(
        spark,
        partial(store, valid_df, f"{root}/valid"),
        partial(store, rejected_df, f"{root}/rejected"),
    )
    return validated_df.select("request_id", "is_valid", "failed_fields")


def score_requests(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Score the valid prediction requests with the saved model. Without ``model_path``, a model is trained first."""
    model = load_classifier(spark, model_path or train_best_model(spark, data_dir))
    requests_df = deduplicate_requests(
        read_input(spark, data_dir, "prediction_requests")
    )
    return followup.answer_requests(model, requests_df).drop("failed_fields")


def score_table(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    records_path: str | None = None,
) -> DataFrame:
    """Add a follow-up prediction to every record of a table, keeping all its columns.

    Reads Parquet or CSV records from ``records_path``, defaulting to the clean exams without their label columns.
    Without ``model_path``, a model is trained first. Records with a null or NaN numeric feature get no prediction.
    """
    model = load_classifier(spark, model_path or train_best_model(spark, data_dir))
    if records_path:
        records_df = read_records(spark, records_path, LABELLED_EXAM_SCHEMA)
    else:
        records_df = common.load_labelled_exams(spark, data_dir).drop(
            "outcome_label", "target"
        )
    return followup.with_predicted_class(model, records_df)
