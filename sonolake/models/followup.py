"""Predict whether an exam will need a follow-up."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from sonolake.functions.numeric import round_half_up
from sonolake.models.logistic import LogisticModel
from sonolake.models.random_forest import RandomForestModel
from sonolake.models.storage import read_model_metadata, write_model_metadata
from sonolake.models.training_set import PROBABILITY, TrainingSet
from sonolake.operators.evaluation import evaluate, predicts_positive
from sonolake.operators.requests import with_request_validation

CATEGORICAL_FEATURES = ("sex", "risk_category", "device_id", "exam_type")
NUMERIC_FEATURES = ("age", "image_quality_score")

Classifier = LogisticModel | RandomForestModel
_CLASSIFIERS = {model.name: model for model in (LogisticModel, RandomForestModel)}


def build_training_set(labelled_df: DataFrame) -> TrainingSet:
    """Encode labelled exams using the six features available in a prediction request."""
    return TrainingSet.of(
        labelled_df, "exam_id", CATEGORICAL_FEATURES, NUMERIC_FEATURES
    )


def compare_models(models: Sequence[Classifier], holdout_df: DataFrame) -> DataFrame:
    """Evaluate the models in one pass over labelled exams. Ties are broken in favour of the later model."""
    for model in models:
        holdout_df = model.transform(holdout_df).withColumnRenamed(
            PROBABILITY, model.name
        )
    model_names = [model.name for model in models]
    return evaluate(
        holdout_df.unpivot("target", model_names, "model", "score"), model_names
    )


def save_best_model(spark: SparkSession, model: Classifier, folder: str) -> None:
    """Save the model under its name and mark it as the one ``load_classifier`` loads from ``folder``."""
    model.save(spark, f"{folder}/{model.name}")
    write_model_metadata(spark, folder, {"winner": model.name})


def load_classifier(spark: SparkSession, path: str) -> Classifier:
    """Load a saved classifier, or the best one in a model directory. Raise ``FileNotFoundError`` if none exists."""
    metadata = read_model_metadata(spark, path)
    if "winner" in metadata:
        return load_classifier(spark, f"{path}/{metadata['winner']}")
    return _CLASSIFIERS[metadata["model"]].load(spark, path, metadata)


def with_prediction(model: Classifier, df: DataFrame) -> DataFrame:
    """Add ``follow_up_probability`` and the 0/1 ``predicted_followup``. Missing feature columns raise ``ValueError``."""
    scored_df = model.transform(df).withColumnRenamed(
        PROBABILITY, "follow_up_probability"
    )
    return scored_df.withColumn(
        "predicted_followup", predicts_positive("follow_up_probability").cast("int")
    )


def with_predicted_class(model: Classifier, df: DataFrame) -> DataFrame:
    """Add only ``predicted_followup``, preserving input columns even if their names collide with internal ones."""
    features = [
        name
        for name in (*model.encoding.categorical, *model.encoding.numeric)
        if name in df.columns
    ]
    nested_df = df.select(*features, struct("*").alias("record"))
    return with_prediction(model, nested_df).select("record.*", "predicted_followup")


def answer_requests(model: Classifier, requests: DataFrame) -> DataFrame:
    """Validate and score each request. Invalid requests get null predictions and their ``failed_fields``."""
    response_columns = {
        "follow_up_required": predicts_positive(PROBABILITY),
        "follow_up_probability": round_half_up(col(PROBABILITY), 4),
        "model_used": lit(model.name),
    }
    masked_columns = [
        when(col("is_valid"), value).alias(name)
        for name, value in response_columns.items()
    ]
    return model.transform(with_request_validation(requests)).select(
        "request_id", "is_valid", *masked_columns, "failed_fields"
    )
