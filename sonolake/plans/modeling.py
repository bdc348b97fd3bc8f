"""Jobs that prepare and profile the training data, and evaluate scorers and past runs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sonolake.models.encoding import Encoding
from sonolake.models.followup import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from sonolake.operators import evaluation, profiling
from sonolake.operators.exams import (
    LABELLED_EXAM_SCHEMA,
    compute_baseline_risk,
    compute_baseline_scores,
)
from sonolake.operators.quality import require_same_rows
from sonolake.operators.splitting import with_stratified_split
from sonolake.plans import common
from sonolake.plans.common import DEFAULT_CUTOFF
from sonolake.sources.formats import read_csv, write_csv
from sonolake.sources.inputs import read_input
from sonolake.workspace import run_concurrently, materialize, create_scratch_dir

BASELINES = ["rule", "quality"]


def modeling_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the labelled exams and their data profile as CSV, and verify that the exams round-trip unchanged."""
    root = output or create_scratch_dir(spark, "export")
    dataset_df = materialize(common.load_labelled_exams(spark, data_dir))

    def export_and_verify() -> None:
        write_csv(dataset_df, f"{root}/modeling_dataset")
        require_same_rows(
            dataset_df,
            read_csv(spark, f"{root}/modeling_dataset", LABELLED_EXAM_SCHEMA),
            "The modeling dataset",
        )

    run_concurrently(
        spark,
        export_and_verify,
        lambda: write_csv(
            profiling.count_missing_values(dataset_df), f"{root}/missing_values"
        ),
        lambda: write_csv(
            profiling.compute_value_distribution(dataset_df, ["target"]),
            f"{root}/target_shares",
        ),
    )
    return dataset_df


def dataset_preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the labelled exams with the lowest IDs as a deterministic preview."""
    return common.load_labelled_exams(spark, data_dir).orderBy("exam_id").limit(rows)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance of the training target and the value distribution of each categorical column."""
    return profiling.compute_value_distribution(
        common.load_labelled_exams(spark, data_dir),
        ["target", "outcome_label", *CATEGORICAL_FEATURES],
    )


def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact descriptive statistics for every column of the labelled exams."""
    return profiling.describe(materialize(common.load_labelled_exams(spark, data_dir)))


def rule_based_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each exam's baseline follow-up probability from its patient's risk category and age."""
    return compute_baseline_risk(
        read_input(spark, data_dir, "patients"),
        read_input(spark, data_dir, "ultrasound_exams"),
    )


def stratified_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Split the labelled exams 80/20 with exact stratification, and add class weights that balance the training set."""
    return with_stratified_split(
        materialize(
            common.load_labelled_exams(spark, data_dir).select("exam_id", "target")
        ),
        "exam_id",
        seed=seed,
    )


def one_hot_features(
    spark: SparkSession, data_dir: str, learn_before: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Fit a one-hot encoding on the exams before ``learn_before`` and apply it to every exam."""
    exams_df = common.load_labelled_exams(spark, data_dir).withColumn(
        "is_past", col("exam_timestamp").cast("date") < learn_before
    )
    exams_df = materialize(
        exams_df.select("exam_id", "is_past", *CATEGORICAL_FEATURES, *NUMERIC_FEATURES)
    )
    encoding = Encoding.fit(
        exams_df.filter("is_past"), CATEGORICAL_FEATURES, NUMERIC_FEATURES
    )
    n_features_col = lit(encoding.n_features).alias("n_features")
    return encoding.with_hot_positions(exams_df).select(
        "exam_id", n_features_col, "hot_positions", *NUMERIC_FEATURES
    )


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact binary classification metrics for both baseline scorers and flag the better one."""
    return evaluation.evaluate(
        compute_baseline_scores(common.load_labelled_exams(spark, data_dir)), BASELINES
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exams by actual and predicted class for each baseline scorer."""
    return evaluation.build_confusion_matrix(
        compute_baseline_scores(common.load_labelled_exams(spark, data_dir)), BASELINES
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class and averaged precision, recall and F1, with support, for each baseline scorer."""
    return evaluation.build_classification_report(
        compute_baseline_scores(common.load_labelled_exams(spark, data_dir)), BASELINES
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve of each baseline scorer, with one point per distinct score."""
    return evaluation.compute_roc_curve(
        compute_baseline_scores(common.load_labelled_exams(spark, data_dir)), BASELINES
    )
