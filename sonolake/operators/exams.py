"""Join exams with patients to build the training table and the rule-based baseline risk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, least, lit, when

from sonolake.operators.cleaning import clean_exams, clean_patients
from sonolake.operators.skew import lookup_join
from sonolake.schemas import BIGINT, EXAM_SCHEMA, INT, PATIENT_SCHEMA, schema

FOLLOW_UP_LABEL = "follow_up_required"
LABELLED_EXAM_SCHEMA = schema(
    schema(exam_id=BIGINT), PATIENT_SCHEMA, EXAM_SCHEMA, target=INT
)

# Rule-based follow-up probability, in percent: a base rate per risk category, an adjustment for seniors, and a cap.
RISK_PERCENT = {"low": 15, "medium": 30, "high": 55}
SENIOR_AGE = 60
SENIOR_PERCENT = 10
MAX_PERCENT = 85
# Defaults for exams with no matching patient.
DEFAULT_RISK = "low"
DEFAULT_AGE = 40


def needs_follow_up() -> Column:
    """Return true if ``outcome_label`` exactly matches the follow-up label, and false for any other value or null."""
    return col("outcome_label").eqNullSafe(FOLLOW_UP_LABEL)


def _join_patients(
    raw_patients_df: DataFrame, raw_exams_df: DataFrame, how: str
) -> DataFrame:
    patients_df = clean_patients(raw_patients_df).select(*PATIENT_SCHEMA.names)
    exams_df = clean_exams(raw_exams_df).select(*EXAM_SCHEMA.names)
    return lookup_join(
        exams_df, patients_df, "patient_id", how, like=raw_exams_df, deal_by=["exam_id"]
    )


def label_exams(
    patients_df: DataFrame, exams_df: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Inner-join exams with patient attributes and add a 0/1 ``target``. See ``lookup_join`` for ``like``."""
    attributes_df = patients_df.select(*PATIENT_SCHEMA.names)
    joined_df = lookup_join(
        exams_df.select(*EXAM_SCHEMA.names),
        attributes_df,
        "patient_id",
        like=like,
        deal_by=["exam_id"],
    )
    return joined_df.withColumn("target", needs_follow_up().cast("int")).select(
        *LABELLED_EXAM_SCHEMA.names
    )


def build_labelled_exams(
    raw_patients_df: DataFrame, raw_exams_df: DataFrame
) -> DataFrame:
    """Clean the patient and exam feeds, then apply ``label_exams``."""
    return label_exams(
        clean_patients(raw_patients_df), clean_exams(raw_exams_df), like=raw_exams_df
    )


def left_join_patients_to_exams(
    raw_patients_df: DataFrame, raw_exams_df: DataFrame
) -> DataFrame:
    """Left-join cleaned patients to cleaned exams. A patient without exams gets one row with null exam columns.

    An outer join could not split a skewed patient key across tasks, so this unions an anti join and an inner join.
    """
    examined_ids_df = clean_exams(raw_exams_df).select("patient_id").distinct()
    unmatched_df = (
        clean_patients(raw_patients_df)
        .select(*PATIENT_SCHEMA.names)
        .join(examined_ids_df, "patient_id", "anti")
    )
    return unmatched_df.unionByName(
        _join_patients(raw_patients_df, raw_exams_df, "inner"), allowMissingColumns=True
    )


def rule_probability() -> Column:
    """Return the rule-based probability from ``risk_category`` and ``age``. Unknown categories use the default."""
    risk_cases = [
        when(col("risk_category") == risk, percent)
        for risk, percent in RISK_PERCENT.items()
    ]
    base_rate = coalesce(*risk_cases, lit(RISK_PERCENT[DEFAULT_RISK]))
    age_adjustment = when(col("age") > SENIOR_AGE, SENIOR_PERCENT).otherwise(0)
    return least(base_rate + age_adjustment, lit(MAX_PERCENT)) / 100


def compute_baseline_risk(
    raw_patients_df: DataFrame, raw_exams_df: DataFrame
) -> DataFrame:
    """Compute the rule-based follow-up probability for every cleaned exam, including those with no matching patient."""
    exams_df = _join_patients(raw_patients_df, raw_exams_df, "left").select(
        "exam_id",
        "patient_id",
        col("age").isNotNull().alias("patient_known"),
        coalesce("risk_category", lit(DEFAULT_RISK)).alias("risk_category"),
        coalesce("age", lit(DEFAULT_AGE)).alias("age"),
    )
    return exams_df.withColumn("follow_up_probability", rule_probability())


def compute_baseline_scores(labelled_df: DataFrame) -> DataFrame:
    """Return ``model``, ``score`` and ``target`` for two untrained baselines: the rule and inverted image quality."""
    scores_df = labelled_df.select(
        "target",
        rule_probability().alias("rule"),
        (1 - col("image_quality_score")).alias("quality"),
    )
    return scores_df.unpivot("target", ["rule", "quality"], "model", "score")
