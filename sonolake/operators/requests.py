"""Validation of prediction requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, rint, size, when

from sonolake.functions.json_text import as_number, as_text, parse_json_object
from sonolake.functions.rules import matching_rule_names
from sonolake.operators.cleaning import AGE_RANGE, QUALITY_RANGE
from sonolake.operators.skew import repartition_if_small
from sonolake.schemas import DOUBLE, INT, STRING, schema

# The request schema and the allowed values of its categorical fields.
REQUEST_FIELDS = schema(
    age=INT,
    sex=STRING,
    risk_category=STRING,
    device_id=STRING,
    exam_type=STRING,
    image_quality_score=DOUBLE,
)
SEXES = ["M", "F"]
RISK_CATEGORIES = ["low", "medium", "high"]
EXAM_TYPES = ["abdominal", "cardiac", "obstetric", "vascular"]


def deduplicate_requests(request_log: DataFrame) -> DataFrame:
    """Deduplicate a request log with at-least-once delivery, assuming redelivered requests are exact copies."""
    return repartition_if_small(request_log.select("request_id", "payload").distinct())


def with_request_validation(requests: DataFrame) -> DataFrame:
    """Add ``is_valid``, ``failed_fields`` and the six typed request fields, which are null for invalid requests.

    ``failed_fields`` lists the missing or invalid fields, or ``payload`` if the payload is not a single JSON object.
    Malformed payloads never raise an error.
    """
    parsed_df = requests.withColumn(
        "_members", parse_json_object(col("payload"), REQUEST_FIELDS.names)
    )
    field_exprs = {
        f.name: (as_text if f.dataType == STRING else as_number)(
            col("_members")[f.name]
        )
        for f in REQUEST_FIELDS
    }
    rules = {
        "age": col("age").between(*AGE_RANGE) & (col("age") == rint("age")),
        "sex": col("sex").isin(SEXES),
        "risk_category": col("risk_category").isin(RISK_CATEGORIES),
        "device_id": col("device_id").isNotNull(),
        "exam_type": col("exam_type").isin(EXAM_TYPES),
        "image_quality_score": col("image_quality_score").between(*QUALITY_RANGE),
    }
    invalid_fields = matching_rule_names(
        {name: ~rule.eqNullSafe(True) for name, rule in rules.items()}
    )
    failed_fields = when(col("_members").isNull(), lit(["payload"])).otherwise(
        invalid_fields
    )
    is_valid = size("failed_fields") == 0
    typed_fields = [
        when(is_valid, col(f.name).try_cast(f.dataType)).alias(f.name)
        for f in REQUEST_FIELDS
    ]
    validated_df = parsed_df.withColumns(field_exprs).withColumn(
        "failed_fields", failed_fields
    )
    return validated_df.select(
        *requests.columns, is_valid.alias("is_valid"), "failed_fields", *typed_fields
    )
