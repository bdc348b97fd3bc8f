"""Schema definitions for the input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
STRING = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
VECTOR = ArrayType(FloatType())


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Merge base schemas and additional columns. A duplicate column name keeps its first position and its last type."""
    column_types = {
        field.name: field.dataType
        for base_schema in base_schemas
        for field in base_schema
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Ingestion metadata for each feed row: its arrival sequence number and the date of its daily delivery.
DELIVERY_SCHEMA = schema(arrival_no=BIGINT, batch_date=DATE)

PATIENT_SCHEMA = schema(patient_id=BIGINT, age=INT, sex=STRING, risk_category=STRING)
EXAM_SCHEMA = schema(
    exam_id=BIGINT,
    patient_id=BIGINT,
    device_id=STRING,
    exam_type=STRING,
    exam_timestamp=TIMESTAMP_NTZ,
    image_quality_score=DOUBLE,
    outcome_label=STRING,
)
READING_SCHEMA = schema(
    device_id=STRING,
    reading_ts=TIMESTAMP_NTZ,
    cpu_utilization=DOUBLE,
    memory_utilization=DOUBLE,
    error_count=INT,
    uptime_flag=INT,
)
LEGACY_READING_SCHEMA = schema(
    device_id=BIGINT,
    telemetry_ts=TIMESTAMP_NTZ,
    cpu_usage=DOUBLE,
    memory_usage=DOUBLE,
    errors_count=INT,
    uptime_seconds=BIGINT,
)
DEVICE_SCHEMA = schema(
    device_id=STRING, device_name=STRING, device_location=STRING, installed_date=DATE
)
REQUEST_SCHEMA = schema(request_id=BIGINT, received_at=TIMESTAMP_NTZ, payload=STRING)
RUN_SCHEMA = schema(
    run_id=BIGINT,
    started_at=TIMESTAMP_NTZ,
    experiment=STRING,
    run_name=STRING,
    params=ArrayType(schema(param_name=STRING, param_value=STRING)),
    metrics=ArrayType(schema(metric_name=STRING, metric_value=DOUBLE)),
    model_path=STRING,
)

# CSV file schema for each feed.
FEED_SCHEMAS = {
    "patients": PATIENT_SCHEMA,
    "ultrasound_exams": EXAM_SCHEMA,
    "device_telemetry": READING_SCHEMA,
}

INPUT_SCHEMAS = {
    **{
        name: schema(DELIVERY_SCHEMA, feed_schema)
        for name, feed_schema in FEED_SCHEMAS.items()
    },
    "legacy_telemetry": LEGACY_READING_SCHEMA,
    "devices": DEVICE_SCHEMA,
    "device_reviews": schema(
        review_id=BIGINT,
        device_id=STRING,
        start_date=DATE,
        end_date=DATE,
        only_anomalies=BOOLEAN,
    ),
    "landing_lines": schema(file_path=STRING, line_no=BIGINT, line_text=STRING),
    "prediction_requests": REQUEST_SCHEMA,
    "training_runs": RUN_SCHEMA,
    "kb_articles": schema(source_path=STRING, body=STRING),
    "kb_passages": schema(
        passage_id=BIGINT, source_path=STRING, passage_text=STRING, embedding=VECTOR
    ),
    "kb_questions": schema(question_id=BIGINT, question=STRING, embedding=VECTOR),
}
