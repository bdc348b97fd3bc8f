"""DuckDB reference queries for the warehouse load jobs."""

from sonolake.plans.common_sql import (
    CLEAN_EXAMS,
    CLEAN_MEASURES,
    CLEAN_PATIENTS,
    CLEAN_READINGS,
    VALID_EXAMS,
    VALID_PATIENTS,
)

LOADED_PATIENTS = f"SELECT patient_id, age, sex, risk_category FROM ({CLEAN_PATIENTS})"

# Cast via VARCHAR to round the decimal representation rather than its binary floating-point approximation.
LOADED_EXAMS = f"""
    SELECT exam_id, patient_id, device_id, exam_type, exam_timestamp,
           image_quality_score::VARCHAR::DECIMAL(4, 2) AS image_quality_score, outcome_label
    FROM ({CLEAN_EXAMS})
"""

# The assignment order of telemetry_id is unspecified, so the next two queries omit that column.
LOADED_READINGS = f"""
    SELECT arrival_no, device_id, reading_ts, cpu_utilization::VARCHAR::DECIMAL(5, 2) AS cpu_utilization,
           memory_utilization::VARCHAR::DECIMAL(5, 2) AS memory_utilization, error_count, uptime_flag
    FROM ({CLEAN_READINGS})
"""

READINGS_BY_LOAD = f"""
    SELECT arrival_no, 1 + (batch_date >= DATE '2026-04-01')::INTEGER AS load_no, * EXCLUDE (arrival_no, batch_date)
    FROM ({CLEAN_READINGS})
"""

_MERGE_TEMPLATE = """
    SELECT * EXCLUDE (arrival_no, batch_date), batch_date,
           CASE WHEN batch_date < DATE '2026-04-01' THEN 'kept'
                WHEN min(batch_date) OVER (PARTITION BY {key}) < DATE '2026-04-01' THEN 'updated'
                ELSE 'inserted' END AS merge_action
    FROM ({valid})
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY batch_date DESC, arrival_no) = 1
"""
MERGED_PATIENTS = _MERGE_TEMPLATE.format(valid=VALID_PATIENTS, key="patient_id")
MERGED_EXAMS = _MERGE_TEMPLATE.format(valid=VALID_EXAMS, key="exam_id")
MERGED_READINGS = _MERGE_TEMPLATE.format(
    valid=CLEAN_READINGS, key="device_id, reading_ts"
)

EXAM_VIOLATIONS = f"""
    SELECT exam_id, len(violations) = 0 AS is_stored, violations
    FROM (
        SELECT exam_id, list_filter([
            CASE WHEN exam_type IS NULL THEN 'exam_type_null' END,
            CASE WHEN outcome_label IS NULL THEN 'outcome_label_null' END,
            CASE WHEN length(device_id) > 20 THEN 'device_id_length' END,
            CASE WHEN length(exam_type) > 20 THEN 'exam_type_length' END,
            CASE WHEN length(outcome_label) > 30 THEN 'outcome_label_length' END,
            CASE WHEN patient_id NOT IN (SELECT patient_id FROM ({VALID_PATIENTS})) THEN 'unknown_patient' END,
            CASE WHEN device_id NOT IN (SELECT device_id FROM devices) THEN 'unknown_device' END
        ], lambda rule: rule IS NOT NULL) AS violations
        FROM ({CLEAN_EXAMS})
    )
"""

DEVICE_DIMENSION = f"""
    SELECT device_id, device_name, device_location, installed_date,
           coalesce(registered, false) AS is_registered,
           coalesce(examining, false) AS has_exams,
           coalesce(reporting, false) AS has_telemetry
    FROM (SELECT *, true AS registered FROM devices)
    FULL JOIN (SELECT DISTINCT device_id, true AS examining FROM ({CLEAN_EXAMS})) USING (device_id)
    FULL JOIN (SELECT DISTINCT device_id, true AS reporting FROM ({CLEAN_READINGS})) USING (device_id)
"""

FACTS_BY_DATE = f"""
    SELECT 'fact_ultrasound_exams' AS table_name, exam_timestamp::DATE AS event_date, count(*) AS row_count,
           count(DISTINCT patient_id) AS n_entities, min(exam_timestamp) AS first_ts, max(exam_timestamp) AS last_ts
    FROM ({CLEAN_EXAMS}) GROUP BY ALL
    UNION ALL
    SELECT 'fact_device_telemetry', reading_ts::DATE, count(*),
           count(DISTINCT device_id), min(reading_ts), max(reading_ts)
    FROM ({CLEAN_READINGS}) GROUP BY ALL
"""

UNIFIED_READINGS = f"""
    SELECT * REPLACE ({CLEAN_MEASURES})
    FROM (
        SELECT 'current' AS schema_family, * EXCLUDE (arrival_no, batch_date), NULL::BIGINT AS uptime_seconds
        FROM device_telemetry
        UNION ALL
        SELECT 'legacy', device_id::VARCHAR, telemetry_ts, cpu_usage, memory_usage, errors_count, NULL, uptime_seconds
        FROM legacy_telemetry
    )
    WHERE device_id IS NOT NULL AND reading_ts IS NOT NULL
"""

_REJECTION_TEMPLATE = """
    SELECT '{table}' AS table_name, feed.arrival_no,
           CASE WHEN valid.arrival_no IS NOT NULL THEN 'duplicate_key'
                WHEN {incomplete} THEN 'missing_value'
                ELSE 'out_of_range' END AS reason,
           kept_arrival_no
    FROM {table} AS feed
    LEFT JOIN (SELECT arrival_no, min(arrival_no) OVER (PARTITION BY {key}) AS kept_arrival_no FROM ({valid})) AS valid
        ON feed.arrival_no = valid.arrival_no
    WHERE feed.arrival_no IS DISTINCT FROM kept_arrival_no
"""
REJECTED_PATIENTS = _REJECTION_TEMPLATE.format(
    table="patients",
    key="patient_id",
    valid=VALID_PATIENTS,
    incomplete="patient_id IS NULL OR age IS NULL OR sex IS NULL OR risk_category IS NULL",
)
REJECTED_EXAMS = _REJECTION_TEMPLATE.format(
    table="ultrasound_exams",
    key="exam_id",
    valid=VALID_EXAMS,
    incomplete="exam_id IS NULL OR patient_id IS NULL OR device_id IS NULL OR exam_timestamp IS NULL",
)
REJECTED_ROWS = f"""
    {REJECTED_PATIENTS}
    UNION ALL
    {REJECTED_EXAMS}
    UNION ALL
    SELECT 'device_telemetry', arrival_no, 'missing_value', NULL
    FROM device_telemetry WHERE device_id IS NULL OR reading_ts IS NULL
"""
