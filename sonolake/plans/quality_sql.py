"""DuckDB reference queries for the data quality checks and profiling of the raw inputs."""

_DELIVERY_COLUMNS = ["arrival_no", "batch_date"]
_COLUMNS = {
    "patients": [*_DELIVERY_COLUMNS, "patient_id", "age", "sex", "risk_category"],
    "ultrasound_exams": [
        *_DELIVERY_COLUMNS,
        *[
            "exam_id",
            "patient_id",
            "device_id",
            "exam_type",
            "exam_timestamp",
            "image_quality_score",
            "outcome_label",
        ],
    ],
    "device_telemetry": [
        *_DELIVERY_COLUMNS,
        *[
            "device_id",
            "reading_ts",
            "cpu_utilization",
            "memory_utilization",
            "error_count",
            "uptime_flag",
        ],
    ],
    "legacy_telemetry": [
        "device_id",
        "telemetry_ts",
        "cpu_usage",
        "memory_usage",
        "errors_count",
        "uptime_seconds",
    ],
}
_FLOAT_COLUMNS = {
    "image_quality_score",
    "cpu_utilization",
    "memory_utilization",
    "cpu_usage",
    "memory_usage",
}


def _is_missing(column: str) -> str:
    return (
        f"({column} IS NULL OR isnan({column}))"
        if column in _FLOAT_COLUMNS
        else f"{column} IS NULL"
    )


def _incomplete_rows_sql(check_name: str, table: str) -> str:
    case_exprs = ", ".join(
        f"CASE WHEN {_is_missing(column)} THEN '{column}' END"
        for column in _COLUMNS[table]
    )
    return f"""
        SELECT '{check_name}' AS check_name, arrival_no, list_filter([{case_exprs}], lambda name: name IS NOT NULL) AS bad_columns
        FROM {table} WHERE len(bad_columns) > 0
    """


def _violation_counts_sql(table: str, rule: str, condition: str, *columns: str) -> str:
    return " UNION ALL ".join(f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, count(*) AS violations
        FROM (SELECT {column} AS v FROM {table}) WHERE {condition}
        """ for column in columns)


OFFENDING_ROWS = f"""
    {_incomplete_rows_sql("null_patients", "patients")}
    UNION ALL {_incomplete_rows_sql("null_exams", "ultrasound_exams")}
    UNION ALL {_incomplete_rows_sql("null_telemetry", "device_telemetry")}
    UNION ALL
    SELECT 'orphan_exams', arrival_no, ['patient_id'] FROM ultrasound_exams ANTI JOIN patients USING (patient_id)
"""

DUPLICATE_KEYS = """
    SELECT 'patients' AS table_name, patient_id::VARCHAR AS key_value, count(*) AS row_count,
           count(DISTINCT (age, sex, risk_category)) AS n_versions, min(arrival_no) AS first_arrival_no
    FROM patients WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(*) > 1
    UNION ALL
    SELECT 'ultrasound_exams', exam_id::VARCHAR, count(*),
           count(DISTINCT (patient_id, device_id, exam_type, exam_timestamp, image_quality_score, outcome_label)),
           min(arrival_no)
    FROM ultrasound_exams WHERE exam_id IS NOT NULL GROUP BY exam_id HAVING count(*) > 1
    UNION ALL
    SELECT 'device_telemetry', device_id || '|' || strftime(reading_ts, '%Y-%m-%d %H:%M:%S.%f'), count(*),
           count(DISTINCT (cpu_utilization, memory_utilization, error_count, uptime_flag)), min(arrival_no)
    FROM device_telemetry WHERE device_id IS NOT NULL AND reading_ts IS NOT NULL
    GROUP BY device_id, reading_ts HAVING count(*) > 1
"""

_OUT_OF_SMALLINT_RANGE = "v NOT BETWEEN -32768 AND 32767"
_UNKNOWN_DEVICE = "v IS NOT NULL AND NOT EXISTS (FROM devices WHERE device_id = v)"
_UNKNOWN_PATIENT = "v IS NOT NULL AND NOT EXISTS (FROM patients WHERE patient_id = v)"
CONSTRAINT_VIOLATIONS = " UNION ALL ".join(
    [
        _violation_counts_sql(
            "patients",
            "not_null",
            "v IS NULL",
            "patient_id",
            "age",
            "sex",
            "risk_category",
        ),
        _violation_counts_sql("patients", "max_length", "length(v) > 1", "sex"),
        _violation_counts_sql(
            "patients", "max_length", "length(v) > 10", "risk_category"
        ),
        _violation_counts_sql(
            "patients", "numeric_range", _OUT_OF_SMALLINT_RANGE, "age"
        ),
        _violation_counts_sql("devices", "max_length", "length(v) > 20", "device_id"),
        _violation_counts_sql("devices", "max_length", "length(v) > 50", "device_name"),
        _violation_counts_sql(
            "devices", "max_length", "length(v) > 100", "device_location"
        ),
        _violation_counts_sql(
            "ultrasound_exams",
            "not_null",
            "v IS NULL",
            "exam_id",
            "patient_id",
            "device_id",
        ),
        _violation_counts_sql(
            "ultrasound_exams",
            "not_null",
            "v IS NULL",
            "exam_type",
            "exam_timestamp",
            "outcome_label",
        ),
        _violation_counts_sql(
            "ultrasound_exams", "max_length", "length(v) > 20", "device_id", "exam_type"
        ),
        _violation_counts_sql(
            "ultrasound_exams", "max_length", "length(v) > 30", "outcome_label"
        ),
        _violation_counts_sql(
            "ultrasound_exams",
            "numeric_range",
            "NOT isnan(v) AND abs(v) >= 99.995",
            "image_quality_score",
        ),
        _violation_counts_sql(
            "ultrasound_exams", "foreign_key", _UNKNOWN_PATIENT, "patient_id"
        ),
        _violation_counts_sql(
            "ultrasound_exams", "foreign_key", _UNKNOWN_DEVICE, "device_id"
        ),
        _violation_counts_sql(
            "device_telemetry", "not_null", "v IS NULL", "device_id", "reading_ts"
        ),
        _violation_counts_sql(
            "device_telemetry", "max_length", "length(v) > 20", "device_id"
        ),
        _violation_counts_sql(
            "device_telemetry",
            "numeric_range",
            "NOT isnan(v) AND abs(v) >= 999.995",
            "cpu_utilization",
        ),
        _violation_counts_sql(
            "device_telemetry",
            "numeric_range",
            "NOT isnan(v) AND abs(v) >= 999.995",
            "memory_utilization",
        ),
        _violation_counts_sql(
            "device_telemetry",
            "numeric_range",
            _OUT_OF_SMALLINT_RANGE,
            "error_count",
            "uptime_flag",
        ),
        _violation_counts_sql(
            "device_telemetry", "foreign_key", _UNKNOWN_DEVICE, "device_id"
        ),
    ]
)

MISSING_VALUES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) FILTER ({_is_missing(column)}) AS missing_count,
           missing_count / nullif(row_count, 0) AS missing_share
    FROM {table}
    """ for table, columns in _COLUMNS.items() for column in columns)

# Exact distinct counts, as a baseline for the sketch-based estimates.
DISTINCT_COUNTS_BY_PERIOD = """
    SELECT period_label, count(*) AS row_count, count(DISTINCT patient_id) AS approx_patients,
           count(DISTINCT device_id) AS approx_devices
    FROM ultrasound_exams,
         unnest([strftime(exam_timestamp, '%Y-%m-%d'), strftime(exam_timestamp, '%Y-%m'), 'all']) AS p(period_label)
    WHERE exam_timestamp IS NOT NULL
    GROUP BY period_label
"""
