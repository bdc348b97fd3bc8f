"""DuckDB reference queries for the jobs that run on a populated warehouse."""

from sonolake.plans.common_sql import (
    CLEAN_EXAMS,
    CLEAN_MEASURES,
    CLEAN_PATIENTS,
    CLEAN_READINGS,
)
from sonolake.plans.exchange_sql import VALIDATED_LINES
from sonolake.plans.loading_sql import MERGED_EXAMS, MERGED_PATIENTS, MERGED_READINGS
from sonolake.plans.reporting_sql import (
    DEVICE_ERRORS,
    EXAMS_PER_DAY,
    FOLLOW_UP_RATES,
    PATIENT_HISTORY,
)

ROWS_BY_DELIVERY = f"""
    SELECT table_name, batch_date, count(*) AS rows_before, count(*) AS rows_after
    FROM (
        SELECT 'dim_patients' AS table_name, batch_date FROM ({MERGED_PATIENTS})
        UNION ALL SELECT 'fact_ultrasound_exams', batch_date FROM ({MERGED_EXAMS})
        UNION ALL SELECT 'fact_device_telemetry', batch_date FROM ({MERGED_READINGS})
    )
    GROUP BY ALL
"""


def _report_metrics_sql(
    report: str, query: str, group_key: str, *excluded_columns: str
) -> str:
    """Build SQL that unpivots a report's metrics, reading from the merged tables instead of the cleaned feeds."""
    replacements = {
        CLEAN_PATIENTS: MERGED_PATIENTS,
        CLEAN_EXAMS: MERGED_EXAMS,
        CLEAN_READINGS: MERGED_READINGS,
    }
    for feed_sql, merged_sql in replacements.items():
        query = query.replace(feed_sql, merged_sql)
    measures = (
        f"COLUMNS(* EXCLUDE ({', '.join([group_key, *excluded_columns])}))::DOUBLE"
    )
    return f"""
        SELECT '{report}' AS report, group_key, measure, value
        FROM (SELECT {group_key}::VARCHAR AS group_key, {measures} FROM ({query}))
        UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (group_key))))
    """


_REPORT_METRICS = f"""
    {_report_metrics_sql("exam_volume_by_day", EXAMS_PER_DAY, "exam_date")}
    UNION ALL {_report_metrics_sql("follow_up_rate_by_risk", FOLLOW_UP_RATES, "risk_category")}
    UNION ALL {_report_metrics_sql("device_error_summary", DEVICE_ERRORS, "device_id")}
    UNION ALL {_report_metrics_sql("patient_features", PATIENT_HISTORY, "patient_id", "age", "sex", "risk_category")}
"""

METRICS_BEFORE_AND_AFTER = f"""
    SELECT report, group_key, measure, earlier.value AS value_before, later.value AS value_after
    FROM (
        WITH patients AS (FROM main.patients WHERE batch_date < DATE '2026-04-01'),
             ultrasound_exams AS (FROM main.ultrasound_exams WHERE batch_date < DATE '2026-04-01'),
             device_telemetry AS (FROM main.device_telemetry WHERE batch_date < DATE '2026-04-01')
        {_REPORT_METRICS}
    ) AS earlier
    FULL JOIN ({_REPORT_METRICS}) AS later USING (report, group_key, measure)
"""

UPLOAD_RECONCILIATION = f"""
    WITH records AS (
        SELECT file_path, line_no, target_table, is_bad, bool_or(is_bad) OVER (PARTITION BY file_path) AS is_refused,
               CASE WHEN NOT is_bad THEN list_transform(f, lambda field: nullif(field, '')) END AS v
        FROM ({VALIDATED_LINES}) WHERE is_record
    ), typed AS (
        SELECT *, v[1]::BIGINT AS patient_id, v[2]::INTEGER AS age, v[3] AS sex, v[4] AS risk_category,
               [patient_id::VARCHAR] AS key, list_count(v) = 4 AND age BETWEEN 0 AND 120 AS is_valid
        FROM records WHERE target_table = 'patients'
        UNION ALL BY NAME
        SELECT *, v[1]::BIGINT AS exam_id, v[2]::BIGINT AS patient_id, v[3] AS device_id, v[4] AS exam_type,
               v[5]::TIMESTAMP AS exam_timestamp, v[6]::DOUBLE AS image_quality_score, v[7] AS outcome_label,
               [exam_id::VARCHAR] AS key,
               list_count([v[1], v[2], v[3], v[5]]) = 4 AND image_quality_score BETWEEN 0 AND 1 AS is_valid
        FROM records WHERE target_table = 'ultrasound_exams'
        UNION ALL BY NAME
        SELECT *, v[1] AS device_id, v[2]::TIMESTAMP AS reading_ts, v[3]::DOUBLE AS cpu_utilization,
               v[4]::DOUBLE AS memory_utilization, v[5]::INTEGER AS error_count, v[6]::INTEGER AS uptime_flag,
               [device_id, reading_ts::VARCHAR] AS key, list_count(v[1:2]) = 2 AS is_valid
        FROM records WHERE target_table = 'device_telemetry'
    ), held AS (
        SELECT 'patients' AS target_table, [patient_id::VARCHAR] AS key, true AS was_stored FROM ({MERGED_PATIENTS})
        UNION ALL SELECT 'ultrasound_exams', [exam_id::VARCHAR], true FROM ({MERGED_EXAMS})
        UNION ALL SELECT 'device_telemetry', [device_id, reading_ts::VARCHAR], true FROM ({MERGED_READINGS})
    ), winners AS (
        SELECT * EXCLUDE (target_table, is_bad, is_refused, v, key, is_valid) REPLACE ({CLEAN_MEASURES})
        FROM typed WHERE is_valid AND NOT is_refused
        QUALIFY row_number() OVER (
            PARTITION BY target_table, key
            ORDER BY coalesce(string_split(file_path, '/')[-2], '') DESC, file_path, line_no
        ) = 1
    )
    SELECT file_path, line_no, target_table,
           CASE WHEN is_bad THEN 'bad_record' WHEN is_refused THEN 'file_refused'
                WHEN is_valid IS NOT TRUE THEN 'invalid' WHEN winners.line_no IS NULL THEN 'superseded'
                WHEN was_stored THEN 'updated' ELSE 'inserted' END AS load_status,
           winners.* EXCLUDE (file_path, line_no)
    FROM typed LEFT JOIN held USING (target_table, key) LEFT JOIN winners USING (file_path, line_no)
"""
