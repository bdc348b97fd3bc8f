"""DuckDB reference queries for the feature tables and reporting views."""

from sonolake.plans.common_sql import (
    CLEAN_EXAMS,
    CLEAN_PATIENTS,
    CLEAN_READINGS,
    LABELLED_EXAMS,
)
from sonolake.plans.quality_sql import OFFENDING_ROWS

PATIENT_HISTORY = f"""
    SELECT patient_id, age, sex, risk_category, count(exam_id) AS total_exams,
           avg(image_quality_score) AS avg_image_quality,
           count(*) FILTER (outcome_label = 'follow_up_required') AS follow_up_count
    FROM ({CLEAN_PATIENTS}) LEFT JOIN ({CLEAN_EXAMS}) USING (patient_id)
    GROUP BY ALL
"""

EXAMS_BY_PATIENT = f"""
    SELECT patient_id, age, sex, risk_category, exam_id, device_id, exam_type, exam_timestamp, image_quality_score,
           outcome_label
    FROM ({CLEAN_PATIENTS}) LEFT JOIN ({CLEAN_EXAMS}) USING (patient_id)
"""

LIFETIME_STATISTICS = """
    SELECT device_id, count(*) AS telemetry_points,
           avg(cpu_usage) FILTER (NOT isnan(cpu_usage)) AS avg_cpu_usage,
           avg(memory_usage) FILTER (NOT isnan(memory_usage)) AS avg_memory_usage,
           sum(errors_count)::BIGINT AS total_errors, max(uptime_seconds) AS max_uptime_seconds
    FROM legacy_telemetry
    GROUP BY device_id
"""

EXAMS_PER_DAY = f"SELECT exam_timestamp::DATE AS exam_date, count(*) AS exam_count FROM ({CLEAN_EXAMS}) GROUP BY ALL"

FOLLOW_UP_RATES = f"""
    SELECT risk_category, count(*) AS total_exams, sum(target)::BIGINT AS follow_up_exams,
           ((20000 * follow_up_exams + total_exams) // (2 * total_exams) * 0.01)::DECIMAL(5, 2) AS follow_up_rate_pct
    FROM ({LABELLED_EXAMS})
    GROUP BY risk_category
"""

DEVICE_ERRORS = f"""
    SELECT device_id, sum(error_count)::BIGINT AS total_errors, avg(cpu_utilization) AS avg_cpu_usage,
           avg(memory_utilization) AS avg_memory_usage
    FROM ({CLEAN_READINGS})
    GROUP BY device_id
"""

REPORTING_OBJECTS = f"""
    SELECT 'patient_features' AS object_name, 'table' AS object_kind, count(*) AS row_count FROM ({PATIENT_HISTORY})
    UNION ALL SELECT 'device_uptime_stats', 'table', count(*) FROM ({LIFETIME_STATISTICS})
    UNION ALL SELECT 'vw_exam_volume_by_day', 'view', count(*) FROM ({EXAMS_PER_DAY})
    UNION ALL SELECT 'vw_follow_up_rate_by_risk', 'view', count(*) FROM ({FOLLOW_UP_RATES})
    UNION ALL SELECT 'vw_device_error_summary', 'view', count(*) FROM ({DEVICE_ERRORS})
    UNION ALL
    SELECT check_name, 'check', count(arrival_no)
    FROM (VALUES ('null_patients'), ('null_exams'), ('null_telemetry'), ('orphan_exams')) AS checks(check_name)
    LEFT JOIN ({OFFENDING_ROWS}) USING (check_name)
    GROUP BY check_name
"""
