"""DuckDB reference queries for the device telemetry jobs."""

from sonolake.plans.common_sql import CLEAN_EXAMS, CLEAN_READINGS

DEVICE_WINDOW = "PARTITION BY device_id ORDER BY reading_ts, arrival_no"

ROLLING_FEATURES = f"""
    SELECT * EXCLUDE (batch_date),
           round(avg(cpu_utilization) OVER recent, 6) AS cpu_roll_mean,
           round(coalesce(stddev_samp(cpu_utilization) OVER recent, 0), 6) AS cpu_roll_std,
           round(avg(memory_utilization) OVER recent, 6) AS mem_roll_mean,
           round(coalesce(stddev_samp(memory_utilization) OVER recent, 0), 6) AS mem_roll_std,
           round(cpu_utilization - avg(cpu_utilization) OVER recent, 6) + 0 AS cpu_deviation,
           round(memory_utilization - avg(memory_utilization) OVER recent, 6) + 0 AS mem_deviation,
           (sum(error_count) OVER recent)::BIGINT AS error_roll_sum
    FROM ({CLEAN_READINGS})
    WINDOW recent AS ({DEVICE_WINDOW} ROWS 5 PRECEDING)
"""

SIX_HOUR_FEATURES = f"""
    SELECT arrival_no, device_id, reading_ts, count(*) OVER recent AS window_readings,
           avg(cpu_utilization) OVER recent AS cpu_roll_mean, avg(memory_utilization) OVER recent AS mem_roll_mean,
           (sum(error_count) OVER recent)::BIGINT AS error_roll_sum
    FROM ({CLEAN_READINGS})
    WINDOW recent AS (PARTITION BY device_id ORDER BY reading_ts RANGE INTERVAL '5:59:59.999999' PRECEDING)
"""

REPORTING_GAPS = f"""
    SELECT device_id, lag(reading_ts) OVER ({DEVICE_WINDOW}) AS gap_start, reading_ts AS gap_end,
           (epoch_us(gap_end) - epoch_us(gap_start) - 1) // 3600000000 AS missing_hours
    FROM ({CLEAN_READINGS})
    QUALIFY missing_hours > 0
"""

ERROR_TRENDS = f"""
    WITH summed AS (
        SELECT *, (sum(error_count) OVER ({DEVICE_WINDOW} ROWS 5 PRECEDING))::BIGINT AS errors FROM ({CLEAN_READINGS})
    ), compared AS (
        SELECT *, coalesce(errors > lag(errors) OVER ({DEVICE_WINDOW}), false) AS rises FROM summed
    ), numbered AS (
        SELECT *, count(*) FILTER (NOT rises) OVER ({DEVICE_WINDOW}) AS run_no FROM compared
    ), runs AS (
        SELECT device_id, count(*) AS readings, count(*) FILTER (rises) AS rises, max(errors) AS peak
        FROM numbered GROUP BY device_id, run_no
    )
    SELECT device_id, sum(readings)::BIGINT AS total_readings, sum(rises)::BIGINT AS rise_count,
           max(rises) AS longest_rise, max(peak) AS peak_error_roll_sum, longest_rise >= 3 AS is_priority
    FROM runs GROUP BY device_id
"""

FLEET_PERCENTILES = " UNION ALL ".join(f"""
    SELECT '{metric}' AS metric, unnest([0.02, 0.05, 0.1, 0.5, 0.9, 0.95, 0.98]::DOUBLE[]) AS fraction,
           count({metric}) AS n_values,
           unnest(quantile_cont({metric}::DOUBLE, [0.02, 0.05, 0.1, 0.5, 0.9, 0.95, 0.98])) AS percentile_value
    FROM ({CLEAN_READINGS})
    """ for metric in ("cpu_utilization", "memory_utilization", "error_count"))

ERRORS_BEFORE_EXAMS = f"""
    SELECT exam_id, exam.device_id, exam_timestamp, image_quality_score, count(reading_ts) AS readings_72h,
           coalesce(sum(error_count), 0)::BIGINT AS errors_72h
    FROM ({CLEAN_EXAMS}) AS exam
    LEFT JOIN ({CLEAN_READINGS}) AS reading ON exam.device_id = reading.device_id
        AND reading_ts >= exam_timestamp - INTERVAL 72 HOUR AND reading_ts < exam_timestamp
    GROUP BY ALL
"""

QUALITY_BY_ERRORS = f"""
    SELECT device_id, count(*) AS n_exams, avg(errors_72h) AS avg_errors_72h,
           avg(image_quality_score) AS avg_image_quality,
           CASE WHEN count(DISTINCT errors_72h) > 1 AND count(DISTINCT image_quality_score) > 1
                THEN round(corr(errors_72h, image_quality_score), 6) + 0 END AS correlation
    FROM ({ERRORS_BEFORE_EXAMS})
    WHERE readings_72h > 0
    GROUP BY device_id
"""
