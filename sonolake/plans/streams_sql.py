"""DuckDB reference queries for the streaming outputs after the entire feed has been processed."""

from sonolake.plans.common_sql import CLEAN_READINGS

DAILY_TOTALS = f"""
    SELECT device_id, reading_ts::DATE AS reading_date, count(*) AS n_readings,
           sum(error_count)::BIGINT AS total_errors, avg(cpu_utilization) AS avg_cpu_usage,
           avg(memory_utilization) AS avg_memory_usage
    FROM ({CLEAN_READINGS})
    GROUP BY ALL
"""

LATE_READINGS = f"""
    SELECT arrival_no, device_id, reading_ts, true AS is_late, NULL AS error_roll_sum, NULL AS anomaly_score,
           NULL AS anomaly_flag
    FROM ({CLEAN_READINGS}) AS this
    WHERE EXISTS (
        FROM device_telemetry AS other
        WHERE other.device_id = this.device_id AND other.batch_date < this.batch_date
          AND other.reading_ts > this.reading_ts
    )
"""
