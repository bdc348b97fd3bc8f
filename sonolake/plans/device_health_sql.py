"""DuckDB reference queries for the device health reports."""

from sonolake.plans.common_sql import CLEAN_READINGS
from sonolake.plans.telemetry_sql import DEVICE_WINDOW

SCORED_READINGS = f"""
    SELECT *, 0 - round(
               coalesce(abs(cpu_utilization - avg(cpu_utilization) OVER recent), 0)
               + coalesce(abs(memory_utilization - avg(memory_utilization) OVER recent), 0)
               + coalesce(10 * sum(error_count) OVER recent, 0), 6) AS anomaly_score
    FROM ({CLEAN_READINGS})
    WINDOW recent AS ({DEVICE_WINDOW} ROWS 5 PRECEDING)
"""

FLAGGED_READINGS = f"""
    WITH scored AS MATERIALIZED ({SCORED_READINGS}),
    ranked AS (SELECT list(anomaly_score ORDER BY anomaly_score) AS s, 0.05::DOUBLE * (count(*) - 1) AS r FROM scored),
    neighbours AS (SELECT s[floor(r)::BIGINT + 1] AS below, s[ceil(r)::BIGINT + 1] AS above, r FROM ranked)
    SELECT *, (SELECT below + (above - below) * (r - floor(r)) FROM neighbours) AS threshold,
           (anomaly_score < (SELECT below + (above - below) * (r - floor(r)) FROM neighbours))::INTEGER AS anomaly_flag
    FROM scored
"""

READING_FLAGS = f"""
    SELECT arrival_no, device_id, reading_ts, anomaly_score, threshold, anomaly_flag FROM ({FLAGGED_READINGS})
"""

DEVICE_TIERS = f"""
    SELECT device_id, count(*) AS total_readings, sum(anomaly_flag)::BIGINT AS anomaly_count,
           round_even(anomaly_count * 10000 / total_readings, 0) / 100 AS anomaly_rate_pct,
           CASE WHEN anomaly_rate_pct > 10 THEN 'escalate' WHEN anomaly_rate_pct >= 5 THEN 'monitor'
                ELSE 'no_action' END AS tier,
           total_readings < 24 AS few_readings,
           count(*) FILTER (anomaly_flag = 1 AND error_count >= 3) > 0 AS error_spike
    FROM ({FLAGGED_READINGS})
    GROUP BY device_id
"""

WORST_DEVICE = (
    f"SELECT * FROM ({DEVICE_TIERS}) ORDER BY anomaly_rate_pct DESC, device_id LIMIT 1"
)

FLEET_KPIS = f"""
    SELECT count(DISTINCT device_id) AS n_devices, count(*) AS total_readings,
           count(*) FILTER (anomaly_flag = 1) AS anomaly_count, avg(anomaly_flag) * 100 AS overall_rate_pct,
           avg(anomaly_score) AS mean_score, min(anomaly_score) AS min_score,
           (SELECT device_id FROM ({WORST_DEVICE})) AS worst_device_id,
           (SELECT anomaly_rate_pct FROM ({WORST_DEVICE})) AS worst_rate_pct
    FROM ({FLAGGED_READINGS})
"""

DEFAULT_DEVICE_IN_MARCH = f"""
    SELECT arrival_no, row_number() OVER (ORDER BY reading_ts DESC, arrival_no DESC) AS view_position, reading_ts,
           cpu_utilization, memory_utilization, error_count, anomaly_score, anomaly_flag
    FROM ({FLAGGED_READINGS})
    WHERE device_id = 'DEV-000000' AND reading_ts::DATE BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'
"""

REVIEW_METRICS = f"""
    WITH in_view AS (
        SELECT review_id, count(*) AS readings, count(*) FILTER (anomaly_flag = 1) AS anomalies
        FROM device_reviews JOIN ({FLAGGED_READINGS}) USING (device_id)
        WHERE (start_date IS NULL OR end_date IS NULL OR reading_ts::DATE BETWEEN start_date AND end_date)
          AND (anomaly_flag = 1 OR NOT only_anomalies)
        GROUP BY review_id
    )
    SELECT review_id, device_id, coalesce(readings, 0) AS readings_in_view, coalesce(anomalies, 0) AS anomalies_in_view,
           coalesce(anomalies * 100 / readings, 0) AS rate_in_view_pct
    FROM device_reviews LEFT JOIN in_view USING (review_id)
"""

WORST_DEVICE_SERIES = f"""
    SELECT arrival_no, unnest(['cpu_utilization', 'memory_utilization']) AS metric, device_id, reading_ts,
           unnest([cpu_utilization, memory_utilization]) AS metric_value,
           CASE WHEN anomaly_flag = 1 THEN 'Anomaly' ELSE 'Normal' END AS series
    FROM ({FLAGGED_READINGS})
    WHERE device_id = (SELECT device_id FROM ({WORST_DEVICE}))
"""

SPIKE_EPISODES = f"""
    SELECT device_id, row_number() OVER (PARTITION BY device_id ORDER BY normal_so_far) AS episode_no,
           min(reading_ts) AS start_ts, max(reading_ts) AS end_ts, count(*) AS n_readings,
           CASE WHEN count(*) = 1 THEN 'isolated' ELSE 'sustained' END AS spike_kind,
           max(cpu_utilization) AS peak_cpu, max(memory_utilization) AS peak_memory,
           sum(error_count)::BIGINT AS total_errors
    FROM (SELECT *, sum(1 - anomaly_flag) OVER ({DEVICE_WINDOW}) AS normal_so_far FROM ({FLAGGED_READINGS}))
    WHERE anomaly_flag = 1
    GROUP BY device_id, normal_so_far
"""
