"""DuckDB reference queries for the cleaned inputs, used as subqueries by the other reference queries."""

VALID_PATIENTS = """
    SELECT * FROM patients
    WHERE patient_id IS NOT NULL AND sex IS NOT NULL AND risk_category IS NOT NULL AND age BETWEEN 0 AND 120
"""

VALID_EXAMS = """
    SELECT * FROM ultrasound_exams
    WHERE exam_id IS NOT NULL AND patient_id IS NOT NULL AND device_id IS NOT NULL AND exam_timestamp IS NOT NULL
      AND NOT isnan(image_quality_score) AND image_quality_score BETWEEN 0 AND 1
"""

CLEAN_PATIENTS = f"{VALID_PATIENTS} QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY arrival_no) = 1"

CLEAN_EXAMS = f"{VALID_EXAMS} QUALIFY row_number() OVER (PARTITION BY exam_id ORDER BY arrival_no) = 1"

CLEAN_MEASURES = """
    CASE WHEN NOT isnan(cpu_utilization) THEN least(greatest(cpu_utilization, 0), 100) END AS cpu_utilization,
    CASE WHEN NOT isnan(memory_utilization) THEN least(greatest(memory_utilization, 0), 100) END AS memory_utilization,
    CASE WHEN error_count < 0 THEN 0 ELSE error_count END AS error_count
"""

CLEAN_READINGS = f"""
    SELECT * REPLACE ({CLEAN_MEASURES}) FROM device_telemetry WHERE device_id IS NOT NULL AND reading_ts IS NOT NULL
"""

LABELLED_EXAMS = f"""
    SELECT exam_id, patient_id, age, sex, risk_category, device_id, exam_type, exam_timestamp, image_quality_score,
           outcome_label, CASE WHEN outcome_label = 'follow_up_required' THEN 1 ELSE 0 END AS target
    FROM ({CLEAN_EXAMS}) JOIN ({CLEAN_PATIENTS}) USING (patient_id)
"""
