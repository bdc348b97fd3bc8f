"""DuckDB reference queries for the import and export jobs."""

from sonolake.plans.common_sql import CLEAN_READINGS

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_IS_INTEGER = (
    "regexp_full_match({0}, '[+-]?[0-9]+') AND try_cast({0} AS {1}) IS NOT NULL"
)
_IS_DECIMAL = (
    r"regexp_full_match({0}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
)
_IS_TIMESTAMP = "coalesce(strftime(try_cast({0} AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = {0} AND {0} >= '0001', false)"

# Split each uploaded line into fields. The field list is null if the quoting is invalid.
SPLIT_LINES = f"""
    SELECT file_path, line_no, line_no <> 1 AND line_text <> '' AS is_record,
           regexp_extract(file_path, '([^/]*)[.]csv$', 1) AS target_table,
           CASE WHEN regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN list_transform(
               regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1),
               lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
           ) END AS f
    FROM landing_lines
"""

VALIDATED_LINES = f"""
    SELECT *, NOT coalesce(CASE target_table
        WHEN 'patients' THEN len(f) = 4
            AND (f[1] = '' OR {_IS_INTEGER.format("f[1]", "BIGINT")})
            AND (f[2] = '' OR {_IS_INTEGER.format("f[2]", "INTEGER")})
        WHEN 'ultrasound_exams' THEN len(f) = 7
            AND (f[1] = '' OR {_IS_INTEGER.format("f[1]", "BIGINT")})
            AND (f[2] = '' OR {_IS_INTEGER.format("f[2]", "BIGINT")})
            AND (f[5] = '' OR {_IS_TIMESTAMP.format("f[5]")})
            AND (f[6] = '' OR {_IS_DECIMAL.format("f[6]")})
        WHEN 'device_telemetry' THEN len(f) = 6
            AND (f[2] = '' OR {_IS_TIMESTAMP.format("f[2]")})
            AND (f[3] = '' OR {_IS_DECIMAL.format("f[3]")})
            AND (f[4] = '' OR {_IS_DECIMAL.format("f[4]")})
            AND (f[5] = '' OR {_IS_INTEGER.format("f[5]", "INTEGER")})
            AND (f[6] = '' OR {_IS_INTEGER.format("f[6]", "INTEGER")})
        END, false) AS is_bad
    FROM ({SPLIT_LINES})
    WHERE target_table IN ('patients', 'ultrasound_exams', 'device_telemetry')
"""

UPLOAD_REPORT = f"""
    SELECT file_path, target_table,
           count(*) FILTER (is_record) AS records,
           count(*) FILTER (is_record AND is_bad) AS bad_records,
           min(line_no) FILTER (is_record AND is_bad) AS first_bad_line,
           CASE WHEN bad_records = 0 THEN records ELSE 0 END AS rows_loaded
    FROM ({VALIDATED_LINES})
    GROUP BY file_path, target_table
"""

TYPED_EXAM_LINES = f"""
    SELECT file_path, line_no, is_bad, v[1]::BIGINT AS exam_id, v[2]::BIGINT AS patient_id, v[3] AS device_id,
           v[4] AS exam_type, v[5]::TIMESTAMP AS exam_timestamp, v[6]::DOUBLE AS image_quality_score,
           v[7] AS outcome_label
    FROM (
        SELECT *, CASE WHEN NOT is_bad THEN list_transform(f, lambda field: nullif(field, '')) END AS v
        FROM ({VALIDATED_LINES})
        WHERE is_record AND target_table = 'ultrasound_exams'
    )
"""

INFERRED_COLUMNS = f"""
    WITH cells AS (
        SELECT file_path, line_no, is_record, len(f) AS width,
               generate_subscripts(f, 1)::INTEGER AS column_no, unnest(f) AS text
        FROM ({SPLIT_LINES})
    )
    SELECT file_path, column_no, header.text AS column_name,
           CASE WHEN bool_and({_IS_INTEGER.format("cell.text", "BIGINT")}) FILTER (cell.text <> '') THEN 'bigint'
                WHEN bool_and({_IS_DECIMAL.format("cell.text")}) FILTER (cell.text <> '') THEN 'double'
                WHEN bool_or(cell.text <> '') THEN 'string' END AS inferred_type,
           count(*) FILTER (cell.text <> '') AS n_values,
           count(*) FILTER (cell.text = '') AS n_missing
    FROM (FROM cells WHERE line_no = 1) AS header
    LEFT JOIN (FROM cells WHERE is_record) AS cell USING (file_path, width, column_no)
    GROUP BY file_path, column_no, header.text
"""

EXAMS_AFTER_JSON_ROUND_TRIP = """
    SELECT * REPLACE (CASE WHEN isfinite(image_quality_score) THEN image_quality_score END AS image_quality_score)
    FROM ultrasound_exams
"""

SORTED_READINGS = f"""
    SELECT arrival_no, row_number() OVER (ORDER BY device_id, reading_ts, arrival_no) AS row_position,
           * EXCLUDE (arrival_no, batch_date)
    FROM ({CLEAN_READINGS})
"""
