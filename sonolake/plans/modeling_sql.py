"""DuckDB reference queries for the training data preparation, profiling and evaluation jobs."""

from sonolake.plans.common_sql import CLEAN_EXAMS, CLEAN_PATIENTS, LABELLED_EXAMS

FIRST_LABELLED_EXAMS = f"{LABELLED_EXAMS} ORDER BY exam_id LIMIT 5"

VALUE_DISTRIBUTION = f"WITH exams AS MATERIALIZED ({LABELLED_EXAMS})" + " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, {column}::VARCHAR AS class_value, count(*) AS row_count,
           count(*) / sum(count(*)) OVER () AS share
    FROM exams WHERE {column} IS NOT NULL GROUP BY {column}
    """
    for column in (
        "target",
        "outcome_label",
        "sex",
        "risk_category",
        "exam_type",
        "device_id",
    )
)

_NUMERIC_STATISTICS = """
    SELECT '{column}' AS column_name, count(v) AS n_values, avg(v) AS mean_value, {spread} AS std_value,
           min(v) AS min_value, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
           quantile_cont(v, 0.75) AS p75, max(v) AS max_value
    FROM (SELECT {value}::DOUBLE AS v, min(v) OVER () AS lowest FROM exams)
"""
_TEXT_STATISTICS = """
    SELECT '{column}' AS column_name, coalesce(sum(n), 0)::BIGINT AS n_values, count(*) AS n_unique,
           first(v ORDER BY n DESC, v) AS top_value, max(n) AS top_count
    FROM (SELECT {column} AS v, count(*) AS n FROM exams WHERE v IS NOT NULL GROUP BY v)
"""
COLUMN_STATISTICS = (
    f"WITH exams AS MATERIALIZED ({LABELLED_EXAMS})"
    + " UNION ALL BY NAME ".join(
        [
            *[
                _NUMERIC_STATISTICS.format(
                    column=column, value=column, spread="stddev_samp(v - lowest)"
                )
                for column in (
                    "exam_id",
                    "patient_id",
                    "age",
                    "image_quality_score",
                    "target",
                )
            ],
            _NUMERIC_STATISTICS.format(
                column="exam_timestamp", value="epoch(exam_timestamp)", spread="NULL"
            ),
            *[
                _TEXT_STATISTICS.format(column=column)
                for column in (
                    "sex",
                    "risk_category",
                    "device_id",
                    "exam_type",
                    "outcome_label",
                )
            ],
        ]
    )
)

RULE_PROBABILITY = """
    (CASE risk_category WHEN 'high' THEN 0.55 WHEN 'medium' THEN 0.30 ELSE 0.15 END
     + CASE WHEN age > 60 THEN 0.10 ELSE 0 END)::DOUBLE
"""

BASELINE_RISK = f"""
    SELECT *, {RULE_PROBABILITY} AS follow_up_probability
    FROM (
        SELECT exam_id, patient_id, patient.age IS NOT NULL AS patient_known,
               coalesce(patient.risk_category, 'low') AS risk_category, coalesce(patient.age, 40) AS age
        FROM ({CLEAN_EXAMS}) LEFT JOIN ({CLEAN_PATIENTS}) AS patient USING (patient_id)
    )
"""

ONE_HOT_INDICES = f"""
    WITH cells AS (
        SELECT *, unnest([1, 2, 3, 4]) AS column_no, unnest([sex, risk_category, device_id, exam_type]) AS level
        FROM ({LABELLED_EXAMS})
    ), levels AS (
        SELECT column_no, level, (row_number() OVER (ORDER BY column_no, level NULLS LAST) - 1)::INTEGER AS place
        FROM cells WHERE exam_timestamp < TIMESTAMP '2026-04-01' GROUP BY column_no, level
    )
    SELECT exam_id, (SELECT count(*) + 2 FROM levels)::INTEGER AS n_features,
           coalesce(list(place ORDER BY place) FILTER (place IS NOT NULL), []) AS hot_positions,
           age, image_quality_score
    FROM cells LEFT JOIN levels ON cells.column_no = levels.column_no AND cells.level IS NOT DISTINCT FROM levels.level
    GROUP BY exam_id, age, image_quality_score
"""

# The left join keeps one row per scorer when there are no exams, with nulls for the exam columns.
BASELINE_SCORES = f"""
    SELECT model, target, CASE model WHEN 'rule' THEN {RULE_PROBABILITY} ELSE 1 - image_quality_score END AS score
    FROM (VALUES ('rule'), ('quality')) AS models(model) LEFT JOIN ({LABELLED_EXAMS}) ON true
"""

CONFUSION_COUNTS = f"""
    SELECT model,
           count(*) FILTER (target = 1 AND score > 0.5) AS tp, count(*) FILTER (target = 0 AND score > 0.5) AS fp,
           count(*) FILTER (target = 1 AND score <= 0.5) AS fn, count(*) FILTER (target = 0 AND score <= 0.5) AS tn
    FROM ({BASELINE_SCORES}) GROUP BY model
"""

CONFUSION_MATRIX = f"""
    SELECT model, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
           unnest([tn, fp, fn, tp]) AS row_count
    FROM ({CONFUSION_COUNTS})
"""

SCORER_METRICS = f"""
    WITH tallies AS (
        SELECT model, score, target, count(*) AS n FROM ({BASELINE_SCORES}) GROUP BY ALL
    ), areas AS (
        SELECT model, sum(one.n * zero.n * (sign(one.score - zero.score) + 1) / 2) / sum(one.n * zero.n) AS roc_auc
        FROM (FROM tallies WHERE target = 1) AS one JOIN (FROM tallies WHERE target = 0) AS zero USING (model)
        GROUP BY model
    )
    SELECT model, tp, fp, fn, tn, (tp + tn) / greatest(tp + fp + fn + tn, 1) AS accuracy,
           tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
           2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score, roc_auc,
           row_number() OVER (ORDER BY f1_score DESC, model = 'quality' DESC) = 1 AS is_best
    FROM ({CONFUSION_COUNTS}) LEFT JOIN areas USING (model)
"""

CLASSIFICATION_REPORT = f"""
    WITH classes AS (
        SELECT model, unnest(['0', '1']) AS report_row, unnest([tn, tp]) AS hits,
               unnest([tn + fn, tp + fp]) AS predicted, unnest([tn + fp, tp + fn]) AS support
        FROM ({CONFUSION_COUNTS})
    ), measured AS (
        SELECT *, hits / greatest(predicted, 1) AS p, hits / greatest(support, 1) AS r,
               2 * hits / greatest(predicted + support, 1) AS f,
               support / greatest(sum(support) OVER (PARTITION BY model), 1) AS weight
        FROM classes
    )
    SELECT model, report_row, p AS precision, r AS recall, f AS f1_score, support FROM measured
    UNION ALL
    SELECT model, 'accuracy', NULL, NULL, sum(hits) / greatest(sum(support), 1), sum(support)::BIGINT
    FROM measured GROUP BY model
    UNION ALL
    SELECT model, 'macro_avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM measured GROUP BY model
    UNION ALL
    SELECT model, 'weighted_avg', sum(p * weight), sum(r * weight), sum(f * weight), sum(support)::BIGINT
    FROM measured GROUP BY model
"""

ROC_POINTS = f"""
    SELECT model, row_number() OVER down AS point_no, score AS threshold,
           sum(zeros) OVER down / nullif(sum(zeros) OVER (PARTITION BY model), 0) AS false_positive_rate,
           sum(ones) OVER down / nullif(sum(ones) OVER (PARTITION BY model), 0) AS true_positive_rate
    FROM (
        SELECT model, score, sum(1 - target) AS zeros, sum(target) AS ones
        FROM ({BASELINE_SCORES}) WHERE target IS NOT NULL GROUP BY ALL
    )
    WINDOW down AS (PARTITION BY model ORDER BY score DESC)
    UNION ALL
    SELECT unnest(['rule', 'quality']), 0, NULL, 0, 0
"""
