"""DuckDB reference query for comparing recorded runs."""

RANKED_RUNS = """
    WITH runs AS (
        SELECT run_id, experiment,
               list_filter(params, lambda p: p.param_name = 'model_type')[-1].param_value AS model_type,
               list_filter(params, lambda p: p.param_name = 'contamination')[-1].param_value AS contamination,
               nullif(list_filter(metrics, lambda m: m.metric_name = 'f1_score')[-1].metric_value, 'NaN') AS f1_score,
               nullif(list_filter(metrics, lambda m: m.metric_name = 'roc_auc')[-1].metric_value, 'NaN') AS roc_auc,
               nullif(list_filter(metrics, lambda m: m.metric_name = 'overall_anomaly_rate')[-1].metric_value, 'NaN')
                   AS overall_anomaly_rate
        FROM training_runs
    )
    SELECT *, CASE WHEN f1_score IS NOT NULL THEN row_number() OVER best_first END AS f1_rank
    FROM runs
    WINDOW best_first AS (
        PARTITION BY experiment ORDER BY f1_score DESC NULLS LAST, model_type IS DISTINCT FROM 'random_forest', run_id
    )
"""
