"""Jobs that sweep detector hyperparameters, record each setting as an experiment run, and compare recorded runs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit

from sonolake.functions.rules import all_not_null
from sonolake.models.detector import Detection
from sonolake.models.device_outliers import DeviceRanking, with_outlier_verdict
from sonolake.models.isolation_forest import IsolationForestModel
from sonolake.models.random_forest import RandomForestModel
from sonolake.operators.flags import (
    CONTAMINATION,
    CONTAMINATIONS,
    DEVICE_SUMMARY_SCHEMA,
)
from sonolake.operators.reports import compute_lifetime_statistics
from sonolake.operators.rolling import WINDOW_READINGS
from sonolake.operators.run_comparison import pivot_runs, with_f1_rank
from sonolake.plans import common
from sonolake.schemas import BIGINT, DOUBLE, schema
from sonolake.sources.formats import write_csv
from sonolake.sources.inputs import read_input
from sonolake.sources.runs import Experiment, Run, read_runs
from sonolake.workspace import (
    run_concurrently,
    materialize,
    create_scratch_dir,
    create_small_df,
    store,
)

WORST_DEVICE_COUNT = 5

_SWEEP_SCHEMA = schema(
    contamination=DOUBLE,
    total_readings=BIGINT,
    n_devices=BIGINT,
    overall_anomaly_rate=DOUBLE,
    mean_anomaly_score=DOUBLE,
    max_device_anomaly_rate_pct=DOUBLE,
)


def _save_model_run(
    experiment: Experiment,
    model: IsolationForestModel,
    metrics: Mapping[str, float],
    **params: object,
) -> Run:
    """Save a calibrated isolation forest as an experiment artifact and return its run metadata."""
    model_path = f"{experiment.artifacts}/{model.contamination}/model"
    model.save(experiment.spark, model_path)
    model_params = {
        "model_type": "isolation_forest",
        "contamination": model.contamination,
        "n_estimators": model.settings.n_trees,
        "seed": model.settings.seed,
        "feature_columns": ",".join(model.settings.features),
    }
    return Run(
        f"contamination {model.contamination}",
        model_params | params,
        metrics,
        model_path,
    )


def contamination_sweep(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    contaminations: Sequence[float] = CONTAMINATIONS,
) -> DataFrame:
    """Evaluate the detector at each contamination rate, recording a run with its model and device summary."""
    experiment = Experiment(
        spark, output or create_scratch_dir(spark, "experiments"), "reading-anomalies"
    )
    detection = Detection.run(
        common.readings(spark, data_dir), ["device_id"], contaminations
    )
    summaries_df = materialize(detection.device_summaries())

    def evaluate_and_save(model: IsolationForestModel) -> Run:
        summary_df = summaries_df.filter(col("contamination") == model.contamination)
        store(
            summary_df.select(*DEVICE_SUMMARY_SCHEMA.names),
            f"{experiment.artifacts}/{model.contamination}/device_summary",
        )
        metrics_df = summary_df.agg(
            coalesce(F.sum("total_readings"), lit(0)).alias("total_readings"),
            F.count("*").alias("n_devices"),
            (F.sum("anomaly_count") / F.sum("total_readings")).alias(
                "overall_anomaly_rate"
            ),
            (F.sum("score_sum") / F.sum("total_readings")).alias("mean_anomaly_score"),
            F.max("anomaly_rate_pct").alias("max_device_anomaly_rate_pct"),
        )
        return _save_model_run(
            experiment,
            model,
            metrics_df.first().asDict(),
            rolling_window=WINDOW_READINGS,
        )

    runs = run_concurrently(
        spark,
        *[partial(evaluate_and_save, model) for model in detection.models.values()],
    )
    experiment.record(runs)
    return create_small_df(
        spark,
        [(run.params["contamination"], *run.metrics.values()) for run in runs],
        _SWEEP_SCHEMA,
    )


def _rank_legacy_devices(spark: SparkSession, data_dir: str) -> DeviceRanking:
    legacy_df = read_input(spark, data_dir, "legacy_telemetry").filter(
        all_not_null("device_id")
    )
    return DeviceRanking.of(compute_lifetime_statistics(legacy_df))


def device_outliers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    contaminations: Sequence[float] = CONTAMINATIONS,
) -> DataFrame:
    """Detect legacy devices with outlying lifetime statistics. Devices with a missing or infinite value are unscored.

    Each contamination rate is recorded as a run with its model, its scored devices and a CSV of the top five outliers.
    """
    experiment = Experiment(
        spark, output or create_scratch_dir(spark, "experiments"), "device-outliers"
    )
    ranking = _rank_legacy_devices(spark, data_dir)
    ranked_df, models = run_concurrently(
        spark,
        ranking.ranked,
        lambda: ranking.forest.calibrated(ranking.scored, contaminations),
    )
    flag_outliers = partial(with_outlier_verdict, ranked_df)

    def evaluate_and_save(model: IsolationForestModel) -> Run:
        artifact_dir = f"{experiment.artifacts}/{model.contamination}"
        write_csv(
            ranking.worst(model, WORST_DEVICE_COUNT), f"{artifact_dir}/worst_devices"
        )
        metrics_df = store(flag_outliers(model), f"{artifact_dir}/scored_devices").agg(
            avg(col("is_anomaly").cast("int")).alias("anomaly_rate"),
            avg("anomaly_score").alias("mean_score"),
            F.min("anomaly_score").alias("min_score"),
        )
        return _save_model_run(
            experiment,
            model,
            metrics_df.first().asDict(),
            n_features=len(model.settings.features),
        )

    experiment.record(
        run_concurrently(
            spark, *[partial(evaluate_and_save, model) for model in models]
        )
    )
    return reduce(DataFrame.unionByName, map(flag_outliers, models)).select(
        "contamination",
        "device_id",
        "telemetry_points",
        "is_scored",
        "anomaly_score",
        "is_anomaly",
        "outlier_rank",
    )


def top_anomalies(
    spark: SparkSession, data_dir: str, count: int = WORST_DEVICE_COUNT
) -> DataFrame:
    """Return the most anomalous legacy devices with the lifetime statistics used to score them."""
    ranking = _rank_legacy_devices(spark, data_dir)
    (model,) = ranking.forest.calibrated(ranking.scored, [CONTAMINATION])
    return ranking.worst(model, count)


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot recorded training runs into a comparison table and rank each experiment's classifiers by F1.

    ``data_dir`` may also be the ``output`` of any job that records runs.
    """
    runs_df = pivot_runs(
        read_runs(spark, data_dir),
        params=["model_type", "contamination"],
        metrics=["f1_score", "roc_auc", "overall_anomaly_rate"],
    )
    return with_f1_rank(runs_df, preferred_model=RandomForestModel.name)
