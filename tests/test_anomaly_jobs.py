"""Check the anomaly detection jobs against each other and against plain Python reference results."""

import math
from datetime import timedelta
from fractions import Fraction
from itertools import groupby

import numpy as np
import pytest
from sonolake.operators.flags import detect_tier_changes
from sonolake.operators.rolling import ROLLING_FEATURES
from sonolake.plans import experiments, technicians
from sonolake.plans.reporting_sql import LIFETIME_STATISTICS
from sonolake.sources.runs import read_runs
from sonolake.sources.tables import Table
from tests.support import (
    DAY,
    frame,
    group_by,
    index_by,
    records,
    run_sql,
    collect_tuples,
)


def flag_rate(readings):
    return float(
        round(
            Fraction(100 * sum(row["anomaly_flag"] for row in readings), len(readings)),
            2,
        )
    )


@pytest.fixture(scope="module")
def report_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("reports")


def test_ranks_outliers_and_leaves_devices_with_null_features_unscored(
    spark, odd_dir, tmp_path
):
    device_stats = index_by(
        run_sql(odd_dir, f"{LIFETIME_STATISTICS} HAVING device_id IS NOT NULL"),
        "device_id",
    )
    outliers = group_by(
        records(experiments.device_outliers(spark, odd_dir, str(tmp_path))),
        "contamination",
    )
    rankings = set()
    for contamination, rows in outliers.items():
        assert {row["device_id"]: row["is_scored"] for row in rows} == {
            device_id: None not in row.values()
            for device_id, row in device_stats.items()
        }
        scored = sorted(
            (row for row in rows if row["is_scored"]),
            key=lambda r: (r["anomaly_score"], r["device_id"]),
        )
        assert [row["outlier_rank"] for row in scored] == list(
            range(1, len(scored) + 1)
        )
        assert np.quantile(
            [row["anomaly_score"] for row in scored], contamination
        ) == pytest.approx(0, abs=1e-12)
        rankings.add(tuple(row["device_id"] for row in scored))

    (ranking,) = rankings
    assert ranking[0] == max(
        device_stats, key=lambda device_id: device_stats[device_id]["telemetry_points"]
    )
    assert (
        tuple(
            row["device_id"]
            for row in records(experiments.top_anomalies(spark, odd_dir))
        )
        == ranking[:5]
    )
    assert (
        read_runs(spark, str(tmp_path)).count()
        == len(list(tmp_path.glob("artifacts/**/worst_devices")))
        == 3
    )


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (experiments.contamination_sweep, 3),
        (experiments.device_outliers, 0),
    ],
)
def test_jobs_handle_empty_telemetry(spark, empty_dir, job, rows):
    assert len(job(spark, empty_dir).collect()) == rows


def test_missing_detector_output_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="detector output"):
        technicians.get_fleet_metrics(spark, str(tmp_path))


def test_alerts_each_time_device_tier_worsens(spark):
    daily_counts = [(0, 19), (1, 0), (0, 0), (0, 5), (3, 0), (1, 0)]
    rows = [
        ("DEV-1", DAY + timedelta(day_offset), flag)
        for day_offset, (flagged, normal) in enumerate(daily_counts)
        for flag in [1] * flagged + [0] * normal
    ]
    tier_changes_df = detect_tier_changes(
        frame(spark, rows, "device_id string, batch_date date, anomaly_flag int")
    )
    assert collect_tuples(
        tier_changes_df, "total_readings", "anomaly_rate_pct", "tier", "is_alert"
    ) == [
        (19, 0.0, "no_action", False),
        (20, 5.0, "monitor", True),
        (25, 4.0, "no_action", False),
        (28, 14.29, "escalate", True),
        (29, 17.24, "escalate", False),
    ]
