"""Tests that physical plans for large inputs have pruned scans, few shuffles and no single-partition stages."""

import re

import pytest

from sonolake.plans import (
    experiments,
    knowledge,
    loading,
    modeling,
    quality,
    reporting,
    telemetry,
)
from tests.support import physical_plan


@pytest.mark.parametrize(
    "job",
    [
        loading.unify_telemetry,
        reporting.follow_up_rate_by_risk,
        reporting.patients_with_exams,
        quality.duplicate_keys,
        telemetry.telemetry_features,
        telemetry.six_hour_features,
        telemetry.rising_errors,
        telemetry.exact_percentiles,
        telemetry.errors_before_exam,
        modeling.rule_based_risk,
        modeling.roc_curve,
        experiments.compare_runs,
    ],
)
def test_relational_jobs_stay_parallel_and_in_the_jvm(spark, odd_dir, at_scale, job):
    plan = physical_plan(job(spark, odd_dir))
    assert not re.findall(
        "SinglePartition|Cartesian|NestedLoop|Python|InArrow|InPandas", plan
    )


def test_rolling_features_use_one_scan_one_shuffle_and_one_sort(
    spark, odd_dir, at_scale
):
    plan = physical_plan(telemetry.telemetry_features(spark, odd_dir))
    assert [
        plan.count(operator)
        for operator in ("FileScan", "Exchange", "Sort [", "Window [")
    ] == [1, 1, 1, 1]
    assert re.search(r"hashpartitioning\(device_id#\d+, _slice", plan)


def test_time_windows_process_hot_device_separately(spark, odd_dir, at_scale):
    plan = physical_plan(telemetry.six_hour_features(spark, odd_dir))
    assert re.search(r"NOT \(device_id#\d+ = DEV-000000\)", plan)
    assert "_slice" in plan


def test_report_uses_column_pruning_and_predicate_pushdown(spark, odd_dir):
    plan = physical_plan(telemetry.telemetry_gaps(spark, odd_dir))
    assert (
        "ReadSchema: struct<arrival_no:bigint,device_id:string,reading_ts:timestamp_ntz>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(device_id), IsNotNull(reading_ts)]" in plan


def test_partial_deduplication_runs_before_shuffle(spark, odd_dir):
    pre_shuffle_plan = physical_plan(
        reporting.exam_volume_by_day(spark, odd_dir)
    ).rpartition("Exchange")[2]
    assert re.search("WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_exact_knn_shuffles_only_candidates(spark, odd_dir):
    post_search_plan, _, pre_search_plan = physical_plan(
        knowledge.knn_retrieve(spark, odd_dir)
    ).partition("MapInArrow")
    assert re.search("WindowGroupLimit .* Partial", post_search_plan)
    assert "Exchange" not in pre_search_plan
    assert "passage_text" not in pre_search_plan
