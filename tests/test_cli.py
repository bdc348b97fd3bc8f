"""Tests for the command-line interface."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from sonolake import cli
from sonolake.plans.reporting_sql import EXAMS_PER_DAY
from sonolake.sources.formats import read_csv
from sonolake.streaming.daily_totals import DailyTotals
from tests.support import (
    assert_same_rows,
    reading_row,
    run_sql,
    collect_tuples,
    write_tables,
)


def test_options_are_parsed_to_their_parameter_types():
    drilldown_args = cli.build_parser().parse_args(
        [
            "device_drilldown",
            "--data-dir",
            "in",
            "--end",
            "2026-04-02",
            "--only-anomalies",
        ]
    )
    assert (
        drilldown_args.start,
        drilldown_args.end,
        drilldown_args.only_anomalies,
    ) == (date(2026, 3, 1), date(2026, 4, 2), True)
    sweep_args = cli.build_parser().parse_args(
        ["contamination_sweep", "--data-dir", "in", "--contaminations", "0.01", "0.2"]
    )
    assert sweep_args.contaminations == [0.01, 0.2]


def test_save_writes_result_and_refuses_to_overwrite(spark, sample_dir, tmp_path):
    command = [
        "exam_volume_by_day",
        "--data-dir",
        sample_dir,
        "--save",
        f"{tmp_path}/volume.csv",
    ]
    cli.main(command, spark)
    assert_same_rows(
        read_csv(spark, f"{tmp_path}/volume.csv"), run_sql(sample_dir, EXAMS_PER_DAY)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(command, spark)


def test_streaming_command_blocks_until_available_data_is_processed(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "inbox",
        device_telemetry=[reading_row(1, 0, errors=2), reading_row(2, 1, errors=3)],
    )
    cli.main(
        [
            "stream_device_errors",
            "--inbox",
            input_dir,
            "--output",
            f"{tmp_path}/totals",
        ],
        spark,
    )
    assert collect_tuples(
        DailyTotals(spark, f"{tmp_path}/totals").read(), "n_readings", "total_errors"
    ) == [(2, 5)]
