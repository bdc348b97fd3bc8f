"""Inject labelled synthetic faults into real telemetry to evaluate anomaly detectors."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, when

from sonolake.functions.numeric import clamp, seeded_hash, seeded_uniform
from sonolake.operators.cleaning import PERCENT_RANGE
from sonolake.operators.percentiles import kth_smallest
from sonolake.workspace import materialize

_MAX_ERROR_COUNT = 2**31 - 1


@dataclass(frozen=True)
class FaultProfile:
    """Fault injection settings: the fraction of devices and readings affected, and what a fault adds to each metric."""

    device_share: float = 0.25
    reading_share: float = 0.05
    added_cpu: tuple[float, float] = (30, 50)
    added_memory: tuple[float, float] = (20, 40)
    added_errors: tuple[int, int] = (3, 9)
    offline_share: float = 0.3
    seed: int = 42


def _is_faulty_device(readings_df: DataFrame, profile: FaultProfile) -> Column:
    """Return a predicate that samples exactly ``device_share`` of devices (rounded up) by lowest hash, with no join."""
    device_hash = seeded_hash(profile.seed, "faulty device", "device_id")
    devices_df = materialize(readings_df.select("device_id").distinct())
    device_count = devices_df.count()
    sample_size = math.ceil(device_count * profile.device_share)
    return (
        device_hash <= kth_smallest(devices_df, device_hash, sample_size, device_count)
        if sample_size
        else lit(False)
    )


def inject_faults(
    readings_df: DataFrame, profile: FaultProfile = FaultProfile()
) -> DataFrame:
    """Inject faults into the readings and add ``device_chosen`` and ``is_fault`` labels. Null metrics stay null."""

    def sample_uniform(salt: str, low: float = 0, high: float = 1) -> Column:
        return low + (high - low) * seeded_uniform(profile.seed, salt, "arrival_no")

    def increase_utilization(col_name: str, low: float, high: float) -> Column:
        return clamp(
            col(col_name) + sample_uniform(col_name, low, high), *PERCENT_RANGE
        )

    min_errors, max_errors = profile.added_errors
    error_count = col("error_count") + floor(
        sample_uniform("errors", min_errors, max_errors + 1)
    )
    fault_exprs = {
        "cpu_utilization": increase_utilization("cpu_utilization", *profile.added_cpu),
        "memory_utilization": increase_utilization(
            "memory_utilization", *profile.added_memory
        ),
        "error_count": clamp(error_count, 0, _MAX_ERROR_COUNT).cast("int"),
        "uptime_flag": (sample_uniform("offline") >= profile.offline_share).cast("int"),
    }
    return (
        readings_df.withColumn("device_chosen", _is_faulty_device(readings_df, profile))
        .withColumn(
            "is_fault",
            col("device_chosen") & (sample_uniform("fault") < profile.reading_share),
        )
        .withColumns(
            {
                name: when(col("is_fault"), value).otherwise(col(name))
                for name, value in fault_exprs.items()
            }
        )
    )
