"""Jobs that load the warehouse. ``output`` is the warehouse root directory."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, size

from sonolake.operators.cleaning import FEED_RULES, get_rejected_rows, unify_readings
from sonolake.operators.merging import with_merge_action
from sonolake.operators.quality import CONSTRAINTS, with_violations
from sonolake.operators.reports import build_device_dimension
from sonolake.operators.reshaping import union_with_label
from sonolake.plans import common
from sonolake.plans.common import DEFAULT_CUTOFF
from sonolake.schemas import EXAM_SCHEMA, FEED_SCHEMAS, PATIENT_SCHEMA, READING_SCHEMA
from sonolake.sources.clustered import summarize_partitions, write_clustered
from sonolake.sources.inputs import read_input
from sonolake.sources.tables import Table
from sonolake.warehouse import Warehouse
from sonolake.workspace import run_concurrently, materialize, create_scratch_dir


def _open_warehouse(
    spark: SparkSession, output: str | None, rounded: bool = True
) -> Warehouse:
    return Warehouse(spark, output or create_scratch_dir(spark, "warehouse"), rounded)


def load_patients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the patient feed, load each patient's first valid row, and return the stored dimension table."""
    warehouse = _open_warehouse(spark, output)
    warehouse.load_new(data_dir, "patients")
    return warehouse.patients.read().select(*PATIENT_SCHEMA.names)


def load_exams(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the exam feed, load each exam's first valid row, and return the stored fact table."""
    warehouse = _open_warehouse(spark, output)
    warehouse.load_new(data_dir, "ultrasound_exams")
    return warehouse.exams.read().select(*EXAM_SCHEMA.names)


def load_telemetry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the telemetry feed, load it with gapless surrogate keys, and return the stored fact table."""
    warehouse = _open_warehouse(spark, output)
    warehouse.load_new(data_dir, "device_telemetry")
    return warehouse.telemetry.read().select(
        "arrival_no", "telemetry_id", *READING_SCHEMA.names
    )


def append_telemetry(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Load the telemetry batches before ``cutoff``, then append the rest, continuing the surrogate key sequence."""
    warehouse = _open_warehouse(spark, output, rounded=False)
    feed_df = read_input(spark, data_dir, "device_telemetry")
    for load_no, batch_df in enumerate(
        common.split_at_cutoff(feed_df, cutoff), start=1
    ):
        warehouse.load_telemetry(batch_df, load_no)
    return warehouse.telemetry.read().select(
        "arrival_no", "load_no", "telemetry_id", *READING_SCHEMA.names
    )


def _merge_from_cutoff(
    cutoff: date,
    data_dir: str,
    name: str,
    warehouse: Warehouse,
    table: Table,
    merge: Callable[[DataFrame, int], None],
) -> DataFrame:
    """Load a feed's batches before ``cutoff``, then merge in the remaining batches from staging."""
    initial_df, incremental_df = common.split_at_cutoff(
        read_input(table.spark, data_dir, name), cutoff
    )
    _, staged_df = run_concurrently(
        table.spark,
        lambda: merge(initial_df, 1),
        lambda: warehouse.stage(name, incremental_df),
    )
    merge(staged_df, 2)
    return with_merge_action(table.read(), 2)


def upsert_patients(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Upsert patient batches from ``cutoff`` onward into the earlier data, so corrections replace older rows."""
    warehouse = _open_warehouse(spark, output)
    merged_df = _merge_from_cutoff(
        cutoff,
        data_dir,
        "patients",
        warehouse,
        warehouse.patients,
        warehouse.merge_patients,
    )
    return merged_df.select(*PATIENT_SCHEMA.names, "batch_date", "merge_action")


def upsert_exams(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Upsert exam batches from ``cutoff`` onward into the earlier data, applying revised outcomes and dates."""
    warehouse = _open_warehouse(spark, output, rounded=False)
    merged_df = _merge_from_cutoff(
        cutoff,
        data_dir,
        "ultrasound_exams",
        warehouse,
        warehouse.exams,
        warehouse.merge_exams,
    )
    return merged_df.select(*EXAM_SCHEMA.names, "batch_date", "merge_action")


def upsert_telemetry(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Upsert telemetry by device and timestamp, so redelivered batches never create duplicate readings."""
    warehouse = _open_warehouse(spark, output, rounded=False)
    table = warehouse.telemetry
    merge = warehouse.merge_telemetry
    merged_df = _merge_from_cutoff(
        cutoff, data_dir, "device_telemetry", warehouse, table, merge
    )
    return merged_df.select(*READING_SCHEMA.names, "batch_date", "merge_action")


def merge_deliveries(
    spark: SparkSession, data_dir: str, output: str, since: date | None = None
) -> DataFrame:
    """Merge new batches of all three feeds, or those from ``since`` onward, into a persistent warehouse.

    Returns the counts of kept, inserted and updated rows for each table.
    """
    warehouse = _open_warehouse(spark, output)

    def merge_feed(name: str) -> DataFrame:
        table = warehouse.table_of(name)
        extract = warehouse.extract(
            data_dir, name, col("batch_date") >= since if since else None
        )
        load_no = table.counter("last_load_no") + 1
        table.declare()
        warehouse.merge(name, extract.rows, load_no)
        extract.finish()
        return (
            with_merge_action(table.read(), load_no)
            .groupBy("merge_action")
            .agg(count("*").alias("row_count"))
        )

    return union_with_label({name: merge_feed(name) for name in FEED_SCHEMAS}, "feed")


def constrained_exam_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load both dimensions, then only the exams that meet every declared constraint; quarantine the others."""
    warehouse = _open_warehouse(spark, output)
    run_concurrently(
        spark,
        lambda: warehouse.load_patients(read_input(spark, data_dir, "patients")),
        lambda: warehouse.load_devices(
            read_input(spark, data_dir, "devices").withColumn(
                "is_registered", lit(True)
            )
        ),
    )
    dimensions = {
        "patients": warehouse.patients.read(),
        "devices": warehouse.devices.read(),
    }
    feed_df = read_input(spark, data_dir, "ultrasound_exams")
    validated_df = with_violations(
        common.exams(spark, data_dir),
        CONSTRAINTS["ultrasound_exams"],
        dimensions,
        like=feed_df,
    )
    validated_df = materialize(
        validated_df.withColumn("is_stored", size("violations") == 0)
    )
    run_concurrently(
        spark,
        lambda: warehouse.load_clean_exams(validated_df.filter("is_stored")),
        lambda: warehouse.quarantine(
            "fact_ultrasound_exams",
            validated_df.filter(~col("is_stored")).drop("is_stored"),
        ),
    )
    return validated_df.select("exam_id", "is_stored", "violations")


def device_dimension(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the device dimension from the asset register and every device referenced by an exam or reading."""
    warehouse = _open_warehouse(spark, output)
    devices_df = read_input(spark, data_dir, "devices")
    warehouse.load_devices(
        build_device_dimension(
            devices_df, common.exams(spark, data_dir), common.readings(spark, data_dir)
        )
    )
    return warehouse.devices.read().drop("created_at")


def clustered_write(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write both fact tables clustered for lookups by date, patient or device, and summarize each date partition."""
    root = output or create_scratch_dir(spark, "warehouse")

    def write_and_summarize(
        name: str, df: DataFrame, entity_column: str, time_column: str
    ) -> tuple[str, DataFrame]:
        stored_df = write_clustered(
            df, f"{root}/clustered/{name}", entity_column, time_column, "arrival_no"
        )
        return name, summarize_partitions(stored_df, entity_column, time_column)

    partition_summaries = run_concurrently(
        spark,
        lambda: write_and_summarize(
            "fact_ultrasound_exams",
            common.exams(spark, data_dir),
            "patient_id",
            "exam_timestamp",
        ),
        lambda: write_and_summarize(
            "fact_device_telemetry",
            common.readings(spark, data_dir),
            "device_id",
            "reading_ts",
        ),
    )
    return union_with_label(dict(partition_summaries), "table_name")


def unify_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union and clean telemetry from the legacy and current schemas, using the warehouse's column names."""
    current_df, legacy_df = (
        read_input(spark, data_dir, name)
        for name in ("device_telemetry", "legacy_telemetry")
    )
    return unify_readings(current_df, legacy_df)


def rejected_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine every row dropped by validation and return its rejection reason."""
    warehouse = _open_warehouse(spark, output)

    def quarantine_rejected(name: str) -> DataFrame:
        rejected_df = get_rejected_rows(
            read_input(spark, data_dir, name), FEED_RULES[name]
        )
        return warehouse.quarantine(name, rejected_df).select(
            "arrival_no", "reason", "kept_arrival_no"
        )

    quarantined_dfs = run_concurrently(
        spark, *[partial(quarantine_rejected, name) for name in FEED_RULES]
    )
    return union_with_label(dict(zip(FEED_RULES, quarantined_dfs)), "table_name")
