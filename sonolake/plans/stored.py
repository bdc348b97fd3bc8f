"""Jobs that run on a populated warehouse, so their results include all merged corrections.

Each job has a wrapper that first builds a warehouse from the feeds, for callers without an existing one.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, last_day, lit, trunc

from sonolake.models.followup import load_classifier, with_prediction
from sonolake.operators import reports, uploads
from sonolake.operators.cleaning import FEED_RULES, keep_first, get_valid_rows
from sonolake.operators.exams import label_exams
from sonolake.operators.reshaping import union_with_label
from sonolake.operators.splitting import with_stratified_split
from sonolake.plans.common import DEFAULT_CUTOFF
from sonolake.plans.followup import train_from_dataset
from sonolake.schemas import BIGINT, FEED_SCHEMAS, STRING, schema
from sonolake.sources.catalog import DEFAULT_DATABASE, open_catalog, create_temp_view
from sonolake.sources.formats import write_csv
from sonolake.sources.inputs import read_input
from sonolake.sources.tables import Table
from sonolake.warehouse import MERGE_KEYS, Warehouse
from sonolake.workspace import (
    run_concurrently,
    materialize,
    create_scratch_dir,
    scratch_scope,
    create_small_df,
    store,
)

_RECORD_KEY = ["file_path", "line_no"]
_COMPACTION_SCHEMA = schema(
    table_name=STRING, files_before=BIGINT, files_after=BIGINT, unused_folders=BIGINT
)


def _for_each_feed(
    spark: SparkSession,
    step: Callable[[str], object],
    names: tuple[str, ...] = tuple(FEED_SCHEMAS),
) -> list:
    return run_concurrently(spark, *[partial(step, name) for name in names])


def _build_warehouse(
    spark: SparkSession,
    data_dir: str,
    root: str | None,
    days: Column,
    names: tuple[str, ...] = tuple(FEED_SCHEMAS),
) -> Warehouse:
    """Merge deliveries matching the ``batch_date`` predicate ``days`` into the warehouse at ``root`` and return it."""
    warehouse = Warehouse(
        spark, root or create_scratch_dir(spark, "warehouse"), rounded=False
    )
    warehouse.declare()
    _for_each_feed(
        spark,
        lambda name: warehouse.merge(
            name, read_input(spark, data_dir, name).filter(days)
        ),
        names,
    )
    return warehouse


def load_uploads(spark: SparkSession, data_dir: str, warehouse_dir: str) -> DataFrame:
    """Stage, validate and upsert uploaded CSV files into a warehouse, and return each record's load status.

    A malformed record rejects its entire file. Valid records are deduplicated by merge key, preferring the latest
    delivery folder, then the first file path and line number. Upserted records are returned with their stored values.
    """
    warehouse = Warehouse.existing(spark, warehouse_dir)
    lines_df = (
        read_input(spark, data_dir, "landing_lines")
        .filter(uploads.is_record())
        .withColumn("is_record", lit(True))
    )

    def stage_feed(name: str) -> tuple[DataFrame, DataFrame, DataFrame]:
        parsed_df = materialize(
            uploads.parse_lines(
                uploads.filter_lines_for_table(lines_df, name), FEED_SCHEMAS[name]
            ).drop("line_text")
        )
        staged_df = warehouse.stage(
            name,
            uploads.get_records_from_valid_files(parsed_df).select(
                *_RECORD_KEY, *FEED_SCHEMAS[name].names
            ),
        )
        keys = MERGE_KEYS[name]
        existing_df = (
            warehouse.table_of(name).read().withColumn("was_stored", lit(True))
        )
        upserts_df = keep_first(
            get_valid_rows(staged_df, name),
            keys,
            [uploads.delivery_folder().desc(), *_RECORD_KEY],
        )
        upserts_df = upserts_df.join(
            existing_df.select(*keys, "was_stored"), keys, "left"
        ).fillna({"was_stored": False})
        return parsed_df, staged_df, materialize(upserts_df)

    load_reports = {}
    for name, (parsed_df, staged_df, upserts_df) in zip(
        FEED_SCHEMAS, _for_each_feed(spark, stage_feed)
    ):
        warehouse.overwrite(name, uploads.with_delivery_metadata(upserts_df))
        stored_df = (
            warehouse.table_of(name)
            .read()
            .select(*[col(c.name).cast(c.dataType) for c in FEED_SCHEMAS[name]])
        )
        loaded_df = upserts_df.select(
            *_RECORD_KEY, "was_stored", *MERGE_KEYS[name]
        ).join(stored_df, MERGE_KEYS[name])
        validation_df = staged_df.select(
            *_RECORD_KEY, FEED_RULES[name].is_valid.alias("is_valid")
        )
        load_reports[name] = (
            parsed_df.select(*_RECORD_KEY, "is_bad")
            .join(validation_df, _RECORD_KEY, "left")
            .join(loaded_df, _RECORD_KEY, "left")
        )
    columns = [
        *_RECORD_KEY,
        "target_table",
        uploads.load_status().alias("load_status"),
        *schema(*FEED_SCHEMAS.values()).names,
    ]
    return store(
        union_with_label(load_reports, "target_table").select(*columns),
        f"{warehouse_dir}/upload_report",
    )


def uploads_to_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the three feeds into a warehouse, and then load the uploaded files into it."""
    return load_uploads(
        spark, data_dir, _build_warehouse(spark, data_dir, output, lit(True)).root
    )


def refresh_from_warehouse(
    spark: SparkSession,
    warehouse_dir: str,
    output: str | None = None,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Create the three reporting views and rebuild ``patient_features`` from the warehouse tables.

    Returns all metrics in long format, with columns ``report``, ``group_key``, ``measure`` and ``value``.
    """
    warehouse = Warehouse.existing(spark, warehouse_dir)
    patients_df = warehouse.patients.read()
    exams_df = warehouse.stored_exams()
    tables = {
        "patients": patients_df,
        "exams": exams_df,
        "readings": warehouse.readings(),
    }
    report_dfs = {
        name.removeprefix("vw_"): create_temp_view(spark.sql(query, **tables), name)
        for name, query in reports.VIEWS.items()
    }
    history_df = reports.summarise_exam_history(patients_df, exams_df)
    features_df = open_catalog(spark, output, database).create_table(
        "patient_features", history_df
    )
    report_dfs["patient_features"] = features_df.drop("age", "sex", "risk_category")
    return union_with_label(
        {name: reports.unpivot_report(df) for name, df in report_dfs.items()}, "report"
    )


def warehouse_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Compare report metrics before and after merging the deliveries dated ``cutoff`` or later into the warehouse."""
    root = _build_warehouse(spark, data_dir, output, col("batch_date") < cutoff).root
    before_df = materialize(
        refresh_from_warehouse(spark, root).withColumnRenamed("value", "value_before")
    )
    _build_warehouse(spark, data_dir, root, col("batch_date") >= cutoff)
    after_df = refresh_from_warehouse(spark, root).withColumnRenamed(
        "value", "value_after"
    )
    return before_df.join(after_df, ["report", "group_key", "measure"], "full")


def train_from_warehouse(
    spark: SparkSession, warehouse_dir: str, output: str | None = None
) -> DataFrame:
    """Build the modeling dataset from the warehouse, train both classifiers, and score the dataset with the best model.

    Writes the dataset as CSV and both training runs to ``output``, with the best model under ``models``.
    """
    warehouse = Warehouse.existing(
        spark, warehouse_dir, ("patients", "ultrasound_exams")
    )
    root = output or create_scratch_dir(spark, "experiments")
    modeling_df = store(
        label_exams(warehouse.patients.read(), warehouse.stored_exams()),
        f"{root}/modeling_dataset.parquet",
    )
    run_concurrently(
        spark,
        lambda: write_csv(modeling_df, f"{root}/modeling_dataset"),
        lambda: train_from_dataset(spark, f"{root}/modeling_dataset.parquet", root),
    )
    best_model = load_classifier(spark, f"{root}/models")
    scored_df = with_prediction(
        best_model, with_stratified_split(modeling_df, "exam_id")
    ).withColumn("model_used", lit(best_model.name))
    return scored_df.select(
        *modeling_df.columns,
        "split_name",
        "model_used",
        "follow_up_probability",
        "predicted_followup",
    )


def warehouse_training(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the patient and exam feeds into a warehouse, including corrections, and train on the merged tables."""
    warehouse = _build_warehouse(
        spark, data_dir, None, lit(True), ("patients", "ultrasound_exams")
    )
    return train_from_warehouse(spark, warehouse.root, output)


def compact_tables(
    spark: SparkSession, warehouse_dir: str, table_name: str | None = None
) -> DataFrame:
    """Compact small files in one warehouse table, or all tables by default, without changing the data.

    Returns the data file counts before and after, and the number of obsolete folders from earlier runs awaiting cleanup.
    """

    def compact_table(table: Table) -> tuple[str, int, int, int]:
        files_before = len(table.read().inputFiles())
        table.compact()
        return (
            table.name,
            files_before,
            len(table.read().inputFiles()),
            len(table.unused_folders()),
        )

    tables = [
        table
        for table in Warehouse(spark, warehouse_dir).tables
        if table_name in (None, table.name)
    ]
    if not (tables := [table for table in tables if table.exists()]):
        raise FileNotFoundError(f"No {table_name or 'table'} in {warehouse_dir}")
    return create_small_df(
        spark,
        run_concurrently(spark, *[partial(compact_table, table) for table in tables]),
        _COMPACTION_SCHEMA,
    )


def compact_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the feeds month by month, compact the tables, and count each delivery's rows before and after."""
    warehouse = Warehouse(
        spark, output or create_scratch_dir(spark, "warehouse"), rounded=False
    )
    warehouse.declare()

    def merge_feed_by_month(name: str) -> None:
        with scratch_scope():
            feed_df = read_input(spark, data_dir, name)
            month = trunc("batch_date", "month")
            for (month_start,) in sorted(feed_df.select(month).distinct().collect()):
                warehouse.merge(
                    name,
                    feed_df.filter(
                        col("batch_date").between(
                            month_start, last_day(lit(month_start))
                        )
                    ),
                )

    def count_rows_by_delivery(count_column: str) -> DataFrame:
        batch_date_dfs = {
            table.name: table.read().select("batch_date")
            for table in map(warehouse.table_of, FEED_SCHEMAS)
        }
        return (
            union_with_label(batch_date_dfs, "table_name")
            .groupBy("table_name", "batch_date")
            .agg(count("*").alias(count_column))
        )

    _for_each_feed(spark, merge_feed_by_month)
    before_df = materialize(count_rows_by_delivery("rows_before"))
    compact_tables(spark, warehouse.root)
    return before_df.join(
        count_rows_by_delivery("rows_after"), ["table_name", "batch_date"], "full"
    )
