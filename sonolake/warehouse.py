"""The star schema and its two write modes.

A *load* is insert-only: it adds new rows and leaves existing ones unchanged. A *merge* is an upsert: later deliveries
can also update existing rows. Both are atomic per table and idempotent. Do not mix the two on a telemetry table: a
load keeps duplicate readings and would reinsert those that a merge has superseded.

Feeds are scanned more than once, so they should come directly from files or from a streaming micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, localtimestamp
from pyspark.sql.types import DecimalType

from sonolake.functions.clock import month_of, week_of
from sonolake.operators import cleaning
from sonolake.operators.merging import (
    keep_latest_by_key_range,
    upsert,
    split_merge_candidates,
)
from sonolake.operators.numbering import with_sequential_id
from sonolake.operators.quality import require_unique
from sonolake.operators.skew import SLICES_PER_TASK, is_small, get_slice_rows
from sonolake.schemas import (
    BIGINT,
    BOOLEAN,
    DELIVERY_SCHEMA,
    DEVICE_SCHEMA,
    DOUBLE,
    EXAM_SCHEMA,
    FEED_SCHEMAS,
    INT,
    PATIENT_SCHEMA,
    READING_SCHEMA,
    TIMESTAMP_NTZ,
    schema,
)
from sonolake.sources.deliveries import (
    IncrementalExtract,
    FileLog,
    feed_pattern,
    list_files,
)
from sonolake.sources.inputs import is_csv_feed, read_input
from sonolake.sources.tables import Table
from sonolake.workspace import DENSE_PARQUET, read_by_file, store

# Row lineage: the source delivery, the load that wrote the row, and the number of updates to its key.
LINEAGE_SCHEMA = schema(DELIVERY_SCHEMA, load_no=INT, revision=INT)
SCORE_TYPE = DecimalType(4, 2)
PERCENT_TYPE = DecimalType(5, 2)
MERGE_KEYS = {
    "patients": ["patient_id"],
    "ultrasound_exams": ["exam_id"],
    "device_telemetry": ["reading_ts", "device_id"],
}


class Warehouse:
    """The dimension and fact tables under ``root``.

    New tables store measures as decimals with a scale of 2, or as the source doubles with ``rounded=False``.
    Loads and merges are numbered per table, unless the caller passes a ``load_no``.
    """

    def __init__(self, spark: SparkSession, root: str, rounded: bool = True):
        score_type, percent_type = (
            (SCORE_TYPE, PERCENT_TYPE) if rounded else (DOUBLE, DOUBLE)
        )
        patient_schema = schema(
            PATIENT_SCHEMA, LINEAGE_SCHEMA, created_at=TIMESTAMP_NTZ
        )
        device_schema = schema(
            DEVICE_SCHEMA,
            is_registered=BOOLEAN,
            has_exams=BOOLEAN,
            has_telemetry=BOOLEAN,
            created_at=TIMESTAMP_NTZ,
        )
        exam_schema = schema(
            EXAM_SCHEMA,
            LINEAGE_SCHEMA,
            image_quality_score=score_type,
            loaded_at=TIMESTAMP_NTZ,
        )
        reading_schema = schema(
            READING_SCHEMA,
            LINEAGE_SCHEMA,
            cpu_utilization=percent_type,
            memory_utilization=percent_type,
            telemetry_id=BIGINT,
            loaded_at=TIMESTAMP_NTZ,
        )
        self.spark, self.root = spark, root
        self.patients = Table(
            spark, f"{root}/dim_patients", patient_schema, order=["patient_id"]
        )
        self.devices = Table(spark, f"{root}/dim_devices", device_schema)
        self.exams = Table(
            spark,
            f"{root}/fact_ultrasound_exams",
            exam_schema,
            month_of("exam_timestamp"),
            ["exam_id"],
        )
        self.telemetry = Table(
            spark,
            f"{root}/fact_device_telemetry",
            reading_schema,
            week_of("reading_ts"),
            ["arrival_no"],
        )

    @classmethod
    def existing(
        cls, spark: SparkSession, root: str, feeds: Sequence[str] = tuple(FEED_SCHEMAS)
    ) -> Warehouse:
        """Open an existing warehouse. Raise ``FileNotFoundError`` if the table for any of ``feeds`` is missing."""
        warehouse = cls(spark, root)
        for table in map(warehouse.table_of, feeds):
            if not table.exists():
                raise FileNotFoundError(f"No {table.name} in {root}")
        return warehouse

    def table_of(self, feed: str) -> Table:
        """Return the target table for a feed."""
        return dict(zip(FEED_SCHEMAS, [self.patients, self.exams, self.telemetry]))[
            feed
        ]

    @property
    def tables(self) -> list[Table]:
        """The two dimensions and the two fact tables."""
        return [self.patients, self.devices, self.exams, self.telemetry]

    def declare(self) -> None:
        """Create any missing tables as empty tables."""
        for table in self.tables:
            table.declare()

    def publish(self) -> None:
        """Register the current version of each table as a temporary view with the same name."""
        for table in self.tables:
            table.read().createOrReplaceTempView(table.name)

    def readings(self) -> DataFrame:
        """Return stored telemetry cast to the feed's types, as the analyses expect."""
        reading_columns = [
            col(column.name).cast(column.dataType) for column in READING_SCHEMA
        ]
        return self.telemetry.read().select(*DELIVERY_SCHEMA.names, *reading_columns)

    def stored_exams(self) -> DataFrame:
        """Return stored exams cast to the feed's types."""
        return self.exams.read().select(
            *[col(column.name).cast(column.dataType) for column in EXAM_SCHEMA]
        )

    def extract(
        self, data_dir: str, feed: str, date_filter: Column | None = None
    ) -> IncrementalExtract:
        """Extract a feed's rows, optionally filtered on ``batch_date``. For CSV feeds, only new files are staged."""
        date_filter = lit(True) if date_filter is None else date_filter
        if is_csv_feed(self.spark, data_dir, feed):
            listing = list_files(
                self.spark, data_dir, feed_pattern(data_dir, feed)
            ).filter(date_filter)
            return FileLog(self.table_of(feed)).extract(
                listing, feed, partial(self.stage_for_loading, feed)
            )
        return IncrementalExtract(
            read_input(self.spark, data_dir, feed).filter(date_filter)
        )

    def load(self, feed: str, rows: DataFrame) -> None:
        """Insert new rows into the feed's target table."""
        dict(
            zip(
                FEED_SCHEMAS, [self.load_patients, self.load_exams, self.load_telemetry]
            )
        )[feed](rows)

    def merge(self, feed: str, rows: DataFrame, load_no: int | None = None) -> None:
        """Upsert rows into the feed's target table."""
        dict(
            zip(
                FEED_SCHEMAS,
                [self.merge_patients, self.merge_exams, self.merge_telemetry],
            )
        )[feed](rows, load_no)

    def load_new(
        self, data_dir: str, feed: str, date_filter: Column | None = None
    ) -> None:
        """Extract a feed and load its new rows."""
        extract = self.extract(data_dir, feed, date_filter)
        self.table_of(feed).declare()
        self.load(feed, extract.rows)
        extract.finish()

    def overwrite(self, feed: str, valid: DataFrame) -> None:
        """Upsert valid rows (one per key), overwriting even newer stored rows. Identical rows are left unchanged."""
        table = self.table_of(feed)
        keys = MERGE_KEYS[feed]
        affected_rows = None
        counters = {}
        if table is self.exams:
            affected_rows = self._old_and_new_times(valid)
        elif table is self.telemetry:
            valid, counters["last_telemetry_id"] = self._with_telemetry_ids(valid)
            affected_rows = valid
        inherited_columns = [
            name
            for name in (*DELIVERY_SCHEMA.names, "created_at", "telemetry_id")
            if name in table.schema.names
        ]
        value_columns = [name for name in FEED_SCHEMAS[feed].names if name not in keys]
        _merge(
            table,
            valid,
            keys,
            None,
            affected_rows,
            inherited_columns,
            value_columns,
            **counters,
        )

    def stage(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the staging table ``stg_<name>`` with unvalidated rows."""
        return store(rows, f"{self.root}/stg_{name}", **DENSE_PARQUET)

    def stage_for_loading(self, name: str, rows: DataFrame) -> DataFrame:
        """Like ``stage``, but return the rows in partitions small enough for one task to sort and write."""
        path = f"{self.root}/stg_{name}"
        staged_df = store(
            rows,
            path,
            **DENSE_PARQUET,
            maxRecordsPerFile=str(get_slice_rows(self.spark) * SLICES_PER_TASK),
        )
        return (
            staged_df
            if is_small(staged_df)
            else read_by_file(self.spark, [path], staged_df.schema)
        )

    def quarantine(self, name: str, rows: DataFrame) -> DataFrame:
        """Quarantine rows for manual review, overwriting those from the previous run."""
        return store(rows, f"{self.root}/quarantine/{name}")

    def load_devices(self, devices: DataFrame) -> None:
        """Rebuild the device dimension, filling columns missing from ``devices`` with nulls."""
        missing_columns = {
            name: lit(None)
            for name in self.devices.schema.names
            if name not in devices.columns
        }
        self.devices.replace(
            devices.withColumns(missing_columns | {"created_at": localtimestamp()})
        )

    def load_patients(self, raw_df: DataFrame, load_no: int | None = None) -> None:
        """Insert the first valid row for each new patient."""
        patients = self.patients.unseen(
            cleaning.clean_patients(raw_df), "patient_id", like=raw_df
        )
        require_unique(patients, "patient_id")
        _append(self.patients, patients, load_no)

    def load_exams(self, raw_df: DataFrame, load_no: int | None = None) -> None:
        """Insert the first valid row for each new exam."""
        _append(
            self.exams,
            self.exams.unseen(cleaning.clean_exams(raw_df), "exam_id", like=raw_df),
            load_no,
        )

    def load_clean_exams(self, exams: DataFrame, load_no: int | None = None) -> None:
        """Like ``load_exams``, for rows that are already validated and deduplicated."""
        _append(self.exams, self.exams.unseen(exams, "exam_id"), load_no)

    def load_telemetry(self, raw_df: DataFrame, load_no: int | None = None) -> None:
        """Insert readings with a new ``arrival_no``, continuing the ``telemetry_id`` sequence without gaps."""
        readings, last_id = self._with_telemetry_ids(
            self.telemetry.unseen(cleaning.clean_readings(raw_df), "arrival_no")
        )
        _append(
            self.telemetry, readings, load_no, "telemetry_id", last_telemetry_id=last_id
        )

    def merge_patients(self, raw_df: DataFrame, load_no: int | None = None) -> None:
        """Upsert the latest valid row for each patient."""
        valid_df = raw_df.filter(cleaning.PATIENT_RULES.is_valid)
        _merge(
            self.patients, valid_df, ["patient_id"], load_no, inherited=["created_at"]
        )

    def merge_exams(self, raw_df: DataFrame, load_no: int | None = None) -> None:
        """Upsert the latest valid row for each exam. A date change leaves no stale row in the old partition."""
        valid_df = raw_df.filter(cleaning.EXAM_RULES.is_valid)
        _merge(
            self.exams,
            valid_df,
            ["exam_id"],
            load_no,
            touching=self._old_and_new_times(valid_df),
        )

    def merge_telemetry(self, raw_df: DataFrame, load_no: int | None = None) -> None:
        """Upsert the latest reading for each device and timestamp.

        An updated reading keeps its ``telemetry_id``. IDs allocated to superseded versions are not reused.
        """
        readings, last_id = self._with_telemetry_ids(cleaning.clean_readings(raw_df))
        keys = MERGE_KEYS["device_telemetry"]
        _merge(
            self.telemetry,
            readings,
            keys,
            load_no,
            readings,
            ["telemetry_id"],
            last_telemetry_id=last_id,
        )

    def _old_and_new_times(self, exams: DataFrame) -> DataFrame:
        matched_exams = self.exams.read().join(
            exams.select("exam_id").distinct(), "exam_id", "semi"
        )
        return exams.select("exam_timestamp").union(
            matched_exams.select("exam_timestamp")
        )

    def _with_telemetry_ids(self, readings: DataFrame) -> tuple[DataFrame, int]:
        last_id = self.telemetry.counter("last_telemetry_id")
        readings_with_ids, count = with_sequential_id(
            readings, "telemetry_id", start=last_id + 1
        )
        return readings_with_ids, last_id + count


def _with_audit_columns(rows: DataFrame, load_no: int) -> DataFrame:
    now = localtimestamp()
    return rows.withColumns(
        {
            "load_no": lit(load_no),
            "revision": lit(0),
            "created_at": now,
            "loaded_at": now,
        }
    )


def _append(
    table: Table,
    rows: DataFrame,
    load_no: int | None,
    id_column: str | None = None,
    **counters: int,
) -> None:
    load_no = load_no or table.counter("last_load_no") + 1
    table.append(
        _with_audit_columns(rows, load_no),
        id_column,
        last_load_no=load_no,
        only_merged=0,
        **counters,
    )


def _merge(
    table: Table,
    valid: DataFrame,
    keys: Sequence[str],
    load_no: int | None,
    touching: DataFrame | None = None,
    inherited: Sequence[str] = (),
    overwrite_columns: Sequence[str] = (),
    **counters: int,
) -> None:
    """Upsert ``valid`` into the partitions that the rows of ``touching`` map to, or into the whole table if omitted.

    A table populated only by merges has unique keys, so rows with no incoming match are copied without a shuffle.
    Small files are always shuffled in full, which prevents them from accumulating.
    """
    load_no = load_no or table.counter("last_load_no") + 1
    if table.is_empty():
        if not valid.isEmpty():
            merged_df = _with_audit_columns(
                keep_latest_by_key_range(valid, keys), load_no
            )
            table.replace(
                merged_df,
                rebalance=False,
                last_load_no=load_no,
                only_merged=1,
                **counters,
            )
        return
    partitions = None if touching is None else table.partitions_of(touching)
    target_df = table.read(partitions)
    source_df = table.conform(_with_audit_columns(valid, load_no))
    if is_small(target_df) or not table.counter("only_merged"):
        merged_df = upsert(target_df, source_df, keys, inherited, overwrite_columns)
    else:
        large_files_df, small_files_df = table.read_by_size(partitions)
        candidates, unmatched_df = split_merge_candidates(
            large_files_df, source_df, keys
        )
        merged_df = unmatched_df.unionByName(
            upsert(
                candidates.union(small_files_df),
                source_df,
                keys,
                inherited,
                overwrite_columns,
            )
        )
    table.replace(
        merged_df, partitions, rebalance=False, last_load_no=load_no, **counters
    )
