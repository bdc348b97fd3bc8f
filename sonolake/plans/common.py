"""Input loaders shared by most jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sonolake.operators.cleaning import clean_exams, clean_patients, clean_readings
from sonolake.operators.exams import build_labelled_exams
from sonolake.schemas import READING_SCHEMA
from sonolake.sources.inputs import read_input

# By default, incremental jobs treat batches delivered on or after this date as new.
DEFAULT_CUTOFF = date(2026, 4, 1)

READING_COLUMNS = ["arrival_no", *READING_SCHEMA.names]
READING_IDENTITY = ["arrival_no", "device_id", "reading_ts"]


def patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the patient records."""
    return clean_patients(read_input(spark, data_dir, "patients"))


def exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the ultrasound exams."""
    return clean_exams(read_input(spark, data_dir, "ultrasound_exams"))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the device telemetry readings."""
    return clean_readings(read_input(spark, data_dir, "device_telemetry"))


def load_labelled_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned exams joined to cleaned patients, with the training target."""
    return build_labelled_exams(
        read_input(spark, data_dir, "patients"),
        read_input(spark, data_dir, "ultrasound_exams"),
    )


def split_at_cutoff(feed_df: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split a feed by ``batch_date`` into rows before ``cutoff`` and rows on or after it."""
    return feed_df.filter(col("batch_date") < cutoff), feed_df.filter(
        col("batch_date") >= cutoff
    )
