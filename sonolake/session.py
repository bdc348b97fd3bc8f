"""SparkSession setup for the CLI and local development. The library itself works with any session."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

APP_NAME = "sonolake"

# Spark's defaults target a cluster. These settings use all cores of a single machine on files of a few megabytes, and
# disable overhead that has no benefit in local mode.
_LOCAL_SPARK_CONF = {
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def create_local_session(
    cores: int | None = None,
    memory: str = "8g",
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Create a local-mode session with one shuffle partition per core."""
    cores = cores or os.cpu_count() or 1
    sizing_conf = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName(APP_NAME)
    spark = builder.config(
        map={**_LOCAL_SPARK_CONF, **sizing_conf, **(settings or {})}
    ).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_job_session() -> SparkSession:
    """Return the session configured by ``spark-submit``, or a local session if the job was launched directly."""
    is_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    return (
        SparkSession.builder.appName(APP_NAME).getOrCreate()
        if is_spark_submit
        else create_local_session()
    )
