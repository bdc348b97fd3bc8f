"""Register tables and views so that they can be queried with SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sonolake.sources import files
from sonolake.workspace import materialize

DEFAULT_DATABASE = "sonolake"


class Catalog:
    """A database in the session's catalog, with its tables stored under ``location``.

    Any session that shares the catalog can query an object as ``<database>.<name>``. The session that created the
    object can also use its unqualified name.
    """

    def __init__(
        self, spark: SparkSession, location: str, database: str = DEFAULT_DATABASE
    ):
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.database = database
        escaped_location = self.location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{escaped_location}'"
        )

    def full_name(self, name: str) -> str:
        """Return the quoted, database-qualified SQL identifier."""
        return f"`{self.database}`.`{name}`"

    def create_table(self, name: str, df: DataFrame) -> DataFrame:
        """Create or overwrite a Parquet table from ``df`` and return it."""
        writer = df.write.format("parquet").option("path", f"{self.location}/{name}")
        writer.saveAsTable(self.full_name(name), mode="overwrite")
        return self._alias(name)

    def create_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a view over catalog tables and return it."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.full_name(name)} AS {query}")
        return self._alias(name)

    def _alias(self, name: str) -> DataFrame:
        self.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS SELECT * FROM {self.full_name(name)}"
        )
        return self.spark.table(self.full_name(name))


class SessionCatalog:
    """A session-scoped alternative to ``Catalog`` that stores tables in scratch space behind temporary views."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def full_name(self, name: str) -> str:
        """Return the quoted SQL identifier."""
        return f"`{name}`"

    def create_table(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize ``df``, register it as a temporary view and return it."""
        return create_temp_view(materialize(df), name)

    def create_view(self, name: str, query: str) -> DataFrame:
        """Register ``query`` as a temporary view and return it."""
        return create_temp_view(self.spark.sql(query), name)


def open_catalog(
    spark: SparkSession, location: str | None, database: str
) -> Catalog | SessionCatalog:
    """Open the database at ``location``. Without a location, use temporary views and don't touch the shared catalog."""
    return Catalog(spark, location, database) if location else SessionCatalog(spark)


def create_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view in its session, without persisting data, and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
