"""Read and write relational database tables over JDBC."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from itertools import pairwise
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructField, StructType

from sonolake.workspace import create_small_df

logger = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.sonolake.jdbc."
_APPEND_ATTEMPTS = 3
_DATABASE_ERRORS = (Py4JJavaError, PySparkException)


@dataclass(frozen=True)
class JdbcDatabase:
    """A database's JDBC connection settings and its maximum number of concurrent connections."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> JdbcDatabase | None:
        """Return the database configured by ``spark.sonolake.jdbc.url``, or ``None`` if it is not set.

        Other settings with the same prefix, such as ``user``, are passed as connection properties.
        """
        conf = spark.conf.getAll.items()
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in conf
            if key.startswith(SETTINGS_PREFIX)
        }
        return cls(spark, options.pop("url"), options) if "url" in options else None

    def query(self, statement: str) -> DataFrame:
        """Push a ``SELECT`` down to the database over a single connection. For large results, see ``read``."""
        return self._reader().option("query", statement).load()

    def read(self, table: str, key: str, like: DataFrame | None = None) -> DataFrame:
        """Read a table or aliased subquery in parallel, range-partitioned on the integer column ``key``.

        Ranges have equal width by default. If ``like`` is given, they follow its key quantiles, which balances the
        partitions when it has the same key distribution as the table.
        """
        bounds = sorted({int(bound) for bound in self._cuts(table, key, like)})
        if not bounds:
            return self._reader().jdbc(self.url, table)
        inner_predicates = [
            f'"{key}" >= {low} AND "{key}" < {high}' for low, high in pairwise(bounds)
        ]
        edge_predicates = [
            f'"{key}" < {bounds[0]} OR "{key}" IS NULL',
            f'"{key}" >= {bounds[-1]}',
        ]
        return self._reader().jdbc(
            self.url, table, predicates=inner_predicates + edge_predicates
        )

    def create_table(self, table: str, schema: StructType, key: str) -> None:
        """Create the table if it does not exist, using the database's native types and ``key`` as the primary key."""
        try:
            self.query(f"SELECT * FROM {table}")
        except _DATABASE_ERRORS:
            table_schema = StructType(
                [StructField(col.name, col.dataType, col.name != key) for col in schema]
            )
            create_small_df(self.spark, [], table_schema).write.jdbc(
                self.url, table, properties=dict(self.properties)
            )
            self.execute(f'ALTER TABLE {table} ADD PRIMARY KEY ("{key}")')

    def append_new(self, table: str, df: DataFrame, key: str) -> None:
        """Append rows whose ``key`` is not yet in the table, matching columns by name. ``df`` should be cheap to scan.

        Each task commits its own transaction. If an executor is lost just after a commit, the retried task fails with
        a primary key violation, and the append is retried with the rows that are still missing.
        """
        properties = {
            **self.properties,
            "numPartitions": str(self.connections),
            "batchsize": "10000",
        }
        for attempt in range(1, _APPEND_ATTEMPTS + 1):
            existing_keys_df = self.read(table, key).select(key)
            new_df = (
                df
                if existing_keys_df.isEmpty()
                else df.join(existing_keys_df, key, "anti")
            )
            try:
                new_df.write.jdbc(self.url, table, mode="append", properties=properties)
                return
            except _DATABASE_ERRORS:
                if attempt == _APPEND_ATTEMPTS:
                    raise
                logger.warning(
                    "Appending to %s failed; trying again with the rows that are still missing",
                    table,
                )

    def execute(self, statement: str) -> None:
        """Execute a statement that returns no rows, which Spark's JDBC source does not support."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.createStatement().execute(statement)

    def _reader(self) -> DataFrameReader:
        options = {
            "url": self.url,
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **self.properties,
        }
        return self.spark.read.format("jdbc").options(**options)

    def _cuts(self, table: str, key: str, like: DataFrame | None) -> list[float]:
        fractions = [i / self.connections for i in range(1, self.connections)]
        if like is not None:
            return like.approxQuantile(key, fractions, 0.01)
        low, high = self.query(
            f'SELECT MIN("{key}") AS low, MAX("{key}") AS high FROM {table}'
        ).first()
        return (
            []
            if low is None
            else [low + (high - low) * fraction for fraction in fractions]
        )


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[JdbcDatabase]:
    """Yield an empty in-memory Derby database and drop it on exit.

    The database runs inside the driver JVM and opens no port, so it can only be used in local mode.
    """
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"Executors cannot reach an embedded database; set {SETTINGS_PREFIX}url"
        )
    url = f"jdbc:derby:memory:sonolake{uuid4().hex}"
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    try:
        yield JdbcDatabase(spark, f"{url};create=true")
    finally:
        # Derby signals a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            spark._jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")
