"""CSV and JSON readers and writers configured for lossless round trips.

Spark's defaults trim whitespace, truncate timestamps to milliseconds and read empty strings as null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from sonolake.functions.literals import EXACT_JSON_OPTIONS
from sonolake.functions.numeric import finite_or_null, is_floating
from sonolake.sources import files

_CSV = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With a null marker that no file contains, an empty field is still null but a quoted empty field is an empty string.
_UNUSED_NULL_MARKER = "\ufdd0null\ufdd0"
_GZIP = {"compression": "gzip", "zlib.compress.level": "FOUR"}


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    compressed: bool = False,
) -> None:
    """Write a directory of CSV files with headers, overwriting by default. File name order follows the sort order.

    The ``partition_by`` columns are stored in the paths rather than in the files. ``compressed`` files end in
    ``.csv.gz``; the readers in this module decompress them transparently, with one task per file.
    """
    opts = _CSV | _GZIP if compressed else _CSV
    df.write.partitionBy(*partition_by).options(
        **opts, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(path, mode)


def csv_read_options(multiline: bool = True) -> dict[str, str | bool]:
    """Return options for recursively reading CSV files with headers. A value invalid for its type fails the job."""
    return _CSV | {
        "nullValue": _UNUSED_NULL_MARKER,
        "multiLine": multiline,
        "recursiveFileLookup": True,
        "mode": "FAILFAST",
    }


def parse_csv(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    stage: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Parse CSV files of any size, with headers, and materialize them with ``stage``, which must read every column.

    Files are first split across tasks on line boundaries. A quoted newline then surfaces as a malformed record, and the
    read is retried in multiline mode with one task per file. A record that is still malformed raises an error.
    """
    patterns = [files.escape_glob(path) for path in paths]
    try:
        return stage(
            spark.read.options(**csv_read_options(multiline=False)).csv(
                patterns, schema
            )
        )
    except (Py4JJavaError, PySparkException) as error:
        if "MALFORMED_RECORD" not in str(error):
            raise
    return stage(spark.read.options(**csv_read_options()).csv(patterns, schema))


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a CSV file or directory tree with headers, using one task per file. See ``parse_csv`` for large files.

    With a ``schema``, columns are matched by position. Without one, names come from the header and types are inferred.
    """
    reader = spark.read.options(**csv_read_options())
    return reader.csv(
        files.require_path(spark, path, "CSV input"), schema, inferSchema=schema is None
    )


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the header of the first file at ``path``."""
    pattern = files.escape_glob(files.require_path(spark, path, "CSV input"))
    return spark.read.options(**_CSV, recursiveFileLookup=True).csv(pattern).columns


def write_json(df: DataFrame, path: str) -> None:
    """Write JSON Lines, overwriting existing output. JSON has no NaN or infinity, so they are written as null."""
    finite_cols = {
        field.name: finite_or_null(col(field.name))
        for field in df.schema
        if is_floating(field)
    }
    df.withColumns(finite_cols).write.options(
        **EXACT_JSON_OPTIONS, ignoreNullFields=False
    ).json(path, mode="overwrite")


def read_json(
    spark: SparkSession, path: str, schema: StructType, as_array: bool = False
) -> DataFrame:
    """Read JSON Lines or, if ``as_array`` is set, files that each contain a single JSON array of records."""
    return spark.read.json(
        files.require_path(spark, path, "JSON input"),
        schema,
        multiLine=as_array,
        mode="FAILFAST",
    )
