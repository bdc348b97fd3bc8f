"""Persistence for the corpus classifiers, so that a model can be fitted once and reused on later crawls."""

from __future__ import annotations

from io import BytesIO

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession
from pyspark.sql.types import BinaryType

from sonolake.models.storage import read_model_metadata, write_model_metadata
from sonolake.schemas import STRING, schema
from sonolake.workspace import create_small_df

_ARRAYS_SCHEMA = schema(name=STRING, content=BinaryType())


def save_arrays(
    spark: SparkSession, path: str, model: str, **arrays: ArrayLike
) -> None:
    """Save model parameters in NumPy format, tagged with the type ``model``. Never overwrites an existing model."""
    rows = [(name, _as_bytes(values)) for name, values in arrays.items()]
    create_small_df(spark, rows, _ARRAYS_SCHEMA).write.parquet(f"{path}/arrays")
    write_model_metadata(spark, path, {"model": model})


def load_arrays(spark: SparkSession, path: str, model: str) -> dict[str, np.ndarray]:
    """Load model parameters. Raises ``FileNotFoundError`` if missing, ``ValueError`` if the type is not ``model``."""
    if (saved_type := read_model_metadata(spark, path)["model"]) != model:
        raise ValueError(f"{path} holds a {saved_type} model, not a {model} model")
    rows = spark.read.schema(_ARRAYS_SCHEMA).parquet(f"{path}/arrays").collect()
    return {name: np.load(BytesIO(content)) for name, content in rows}


def _as_bytes(values: ArrayLike) -> bytes:
    np.save(buffer := BytesIO(), values, allow_pickle=False)
    return buffer.getvalue()
