"""Model persistence. A saved model consists of Parquet tables and a small metadata file, which is written last."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

from sonolake.sources import files


def write_model_metadata(
    spark: SparkSession, path: str, metadata: dict[str, Any]
) -> None:
    """Write the metadata file that marks a model as complete. Its tables must already be at ``path``."""
    files.write_text(spark, f"{path}/model.json", json.dumps(metadata, indent=2))


def read_model_metadata(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read the metadata of the model at ``path``. Raises ``FileNotFoundError`` if no model is saved there."""
    return json.loads(
        files.read_text(
            spark, files.require_path(spark, f"{path}/model.json", "saved model")
        )
    )
