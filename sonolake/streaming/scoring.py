"""Streaming inference for prediction requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from sonolake.models.followup import answer_requests, load_classifier
from sonolake.operators.requests import deduplicate_requests
from sonolake.schemas import BIGINT, BOOLEAN, DOUBLE, STRING, schema
from sonolake.sources.tables import Table
from sonolake.streaming.runner import start_stream

_PREDICTION_SCHEMA = schema(
    request_id=BIGINT,
    is_valid=BOOLEAN,
    follow_up_required=BOOLEAN,
    follow_up_probability=DOUBLE,
    model_used=STRING,
    failed_fields=ArrayType(STRING),
)


def open_prediction_table(spark: SparkSession, path: str) -> Table:
    """Open the prediction table at ``path``, sorted by ``request_id`` so range scans can skip most data."""
    return Table(spark, path, _PREDICTION_SCHEMA, order=["request_id"])


class PredictionLog:
    """A table at ``path`` with one prediction or rejection per request, using the model saved at ``model_path``."""

    def __init__(self, spark: SparkSession, path: str, model_path: str):
        self.model = load_classifier(spark, model_path)
        self.table = open_prediction_table(spark, path)

    def follow(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a streaming query that scores the request log."""
        return start_stream(
            self.table.path, stream_df, lambda batch_df, _: self.add(batch_df), every
        )

    def add(self, batch_df: DataFrame) -> None:
        """Deduplicate requests, score those not already in the table and append the results."""
        new_requests = self.table.unseen(
            deduplicate_requests(batch_df), "request_id", like=batch_df
        )
        self.table.append(answer_requests(self.model, new_requests))

    def read(self) -> DataFrame:
        """Return all predictions and rejections."""
        return self.table.read()
