"""Vector store for the knowledge base: document chunks, their embeddings and encoder metadata."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sonolake.models.storage import read_model_metadata, write_model_metadata
from sonolake.models.text_encoders import HashingEncoder, TextEncoder
from sonolake.operators.chunking import chunked
from sonolake.operators.neighbours import TOP_K, find_nearest
from sonolake.schemas import INT, STRING, VECTOR, schema
from sonolake.sources.tables import Table

CHUNK_SCHEMA = schema(
    source_path=STRING, chunk_no=INT, chunk_text=STRING, embedding=VECTOR
)


@dataclass(frozen=True)
class VectorTable:
    """The vector table at ``path``. Questions and chunks must use the same ``encoder``, which is validated on read."""

    spark: SparkSession
    path: str
    encoder: TextEncoder = HashingEncoder()

    @property
    def _table(self) -> Table:
        return Table(self.spark, self.path, CHUNK_SCHEMA)

    @property
    def _description(self) -> dict[str, str | int]:
        return {"encoder": self.encoder.name, "dimensions": self.encoder.dimensions}

    def rebuild(self, documents_df: DataFrame) -> None:
        """Replace the whole table. Searches read the previous version until the new one is complete."""
        self._table.replace(self.encoder.encode(chunked(documents_df), "chunk_text"))
        write_model_metadata(self.spark, self.path, self._description)

    def read(self) -> DataFrame:
        """Read the stored chunks. Raises ``FileNotFoundError`` if the table has not been built."""
        metadata = read_model_metadata(self.spark, self.path)
        if metadata != self._description:
            raise ValueError(
                f"The vector table at {self.path} was built with {metadata}, not {self._description}"
            )
        return self._table.read()

    def search(self, questions_df: DataFrame, k: int = TOP_K) -> DataFrame:
        """Return the ``k`` nearest chunks for each non-null question."""
        chunks_df = self.read()
        valid_questions_df = questions_df.select("question_id", "question").filter(
            col("question").isNotNull()
        )
        encoded_df = self.encoder.encode(valid_questions_df, "question")
        return find_nearest(
            encoded_df,
            chunks_df,
            ["source_path", "chunk_no"],
            self.encoder.dimensions,
            k,
        )
