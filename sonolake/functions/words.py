"""Unicode-aware word and sentence tokenization."""

from __future__ import annotations

from functools import cache

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql.functions import array_except, lit, lower, regexp_extract_all, split

from sonolake.functions.literals import array_literal
from sonolake.schemas import STRING

# Additional stop words that phrase a request but say nothing about its topic.
_REQUEST_WORDS = ["describe", "explain", "please", "show", "tell"]


@cache
def _load_stop_words() -> list[str]:
    return StopWordsRemover.loadDefaultStopWords("english") + _REQUEST_WORDS


def split_words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]++"), 0)


def extract_keywords(text: Column) -> Column:
    """Return the distinct words in the text, excluding English stop words."""
    return array_except(split_words(text), array_literal(_load_stop_words(), STRING))


def split_sentences(text: Column) -> Column:
    """Split text at line breaks and after sentence-ending punctuation."""
    return split(text, r"(?<=[.!?。])\s++|[\r\n]++")
