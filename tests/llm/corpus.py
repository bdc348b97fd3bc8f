"""Small test corpora. All text is synthetic."""

from random import Random

from tests.support import frame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = [
    "id",
    "size",
    "score",
    "label",
    "key",
    "blob",
    "digest",
    "_salt",
    "_place",
    "_guess",
    "_blob",
    "_document",
]


def random_text(seed, num_words, alphabet="abcdefghijklmnop"):
    """Generate ``num_words`` space-separated random words from the given seed."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def edge_case_documents(first_id=9000):
    """Return rows covering nulls in each column, empty, blank and very long texts, ties, and a duplicate row."""
    duplicate_row = (first_id + 5, "said twice over", "en", "web")
    return [
        (first_id, None, "en", "web"),
        (first_id + 1, "", None, "web"),
        (first_id + 2, " \t\r\n\x0b", "en", None),
        (first_id + 3, random_text("long", 60_000), "en", None),
        (first_id + 4, "İ 😀 é\x00 \x1c漢字", None, ""),
        duplicate_row,
        duplicate_row,
        (first_id + 6, duplicate_row[1], "en", "web"),
        (None, "a text without an id", "en", "web"),
        (-(2**63), "1234 ?!", None, "web"),
    ]


def with_conflicting_columns(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a DataFrame from ``rows`` with an extra string column for each name in ``CONFLICTING_COLUMNS``."""
    extra_fields = "".join(f", {name} string" for name in CONFLICTING_COLUMNS)
    return frame(
        spark, [(*row, *CONFLICTING_COLUMNS) for row in rows], schema + extra_fields
    )
