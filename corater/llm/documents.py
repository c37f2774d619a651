"""Column expressions for documents, which are rows with an integer ``doc_id`` and a ``text``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, xxhash64


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def row_key() -> Column:
    """Build a non-null key that uses a text hash to distinguish rows with null or duplicate ids."""
    return concat_ws(
        ":", col("doc_id").cast("string"), F.hex(xxhash64(text_or_empty()))
    )


def concat_binary(parts: Column) -> Column:
    """Concatenate an array of binary values. Casting to string and back preserves the bytes."""
    return concat_ws("", parts.cast("array<string>")).cast("binary")
