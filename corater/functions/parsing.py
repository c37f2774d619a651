"""Strict parsers for text fields. Spark's built-in casts also accept padding, ``NaN`` and suffixes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

# An optional sign followed by ASCII digits.
ID_PATTERN = r"\A[+-]?[0-9]++\z"
# A decimal number such as 4, 4., .5 or -4.5e0, with optional spaces around it.
RATING_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def parse_id(field: Column) -> Column:
    """Parse the field as a 64-bit ID, returning null if it is invalid."""
    return when(field.rlike(ID_PATTERN), field.try_cast("long"))


def parse_rating(field: Column) -> Column:
    """Parse the field as a finite number, returning null if invalid. The range is not validated."""
    value = field.try_cast("double")
    return when(field.rlike(RATING_PATTERN) & (F.abs(value) < float("inf")), value)
