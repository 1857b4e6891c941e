"""Strict parsers for string columns. Each returns null for invalid input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept padding, decimals and partial dates, so validate the format first.
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
)


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp, with up to six fractional digits, as UTC."""
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)
