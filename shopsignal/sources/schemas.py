"""Input table schemas and schema validation."""

from collections.abc import Sequence

from pyspark.sql.types import (
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


class SchemaError(ValueError):
    """Raised when a table or column is missing, or a column has an incompatible type."""


def columns(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def id_schema(column_names: Sequence[str]) -> StructType:
    """Build a schema of 64-bit ID columns."""
    return columns(**dict.fromkeys(column_names, LongType()))


BEHAVIOR_LOG_SCHEMA = columns(
    user_id=LongType(),
    item_id=LongType(),
    behavior_type=LongType(),
    user_geohash=StringType(),
    item_category=LongType(),
    ts=TimestampType(),
)
ITEM_CATALOG_SCHEMA = columns(
    item_id=LongType(), item_geohash=StringType(), item_category=LongType()
)
MOVIE_RATINGS_SCHEMA = columns(
    user_id=LongType(), movie_id=LongType(), rating=DoubleType(), ts=TimestampType()
)
DELIVERED_LINES_SCHEMA = columns(file_name=StringType(), line=StringType())
LINES_SCHEMA = columns(line=StringType())

# The feature vector column of a dataset.
VECTOR_COLUMN = "features"
# The UTC event date column, present only if the source specifies a date partition column.
PARTITION_DATE = "partition_date"

TABLE_SCHEMAS = {
    "behavior_log": BEHAVIOR_LOG_SCHEMA,
    "behavior_lines": DELIVERED_LINES_SCHEMA,
    "item_catalog": ITEM_CATALOG_SCHEMA,
    "movie_ratings": MOVIE_RATINGS_SCHEMA,
    "follower_lines": LINES_SCHEMA,
    "account_lines": LINES_SCHEMA,
}

# Timestamps without a time zone are interpreted as UTC.
_SAFE_UPCASTS = {
    ByteType: LongType(),
    ShortType: LongType(),
    IntegerType: LongType(),
    FloatType: DoubleType(),
    TimestampNTZType: TimestampType(),
}


def require_columns(
    table_name: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise a ``SchemaError`` listing any expected columns that are missing or cannot be safely upcast."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in expected_schema:
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            errors.append(f"column {field.name} is missing")
        elif field.dataType not in (actual_type, _SAFE_UPCASTS.get(type(actual_type))):
            expected_type = field.dataType.simpleString()
            errors.append(
                f"column {field.name} is {actual_type.simpleString()}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
