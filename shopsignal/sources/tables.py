"""Schema-validated readers for the input tables.

A *source* specifies where the tables are stored: a folder containing ``NAME.parquet`` for each table (a file or a
folder of files), or ``database:NAME`` for a database in the session's catalog, such as a Hive metastore.
If the behavior log is partitioned by the UTC date of ``ts``, append ``?date_column=COLUMN`` to the source to
enable partition pruning in batch jobs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from shopsignal.sources.files import create_file_stream_reader, is_folder
from shopsignal.sources.schemas import PARTITION_DATE, TABLE_SCHEMAS, require_columns

_DATABASE_PREFIX = "database:"
_DATE_COLUMN_OPTION = "?date_column="


def read_table(
    spark: SparkSession, source: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read an input table with ``schema`` or its declared schema, matching columns by name and dropping extras."""
    return _read_with_schema(spark, source, name, schema or TABLE_SCHEMAS[name])


def stream_table(
    spark: SparkSession, source: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a stream of existing and newly arriving files."""
    actual_schema = _read_raw_table(spark, source, name).schema
    reader = create_file_stream_reader(spark, files_per_batch)
    columns = _cast_to_declared_schema(name, actual_schema, TABLE_SCHEMAS[name])
    location = _resolve_location(source, name)
    if str(source).startswith(_DATABASE_PREFIX):
        return reader.table(location).select(*columns)
    # The streaming file source accepts a single file only if its path is a glob pattern.
    pattern = (
        location
        if is_folder(spark, location)
        else f"{location.rpartition('/')[0]}/{{{name}.parquet}}"
    )
    return (
        reader.schema(TABLE_SCHEMAS[name])
        .parquet(pattern)
        .select(*TABLE_SCHEMAS[name].names)
    )


def scan_behavior_log(spark: SparkSession, source: str) -> DataFrame:
    """Read the unfiltered behavior log of user-item interactions."""
    return read_table(spark, source, "behavior_log")


def scan_item_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Read the catalog of items eligible for prediction, with one row per item and outlet."""
    return read_table(spark, source, "item_catalog")


def scan_ratings(spark: SparkSession, source: str) -> DataFrame:
    """Read all explicit movie ratings."""
    return read_table(spark, source, "movie_ratings")


def read_log_with_partition_date(spark: SparkSession, source: str) -> DataFrame:
    """Read the unfiltered behavior log, adding ``PARTITION_DATE`` if the source specifies a date column."""
    date_column = str(source).partition(_DATE_COLUMN_OPTION)[2]
    partition_columns = (
        [F.col(date_column).cast("date").alias(PARTITION_DATE)] if date_column else []
    )
    return _read_with_schema(
        spark, source, "behavior_log", TABLE_SCHEMAS["behavior_log"], *partition_columns
    )


def read_valid_events(spark: SparkSession, source: str) -> DataFrame:
    """Return the rows of ``read_log_with_partition_date`` with a non-null user ID, item ID and timestamp."""
    return filter_valid_rows(read_log_with_partition_date(spark, source))


def stream_valid_events(
    spark: SparkSession, source: str, files_per_batch: int
) -> DataFrame:
    """Stream behavior log events with a non-null user ID, item ID and timestamp."""
    return filter_valid_rows(
        stream_table(spark, source, "behavior_log", files_per_batch)
    )


def read_valid_ratings(spark: SparkSession, source: str) -> DataFrame:
    """Read ratings with a non-null user ID, movie ID and timestamp, renaming ``movie_id`` to ``item_id``."""
    return filter_valid_rows(
        scan_ratings(spark, source).withColumnRenamed("movie_id", "item_id")
    )


def restore_movie_id(df: DataFrame) -> DataFrame:
    """Rename ``item_id`` back to ``movie_id`` in a result derived from ``read_valid_ratings``."""
    return df.withColumnRenamed("item_id", "movie_id")


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``user_id``, ``item_id`` or ``ts``."""
    return df.filter("user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL")


def _read_with_schema(
    spark: SparkSession,
    source: str,
    name: str,
    schema: StructType,
    *extra_columns: Column,
) -> DataFrame:
    raw_df = _read_raw_table(spark, source, name)
    columns = _cast_to_declared_schema(name, raw_df.schema, schema)
    if str(source).startswith(_DATABASE_PREFIX):
        return raw_df.select(*columns, *extra_columns)
    # Read files directly with the declared types, since casts could block predicate pushdown.
    read_schema = StructType(
        [*schema, *(field for field in raw_df.schema if field.name not in schema.names)]
    )
    return (
        spark.read.schema(read_schema)
        .parquet(_resolve_location(source, name))
        .select(*schema.names, *extra_columns)
    )


def _resolve_location(source: str, name: str) -> str:
    """Return a table's qualified catalog name or file path."""
    location = str(source).partition(_DATE_COLUMN_OPTION)[0]
    if location.startswith(_DATABASE_PREFIX):
        return f"{location.removeprefix(_DATABASE_PREFIX)}.{name}"
    return f"{location}/{name}.parquet"


def _read_raw_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return (
        spark.table if str(source).startswith(_DATABASE_PREFIX) else spark.read.parquet
    )(_resolve_location(source, name))


def _cast_to_declared_schema(
    name: str, actual_schema: StructType, expected_schema: StructType
) -> list[Column]:
    """Validate the schema and return cast expressions. Without validation, Spark reads missing columns as nulls."""
    require_columns(name, actual_schema, expected_schema)
    to_utc_template = "timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', {0})) AS {0}"
    return [
        (
            F.expr(to_utc_template.format(field.name))
            if actual_schema[field.name].dataType == TimestampNTZType()
            else F.col(field.name).cast(field.dataType)
        )
        for field in expected_schema
    ]
