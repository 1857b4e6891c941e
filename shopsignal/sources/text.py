"""Text I/O and parsers for raw behavior files, edge lists and vertex names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.parsing import (
    null_if_empty,
    parse_integer,
    parse_utc_timestamp,
)
from shopsignal.sources.files import create_file_stream_reader
from shopsignal.sources.schemas import BEHAVIOR_LOG_SCHEMA

STATUS_OK = "ok"
LINE_FEED = "\n"

_EDGE_PATTERN = r"\A[ \t]*([+-]?[0-9]+)[ \t]+([+-]?[0-9]+)(?:[ \t]|\z)"
_BLANK_OR_COMMENT_PATTERN = r"\A[ \t]*(?:#|\z)"


def read_lines(
    spark: SparkSession, location: str, line_sep: str | None = None
) -> DataFrame:
    """Read UTF-8 text files as ``file_name`` and ``line``. By default, LF, CR and CRLF are all line separators."""
    return _with_file_name(spark.read.text(str(location), lineSep=line_sep))


def read_lines_by_path(spark: SparkSession, location: str) -> DataFrame:
    """Read lines with the full path as ``file_name``, to distinguish same-named files in different folders."""
    return spark.read.text(str(location)).selectExpr(
        "_metadata.file_path AS file_name", "value AS line"
    )


def read_lines_stream(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream ``file_name`` and ``line`` from a folder's existing and newly arriving files."""
    return _with_file_name(
        create_file_stream_reader(spark, files_per_batch).text(str(folder))
    )


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write the ``line`` column to a new folder as text files with LF line endings."""
    lines.select("line").write.text(str(folder), lineSep=LINE_FEED)


def parse_behavior_lines(lines: DataFrame) -> DataFrame:
    """Parse unquoted CSV event lines, adding ``status`` and the six typed behavior log columns.

    The status is ``bad_shape`` if the field count is not six, ``bad_number`` for an invalid ID, behavior type or
    category, ``bad_time`` for an invalid timestamp, and otherwise ``ok``. Parsed columns are null for invalid lines.
    """
    raw_fields = {
        name: F.get("fields", index)
        for index, name in enumerate(BEHAVIOR_LOG_SCHEMA.names)
    }
    parsers = {"user_geohash": null_if_empty, "ts": parse_utc_timestamp}
    parsed_df = lines.withColumn(
        "fields", F.split("line", ",", len(raw_fields) + 1)
    ).withColumns(
        {
            name: parsers.get(name, parse_integer)(raw_value)
            for name, raw_value in raw_fields.items()
        }
    )
    has_invalid_number = (
        F.isnull("user_id")
        | F.isnull("item_id")
        | (F.isnull("behavior_type") & (raw_fields["behavior_type"] != ""))
        | (F.isnull("item_category") & (raw_fields["item_category"] != ""))
    )
    status = (
        F.when(F.isnull("line") | (F.size("fields") != len(raw_fields)), "bad_shape")
        .when(has_invalid_number, "bad_number")
        .when(F.isnull("ts"), "bad_time")
        .otherwise(STATUS_OK)
    )
    event_columns = [
        F.when(F.col("verdict") == STATUS_OK, F.col(name)).alias(name)
        for name in raw_fields
    ]
    return parsed_df.withColumn("verdict", status).select(
        *lines.columns, _evaluate_once(F.col("verdict").alias("status"), *event_columns)
    )


def select_valid_events(parsed_df: DataFrame) -> DataFrame:
    """Select the valid events from ``parse_behavior_lines`` output, with their source file names."""
    return parsed_df.filter(F.col("status") == STATUS_OK).select(
        "file_name", *BEHAVIOR_LOG_SCHEMA.names
    )


def select_malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Select the malformed lines from ``parse_behavior_lines`` output, with their file names and error statuses."""
    return parsed_df.filter(F.col("status") != STATUS_OK).select(
        "file_name", "line", "status"
    )


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Parse lines that start with two space- or tab-separated IDs into ``status``, ``src`` and ``dst``.

    The status is ``ok``, ``ignored`` for blank lines and ``#`` comments, or ``malformed``.
    """
    vertex_ids = [
        null_if_empty(F.regexp_extract("line", _EDGE_PATTERN, group)).try_cast("long")
        for group in (1, 2)
    ]
    edges = lines.select(
        "line", vertex_ids[0].alias("first"), vertex_ids[1].alias("second")
    )
    edges = edges.select(
        "line",
        _evaluate_once(F.col("first").alias("src"), F.col("second").alias("dst")),
    )
    is_valid = F.isnotnull("src") & F.isnotnull("dst")
    status = (
        F.when(is_valid, STATUS_OK)
        .when(F.col("line").rlike(_BLANK_OR_COMMENT_PATTERN), "ignored")
        .otherwise("malformed")
    )
    return edges.select(status.alias("status"), "src", "dst")


def select_valid_edges(parsed_df: DataFrame) -> DataFrame:
    """Select the valid edges from ``parse_edge_lines`` output, keeping duplicates and self-loops."""
    return parsed_df.filter(F.col("status") == STATUS_OK).select("src", "dst")


def parse_vertex_names(lines: DataFrame) -> DataFrame:
    """Parse lines that start with ``id,name`` into ``vertex_id`` and a verbatim ``name``, dropping other lines."""
    fields = F.split("line", ",", 3)
    vertex_names = lines.select(fields.alias("fields")).select(
        _evaluate_once(
            parse_integer(F.get("fields", 0)).alias("vertex_id"),
            F.get("fields", 1).alias("name"),
        )
    )
    return vertex_names.filter(F.isnotnull("vertex_id") & (F.col("name") != ""))


def _with_file_name(text_df: DataFrame) -> DataFrame:
    return text_df.select("_metadata.file_name", F.col("value").alias("line"))


def _evaluate_once(*columns: Column) -> Column:
    """Wrap columns in a Spark generator so their parsing is not re-evaluated in every downstream filter."""
    return F.inline(F.array(F.struct(*columns)))
