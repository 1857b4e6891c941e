"""Streaming ingestion of delivered event files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shopsignal.operators.catalog import restrict_stream_to_catalog
from shopsignal.sources.tables import scan_item_catalog, stream_table
from shopsignal.sources.text import (
    select_valid_events,
    parse_behavior_lines,
    select_malformed_lines,
    read_lines_stream,
)
from shopsignal.streaming.runner import FILES_PER_BATCH, run_streams
from shopsignal.workspace import new_scratch_path


def stream_catalog_events(
    spark: SparkSession,
    source: str,
    *,
    folder: str | None = None,
    deliveries: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every_seconds: int | None = None,
) -> DataFrame:
    """Append delivered events for catalog items to ``events``, and malformed lines to ``quarantine``.

    Reads CSV files from the ``deliveries`` directory if given, otherwise the ``behavior_lines`` table.
    Spark's file sink tracks committed files in its metadata log, which guarantees exactly-once output.
    """
    folder = folder or new_scratch_path(spark, "catalog-events")
    if deliveries:
        lines = read_lines_stream(spark, deliveries, files_per_batch)
    else:
        lines = stream_table(spark, source, "behavior_lines", files_per_batch)
    parsed = parse_behavior_lines(lines)
    events = restrict_stream_to_catalog(
        select_valid_events(parsed), scan_item_catalog(spark, source)
    )

    def build_writer(df: DataFrame, table: str) -> DataStreamWriter:
        return df.writeStream.format("parquet").options(
            path=f"{folder}/{table}", checkpointLocation=f"{folder}/progress/{table}"
        )

    writers = build_writer(events, "events"), build_writer(
        select_malformed_lines(parsed), "quarantine"
    )
    run_streams(spark, *writers, every_seconds=every_seconds)
    return spark.read.schema(events.schema).parquet(f"{folder}/events")


JOBS = (stream_catalog_events,)
