"""Jobs that validate, load, export and maintain the input tables."""

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.dates import is_in_epoch_days, collect_distinct_days
from shopsignal.operators.catalog import restrict_to_catalog, summarize_outlets
from shopsignal.operators.daily_counts import (
    DAILY_PAIR,
    add_daily_pairs,
    count_daily_pairs,
)
from shopsignal.operators.joins import lookup_join
from shopsignal.operators.ranking import with_position
from shopsignal.operators.validation import summarize_by_status, with_validation_status
from shopsignal.session import run_concurrently
from shopsignal.sources.exports import write_log
from shopsignal.sources.keyed_table import KeyedTable
from shopsignal.sources.tables import (
    read_table,
    scan_behavior_log,
    scan_item_catalog,
    read_valid_events,
)
from shopsignal.sources.text import (
    STATUS_OK,
    select_valid_events,
    parse_behavior_lines,
    read_lines,
    read_lines_by_path,
    select_malformed_lines,
)
from shopsignal.workspace import checkpoint, materialize, new_scratch_path

logger = logging.getLogger(__name__)

_MERGED_FILES = "merged_files"


def read_delivered_lines(
    spark: SparkSession, source: str, deliveries: str | None = None
) -> DataFrame:
    """Read raw lines from the CSV files at ``deliveries``, defaulting to the ``behavior_lines`` table."""
    return (
        read_lines(spark, deliveries)
        if deliveries
        else read_table(spark, source, "behavior_lines")
    )


def validate_behavior_log(
    spark: SparkSession, source: str, *, quarantine: str | None = None
) -> DataFrame:
    """Count behavior log rows by validation status and quarantine the invalid ones.

    Rows missing a user, item or timestamp are written with their status to the new folder ``quarantine``.
    """
    validated = with_validation_status(scan_behavior_log(spark, source))
    validated.filter(F.col("status") != STATUS_OK).write.parquet(
        quarantine or new_scratch_path(spark, "quarantine")
    )
    return summarize_by_status(validated)


def load_behavior_lines(
    spark: SparkSession,
    source: str,
    *,
    deliveries: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Parse delivered event files and return every line with its status and parsed fields.

    Valid lines are written to ``behavior_log.parquet`` under ``output``, which other jobs can then use as a
    source. Malformed lines are written to ``quarantine.parquet`` in the same folder.
    """
    output = output or new_scratch_path(spark, "delivery")
    parsed = materialize(
        parse_behavior_lines(read_delivered_lines(spark, source, deliveries))
    )
    run_concurrently(
        spark,
        lambda: select_valid_events(parsed)
        .drop("file_name")
        .write.parquet(f"{output}/behavior_log.parquet"),
        lambda: select_malformed_lines(parsed).write.parquet(
            f"{output}/quarantine.parquet"
        ),
    )
    return parsed


def catalog_item_list(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per item eligible for prediction, with its outlets, locations and category."""
    return summarize_outlets(scan_item_catalog(spark, source))


def catalog_log_export(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Export the events on catalog items as CSV and return the rows as written."""
    events = restrict_to_catalog(
        scan_behavior_log(spark, source), scan_item_catalog(spark, source)
    )
    return write_log(events, output or new_scratch_path(spark, "log-export"))


def merge_daily_pair_counts(
    spark: SparkSession,
    source: str,
    *,
    folder: str | None = None,
    deliveries: str | None = None,
    batches: int = 2,
) -> DataFrame:
    """Incrementally update the daily user-item activity table and return it.

    The table in ``folder`` is initialized from the log. Unprocessed delivered files are then merged in up to
    ``batches`` batches. Merged file names are committed together with the counts, so the job is idempotent:
    a redelivered file is counted only once, and an interrupted run can be safely retried.
    Files at ``deliveries`` are identified by full path, so file names can be reused in different folders.
    """
    initial_counts = count_daily_pairs(read_valid_events(spark, source))
    lines = (
        read_lines_by_path(spark, deliveries)
        if deliveries
        else read_delivered_lines(spark, source)
    )
    folder = folder or new_scratch_path(spark, "daily-pairs")
    table = KeyedTable(
        spark, folder, initial_counts.schema, DAILY_PAIR, date_column="event_date"
    )
    if not table.exists():
        table.upsert(
            initial_counts, {_MERGED_FILES: lines.select("file_name").limit(0)}
        )

    pending_files, file_count = with_position(
        lines.select("file_name").subtract(_read_merged_files(table)), ["file_name"]
    )
    logger.info("files to merge: %d", file_count)
    events = select_valid_events(parse_behavior_lines(lines))
    batch_size = max(1, math.ceil(file_count / batches))
    for start in range(0, file_count, batch_size):
        batch_files = pending_files.filter(
            F.col("position").between(start, start + batch_size - 1)
        ).select("file_name")
        _merge_files(table, events, batch_files)
    return table.read()


def _read_merged_files(table: KeyedTable) -> DataFrame:
    return table.attachment(_MERGED_FILES, "file_name string")


def _merge_files(table: KeyedTable, events: DataFrame, files: DataFrame) -> None:
    """Merge the event counts from ``files`` into the table, reading only the affected dates."""
    new_counts = checkpoint(
        count_daily_pairs(lookup_join(events, files, ["file_name"], "left_semi"))
    )
    existing_counts = table.read().filter(
        is_in_epoch_days("event_date", collect_distinct_days(new_counts, "event_date"))
    )
    table.upsert(
        add_daily_pairs(existing_counts, new_counts),
        {_MERGED_FILES: _read_merged_files(table).unionByName(files)},
    )


JOBS = (
    validate_behavior_log,
    load_behavior_lines,
    catalog_item_list,
    catalog_log_export,
    merge_daily_pair_counts,
)
