"""Incremental daily event summaries, so building a new day's dataset scans only that day's raw events.

Summaries come from ``aggregate_timed_runs`` and merge by union. Late-arriving events therefore need no
rewrite, and a dataset built from the summaries matches a full recompute from raw events.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopsignal.functions.dates import utc_date
from shopsignal.operators.activity import TIMED_RUNS_SCHEMA, aggregate_timed_runs
from shopsignal.operators.features import Rating
from shopsignal.plans.datasets import (
    FeatureOptions,
    build_pairs_from_events,
    publish_pair_dataset,
)
from shopsignal.plans.schedule import LAST_DAY, TrainingCalendar, Mode, build_schedule
from shopsignal.sources.appended_table import AppendOnlyTable
from shopsignal.sources.schemas import SchemaError
from shopsignal.sources.tables import (
    scan_item_catalog,
    stream_table,
    stream_valid_events,
)
from shopsignal.sources.text import (
    select_valid_events,
    parse_behavior_lines,
    read_lines_stream,
)
from shopsignal.streaming.runner import FILES_PER_BATCH, run_streams
from shopsignal.workspace import new_scratch_path


def incremental_pair_dataset(
    spark: SparkSession,
    source: str,
    *,
    folder: str | None = None,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Summarize the log and the next day's deliveries, including late events, and build that day's pair dataset.

    Uses the ``affinity`` rating.
    """
    folder = folder or new_scratch_path(spark, "summaries")
    summarize_new_events(spark, source, folder, with_lines=True)
    return summarized_pair_dataset(
        spark, source, folder, rating="affinity", last_day=last_day + timedelta(days=1)
    )


def summarize_new_events(
    spark: SparkSession,
    source: str,
    folder: str,
    *,
    with_lines: bool = False,
    deliveries: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append summaries of unprocessed log files to ``folder`` and return event and run counts per date.

    Also ingests new CSV files from ``deliveries`` and, if ``with_lines`` is set, new ``behavior_lines`` files.
    Malformed lines are skipped. Each file is counted exactly once, even if an interrupted job is retried.
    """
    table = _get_summaries_table(spark, folder)
    streams = {"log": stream_valid_events(spark, source, files_per_batch)}
    if with_lines:
        lines = stream_table(spark, source, "behavior_lines", files_per_batch)
        streams["lines"] = select_valid_events(parse_behavior_lines(lines))
    if deliveries:
        streams["deliveries"] = select_valid_events(
            parse_behavior_lines(read_lines_stream(spark, deliveries, files_per_batch))
        )

    def process_stream(name: str) -> None:
        writer = streams[name].writeStream.option(
            "checkpointLocation", f"{folder}/progress/{name}"
        )
        run_streams(
            spark,
            writer.foreachBatch(
                lambda df, batch_id: table.append(
                    aggregate_timed_runs(df), f"{name}-{batch_id}"
                )
            ),
        )

    for name in streams:
        process_stream(name)
    runs_by_date = table.read().groupBy(utc_date("ts").alias("event_date"))
    return runs_by_date.agg(F.sum("events").alias("events"), F.count("*").alias("runs"))


def summarized_pair_dataset(
    spark: SparkSession,
    source: str,
    folder: str,
    *,
    mode: Mode = "backtest",
    rating: Rating = "als",
    last_day: date = LAST_DAY,
    snapshots: int = 1,
    calendar: TrainingCalendar = TrainingCalendar(),
    features: FeatureOptions = FeatureOptions(),
) -> DataFrame:
    """Like ``build_pair_dataset``, but uses the summaries in ``folder`` and reads only the catalog from ``source``."""
    table = _get_summaries_table(spark, folder)
    schedule = build_schedule(mode, last_day, snapshots, calendar)
    if not table.exists():
        raise SchemaError(f"{folder} holds no summaries")
    runs = table.read(schedule.period.start, schedule.period.end)
    dataset = build_pairs_from_events(
        runs, scan_item_catalog(spark, source), schedule, rating, features
    )
    return publish_pair_dataset(dataset, folder, mode, rating)


def _get_summaries_table(spark: SparkSession, folder: str) -> AppendOnlyTable:
    return AppendOnlyTable(
        spark, f"{folder}/summaries", StructType.fromDDL(TIMED_RUNS_SCHEMA)
    )


JOBS = (incremental_pair_dataset, summarize_new_events, summarized_pair_dataset)
