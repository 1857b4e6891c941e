"""Streams reach the batch result whatever the order of arrival, and across failures and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from shopsignal.operators.catalog import restrict_stream_to_catalog, restrict_to_catalog
from shopsignal.plans.ingest_sql import LOAD_BEHAVIOR_LINES
from shopsignal.sources.keyed_table import KeyedTable
from shopsignal.sources.tables import scan_behavior_log, scan_item_catalog
from shopsignal.streaming import (
    activity,
    activity_sql,
    carts,
    carts_sql,
    deliveries,
    deliveries_sql,
)
from tests.compare import assert_matches_sql, assert_tables_equal, collect_sorted_rows
from tests.inputs import (
    append_parquet_file,
    make_edge_case_tables,
    make_event,
    write_source,
)

STATEFUL_JOBS = [
    (activity.stream_item_daily_activity, activity_sql.ITEM_DAILY_ACTIVITY),
    (activity.stream_user_profiles, activity_sql.USER_PROFILES),
    (activity.stream_decayed_affinity, activity_sql.NEXT_MIDNIGHT_AFFINITY),
    (carts.stream_cart_labels, carts_sql.CART_LABELS),
    (carts.stream_abandoned_carts, carts_sql.ABANDONED_CARTS),
]


@pytest.mark.parametrize(
    ("job", "statement"), STATEFUL_JOBS, ids=[job.__name__ for job, _ in STATEFUL_JOBS]
)
def test_shuffled_batches_and_a_crash_after_publishing(
    spark, tmp_path, monkeypatch, job, statement
):
    tables = make_edge_case_tables()
    log = random.Random(2).sample(tables["behavior_log"], len(tables["behavior_log"]))
    source = write_source(
        tmp_path / "in", behavior_log=log[:1000], item_catalog=tables["item_catalog"]
    )
    folder = str(tmp_path / "state")
    assert_matches_sql(job(spark, source, folder=folder), source, statement)

    append_parquet_file(source, "behavior_log", log[1000:-30])
    upsert = KeyedTable.upsert

    def publish_and_crash(table, changes):
        upsert(table, changes)
        raise OSError("lost")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(KeyedTable, "upsert", publish_and_crash)
        job(spark, source, folder=folder)
    append_parquet_file(source, "behavior_log", log[-30:])
    assert_matches_sql(
        job(spark, source, folder=folder, files_per_batch=1), source, statement
    )


def test_a_long_run_of_batches_compacts_its_table(spark, tmp_path):
    source = write_source(tmp_path / "in")
    log = make_edge_case_tables()["behavior_log"]
    batches = KeyedTable.max_change_sets + 3
    for batch in range(batches):
        append_parquet_file(source, "behavior_log", log[batch::batches])
    profiles = activity.stream_user_profiles(
        spark, source, folder=str(tmp_path / "state"), files_per_batch=1
    )
    assert_matches_sql(profiles, source, activity_sql.USER_PROFILES)
    assert len(list((tmp_path / "state" / "table").glob("*-full"))) == 2


def test_late_purchases_add_and_withdraw_abandoned_carts(spark, tmp_path):
    log = [
        make_event(1, 10, 3, "2014-12-17 09:00"),
        make_event(1, 11, 3, "2014-12-17 10:00"),
    ]
    source = write_source(
        tmp_path / "in",
        behavior_log=log,
        item_catalog=[(10, None, None), (11, None, None)],
    )

    def listed_after(*events):
        append_parquet_file(source, "behavior_log", events)
        return collect_sorted_rows(
            carts.stream_abandoned_carts(spark, source, folder=str(tmp_path / "state")),
            "item_id",
        )

    too_early = make_event(1, 10, 4, "2014-12-01 00:00")
    not_in_catalog = make_event(1, 99, 4, "2014-12-10 00:00")
    assert listed_after(too_early, not_in_catalog) == []
    assert listed_after(make_event(1, 10, 4, "2014-12-01 00:01")) == [(10,), (11,)]
    assert listed_after(make_event(1, 11, 4, "2014-12-17 08:00")) == [(10,)]


def test_the_next_midnight_gets_fresh_ratings_and_state_holds_only_catalog_items(
    spark, tmp_path
):
    log = [
        make_event(1, 10, 1, "2014-12-18 09:00"),
        make_event(1, 10, 1, "2014-12-19 09:00"),
        make_event(1, 99, 1, "2014-12-18 09:00"),
    ]
    source = write_source(
        tmp_path / "in", behavior_log=log, item_catalog=[(10, None, None)]
    )
    for day, events in ((19, 1), (20, 2)):
        ratings = activity.stream_decayed_affinity(
            spark, source, folder=f"{tmp_path}/state", as_of=date(2014, 12, day)
        )
        assert collect_sorted_rows(ratings, "item_id", "event_cnt") == [(10, events)]
    assert (
        spark.read.format("statestore")
        .load(f"{tmp_path}/state/17-days-to-2014-12-20/progress")
        .count()
        == 1
    )


def test_a_very_late_event_leaves_the_dates_in_between_alone(spark, tmp_path):
    log = [make_event(1, 10, 3, "2014-06-15 09:00")]
    source = write_source(
        tmp_path / "in", behavior_log=log, item_catalog=[(10, None, None)]
    )
    carts.stream_abandoned_carts(spark, source, folder=f"{tmp_path}/state")
    # The file is spoiled on purpose, so that the next batch fails if it reads this date.
    (unrelated,) = tmp_path.glob("state/days/*/rows/cart_date=2014-06-15/*.parquet")
    unrelated.write_text("not Parquet")
    append_parquet_file(
        source,
        "behavior_log",
        [
            make_event(1, 10, 3, "2014-01-01 09:00"),
            make_event(1, 10, 3, "2014-12-18 09:00"),
        ],
    )
    assert carts.stream_abandoned_carts(
        spark, source, folder=f"{tmp_path}/state"
    ).isEmpty()


def test_a_catalog_too_large_to_broadcast_filters_alike(spark, awkward_source):
    log = scan_behavior_log(spark, awkward_source)
    catalog = scan_item_catalog(spark, awkward_source)
    salted = restrict_stream_to_catalog(log, catalog, max_broadcast_rows=0)
    assert_tables_equal(salted.toArrow(), restrict_to_catalog(log, catalog).toArrow())


def test_delivered_lines_are_appended_once_across_restarts(spark, tmp_path):
    tables = make_edge_case_tables()
    lines = tables["behavior_lines"]
    source = write_source(
        tmp_path / "in", behavior_lines=lines[::2], item_catalog=tables["item_catalog"]
    )
    folder = str(tmp_path / "state")
    deliveries.stream_catalog_events(spark, source, folder=folder)
    append_parquet_file(source, "behavior_lines", lines[1::2])
    for _ in range(2):
        events = deliveries.stream_catalog_events(spark, source, folder=folder)
        assert_matches_sql(events, source, deliveries_sql.DELIVERED_CATALOG_EVENTS)
    malformed = f"SELECT file_name, line, status FROM ({LOAD_BEHAVIOR_LINES}) WHERE status != 'ok'"
    assert_matches_sql(spark.read.parquet(f"{folder}/quarantine"), source, malformed)


def test_a_running_stream_takes_up_new_files_until_it_is_stopped(spark, tmp_path):
    source = write_source(tmp_path, behavior_log=[make_event(1, 10, 1, "2014-12-17")])
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(activity.stream_user_profiles, spark, source, every_seconds=1)
        while not spark.streams.active and not job.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        query.processAllAvailable()
        append_parquet_file(
            source, "behavior_log", [make_event(1, 10, 1, "2014-12-01")]
        )
        query.processAllAvailable()
        query.stop()
    assert collect_sorted_rows(job.result(), "user_id", "view_cnt", "active_days") == [
        (1, 2, 2)
    ]


def test_a_partitioned_log_can_be_the_stream(spark, awkward_source, tmp_path):
    log = scan_behavior_log(spark, awkward_source).selectExpr("*", "month(ts) AS month")
    log.write.partitionBy("month").parquet(f"{tmp_path}/behavior_log.parquet")
    profiles = activity.stream_user_profiles(spark, str(tmp_path))
    assert_matches_sql(profiles, awkward_source, activity_sql.USER_PROFILES)


def test_a_database_table_can_be_the_stream(spark, awkward_source):
    spark.sql("CREATE DATABASE live")
    scan_behavior_log(spark, awkward_source).write.saveAsTable("live.behavior_log")
    assert_matches_sql(
        carts.stream_cart_labels(spark, "database:live"),
        awkward_source,
        carts_sql.CART_LABELS,
    )


def test_a_folder_of_csv_files_can_be_the_stream(spark, tmp_path):
    source = write_source(tmp_path / "in", item_catalog=[(2, None, None)])
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "hour-08.csv").write_text(
        "1,2,4,,,2014-12-19 08:15:02\n1,3,4,,,2014-12-19 08:15:03\n"
    )
    events = deliveries.stream_catalog_events(spark, source, deliveries=str(inbox))
    assert collect_sorted_rows(events, "file_name", "user_id", "item_id") == [
        ("hour-08.csv", 1, 2)
    ]
