"""Tests for schema validation, exports, quarantine output and persisted tables."""

import logging
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shopsignal.plans import followers, ingest, ingest_sql, labels
from shopsignal.sources.keyed_table import KeyedTable
from shopsignal.sources.schemas import SchemaError
from shopsignal.sources.tables import scan_behavior_log, scan_item_catalog
from shopsignal.sources.versions import new_version, iter_published_versions
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.inputs import (
    append_parquet_file,
    make_edge_case_tables,
    make_event,
    write_source,
)


def test_schema_error_lists_missing_and_mistyped_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"item_id": ["1"], "item_category": [2]}),
        tmp_path / "item_catalog.parquet",
    )
    with pytest.raises(
        SchemaError,
        match="item_id is string, not bigint; column item_geohash is missing",
    ):
        scan_item_catalog(spark, str(tmp_path))


def test_scan_resolves_columns_by_name_and_widens_integers(spark, tmp_path):
    data = {
        "note": ["x"],
        "item_category": pa.array([2], pa.int16()),
        "item_geohash": ["g"],
        "item_id": [1],
    }
    pq.write_table(pa.table(data), tmp_path / "item_catalog.parquet")
    catalog = scan_item_catalog(spark, str(tmp_path))
    assert catalog.dtypes == [
        ("item_id", "bigint"),
        ("item_geohash", "string"),
        ("item_category", "bigint"),
    ]
    assert collect_sorted_rows(catalog) == [(1, "g", 2)]


def test_naive_timestamps_are_read_as_utc(spark, tmp_path):
    source = write_source(
        tmp_path / "zoned",
        behavior_log=[make_event(1, 2, 1, "2014-12-18 23:30:00.000001")],
    )
    utc_log = pq.read_table(f"{source}/behavior_log.parquet")
    pq.write_table(
        utc_log.set_column(5, "ts", utc_log["ts"].cast(pa.timestamp("us"))),
        tmp_path / "behavior_log.parquet",
    )
    spark.sql("CREATE DATABASE zoneless")
    spark.read.parquet(str(tmp_path / "behavior_log.parquet")).write.saveAsTable(
        "zoneless.behavior_log"
    )
    for naive_source in (str(tmp_path), "database:zoneless"):
        assert collect_sorted_rows(
            scan_behavior_log(spark, naive_source)
        ) == collect_sorted_rows(scan_behavior_log(spark, source))


def test_reads_from_database_source(spark, awkward_source):
    spark.sql("CREATE DATABASE shop")
    scan_item_catalog(spark, awkward_source).write.saveAsTable("shop.item_catalog")
    items = ingest.catalog_item_list(spark, "database:shop")
    assert_matches_sql(items, awkward_source, ingest_sql.CATALOG_ITEM_LIST)


def test_invalid_log_rows_are_quarantined(spark, awkward_source, tmp_path):
    report = ingest.validate_behavior_log(
        spark, awkward_source, quarantine=str(tmp_path / "bad")
    )
    quarantine_counts = (
        spark.read.parquet(str(tmp_path / "bad")).groupBy("status").count()
    )
    assert collect_sorted_rows(quarantine_counts) == collect_sorted_rows(
        report.filter("status != 'ok'"), "status", "row_count"
    )


def test_csv_ingest_loads_valid_lines_and_quarantines_malformed_lines(
    spark, empty_source, tmp_path
):
    # The truncated line is synthetic test data.
    (tmp_path / "hour-00.csv").write_bytes(
        b"1,2,4,,,2014-12-19 08:15:02.0\r\n1,2,4\r\n"
    )
    output = str(tmp_path / "loaded")
    ingest.load_behavior_lines(
        spark, empty_source, deliveries=str(tmp_path / "*.csv"), output=output
    )
    assert collect_sorted_rows(scan_behavior_log(spark, output).drop("ts")) == [
        (1, 2, 4, None, None)
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{output}/quarantine.parquet")) == [
        ("hour-00.csv", "1,2,4", "bad_shape")
    ]


def test_prediction_export_writes_header_and_refuses_to_overwrite(spark, tmp_path):
    source = write_source(
        tmp_path / "in",
        behavior_log=[
            make_event(user_id, 7, 4, "2014-12-18 01:00") for user_id in (3, 1, 2)
        ],
    )
    output = tmp_path / "out"
    labels.holdout_purchase_export(spark, source, output=str(output), length=2)
    assert [file.read_text() for file in output.glob("*.csv")] == [
        "user_id,item_id\n1,7\n2,7\n"
    ]
    with pytest.raises(FileExistsError):
        labels.holdout_purchase_export(spark, source, output=str(output))


def test_log_export_writes_plain_csv_in_utc(spark, tmp_path):
    log = [make_event(1, 2, None, "2014-12-18 23:30:00.000001", " G1")]
    source = write_source(
        tmp_path / "in", behavior_log=log, item_catalog=[(2, None, None)]
    )
    ingest.catalog_log_export(spark, source, output=str(tmp_path / "out"))
    text = "".join(file.read_text() for file in (tmp_path / "out").glob("*.csv"))
    assert text == "1,2,, G1,,2014-12-18 23:30:00.000001\n"


def test_load_edge_files_writes_vertices_and_logs_malformed_line_count(
    spark, tmp_path, caplog
):
    # The two malformed lines are synthetic test data.
    (tmp_path / "edges.txt").write_text("# a comment\n\n1 2\n2\t3\n4\n5,6\n")
    with caplog.at_level(logging.INFO, "shopsignal"):
        edges = followers.load_edge_files(
            spark, str(tmp_path / "edges.txt"), output=str(tmp_path / "vertices")
        )
    assert collect_sorted_rows(edges) == [(1, 2), (2, 3)]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "vertices"))) == [
        (1,),
        (2,),
        (3,),
    ]
    assert "malformed_lines=2" in caplog.text


def test_failed_version_is_not_published(spark, tmp_path):
    with new_version(spark, str(tmp_path)) as first_version:
        pass
    with pytest.raises(ZeroDivisionError), new_version(spark, str(tmp_path)):
        raise ZeroDivisionError
    with new_version(spark, str(tmp_path)) as second_version:
        pass
    assert list(iter_published_versions(spark, str(tmp_path))) == [
        second_version,
        first_version,
    ]


def test_keyed_table_inserts_updates_deletes_and_compacts(spark, tmp_path):
    def make_changes(values_sql):
        return spark.sql(
            f"SELECT * FROM VALUES {values_sql} AS changes(id, name, withdrawn)"
        )

    table = KeyedTable(
        spark,
        str(tmp_path),
        make_changes("(0, '', false)").drop("withdrawn").schema,
        ["id"],
    )
    table = replace(table, max_change_sets=2)
    assert collect_sorted_rows(table.read()) == []
    for values_sql, expected in [
        ("(1, 'a', false), (2, 'b', false), (3, 'c', true)", [(1, "a"), (2, "b")]),
        ("(1, 'd', false), (2, 'b', true)", [(1, "d")]),
        ("(2, 'e', false), (1, NULL, false)", [(1, None), (2, "e")]),
        ("(1, NULL, true), (4, 'f', false)", [(2, "e"), (4, "f")]),
    ]:
        table.upsert(make_changes(values_sql))
        assert collect_sorted_rows(table.read()) == expected
    latest_version = Path(next(iter_published_versions(spark, str(tmp_path)))).name
    assert all(latest_version in file for file in table.read().inputFiles())


def test_compaction_skips_unchanged_date_partitions(spark, tmp_path):
    def make_changes(values_sql):
        changes = spark.sql(
            f"SELECT * FROM VALUES {values_sql} AS changes(day, id, withdrawn)"
        )
        return changes.withColumn("day", F.expr("make_date(2014, 12, day)"))

    schema = make_changes("(1, 1, false)").drop("withdrawn").schema
    table = KeyedTable(
        spark, str(tmp_path), schema, ["day", "id"], "day", max_change_sets=1
    )
    for values_sql in (
        "(1, 1, false), (2, 2, false), (3, 3, false)",
        "(1, 1, true)",
        "(3, 4, false)",
    ):
        table.upsert(make_changes(values_sql))
    assert collect_sorted_rows(table.read(), "id") == [(2,), (3,), (4,)]
    compacted_dir = Path(next(iter_published_versions(spark, str(tmp_path))))
    assert sorted(path.name for path in compacted_dir.glob("rows/day=*")) == [
        "day=2014-12-01",
        "day=2014-12-03",
    ]


def test_same_named_files_in_different_directories_are_each_counted_once(
    spark, empty_source, tmp_path
):
    for day in (19, 20, 20):
        landing_dir = tmp_path / f"in{day}"
        landing_dir.mkdir(exist_ok=True)
        (landing_dir / "hour-08.csv").write_text(f"1,2,4,,,2014-12-{day} 08:15:02\n")
        merged = ingest.merge_daily_pair_counts(
            spark, empty_source, folder=f"{tmp_path}/table", deliveries=str(landing_dir)
        )
    assert [
        (event_date.day, count)
        for event_date, count in collect_sorted_rows(merged, "event_date", "event_cnt")
    ] == [(19, 1), (20, 1)]


def test_daily_count_merge_recovers_from_failure_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    tables = make_edge_case_tables()
    all_lines = tables["behavior_lines"]
    initial_lines = [row for row in all_lines if row[0] < "20141219-03"]
    source = write_source(
        tmp_path / "in",
        behavior_log=tables["behavior_log"],
        behavior_lines=initial_lines,
    )
    folder = str(tmp_path / "table")
    original_upsert, calls = KeyedTable.upsert, []

    def fail_on_second_batch(table, changes, attachments):
        calls.append(changes)
        if len(calls) == 3:
            attachments = {
                name: spark.range(1).selectExpr("string(raise_error('lost'))")
                for name in attachments
            }
        original_upsert(table, changes, attachments)

    monkeypatch.setattr(KeyedTable, "upsert", fail_on_second_batch)
    with pytest.raises(PySparkException, match="lost"):
        ingest.merge_daily_pair_counts(spark, source, folder=folder)
    append_parquet_file(
        source, "behavior_lines", [row for row in all_lines if row not in initial_lines]
    )
    for _ in range(2):
        merged = ingest.merge_daily_pair_counts(spark, source, folder=folder, batches=1)
        assert_matches_sql(merged, source, ingest_sql.MERGE_DAILY_PAIR_COUNTS)
    assert len(calls) == 4
