"""Tests that datasets built from stored summaries match full rebuilds and that reads are incremental."""

from datetime import date

import pytest
from pyspark.sql.types import StructType

from shopsignal.plans.datasets_sql import AFFINITY_PAIR_DATASET
from shopsignal.sources.appended_table import AppendOnlyTable
from shopsignal.sources.schemas import SchemaError
from shopsignal.streaming.summaries import summarize_new_events, summarized_pair_dataset
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.inputs import (
    append_parquet_file,
    parse_utc,
    make_edge_case_tables,
    write_source,
)


def test_incremental_dataset_with_late_events_matches_full_rebuild(
    spark, awkward_source, tmp_path
):
    tables = make_edge_case_tables()
    folder = f"{tmp_path}/stored"
    log = tables["behavior_log"]
    source = write_source(
        tmp_path / "source", behavior_log=log[::2], item_catalog=tables["item_catalog"]
    )
    with pytest.raises(SchemaError, match="no summaries"):
        summarized_pair_dataset(spark, source, folder)
    summarize_new_events(spark, source, folder)

    # Overwrite the processed files with empty ones to verify that none is read again.
    empty_file = min(
        (tmp_path / "source" / "behavior_log.parquet").iterdir(),
        key=lambda path: path.stat().st_size,
    )
    for path in empty_file.parent.iterdir():
        path.write_bytes(empty_file.read_bytes())
    append_parquet_file(source, "behavior_log", log[1::2])
    totals = collect_sorted_rows(
        summarize_new_events(spark, source, folder).selectExpr(
            "sum(events)", "sum(runs)"
        )
    )
    assert (
        totals[0][0]
        == sum(None not in (row[0], row[1], row[5]) for row in log)
        > totals[0][1]
    )
    assert (
        collect_sorted_rows(
            summarize_new_events(spark, source, folder).selectExpr(
                "sum(events)", "sum(runs)"
            )
        )
        == totals
    )
    dataset = summarized_pair_dataset(spark, source, folder, rating="affinity")
    assert_matches_sql(dataset, awkward_source, AFFINITY_PAIR_DATASET)


def test_append_is_idempotent_and_read_prunes_date_partitions(spark, tmp_path):
    table = AppendOnlyTable(
        spark, str(tmp_path), StructType.fromDDL("id int, ts timestamp")
    )
    batch = spark.createDataFrame(
        [(1, parse_utc("2014-12-01T23:59:59")), (2, parse_utc("2014-12-02"))],
        table.schema,
    )
    for batch_name in ("log-1", "log-1", "log-11"):
        table.append(batch, batch_name)
    first_day = table.read(date(2014, 11, 1), date(2014, 12, 1))
    assert (
        collect_sorted_rows(first_day, "id") == [(1,), (1,)]
        and len(first_day.inputFiles()) == 2
    )
    assert table.read(date(2015, 1, 1)).collect() == []
