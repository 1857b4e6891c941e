"""Test scoring, labels and splits against hand-computed results, covering ties, midnight boundaries and nulls."""

from datetime import date

import pytest

from shopsignal.plans import cart_rule, splits
from shopsignal.streaming import carts
from tests.compare import collect_sorted_rows
from tests.inputs import parse_utc, make_event, write_source

CATALOG = [(10, "g1", 1), (10, "g1", 1), (10, None, 1), (11, "", 1), (None, "g1", 1)]
LOG = [
    make_event(1, 10, 3, "2014-12-17 00:00"),
    make_event(1, 11, 4, "2014-12-10 00:00"),
    make_event(2, 10, 4, "2014-12-17 08:00"),
    make_event(2, 10, 4, "2014-12-17 08:00"),
    make_event(2, 10, 3, "2014-12-17 09:00"),
    make_event(2, 11, 3, "2014-12-17 10:00"),
    make_event(3, 10, 4, "2014-12-01 00:00"),
    make_event(3, 10, 3, "2014-12-16 23:59:59"),
    make_event(3, 10, 4, "2014-12-18 00:00", "g1"),
    make_event(4, 11, None, "2014-12-17 12:00"),
    make_event(5, 99, 4, "2014-12-17 12:00"),
    make_event(None, 10, 4, "2014-12-18 12:00", "g1"),
    make_event(1, 10, 4, "2014-12-18 09:00", "g1"),
    make_event(1, 10, 4, "2014-12-18 09:30", "G1"),
    make_event(6, 10, 4, "2014-12-18 10:00"),
    make_event(4, 11, 4, "2014-12-18 10:00", ""),
    make_event(1, 11, 3, "2014-12-18 00:00"),
    make_event(2, 11, 3, "2014-12-18 20:00"),
]
# The truncated line is synthetic test data.
DELIVERED_LINES = [
    ("hour-00.csv", "2,11,4,,,2014-12-19 00:00:00"),
    ("hour-08.csv", "1,11,4,,,2014-12-19 08:00:00"),
    ("hour-08.csv", "1,11,4,,,2014-12-19 08:00:00"),
    ("hour-08.csv", "2,11,4,,"),
    ("hour-09.csv", "7,10,4,,,2014-12-19 09:00:00"),
    ("hour-09.csv", "8,10,4,,,2014-12-19 09:00:00"),
    ("hour-09.csv", "7,99,4,,,2014-12-19 09:00:00"),
]


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("by-hand")
    return write_source(
        source_dir,
        behavior_log=LOG,
        item_catalog=CATALOG,
        behavior_lines=DELIVERED_LINES,
    )


def test_scores_submission_against_next_day_files(spark, source):
    assert collect_sorted_rows(cart_rule.score_submission_next_day(spark, source)) == [
        (2, 3, 1, 1 / 2, 1 / 3, 2 / 5)
    ]


def test_cart_labels(spark, source):
    labels_df = carts.stream_cart_labels(spark, source)
    assert collect_sorted_rows(
        labels_df.selectExpr(
            "day(cart_date)", "user_id", "item_id", "label", "bigint(first_purchase_ts)"
        )
    ) == [
        (16, 3, 10, 0, None),
        (17, 1, 10, 1, parse_utc("2014-12-18 09:00").timestamp()),
        (17, 2, 10, 0, None),
        (17, 2, 11, 0, None),
        (18, 1, 11, 0, None),
        (18, 2, 11, 0, None),
    ]


def test_splits_by_custom_date_ranges(spark, source):
    starts = [date(2014, 12, 1), date(2014, 12, 9)]
    ends = [date(2014, 12, 11), date(2014, 12, 17)]
    ranges_df = splits.split_by_ranges(spark, source, starts=starts, ends=ends)
    assert collect_sorted_rows(ranges_df, "range_name", "user_id") == [
        ("range_1", 1),
        ("range_2", 1),
        ("range_2", 3),
    ]
