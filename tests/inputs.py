"""Builders for test input tables. All data, including the malformed lines, is synthetic."""

import random
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shopsignal.sources.schemas import TABLE_SCHEMAS

LARGEST_ID, SMALLEST_ID = 2**63 - 1, -(2**63)


def parse_utc(text):
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_event(user_id, item_id, behavior_type, ts, geohash=None):
    """Build a ``behavior_log`` row."""
    return user_id, item_id, behavior_type, geohash, None, parse_utc(ts)


def append_parquet_file(source, table, rows):
    """Atomically add a Parquet file to a table, so a running stream never reads a partial file."""
    schema = to_arrow_schema(TABLE_SCHEMAS[table])
    folder = Path(source) / f"{table}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    staging_path = folder / ".incoming"
    pq.write_table(pa.Table.from_pylist(records, schema), staging_path)
    staging_path.rename(folder / f"{uuid.uuid4().hex}.parquet")


def write_source(folder, **tables):
    """Write all six source tables, empty unless provided, and return the source path."""
    for table in TABLE_SCHEMAS:
        append_parquet_file(folder, table, tables.get(table, []))
    return str(folder)


def make_edge_case_tables():
    """Build small tables with many nulls, duplicates, extreme IDs and timestamps on or near boundaries."""
    rng = random.Random(7)
    return {
        "behavior_log": _make_edge_case_log(rng),
        "behavior_lines": _make_edge_case_deliveries(rng),
        "item_catalog": [
            (
                rng.choice([*_ITEM_IDS[:9], None, 999]),
                rng.choice(_GEOHASHES),
                rng.choice([1, 1, 1, 2, None]),
            )
            for _ in range(40)
        ],
        "movie_ratings": _make_edge_case_ratings(rng),
        "follower_lines": _make_edge_case_graph_lines(rng),
        "account_lines": [(line,) for line in _VERTEX_NAME_LINES],
    }


_USER_IDS = [SMALLEST_ID, -3, 0, 1, 2**32 + 1, LARGEST_ID, *range(10, 40)]
_ITEM_IDS = [SMALLEST_ID, 0, 1, 2**32 + 1, LARGEST_ID, *range(100, 108)]
_GEOHASHES = [
    None,
    None,
    "",
    "g1",
    "G1",
    " g1 ",
    "a,b",
    'say "x"',
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    "风筝",
    '""',
]
_SENTINEL_TIMESTAMPS = ["0001-01-01 00:00:00", "9999-12-31 23:59:59"]

# Synthetic vertex names, including deliberately malformed lines.
_VERTEX_NAME_LINES = [
    *(f"{vertex},name{vertex},extra" for vertex in range(1, 12)),
    *(
        "1,name1,extra",
        "2,second name",
        "3, padded ",
        '4,"quoted, name"',
        "+5,İß风",
        "-7,negative",
        "007,zeros",
    ),
    *(
        "",
        ",",
        "12",
        "12,",
        "12,,late",
        " 13,padded id",
        "13 ,padded id",
        "x,word",
        "1.0,decimal",
        "١,digit",
    ),
    *(f"{LARGEST_ID},largest", f"{LARGEST_ID + 1},oversized", "500,no edges"),
]


def _make_edge_case_timestamp(rng, first_day, num_days):
    day = parse_utc(first_day) + timedelta(days=rng.randrange(num_days))
    midnight_offsets_us = [0, 0, 0, 1, -1, 999, 1000]
    return day + timedelta(
        microseconds=rng.choice(
            [*midnight_offsets_us, *rng.sample(range(86_400_000_000), 7)]
        )
    )


def _make_edge_case_log(rng):
    rows = []
    for _ in range(2500):
        first_day, num_days = rng.choice(
            [("2014-11-16", 35), ("2014-11-16", 35), ("2014-12-16", 4)]
        )
        row = [
            rng.choice(_USER_IDS[: rng.randint(3, len(_USER_IDS))]),
            rng.choice(_ITEM_IDS),
            rng.choice([1, 1, 1, 1, 2, 3, 3, 4, 0, 5, None, 2**32 + 4]),
            rng.choice(_GEOHASHES),
            rng.choice([1, 2, None]),
            _make_edge_case_timestamp(rng, first_day, num_days),
        ]
        if rng.random() < 0.05:
            row[rng.choice([0, 1, 5])] = None
        rows += [tuple(row)] * rng.choice([1] * 20 + [2, 2, 12])
    sentinel_events = [
        make_event(1, 1, behavior_type, ts)
        for ts in _SENTINEL_TIMESTAMPS
        for behavior_type in (3, 4)
    ]
    return [*rows, *sentinel_events, (None,) * 6, (None,) * 6]


def _make_edge_case_deliveries(rng):
    lines = []
    for _ in range(400):
        ts = _make_edge_case_timestamp(
            rng, *rng.choice([("2014-12-19", 1), ("2014-12-19", 2), ("2014-12-10", 9)])
        )
        fields = (
            rng.choice(_USER_IDS[:12]),
            rng.choice(_ITEM_IDS),
            rng.choice([1, 3, 4, 4, 9, ""]),
            " g1",
            5,
        )
        lines.append(",".join(map(str, (*fields, ts.replace(tzinfo=None)))))
    # The malformed lines below are synthetic test data.
    valid_ts = "2014-12-19 08:15:02.0"
    numbers = [
        "+1",
        "-0",
        "007",
        "",
        " 1",
        "1 ",
        "1.0",
        "1e3",
        "0x1",
        "1_0",
        "１",
        "+",
        str(LARGEST_ID + 1),
    ]
    for number in numbers:
        lines += [
            f"{number},100,4,,,{valid_ts}",
            f"1,100,{number},,{number},{valid_ts}",
        ]
    timestamps = [
        *(
            "2014-02-30 00:00:00",
            "2014-12-19 24:00:00",
            "2014-12-19 23:59:60",
            "0000-01-01 00:00:00",
        ),
        *(
            "2014-12-19T08:15:02",
            "2014-12-19 8:15:02",
            "2014-12-19",
            "2014-12-19 08:15:02.",
            "19/12/2014 08:15",
        ),
        *(
            "2014-12-19 08:15:02.1234567",
            "2014-12-19 08:15:02Z",
            "2014-12-19 08:15:02\n",
            " " + valid_ts,
            "",
        ),
        *("2016-02-29 12:00:00.5", "2015-02-29 12:00:00", "1969-12-31 23:59:59.999999"),
    ]
    lines += [f"1,100,4,,,{ts}" for ts in (*timestamps, *_SENTINEL_TIMESTAMPS)]
    lines += [
        "",
        ",,,,,",
        "1,100,4",
        f"1,100,4,,,{valid_ts},",
        f'1,100,4,"a,b",,{valid_ts}',
        *lines[:20],
    ]
    lines.append("user_id,item_id,behavior_type,user_geohash,item_category,ts")
    return [(f"20141219-{rng.randrange(5):02d}.csv", line) for line in lines]


def _make_edge_case_ratings(rng):
    start_ts = parse_utc("2010-01-01T00:00:00.000123")
    span = timedelta(days=1000, microseconds=777)
    cutoff_ts = parse_utc("2012-03-11T00:00:00")
    users = [*_USER_IDS, *range(100, 250)]
    movies = [*_ITEM_IDS, *range(10, 40)]
    rows = [
        (1, 1, 3.0, start_ts),
        (1, 0, 3.0, start_ts + span),
        (None, 1, 1.0, start_ts - span),
    ]
    for user in users:
        candidate_movies = movies[user % 3 * 10 :][:14]
        for movie in [
            1,
            *rng.choices(candidate_movies, k=rng.choice([0, 1, 2, 6, 12, 20])),
        ]:
            ts = rng.choice(
                [
                    cutoff_ts,
                    start_ts,
                    *(start_ts + span * rng.random() for _ in range(12)),
                ]
            )
            rating = rng.choice(
                [0.5, 2.0, 3.5, 5.0, 5.0, None, float("nan"), float("inf")]
            )
            rows += [(user, movie, rating, ts)] * rng.choice([1, 1, 1, 2])
    return [
        *rows,
        (LARGEST_ID, 100, 4.0, start_ts),
        (1, None, 1.0, start_ts),
        (1, 1, 1.0, None),
    ]


def _make_edge_case_graph_lines(rng):
    lines = [
        f"{rng.randint(1, 25)}{rng.choice([' ', chr(9), '   '])}{rng.randint(1, 30)}"
        for _ in range(90)
    ]
    lines += [
        "1 1",
        "1 1",
        "40 41",
        "41 40",
        " +5\t-7 \t",
        "007 2 weight",
        f"{LARGEST_ID} {SMALLEST_ID}",
    ]
    # The malformed lines below are synthetic test data.
    lines += [
        "",
        " \t",
        "# 1 2",
        "#1 2",
        "1",
        "1,2",
        "1 x",
        "1 2x",
        "1.0 2",
        "1 2\r",
        "1\u00a02",
        "١ 2",
    ]
    lines += [f"{LARGEST_ID + 1} 1", f"1 {SMALLEST_ID - 1}"]
    return [(line,) for line in lines]
