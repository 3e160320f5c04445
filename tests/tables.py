"""Small edge-case tables for tests. All data, including the corrupt JSON, is synthetic."""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from tapledger.schema import FIELDS
from tapledger.sources.datasets import SCHEMAS, dataset_path

START_TIME = datetime(2025, 2, 15, 23, 58, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

_IDS = [
    None,
    "",
    "  ",
    "a",
    " a",
    "A",
    "a\t",
    "é",
    "\U0001f37a",
    "\uffee",
    *["hot"] * 14,
]
_IDS += [f"id{n}" for n in range(20)]
_EDGE_CASE_COUNTRIES = [" Aland", "ALAND\u00a0", "A/B", "..", "Öst", "c" * 300]
_PHONES = [f"(99) 12-34{n}" for n in range(30)]
_FIELD_VALUES = {
    "name": [
        None,
        "",
        " ",
        "Kettle",
        " Kettle ",
        "KETTLE",
        "Kettle\u00a0",
        "Kettel",
        "x" * 1200,
    ],
    "brewery_type": [None, "", "micro", "micro", " micro", "Micro", "nano", "closed\t"],
    "address_1": [None, "", " ", *(f"{n} Mill Road" for n in range(30)), "1 MILL ROAD"],
    "city": [None, "", "Ash", "Ash", "Ash", "ash", *(f"Town {n}" for n in range(3))],
    "state_province": [None, "", "North", "North", "North"],
    "postal_code": [None, "", "01234", "01234", "ab1 2-c", "é-"],
    "country": [None, "", " ", *["Aland"] * 6, *_EDGE_CASE_COUNTRIES],
    "longitude": [
        None,
        "",
        " 1.5 ",
        "\t2\n",
        "n/a",
        "12,5",
        "1.25e+01",
        "-inf",
        "181",
        "-180",
    ],
    "latitude": [None, " ", "+.5", "NaN", "Infinity", "90", "90.01", "3°", "0", "5."],
    "phone": [None, "", "000-000-000", "123456", "1" * 15 + "2", *_PHONES],
    "website_url": [
        None,
        " HTTPS://WWW.Shared.example:8/x",
        "shared.example?q",
        "http://www.example",
        "www.www.own.example#top",
        "http://http://own.example",
        "a..example",
        "own.example\n",
    ],
}
_EDGE_CASE_BODIES = [
    "",
    " \t",
    "[]",
    " [] ",
    "[ ]",
    "503",
    "null",
    "<html>Back soon</html>",
    '[{"id":"cut"},{"id":',
    '[{"id":"stray"},7]',
    '[{"id":"hole"},null]',
    '[[{"id":"nested"}]]',
    '{"message":"slow down","retry_after":30}',
    ' {"id":" solo ","ID":"x","Country":null,"tags":["a",{"id":1}],"ok":true,"score":1.5}',
    '[{},{"id":7,"name":{"a":[1,"]"]},"longitude":-97.25,"phone":false}]',
]
# JSON parsers disagree on these lines, so the tests hard-code their expected results.
TRAILING_TEXT_PAGES = [
    '[{"id":"a"}]<html>502</html>',
    '[{"id":"b"}][{"id":"c"}]',
    "[] x",
]
NUMBER_LITERALS_PAGE = '[{"id":1.10},{"id":1.1},{"id":-0,"name":[1E2, 0.50]}]'
DUPLICATE_NESTED_KEY_PAGE = '[{"id":"a","x":{"k":1,"k":2}},{"id":"b"}]'


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of ``table_name``; missing fields become null."""
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema({n: _ARROW_TYPES[dtype] for n, dtype in columns})
    )


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_df_from_columns(spark: SparkSession, **columns) -> DataFrame:
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator counting the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(dataset_path(data_dir, table_name)).to_pylist()


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table in ``SCHEMAS`` as Parquet; those missing from ``tables`` are empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            dataset_path(str(data_dir), name),
        )
    return str(data_dir)


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def make_raw_record(
    record_no: int, listing_id: str | None, fetched: float = 0, **fields
) -> dict:
    timestamps = {"fetched_at": at(fetched), "landed_at": at(fetched)}
    return {
        "record_no": record_no,
        "batch_no": 1,
        **timestamps,
        "id": listing_id,
        **fields,
    }


def landed_lines(*lines: str, file_name: str = "000-a.txt") -> list[dict]:
    metadata = {"file_name": file_name, "landed_at": at(0)}
    return [
        {**metadata, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, 1)
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    return {
        **_make_api_tables(rng),
        **_runs(rng),
        "landed_lines": _make_landed_lines(rng),
        "raw_listings": _make_raw_listings(rng),
        "listings": _listings(rng),
        "match_labels": [
            {
                "pair_id": n,
                "left_id": "hot",
                "right_id": f"id{n}",
                "same_business": label,
            }
            for n, label in enumerate([True, False, None] * 8)
        ],
        "country_names": [
            {"spelling": "aland", "country": "Aland"},
            {"spelling": "öst", "country": "a/b"},
        ],
    }


def _record(rng: random.Random) -> dict:
    record = dict.fromkeys(FIELDS) | {"id": rng.choice(_IDS)}
    # Seed about half of each id's records identically, so that not every record is a change.
    field_rng = random.Random(record["id"] or "") if rng.random() < 0.5 else rng
    return record | {
        field: field_rng.choice(values) for field, values in _FIELD_VALUES.items()
    }


def _make_page(rng: random.Random, indent: int | None = None) -> str:
    records = [_record(rng) for _ in range(rng.randint(1, 5))]
    return json.dumps(records, indent=indent, ensure_ascii=rng.random() < 0.5)


def _make_api_tables(rng: random.Random) -> dict[str, list[dict]]:
    totals = [
        "0",
        "1",
        '"200"',
        "201",
        "9000",
        "-1",
        '"many"',
        "null",
        "1.5",
        "true",
        '"1\\n"',
    ]
    bodies = [f'{{"total": {total}}}' for total in totals]
    bodies += [
        '{"Total": 5}',
        '[{"total": 5}]',
        '{"total": 5} and more',
        "<html>",
        "",
        None,
    ]
    feeds = [
        {"feed_id": n, "status": 200, "body": body} for n, body in enumerate(bodies)
    ]
    feeds += [{"feed_id": 90, "status": 500, "body": '{"total": 5}'}, {"feed_id": 91}]
    feeds += [{"feed_id": 92, "status": 200, "body": '{"total": 2}'}]

    pages = [
        {"feed_id": 92, "page": 1, "attempt": 1, "status": 200, "body": "[{},\r\n{}]"}
    ]
    for feed_id, last_page in [
        (0, 1),
        (1, 2),
        (2, 2),
        (3, 3),
        (4, 47),
        (5, 1),
        (90, 1),
        (99, 1),
    ]:
        for page in range(last_page + 1):
            for attempt in rng.choice([(1,), (1, 2), (1, 2, 3), (1, 2), (2,)]):
                body = rng.choice(
                    [
                        _make_page(rng),
                        _make_page(rng, 1),
                        rng.choice([*_EDGE_CASE_BODIES, None]),
                    ]
                )
                response = {
                    "status": rng.choice([200] * 6 + [206, 429, None]),
                    "body": body,
                    "error": rng.choice([None, f"trouble\nin attempt {attempt}"]),
                }
                pages.append(
                    {"feed_id": feed_id, "page": page, "attempt": attempt, **response}
                )
    return {"api_feeds": feeds, "api_pages": pages}


def _runs(rng: random.Random) -> dict[str, list[dict]]:
    totals = [6000, 1000, 201, 200, 0, -5, None, 400]
    runs = [
        {"run_id": n, "started_at": at(90 - n), "total": t}
        for n, t in enumerate(totals)
    ]
    request_log = [
        {
            "request_id": n,
            "run_id": rng.choice([0] * 8 + [1, 1, 2, 3, 4, 5, 6, 99]),
            "worker": rng.choice([0] * 6 + [1, 2, 3, 12]),
            "page": rng.choice([rng.randint(-1, 33), rng.randint(1, 5)]),
            "requested_at": at(
                rng.randint(0, 480) / 2 + rng.choice([0] * 9 + [3 * 86400])
            ),
            "elapsed_ms": rng.choice(
                [None, -7, 0, 500, 1000, 1500, rng.randint(1, 90_000)]
            ),
            "status": rng.choice([200] * 5 + [429, 500, None]),
        }
        for n in range(300)
    ]
    base_request = {"run_id": 1, "worker": 0, "page": 1}
    request_log += [
        {
            **base_request,
            "request_id": 900,
            "requested_at": at(-9),
            "elapsed_ms": 2**31 - 1,
        },
        {**base_request, "request_id": 901, "requested_at": at(9 * 86400)},
    ]
    return {"fetch_runs": runs, "request_log": request_log + request_log[::7]}


def _make_landed_lines(rng: random.Random) -> list[dict]:
    pages = [_make_page(rng) for _ in range(25)]
    lines = [
        {
            "file_name": rng.choice(
                ["000-a.txt", "001-b.txt", "001-B.txt", f"002-{n}.txt"]
            ),
            "line_no": n + 1,
            "landed_at": at(3600 * rng.randint(0, 3)),
            "line": line,
        }
        for n, line in enumerate(pages + pages[:5] + _EDGE_CASE_BODIES * 2)
    ]
    return [
        *lines,
        {"file_name": "blank.txt", "line_no": 1, "landed_at": at(0), "line": ""},
    ]


def _make_raw_listings(rng: random.Random) -> list[dict]:
    records = []
    for n in range(360):
        fetched = 120 + 7200 * rng.choice([*range(-3, 20), 70])
        delay = rng.choice([-0.5, 0, 7200, 86400, 86400.000001, 200_000])
        timestamps = {"fetched_at": at(fetched), "landed_at": at(fetched + delay)}
        batch_no = rng.choice([-2, -2, -2, 0, 0, 0, 3, 4, 4, 4, 9, 9])
        records.append(
            {"record_no": n, "batch_no": batch_no, **timestamps, **_record(rng)}
        )
    records.append(make_raw_record(999, None, batch_no=-7))
    return records + records[::9]


def _listings(rng: random.Random) -> list[dict]:
    ids = [
        None,
        "",
        "a",
        "A",
        "hot",
        "\U0001f37a",
        "\uffee",
        *(f"id{n}" for n in range(10, 200)),
    ]
    edge_case_points = [
        (0.0, 0.0),
        (None, 5.0),
        (float("nan"), 1.0),
        (91.0, 0.0),
        (20.0, 10.0),
    ]
    listings = []
    for listing_id in ids:
        latitude, longitude = rng.choice(
            [
                (10 + rng.gauss(0, 0.01), 20 + rng.gauss(0, 0.01)),
                (10 + rng.gauss(0, 0.05), 20 + rng.gauss(0, 0.05)),
                (rng.gauss(0, 0.005), rng.choice([-1, 1]) * (180 - rng.random() / 100)),
                (90 - rng.random() / 50, rng.uniform(-180, 180)),
                (10.0, 20.0),
                rng.choice(edge_case_points),
            ]
        )
        coordinates = {"latitude": latitude, "longitude": longitude}
        listings.append(_record(rng) | {"id": listing_id, **coordinates})
    return listings
