"""Small input tables covering edge cases. All rows, valid or malformed, are synthetic."""

import json
import random
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import at
from tripmill.sources.schemas import (
    FHV_SCHEMA,
    FHVHV_SCHEMA,
    GREEN_SCHEMA,
    TABLE_SCHEMAS,
    YELLOW_SCHEMA,
)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

LOOKUPS = {
    "taxi_zone_lookup": [
        (1, "North", "Quillon Basin", "Core"),
        (2, "North", "Quillon Basin", "Core"),
        (3, "South", 'The "Loop", Côte', " padded "),
        (4, None, None, None),
        (5, "N/A", "NA", ""),
        (6, "South", "Varrow Heights", "line\nbreak"),
        (7, "Island", "No trips \\", "Outer"),
    ],
    "payment_type_lookup": [(0, "Not stated"), (1, "Card"), (2, None)],
    "payment_lookup": [(0, "quoted"), (1, "card"), (2, "unknown")],
}

# Covers window boundaries, sub-second differences, a DST gap in some time zones, and out-of-range years.
TRIP_TIMES = [
    None,
    *map(
        at,
        [
            "1969-12-31 23:59:59.5",
            "2019-01-01",
            "2019-01-31 23:59:59.999999",
            "2019-02-01",
        ],
    ),
    *map(
        at, ["2019-03-10 02:30:00.25", "2019-03-10 02:30:00.75", "2019-10-05 10:00:59"]
    ),
    *map(at, ["2020-01-15 08:00", "2020-03-01", "2020-03-15 23:59:59.5", "2020-03-16"]),
    *map(at, ["2020-10-05 10:00:59", "2020-12-03 23:00", "2020-12-31 23:50"]),
]
EXTRACT_TIMES = [
    None,
    *map(
        at,
        [
            "2021-12-31 23:59:59",
            "2022-01-01",
            "2022-01-01 00:00:00.5",
            "2022-02-10 11:59:59",
        ],
    ),
    *map(at, ["2022-02-10 12:00", "2022-02-14 23:59:59", "2022-02-15", "2022-03-01"]),
    *map(at, ["2022-03-05", "2022-03-13 02:30", "2022-04-01"]),
]
FETCH_TIMES = [
    *map(at, ["2022-02-03 06:00:41.25", "2022-03-13 02:15", "2022-04-01", "2022-05-02"])
]
DURATIONS_SECONDS = [
    None,
    -61,
    0,
    1,
    59.5,
    60,
    600,
    600,
    1800,
    1801,
    10800.5,
    86400,
    86401,
]
AMOUNTS = [None, -12.5, -0.0, 0.0, 0.125, 0.3, 2.5, 12.5, 12.5, 99999.99]
LOCATIONS = [None, 1, 1, 2, 3, 4, 5, 6, 999]
BASES = [
    None,
    "",
    " ",
    "B00007",
    "b00007 ",
    " B00001",
    "B04096",
    "B00002",
    "№ 12",
    "ßase",
    "B1X",
]
FILE_MONTHS = [date(2019, 1, 1), date(2019, 10, 1), date(2020, 6, 1), date(2020, 12, 1)]


def write_edge_case_tables(output_dir) -> str:
    choice = random.Random(7).choice
    tables = {
        "yellow_tripdata": _with_duplicates(
            [_make_monthly_trip(choice, "tpep") for _ in range(900)]
        ),
        "green_tripdata": _with_duplicates(
            [_make_monthly_trip(choice, "lpep") for _ in range(700)]
        ),
        "fhv_tripdata": _with_duplicates(
            [_make_for_hire_trip(choice, [None, "1", ""]) for _ in range(200)]
        ),
        "fhvhv_tripdata": _with_duplicates(
            [_make_for_hire_trip(choice, [None, 0, 1]) for _ in range(400)]
        ),
        "trip_extracts": _with_duplicates(
            [_make_extract_trip(choice) for _ in range(2500)]
        ),
    }
    trip_tables = {
        name: [
            [record.get(column) for column in TABLE_SCHEMAS[name]] for record in records
        ]
        for name, records in tables.items()
    }
    landing_tables = {
        "trip_fetches": _make_fetches(),
        "trip_csv_lines": _make_csv_lines(),
        "trip_api_pages": _make_api_pages(),
        "book_responses": _make_book_responses(),
    }
    return _write(output_dir, LOOKUPS | trip_tables | landing_tables)


def write_empty_tables(output_dir) -> str:
    return _write(output_dir, {name: LOOKUPS.get(name, []) for name in TABLE_SCHEMAS})


def _write(output_dir, tables) -> str:
    for name, rows in tables.items():
        schema = pa.schema(
            (column, ARROW_TYPES[dtype])
            for column, dtype in TABLE_SCHEMAS[name].items()
        )
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _with_duplicates(records):
    """Add exact duplicates, duplicates that differ only in a low-priority tiebreaker, and reversals."""
    tip_variants = [record | {"tip_amount": 7.0} for record in records[20:80]]
    reversals = [
        r | {"total_amount": -(r.get("total_amount") or 0)} for r in records[:60]
    ]
    return records + records[:40] + tip_variants + reversals + reversals[30:50]


def _add_seconds(timestamp, seconds):
    return (
        None
        if timestamp is None or seconds is None
        else timestamp + timedelta(seconds=seconds)
    )


def _make_metered_trip(choice, prefix, pickup):
    return {
        name: choice(AMOUNTS)
        for name, dtype in YELLOW_SCHEMA.items()
        if dtype == "double"
    } | {
        "vendorid": choice([None, 1, 1, 2, 4, 5]),
        f"{prefix}_pickup_datetime": pickup,
        f"{prefix}_dropoff_datetime": _add_seconds(pickup, choice(DURATIONS_SECONDS)),
        "passenger_count": choice([None, 0, 1, 6]),
        "ratecodeid": choice([None, 1, 1, 99]),
        "store_and_fwd_flag": choice([None, "N", "n", "Y "]),
        "pulocationid": choice(LOCATIONS),
        "dolocationid": choice(LOCATIONS),
        "payment_type": choice([None, 0, 1, 1, 2, 9]),
        "ehail_fee": choice([None, "n/a", "", " 1.95 ", "-0.0625", "9" * 20]),
        "trip_type": choice([None, 1, 2]),
    }


def _make_monthly_trip(choice, prefix):
    month = choice(FILE_MONTHS)
    # Later files include a newer pickup within the same second as the latest pickup in the 2019 files.
    pickup = choice(TRIP_TIMES[:6] if month.year == 2019 else TRIP_TIMES)
    return _make_metered_trip(choice, prefix, pickup) | {"source_month": month}


def _make_extract_trip(choice):
    pickup = choice(EXTRACT_TIMES)
    return _make_metered_trip(choice, "tpep", pickup) | {
        "passenger_count": choice([None, -1.0, 0.5, 1.0, 1.5, 2.5]),
        "taxi_type": choice(["yellow", "green"]),
        "pickup_datetime": choice([pickup] * 8 + [None, choice(EXTRACT_TIMES)]),
        "extracted_at": choice(FETCH_TIMES),
    }


def _make_for_hire_trip(choice, shared_ride_flags):
    pickup = _add_seconds(
        choice(TRIP_TIMES + [at("2041-11-17")]), choice([0, 0, 600, 1800, 3600, 5401])
    )
    return {
        "hvfhs_license_num": choice([None, "HV0003", "HV0003", "hv0003", "HV0005"]),
        "dispatching_base_num": choice(BASES),
        "affiliated_base_number": choice([None] * 8 + ["b00007", "B00003", ""]),
        "pickup_datetime": pickup,
        "dropoff_datetime": _add_seconds(pickup, choice(DURATIONS_SECONDS)),
        "pulocationid": choice(LOCATIONS),
        "dolocationid": choice(LOCATIONS),
        "sr_flag": choice(shared_ride_flags),
        "source_month": choice([*FILE_MONTHS, date(2021, 1, 1)]),
    }


def _make_fetches():
    """Build a fetch log covering a file fetched three times, an empty fetch, a tie and orphaned extract rows."""
    january = date(2022, 1, 1)
    february = date(2022, 2, 1)
    fetches = [
        *(("yellow", january, fetched_at) for fetched_at in FETCH_TIMES[2::-1]),
        ("yellow", february, FETCH_TIMES[2]),
        ("green", january, FETCH_TIMES[0]),
        ("green", january, at("2022-06-01")),
        ("../odd +type", january, FETCH_TIMES[0]),
    ]
    return [(fetch_id, *fetch) for fetch_id, fetch in enumerate(fetches)]


def _make_csv_lines():
    rng = random.Random(11)
    valid_values = {
        "timestamp_ntz": ["2019-03-10 02:30:00", "2020-02-29 23:59:59", ""],
        "bigint": ["1", "-2", "007", ""],
        "int": ["1", "0", ""],
        "double": ["1", "-0.5", "12.50", ""],
        "string": ["N", "Y ", " ", '"q', "№ 7", "#", ""],
    }
    malformed_values = [
        "1.0",
        "1e3",
        " 1",
        "+1",
        "1.",
        "NaN",
        "#ERR",
        "١٢",
        "9" * 19,
        "1" * 19,
        "3" * 10,
    ]
    malformed_values += [
        "2019-02-29 10:00:00",
        "2019-1-1 10:00:00",
        "2019-01-01",
        "2019-01-01 24:00:00",
    ]

    def make_file_lines(schema, header_case=str):
        header = header_case(",".join(schema))
        lines = []
        for row_index in range(60):
            fields = [rng.choice(valid_values[dtype]) for dtype in schema.values()]
            if row_index >= 45:
                fields[rng.randrange(len(fields))] = rng.choice(malformed_values)
            lines.append(",".join(fields))
        return [header, *lines, lines[0], "", " ", "1,2", lines[1] + ",surplus"]

    truncated_schema = dict(list(YELLOW_SCHEMA.items())[:-1])
    files = [
        ("yellow", date(2019, 1, 1), make_file_lines(truncated_schema, str.upper)),
        (
            "yellow",
            date(2019, 4, 1),
            make_file_lines(dict(reversed(YELLOW_SCHEMA.items()))),
        ),
        ("yellow", date(2019, 4, 1), make_file_lines(truncated_schema)),
        ("yellow", date(2019, 5, 1), make_file_lines(truncated_schema)[:30]),
        (
            "yellow",
            date(2020, 1, 1),
            [*make_file_lines(YELLOW_SCHEMA), ",".join(YELLOW_SCHEMA)],
        ),
        (
            "yellow",
            date(2021, 2, 1),
            make_file_lines(YELLOW_SCHEMA | {"Airport_fee": "double"}),
        ),
        ("green", date(2020, 1, 1), make_file_lines(GREEN_SCHEMA, str.title)),
        ("green", date(2020, 4, 1), [",".join(GREEN_SCHEMA)]),
        ("fhv", date(2019, 2, 1), make_file_lines(FHV_SCHEMA)),
        ("fhvhv", date(2021, 1, 1), make_file_lines(FHVHV_SCHEMA)),
        (
            "fhvhv",
            date(2021, 1, 1),
            [*make_file_lines(FHVHV_SCHEMA), ",".join(FHVHV_SCHEMA)],
        ),
    ]
    return [
        (file_id, taxi_type, month, line_no, line)
        for file_id, (taxi_type, month, lines) in enumerate(files)
        for line_no, line in enumerate(lines)
    ]


def _make_api_pages():
    trip = {
        "vendor_name": " Ünï ",
        "Trip_Pickup_DateTime": "2019-03-10 02:30:00",
        "Trip_Dropoff_DateTime": "2019-02-30 10:00:00",
        "Passenger_Count": "2",
        "Payment_Type": " CASH ",
        "Fare_Amt": "12.5",
        "Tip_Amt": -0.125,
        "Total_Amt": 1e21,
    }
    partial_trip = {
        "Passenger_Count": 3.0,
        "Payment_Type": "",
        "Tip_Amt": "n/a",
        "surcharge": True,
    }
    page = json.dumps(
        [trip, trip, partial_trip, {"Passenger_Count": 1.5, "Fare_Amt": "NaN"}, None, 7]
    )
    pulls = [
        [
            (1, 200, page),
            (2, 429, "{}"),
            (2, 200, page),
            (3, 200, " [ ] "),
            (4, 200, page),
        ],
        [
            (1, 200, page[:-9]),
            (1, 200, json.dumps([partial_trip])),
            (1, 500, None),
            (3, 200, page),
        ],
        [
            (1, 200, page),
            (2, 200, page),
            (2, 200, page[:-1]),
            (3, 200, "[]"),
            (3, 200, "[]"),
        ],
        [(1, 503, None)],
        [(0, 200, page), (2, 200, page)],
        [(-1, 200, "[]"), (1, 200, page), (2, 200, None)],
        *(
            [(1, 200, text)]
            for text in ["", "null", json.dumps(trip), page + "]", "[1],[2]"]
        ),
        [(1, 200, "[{'Fare_Amt': 1}]")],
        [
            (1, 200, json.dumps([trip, None, {}, partial_trip])),
            (2, 200, json.dumps([[trip], "", trip])),
        ],
    ]
    responses = [
        (pull_id, *response)
        for pull_id, pages in enumerate(pulls)
        for response in pages
    ]
    return [
        (response_id, pull_id, page_no, status, at("2024-01-01"), payload)
        for response_id, (pull_id, page_no, status, payload) in enumerate(responses)
    ]


def _make_book_responses():
    author = {"name": "Ann", "url": "authors/1"}
    book = {
        "key": "/books/1",
        "title": 'A "quoted"\ttitle 📚',
        "subtitle": None,
        "number_of_pages": 120,
        "cover": {"small": "s.jpg"},
        "authors": [author, author, {"name": "No address"}],
        "subjects": [
            {"name": " ÉTÉ "},
            {"name": "été"},
            {"name": " "},
            {"url": "subjects/9"},
        ],
        "publishers": [],
        "identifiers": {"isbn_13": ["1", "1"], "shelf_code": None},
        "ebooks": [
            {"formats": {"text": {"url": "read/1"}}, "loans": [{"days": 3}, {}]}
        ],
    }
    updated_book = book | {
        "number_of_pages": "120",
        "authors": [{"url": "authors/2"}],
        "rare": True,
    }
    minimal_book = {
        "number_of_pages": 10.5,
        "subjects": [{"name": "Été"}, {"name": "Maps"}],
    }
    payloads = [
        (
            "2024-01-02",
            json.dumps(
                {"ISBN:1": book, "ISBN:2": None, "ISBN:3": {}, "ISBN:4": minimal_book}
            ),
        ),
        (
            "2024-01-02",
            json.dumps({"ISBN:1": updated_book, "ISBN:5": book}, ensure_ascii=False),
        ),
        (
            "2024-01-01",
            json.dumps(
                {"ISBN:1": minimal_book, "ISBN:6": json.dumps(book), "ISBN:7": [book]}
            ),
        ),
        ("2024-01-03", json.dumps({"ISBN:5": None})),
        ("2024-01-03", '{"ISBN:8": {"title": "old"}, "ISBN:8": {"title": "new"}}'),
        ("2024-01-03", '{"ISBN:9": {"title": "gone"}, "ISBN:9": null}'),
        ("2024-01-04", json.dumps({"ISBN:1": book})[:-1]),
        ("2024-01-04", json.dumps({"ISBN:1": book}) + " trailing"),
        *(
            ("2024-01-04", text)
            for text in [None, "", "{}", "null", json.dumps([book])]
        ),
    ]
    return [
        (response_id, at(day), payload)
        for response_id, (day, payload) in enumerate(payloads)
    ]
