"""Synthetic edge-case test data: nulls, NaN, malformed values, duplicates, ties and hot keys."""

from __future__ import annotations

import csv
import json
import random
from datetime import timedelta
from math import nan

import pyarrow.parquet as pq

from staylake import schemas
from staylake.sources.catalog import TABLE_SCHEMAS
from tests.builders import make_arrow_table, make_csv_text, day, to_nested_document

HOT_KEY = 7
VALUES = {
    "name": [
        "Loft",
        "loft",
        "Lofts!",
        "Löft 🌿",
        'Big, "top"\nfloor',
        "a\\b",
        "",
        "nan",
        "Cabin",
    ],
    "host_name": ["Alex", "Alex", "Alex ", "Sam", "Zoë", "Zoë", "nan"],
    "neighbourhood": ["Downtown", "Downtown", "downtown", "00123", "Côte", "nan"],
    "latitude": [40.1, 40.1, 40.1, 40.11, 40.12, 40.14, 0.0, -0.01, 90.0, 91.0, nan],
    "longitude": [-73.1, -73.1, -73.1, -73.11, -73.12, 0.0, 180.0, -180.0, nan],
    "room_type": ["Entire home/apt"] * 3
    + ["Private room", "private room ", "Hotel room", "nan"],
    "price": [
        "300",
        "300.0",
        "301",
        " 120 ",
        "1e3",
        ".5",
        "75.",
        "-4",
        "$90",
        "12d",
        "inf",
        "1e99",
    ],
    "minimum_nights": [1, 2, 2, 7, 8, 0, 99999999],
    "number_of_reviews": [0, 0, 0, 5, 120, 120],
    "last_review": [
        "2020-02-29",
        "2022-02-30",
        "2022-7-4",
        "0000-01-01",
        "2023-01-05\n",
        "",
    ],
    "reviews_per_month": [0.0, 0.25, 1.5, nan],
    "calculated_host_listings_count": [1, 1, 2, 40],
    "availability_365": [0, 0, 365, 365, 1, 400, -1],
    "number_of_reviews_ltm": [0, 0, 3],
    "city": ["Northport"] * 4 + ["Southbay", "northport", "nan"],
}
PRICES = [
    90.0,
    100.0,
    100.0,
    110.0,
    120.0,
    300.0,
    301.0,
    450.5,
    0.0,
    -4.0,
    1e9,
    nan,
    None,
]


def write_tables(data_dir, tables):
    """Write every table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def generate_edge_case_tables(seed=0, size=300):
    rng = random.Random(seed)

    def skewed_key(n_keys):
        return HOT_KEY if rng.random() < 1 / 3 else rng.randrange(n_keys)

    def make_listing(null_rate=0.04):
        row = {name: rng.choice(values) for name, values in VALUES.items()}
        row |= {"id": skewed_key(size // 2), "host_id": skewed_key(size // 6)}
        return {
            name: None if rng.random() < null_rate else value
            for name, value in row.items()
        }

    def add_duplicates(rows):
        rows += [rows[0]] * (len(rows) // 4) + rng.sample(rows, len(rows) // 10)
        return rng.sample(rows, len(rows))

    def add_row_ids(rows, id_column):
        return rng.sample(
            [row | {id_column: 3 * n} for n, row in enumerate(rows)], len(rows)
        )

    def make_record():
        exported_at = day(1) + timedelta(
            hours=rng.randrange(90), microseconds=rng.randrange(2)
        )
        return make_listing() | {
            "exported_at": exported_at if rng.random() > 0.04 else None
        }

    def make_document():
        null_subdocs = {
            name: None for name in schemas.SUB_DOCUMENTS if rng.random() < 0.04
        }
        return to_nested_document(
            make_listing()
            | {"id": skewed_key(size // 2), "price": rng.choice(PRICES)}
            | null_subdocs
        )

    def make_fact_row():
        return make_listing() | {
            "accommodation_id": rng.choice(
                [str(skewed_key(size))] * 20 + ["007", "x1", "1" * 19]
            ),
            "price": rng.choice(PRICES),
            **{
                name: skewed_key(size // 3)
                for name in ("host_id", "location_id", "review_id")
            },
            **{
                name: rng.choice(VALUES[name])
                for name in ("minimum_nights", "availability_365")
            },
        }

    def make_dimension_rows(key_column, *required_columns):
        return [
            make_listing()
            | {
                key_column: n,
                **{column: rng.choice(VALUES[column]) for column in required_columns},
            }
            for n in range(size // 3 + 10)
            if n % 9
        ]

    def make_csv_export(file_number):
        rows = [
            make_listing(null_rate=0) | {"id": 1000 * file_number + n}
            for n in range(rng.randrange(12))
        ]
        for row in rows:
            row["minimum_nights"] = rng.choice([1, "2.0", "1.9", " 3 ", "1e1"])
        bad_values = [
            {"host_id": 2**31},
            {"id": "x"},
            {"id": HOT_KEY},
            {"id": 1001},
            {"latitude": "12d"},
        ]
        bad_values += [
            {"number_of_reviews_ltm": ""},
            {"number_of_reviews": "9" * 19},
            {"id": "NA"},
        ]
        if rows and file_number % 2:
            rows[-1] |= bad_values[file_number // 2 % len(bad_values)]
        columns = rng.sample([*schemas.LISTING_COLUMNS, "licence"], 18)
        if file_number % 3 == 0:
            columns[columns.index("id")] = "accommodation_id"
        return make_csv_text(
            *rows,
            columns=columns,
            lineterminator=rng.choice(["\n", "\r\n", "\n\n"]),
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )

    def make_same_location_record(index):
        name = rng.choice(["Flat ", "FLAT ", "Flät🌿"]) + str(rng.randrange(10**4))
        shared_fields = {"host_id": HOT_KEY, "latitude": 40.1, "longitude": -73.1}
        return make_record() | shared_fields | {"id": size + index, "name": name}

    raw_records = [make_record() for _ in range(size)] + [
        make_same_location_record(n) for n in range(size // 8)
    ]
    contents = [make_csv_export(file_number) for file_number in range(1, 25)]
    contents += [
        make_csv_text(
            *(make_listing(null_rate=0) | {"id": 10**17 + n} for n in range(60))
        )
    ]
    contents += [
        None,
        None,
        "",
        contents[1],
        contents[1],
        contents[3][:-30],
        "id,name\n1,x\n",
    ]
    contents += [
        make_csv_text({"id": 55}, {"id": 56}).replace("Garden flat", '55" TV and ""')
    ]
    json_lines = [json.dumps(make_document()) for _ in range(size // 5)]
    json_lines += [
        None,
        "",
        "[1]",
        json_lines[0][:-1],
        '{"id": "7", "name": 3, "host": [], "price": 2}',
    ]
    tables = {
        "listing_rows": add_row_ids(add_duplicates(raw_records), "src_order"),
        "listing_docs": add_row_ids(
            add_duplicates([make_document() for _ in range(size)]), "doc_no"
        ),
        "listing_files": add_row_ids(
            [
                {"file_name": "a.csv", "arrived_at": day(1), "content": text}
                for text in contents
            ],
            "file_id",
        ),
        "doc_dump": add_row_ids([{"body": line} for line in json_lines], "line_no"),
        "fact_accommodation": add_duplicates([make_fact_row() for _ in range(size)]),
        "dim_host": make_dimension_rows("host_id", "calculated_host_listings_count"),
        "dim_location": make_dimension_rows("location_id"),
        "dim_reviews": make_dimension_rows(
            "review_id", "number_of_reviews", "number_of_reviews_ltm"
        ),
    }
    return tables | {"export_deliveries": tables["listing_files"]}
