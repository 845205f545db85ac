"""Builders for small test exports. All names, addresses and malformed values are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from larder.sources.exports import ADDRESSES, FACTS, GAZETTEER, SOURCES, Source

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Edge cases for case folding, Unicode normalisation, UTF-16 ordering, delimiters and ID formats.
EDGE_CASE_STRINGS = [
    *(
        "",
        " ",
        "milk",
        "Milk",
        " milk ",
        "milk\N{NO-BREAK SPACE}",
        "\N{BYTE ORDER MARK}milk",
    ),
    *("caf\N{LATIN SMALL LETTER E WITH ACUTE}", "cafe\N{COMBINING ACUTE ACCENT}"),
    *("\N{GLASS OF MILK}", "\N{HALFWIDTH WHITE CIRCLE}"),
    *("a_b", "a_2024-01-01", "232", "232:Customer", "007", "null", "#tag", "x" * 1_600),
    *(
        "a,b",
        'say "cheese"',
        '"',
        '""',
        "back\\slash\\",
        '\\"',
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
        "tab\t",
        "nul\0",
    ),
]


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """A DataFrame of known size from tuples, for a schema such as 'src bigint, dst bigint'."""
    columns = dict(column.split() for column in schema.split(", "))
    return spark.createDataFrame(
        _to_arrow_table(columns, [dict(zip(columns, row)) for row in rows]), schema
    )


def make_fact(
    customer: int | None,
    product: str | None = "milk",
    day: int | None = 1,
    hour: int = 0,
    **overrides,
) -> dict:
    """Build a purchase record dated `day` of January 2024, with an arrival time of `hour` on January 1."""
    return {
        "customer_id": customer,
        "product_name": product,
        "purchase_date": day and date(2024, 1, day),
        "arrived_at": datetime(2024, 1, 1, hour),
        **overrides,
    }


def make_resale(seller: int, buyer: int, day: int = 1) -> dict:
    return make_fact(
        seller, None, buying_customer_id=buyer, selling_date=date(2024, 1, day)
    )


def place(
    location: int | None, latitude: float | None = 0.0, longitude: float | None = 0.0
) -> dict:
    return {
        "location_id": location,
        "latitude": latitude,
        "longitude": longitude,
        "arrived_at": datetime(2024, 1, 1),
    }


def make_address(customer: int | None, location: int | None) -> dict:
    return {"customer_id": customer, "location_id": location}


def write_file(path: Path, source: Source, rows: Sequence[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(source.columns, rows), path)


def write_exports(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all exports from rows keyed by file name. Omitted exports are empty and omitted columns are null."""
    sources_by_name = {source.name: source for source in SOURCES}
    sources_by_name |= {
        f"{source.name}_next": source for source in (FACTS, GAZETTEER, ADDRESSES)
    }
    for name, source in sources_by_name.items():
        write_file(folder / f"{name}.parquet", source, tables.get(name, []))
    return str(folder)


def write_edge_case_exports(folder: Path, seed: int = 1) -> str:
    """Write exports with nulls, ties, duplicates, extreme values and skewed customer, product and location keys."""
    rng = random.Random(seed)
    customers = [
        None,
        0,
        -1,
        232,
        233,
        2**40,
        2**63 - 1,
        -(2**63),
        *range(1, 25),
    ] + [7] * 16
    buyers = [*customers, 900, 901, 902]
    locations = [None, -5, 2**62, *range(1, 30)]
    strings = [None, *EDGE_CASE_STRINGS]
    doubles = [None, math.nan, math.inf, -math.inf, 0.0, -1.5, 20.0, 99.5, 100.0, 250.0]
    dates = [
        None,
        date(1, 1, 1),
        date(9999, 12, 31),
        date(2025, 1, 1),
        *(date(2024, month, 1) for month in (1, 9, 10)),
    ]
    timestamps = [
        datetime(2024, 1, 8, 23, 59),
        datetime(2024, 1, 9),
        datetime(2024, 10, 2),
        datetime(1500, 1, 1),
    ]
    latitudes = [
        None,
        math.nan,
        91.0,
        90.0,
        -90.0,
        89.999,
        0.0,
        0.0,
        0.005,
        0.012,
        48.2,
        48.205,
    ]
    longitudes = [None, math.inf, 180.0, -180.0, 179.997, -179.998, 0.0, 0.007, 16.37]
    values_by_type = {
        "string": strings,
        "double": doubles,
        "date": dates,
        "int": [None, -1, 3, 6],
        "timestamp_ntz": timestamps,
    }
    values_by_column = {
        "customer_id": customers,
        "product_name": strings + ["milk"] * 15,
        "product_in_avg_expiry_file": [None, "", "dairy", "Dairy"],
        "buying_customer_id": buyers + [None] * 250,
        "location_id": locations,
        "country_code": [None, "AT", "at"],
        "admin_code1": [None, "", "01"],
        "latitude": latitudes,
        "longitude": longitudes,
    }

    def generate_rows(source: Source, count: int, **overrides: Sequence) -> list[dict]:
        pools = {
            name: (values_by_column | overrides).get(name) or values_by_type[dtype]
            for name, dtype in source.columns.items()
        }
        rows = [
            {name: rng.choice(pool) for name, pool in pools.items()}
            for _ in range(count)
        ]
        return rows + rng.choices(rows, k=count // 8)

    def generate_requests(count: int) -> list[dict]:
        pairs = [[rng.choice([*buyers, 999]) for _ in range(2)] for _ in range(count)]
        return [
            {"request_id": i, "customer_id_1": id_1, "customer_id_2": id_2}
            for i, (id_1, id_2) in enumerate(pairs)
        ]

    address_values = {
        "customer_id": [*buyers, 999],
        "location_id": [*locations, 999] + [3] * 16,
    }
    return write_exports(
        folder,
        pricing_facts=generate_rows(FACTS, 320),
        pricing_facts_next=generate_rows(FACTS, 120, customer_id=[*buyers, 999]),
        locations=generate_rows(GAZETTEER, 70),
        locations_next=generate_rows(GAZETTEER, 30, location_id=[*locations, 999]),
        customer_locations=generate_rows(ADDRESSES, 100, **address_values),
        customer_locations_next=generate_rows(ADDRESSES, 40, **address_values),
        pair_requests=generate_requests(80),
        path_requests=generate_requests(40),
    )


def _to_arrow_table(columns: Mapping[str, str], rows: Sequence[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )
