"""Generate small retail tables that are far dirtier than real data. All names, addresses and malformed files are synthetic.

Values are sampled from short lists to produce duplicate ids, tied timestamps, timestamps on batch boundaries and key skew.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.sources.retail import ALL_TABLES
from tillhouse.specs import TableSpec

TEXTS = [
    None,
    "",
    " ",
    "Ana",
    " Ana",
    "Ana ",
    "ana",
    "\tAna",
    "Ana ",
    "Zoë",
    "Zoë",
    "\U0001f600",
    "Ａ",
]
TEXTS += [
    "NA",
    "null",
    'say "hi"',
    '"',
    '""',
    "a,b",
    "two\nlines",
    "cr\rlf\r\n",
    "back\\slash\\",
    "#1",
    "é" * 260,
]
TEXTS += [
    "nul\0byte",
    "\x01\x1a\x7f",
    "\N{BYTE ORDER MARK}marked",
    "_x0041_",
    "<a&b>",
    "next\x85line\u2028",
]
CITIES = [
    None,
    "",
    "Avon",
    "Avon",
    "Avon",
    "avon",
    "Avon ",
    "Brée",
    "Cole, East",
    "_x0041_\0<\r>",
]
EMAILS = [
    None,
    "",
    "no-at-sign",
    "none@till.example",
    " NONE@till.example",
    "ÉA@mail.test",
    "éa@mail.test",
]
EMAILS += [
    f"{pad}{name}{n}@mail.test"
    for n in range(25)
    for pad, name in (("", "box"), (" ", "BOX"))
]
VALID_DATES = [
    "2024-02-29",
    "2025-01-31",
    "2025-06-30",
    "2025-07-01",
    "2025-07-05",
    "2025-10-26",
    "2025-12-31",
]
DATES = VALID_DATES * 8 + [
    None,
    "",
    "2025",
    "2025-02-29",
    "2025-1-05",
    " 2025-01-05",
    "2025-01-05\n",
    "0000-01-01",
]
DATES += [
    "2025-01-05T10:00",
    "01/02/2025",
    "13/02/2025",
    "02/13/2025",
    "03/03/2025",
    "31/04/2025",
    "1/2/2025",
]
DATES += ["2026-01-01", "1999-12-31", "1582-10-10", "２０２５-01-05"]
NUMERIC_STRINGS = ["1", "2.50", "19.99", "19.99", "120", "7.125"] * 5
NUMERIC_STRINGS += [
    None,
    "",
    " ",
    "0",
    "-0.001",
    "0.005",
    "-3.20",
    " 4.5 ",
    "+8",
    ".5",
    "5.",
    "1e2",
    "15E-1",
]
NUMERIC_STRINGS += [
    "1e",
    ".",
    "NaN",
    "Infinity",
    "1,200.00",
    "$5",
    "\t5",
    "5\n",
    "1d",
    "0x10",
]
NUMERIC_STRINGS += [
    "99999999.99",
    "99999999.995",
    "999999999999.99",
    "999999999999.995",
    "1e30",
    "١٢",
    "1_0",
]
QUANTITY_STRINGS = ["1", "2", "3"] * 8
QUANTITY_STRINGS += [
    None,
    "",
    "0",
    "-2",
    " 4 ",
    "+5",
    "007",
    "2.0",
    "two",
    "2147483647",
    "2147483648",
    "\t1",
]
STATUSES = ["Completed"] * 6 + [
    "Pending",
    "Cancelled",
    "completed",
    "Completed ",
    None,
    "x" * 51,
]
AMOUNTS = [
    Decimal(text) for text in ("10.00", "10.00", "25.50", "0.01", "99999999.99")
] * 3
AMOUNTS += [None, Decimal("0.00"), Decimal("-1.00")]
QUANTITIES = [1, 1, 2, 3] * 4 + [None, 0, -1, 2**31 - 1]
# Midnight batch boundaries, the second before each, and local times that fall in a DST gap in some time zones.
TIMESTAMPS = [
    datetime(2025, month, 1) + timedelta(seconds=s)
    for month in (1, 7, 10)
    for s in (-1, 0, 1, 3600, 86_399)
]
TIMESTAMPS += [
    datetime(2026, 1, day) + timedelta(seconds=s) for day in (5, 6, 7) for s in (-1, 0)
]
TIMESTAMPS += [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 3, 10),
    datetime(2025, 7, 1, 0, 0, 0, 500),
]
TIMESTAMPS += [
    datetime(1500, 3, 1),
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(9999, 12, 30),
]

HEADERS = [["OrderId", "CustomerId", "OrderDate", "Amount", "City"]] * 6 + [
    ["City", "Amount", "Remark", "OrderId", "CustomerId"],
    ["Order Id", "CUSTOMER_ID", "order-date", " Amount", "Cité"],
    ["OrderId", "CustomerId", "Customer Id", "OrderDate", "Amount"],
    ["OrderId", "OrderDate", "Amount", "", "a,b", "A B", "ab"],
    ["OrderId", "Amount", "Amount"],
    ["OrderId"],
]
MALFORMED_CSV = [
    b"",
    b"\n\r\n",
    b"\xef\xbb\xbf",
    b"OrderId,Amount\n1,\xff\n",
    b'OrderId,Amount\n1,"2\n',
]
MALFORMED_CSV += [
    b'OrderId,Amount\n1,2"3\n',
    b'OrderId,Amount\n"1"x,2\n',
    b"OrderId,Amount\r1,2\r",
]
MALFORMED_CSV += [
    "OrderId,Amount\n1,2\n".encode(encoding) for encoding in ("utf-16", "utf-16-le")
]
EDGE_CASE_JSON = [b"", b" ", b"\r", b"[]", b"5", b"null", b"{}"]
EDGE_CASE_JSON += [b'{"OrderId": 1', b'{"OrderId": 1} x', b"{},{}", b"{}{}", b"{}]"]
EDGE_CASE_JSON += [
    b"{'OrderId': 1}",
    b'{"Amount": NaN}',
    b'{"OrderId": 01}',
    b'{"City": "\xff"}',
    b'[{"OrderId": 1}]',
]
EDGE_CASE_JSON += [
    b' {"OrderId": 1, "OrderId": 2}\r',
    b'{"Amount": 1.005e0, "OrderId": 1.0}',
]
EDGE_CASE_JSON += [
    b'{"orderid": 3, "_seal": "x"}',
    b'{"Amount": 0.00499999999999999999999999999999999999999999}',
]
EDGE_CASE_JSON += [b'{"City": "a\\u00e9\\n", "Till": {"City": 1}}']

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    **{
        f"decimal({precision},2)": pa.decimal128(precision, 2)
        for precision in (10, 12, 14)
    },
}


def make_arrow_table(spec: TableSpec, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.data_type]) for field in spec.fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(spec.columns, row, strict=True)) for row in rows], schema
    )


def _write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    for spec in ALL_TABLES:
        pq.write_table(
            make_arrow_table(spec, tables.get(spec.name, [])),
            folder / f"{spec.name}.parquet",
        )
    return str(folder)


def write_empty_tables(folder: Path) -> str:
    return _write_tables(folder, {})


def _generate_csv_file(rng: random.Random) -> bytes:
    header = rng.choice(HEADERS)
    buffer = io.StringIO()
    ids = [str(n) for n in range(120)] + [
        "",
        "NA",
        " 7 ",
        "1.0",
        "9223372036854775807",
        "9223372036854775808",
    ] * 3
    value_pools = {
        "OrderId": ids,
        "CustomerId": ids,
        "OrderDate": DATES,
        "Amount": NUMERIC_STRINGS,
    }
    line_ending = rng.choice(["\n", "\r\n"])
    writer = csv.writer(
        buffer,
        lineterminator=line_ending,
        quoting=rng.choice([csv.QUOTE_MINIMAL] * 3 + [csv.QUOTE_ALL]),
    )
    buffer.write(rng.choice(["", "", "\N{BYTE ORDER MARK}", line_ending]))
    writer.writerow(header)
    for _ in range(rng.choice([0, 1, 8, 15])):
        record = [rng.choice(value_pools.get(column, TEXTS)) or "" for column in header]
        writer.writerow(rng.choice([record] * 10 + [record[1:], [*record, "more"], []]))
    return buffer.getvalue().removesuffix(rng.choice(["", line_ending])).encode()


def _generate_json_file(rng: random.Random) -> bytes:
    ids = [
        1,
        2,
        -3,
        "4",
        "+5",
        " 6",
        None,
        "NA",
        2**63 - 1,
        2**63,
        1.5,
        True,
        [1],
        {"a": 1},
    ]
    value_pools = {"OrderId": ids, "CustomerId": ids, "OrderDate": [*DATES, 20250101]}
    value_pools |= {"Amount": [*NUMERIC_STRINGS, 7, 2.345, 1e30, False]}
    value_pools |= {"City": [*TEXTS, 5, ["x"]], "Till": [{"lane": [1, {"OrderId": 9}]}]}
    records = (
        {
            key: rng.choice(pool)
            for key, pool in value_pools.items()
            if rng.random() < 0.9
        }
        for _ in range(20)
    )
    lines = [
        json.dumps(record, ensure_ascii=rng.random() < 0.5).encode()
        for record in records
    ] + EDGE_CASE_JSON
    return b"\n".join(rng.sample(lines, len(lines)))


def _generate_lake_objects(rng: random.Random) -> list[tuple]:
    bodies = [(".csv", _generate_csv_file(rng)) for _ in range(70)] + [
        (".csv", body) for body in MALFORMED_CSV
    ]
    bodies += [(".json", _generate_json_file(rng)) for _ in range(6)]
    bodies += [(".json", b""), (".CSV", b"OrderId\n1\n"), (".txt", b"\0")]
    objects = []
    for index, (suffix, body) in enumerate(bodies):
        day = date(2025, 12, 21) + timedelta(days=rng.randrange(12))
        delay = timedelta(hours=25, seconds=rng.choice([-4000, -1, -1, 0, 9000]))
        modified_at = datetime(day.year, day.month, day.day) + delay
        objects.append(
            (
                f"raw/sales/{rng.choice(['a', 'a', 'b', 'é %'])}/{day}/_f{index}{suffix}",
                modified_at,
                body,
            )
        )
    edge_case_keys = ["raw/sales/", "raw/sales/a/", "raw/sales"]
    edge_case_keys += ["raw/sales_old/a.csv", "RAW/sales/a.csv", "old/raw/sales/a.csv"]
    edge_case_keys += [
        f"raw/sales/{subpath}.csv"
        for subpath in ("top", "/2025-12-22/x", "c/2025-02-30/x", "d/2025-12-22/y/x")
    ]
    edge_case_keys += ["raw/sales/idle/2020-01-01/x.json"]
    return objects + [
        (key, TIMESTAMPS[0], _generate_csv_file(rng)) for key in edge_case_keys
    ]


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    rng = random.Random(seed)

    def make_rows(count: int, *value_pools: list) -> list[tuple]:
        rows = [tuple(map(rng.choice, value_pools)) for _ in range(count)]
        rows += rng.choices(rows, k=count // 8)
        return rng.sample(rows, len(rows))

    customer_ids = [-(2**63), 0, 2**63 - 1, *range(1, 40), *[7] * 20]
    product_ids = [*range(12)]
    store_ids = [*range(5)]
    customer_fks, product_fks, store_fks = (
        [*ids * 2, None, 999] for ids in (customer_ids, product_ids, store_ids * 3)
    )
    order_ids = [-5, 2**62, *range(250), *[3] * 40]
    pos_ids = [None, "", "A", "A", "A", "a", "B", "C", "D", "E"]
    shop_dates = [None, *map(date.fromisoformat, VALID_DATES)]
    labels, flags = TEXTS[:5], [True, False, None]
    feed_rows = make_rows(
        400,
        [*order_ids, *[None] * 9],
        customer_fks,
        DATES,
        NUMERIC_STRINGS,
        CITIES,
        labels,
        labels,
        flags,
    )
    late_customers = [
        (customer_id, "Late", None, "Avon", None, ts)
        for customer_id, ts in zip(range(40, 60), TIMESTAMPS)
    ]
    customer_fks += range(40, 60)
    return _write_tables(
        folder,
        {
            "src_orders": make_rows(
                700,
                order_ids,
                customer_fks,
                [*product_fks, 20],
                store_fks,
                DATES,
                QUANTITIES,
                AMOUNTS,
                STATUSES,
                TIMESTAMPS,
            ),
            "src_customers": make_rows(
                60, customer_ids, TEXTS, EMAILS, CITIES, TEXTS, TIMESTAMPS
            )
            + make_rows(
                120,
                customer_ids,
                ["Ana", " Ana"],
                ["no-at-sign", "NO-AT-SIGN"],
                ["Avon", "Avon", None],
                [None],
                TIMESTAMPS,
            )
            + late_customers,
            "src_products": make_rows(
                40, product_ids, TEXTS, CITIES, AMOUNTS, TIMESTAMPS
            )
            + [(20, "Late", "Avon", AMOUNTS[0], TIMESTAMPS[11])],
            "src_stores": make_rows(25, store_ids, TEXTS, CITIES, TEXTS, TIMESTAMPS),
            "pos_lines": make_rows(
                *(300, pos_ids, DATES, pos_ids, TEXTS),
                *([*pos_ids, *map(str, range(60))], TEXTS[:4], CITIES, TEXTS[:4]),
                *(
                    pos_ids,
                    TEXTS,
                    CITIES,
                    QUANTITY_STRINGS,
                    NUMERIC_STRINGS,
                    NUMERIC_STRINGS,
                    NUMERIC_STRINGS,
                    TIMESTAMPS,
                ),
            ),
            "sales_feed": [
                (3 * index - 10, rng.choice(shop_dates[1:]), *row)
                for index, row in enumerate(feed_rows)
            ][::-1],
            "lake_objects": _generate_lake_objects(rng),
            "shop_customers": [
                (customer_id, rng.choice(TEXTS), rng.choice(CITIES))
                for customer_id in set(customer_ids)
            ],
            "shop_orders": make_rows(
                400,
                order_ids[:120] + [3] * 30,
                customer_fks,
                shop_dates,
                STATUSES,
                TIMESTAMPS,
            ),
            "order_items": make_rows(
                200, order_ids[:130] + [3] * 30, product_fks, QUANTITIES, AMOUNTS
            ),
        },
    )
