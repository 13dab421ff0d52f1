"""Generators for small edge-case and empty tables. All values, valid or not, are synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_arrow_table, encode_payload
from tillhouse.functions.payloads import BYTE_ORDER_MARK
from tillhouse.sources.records import ENVELOPE_SCHEMA

SCHEMAS = {
    "stream_records": ENVELOPE_SCHEMA,
    "record_batches": (
        "batch_id bigint, invoked_ts timestamp_ntz, "
        "records array<struct<record_id:string,data:string>>"
    ),
    "raw_lines": (
        "object_key string, line_no int, arrival_ts timestamp_ntz, landed_ts timestamp_ntz, "
        "body string"
    ),
    "upload_lines": "file_name string, line_no int, feed string, body string",
    "till_exports": "id string, region string, amount string, category string, product string",
    "curated_sales": (
        "id string, region string, sales decimal(12,2), category string, channel string, "
        "product string, quantity bigint, customer_id string, email string, ref_id string, "
        "event_time timestamp_ntz, note string, load_date date"
    ),
    "access_requests": (
        "request_id bigint, requested_ts timestamp_ntz, principal string, db_name string, "
        "table_name string, permission string, column_names array<string>"
    ),
    "catalog_columns": (
        "db_name string, table_name string, column_name string, data_type string, "
        "is_sensitive boolean"
    ),
    "lake_grants": (
        "principal string, db_name string, table_name string, column_name string, permission string"
    ),
}

REGIONS = [
    None,
    "",
    " ",
    "01",
    "1",
    "North",
    "north ",
    "Isles/Outer",
    "a=b:c",
    "50%+[x]{y}*",
    "Île",
]
AMOUNTS = [
    None,
    0,
    12.5,
    -3,
    "1.005",
    " 2e1 ",
    "n/a",
    "",
    1e10,
    0.004,
    True,
    {"v": 1},
    [1],
    1e-9,
]
NOTES = [
    None,
    "",
    "NULL",
    ' a,"b" ',
    "c:\\d\\",
    "x\r\ny\rz\n",
    "#午後🎁",
    '"',
    '""',
    "\\N",
    "\t",
]
TIMES = [
    "2025-12-30T10:00:00Z",
    "2025-12-30T04:29:59-05:30",
    "2025-02-30T00:00:00Z",
    "soon",
    17,
]
FIELDS = {
    "id": [None, "", 7, "7", *map(str, range(40))],
    "region": [*REGIONS, 1, True],
    "sales": AMOUNTS,
    "amount": AMOUNTS,
    "ref_id": [None, 7, "", *map(str, range(10))],
    "quantity": [None, 2, -1, "03", "-4", 1.5, 2**63, str(2**63 - 1), "two"],
    "event_time": TIMES,
    "gift": [None, True, False, "true"],
    "tenders": [
        [],
        "cash",
        [1, None, {}, {"Method": "cash", "Paid": "1.5"}, {"method": "x", "Paid": 2}],
    ],
}
RARE_FIELDS = {
    "coupon": ["W1", 5],
    "category": ["Toys", "", ["a"]],
    "ship.mode": ["locker"],
    "back`tick 'é'": [1, 2],
    "": [0.5, 1],
    "event": [None],
    "load_date": ["never"],
    "origin": ["abroad"],
    "_metadata": [{"file_path": 1}],
    "meta": [{"a/b": {"~": [[{"*": None}], []]}, "A/b": {}}],
}
START = datetime(2025, 12, 30, 10)


def random_event_text(chance):
    entries = [(key, values) for key, values in FIELDS.items() if chance.random() < 0.7]
    entries += [
        (key, values) for key, values in RARE_FIELDS.items() if chance.random() < 0.04
    ]
    entries += chance.sample(entries, min(len(entries), chance.choice([0, 0, 2])))
    case_transforms = (str, str, str.upper, str.title)
    members = (
        f"{json.dumps(chance.choice(case_transforms)(key))}: {json.dumps(chance.choice(values))}"
        for key, values in entries
    )
    return "{" + ", ".join(members) + "}"


def random_line_text(chance):
    text = random_event_text(chance)
    dirty_lines = [
        "",
        " \t",
        f" {text}\t",
        text[:-3],
        text * 2,
        f"[{text}]",
        "null",
        BYTE_ORDER_MARK + text,
    ]
    edge_cases = ["{}", '{"region": "North", "meta": {"k": 1, "k": {"deep": "x"}}}']
    return text if chance.random() < 0.8 else chance.choice(dirty_lines + edge_cases)


def random_record_data(chance):
    first = random_event_text(chance)
    second = random_event_text(chance)
    dirty_payloads = [
        None,
        "!!!!",
        "é30=",
        encode_payload(b"\xff{}"),
        encode_payload(first).rstrip("="),
        encode_payload(first.replace(", ", ",\r\n")),
        encode_payload(f"{first}\n junk \n {second}\r\n"),
        encode_payload(f'[ {first}, "a,]\\"", [{second}], null,{second} ]'),
        encode_payload('{"Sales": NaN, "Region": "North", "x": -Infinity}'),
    ]
    return (
        encode_payload(random_line_text(chance))
        if chance.random() < 0.8
        else chance.choice(dirty_payloads)
    )


def stream_records(chance):
    quarter_hours = [*range(6), 8, 96, 97, 100]
    rows = [
        (
            f"r{index}",
            chance.choice([None, "", "till", "till", "Till"]),
            START
            + timedelta(
                minutes=15 * chance.choice(quarter_hours),
                microseconds=chance.choice([0, 0, 1]),
            ),
            random_record_data(chance),
        )
        for index in range(400)
    ]
    return rows + chance.choices(rows, k=60)


def record_batches(chance):
    def make_record():
        record_id = chance.choice([None, "", *map(str, range(30))])
        return (
            None
            if chance.random() < 0.1
            else {
                "record_id": record_id,
                "data": random_record_data(chance),
            }
        )

    batches = [
        None,
        [],
        *([make_record() for _ in range(chance.randint(1, 12))] for _ in range(25)),
    ]
    return [
        (batch_id, START + timedelta(minutes=chance.randint(0, 3)), records)
        for batch_id, records in enumerate(batches)
    ]


def raw_lines(chance):
    contents = [
        [random_line_text(chance) for _ in range(chance.randint(2, 30))]
        for _ in range(20)
    ]
    contents += [
        contents[0],
        contents[0],
        contents[1],
        contents[1][::-1],
        contents[2] * 2,
        [""],
        [""],
    ]
    for file_index, bodies in enumerate(contents):
        arrival = datetime(
            2025, 12, chance.choice([24, 26, 27, 29]), chance.choice([0, 23]), 30
        )
        landed = arrival + timedelta(hours=chance.choice([0, 1, 50]))
        step = chance.choice([1, 40_000])
        for line_index, body in enumerate(bodies):
            yield f"{arrival:%Y/%m/%d/%H}/file-{file_index}", 1 + line_index * step, arrival, landed, body
    yield "2025/12/28/00/bare", 1, datetime(2025, 12, 28), datetime(2025, 12, 28), "{}"


def upload_lines(chance):
    feeds = {
        "mixed/feed": [random_line_text(chance) for _ in range(60)],
        "01": ['{"REGION": null, "Amount": "2.5"}', '{"Amount": 1', '{"id": 1}'],
        "1": ['{"region": "North", "amount": 4}', '{"sales": null}'],
        "": ['{"region": "North"}'],
        "bare": ["{}"],
        "ledger": ['{"id": "1", "amount": 4}'],
        "blank": ["", " ", "[]"],
    }
    for feed, bodies in feeds.items():
        yield from (
            (f"{feed}.json", line_index + 1, feed, body)
            for line_index, body in enumerate(bodies)
        )


def till_exports(chance):
    amounts = [
        None,
        "",
        " 1.005 ",
        "-2.675",
        "1e3",
        ".5",
        "7.",
        "1,200.50",
        "NaN",
        "9999999999.995",
    ]
    return [
        tuple(map(chance.choice, (NOTES, REGIONS, amounts, NOTES, NOTES)))
        for _ in range(80)
    ]


def curated_sales(chance):
    def make_sale(sale_id, ref_id, customer_id, email):
        load_date = date(2025, 12, 26) - timedelta(
            days=chance.choice([0, 1, 11, 25, 26, 55, 56, 90])
        )
        event_time = datetime(*load_date.timetuple()[:3]) - timedelta(
            hours=chance.randint(-30, 200), microseconds=1
        )
        return (
            sale_id,
            chance.choice(REGIONS),
            Decimal(
                chance.choice(
                    ["0", "-4.5", "0.01", "3", "3", "60", "60.01", "9999999999.99"]
                )
            ),
            chance.choice([None, "", "Toys", "toys", "Café"]),
            chance.choice([None, "", "web"]),
            chance.choice([None, "", *(f"tin kite {size}" for size in range(14))]),
            chance.choice([None, 0, -1, 1, 3, 2**62]),
            customer_id,
            email,
            ref_id,
            chance.choice(
                [
                    None,
                    datetime(1970, 1, 1),
                    datetime(2025, 3, 9, 2, 30),
                    *[event_time] * 6,
                ]
            ),
            chance.choice(NOTES),
            load_date,
        )

    ids = [None, "", *map(str, range(150))]
    emails = [
        None,
        "",
        " ",
        " None@Mail.example",
        *[None] * 40,
        "a@x.example",
        " A@x.example ",
    ]
    rows = [
        make_sale(
            *map(chance.choice, (ids, [None] * 400 + ids + ["gone"], ids, emails))
        )
        for _ in range(400)
    ]
    linked_customer_ids = chance.sample(range(40), 40)
    rows += [
        make_sale(
            f"c{n}",
            f"c{n - 1}",
            f"k{linked_customer_ids[n // 2]}",
            f"{(n + 1) // 2}@x.example",
        )
        for n in range(80)
    ]
    rows += [make_sale(f"o{n}", f"o{(n + 1) % 3}", None, None) for n in range(5)]
    return rows + rows[:30] + [(*row[:-1], date(2025, 12, 2)) for row in rows[20:50]]


def catalog_columns(_chance):
    raw_schema = {
        "id": "bigint",
        "": "bigint",
        "Gift": "boolean",
        "event": "double",
        "meta": "struct",
        "fax": "bigint",
    }
    yield from (
        ("raw_db", "raw_sales", name, data_type, None)
        for name, data_type in raw_schema.items()
    )
    yield "RAW_DB", "raw_sales", "region", "string", False
    yield from (
        ("curated_db", "sales", name, "string", name == "email")
        for name in ("id", "ID", "email")
    )


PRINCIPALS = ["bi_reader", "support_agent", "admin_role", "visitor", "BI_READER"]
DATABASES = ["raw_db", "curated_db", "Curated_DB"]
TABLES = [None, "", "sales", "Sales", "raw_sales", "gone"]
COLUMNS = [None, "", "id", "ID", "Email", "sales", "gift", " id", "é"]


def lake_grants(chance):
    choices = (PRINCIPALS, DATABASES, TABLES, COLUMNS, ["SELECT", "SELECT", "DESCRIBE"])
    rows = [tuple(map(chance.choice, choices)) for _ in range(60)]
    return [row for row in rows if row[0] != "visitor"] * 2


def access_requests(chance):
    rows = [
        (
            request_id,
            START + timedelta(seconds=chance.randint(0, 99)),
            *map(
                chance.choice,
                (
                    [None, *PRINCIPALS],
                    DATABASES,
                    TABLES,
                    ["SELECT", "SELECT", "DESCRIBE"],
                ),
            ),
            chance.choice([None, chance.choices(COLUMNS, k=chance.randint(0, 3))]),
        )
        for request_id in range(500)
    ]
    return rows + rows[:50]


TABLE_GENERATORS = (
    stream_records,
    record_batches,
    raw_lines,
    upload_lines,
    till_exports,
    curated_sales,
    access_requests,
    catalog_columns,
    lake_grants,
)


def write_tables(output_dir: Path, empty: bool = False, seed: int = 7) -> str:
    for generator in TABLE_GENERATORS:
        rows = [] if empty else generator(random.Random(seed))
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[generator.__name__]),
            output_dir / f"{generator.__name__}.parquet",
        )
    return str(output_dir)
