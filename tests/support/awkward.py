"""Edge-case rows for every table. All data is synthetic, including the passwords and the
deliberately malformed CSV and JSON.
"""

import json
import itertools
import random
from datetime import datetime, timedelta

from tests.support.tables import Row

FIRST_ID = 9_000_000
NAN, INFINITY = float("nan"), float("inf")

# 02:30 on this date falls in the DST gap in New York, the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)

CSV_CONTENTS = [
    None,
    "",
    "\ufeff",
    " \t\r\n\n",
    "sku,quantity",
    "\ufeff\n  \nSKU,Quantity\rA,1\r\r\nB\n\t\nC,NA",
    'sku,notes\n"a ""b"", c","line\r\nbreak\n\n"\n"x"y"z,12" pipe\\\n"",""""\n',
    'sku,notes\nA,"never closed\nB,x\n',
    'sku,notes\nA,"closed by an escape""',
    '"sku\n',
    "sku,quantity\nA,1\nB,2,\nC,3\nD,4,5,6\n",
    'sku,quantity\nA,1,2\nB,"open',
    "sku,quantity,unit_price,in_stock\nA,+007,-.5, TRUE\nB,-9223372036854775808,1.2e+03,fAlse\n"
    "C,\u30001\u2003,5.,\nD,0,1e999,\n",
    "sku,quantity\nA,9223372036854775808\nB,1\nC,2.5\nD, \nE, NA \nF,٣\n",
    "sku,unit_price,in_stock\nA,1d,true\nB,1,yes\nC,Infinity,1\nD,.,t\nE,0x10,true\n",
    'sku,item_name\n NA ,   \n"NA",\u200b\nnan,Nan\n,\n""\n',
    "SKU,sku\nA,B\n",
    "Ingestion Timestamp,sku\nyesterday,A\n",
    "ingestion_timestamp\nx\n",
    "a,a,a.1,,A,a_1, ,a,Unnamed: 3\n1,2,3,4,5,6,7,8,9\n",
    "a,a,,B\n",
    "Price ($),a - b,Prénom,İl,ΟΔΟΣ,x\u00a0\u2003y,½ ²,`q`,😀\n1,2,3,4,5,6,7,8,9\n",
    "big,mixed,gaps,flags,none\n99999999999999999999,99999999999999999999,1,true,\n1,1.5,NA,FALSE,null\n",
    "\x1f\n\x0c\n",
    "sku,notes\nA,x\nB,\nB,\n",
    "sku,notes\nA,x\nB,\n",
    'NOTES,SKU\r\nNA,B\r\n"x", A\r\n,B',
    "sku,notes\n" + 'A,"' + 'long, ""text""\n' * 3000 + '"\n',
]

_VALID_RECORD = {"id": 1, "title": " Lamp ", "price": 20, "category": " Home\t"}
RESPONSE_BODIES = [
    None,
    "",
    " \n[ ] ",
    "null",
    "7",
    '"text"',
    "{}",
    "[{}]",
    "[1]",
    "[null]",
    "[[]]",
    '["{}"]',
    "[{}] trailing",
    "[{}][{}]",
    "[{}],[{}]",
    "[{},]",
    "[{'id': 1}]",
    '[{"price": NaN}]',
    '[{"id": 01}]',
    '[{"title": "raw\ttab"}]',
    "\ufeff[]",
    '{"products": null}',
    '{"products": {}}',
    '{"products": ""}',
    '{"products": "[{}]"}',
    '{"Products": [{}]}',
    '{"products": [{"id": 1}, 2]}',
    '{"products": [{"id": 1}], "products": [{"id": 2}, {"id": 2}], "total": 1, "total": 3}',
    '{"products": [{"id": 1}], "products": null}',
    '{"products": 5, "products": [{"id": 3}]}',
    '{"products": [{"id": 3}], "products": 5}',
    '{"total": 2.0, "products": [{"id": 1.0}, {"id": "1"}, {"id": 1e2}, {"id": 9223372036854775808}, {"id": true}]}',
    '{"total": "9", "products": [{"id": -9223372036854775808, "ID": 2, "id ": null}]}',
    '[{"id": 1, "id": 2, "price": "x", "price": 100.0, "category": "A", "rating": {"rate": 1, "rate": 4, "count": 3}}]',
    '[{"a.b": 1, "a": {"b": "two", "c": {}, "d": {"e": {"f": [1, [2], {"g": null}]}}}, "z": null, "": {"": 1}}]',
    '[{"a": {"b": 2}, "a.b": false, "text": "\\u00e9\\ud83d\\ude00\\n\\"\\\\\\/",'
    ' "n": -1.5E-7, "big": 12345678901234567890123}]',
    '[{"price": 1e400, "category": "a", "rating": 4}]',
    json.dumps(
        [
            {**_VALID_RECORD, "rating": None},
            {
                **_VALID_RECORD,
                "rating": {"rate": 3, "count": 2},
                "stock": 5,
                "meta": None,
            },
        ]
    ),
    json.dumps(
        [
            {**_VALID_RECORD, "stock": "many", "rating": {"count": 2, "rate": 2.99}},
            {**_VALID_RECORD, "rating": "good"},
        ]
    ),
    json.dumps(
        [
            {
                **_VALID_RECORD,
                "rating": 4,
                "price_tier": "own",
                "SKU": "x",
                "sku": "y",
                "meta": {"a": 1},
            },
            {"meta": None},
        ]
    ),
    json.dumps([{"price": None, "category": None, "rating": None}]),
    json.dumps([{"price": {}, "category": {}, "rating": {}}]),
    json.dumps(
        [
            {
                **_VALID_RECORD,
                "category": "",
                "title": 7,
                "price": -0.5,
                "rating": 9,
                "note": 'a,"b"\r\n',
            }
        ]
    ),
    json.dumps([{**_VALID_RECORD, "rating": 1, "list": ["é", 1]}]),
]

CELLS = [
    None,
    "",
    " ",
    "NA",
    " NA ",
    "nan",
    "0",
    "-3",
    "+4",
    "2.5",
    "12,50",
    "1d",
    "1e3",
    "yes",
]
CELLS += [" True\u3000", "\u200b", "9" * 20]
CATEGORIES = [
    None,
    "",
    " ",
    "Toys",
    " toys\u00a0",
    "TOYS\u200b",
    "İÇ",
    "ΟΔΟΣ",
    "\U0001f600",
    "～",
]
PRICES = [
    None,
    NAN,
    INFINITY,
    -INFINITY,
    -1.0,
    0.0,
    7.5,
    10.0,
    19.99,
    20.0,
    100.0,
    100.01,
    1e9,
]
RATINGS = [None, NAN, 0.0, 2.99, 3.0, 3.99, 4.0, 4.0, 7.0]
PRODUCT_CODES = [None, "", " ", "ODD-1", " ODD-1\t", "odd-1", "ODD-2", "000", "0001"]
TITLES = [
    None,
    "",
    "!?",
    'a, "b"\r\nc\\',
    "x\ry",
    " Red  RED mug-XL ",
    "#1 mug red xl",
    "mug red xl large",
    "NA",
]


def rows() -> dict[str, list[Row]]:
    dice = random.Random(7)
    objects = _make_csv_objects(dice)
    responses = _make_responses(dice)
    return {
        "csv_objects": objects,
        "load_configs": _make_load_configs(objects, dice),
        "api_responses": responses,
        "export_configs": _make_export_configs(responses),
        "product_records": _make_records(dice, _random_flat_fields),
        "legacy_products": _make_records(dice, _random_nested_fields),
        "stock_rows": _make_stock_rows(dice),
        "loaded_stock": _make_loaded_stock_rows(),
        "csv_blocks": _make_csv_blocks(dice),
    }


def _make_csv_blocks(dice: random.Random) -> list[Row]:
    """Split the CSV samples, plus quoting and line-ending edge cases, into interleaved blocks of up to 3 and 40 characters."""
    notes = [
        '"a\r\nb,""c"""',
        'x"y',
        '"q"tail"',
        '""',
        '"\n\n9,""like a record""\n"',
        " NA ",
        '"' + "z\n" * 90 + '"',
    ]
    lines = [
        f"{n},{dice.choice(notes)}" + dice.choice(["\n", "\r\n", "\r", "\n \t\n"])
        for n in range(150)
    ]
    edge_cases = [
        '\ufeff\n"Quantity\n",Notes\r' + "".join(lines) + "7",
        '\ufeff"sku"',
        "\ufeff\ufeffsku\na",
    ]
    blocks = []
    for file_no, (text, max_block_size) in enumerate(
        itertools.product([*edge_cases, *filter(None, CSV_CONTENTS)], (3, 40))
    ):
        ends = itertools.accumulate(
            dice.randint(0, max_block_size) for _ in itertools.count()
        )
        boundaries = [
            0,
            *itertools.takewhile(lambda end: end < min(len(text), 9_000), ends),
            len(text),
        ]
        blocks += [
            {
                "block_id": FIRST_ID + n * 1_000 + file_no,
                "file_id": FIRST_ID + file_no,
                "content": text[start:end],
            }
            for n, (start, end) in enumerate(itertools.pairwise(boundaries))
        ]
    return blocks


def random_csv(dice: random.Random, max_length: int = 24) -> str:
    fragments = [
        "a",
        "1",
        " ",
        "\t",
        ",",
        ",",
        '"',
        '"',
        '""',
        "\n",
        "\n",
        "\r",
        "\r\n",
        "NA",
        "\\",
        "é",
    ]
    return "".join(dice.choices(fragments, k=dice.randint(0, max_length)))


def _random_timestamp(dice: random.Random) -> datetime:
    return DST_GAP_TIMESTAMP + timedelta(
        days=dice.choice([-3, -2, -1, 0, 0, 1, 3]),
        microseconds=dice.choice([0, 0, 250_000]),
    )


def _make_csv_objects(dice: random.Random) -> list[Row]:
    contents = [
        *CSV_CONTENTS,
        *[
            dice.choice(["", "sku,notes,item_name\n"]) + random_csv(dice)
            for _ in range(300)
        ],
    ]
    return [
        {
            "object_id": FIRST_ID + n,
            "bucket": f"odd-{n % 2}",
            "object_key": f"{min(n, 40 + n % 20)}.csv",
            "uploaded_at": _random_timestamp(dice),
            "content": content,
        }
        for n, content in enumerate(contents)
    ]


def _make_load_configs(objects: list[Row], dice: random.Random) -> list[Row]:
    db_config = {
        "DB_HOST": "db.invalid:6543",
        "DB_USER": "nobody",
        "DB_PASSWORD": "made-up",
        "DB_NAME": "odd",
    }
    overrides = [
        {},
        {"DB_PORT": 5433},
        {"DB_PORT": "x"},
        {"DB_PORT": 1.0},
        {"DB_TABLE": 5},
        {"DB_TABLE": ""},
        {"DB_TABLE": "a/b=c*"},
        {"DB_TABLE": "ETL_output"},
        {"DB_NAME": ""},
        {"DB_USER": None},
        {"DB_HOST": 1},
        {"INPUT_KEY_NAME": "5.CSV"},
    ]
    inputs = [
        {"INPUT_BUCKET_NAME": o["bucket"], "INPUT_KEY_NAME": o["object_key"]}
        for o in objects
    ]
    bodies = [
        json.dumps({**input_config, **db_config, **dice.choice(overrides)})
        for input_config in [*inputs[:60], *inputs[:30]]
    ]
    bodies += [
        None,
        "",
        "[]",
        f"[{bodies[4]}]",
        bodies[4] + "}",
        bodies[5].replace('"', "'"),
    ]
    return [
        {"config_id": FIRST_ID + n, "config_path": f"odd/{n}", "body": body}
        for n, body in enumerate(bodies)
    ]


def _make_responses(dice: random.Random) -> list[Row]:
    runs = [
        (FIRST_ID + n, DST_GAP_TIMESTAMP, [(0, 200, body)])
        for n, body in enumerate(RESPONSE_BODIES)
    ]
    for n in range(40):
        pages = [
            (
                dice.choice([-1, 0, 0, 1, 3]),
                dice.choice([200] * 12 + [399, 400, None]),
                _random_page(dice),
            )
            for _ in range(dice.randint(1, 3))
        ]
        runs.append(
            (
                FIRST_ID + 100 + n % 4,
                DST_GAP_TIMESTAMP + timedelta(hours=7 * n, microseconds=n % 2 * 10),
                pages,
            )
        )
    all_pages = [
        (feed_id, started_at, page)
        for feed_id, started_at, pages in runs
        for page in pages
    ]
    return [
        {
            "response_id": FIRST_ID + n,
            "feed_id": feed_id,
            "started_at": started_at,
            "page_no": page_no,
            "url": "https://feed.invalid/",
            "fetched_at": started_at + timedelta(seconds=dice.randint(0, 2)),
            "http_status": status,
            "body": body,
        }
        for n, (feed_id, started_at, (page_no, status, body)) in enumerate(all_pages)
    ]


def _random_page(dice: random.Random) -> str:
    nested_ratings = [
        {"rate": 4.5, "count": 7},
        {"rate": 2},
        {"rate": 3.5, "count": 1},
        None,
        {},
    ]
    values = {
        "id": [1, 2, 3, None, "4"],
        "price": [5, 20.0, 100.5, 100.5, None, "9.99"],
        "category": ["Toys ", "toys", "", None, 3],
        "rating": nested_ratings + [3.5] * dice.randint(0, 1),
        "stock": [0, 5, None, 1.5],
        "extra": [None, True, [], {"deep": None}, {"deep": {"er": 1}}],
    }
    records = [
        {
            key: dice.choice(values[key])
            for key in dice.sample(sorted(values), dice.randint(4, 6))
        }
        for _ in range(dice.randint(0, 4))
    ]
    return json.dumps(
        dice.choice([records, {"products": records, "total": dice.randint(-1, 6)}])
    )


def _make_export_configs(responses: list[Row]) -> list[Row]:
    base = {"API_URL": "https://feed.invalid/", "OUTPUT_BUCKET_NAME": "odd"}
    overrides = [
        {},
        {"OUTPUT_PREFIX": "/a//"},
        {"OUTPUT_PREFIX": "", "OUTPUT_FILE_NAME": 1},
        {"OUTPUT_PREFIX": "%s/ "},
        {"API_URL": 1},
    ]
    feed_ids = sorted({response["feed_id"] for response in responses})[1:]
    return [
        {
            "feed_id": feed_id,
            "config_path": f"odd/{n}",
            "body": None if n == 3 else json.dumps({**base, **overrides[n % 5]}),
        }
        for n, feed_id in enumerate(feed_ids)
    ]


def _make_records(dice: random.Random, make_extra_fields) -> list[Row]:
    records = []
    for n in range(400):
        fetched_at = _random_timestamp(dice)
        record = {
            "record_id": FIRST_ID + n,
            "feed_id": FIRST_ID + dice.randint(0, 2),
            "fetched_at": fetched_at,
            "landed_at": fetched_at + timedelta(hours=dice.choice([0, 6, 7, 72])),
            "id": dice.choice([None, -5, *range(12)]),
            "title": dice.choice(TITLES),
            "price": dice.choice(PRICES),
            "description": dice.choice(TITLES),
            "category": dice.choice(CATEGORIES),
            **make_extra_fields(dice),
        }
        records += [record] * dice.choice([1, 1, 1, 3])
    dice.shuffle(records)
    return records


def _random_flat_fields(dice: random.Random) -> Row:
    return {
        "rating": dice.choice(RATINGS),
        "stock": dice.choice([None, -1, 0, 0, 4]),
        "sku": dice.choice(PRODUCT_CODES),
        "weight": dice.choice([None, NAN, 0.0, -1.0, 2.0]),
        "tags": dice.choice([None, [], [None, " ", 'A"b,', "a", "a"]]),
        "dimensions": dice.choice([None, {"width": NAN, "height": INFINITY}]),
        "meta": dice.choice(
            [
                None,
                {
                    "barcode": dice.choice(PRODUCT_CODES),
                    "created_at": DST_GAP_TIMESTAMP,
                },
            ]
        ),
        "reviews": dice.choice(
            [None, [], [None, {"stars": None}, {"stars": 99, "remark": " ok "}]]
        ),
        "images": dice.choice([None, [None]]),
    }


def _random_nested_fields(dice: random.Random) -> Row:
    return {
        "rating": dice.choice(
            [
                None,
                *[{"rate": dice.choice(RATINGS), "count": dice.choice([None, 0, 3])}]
                * 5,
            ]
        )
    }


def _make_stock_rows(dice: random.Random) -> list[Row]:
    columns = ("item_name", "unit_price", "quantity", "in_stock", "counted_on", "notes")
    return [
        {
            "row_id": FIRST_ID + n,
            "received_at": _random_timestamp(dice),
            "sku": dice.choice([*PRODUCT_CODES, "NA"]),
            "warehouse": dice.choice([None, " ", "nan", "W1", "W2 "]),
            **{name: dice.choice(CELLS) for name in columns},
        }
        for n in range(200)
    ]


def _make_loaded_stock_rows() -> list[Row]:
    a = {
        "sku": "ODD-1",
        "warehouse": "W1",
        "unit_price": NAN,
        "quantity": None,
        "notes": "nan",
    }
    b = {
        "sku": "nan",
        "warehouse": "",
        "unit_price": INFINITY,
        "quantity": 1,
        "item_name": "é" * 40_000,
    }
    loads = [
        [a, a, b],
        [b, a, a],
        [a, b, b],
        [a, b],
        [{**a, "notes": None}, a, b],
        [a, b, a],
    ]
    loads += [[{"sku": "x"}], [{"notes": "x"}]]
    return [
        {**row, "ingestion_timestamp": f"2025-02-30T0{n}"}
        for n, load in enumerate(loads)
        for row in load
    ]
