"""A small edge-case dataset with nulls, duplicates, ties, hot keys and unusual file names.

All data is synthetic, including the deliberately corrupted text.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from shardmill.schemas import DATASET_TABLES, ORDER_FIELDS
from tests.support import HEADER, arrow_table, fact, record

HOT_SHARD = "orders_shard_hot.csv"
SHARDS = [
    HOT_SHARD,
    "orders_shard_.csv",
    "orders_shard_11.csv",
    "orders_shard_100.csv",
    "orders_shard_a+b 100%.csv",
    "orders_shard_o'neil=%41.csv",
    "orders_shard_[é]{*}.csv",
]
NON_SHARD_FILES = ["Orders_Shard_1.CSV", "orders_shard_2.csv.tmp"]
# File names that Spark's built-in readers would skip, fail on or treat as compressed.
EDGE_CASE_FILE_NAMES = [
    "_a.csv",
    ".b.csv",
    "c.csv._COPYING_",
    "d.csv.gz",
    "orders_shard_2025-03-04T10:30.csv",
]

_RAW_FIELD_VALUES = {
    "order_id": [
        None,
        "",
        "  ",
        " so-1",
        "SO-1\t",
        "SO-007",
        "9" * 19,
        *[f"SO-{n}" for n in range(1, 60, 3)],
    ],
    "order_date": [
        *[
            "2025-01-02",
            " 2025-1-2 ",
            "01/02/2025",
            "2/1/2025",
            "02-01-2025",
            "2024-02-29",
            "12/31/2024",
        ]
        * 4,
        *[
            None,
            " ",
            "2025-02-29",
            "13/01/2025",
            "1970-01-01",
            "2099-12-31",
            "1-2-25",
            "0000-01-01",
        ],
    ],
    "region": [
        None,
        " ",
        "north",
        " North ",
        "NORTH",
        "nörth",
        "north\N{NO-BREAK SPACE}",
        "south",
    ],
    "category": [None, " ", "toys", "TOYS ", "tools, hand", '5" nails', "игрушки"],
    "customer": [None, " ", "C1", "C1", "C1", " C1", "c1", "C2", "C3", "note " * 400],
    "quantity": [
        *["1", "2", " 3 pcs", "2.5", "1,000"] * 4,
        None,
        "0",
        "-1",
        "1-2",
        "many",
        "2147483648",
    ],
    "unit_price": [
        *["10", "$10.00", "2,50", "-5", "1,250", "1.2E+02", ".5"] * 3,
        None,
        "0",
        "1.2.3",
        "free",
    ],
    "currency": [None, " ", "USD", " usd", "EUR"],
}
# These timestamps span the daylight saving time gap in North America.
_TIMESTAMPS = [
    datetime(2026, 3, 8, 1, 30) + timedelta(minutes=45 * step) for step in range(4)
]


def _generate_record(rng: random.Random) -> dict:
    fields = {name: rng.choice(values) for name, values in _RAW_FIELD_VALUES.items()}
    return {**fields, "order_id": "PENDING"} if rng.random() < 1 / 3 else fields


def _add_row_numbers(key_column: str, key_value, rows: list[dict]) -> list[dict]:
    return [
        {key_column: key_value, "row_no": row_no, **row}
        for row_no, row in enumerate(rows, 1)
    ]


def _generate_raw_orders(rng: random.Random) -> list[dict]:
    files = {
        name: [_generate_record(rng) for _ in range(30)]
        for name in [*SHARDS[2:], *NON_SHARD_FILES, "unlisted.csv"]
    }
    files[HOT_SHARD] = [_generate_record(rng) for _ in range(75)] * 2
    files["orders_shard_100.csv"] = files["orders_shard_11.csv"][::-1]
    files["orders_shard_rejected.csv"] = [
        {**_generate_record(rng), "quantity": "0"} for _ in range(3)
    ]
    files["orders_shard_day_first.csv"] = [
        {**_generate_record(rng), "order_date": f"{day}/03/2025"}
        for day in (3, 4, 13, 25, 32)
    ]
    files["orders_shard_unusual.csv"] = [
        record(
            source_shard="orders_shard_unusual.csv",
            order_date=raw_date,
            unit_price=raw_price,
        )
        for raw_date in (
            "2025-01-02",
            " 2.1.2025",
            "20250230",
            "2025/1/2",
            "2025-01-02T10:30",
        )
        for raw_price in ("$1,250.00", "1.250,5", "12,50.00")
    ]
    return [
        row
        for name, rows in files.items()
        for row in _add_row_numbers("source_shard", name, rows)
    ]


def _format_csv_line(row: dict, columns, quote_all: bool = False) -> str:
    def format_field(text: str) -> str:
        quoted = '"' + text.replace('"', '""') + '"'
        return quoted if quote_all or "," in text else text

    return ",".join(format_field(row.get(column) or "") for column in columns)


def _generate_csv_lines(rng: random.Random) -> list[tuple]:
    def generate_lines(
        columns=ORDER_FIELDS, count: int = 20, quote_all: bool = False
    ) -> list[str]:
        return [
            _format_csv_line(_generate_record(rng), columns, quote_all)
            for _ in range(count)
        ]

    reordered_columns = ("note", *ORDER_FIELDS[::-1], "region")
    malformed_lines = [
        "",
        "a,b",
        HEADER,
        HEADER,
        HEADER + ",",
        'SO-5,2025-01-02,n,t,C1,1,2,"US',
        'D",x',
    ]
    files = {
        HOT_SHARD: [
            HEADER,
            *generate_lines(count=40),
            *malformed_lines,
            *generate_lines(count=40),
        ],
        "orders_shard_.csv": [HEADER],
        "orders_shard_11.csv": [""],
        "orders_shard_100.csv": [HEADER.replace("quantity", "qty"), *generate_lines()],
        "orders_shard_a+b 100%.csv": [
            ",".join(reordered_columns),
            *generate_lines(reordered_columns),
        ],
        "orders_shard_o'neil=%41.csv": [
            "\N{BYTE ORDER MARK}" + HEADER.upper().replace(",", " , "),
            *generate_lines(),
        ],
        "orders_shard_[é]{*}.csv": [
            '"' + HEADER.replace(",", '","') + '"',
            *generate_lines(quote_all=True),
        ],
        "orders_shard_headless.csv": [
            *generate_lines(count=3),
            HEADER,
            *generate_lines(count=3),
        ],
        "orders_shard_semicolons.csv": [
            HEADER.replace(",", ";"),
            "SO-1;2025-01-02;n;t;C1;1;2;USD",
        ],
        **{name: [HEADER, *generate_lines(count=3)] for name in NON_SHARD_FILES},
        **dict.fromkeys(
            EDGE_CASE_FILE_NAMES,
            [HEADER, "SO-1,2025-01-02,n,t,C1,1,2,USD", "cut,short"],
        ),
    }
    return [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def _generate_stored_orders(rng: random.Random) -> list[dict]:
    order_dates = [date(2024, 1, 1) + timedelta(rng.randrange(731)) for _ in range(15)]
    order_dates += [
        date(2025, 12, 1) + timedelta(offset) for offset in (0, 6, 7, 27, 28, 29)
    ]
    rows = [
        fact(
            rng.choice(
                ["PENDING"] * 12
                + [
                    text
                    for text in _RAW_FIELD_VALUES["order_id"]
                    if text and text.strip()
                ]
            ),
            order_date=rng.choice([*order_dates, date(1970, 1, 1), date(2099, 12, 31)]),
            region=rng.choice([None, "", "NORTH", "NORTH", "SOUTH"]),
            category=rng.choice([None, "", "toys", "toys", "tools, hand"]),
            customer=rng.choice(
                [None, "", "C1", "C1", "C1", "c1", *[f"C{n}" for n in range(2, 30)]]
            ),
            quantity=rng.choice([1, 2, 25, 1000]),
            unit_price=rng.choice([0.125, 2.5, 10.0, 19.99]),
            currency=rng.choice(["USD", "EUR"]),
            source_shard=rng.choice(
                [HOT_SHARD, *SHARDS, "orders_shard_rejected.csv", "gone.csv"]
            ),
            loaded_by=rng.choice(["w1", "w2", "W1"]),
            load_ts=rng.choice(_TIMESTAMPS),
        )
        for _ in range(250)
    ]
    hot_customer_rows = [{**row, "customer": "C1"} for row in rows[:60]]
    finished_shard_rows = [
        fact(f"SO-{n}", source_shard="orders_shard_finished.csv") for n in (5000, 9000)
    ]
    return [*rows, *rows[:20], *hot_customer_rows, *finished_shard_rows]


def _generate_stored_audit(rng: random.Random) -> list[tuple]:
    def make_audit_row(
        shard: str, loaded: int, rejected: int, duplicates: int, load_ts: datetime
    ) -> tuple:
        return (
            rng.choice(["w1", "w2"]),
            shard,
            loaded + rejected + duplicates,
            loaded,
            rejected,
            duplicates,
            load_ts,
        )

    shard_names = [*SHARDS[1:], *SHARDS[3:], *[f"old_{n}.csv" for n in range(30)]]
    rows = [
        make_audit_row(
            name, rng.randrange(40), rng.randrange(9), 1, rng.choice(_TIMESTAMPS)
        )
        for name in shard_names
    ]
    return [
        *rows,
        rows[0],
        make_audit_row("orders_shard_finished.csv", 2, 30, 0, _TIMESTAMPS[-1]),
        make_audit_row("no_records.csv", 0, 0, 0, _TIMESTAMPS[0]),
    ]


def _generate_resends(rng: random.Random) -> tuple[list[tuple], list[dict]]:
    resends = []
    resent_orders = _add_row_numbers("resend_id", 1, [_generate_record(rng)])
    for shard in [*SHARDS[:4], "new to the store"]:
        rows = [_generate_record(rng) for _ in range(60 if shard == HOT_SHARD else 12)]
        for _ in range(25 if shard == HOT_SHARD else 3):
            resend_id = 1000 - 7 * len(resends)
            resends.append(
                (resend_id, shard, rng.choice(_TIMESTAMPS), rng.choice(_TIMESTAMPS))
            )
            rows = [
                _generate_record(rng) if rng.random() < 0.1 else row for row in rows
            ]
            resent_orders += _add_row_numbers(
                "resend_id", resend_id, rows if rng.random() < 0.8 else []
            )
    return [*resends, (2, "gone.csv", _TIMESTAMPS[0], _TIMESTAMPS[0])], resent_orders


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate shuffled rows for each table in the dataset, keyed by table name."""
    rng = random.Random(seed)
    listed_files = [
        *SHARDS,
        *NON_SHARD_FILES,
        *[f"orders_shard_{name}.csv" for name in ("rejected", "finished", "day_first")],
    ]
    resends, resent_orders = _generate_resends(rng)
    tables = {
        "raw_orders": _generate_raw_orders(rng),
        "shard_files": [
            (name, _TIMESTAMPS[0])
            for name in [*listed_files, *[f"orders_shard_x{n}.csv" for n in range(25)]]
        ],
        "csv_lines": _generate_csv_lines(rng),
        "stored_orders": _generate_stored_orders(rng),
        "stored_audit": _generate_stored_audit(rng),
        "shard_resends": resends,
        "resent_orders": resent_orders,
        "shard_recalls": [
            (name, _TIMESTAMPS[0])
            for name in [*SHARDS[4:], SHARDS[4], HOT_SHARD.upper(), "%", "*"]
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def write_dataset(data_dir: Path, tables: dict[str, list]) -> str:
    """Write the tables as Parquet files in ``data_dir`` and return its path. Omitted tables are written empty."""
    for name, schema in DATASET_TABLES.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
