"""Small test datasets. All names, IDs and malformed values are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlens import schema
from orderlens.sources.orders import scan_orders

NAN, INF = float("nan"), float("inf")
START = datetime(2026, 2, 5, tzinfo=UTC)
PLACEHOLDER_ORDER_ID = "ORD-0000-0000000000"

SCHEMAS = {
    "raw_orders": schema.RAW_ORDERS_SCHEMA,
    "order_feed": schema.FEED_SCHEMA,
    "order_file_lines": schema.FILE_LINES_SCHEMA,
    "review_decisions": schema.DECISIONS_SCHEMA,
    "business_rules": schema.RULE_SHEET_SCHEMA,
    "branch_orders": schema.RAW_ORDERS_SCHEMA,
}

VALID_ORDER = {
    "order_id": "A",
    "order_date": "2024-05-24",
    "ship_date": "2024-05-27",
    "customer_id": "CUST-1",
    "customer_name": "Sam Lee",
    "segment": "Consumer",
    "region": "North",
    "state": "Ohio",
    "city": "Dayton",
    "category": "Technology",
    "sub_category": "Phones",
    "product_name": "Desk Phone",
    "ship_mode": "First Class",
    "quantity": 2.0,
    "unit_price": 100.0,
    "discount": "0.1",
    "sales": 180.0,
    "cost": 135.0,
    "profit": 45.0,
    "payment_status": "Paid",
    "order_status": "Completed",
}


def make_orders(*overrides: dict) -> list[dict]:
    """Build one order per override dict, applied to ``VALID_ORDER`` with a 1-based row ID and a unique order ID."""
    return [
        {**VALID_ORDER, "row_id": n, "order_id": f"E{n}", **override}
        for n, override in enumerate(overrides, start=1)
    ]


def make_message(feed_id: int, hours: float = 0, **overrides) -> dict:
    """Build a feed message from ``VALID_ORDER``, updated and received ``hours`` after ``START``."""
    timestamp = START + timedelta(hours=hours)
    envelope = {
        "feed_id": feed_id,
        "source_system": "shop",
        "updated_at": timestamp,
        "received_at": timestamp,
    }
    return {**VALID_ORDER, **envelope, **overrides}


def _to_arrow_table(rows: list[dict], spark_schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(spark_schema))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, SCHEMAS[name]), SCHEMAS[name])


def make_scanned_orders(spark: SparkSession, *overrides: dict) -> DataFrame:
    return scan_orders(table(spark, "raw_orders", make_orders(*overrides)))


def write_file(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, SCHEMAS[name]), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_file(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


_NULL_LIKE_VALUES = [None, "", "N/A", "null", " NA", " ", "\t\xa0"]
_DATES = [
    *(
        "3/9/2025",
        "3-9-2025",
        "09 mar 2025",
        " 7  Jul\t2025 ",
        "2025-8-1",
        "12/12/2024",
        "2/29/2024",
        "1 Jan 0001",
    ),
    *(
        "1582-10-10",
        "30-12-2011",
        "25/03/2025",
        "2023-02-29",
        "1/1/0000",
        "3/9/25",
        "9 March 2025",
        "2025-03-09 10:00",
    ),
]
_DISCOUNTS = [
    "10%",
    " 10 % ",
    "1E-1",
    ".6",
    "0",
    "-0.00001",
    "0.50004",
    "0.12345",
    "70",
    "abc%",
    "1d",
    "inf",
]
_AMOUNTS = [
    None,
    NAN,
    INF,
    -INF,
    0.0,
    -0.0,
    -2.0,
    0.5,
    1.005,
    2.03,
    100.01,
    180.01,
    0.0004,
    12345678.5,
]
_EDGE_CASE_VALUES = {
    "order_id": [
        PLACEHOLDER_ORDER_ID,
        PLACEHOLDER_ORDER_ID,
        "e1",
        " E1",
        'id,"x"',
        *_NULL_LIKE_VALUES,
    ],
    "order_date": _DATES + _NULL_LIKE_VALUES,
    "ship_date": _DATES + _NULL_LIKE_VALUES,
    "customer_id": [
        "CUST-2",
        "CUST-3",
        "cust-2",
        "Ω-4",
        "CUST-5\\",
        *_NULL_LIKE_VALUES,
    ],
    "customer_name": [
        "o'brien-smith",
        "SAM  LEE",
        "Zoë  Ålund",
        'Lee, "Sam"',
        "иван ПЕТРОВ",
        *_NULL_LIKE_VALUES,
    ],
    "segment": ["home office", "CORPORATE", *_NULL_LIKE_VALUES],
    "region": [
        " nORTH ",
        "south",
        "unknown",
        "West\x1f",
        "East\u3000",
        *_NULL_LIKE_VALUES,
    ],
    "state": ["ohio", "Iowa", *_NULL_LIKE_VALUES],
    "city": ["akron", "Wells-next-the-sea", *_NULL_LIKE_VALUES],
    "category": ["office  supplies", "camp & trail", *_NULL_LIKE_VALUES],
    "sub_category": ["3d scanners", "cables/hubs", *_NULL_LIKE_VALUES],
    "product_name": [
        "Desk Phne",
        "Desk Phoné",
        "Desk Pne",
        "Hub 12",
        "Hub 13",
        "Hbu 12",
        "Hb 12",
        "📦箱 " * 700,
        *_NULL_LIKE_VALUES,
    ],
    "ship_mode": ["two-day air", "UNKNOWN", *_NULL_LIKE_VALUES],
    "discount": _DISCOUNTS + _NULL_LIKE_VALUES,
    "payment_status": ["failed", " REFUNDED", "Pending", "waived", *_NULL_LIKE_VALUES],
    "order_status": [
        "cancelled",
        "RETURNED\r\n",
        "completed ",
        "on hold",
        "region",
        "a.b `c`",
        "(blank)",
        *_NULL_LIKE_VALUES,
    ],
    **dict.fromkeys(schema.AMOUNT_COLUMNS, _AMOUNTS),
}


def make_edge_case_orders(
    rng: random.Random, count: int, existing_orders: list[dict] = ()
) -> list[dict]:
    """Generate orders with edge-case values, including duplicated, reformatted and updated earlier orders."""
    orders = list(existing_orders)
    for _ in range(count):
        kind = (
            rng.choice(["new"] * 5 + ["copy", "respelled", "changed"])
            if orders
            else "new"
        )
        if kind == "new":
            overrides = {
                column: rng.choice(values)
                for column, values in _EDGE_CASE_VALUES.items()
                if rng.random() < 0.22
            }
            order = {**VALID_ORDER, "order_id": f"E{len(orders)}", **overrides}
        else:
            order = dict(rng.choice(orders))
        if kind == "respelled":
            order["region"] = f" {(order['region'] or 'unknown').swapcase()}"
        if kind == "changed":
            column = rng.choice(schema.ORDER_COLUMNS[1:])
            order[column] = rng.choice(_EDGE_CASE_VALUES[column])
        orders.append(order)
    return orders[len(existing_orders) :]


def csv_line(values: list, quote_all: bool = False) -> str:
    fields = ["" if value is None else str(value) for value in values]
    return ",".join(
        (
            '"' + field.replace('"', '""') + '"'
            if quote_all or "," in field or '"' in field
            else field
        )
        for field in fields
    )


def _make_edge_case_feed(rng: random.Random, history: list[dict]) -> list[dict]:
    messages = []
    for feed_id, order in zip(
        rng.sample(range(1000), 200), make_edge_case_orders(rng, 200, history[:60])
    ):
        received_at = START + timedelta(hours=rng.randrange(0, 96, 6))
        delay = rng.choice(
            [
                timedelta(0),
                timedelta(hours=24),
                timedelta(hours=24, microseconds=1),
                -timedelta(days=1),
            ]
        )
        envelope = {
            "source_system": rng.choice(["shop", "Unknown", "NA", None]),
            "received_at": received_at,
        }
        updated_at = rng.choice([received_at - delay] * 5 + [None])
        messages.append(
            {**order, **envelope, "feed_id": feed_id, "updated_at": updated_at}
        )
    messages += rng.choices(messages, k=30)
    return rng.sample(messages, len(messages))


def _make_edge_case_files(rng: random.Random) -> list[dict]:
    columns = list(schema.ORDER_COLUMNS)
    records = make_edge_case_orders(rng, 40)
    headers = {
        "plain.csv": columns,
        "Reordered.csv": sorted(columns),
        "é-extra.csv": ["note", *columns, "b,c"],
        "extra-moved.csv": [*columns, "note"],
        "quoted.csv": columns,
        "marked.csv": columns,
        "lacking.csv": ["rebate", *columns[3:]],
        "repeating.csv": [*columns, "cost"],
    }
    files = {
        "header-only.csv": [csv_line(columns)],
        "open-header.csv": ['"order_id,x', "1,2"],
        "blank.csv": ["", "a", ""],
    }
    for file_name, header in headers.items():
        sampled_records = rng.sample(records, 25)
        data_rows = [
            [record.get(column, rng.choice(["", "NA", "x"])) for column in header]
            for record in sampled_records
        ]
        lines = [
            csv_line(row, quote_all=file_name == "quoted.csv")
            for row in (header, *data_rows)
        ]
        lines += [
            "",
            " ",
            lines[1] + ",",
            lines[2][:20],
            '"' + lines[3],
            lines[4] + '"x',
        ]
        files[file_name] = [
            "\ufeff" * (file_name == "marked.csv") + lines[0],
            *lines[1:],
        ]
    rows = [
        {"file_name": file_name, "line_no": 3 + 2 * index, "line_text": text}
        for file_name, lines in files.items()
        for index, text in enumerate(lines)
    ]
    return [
        {**row, "line_id": line_id}
        for line_id, row in enumerate(rng.sample(rows, len(rows)))
    ]


def _make_edge_case_rules() -> list[dict]:
    bounds = (2.5, NAN, INF, None)
    checks = [
        *(
            (column, "required", None, None)
            for column in ("order_id", "segment", "order_date", "cost", "Cost", None)
        ),
        *(
            ("shipping_delay_days", kind, bound, None)
            for kind in ("minimum", "maximum")
            for bound in bounds
        ),
        ("profit_margin", "minimum", 0.0, None),
        ("order_date", "minimum", 0.0, None),
        ("region", "maximum", 1.0, None),
        *(
            ("region", "one_of", None, values)
            for values in ([" NORTH", None, "south"], [], [None], [" "], None)
        ),
        ("customer_id", "one_of", None, ["cust-1", "CUST-2"]),
        ("data_quality_flag", "one_of", None, ["OK"]),
        ("quantity", "one_of", None, ["2"]),
        ("region", "Required", None, None),
        ("region", None, None, None),
    ]
    rules = [(*check, True) for check in checks] + [
        (*checks[0], False),
        (*checks[5], None),
    ]
    return [
        dict(zip(schema.RULE_SHEET_SCHEMA.names, (n, f"rule {n % 9}", *rule)))
        for n, rule in enumerate(rules)
    ]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate small versions of all input tables, covering the edge cases the jobs must handle."""
    rng = random.Random(seed)
    history = make_edge_case_orders(rng, 600)
    row_ids = rng.sample(range(-50, 900), len(history))
    decisions = [
        {
            "review_id": review_id,
            "row_id": rng.choice([*row_ids[:120], 5000]),
            "verdict": rng.choice(
                ["keep", " DROP ", "amend", "Amend\xa0", "unsure", None]
            ),
            "amended_discount": rng.choice([0.12345, -0.2, 1.0, NAN, None]),
            "reviewer": "desk",
            "reviewed_at": rng.choice(
                [None, START, START + timedelta(days=3), START + timedelta(days=9)]
            ),
        }
        for review_id in rng.sample(range(999), 200)
    ]
    return {
        "raw_orders": [
            {**order, "row_id": row_id} for row_id, order in zip(row_ids, history)
        ],
        "order_feed": _make_edge_case_feed(rng, history),
        "order_file_lines": _make_edge_case_files(rng),
        "review_decisions": decisions,
        "business_rules": _make_edge_case_rules(),
        "branch_orders": make_orders(*make_edge_case_orders(rng, 300)),
    }
