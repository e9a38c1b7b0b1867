"""Generate a worst-case copy of the feeds that still satisfies their minimal guarantees.

All corrupted strings are synthetic: unusual whitespace, edge-case numbers and timestamps, and malformed JSON. The copy
also contains nulls, null array elements, overlapping rules, and skewed keys that account for a third of their table.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import FEEDS
from tillhouse.sources.feeds import TYPED_FEEDS, get_feed_path

_NON_NULL_COLUMNS = {
    "interval_start",
    "file_name",
    "file_modified_at",
    "pull_date",
    "rule_kind",
    "channel_code",
}
_LINEAGE_COLUMNS = {
    "ingested_at",
    "load_at",
    "load_id",
    "source_file",
    "source_ts",
    "ingestion_uuid",
}

_SKEWED_COLUMNS = {
    "shop_order_lines": [("customer_id",), ("product_id",), ("order_id",)],
    "shop_customer_rows": [("id",)],
    "market_catalog_rows": [("product_id",)],
    "master_customers": [("address_json",), ("phone",)],
    "pos_receipts": [("store_id",), ("receipt_id",)],
    "wholesale_orders": [("org_account_id",)],
    "payment_tx": [("order_id",)],
    "stock_moves": [("product_id", "location_id", "tx_date")],
    "price_list": [("product_id",)],
    "stock_snapshots": [("product_id", "location_id")],
}

_PADDINGS = [" ", "\t", "\u00a0", "\u2003 ", "\r\n", "\u3000", "\u200b"]
_EDGE_CASE_STRINGS = [
    *(
        "",
        " ",
        "nan",
        "none",
        "None",
        "null",
        "#",
        "\\",
        '"',
        'a,"b"\nc',
        "a\r\nb",
        "a\rb",
        "a|b",
        "\U0001f3bf",
        "YES",
    ),
    *(
        "1e3",
        "+1",
        "1.",
        ".5",
        "-0",
        "0.125",
        "-0.125",
        "2.675",
        "1.0000001",
        "1234567890",
        "1,5",
        "\u0663",
    ),
    *(
        "2025-02-30T10:00:00",
        "2025-03-01",
        "2025-03-01T24:00:00",
        "2025-03-01T10:00:00.5",
        "2025-03-01t10:00:00",
    ),
    *(
        "2025-03-31 23:30:00-02:00",
        "2025-03-09T02:30:00",
        "2024-12-31T23:59:59Z",
        "2031-01-01T00:00:00+05:45",
    ),
]
_EDGE_CASE_JSON = [
    *(
        "{}",
        "[]",
        "null",
        "7",
        '"text"',
        "[1]",
        "[{}]",
        "[{}, null]",
        "{'street': 'x'}",
        '{"a": 1} {"a": 2}',
    ),
    '{"Street": "x", "zip_code": 1234, "city": true, "country": null}',
    '{"a": 1, "a": {"b": [[1.5, null], {"c": {"d": {"e": [false, "\\u00e9\\n"]}}}], "": 1e3, "f": {}}}',
    '[{"product_id": 7, "quantity": "x", "amount": 2.5, "reason": " TOO Big "}]',
    *(
        '{"data": {}}',
        '{"data": ""}',
        '{"data": [[]]}',
        '{"data": [null]}',
        '{"data": [{}]}',
        '{"data": 0}',
    ),
]


def write_corrupted_copy(data_dir: str, output_dir: Path, seed: int = 7) -> str:
    """Write a corrupted copy of every feed. Duplicate rows remain duplicates."""
    hot_values = {}
    for feed in FEEDS:
        table = pq.read_table(get_feed_path(data_dir, feed))
        rows = table.to_pylist()
        exempt = {
            table.column_names[0],
            *_NON_NULL_COLUMNS,
            *(_LINEAGE_COLUMNS if "load_at" in table.column_names else ()),
        }
        for row in rows:
            row_key = row[
                "ingestion_uuid" if feed in TYPED_FEEDS else table.column_names[0]
            ]
            rng = random.Random(f"{seed} {feed} {row_key}")
            for columns in _SKEWED_COLUMNS.get(feed, []):
                if rng.random() < 1 / 3:
                    row.update(
                        {
                            name: hot_values.setdefault(name, row[name])
                            for name in columns
                        }
                    )
            row.update(
                {
                    name: _corrupt_value(row[name], rng)
                    for name in table.column_names
                    if name not in exempt
                }
            )
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            get_feed_path(str(output_dir), feed),
        )
    return str(output_dir)


def _corrupt_value(value: object, rng: random.Random, rate: float = 0.03) -> object:
    if isinstance(value, str) and value.startswith(("{", "[")):
        return _corrupt_json(value, rng)
    if rng.random() < rate / 3:
        return None
    if isinstance(value, list):
        return [_corrupt_value(element, rng, rate) for element in value]
    if isinstance(value, dict):
        return {name: _corrupt_value(field, rng, rate) for name, field in value.items()}
    if value is None or rng.random() >= rate:
        return value
    if isinstance(value, str):
        padded = rng.choice(_PADDINGS) + value + rng.choice(_PADDINGS)
        return rng.choice(
            [padded, padded, value.upper(), rng.choice(_EDGE_CASE_STRINGS)]
        )
    if isinstance(value, bool):
        return rng.choice(["true", 1, not value])
    if isinstance(value, datetime | date):
        return value + timedelta(days=rng.choice([-400, -40, -1, 1, 40, 400]))
    if isinstance(value, Decimal):
        return rng.choice(
            [
                -value,
                Decimal(0),
                value + Decimal("0.004999999"),
                value + Decimal("0.005"),
            ]
        )
    return rng.choice([-value, 0])


def _corrupt_json(text: str, rng: random.Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(
            [None, text[:-1], text + "}", text + " x", f" {text}\n", *_EDGE_CASE_JSON]
        )
    try:
        return json.dumps(_corrupt_value(json.loads(text), rng, rate=0.015))
    except json.JSONDecodeError:
        return text
