"""DuckDB reference queries that compute the expected output of the raw layer jobs from the feeds."""

from tillhouse.functions import sql
from tillhouse.sources.records import RECORD_TABLES, get_record_fields

_PARTITION_DAYS = {
    "pos_receipts": "business_date",
    "wholesale_orders": sql.utc_day("order_ts"),
    "payment_tx": sql.utc_day("tx_ts"),
    "stock_moves": sql.utc_day("ingested_at"),
    "price_list": sql.utc_day("ingested_at"),
}

PROMOTE_RAW_LAYER = " UNION ALL ".join(
    f"""SELECT '{feed}' AS table_name, {day} AS partition_date, count(*) AS row_count,
        count(DISTINCT {sql.TYPED_FEED_KEYS[feed]}) AS key_count, max(load_at) AS last_load_at
    FROM {feed} GROUP BY partition_date""" for feed, day in _PARTITION_DAYS.items()
)

READ_PARTITION_RANGE = f"""
SELECT {sql.utc_day("tx_ts")} AS partition_date, payment_tx_id, channel_code, tx_ts, amount, ingestion_uuid
FROM payment_tx WHERE partition_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'"""

LATEST_RECEIPTS = f"""
SELECT receipt_id, business_date, store_id, transaction_ts, total_amount, ingested_at, ingestion_uuid,
    coalesce(len(receipt_lines), 0)::INT AS line_count, coalesce(len(return_lines), 0)::INT AS return_count, rows_seen
FROM {sql.latest("pos_receipts")}
JOIN (SELECT receipt_id, count(*) AS rows_seen FROM pos_receipts GROUP BY ALL) USING (receipt_id)"""

UPSERT_WHOLESALE_ORDERS = f"""
SELECT order_id, org_account_id, order_ts, status, invoice_id, amount_due, ingested_at, ingestion_uuid,
    first_ingested_at
FROM {sql.latest("wholesale_orders")}
JOIN (SELECT order_id, min(ingested_at) AS first_ingested_at FROM wholesale_orders GROUP BY ALL) USING (order_id)"""

_PARSERS = {
    "string": str,
    "bigint": sql.parse_quantity,
    "decimal(38,9)": sql.parse_amount,
    "double": lambda expr: f"{sql.parse_amount(expr)}::DOUBLE",
    "timestamp": sql.parse_time,
    "date": sql.parse_date,
    "boolean": lambda expr: f"CASE {sql.trimmed(expr)} WHEN 'true' THEN true WHEN 'false' THEN false END",
}


def records(table: str) -> str:
    exprs = {
        name: _PARSERS[dtype](f"(doc ->> '{name}')")
        for name, dtype in get_record_fields(RECORD_TABLES[table]).items()
    }
    type_checks = (
        f"""CASE coalesce(json_type(doc -> '{name}'), 'NULL')
            WHEN 'NULL' THEN true WHEN 'OBJECT' THEN false WHEN 'ARRAY' THEN false ELSE {expr} IS NOT NULL END"""
        for name, expr in exprs.items()
    )
    return f"""(
    SELECT row_id, ingested_at, {", ".join(f'{expr} AS "{name}"' for name, expr in exprs.items())}
    FROM (SELECT *, {sql.json_of_type("record", "OBJECT")} AS doc FROM source_records WHERE raw_table = '{table}')
    WHERE doc IS NOT NULL AND {" AND ".join(type_checks)})"""


def latest_records(table: str, key: str) -> str:
    return sql.latest_rows_per_key(
        f"{records(table)} WHERE {key} IS NOT NULL", key, "ingested_at", "row_id"
    )


def _column_profile(name: str, dtype: str) -> str:
    column = f'"{name}"'
    sum_exprs = {
        "string": f"length({column})",
        "bigint": column,
        "decimal(38,9)": column,
        "boolean": f"{column}::INT",
    }
    date_expr = {"date": column, "timestamp": sql.utc_day(column)}.get(
        dtype, "NULL::DATE"
    )
    return f"""SELECT '{name}' AS column_name, count(*) AS row_count, count({column}) AS filled_count,
        count(DISTINCT {column}) AS distinct_count,
        {f"coalesce(sum({sum_exprs[dtype]}), 0)" if dtype in sum_exprs else "NULL"}::{sql.MONEY} AS value_total,
        min({date_expr}) AS first_day, max({date_expr}) AS last_day FROM promoted"""


PROMOTE_LANDED_TABLES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, * FROM (
    WITH promoted AS MATERIALIZED (
        SELECT * FROM {records(table)}
        WHERE {sql.utc_day("ingested_at") if contract.partition_by == "ingested_at" else contract.partition_by}
            BETWEEN DATE '2025-01-01' AND DATE '2025-06-30')
    {" UNION ALL ".join(_column_profile(name, dtype) for name, dtype in get_record_fields(contract).items())})"""
    for table, contract in RECORD_TABLES.items()
)
