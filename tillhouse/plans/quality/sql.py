"""DuckDB reference queries over the feeds, defining the expected results of the tests, monitors and reconciliations."""

from tillhouse.functions import sql
from tillhouse.plans.harmonized import sql as harmonized
from tillhouse.plans.ingest.sql import INGEST_SHOP_ORDERS
from tillhouse.plans.inventory.sql import FACT_INVENTORY_DAILY
from tillhouse.plans.quality.declared import MODEL_RELATIONSHIPS
from tillhouse.plans.semantic import sql as semantic
from tillhouse.plans.staging.sql import STAGE_MARKET_LINES, STAGE_SHOP_LINES


def _build_test_query(
    table: str, column: str, check: str, values_query: str, accepted: str = ""
) -> str:
    failures_query = {
        "not_null": "SELECT 1 FROM tested WHERE v IS NULL",
        "unique": "SELECT v FROM tested GROUP BY v HAVING count(v) > 1",
        "accepted_values": f"SELECT DISTINCT v FROM tested WHERE v NOT IN ({accepted})",
    }[check]
    return f"""(WITH tested(v) AS ({values_query})
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{check}' AS check_name,
        (SELECT count(*) FROM tested) AS total_rows, count(*) AS failures, count(*) = 0 AS passed FROM ({failures_query}))"""


def _build_raw_test_queries(table: str, check: str, *columns: str) -> list[str]:
    def build_values_query(column: str) -> str:
        array, _, field = column.rpartition(".")
        return (
            f"SELECT item.{field} FROM {sql.elements(table, array)}"
            if array
            else f"SELECT {field} FROM {table}"
        )

    return [
        _build_test_query(table, column, check, build_values_query(column))
        for column in columns
    ]


def _build_lookup_test_queries(
    table: str, check: str, columns: str, accepted: str = ""
) -> list[str]:
    latest_filter = (
        f" WHERE pull_date = (SELECT max(pull_date) FROM {table})"
        if table == "market_catalog_rows"
        else ""
    )
    return [
        _build_test_query(
            table,
            column,
            check,
            f"SELECT nullif({column}::VARCHAR, '') FROM {table}{latest_filter}",
            accepted,
        )
        for column in columns.split()
    ]


_ELEMENT_IDS = {
    "pos_receipts": [
        "receipt_lines.receipt_line_id",
        "tenders.tender_id",
        "return_lines.return_id",
    ],
    "wholesale_orders": ["order_lines.order_line_id", "shipments.shipment_item_id"],
}
_LINEAGE = [
    "ingested_at",
    "load_at",
    "load_id",
    "source_file",
    "source_ts",
    "ingestion_uuid",
]

RAW_SOURCE_TESTS = " UNION ALL ".join(
    query
    for feed, key in sql.TYPED_FEED_KEYS.items()
    for query in _build_raw_test_queries(
        feed, "not_null", key, *_LINEAGE, *_ELEMENT_IDS.get(feed, [])
    )
    + _build_raw_test_queries(feed, "unique", key, *_ELEMENT_IDS.get(feed, []))
)

LOOKUP_TABLE_TESTS = " UNION ALL ".join(
    [
        *_build_lookup_test_queries(
            "master_customers",
            "not_null",
            "customer_id first_name last_name email country city",
        ),
        *_build_lookup_test_queries("master_customers", "unique", "customer_id email"),
        *_build_lookup_test_queries(
            "master_accounts",
            "not_null",
            "account_id company_name company_email company_country city",
        ),
        *_build_lookup_test_queries(
            "master_accounts", "not_null", "company_credit_limit company_currency"
        ),
        *_build_lookup_test_queries("master_accounts", "unique", "account_id"),
        *_build_lookup_test_queries(
            "master_accounts", "accepted_values", "company_currency", "'EUR', 'GBP'"
        ),
        *_build_lookup_test_queries(
            "market_catalog_rows",
            "not_null",
            "product_id asin seller_sku title brand product_type",
        ),
        *_build_lookup_test_queries(
            "market_catalog_rows", "not_null", "status quantity price currency"
        ),
        *_build_lookup_test_queries("market_catalog_rows", "unique", "product_id"),
        *_build_lookup_test_queries(
            "market_catalog_rows",
            "accepted_values",
            "status",
            "'Available', 'OutOfStock'",
        ),
        *_build_lookup_test_queries(
            "market_catalog_rows", "accepted_values", "currency", "'EUR'"
        ),
    ]
)

_RECEIPT_PRODUCTS = (
    f"item.product_id FROM {sql.elements('pos_receipts', 'receipt_lines')}"
)

FOREIGN_KEY_ORPHANS = " UNION ALL ".join(
    f"""SELECT '{name}' AS relationship, v AS orphan_value, count(*) AS child_rows FROM (SELECT {child}) children(v)
    WHERE v IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT {parent}) parents(p) WHERE p = v) GROUP BY v"""
    for name, child, parent in [
        (
            "shop_customer",
            "customer_id FROM shop_order_lines",
            "id FROM shop_customer_rows",
        ),
        (
            "shop_product",
            "product_id FROM shop_order_lines",
            "product_id FROM market_catalog_rows",
        ),
        ("receipt_product", _RECEIPT_PRODUCTS, "product_id FROM market_catalog_rows"),
        (
            "wholesale_account",
            "org_account_id FROM wholesale_orders",
            "account_id FROM master_accounts",
        ),
        (
            "payment_invoice",
            "invoice_id FROM payment_tx",
            "invoice_id FROM wholesale_orders",
        ),
        (
            "payment_shop_order",
            "order_id FROM payment_tx WHERE channel_code = 'DTC'",
            "order_id FROM shop_order_lines",
        ),
    ]
)

COMPOSITE_KEY_DUPLICATES = f"""
SELECT table_name, key_text, count(*) AS row_count, count(DISTINCT price) AS price_count, price_count > 1 AS conflicting
FROM (
    SELECT 'market_catalog_rows' AS table_name, pull_date || '|' || product_id AS key_text, price
    FROM market_catalog_rows
    UNION ALL SELECT 'price_list', product_id || '|' || currency || '|' || effective_from, contract_price::VARCHAR
    FROM {sql.latest("price_list")})
WHERE key_text IS NOT NULL GROUP BY table_name, key_text HAVING row_count > 1"""

_HOURLY_FEEDS = {
    "shop_order_lines": ("interval_start", 24),
    "shop_customer_rows": ("interval_start", 24),
    "market_order_pulls": ("interval_start", 48),
    "pos_receipts": ("ingested_at", 24),
    "wholesale_orders": ("ingested_at", 48),
    "payment_tx": ("ingested_at", 24),
    "stock_moves": ("ingested_at", 24),
    "price_list": ("ingested_at", 48),
}

_LATEST_LOADS = " UNION ALL ".join(
    f"SELECT '{feed}' AS table_name, max({column}) AS last_loaded_at, {hours} AS warn_after_hours FROM {feed}"
    for feed, (column, hours) in _HOURLY_FEEDS.items()
)

SOURCE_FRESHNESS = f"""
SELECT *, floor((epoch_us({sql.CLOSING_TIME}) - epoch_us(last_loaded_at)) / 1e6)::BIGINT AS age_seconds,
    if(age_seconds <= 3600 * warn_after_hours, 'pass', 'warn') AS verdict
FROM ({_LATEST_LOADS})"""

_DAILY_COUNTS = " UNION ALL ".join(
    f"SELECT '{feed}' AS table_name, {sql.utc_day(column)} AS load_date, count(*) AS n FROM {feed} GROUP BY load_date"
    for feed, (column, _) in _HOURLY_FEEDS.items()
)
_LOAD_DATE_SPINE = (
    "unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE"
)

DAILY_ROW_COUNT_CHECK = f"""
WITH counts AS ({_DAILY_COUNTS})
SELECT table_name, load_date, coalesce(n, 0) AS row_count, n IS NOT NULL AS passed,
    max(if(n > 0, load_date, NULL)) OVER (PARTITION BY table_name ORDER BY load_date) AS last_loaded_date
FROM (SELECT unnest({list(_HOURLY_FEEDS)}) AS table_name, * FROM (SELECT {_LOAD_DATE_SPINE} AS load_date FROM counts))
LEFT JOIN counts USING (table_name, load_date)"""

LOAD_VOLUME_ANOMALIES = f"""
WITH counts AS (SELECT * FROM ({_DAILY_COUNTS}) WHERE table_name IN {tuple(sql.TYPED_FEED_KEYS)}),
filled AS (
    SELECT table_name, load_date, coalesce(n, 0) AS row_count
    FROM (SELECT table_name, {_LOAD_DATE_SPINE} AS load_date FROM counts GROUP BY table_name)
    LEFT JOIN counts USING (table_name, load_date)
), baselines AS (
    SELECT d.*, avg(b.row_count) AS baseline_mean, stddev_samp(b.row_count) AS baseline_stddev
    FROM filled d JOIN filled b ON b.table_name = d.table_name AND d.load_date - b.load_date BETWEEN 1 AND 14
    GROUP BY ALL HAVING count(*) = 14
)
SELECT *, CASE WHEN row_count > baseline_mean + 3 * baseline_stddev THEN 'high'
    WHEN row_count < baseline_mean - 3 * baseline_stddev THEN 'low' ELSE 'normal' END AS verdict
FROM baselines"""

LOAD_AUDIT_LEDGER = " UNION ALL ".join(
    f"""SELECT '{feed}' AS table_name, load_id, min(source_file) AS source_file, min(ingested_at) AS ingested_at,
        max(load_at) AS load_at, count(*) AS row_count, count(DISTINCT ingestion_uuid) AS record_count,
        count(DISTINCT {key}) AS key_count, count(*) FILTER (n = 1) AS new_key_count,
        count(DISTINCT ingestion_uuid) FILTER (epoch_us(load_at) - epoch_us(source_ts) > 86400000000) AS late_records
    FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY ingested_at, ingestion_uuid) AS n FROM {feed})
    GROUP BY load_id"""
    for feed, key in sql.TYPED_FEED_KEYS.items()
)

_REJECTION_REASONS = ", ".join(
    [
        *(
            f"if({sql.null_if_blank(name)} IS NULL, '{name}_missing', NULL)"
            for name in ("order_id", "order_item_id")
        ),
        *(
            f"CASE WHEN {name} IS NULL THEN '{name}_missing' WHEN {parse(name)} IS NULL THEN '{name}_malformed' END"
            for name, parse in [
                ("created_at", sql.parse_time),
                ("quantity", sql.parse_quantity),
                ("price", sql.parse_amount),
                ("total_price", sql.parse_amount),
            ]
        ),
    ]
)

QUARANTINE_SHOP_LINES = f"""
SELECT row_id, file_name, order_id, order_item_id, list_sort(list_distinct([{_REJECTION_REASONS}])) AS reasons
FROM shop_order_lines WHERE len(reasons) > 0"""

LINE_TOTAL_CHECK = f"""
SELECT *, stated_total - expected_total AS difference
FROM (
    SELECT row_id, order_item_id,
        {sql.round_to_cents(f"{sql.parse_amount('price')} * {sql.parse_quantity('quantity')}")} AS expected_total,
        {sql.parse_amount("total_price")} AS stated_total
    FROM shop_order_lines)
WHERE stated_total <> expected_total"""

RECEIPT_BALANCE_CHECK = f"""
SELECT receipt_id, store_id, total_amount, line_sum, tender_sum, coalesce(line_sum = subtotal, false) AS lines_ok,
    coalesce(subtotal + tax_amount = total_amount, false) AS total_ok,
    coalesce(tender_sum = total_amount, false) AS tenders_ok
FROM (
    SELECT *, coalesce(list_sum([{sql.round_to_cents("l.quantity * l.unit_price")} FOR l IN receipt_lines]), 0) AS line_sum,
        coalesce(list_sum([t.amount FOR t IN tenders]), 0) AS tender_sum
    FROM {sql.latest("pos_receipts")})
WHERE NOT (lines_ok AND total_ok AND tenders_ok)"""

MARKET_ORDER_GRAIN_AUDIT = f"""
SELECT order_id, count(*) AS line_count, count(DISTINCT total_price) AS distinct_totals,
    sum(total_price) AS order_total, sum(DISTINCT total_price) AS kept_total, order_total - kept_total AS lost_amount
FROM ({STAGE_MARKET_LINES}) GROUP BY order_id"""

LAYER_RECONCILIATION = f"""
SELECT {sql.utc_day("created_at")} AS order_date, coalesce(upper({sql.null_if_blank("code")}), 'UNKNOWN') AS currency,
    count(DISTINCT id) FILTER (is_raw) AS raw_orders, coalesce(sum(total_price) FILTER (is_raw), 0) AS raw_amount,
    count(DISTINCT id) FILTER (NOT is_raw) AS staged_orders,
    coalesce(sum(total_price) FILTER (NOT is_raw), 0) AS staged_amount,
    raw_amount - staged_amount AS amount_gap, raw_orders = staged_orders AND amount_gap = 0 AS complete
FROM (
    SELECT true AS is_raw, id, created_at, currency AS code, total_price FROM ({INGEST_SHOP_ORDERS})
    UNION ALL SELECT false, order_id, created_at, currency, total_price FROM ({STAGE_SHOP_LINES}))
GROUP BY order_date, currency"""

TYPE_CONVERSION_REPORT = " UNION ALL ".join(
    f"""SELECT '{feed}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({name}) AS missing_count, count({name}) - count(typed) AS malformed_count,
        count(typed) AS converted_count
    FROM (SELECT *, {parse(name)} AS typed FROM {feed})"""
    for feed, columns, parse in [
        ("shop_order_lines", ["created_at", "processed_at"], sql.parse_time),
        ("shop_order_lines", ["quantity"], sql.parse_quantity),
        ("shop_order_lines", ["price", "total_price"], sql.parse_amount),
        ("shop_order_lines", ["is_b2b"], sql.parse_flag),
        ("shop_customer_rows", ["ingested_at", "source_ts"], sql.parse_time),
        ("market_catalog_rows", ["quantity"], sql.parse_quantity),
        ("market_catalog_rows", ["price"], sql.parse_amount),
    ]
    for name in columns
)

EXPORT_LINEAGE_CHECK = f"""
SELECT load_date, count(*) AS row_count, count(*) FILTER (f IS NULL OR l IS NULL OR s IS NULL) AS untraceable_rows,
    count(*) FILTER (l <> left(sha256(f), 32)) AS wrong_load_ids,
    count(*) FILTER (s <> left(sha256(l), 32)) AS wrong_session_ids,
    untraceable_rows + wrong_load_ids + wrong_session_ids = 0 AS passed
FROM (
    SELECT {sql.utc_day("interval_start")} AS load_date, {sql.clean_text("source_file")} AS f,
        {sql.clean_text("load_id")} AS l, {sql.clean_text("session_id")} AS s
    FROM shop_customer_rows)
GROUP BY load_date"""

_TESTED_MODELS = {
    "stage_shop_lines": STAGE_SHOP_LINES,
    "customer_history_scd2": harmonized.CUSTOMER_HISTORY_SCD2,
    "conformed_order_lines": harmonized.CONFORMED_ORDER_LINES,
    "conformed_returns": harmonized.CONFORMED_RETURNS,
    "dim_product": semantic.DIM_PRODUCT,
    "dim_buyer": semantic.DIM_BUYER,
    "dim_date": semantic.DIM_DATE,
    "fact_orders": semantic.FACT_ORDERS,
    "fact_payments": semantic.FACT_PAYMENTS,
    "fact_inventory_daily": FACT_INVENTORY_DAILY,
}

_RELATIONSHIP_TESTS = " UNION ALL ".join(
    f"""SELECT '{child}' AS child_model, '{parent}' AS parent_model, count(*) AS total_rows,
        count(*) FILTER (has_null) AS null_rows, count(*) FILTER (NOT has_null AND NOT has_parent) AS orphan_rows,
        count(DISTINCT tested) FILTER (NOT has_null AND NOT has_parent) AS orphan_values, orphan_rows = 0 AS passed
    FROM (
        SELECT row({", ".join(columns)}) AS tested, {" OR ".join(f"{name} IS NULL" for name in columns)} AS has_null,
            EXISTS (FROM {parent} p WHERE {" AND ".join(f"c.{child_key} = p.{parent_key}" for child_key, parent_key in columns.items())})
                AS has_parent
        FROM {child} c)"""
    for child, parent, columns in MODEL_RELATIONSHIPS
)

CROSS_LAYER_TESTS = f"""
WITH {", ".join(f"{name} AS MATERIALIZED ({query})" for name, query in _TESTED_MODELS.items())}
{_RELATIONSHIP_TESTS}"""
