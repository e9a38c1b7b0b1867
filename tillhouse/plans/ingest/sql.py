"""DuckDB reference queries that compute the expected output of each load from the feeds."""

from tillhouse.functions import sql


def _source_file(dataset: str, extension: str) -> str:
    path = f"datasets/source/{dataset}/dt=%Y-%m-%d/hr=%H/{dataset}_%Y%m%dT%H%M%S.{extension}"
    return f"strftime(timezone('UTC', interval_start), '{path}')"


def _uuid(row_key: str) -> str:
    return f"left({sql.surrogate_key('sha256(path)', row_key)}, 32)::UUID::VARCHAR"


_LINEAGE = f"""{sql.CLOSING_TIME} AS load_at, sha256(path) AS load_id, path AS source_file,
    {sql.CLOSING_TIME} AS source_ts, {_uuid("row_key")} AS ingestion_uuid"""

_ORDER_FIELDS = [
    "order_id",
    "customer_id",
    "created_at",
    "processed_at",
    "currency",
    "total_price",
    "is_b2b",
]
_RECORD_FIELDS = [*_ORDER_FIELDS, "order_item_id", "product_id", "quantity", "price"]

_DOCUMENTS = f"(SELECT pull_id, interval_start, {sql.json_of_type('payload', 'OBJECT')} AS doc FROM market_order_pulls)"

_RECORDS = f"""(
SELECT pull_id, interval_start, line_no, item, {", ".join(f"item ->> '{name}' AS {name}" for name in _RECORD_FIELDS)}
FROM {sql.elements(f"(SELECT pull_id, interval_start, doc -> '$.data[*]' AS records FROM {_DOCUMENTS})", "records")})"""

PAYLOAD_VALIDATION = f"""
WITH contents AS (
    SELECT pull_id, count(*) AS records, count(DISTINCT order_id) AS orders,
        bool_and(coalesce(json_type(item) = 'OBJECT', false)) AS all_objects,
        list_has_all(flatten(list(json_keys(item))), {_ORDER_FIELDS}) AS all_fields,
        bool_or(order_id IS NULL
            OR created_at IS NOT NULL AND {sql.parse_time("created_at")} IS NULL
            OR processed_at IS NOT NULL AND {sql.parse_time("processed_at")} IS NULL
            OR total_price IS NOT NULL AND {sql.parse_amount("total_price")} IS NULL
            OR is_b2b IS NOT NULL AND json_type(item, '$.is_b2b') <> 'BOOLEAN') AS any_bad
    FROM {_RECORDS} GROUP BY pull_id
), assessed AS (
    SELECT *, CASE
        WHEN doc IS NULL THEN 'invalid_json'
        WHEN coalesce((doc -> '$.data')::VARCHAR, 'null') IN ('null', '[]') THEN 'empty'
        WHEN NOT coalesce(all_objects, false) THEN 'not_list'
        WHEN NOT all_fields THEN 'missing_field'
        WHEN any_bad THEN 'bad_value'
        ELSE 'ok' END AS verdict
    FROM {_DOCUMENTS} LEFT JOIN contents USING (pull_id)
)
SELECT pull_id, verdict, if(all_objects, records, NULL) AS record_count, if(all_objects, orders, NULL) AS unique_orders,
    coalesce(all_objects AND records = TRY_CAST(doc ->> '$.metadata.record_count' AS DOUBLE)
        AND orders = TRY_CAST(doc ->> '$.metadata.unique_orders' AS DOUBLE), false) AS matches_metadata
FROM assessed"""

ACCEPTED_RECORDS = f"""
SELECT * FROM {_RECORDS} WHERE pull_id IN (SELECT pull_id FROM ({PAYLOAD_VALIDATION}) WHERE verdict = 'ok')"""

INGEST_MARKET_ORDERS = f"""
SELECT interval_start AS ingested_at, order_id AS amazon_order_id,
    {sql.utc_day(sql.parse_time("created_at"))} AS purchase_date, {sql.parse_time("processed_at")} AS last_update_date,
    'Dispatched' AS order_status, 'AFN' AS fulfillment_channel, 'Amazon.de' AS sales_channel,
    buyer_name, buyer_email, shipping_address_json, currency, {sql.parse_amount("total_price")} AS order_total,
    is_b2b = 'true' AS is_b2b, {_LINEAGE}
FROM (
    SELECT o.*, coalesce(company_name, {sql.full_name()}) AS buyer_name, coalesce(email, company_email) AS buyer_email,
        coalesce(address_json, company_address) AS shipping_address_json,
        {_source_file("amazon_orders", "json")} AS path,
        {sql.surrogate_key(*(f"o.{name}" for name in _ORDER_FIELDS), "c.row_id", "a.row_id")} AS row_key
    FROM (SELECT DISTINCT interval_start, {", ".join(_ORDER_FIELDS)} FROM ({ACCEPTED_RECORDS})) o
    LEFT JOIN master_customers c ON o.customer_id IS NOT DISTINCT FROM c.customer_id
    LEFT JOIN master_accounts a ON o.customer_id IS NOT DISTINCT FROM a.account_id)"""

_PRODUCT_FIELDS = """product_id asin seller_sku title brand model product_type status quantity attributes_json price
    currency""".split()

REFRESH_MARKET_CATALOG = f"""
SELECT timezone('UTC', pull_date::TIMESTAMP) AS ingested_at, asin, seller_sku, title, brand, model, attributes_json,
    {_LINEAGE}
FROM (
    SELECT DISTINCT * EXCLUDE (row_id), {sql.surrogate_key(*_PRODUCT_FIELDS)} AS row_key,
        strftime(pull_date, 'datasets/source/amazon_catalog/dt=%Y-%m-%d/amazon_catalog_%Y%m%d.json') AS path
    FROM market_catalog_rows WHERE pull_date = (SELECT max(pull_date) FROM market_catalog_rows))"""

INGEST_SHOP_CUSTOMERS = f"""
SELECT interval_start AS ingested_at, {sql.clean_text("id")} AS id, {sql.clean_text("email")} AS email,
    {sql.is_verified("verified_email")} AS verified_email, {sql.clean_text("addresses_json")} AS addresses_json,
    {sql.CLOSING_TIME} AS load_at, sha256(path) AS load_id, {sql.clean_text("session_id")} AS session_id,
    path AS source_file, coalesce({sql.parse_time("source_ts")}, {sql.CLOSING_TIME}) AS source_ts,
    {_uuid("row_id")} AS ingestion_uuid
FROM (SELECT *, {_source_file("shopify_customers", "csv")} AS path FROM shop_customer_rows)
WHERE interval_start NOT IN (SELECT interval_start FROM shop_customer_rows WHERE {sql.clean_text("id")} IS NULL)"""

_ORDER_COLUMNS = [
    "order_id",
    "created_at",
    "processed_at",
    "currency",
    "customer_id",
    "is_b2b",
]

INGEST_SHOP_ORDERS = f"""
WITH newest AS (
    SELECT * FROM shop_order_lines
    QUALIFY rank() OVER (PARTITION BY interval_start ORDER BY file_modified_at DESC, file_name DESC) = 1
), complete AS (
    SELECT * FROM newest WHERE {" AND ".join(f"{name} IS NOT NULL" for name in _ORDER_COLUMNS)}
), refused AS (
    SELECT interval_start FROM complete
    WHERE {sql.parse_time("created_at")} IS NULL OR {sql.parse_time("processed_at")} IS NULL
        OR quantity IS NOT NULL AND {sql.parse_quantity("quantity")} IS NULL
        OR total_price IS NOT NULL AND {sql.parse_amount("total_price")} IS NULL
), grouped AS (
    SELECT interval_start, {", ".join(_ORDER_COLUMNS)},
        coalesce(sum({sql.parse_quantity("quantity")}), 0) AS items,
        coalesce(sum({sql.parse_amount("total_price")}), 0) AS amount
    FROM complete ANTI JOIN refused USING (interval_start) GROUP BY ALL
)
SELECT interval_start AS ingested_at, {sql.trimmed("order_id")} AS id, {sql.parse_time("created_at")} AS created_at,
    {sql.parse_time("processed_at")} AS processed_at, 'PAID' AS financial_status, 'Fulfilled' AS fulfillment_status,
    {sql.trimmed("currency")} AS currency, items::{sql.MONEY} AS total_items,
    {sql.round_to_cents_half_even("amount")} AS total_price, {sql.trimmed("customer_id")} AS customer_id,
    'Shopify' AS source_name, 'na' AS utm_source, 'na' AS utm_medium, 'na' AS utm_campaign, {_LINEAGE}
FROM (
    SELECT *, {_source_file("shopify_orders", "csv")} AS path, {sql.surrogate_key(*_ORDER_COLUMNS)} AS row_key
    FROM grouped)"""

_IS_AFTER_SCHEMA_CHANGE = "ingested_at >= TIMESTAMPTZ '2025-04-01 00:00:00+00'"

EVOLVE_HOURLY_LOADS = f"""
SELECT 'ingest_market_orders' AS load_name, ingested_at, amazon_order_id AS record_id, load_id,
    if({_IS_AFTER_SCHEMA_CHANGE}, is_b2b, NULL) AS is_b2b, NULL::VARCHAR AS session_id, NULL::{sql.MONEY} AS total_items
FROM ({INGEST_MARKET_ORDERS})
UNION ALL
SELECT 'ingest_shop_customers', ingested_at, id, load_id, NULL, if({_IS_AFTER_SCHEMA_CHANGE}, session_id, NULL), NULL
FROM ({INGEST_SHOP_CUSTOMERS})
UNION ALL
SELECT 'ingest_shop_orders', ingested_at, id, load_id, NULL, NULL, if({_IS_AFTER_SCHEMA_CHANGE}, total_items, NULL)
FROM ({INGEST_SHOP_ORDERS})"""
