"""Expected results of the staging jobs, as DuckDB SQL queries over the feeds."""

from tillhouse.functions import sql
from tillhouse.plans.ingest.sql import ACCEPTED_RECORDS


def _build_staging_query(source: str, order_by: str) -> str:
    return f"""
SELECT * EXCLUDE (arrival) FROM (
    SELECT {sql.null_if_blank("order_item_id")} AS order_item_id, {sql.null_if_blank("order_id")} AS order_id,
        {sql.null_if_blank("customer_id")} AS customer_id, {sql.null_if_blank("product_id")} AS product_id,
        upper({sql.null_if_blank("currency")}) AS currency, {sql.parse_time("created_at")} AS created_at,
        {sql.parse_time("processed_at")} AS processed_at, {sql.parse_quantity("quantity")} AS quantity,
        {sql.parse_amount("price")} AS price, {sql.parse_amount("total_price")} AS total_price,
        {sql.parse_flag("is_b2b")} AS is_b2b, interval_start AS ingested_at, {order_by} AS arrival
    FROM {source})
WHERE order_item_id IS NOT NULL AND order_id IS NOT NULL AND created_at IS NOT NULL AND quantity IS NOT NULL
    AND price IS NOT NULL AND total_price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY arrival DESC) = 1"""


def shop_lines_landed_before(cutoff: str) -> str:
    return _build_staging_query(
        f"(SELECT * FROM shop_order_lines WHERE interval_start < {cutoff})", "row_id"
    )


STAGE_SHOP_LINES = _build_staging_query("shop_order_lines", "row_id")

STAGE_MARKET_LINES = _build_staging_query(f"({ACCEPTED_RECORDS})", "[pull_id, line_no]")

SHOP_ORDER_ROLLUP = f"""
SELECT order_id, created_at, currency, customer_id, is_b2b, count(DISTINCT product_id) AS product_count,
    sum(quantity)::BIGINT AS total_quantity, sum(total_price) AS total_price
FROM ({STAGE_SHOP_LINES}) WHERE currency IS NOT NULL AND customer_id IS NOT NULL AND is_b2b IS NOT NULL GROUP BY ALL"""

ONLINE_LINES = f"""
SELECT 'DTC' AS channel_code, * FROM ({STAGE_SHOP_LINES}) UNION ALL SELECT 'AMZ', * FROM ({STAGE_MARKET_LINES})"""

CAP_ORDERS_PER_BUYER = f"""
SELECT *, row_number() OVER (PARTITION BY channel_code, customer_id ORDER BY created_at, order_id)::INT AS order_no,
    count(*) OVER (PARTITION BY channel_code, customer_id) AS buyer_orders
FROM (
    SELECT channel_code, customer_id, order_id, min(created_at) AS created_at
    FROM ({ONLINE_LINES}) WHERE customer_id IS NOT NULL GROUP BY ALL)
QUALIFY order_no <= if(channel_code = 'DTC', 14, 4)"""

BUYER_NAME_BY_FLAG = f"""
SELECT o.*, CASE WHEN is_b2b THEN coalesce(company_name, '') ELSE {sql.full_name()} END AS buyer_name,
    coalesce(email, company_email) AS buyer_email, coalesce(address_json, company_address) AS shipping_address_json
FROM (SELECT DISTINCT order_id, customer_id, is_b2b = 'true' AS is_b2b FROM ({ACCEPTED_RECORDS})) o
LEFT JOIN master_customers c ON o.customer_id IS NOT DISTINCT FROM c.customer_id
LEFT JOIN master_accounts a ON o.customer_id IS NOT DISTINCT FROM a.account_id"""

NORMALIZE_ORDER_STATUS = f"""
SELECT * EXCLUDE (code), CASE
    WHEN code IN ('WS open', 'DTC pending', 'AMZ pending') THEN 'Pending'
    WHEN code IN ('WS closed', 'DTC paid', 'AMZ paid', 'AMZ fulfilled') THEN 'Completed'
    WHEN code IN ('WS cancelled', 'DTC voided', 'AMZ cancelled') THEN 'Cancelled'
    WHEN code IN ('DTC refunded', 'AMZ refunded') THEN 'Refunded'
    ELSE 'Unmapped' END AS standard_status
FROM (
    SELECT *, channel_code || ' ' || lower({sql.trimmed("raw_status")}) AS code FROM (
        SELECT 'WS' AS channel_code, order_id, status AS raw_status FROM {sql.latest("wholesale_orders")}
        UNION SELECT channel_code, order_id, if(channel_code = 'DTC', 'PAID', 'Dispatched') FROM ({ONLINE_LINES})))"""

SELLABLE_PRODUCTS = f"""
SELECT row_id, product_id, seller_sku, {sql.round_to_cents_half_even("amount")} AS price
FROM (SELECT *, {sql.parse_amount("price")} AS amount FROM market_catalog_rows)
WHERE pull_date = (SELECT max(pull_date) FROM market_catalog_rows)
    AND status = 'Available' AND product_id <> '' AND amount IS NOT NULL"""

IDENTIFIED_PRODUCTS = f"""
SELECT * FROM (SELECT * REPLACE ({sql.null_if_blank("product_id")} AS product_id) FROM market_catalog_rows)
WHERE product_id IS NOT NULL"""

FLATTEN_PRODUCT_ATTRIBUTES = f"""
WITH RECURSIVE nodes AS (
    SELECT product_id, NULL::VARCHAR AS path, {sql.json_of_type("attributes_json", "OBJECT")} AS node
    FROM {sql.latest_rows_per_key(f"({IDENTIFIED_PRODUCTS})", "product_id", "pull_date", "row_id")}
    UNION ALL
    SELECT product_id,
        if(json_type(node) = 'ARRAY', nodes.path || '[' || child.key || ']', concat_ws('.', nodes.path, child.key)),
        child.value
    FROM nodes, json_each(node) child WHERE json_type(node) IN ('OBJECT', 'ARRAY')
    QUALIFY child.id = max(child.id) OVER (PARTITION BY product_id, nodes.path, node, child.key)
), leaves AS (
    SELECT *, CASE json_type(node) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        ELSE 'number' END AS value_type
    FROM nodes WHERE json_type(node) NOT IN ('OBJECT', 'ARRAY')
)
SELECT product_id, path AS attribute_path, value_type, if(value_type <> 'number', node ->> '$', NULL) AS text_value,
    if(value_type = 'number', node ->> '$', NULL)::DOUBLE AS number_value
FROM leaves"""

FLATTEN_CUSTOMER_ADDRESSES = f"""
SELECT row_id, {sql.clean_text("id")} AS customer_id,
    CASE WHEN address IS NULL THEN 'default' WHEN doc IS NULL THEN 'invalid' ELSE 'parsed' END AS address_state,
    if(address IS NULL, 'Unknown', doc ->> 'street') AS street,
    if(address IS NULL, 'UNKNOWN', doc ->> 'zip_code') AS zip_code,
    if(address IS NULL, 'Unknown', doc ->> 'city') AS city,
    if(address IS NULL, 'Unknown', doc ->> 'country') AS country
FROM (
    SELECT *, {sql.json_of_type("address", "OBJECT")} AS doc
    FROM (SELECT *, {sql.clean_text("addresses_json")} AS address FROM shop_customer_rows))"""

BUYER_DIRECTORY = """
SELECT *, count(*) OVER (PARTITION BY buyer_id) AS rows_with_id
FROM (
    SELECT false AS is_b2b, row_id AS source_row_id, customer_id AS buyer_id, email, country FROM master_customers
    UNION ALL SELECT true, row_id, account_id, company_email, company_country FROM master_accounts)
WHERE buyer_id <> ''"""
