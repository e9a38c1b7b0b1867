"""Expected results of the harmonized layer, as DuckDB reference queries over the feeds."""

from tillhouse.functions import sql
from tillhouse.plans.staging.sql import (
    IDENTIFIED_PRODUCTS,
    ONLINE_LINES,
    STAGE_SHOP_LINES,
)

CONFORMED_ORDER_LINES = f"""
SELECT {sql.surrogate_key("channel_code", "order_id")} AS order_key, * FROM (
    SELECT channel_code, order_id, order_item_id AS line_id, customer_id AS buyer_id, product_id,
        created_at AS ordered_at, currency, quantity, total_price AS amount, false AS is_cancelled
    FROM ({ONLINE_LINES})
    UNION ALL
    SELECT 'POS', receipt_id, item.receipt_line_id, NULL, item.product_id, transaction_ts, 'EUR', item.quantity,
        {sql.round_to_cents("item.quantity * item.unit_price")}, false
    FROM {sql.elements(sql.latest("pos_receipts"), "receipt_lines")}
    UNION ALL
    SELECT 'WS', order_id, item.order_line_id, org_account_id, item.product_id, order_ts, currency, item.quantity,
        {sql.round_to_cents("item.quantity * item.unit_price")}, coalesce(lower({sql.trimmed("status")}) = 'cancelled', false)
    FROM {sql.elements(sql.latest("wholesale_orders"), "order_lines")})"""

_REFUNDS = f"""(
SELECT * FROM (
    SELECT *, {sql.json_of_type("refund_line_items", "ARRAY")} -> '$[*]' AS items FROM {sql.latest("payment_tx")}
    WHERE tx_type = 'refund' AND channel_code IN ('AMZ', 'DTC'))
WHERE list_bool_and([coalesce(json_type(i) = 'OBJECT', false) FOR i IN items]))"""

CONFORMED_RETURNS = f"""
SELECT 'POS' AS channel_code, receipt_id AS document_id, line_no, receipt_id AS order_id, item.product_id,
    item.return_date, item.quantity, item.amount, 'EUR' AS currency, lower({sql.null_if_blank("item.reason")}) AS reason
FROM {sql.elements(sql.latest("pos_receipts"), "return_lines")}
UNION ALL
SELECT channel_code, payment_tx_id, line_no, order_id, item ->> 'product_id', {sql.utc_day("tx_ts")},
    {sql.parse_quantity("item ->> 'quantity'")}, {sql.parse_amount("item ->> 'amount'")}, currency,
    lower({sql.null_if_blank("item ->> 'reason'")})
FROM {sql.elements(_REFUNDS, "items")}"""

_CONTACTS = f"""(
SELECT source, {sql.clean_text("id")} AS buyer_id, if(contains(mail, '@'), lower({sql.trimmed("mail")}), NULL) AS email,
    nullif(regexp_extract(regexp_replace(phone, '[^0-9]', '', 'g'), '.{{7,}}'), '') AS digits
FROM (
    SELECT 'shop' AS source, id, email AS mail, NULL AS phone FROM shop_customer_rows
    UNION ALL SELECT 'customer', customer_id, email, phone FROM master_customers
    UNION ALL SELECT 'account', account_id, company_email, company_phone FROM master_accounts)
WHERE buyer_id IS NOT NULL)"""

CUSTOMER_EMAIL_XREF = f"""
SELECT email, count(DISTINCT buyer_id) FILTER (source = 'shop') AS shop_ids,
    count(DISTINCT buyer_id) FILTER (source = 'customer') AS customer_ids,
    count(DISTINCT buyer_id) FILTER (source = 'account') AS account_ids, count(DISTINCT buyer_id) AS distinct_ids,
    min(buyer_id) AS primary_id, count(DISTINCT source)::INT AS source_count
FROM {_CONTACTS} WHERE email IS NOT NULL GROUP BY email"""

CUSTOMER_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE uses AS (SELECT DISTINCT buyer_id, unnest([email, digits]) AS contact FROM {_CONTACTS}),
links AS (SELECT DISTINCT a.buyer_id AS one, b.buyer_id AS other FROM uses a JOIN uses b USING (contact)),
reached AS (
    SELECT DISTINCT buyer_id, buyer_id AS member FROM uses
    UNION SELECT buyer_id, other FROM reached JOIN links ON member = one
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT buyer_id, min(member) AS cluster_id FROM reached GROUP BY buyer_id)"""

NEAR_DUPLICATE_CUSTOMERS = f"""
WITH people AS (
    SELECT {sql.null_if_blank("customer_id")} AS id,
        {sql.null_if_blank(f"{sql.json_of_type('address_json', 'OBJECT')} ->> 'zip_code'")} AS zip_code,
        string_split(lower({sql.null_if_blank("first_name")} || ' ' || {sql.null_if_blank("last_name")}), '') AS letters
    FROM {sql.latest_rows_per_key("master_customers", sql.trimmed("customer_id"), "row_id")}
), pairs AS (
    SELECT a.id AS left_id, b.id AS right_id, zip_code, a.letters AS one, b.letters AS other,
        list_distinct(a.letters || b.letters) AS alphabet
    FROM people a JOIN people b USING (zip_code) WHERE a.id < b.id AND a.letters IS NOT NULL AND b.letters IS NOT NULL
)
-- DuckDB counts edits in bytes, so each pair of names is spelled in one-byte letters first.
SELECT left_id, right_id, zip_code, levenshtein(
    array_to_string([chr(list_position(alphabet, letter)) FOR letter IN one], ''),
    array_to_string([chr(list_position(alphabet, letter)) FOR letter IN other], ''))::INT AS distance
FROM pairs WHERE distance <= 2"""

CUSTOMER_HISTORY_SCD2 = f"""
WITH observed AS (
    SELECT {sql.clean_text("id")} AS customer_id, interval_start, lower({sql.clean_text("email")}) AS email,
        {sql.is_verified("verified_email")} AS verified_email, {sql.clean_text("addresses_json")} AS addresses_json
    FROM {sql.latest_rows_per_key("shop_customer_rows", f"{sql.clean_text('id')}, interval_start", "row_id")}
), starts AS (
    SELECT * FROM observed WHERE customer_id IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY interval_start)
    QUALIFY email IS DISTINCT FROM lag(email) OVER w OR verified_email IS DISTINCT FROM lag(verified_email) OVER w
        OR addresses_json IS DISTINCT FROM lag(addresses_json) OVER w
)
SELECT customer_id, (row_number() OVER w)::INT AS version_no, email, verified_email, addresses_json,
    interval_start AS valid_from, lead(interval_start) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY customer_id ORDER BY interval_start)"""

_DAILY_ENTRIES = sql.latest_rows_per_key(
    f"({IDENTIFIED_PRODUCTS})", "pull_date, product_id", "row_id"
)

PRODUCT_SNAPSHOT_MERGE = f"""
WITH entries AS {_DAILY_ENTRIES},
states AS (
    SELECT product_id, pull_date, title, brand, status, price,
        if(row_id IS NULL, 'absent', json_array(title, brand, status, price)::VARCHAR) AS state
    FROM (SELECT DISTINCT product_id FROM entries) CROSS JOIN (SELECT DISTINCT pull_date FROM market_catalog_rows)
    LEFT JOIN entries USING (product_id, pull_date)
), changes AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY product_id ORDER BY pull_date)
)
SELECT product_id, pull_date AS valid_from, lead(pull_date) OVER w AS valid_to,
    CASE WHEN lead(state) OVER w = 'absent' THEN 'removed' WHEN valid_to IS NOT NULL THEN 'changed' END AS end_reason,
    title, brand, status, price
FROM changes WINDOW w AS (PARTITION BY product_id ORDER BY pull_date) QUALIFY state <> 'absent'"""

LINES_AT_CATALOG_VERSION = f"""
SELECT order_item_id, product_id, l.price, pull_date, e.row_id IS NOT NULL AS is_listed, e.status AS catalog_status,
    {sql.parse_amount("e.price")} AS catalog_price
FROM (
    SELECT *, (SELECT max(pull_date) FROM market_catalog_rows WHERE pull_date <= order_date) AS pull_date
    FROM (SELECT *, {sql.utc_day("created_at")} AS order_date FROM ({STAGE_SHOP_LINES}))) l
LEFT JOIN {_DAILY_ENTRIES} e USING (pull_date, product_id)"""

ORDERS_AT_CUSTOMER_VERSION = f"""
SELECT o.*, version_no, email, verified_email, addresses_json, is_current
FROM (
    SELECT order_id, customer_id, min(created_at) AS created_at
    FROM ({STAGE_SHOP_LINES}) WHERE customer_id IS NOT NULL GROUP BY ALL) o
LEFT JOIN ({CUSTOMER_HISTORY_SCD2}) v
    ON v.customer_id = o.customer_id AND valid_from <= created_at AND (valid_to IS NULL OR created_at < valid_to)"""
