"""DuckDB reference queries that compute the expected fact and dimension tables from the feeds."""

from tillhouse.functions import sql
from tillhouse.plans.harmonized.sql import CONFORMED_ORDER_LINES, CONFORMED_RETURNS
from tillhouse.plans.raw.sql import latest_records
from tillhouse.plans.staging.sql import IDENTIFIED_PRODUCTS, ONLINE_LINES
from tillhouse.sources.seeds import COUNTRY_REGION, SALES_CHANNEL


def fx_rule_subquery(column: str, date_expr: str) -> str:
    return f"""(
    SELECT r.{column} FROM dated_rules r
    WHERE rule_kind = 'fx' AND from_currency = currency AND to_currency = 'EUR' AND r.rate IS NOT NULL
        AND valid_from <= {date_expr} AND (valid_to IS NULL OR {date_expr} <= valid_to)
    ORDER BY valid_from DESC, r.rule_id DESC LIMIT 1)"""


DIM_DATE = f"""
WITH seen(d) AS (
    SELECT business_date FROM pos_receipts UNION ALL SELECT {sql.utc_day("order_ts")} FROM wholesale_orders
    UNION ALL SELECT {sql.utc_day("tx_ts")} FROM payment_tx
), calendar(d) AS (
    SELECT unnest(generate_series(make_date(year(min(d)), 1, 1), make_date(year(max(d)), 12, 31), INTERVAL 1 DAY))::DATE
    FROM seen
)
SELECT d AS calendar_date, strftime(d, '%Y%m%d')::INT AS date_key, year(d)::INT AS calendar_year,
    quarter(d)::INT AS calendar_quarter, month(d)::INT AS calendar_month, {sql.truncate_to_month("d")} AS month_start,
    isoyear(d)::INT AS iso_year, week(d)::INT AS iso_week, isodow(d)::INT AS iso_weekday, isodow(d) > 5 AS is_weekend
FROM calendar"""

DIM_PRODUCT = f"""
SELECT {sql.surrogate_key("product_id")} AS product_key, product_id,
    {", ".join(f"{sql.null_if_blank(name)} AS {name}" for name in ("seller_sku", "title", "brand", "product_type"))},
    {sql.parse_amount("price")} AS list_price, min(pull_date) OVER (PARTITION BY product_id) AS first_seen,
    pull_date AS last_seen, pull_date = (SELECT max(pull_date) FROM market_catalog_rows) AS is_listed
FROM ({IDENTIFIED_PRODUCTS})
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY pull_date DESC, row_id DESC) = 1"""

DIM_BUYER = f"""
WITH people AS (
    SELECT {sql.null_if_blank("customer_id")} AS buyer_id, lower({sql.null_if_blank("email")}) AS own_email,
        nullif(concat_ws(' ', {sql.null_if_blank("first_name")}, {sql.null_if_blank("last_name")}), '') AS own_name,
        upper({sql.null_if_blank("country")}) AS own_country
    FROM {sql.latest_rows_per_key("master_customers", sql.trimmed("customer_id"), "row_id")}
), companies AS (
    SELECT {sql.null_if_blank("account_id")} AS buyer_id, *
    FROM {sql.latest_rows_per_key("master_accounts", sql.trimmed("account_id"), "row_id")}
)
SELECT {sql.surrogate_key("buyer_id")} AS buyer_key, buyer_id, row_id IS NOT NULL AS is_b2b,
    coalesce({sql.null_if_blank("company_name")}, own_name) AS buyer_name,
    coalesce(own_email, lower({sql.null_if_blank("company_email")})) AS email,
    coalesce(own_country, upper({sql.null_if_blank("company_country")})) AS country_code,
    CASE WHEN country_code IN ('DE', 'FR', 'NL', 'ES', 'IT') THEN 'EU' WHEN country_code = 'GB' THEN 'Non-EU'
        WHEN country_code = 'US' THEN 'North America' ELSE 'Unmapped' END AS region_name
FROM people FULL JOIN companies USING (buyer_id) WHERE buyer_id IS NOT NULL"""

FACT_ORDERS = f"""
SELECT *, {sql.round_to_cents(f"amount * if(currency = 'EUR', 1, {fx_rule_subquery('rate', 'order_date')})")} AS amount_eur
FROM (
    SELECT order_key, channel_code, order_id, {sql.utc_day("min(ordered_at)")} AS order_date, min(buyer_id) AS buyer_id,
        min(currency) AS currency, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units,
        coalesce(sum(amount), 0) AS amount
    FROM ({CONFORMED_ORDER_LINES}) WHERE NOT is_cancelled GROUP BY order_key, channel_code, order_id)"""

FACT_PAYMENTS = f"""
SELECT *, signed_amount - fee_amount AS net_amount FROM (
    SELECT channel_code, payment_tx_id AS payment_id, order_id, tx_ts AS paid_at, tx_type, NULL AS tender_type,
        currency, if(tx_type = 'refund', -amount, amount) AS signed_amount, coalesce(fee_amount, 0) AS fee_amount
    FROM {sql.latest("payment_tx")}
    UNION ALL
    SELECT 'POS', item.tender_id, receipt_id, transaction_ts, 'payment', lower({sql.null_if_blank("item.tender_type")}),
        'EUR', item.amount, 0
    FROM {sql.elements(sql.latest("pos_receipts"), "tenders")})"""

FACT_RETURNS = f"""
SELECT if(order_id IS NULL, NULL, {sql.surrogate_key("channel_code", "order_id")}) AS order_key,
    if(product_id IS NULL, NULL, {sql.surrogate_key("product_id")}) AS product_key, *,
    {sql.round_to_cents(f"amount * if(currency = 'EUR', 1, {fx_rule_subquery('rate', 'return_date')})")} AS amount_eur
FROM ({CONFORMED_RETURNS})"""

DIM_COUNTRY = f"""
SELECT {sql.surrogate_key("country_code")} AS country_key, country_code, country_name,
    coalesce(region, 'Unmapped') AS region_name, count(buyer_id) AS buyer_count
FROM (VALUES {", ".join(map(str, COUNTRY_REGION.rows))}) listed(country_code, country_name, region)
FULL JOIN (SELECT buyer_id, country_code FROM ({DIM_BUYER})) USING (country_code)
WHERE country_code IS NOT NULL GROUP BY ALL"""

DIM_SALES_CHANNEL = f"""
SELECT {sql.surrogate_key("channel_code")} AS channel_key, channel_code, channel_name,
    min({sql.utc_day("ordered_at")}) AS first_order_date, max({sql.utc_day("ordered_at")}) AS last_order_date
FROM (VALUES {", ".join(map(str, SALES_CHANNEL.rows))}) listed(channel_code, channel_name)
LEFT JOIN ({CONFORMED_ORDER_LINES}) USING (channel_code) GROUP BY ALL"""

FACT_FULFILLMENT = f"""
WITH orders AS (
    SELECT channel_code, order_id, {sql.utc_day("min(created_at)")} AS order_date FROM ({ONLINE_LINES}) GROUP BY ALL
), shipments AS (
    SELECT 'AMZ' AS channel_code, amazon_order_id AS order_id, shipment_item_id AS id, ship_date, delivery_date
    FROM {latest_records("raw_amazon_shipment_item", "shipment_item_id")}
    UNION ALL
    SELECT 'DTC', order_id, id, {sql.utc_day("created_at")}, NULL
    FROM {latest_records("raw_shopify_fulfillment", "id")} WHERE lower({sql.trimmed("status")}) = 'success'
)
SELECT *, (last_ship_date - order_date)::INT AS days_to_ship, (delivered_date - order_date)::INT AS days_to_deliver
FROM (
    SELECT channel_code, order_id, order_date, count(id) AS shipment_count, min(ship_date) AS first_ship_date,
        max(ship_date) AS last_ship_date,
        if(bool_and(delivery_date IS NOT NULL), max(delivery_date), NULL) AS delivered_date
    FROM orders LEFT JOIN shipments USING (channel_code, order_id) GROUP BY ALL)"""

FACT_PURCHASE_ORDERS = f"""
WITH purchases AS (
    SELECT 'POS' AS channel_code, order_id, supplier_id, product_id, order_date, quantity, delivery_date,
        if(delivery_date IS NULL, 'Pending', 'Completed') AS standard_status
    FROM {latest_records("raw_pos_purchase_orders", "order_id")}
    UNION ALL
    SELECT 'WS', po_id, supplier_id, product_id, order_date, quantity, {sql.parse_date("expected_delivery")},
        CASE lower({sql.trimmed("status")}) WHEN 'open' THEN 'Pending' WHEN 'closed' THEN 'Completed'
            WHEN 'cancelled' THEN 'Cancelled' ELSE 'Unmapped' END
    FROM {latest_records("raw_wholesale_purchase_orders", "po_id")}
)
SELECT channel_code, order_id AS purchase_order_id, supplier_id, supplier_name, product_id, order_date, quantity,
    delivery_date, standard_status, (delivery_date - order_date)::INT AS lead_days
FROM purchases LEFT JOIN {latest_records("raw_supplier", "supplier_id")} USING (supplier_id)"""
