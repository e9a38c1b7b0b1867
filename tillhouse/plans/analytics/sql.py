"""DuckDB reference queries over the feeds that define the expected output of the marts and reports."""

from tillhouse.functions import sql
from tillhouse.plans.harmonized.sql import CONFORMED_ORDER_LINES
from tillhouse.plans.raw.sql import latest_records
from tillhouse.plans.semantic.sql import DIM_BUYER, DIM_PRODUCT, FACT_ORDERS


def _quintile_score(order_by: str) -> str:
    return f"(1 + 5 * (rank() OVER (ORDER BY {order_by}) - 1) // count(*) OVER ())::INT"


KNOW_YOUR_CUSTOMER = f"""
SELECT *, {_quintile_score("recency_days DESC")} AS recency_score, {_quintile_score("order_count")} AS frequency_score,
    {_quintile_score("lifetime_value_eur")} AS monetary_score
FROM (
    SELECT buyer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
        (DATE '2025-07-01' - max(order_date))::INT AS recency_days, count(*) AS order_count,
        count(DISTINCT channel_code)::INT AS channel_count, coalesce(sum(amount_eur), 0) AS lifetime_value_eur
    FROM ({FACT_ORDERS}) WHERE buyer_id IS NOT NULL AND order_date < DATE '2025-07-01' GROUP BY buyer_id)"""

_BUYER_MONTHS = f"""(
SELECT *, min(m) OVER (PARTITION BY buyer_id) AS first_month FROM (
    SELECT buyer_id, {sql.truncate_to_month("order_date")} AS m, sum(amount_eur) AS revenue
    FROM ({FACT_ORDERS}) WHERE buyer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL))"""
_ALL_MONTHS = "(SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH))::DATE AS order_month FROM activity)"

KNOW_YOUR_BASE = f"""
WITH activity AS {_BUYER_MONTHS},
buyers AS (
    SELECT *, unnest(['ALL', if(is_business, 'B2B', 'B2C')]) AS segment FROM (
        SELECT first_month, list(m) AS active,
            buyer_id IN (SELECT {sql.null_if_blank("account_id")} FROM master_accounts) AS is_business
        FROM activity GROUP BY buyer_id, first_month)
), states AS (
    SELECT *, order_month IN active AS is_active, (order_month - INTERVAL 1 MONTH)::DATE IN active AS was_active
    FROM {_ALL_MONTHS} CROSS JOIN (SELECT unnest(['ALL', 'B2B', 'B2C']) AS segment) LEFT JOIN buyers USING (segment)
)
SELECT order_month, segment, count(*) FILTER (first_month <= order_month) AS known_buyers,
    count(*) FILTER (is_active) AS active_buyers, count(*) FILTER (first_month = order_month) AS new_buyers,
    count(*) FILTER (is_active AND was_active) AS retained_buyers,
    count(*) FILTER (is_active AND NOT was_active AND first_month < order_month) AS reactivated_buyers,
    count(*) FILTER (was_active AND NOT is_active) AS lapsed_buyers
FROM states GROUP BY ALL"""

COHORT_RETENTION = f"""
WITH activity AS {_BUYER_MONTHS}
SELECT first_month AS cohort_month, date_diff('month', first_month, order_month)::INT AS months_since,
    count(DISTINCT buyer_id) AS cohort_size, count(*) FILTER (m = order_month) AS active_buyers,
    active_buyers / cohort_size AS retention, coalesce(sum(revenue), 0) AS cumulative_revenue_eur
FROM activity JOIN {_ALL_MONTHS} ON m <= order_month GROUP BY first_month, order_month"""

KNOW_YOUR_SALES_CHANNEL = f"""
WITH months AS (
    SELECT channel_code, {sql.truncate_to_month("order_date")} AS order_month, count(*) AS order_count,
        count(DISTINCT buyer_id) AS buyer_count, sum(units)::BIGINT AS units,
        coalesce(sum(amount_eur), 0) AS revenue_eur, count(*) - count(amount_eur) AS unconverted_orders
    FROM ({FACT_ORDERS}) WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT m.*, {sql.safe_divide("m.revenue_eur", "m.order_count - m.unconverted_orders")} AS average_order_eur,
    {sql.safe_divide("m.revenue_eur", "sum(m.revenue_eur) OVER (PARTITION BY m.order_month)")} AS revenue_share,
    {sql.safe_divide("m.revenue_eur", "p.revenue_eur")} AS ratio_to_previous
FROM months m
LEFT JOIN months p ON p.channel_code = m.channel_code AND p.order_month = m.order_month - INTERVAL 1 MONTH"""

REGION_ROLLUP = f"""
SELECT CASE grouping(region_name, country_code) WHEN 0 THEN 'country' WHEN 1 THEN 'region' ELSE 'total' END
        AS rollup_level,
    region_name, country_code, count(*) AS order_count, count(DISTINCT buyer_id) AS buyer_count,
    coalesce(sum(amount_eur), 0) AS revenue_eur
FROM (
    SELECT buyer_id, amount_eur, coalesce(region_name, 'Unmapped') AS region_name,
        coalesce(country_code, 'Unknown') AS country_code
    FROM ({FACT_ORDERS}) LEFT JOIN ({DIM_BUYER}) USING (buyer_id))
GROUP BY ROLLUP (region_name, country_code)"""

PRODUCT_SALES_CUBE = f"""
SELECT currency, channel_code, product_type, order_month, count(*) AS line_count,
    count(DISTINCT order_key) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(amount), 0) AS amount
FROM (
    SELECT l.*, coalesce(product_type, 'Unknown') AS product_type,
        {sql.truncate_to_month(sql.utc_day("ordered_at"))} AS order_month
    FROM ({CONFORMED_ORDER_LINES}) l LEFT JOIN ({DIM_PRODUCT}) USING (product_id)
    WHERE NOT is_cancelled AND ordered_at IS NOT NULL)
GROUP BY currency, CUBE (channel_code, product_type, order_month)"""

PRODUCT_ABC_CLASSES = f"""
WITH revenues AS (
    SELECT item.product_id, sum({sql.round_to_cents("item.quantity * item.unit_price")}) AS revenue
    FROM {sql.elements(sql.latest("pos_receipts"), "receipt_lines")}
    WHERE item.product_id IS NOT NULL GROUP BY ALL HAVING revenue > 0
), ranked AS (
    SELECT *, row_number() OVER w AS revenue_rank, sum(revenue) OVER w AS so_far, sum(revenue) OVER () AS overall
    FROM revenues WINDOW w AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, revenue_rank, {sql.safe_divide("so_far", "overall")} AS cumulative_share,
    CASE WHEN so_far - revenue < overall * 0.8 THEN 'A' WHEN so_far - revenue < overall * 0.95 THEN 'B' ELSE 'C' END
        AS abc_class
FROM ranked"""

BASKET_AFFINITY = f"""
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS orders FROM (
        SELECT DISTINCT {sql.null_if_blank("order_id")} AS basket, {sql.null_if_blank("product_id")} AS product
        FROM shop_order_lines WHERE basket IS NOT NULL AND product IS NOT NULL)
)
SELECT *, pair_orders / orders_a AS confidence,
    pair_orders * (SELECT count(DISTINCT basket) FROM items) / (orders_a * orders_b) AS lift
FROM (
    SELECT a.product AS product_a, b.product AS product_b, count(*) AS pair_orders, a.orders AS orders_a,
        b.orders AS orders_b
    FROM items a JOIN items b ON a.basket = b.basket AND a.product < b.product GROUP BY ALL HAVING count(*) >= 3)"""

LOCAL_TRADING_HOURS = f"""
SELECT store_id, isodow(clock)::INT AS local_weekday, hour(clock)::INT AS local_hour, count(*) AS receipt_count,
    count(DISTINCT clock::DATE) AS trading_days, coalesce(sum(total_amount), 0) AS total_amount
FROM (SELECT *, timezone('Europe/Berlin', transaction_ts) AS clock FROM {sql.latest("pos_receipts")})
WHERE clock IS NOT NULL GROUP BY ALL"""

PROMOTION_WINDOW_SALES = f"""
SELECT rule_id, promo_code, count(receipt_id) AS receipt_count, count(DISTINCT store_id) AS store_count,
    coalesce(sum(total_amount), 0) AS total_amount, count(receipt_id) FILTER (matches = 1) AS sole_receipts
FROM (
    SELECT *, count(*) OVER (PARTITION BY receipt_id) AS matches
    FROM (SELECT * FROM dated_rules WHERE rule_kind = 'promotion')
    LEFT JOIN {sql.latest("pos_receipts")}
        ON start_ts <= transaction_ts AND (end_ts IS NULL OR transaction_ts <= end_ts))
GROUP BY ALL"""

QUOTE_CONVERSION = f"""
WITH ordered AS (
    SELECT org_account_id, item.product_id, order_id, order_ts, {sql.utc_day("order_ts")} AS order_day,
        coalesce(sum(item.quantity), 0)::BIGINT AS units
    FROM {sql.elements(sql.latest("wholesale_orders"), "order_lines")}
    WHERE lower({sql.trimmed("status")}) IS DISTINCT FROM 'cancelled' GROUP BY ALL
)
SELECT quote_id, q.org_account_id, q.product_id, quote_date,
    count(order_id) OVER (PARTITION BY quote_id) AS order_count,
    order_id, (order_day - quote_date)::INT AS days_to_order, units AS ordered_units
FROM {latest_records("raw_wholesale_quotes", "quote_id")} q
LEFT JOIN ordered o ON o.org_account_id = q.org_account_id AND o.product_id = q.product_id
    AND order_day BETWEEN quote_date AND coalesce(expiration_date, order_day)
QUALIFY row_number() OVER (PARTITION BY quote_id ORDER BY order_ts, order_id) = 1"""
