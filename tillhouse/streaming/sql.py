"""DuckDB reference queries over the feeds, giving each streaming job's expected output once all rows are processed."""

from tillhouse.functions import sql
from tillhouse.plans.inventory.sql import CURRENT_MOVES

STREAM_ENRICH_ORDERS = f"""
SELECT l.row_id, order_id, l.customer_id,
    ['none', 'customer', 'account', 'both'][1 + if(c.row_id IS NULL, 0, 1) + if(a.row_id IS NULL, 0, 2)] AS matched,
    coalesce(company_name, {sql.full_name()}) AS buyer_name, coalesce(email, company_email) AS buyer_email
FROM shop_order_lines l
LEFT JOIN {sql.latest_rows_per_key("master_customers", "customer_id", "row_id")} c ON c.customer_id = l.customer_id
LEFT JOIN {sql.latest_rows_per_key("master_accounts", "account_id", "row_id")} a ON a.account_id = l.customer_id"""

STREAM_STOCK_LEVELS = f"""
SELECT product_id, location_id, sum(quantity)::BIGINT AS on_hand, count(*) AS move_count, max(tx_date) AS last_move_date
FROM ({CURRENT_MOVES}) GROUP BY ALL"""

STREAM_ORDER_PAYMENT_MATCH = f"""
SELECT o.order_id, created_at, count(DISTINCT payment_tx_id) AS payment_count, min(tx_ts) AS first_paid_at,
    payment_count > 0 AS paid_in_time
FROM (
    SELECT DISTINCT {sql.null_if_blank("order_id")} AS order_id, {sql.parse_time("created_at")} AS created_at
    FROM shop_order_lines) o
LEFT JOIN (SELECT * FROM payment_tx WHERE channel_code = 'DTC' AND tx_type = 'payment') p
    ON p.order_id = o.order_id AND tx_ts BETWEEN created_at AND created_at + INTERVAL 24 HOURS
WHERE o.order_id IS NOT NULL AND created_at IS NOT NULL GROUP BY o.order_id, created_at"""
