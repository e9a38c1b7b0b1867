"""DuckDB reference queries that compute the expected output of the inventory jobs from the feeds."""

from tillhouse.functions import sql
from tillhouse.plans.harmonized.sql import CONFORMED_ORDER_LINES
from tillhouse.plans.staging.sql import IDENTIFIED_PRODUCTS

_TRANSACTIONS = f"""(
SELECT tx_id, product_id, location_id, tx_date, quantity, tx_type = 'count' AS is_count FROM {sql.latest("stock_moves")}
WHERE product_id IS NOT NULL AND location_id IS NOT NULL AND quantity IS NOT NULL AND tx_type IS NOT NULL
    AND tx_date IS NOT NULL)"""

CURRENT_MOVES = f"SELECT * EXCLUDE (is_count) FROM {_TRANSACTIONS} WHERE NOT is_count"

STOCK_RUNNING_BALANCE = f"""
SELECT *, sum(quantity) OVER (PARTITION BY product_id, location_id ORDER BY tx_date, tx_id)::BIGINT AS balance,
    balance <= 0 AND balance - quantity > 0 AS ran_out
FROM ({CURRENT_MOVES})"""

STOCK_COUNT_VARIANCE = f"""
SELECT *, counted - book_balance AS variance_units,
    variance_units - lag(variance_units) OVER (PARTITION BY product_id, location_id ORDER BY tx_date, tx_id)
        AS variance_change
FROM (
    SELECT tx_id, product_id, location_id, tx_date, quantity AS counted, coalesce((
        SELECT sum(quantity) FROM ({CURRENT_MOVES}) m
        WHERE m.product_id = c.product_id AND m.location_id = c.location_id AND m.tx_date <= c.tx_date
    ), 0)::BIGINT AS book_balance
    FROM {_TRANSACTIONS} c WHERE is_count)"""

FACT_INVENTORY_DAILY = f"""
SELECT product_id, location_id, snapshot_date, sum(quantity)::BIGINT AS on_hand,
    coalesce(sum(quantity) FILTER (tx_date = snapshot_date AND quantity > 0), 0)::BIGINT AS units_in,
    coalesce(sum(-quantity) FILTER (tx_date = snapshot_date AND quantity < 0), 0)::BIGINT AS units_out
FROM ({CURRENT_MOVES})
JOIN (SELECT DATE '2025-06-01' + range::INT AS snapshot_date FROM range(30)) ON tx_date <= snapshot_date GROUP BY ALL"""

INVENTORY_AGEING = f"""
WITH lots AS (
    SELECT *, DATE '2025-06-30' - tx_date AS age, least(quantity,
        sum(greatest(quantity, 0)) OVER (PARTITION BY product_id, location_id ORDER BY tx_date, tx_id)
        + sum(least(quantity, 0)) OVER (PARTITION BY product_id, location_id)) AS remaining
    FROM ({CURRENT_MOVES}) WHERE tx_date <= DATE '2025-06-30'
)
SELECT product_id, location_id,
    CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90'
        WHEN age <= 180 THEN '91-180' WHEN age <= 365 THEN '181-365' END AS age_bucket,
    sum(remaining)::BIGINT AS units, min(tx_date) AS oldest_date
FROM lots WHERE remaining > 0 GROUP BY ALL"""

_LATEST_SNAPSHOTS = f"""(
SELECT * FROM (
    SELECT * REPLACE ({sql.null_if_blank("product_id")} AS product_id, {sql.null_if_blank("location_id")} AS location_id)
    FROM stock_snapshots WHERE channel_code IN ('POS', 'DTC') AND snapshot_date <= DATE '2025-06-30')
WHERE product_id IS NOT NULL
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY channel_code, location_id))"""

CONFORMED_INVENTORY = f"""
SELECT {sql.surrogate_key("channel_code", "product_id", "location_id")} AS inventory_key, * FROM (
    SELECT 'WS' AS channel_code, {sql.null_if_blank("product_id")} AS product_id,
        {sql.null_if_blank("location_id")} AS location_id,
        coalesce(sum(quantity) FILTER (NOT is_count), 0)::BIGINT AS on_hand,
        max(tx_date) AS position_date, last(quantity ORDER BY tx_date, tx_id) FILTER (is_count) AS last_counted,
        max(tx_date) FILTER (is_count) AS last_count_date
    FROM {_TRANSACTIONS} WHERE tx_date <= DATE '2025-06-30' GROUP BY 2, 3
    UNION ALL
    SELECT 'AMZ', product_id, 'MARKETPLACE', {sql.parse_quantity("quantity")}, pull_date, NULL, NULL
    FROM {sql.latest_rows_per_key(f"({IDENTIFIED_PRODUCTS})", "pull_date, product_id", "row_id")}
    WHERE pull_date = (SELECT max(pull_date) FROM market_catalog_rows WHERE pull_date <= DATE '2025-06-30')
    UNION ALL
    SELECT channel_code, product_id, location_id, quantity, snapshot_date, NULL, NULL
    FROM {sql.latest_rows_per_key(_LATEST_SNAPSHOTS, "channel_code, product_id, location_id", "ingested_at", "row_id")})
WHERE product_id IS NOT NULL AND location_id IS NOT NULL"""

STOCK_COVER = f"""
WITH stock AS (
    SELECT channel_code, product_id, count(*) AS locations, sum(on_hand)::BIGINT AS on_hand
    FROM ({CONFORMED_INVENTORY}) GROUP BY ALL
), sales AS (
    SELECT channel_code, product_id, sum(quantity) FILTER (sold_on >= DATE '2025-06-01') AS units,
        max(sold_on) AS last_sold_date
    FROM (SELECT *, {sql.utc_day("ordered_at")} AS sold_on FROM ({CONFORMED_ORDER_LINES}))
    WHERE NOT is_cancelled AND product_id IS NOT NULL AND quantity > 0 AND sold_on <= DATE '2025-06-30' GROUP BY ALL
)
SELECT channel_code, product_id, coalesce(locations, 0) AS location_count, on_hand,
    coalesce(units, 0)::BIGINT AS units_sold, last_sold_date,
    {sql.safe_divide("if(on_hand < 0, 0, on_hand) * 30", "units")} AS days_of_cover
FROM stock FULL JOIN sales USING (channel_code, product_id)"""
