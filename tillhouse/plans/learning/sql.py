"""DuckDB reference queries over the feeds for the feature table and the observed columns of the model outputs."""

from tillhouse.functions import sql
from tillhouse.plans.staging.sql import STAGE_SHOP_LINES, shop_lines_landed_before

_DAY = sql.utc_day("created_at")


def _features_at(cutoff: str) -> str:
    cutoff_ts = f"TIMESTAMPTZ '{cutoff} 00:00:00+00'"
    return f"""
SELECT DATE '{cutoff}' AS cutoff_date, customer_id, (DATE '{cutoff}' - max({_DAY}))::INT AS recency_days,
    (DATE '{cutoff}' - min({_DAY}))::INT AS tenure_days, count(DISTINCT order_id) AS order_count,
    count(DISTINCT order_id) FILTER (created_at >= {cutoff_ts} - INTERVAL 720 HOURS) AS orders_30d,
    count(DISTINCT order_id) FILTER (created_at >= {cutoff_ts} - INTERVAL 2160 HOURS) AS orders_90d,
    count(DISTINCT product_id) AS product_count, coalesce(sum(total_price) FILTER (currency = 'EUR'), 0) AS spend_eur
FROM ({shop_lines_landed_before(cutoff_ts)})
WHERE customer_id IS NOT NULL AND created_at < {cutoff_ts} GROUP BY customer_id"""


CUSTOMER_FEATURE_TABLE = " UNION ALL ".join(
    _features_at(f"2025-{month:02d}-01") for month in range(2, 8)
)

_PURCHASES = f"""(
SELECT customer_id, order_id, {_DAY} AS d, if(currency = 'EUR', total_price, 0) AS spend
FROM ({STAGE_SHOP_LINES}) WHERE customer_id IS NOT NULL AND d < DATE '2025-07-01')"""

OBSERVED_REPEAT_PURCHASES = f"""
SELECT customer_id, (DATE '2025-06-01' - max(d) FILTER (d < DATE '2025-06-01'))::INT AS recency_days,
    max(d) >= DATE '2025-06-01' AS bought_again
FROM {_PURCHASES} GROUP BY customer_id HAVING min(d) < DATE '2025-06-01'"""

OBSERVED_SPEND = f"""
SELECT customer_id, sum(if(d < DATE '2025-06-01', spend, 0)) AS past_spend,
    sum(if(d < DATE '2025-06-01', 0, spend)) AS actual_spend
FROM {_PURCHASES} GROUP BY customer_id HAVING min(d) < DATE '2025-06-01'"""

OBSERVED_SEGMENT_MEASURES = f"""
SELECT customer_id, (DATE '2025-07-01' - max(d))::INT AS recency_days, count(DISTINCT order_id) AS order_count,
    sum(spend) AS spend_eur
FROM {_PURCHASES} GROUP BY customer_id"""

OBSERVED_STORE_DEMAND = f"""
SELECT store_id, DATE '2025-06-17' + range::INT AS forecast_date,
    count(*) FILTER (business_date = DATE '2025-06-17' + range::INT) AS actual_receipts,
    count(*) FILTER (business_date = DATE '2025-06-10' + range::INT % 7) AS naive_receipts
FROM {sql.latest("pos_receipts")}, range(14) WHERE store_id IS NOT NULL
GROUP BY store_id, forecast_date HAVING min(business_date) < DATE '2025-06-17'"""
