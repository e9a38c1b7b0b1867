"""DuckDB reference queries that compute the expected output of the warehouse models from the feeds."""

from tillhouse.plans.analytics import sql as analytics
from tillhouse.plans.harmonized import sql as harmonized
from tillhouse.plans.semantic import sql as semantic
from tillhouse.plans.staging import sql as staging

MODEL_STATEMENTS = {
    ("l1_staging", "stage_shop_lines"): staging.STAGE_SHOP_LINES,
    ("l1_staging", "stage_market_lines"): staging.STAGE_MARKET_LINES,
    ("l2_harmonized", "conformed_order_lines"): harmonized.CONFORMED_ORDER_LINES,
    ("l2_harmonized", "customer_history_scd2"): harmonized.CUSTOMER_HISTORY_SCD2,
    ("l3_semantic", "dim_date"): semantic.DIM_DATE,
    ("l3_semantic", "dim_product"): semantic.DIM_PRODUCT,
    ("l3_semantic", "dim_buyer"): semantic.DIM_BUYER,
    ("l3_semantic", "fact_orders"): semantic.FACT_ORDERS,
    ("l4_analytics", "know_your_customer"): analytics.KNOW_YOUR_CUSTOMER,
    ("l4_analytics", "know_your_base"): analytics.KNOW_YOUR_BASE,
    ("l4_analytics", "know_your_sales_channel"): analytics.KNOW_YOUR_SALES_CHANNEL,
}

BUILD_WAREHOUSE = " UNION ALL ".join(
    f"SELECT '{name}' AS model_name, '{layer}' AS layer, count(*) AS row_count FROM ({statement})"
    for (layer, name), statement in MODEL_STATEMENTS.items()
)

_LOAD_TIME_COLUMNS = {
    "shop_order_lines": "interval_start",
    "market_order_pulls": "interval_start",
    "pos_receipts": "ingested_at",
    "wholesale_orders": "ingested_at",
}
_EARLIER_FEED_CTES = ", ".join(
    f"{feed} AS (FROM main.{feed} WHERE {load_time_column} < TIMESTAMPTZ '2025-06-16 00:00:00+00')"
    for feed, load_time_column in _LOAD_TIME_COLUMNS.items()
)
_ORDER_STATES = f"""
SELECT channel_code, order_id,
    struct_pack(order_date, buyer_id, currency, line_count, units, amount, amount_eur) AS state
FROM ({semantic.FACT_ORDERS})"""

REFRESH_WAREHOUSE_FROM_RAW = f"""
SELECT channel_code, order_id,
    CASE WHEN earlier.state IS NULL THEN 'inserted' WHEN later.state IS NULL THEN 'deleted'
        WHEN earlier.state IS DISTINCT FROM later.state THEN 'updated' ELSE 'unchanged' END AS change_kind,
    unnest(coalesce(later.state, earlier.state))
FROM (WITH {_EARLIER_FEED_CTES} {_ORDER_STATES}) earlier
FULL JOIN ({_ORDER_STATES}) later USING (channel_code, order_id)"""
