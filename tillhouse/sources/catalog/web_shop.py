"""Raw table contracts for the web shop, using the table and column names from its exports."""

from tillhouse.sources.contracts import TableContract

_OF_AN_ORDER = {"order_id": "raw_shopify_order.id"}

ORDER = TableContract(
    "raw_shopify_order",
    """ingested_at timestamp, id string, created_at timestamp, processed_at timestamp, financial_status string,
    fulfillment_status string, currency string, total_items decimal(38,9), total_price decimal(38,9),
    customer_id string, source_name string, utm_source string, utm_medium string, utm_campaign string""",
    key="id",
    references={"customer_id": "raw_shopify_customer.id"},
    warn_after_hours=24,
)
ORDER_LINE = TableContract(
    "raw_shopify_order_line",
    """ingested_at timestamp, id string, order_id string, product_id string, variant_id string, sku string,
    quantity bigint, price decimal(38,9)""",
    key="id",
    cluster_by=("order_id",),
    references={**_OF_AN_ORDER, "product_id": "raw_shopify_product.id"},
    required=("order_id",),
)
FULFILLMENT = TableContract(
    "raw_shopify_fulfillment",
    "ingested_at timestamp, id string, order_id string, status string, tracking_number string, created_at timestamp",
    key="id",
    references=_OF_AN_ORDER,
)
TRANSACTION = TableContract(
    "raw_shopify_transaction",
    """ingested_at timestamp, id string, order_id string, kind string, gateway string, amount decimal(38,9),
    processed_at timestamp""",
    key="id",
    references=_OF_AN_ORDER,
)
CUSTOMER = TableContract(
    "raw_shopify_customer",
    """ingested_at timestamp, id string, email string, verified_email boolean, addresses_json string,
    load_at timestamp, load_id string, session_id string""",
    key="id",
    required=("session_id",),
)
PRODUCT = TableContract(
    "raw_shopify_product",
    "ingested_at timestamp, id string, title string, vendor string, product_type string, status string",
    key="id",
)
INVENTORY_DAILY = TableContract(
    "raw_shopify_inventory_daily",
    "snapshot_date date, inventory_item_id string, location_id string, available bigint",
    partition_by="snapshot_date",
    cluster_by=("inventory_item_id", "location_id"),
)
REFUNDS = TableContract(
    "raw_shopify_refunds",
    """ingested_at timestamp, id string, order_id string, created_at timestamp, amount decimal(38,9),
    refund_line_items string, transactions string""",
    key="id",
    references=_OF_AN_ORDER,
    warn_after_hours=24,
)
DISCOUNT_CODES = TableContract(
    "raw_shopify_discount_codes",
    """ingested_at timestamp, id string, code string, value decimal(38,9), usage_limit string, starts_at timestamp,
    ends_at timestamp, applies_to string""",
    key="id",
    warn_after_hours=24,
)
INVENTORY_LEVELS = TableContract(
    "raw_shopify_inventory_levels",
    "ingested_at timestamp, inventory_item_id string, location_id string, available bigint, updated_at timestamp",
    cluster_by=("inventory_item_id", "location_id"),
    required=("inventory_item_id",),
    warn_after_hours=24,
)
ABANDONED_CHECKOUTS = TableContract(
    "raw_shopify_abandoned_checkouts",
    """ingested_at timestamp, id string, cart_token string, created_at timestamp, updated_at timestamp,
    total_price decimal(38,9), line_items string""",
    key="id",
    warn_after_hours=24,
)
LOCATIONS = TableContract(
    "raw_shopify_locations",
    "ingested_at timestamp, id string, name string, address1 string, city string, country string, active boolean",
    key="id",
    warn_after_hours=48,
)
