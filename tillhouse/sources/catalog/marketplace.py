"""Raw table contracts for the marketplace, using the table and column names from its reports."""

from tillhouse.sources.contracts import TableContract

_OF_AN_ORDER = {"amazon_order_id": "raw_amazon_order.amazon_order_id"}

ORDER = TableContract(
    "raw_amazon_order",
    """ingested_at timestamp, amazon_order_id string, purchase_date date, last_update_date timestamp,
    order_status string, fulfillment_channel string, sales_channel string, buyer_name string, buyer_email string,
    shipping_address_json string, currency string, order_total decimal(38,9), is_b2b boolean""",
    key="amazon_order_id",
    warn_after_hours=48,
)
ORDER_ITEM = TableContract(
    "raw_amazon_order_item",
    """ingested_at timestamp, order_date date, order_item_id string, amazon_order_id string, asin string,
    seller_sku string, quantity_ordered bigint, item_price_amount decimal(38,9), tax_amount decimal(38,9)""",
    key="order_item_id",
    cluster_by=("amazon_order_id",),
    references=_OF_AN_ORDER,
    required=("amazon_order_id",),
)
SHIPMENT_ITEM = TableContract(
    "raw_amazon_shipment_item",
    """ingested_at timestamp, shipment_item_id string, shipment_id string, amazon_order_id string, ship_date date,
    delivery_date date""",
    key="shipment_item_id",
    cluster_by=("amazon_order_id",),
    references=_OF_AN_ORDER,
)
SETTLEMENT_TX = TableContract(
    "raw_amazon_settlement_tx",
    """ingested_at timestamp, settlement_id string, posted_date date, transaction_type string, amazon_order_id string,
    amount decimal(38,9), fee_type string, fee_amount decimal(38,9)""",
    cluster_by=("settlement_id", "amazon_order_id"),
    references=_OF_AN_ORDER,
)
CATALOG = TableContract(
    "raw_amazon_catalog",
    """ingested_at timestamp, asin string, seller_sku string, title string, brand string, model string,
    attributes_json string""",
    cluster_by=("asin", "seller_sku"),
)
INVENTORY_DAILY = TableContract(
    "raw_amazon_inventory_daily",
    """snapshot_date date, seller_sku string, fulfillment_center_id string, on_hand bigint, reserved bigint,
    inbound bigint""",
    partition_by="snapshot_date",
    cluster_by=("seller_sku", "fulfillment_center_id"),
)
RETURNS = TableContract(
    "raw_amazon_returns",
    "return_date date, amazon_order_id string, sku string, quantity bigint, reason string, status string",
    partition_by="return_date",
    cluster_by=("amazon_order_id", "sku"),
    references=_OF_AN_ORDER,
    warn_after_hours=48,
)
REIMBURSEMENTS = TableContract(
    "raw_amazon_reimbursements",
    """ingested_at timestamp, reimbursement_id string, amazon_order_id string, amount decimal(38,9), reason string,
    approval_date date""",
    key="reimbursement_id",
    references=_OF_AN_ORDER,
    warn_after_hours=48,
)
INVENTORY_AGED = TableContract(
    "raw_amazon_inventory_aged",
    "snapshot_date date, sku string, quantity bigint, age_category string, storage_fee decimal(38,9)",
    partition_by="snapshot_date",
    cluster_by=("sku",),
    required=("sku",),
    warn_after_hours=24,
)
STRANDED_INVENTORY = TableContract(
    "raw_amazon_stranded_inventory",
    "ingested_at timestamp, sku string, quantity bigint, reason string, resolution_status string",
    cluster_by=("sku",),
    required=("sku",),
    warn_after_hours=24,
)
STORAGE_FEES = TableContract(
    "raw_amazon_storage_fees",
    "fee_date date, sku string, quantity bigint, fee_amount decimal(38,9), currency string",
    partition_by="fee_date",
    cluster_by=("sku",),
    warn_after_hours=48,
)
