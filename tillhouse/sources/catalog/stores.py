"""Raw table contracts for the stores, using the table and column names from the point-of-sale (POS) system."""

from tillhouse.sources.contracts import TableContract

_OF_A_RECEIPT = {"receipt_id": "raw_pos_receipt.receipt_id"}
_OF_A_PRODUCT = {"product_id": "raw_pos_product.product_id"}
_OF_A_STORE = {"store_id": "raw_pos_store.store_id"}

RECEIPT = TableContract(
    "raw_pos_receipt",
    """receipt_id string, business_date date, store_id string, transaction_ts timestamp, subtotal decimal(38,9),
    tax_amount decimal(38,9), total_amount decimal(38,9)""",
    key="receipt_id",
    partition_by="business_date",
    cluster_by=("store_id",),
    references=_OF_A_STORE,
)
RECEIPT_LINE = TableContract(
    "raw_pos_receipt_line",
    """ingested_at timestamp, receipt_line_id string, receipt_id string, product_id string, quantity bigint,
    unit_price decimal(38,9)""",
    key="receipt_line_id",
    references={**_OF_A_RECEIPT, **_OF_A_PRODUCT},
    required=("receipt_id", "product_id"),
)
TENDER = TableContract(
    "raw_pos_tender",
    "ingested_at timestamp, tender_id string, receipt_id string, tender_type string, amount decimal(38,9)",
    key="tender_id",
    references=_OF_A_RECEIPT,
    required=("receipt_id",),
)
STORE = TableContract(
    "raw_pos_store",
    """ingested_at timestamp, store_id string, store_name string, address_json string, latitude double,
    longitude double, timezone string""",
    key="store_id",
)
INVENTORY_DAILY = TableContract(
    "raw_pos_inventory_daily",
    "snapshot_date date, store_id string, product_id string, on_hand bigint",
    partition_by="snapshot_date",
    cluster_by=("product_id", "store_id"),
    references={**_OF_A_STORE, **_OF_A_PRODUCT},
    required=("product_id",),
)
RETURNS = TableContract(
    "raw_pos_returns",
    """ingested_at timestamp, return_id string, receipt_id string, product_id string, quantity bigint,
    return_date date, reason string, amount decimal(38,9)""",
    key="return_id",
    references={**_OF_A_RECEIPT, **_OF_A_PRODUCT},
    required=("product_id",),
    warn_after_hours=24,
)
PRODUCT_CATEGORY = TableContract(
    "raw_pos_product_category",
    "ingested_at timestamp, category_id string, category_name string, description string",
    key="category_id",
    warn_after_hours=48,
)
CUSTOMER_LOYALTY = TableContract(
    "raw_pos_customer_loyalty",
    """ingested_at timestamp, customer_id string, name string, email string, contact_info string,
    points_balance decimal(38,9), last_purchase_date date""",
    key="customer_id",
    warn_after_hours=24,
)
PURCHASE_ORDERS = TableContract(
    "raw_pos_purchase_orders",
    """ingested_at timestamp, order_id string, supplier_id string, order_date date, product_id string,
    quantity bigint, delivery_date date""",
    key="order_id",
    references=_OF_A_PRODUCT,
    required=("product_id",),
    warn_after_hours=48,
)
DISCOUNTS = TableContract(
    "raw_pos_discounts",
    "ingested_at timestamp, discount_id string, receipt_id string, type string, value decimal(38,9), applied_date date",
    cluster_by=("discount_id", "receipt_id"),
    references=_OF_A_RECEIPT,
    required=("discount_id",),
    warn_after_hours=24,
)
PRODUCT = TableContract(
    "raw_pos_product",
    """ingested_at timestamp, product_id string, sku string, product_name string, category_id string,
    description string, unit_price decimal(38,9), weight double, dimensions string, created_at timestamp,
    updated_at timestamp, status string""",
    key="product_id",
    references={"category_id": "raw_pos_product_category.category_id"},
    required=("category_id",),
    warn_after_hours=48,
)
