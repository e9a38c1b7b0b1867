"""Raw table contracts for the wholesale channel, using the table and column names from its order system."""

from tillhouse.sources.contracts import TableContract

_OF_AN_ORDER = {"order_id": "raw_wholesale_order.order_id"}
_OF_AN_ACCOUNT = {"org_account_id": "raw_wholesale_account.org_account_id"}

ACCOUNT = TableContract(
    "raw_wholesale_account",
    """ingested_at timestamp, org_account_id string, account_name string, billing_terms string,
    credit_limit decimal(38,9)""",
    key="org_account_id",
)
CONTRACT = TableContract(
    "raw_wholesale_contract",
    """ingested_at timestamp, contract_id string, org_account_id string, start_date date, discount_type string,
    discount_value bigint""",
    key="contract_id",
    references=_OF_AN_ACCOUNT,
)
PRICE_LIST = TableContract(
    "raw_wholesale_price_list",
    """ingested_at timestamp, price_list_id string, product_id string, currency string, contract_price decimal(38,9),
    effective_from date""",
    key="price_list_id",
)
ORDER = TableContract(
    "raw_wholesale_order",
    "order_id string, order_number string, org_account_id string, order_ts timestamp, status string, currency string",
    key="order_id",
    partition_by="order_ts",
    references=_OF_AN_ACCOUNT,
)
ORDER_LINE = TableContract(
    "raw_wholesale_order_line",
    """ingested_at timestamp, order_line_id string, order_id string, product_id string, quantity bigint,
    unit_price decimal(38,9)""",
    key="order_line_id",
    cluster_by=("order_id",),
    references=_OF_AN_ORDER,
    required=("order_id",),
)
SHIPMENT_ITEM = TableContract(
    "raw_wholesale_shipment_item",
    """ingested_at timestamp, shipment_item_id string, shipment_id string, order_id string, ship_date date,
    quantity bigint""",
    key="shipment_item_id",
    cluster_by=("order_id",),
    references=_OF_AN_ORDER,
)
INVOICE = TableContract(
    "raw_wholesale_invoice",
    """ingested_at timestamp, invoice_id string, order_id string, org_account_id string, invoice_date date,
    due_date date, amount_due decimal(38,9)""",
    key="invoice_id",
    references={**_OF_AN_ACCOUNT, **_OF_AN_ORDER},
)
PAYMENT_TX = TableContract(
    "raw_wholesale_payment_tx",
    "payment_tx_id string, invoice_id string, order_id string, tx_type string, amount decimal(38,9), tx_ts timestamp",
    key="payment_tx_id",
    partition_by="tx_ts",
    references={**_OF_AN_ORDER, "invoice_id": "raw_wholesale_invoice.invoice_id"},
)
RETURNS = TableContract(
    "raw_wholesale_returns",
    """ingested_at timestamp, return_id string, order_id string, product_id string, quantity bigint, return_date date,
    reason string, amount decimal(38,9)""",
    key="return_id",
    references=_OF_AN_ORDER,
    warn_after_hours=48,
)
PURCHASE_ORDERS = TableContract(
    "raw_wholesale_purchase_orders",
    """ingested_at timestamp, po_id string, supplier_id string, order_date date, product_id string, quantity bigint,
    expected_delivery string, status string""",
    key="po_id",
    warn_after_hours=48,
)
QUOTES = TableContract(
    "raw_wholesale_quotes",
    """ingested_at timestamp, quote_id string, org_account_id string, quote_date date, product_id string,
    quantity bigint, unit_price decimal(38,9), expiration_date date""",
    key="quote_id",
    references=_OF_AN_ACCOUNT,
    warn_after_hours=48,
)
INVENTORY_TRANSACTIONS = TableContract(
    "raw_wholesale_inventory_transactions",
    """ingested_at timestamp, tx_id string, product_id string, location_id string, quantity bigint, tx_type string,
    tx_date date""",
    key="tx_id",
    cluster_by=("product_id", "location_id"),
    warn_after_hours=24,
)
WAREHOUSE = TableContract(
    "raw_wholesale_warehouse",
    """ingested_at timestamp, warehouse_id string, name string, address string, capacity string,
    current_utilization string""",
    key="warehouse_id",
    warn_after_hours=48,
)
