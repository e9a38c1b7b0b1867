"""Input feed definitions and readers. Each feed is a ``<feed>.parquet`` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.functions.keys import rows_checksum
from tillhouse.operators.dedup import latest_versions
from tillhouse.sources.contracts import LOAD_COLUMNS, TableContract
from tillhouse.sources.schemas import parse_schema, require_same_types

# Exports, API responses and manually maintained files, with raw strings preserved. The first column is the row ID.
LANDED_FEEDS = {
    "shop_order_lines": """row_id bigint, interval_start timestamp, file_name string, file_modified_at timestamp,
        order_id string, created_at string, processed_at string, order_item_id string, product_id string, sku string,
        quantity string, price string, currency string, total_price string, customer_id string, is_b2b string""",
    "shop_customer_rows": """row_id bigint, interval_start timestamp, ingested_at string, id string, email string,
        verified_email string, addresses_json string, load_id string, session_id string, source_file string,
        source_ts string, ingestion_uuid string""",
    "market_order_pulls": "pull_id bigint, interval_start timestamp, payload string",
    "market_catalog_rows": """row_id bigint, pull_date date, product_id string, asin string, seller_sku string,
        title string, brand string, model string, product_type string, status string, quantity string,
        attributes_json string, price string, currency string""",
    "master_customers": """row_id bigint, customer_id string, first_name string, last_name string, email string,
        phone string, country string, city string, address_json string""",
    "master_accounts": """row_id bigint, account_id string, company_name string, company_email string,
        company_phone string, company_address string, company_country string, city string,
        company_credit_limit decimal(38,9), company_currency string""",
    "dated_rules": """rule_id bigint, rule_kind string, from_currency string, to_currency string, jurisdiction string,
        tax_category string, rate decimal(38,9), valid_from date, valid_to date, promo_code string,
        discount_type string, discount_value bigint, start_ts timestamp, end_ts timestamp""",
    "stock_snapshots": f"""row_id bigint, channel_code string, snapshot_date date, location_id string,
        product_id string, quantity bigint, ingested_at timestamp, {LOAD_COLUMNS}""",
    "source_records": f"row_id bigint, raw_table string, record string, ingested_at timestamp, {LOAD_COLUMNS}",
}

_RECEIPT_ELEMENT_IDS = (
    "receipt_lines.receipt_line_id",
    "tenders.tender_id",
    "return_lines.return_id",
)
_ORDER_ELEMENT_IDS = ("order_lines.order_line_id", "shipments.shipment_item_id")

POS_RECEIPTS = TableContract(
    "pos_receipts",
    """receipt_id string, business_date date, store_id string, transaction_ts timestamp, subtotal decimal(38,9),
    tax_amount decimal(38,9), total_amount decimal(38,9),
    receipt_lines array<struct<receipt_line_id string, product_id string, quantity bigint, unit_price decimal(38,9)>>,
    tenders array<struct<tender_id string, tender_type string, amount decimal(38,9)>>,
    return_lines array<struct<return_id string, product_id string, quantity bigint, return_date date, reason string,
        amount decimal(38,9)>>,
    ingested_at timestamp""",
    key="receipt_id",
    partition_by="business_date",
    cluster_by=("store_id",),
    references={"receipt_lines.product_id": "market_catalog_rows.product_id"},
    required=_RECEIPT_ELEMENT_IDS,
    unique=_RECEIPT_ELEMENT_IDS,
    warn_after_hours=24,
)
WHOLESALE_ORDERS = TableContract(
    "wholesale_orders",
    """order_id string, order_number string, org_account_id string, order_ts timestamp, status string, currency string,
    order_lines array<struct<order_line_id string, product_id string, quantity bigint, unit_price decimal(38,9)>>,
    shipments array<struct<shipment_item_id string, ship_date date, quantity bigint>>,
    invoice_id string, invoice_date date, due_date date, amount_due decimal(38,9), ingested_at timestamp""",
    key="order_id",
    partition_by="order_ts",
    references={"org_account_id": "master_accounts.account_id"},
    required=_ORDER_ELEMENT_IDS,
    unique=_ORDER_ELEMENT_IDS,
    warn_after_hours=48,
)
PAYMENT_TX = TableContract(
    "payment_tx",
    """payment_tx_id string, channel_code string, order_id string, invoice_id string, settlement_id string,
    tx_type string, tx_ts timestamp, currency string, amount decimal(38,9), fee_type string, fee_amount decimal(38,9),
    refund_line_items string, ingested_at timestamp""",
    key="payment_tx_id",
    partition_by="tx_ts",
    references={"invoice_id": "wholesale_orders.invoice_id"},
    warn_after_hours=24,
)
STOCK_MOVES = TableContract(
    "stock_moves",
    """tx_id string, product_id string, location_id string, quantity bigint, tx_type string, tx_date date,
    ingested_at timestamp""",
    key="tx_id",
    cluster_by=("product_id", "location_id"),
    references={"product_id": "market_catalog_rows.product_id"},
    warn_after_hours=24,
)
PRICE_LIST = TableContract(
    "price_list",
    """price_list_id string, product_id string, currency string, contract_price decimal(38,9), effective_from date,
    ingested_at timestamp""",
    key="price_list_id",
    references={"product_id": "market_catalog_rows.product_id"},
    warn_after_hours=48,
)

# Typed, append-only feeds. Corrections and redeliveries produce duplicate keys.
TYPED_FEEDS = {
    feed.name: feed
    for feed in (POS_RECEIPTS, WHOLESALE_ORDERS, PAYMENT_TX, STOCK_MOVES, PRICE_LIST)
}


def get_feed_path(data_dir: str, name: str) -> str:
    """Return the path of a feed under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def get_feed_schema(name: str) -> StructType:
    """Return the declared schema of a feed."""
    return (
        TYPED_FEEDS[name].schema
        if name in TYPED_FEEDS
        else parse_schema(LANDED_FEEDS[name])
    )


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a feed using its declared schema."""
    return spark.read.schema(get_feed_schema(name)).parquet(
        get_feed_path(data_dir, name)
    )


def compute_feed_fingerprint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Checksum a feed's file metadata to detect added, removed or rewritten files without opening them."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(get_feed_path(data_dir, name))
    )
    return str(
        files_df.agg(rows_checksum("path", "length", "modificationTime")).first()[0]
    )


def read_with_source_schema(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a feed using the schema stored in its files, for loads that must detect schema drift.

    Raises ``SchemaError`` if a declared column has a different type.
    """
    df = spark.read.parquet(get_feed_path(data_dir, name))
    require_same_types(get_feed_schema(name), df.schema, name)
    return df


def read_latest(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a typed feed, deduplicated to the latest record per key."""
    return latest_versions(read_feed(spark, data_dir, name), TYPED_FEEDS[name].key)


def read_buyer_lookups(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the master data feeds for individual customers and business accounts."""
    return read_feed(spark, data_dir, "master_customers"), read_feed(
        spark, data_dir, "master_accounts"
    )
