"""Static reference data. Seeds are defined in code, so their size is known and they are safe to broadcast."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import literal_rows


@dataclass(frozen=True)
class Seed:
    """A small lookup table defined inline."""

    name: str
    columns: str
    rows: tuple[tuple[object, ...], ...]

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the seed as a typed DataFrame."""
        return literal_rows(spark, self.columns, self.rows)


# Maps each source system's raw order statuses to standard statuses.
ORDER_STATUS_MAPPING = Seed(
    "order_status_mapping",
    "source_system string, raw_status string, standard_status string",
    (
        ("Amazon", "pending", "Pending"),
        ("Amazon", "paid", "Completed"),
        ("Amazon", "fulfilled", "Completed"),
        ("Amazon", "cancelled", "Cancelled"),
        ("Amazon", "refunded", "Refunded"),
        ("Shopify", "paid", "Completed"),
        ("Shopify", "pending", "Pending"),
        ("Shopify", "refunded", "Refunded"),
        ("Shopify", "voided", "Cancelled"),
        ("POS", "active", "Completed"),
        ("POS", "inactive", "Cancelled"),
        ("Wholesale", "open", "Pending"),
        ("Wholesale", "closed", "Completed"),
        ("Wholesale", "cancelled", "Cancelled"),
    ),
)

# Maps each sales channel to its source system.
SOURCE_SYSTEMS = {"AMZ": "Amazon", "DTC": "Shopify", "POS": "POS", "WS": "Wholesale"}

# The four sales channels.
SALES_CHANNEL = Seed(
    "sales_channel",
    "channel_code string, channel_name string",
    (
        ("AMZ", "Amazon FBA"),
        ("DTC", "Direct-to-Consumer Shopify"),
        ("POS", "Retail POS"),
        ("WS", "Wholesale"),
    ),
)

# Order fulfillment channels.
FULFILLMENT_CHANNEL = Seed(
    "fulfillment_channel",
    "channel_code string, description string",
    (
        ("AFN", "Fulfillment by Amazon"),
        ("MFN", "Merchant Fulfilled Network"),
        ("Shopify-WH", "Shopify Warehouse Fulfilled"),
        ("Shopify-MAN", "Shopify Manual Fulfilled"),
        ("POS", "In-store Fulfilled"),
        ("Wholesale", "Distributor Fulfilled"),
    ),
)

# Supported sales currencies.
CURRENCY = Seed(
    "currency",
    "currency_code string, symbol string, decimals int",
    (("USD", "$", 2), ("EUR", "€", 2), ("GBP", "£", 2)),
)

# Maps countries to reporting regions.
COUNTRY_REGION = Seed(
    "country_region",
    "country_code string, country_name string, region string",
    (
        ("DE", "Germany", "EU"),
        ("FR", "France", "EU"),
        ("NL", "Netherlands", "EU"),
        ("GB", "United Kingdom", "Non-EU"),
        ("US", "United States", "North America"),
        ("ES", "Spain", "EU"),
        ("IT", "Italy", "EU"),
    ),
)

# Tax categories, with the default rate used when a jurisdiction has no rule.
TAX_CATEGORY = Seed(
    "tax_category",
    "tax_category string, description string, default_rate decimal(5,2)",
    (
        ("standard", "Standard VAT", "0.20"),
        ("reduced", "Reduced VAT", "0.07"),
        ("zero", "Zero-rated", "0.00"),
    ),
)

# Inventory age buckets in days. Both bounds are inclusive.
INVENTORY_AGE_BUCKET = Seed(
    "inventory_age_bucket",
    "age_bucket string, days_min int, days_max int",
    (
        ("0-30", 0, 30),
        ("31-60", 31, 60),
        ("61-90", 61, 90),
        ("91-180", 91, 180),
        ("181-365", 181, 365),
    ),
)

SEEDS = (
    ORDER_STATUS_MAPPING,
    SALES_CHANNEL,
    FULFILLMENT_CHANNEL,
    CURRENCY,
    COUNTRY_REGION,
    TAX_CATEGORY,
    INVENTORY_AGE_BUCKET,
)

# Placeholder for missing addresses.
DEFAULT_ADDRESS = {
    "street": "Unknown",
    "zip_code": "UNKNOWN",
    "city": "Unknown",
    "country": "Unknown",
}
