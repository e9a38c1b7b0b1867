"""Data quality test definitions for each table. This module only declares the tests; other modules run them."""

from collections.abc import Mapping
from typing import NamedTuple

from tillhouse.operators.checks import (
    Check,
    accepted_values,
    not_null,
    relationships,
    unique,
)
from tillhouse.sources.contracts import LOAD_COLUMNS, TableContract
from tillhouse.sources.schemas import parse_schema

LOOKUP_CHECKS = (
    *not_null(
        "master_customers",
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "country",
        "city",
    ),
    *unique("master_customers", "customer_id", "email"),
    *not_null(
        "master_accounts",
        "account_id",
        "company_name",
        "company_email",
        "company_country",
        "city",
    ),
    *not_null("master_accounts", "company_credit_limit", "company_currency"),
    *unique("master_accounts", "account_id"),
    *accepted_values("master_accounts", "company_currency", "EUR", "GBP"),
    *not_null(
        "market_catalog_rows",
        "product_id",
        "asin",
        "seller_sku",
        "title",
        "brand",
        "product_type",
    ),
    *not_null("market_catalog_rows", "status", "quantity", "price", "currency"),
    *unique("market_catalog_rows", "product_id"),
    *accepted_values("market_catalog_rows", "status", "Available", "OutOfStock"),
    *accepted_values("market_catalog_rows", "currency", "EUR"),
)

SEED_CHECKS = (
    *not_null("order_status_mapping", "source_system", "raw_status", "standard_status"),
    *unique("order_status_mapping", "source_system|raw_status"),
    *accepted_values(
        "order_status_mapping",
        "standard_status",
        "Pending",
        "Completed",
        "Cancelled",
        "Refunded",
    ),
    *not_null("fulfillment_channel", "channel_code", "description"),
    *unique("fulfillment_channel", "channel_code"),
    *not_null("sales_channel", "channel_code", "channel_name"),
    *unique("sales_channel", "channel_code"),
    *accepted_values("sales_channel", "channel_code", "AMZ", "DTC", "POS", "WS"),
    *not_null("currency", "currency_code", "symbol", "decimals"),
    *unique("currency", "currency_code"),
    *accepted_values("currency", "currency_code", "USD", "EUR", "GBP"),
    *accepted_values("currency", "decimals", "0", "2"),
    *not_null("country_region", "country_code", "country_name", "region"),
    *unique("country_region", "country_code"),
    *accepted_values("country_region", "region", "EU", "Non-EU", "North America"),
    *not_null("tax_category", "tax_category", "description", "default_rate"),
    *unique("tax_category", "tax_category"),
    *accepted_values("tax_category", "tax_category", "standard", "reduced", "zero"),
    *not_null("inventory_age_bucket", "age_bucket", "days_min", "days_max"),
    *unique("inventory_age_bucket", "age_bucket"),
)


class Relationship(NamedTuple):
    """A foreign key from a child model to its parent. ``columns`` maps child columns to parent columns."""

    child: str
    parent: str
    columns: Mapping[str, str]


_BY_PRODUCT = {"product_id": "product_id"}
_BY_ORDER = {"channel_code": "channel_code", "order_id": "order_id"}

MODEL_RELATIONSHIPS = (
    Relationship(
        "stage_shop_lines", "customer_history_scd2", {"customer_id": "customer_id"}
    ),
    Relationship("conformed_order_lines", "dim_product", _BY_PRODUCT),
    Relationship("conformed_returns", "dim_product", _BY_PRODUCT),
    Relationship("conformed_returns", "fact_orders", _BY_ORDER),
    Relationship("fact_inventory_daily", "dim_product", _BY_PRODUCT),
    Relationship("fact_orders", "dim_buyer", {"buyer_id": "buyer_id"}),
    Relationship("fact_orders", "dim_date", {"order_date": "calendar_date"}),
    Relationship("fact_payments", "fact_orders", _BY_ORDER),
)


def column_checks(contract: TableContract) -> list[Check]:
    """Build a raw contract's not-null and unique checks, including those implied for its key and lineage columns."""
    key = [contract.key] if contract.key else []
    lineage = [
        name
        for name in ("ingested_at", *parse_schema(LOAD_COLUMNS).names)
        if name in contract.schema.names
    ]
    return not_null(contract.name, *key, *contract.required, *lineage) + unique(
        contract.name, *key, *contract.unique
    )


def foreign_key_checks(contract: TableContract) -> list[Check]:
    """Build one referential integrity check per foreign key in the contract."""
    foreign_keys = contract.references.items()
    return [
        check
        for column, parent in foreign_keys
        for check in relationships(contract.name, column, parent)
    ]
