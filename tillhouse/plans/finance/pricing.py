"""Contract prices and tax for wholesale order lines, as of the order date."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when

from tillhouse.functions.dates import utc_day
from tillhouse.functions.documents import get_json_field
from tillhouse.functions.money import at_rate, line_amount, minus
from tillhouse.functions.text import upper_code
from tillhouse.operators.dedup import last_per_key
from tillhouse.operators.frames import compute_once, explode_with_line_numbers
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.temporal import as_of_join, join_effective_rule
from tillhouse.plans.staging.products import CATALOG_ORDER
from tillhouse.sources.feeds import read_feed, read_latest
from tillhouse.sources.seeds import TAX_CATEGORY

_DEFAULT_RATES = {category: Decimal(rate) for category, _, rate in TAX_CATEGORY.rows}
_DEFAULT_CATEGORY = "standard"


def contract_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each wholesale line's price with the effective contract price for its product and currency.

    A price is effective until superseded by the next one for the same product and currency. A nonzero ``price_gap``
    indicates an off-contract discount or surcharge.
    """
    join_keys = ["product_id", "currency"]
    prices = read_latest(spark, data_dir, "price_list").dropna(
        subset=["contract_price"]
    )
    price_history = last_per_key(
        prices, [*join_keys, "effective_from"], ["price_list_id"]
    )
    price_history = price_history.select(
        *join_keys, "effective_from", "price_list_id", "contract_price"
    )
    lines = explode_with_line_numbers(
        _read_orders_with_date(spark, data_dir), "order_lines"
    )
    return as_of_join(
        lines, price_history, join_keys, "order_date", "effective_from"
    ).select(
        "order_id",
        "line_no",
        "product_id",
        "unit_price",
        "price_list_id",
        "contract_price",
        minus("unit_price", "contract_price").alias("price_gap"),
    )


def tax_by_jurisdiction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate tax for each wholesale line by account country and product tax category, falling back to default rates.

    ``is_default`` flags lines with no effective rule on the order date, which helps identify missing rules.
    """
    accounts = last_per_key(
        read_feed(spark, data_dir, "master_accounts"), ["account_id"], ["row_id"]
    )
    countries = accounts.select(
        "account_id", upper_code("company_country").alias("jurisdiction")
    )
    orders = lookup_join(
        _read_orders_with_date(spark, data_dir),
        countries,
        {"org_account_id": "account_id"},
    )

    categories = _get_non_default_tax_categories(
        read_feed(spark, data_dir, "market_catalog_rows")
    )
    lines = (
        lookup_join(
            explode_with_line_numbers(orders, "order_lines"), categories, ["product_id"]
        )
        .fillna({"tax_category": _DEFAULT_CATEGORY})
        .withColumn("net_amount", line_amount("quantity", "unit_price"))
    )
    return with_tax(
        lines, read_feed(spark, data_dir, "dated_rules"), "order_date"
    ).select(
        "order_id",
        "line_no",
        "jurisdiction",
        "tax_category",
        "rate",
        "is_default",
        "net_amount",
        "tax_amount",
    )


def with_tax(lines: DataFrame, rules: DataFrame, date_col: str) -> DataFrame:
    """Add ``rate``, ``is_default`` and ``tax_amount`` to rows with a jurisdiction, a tax category and a net amount."""
    join_keys = ["jurisdiction", "tax_category"]
    rates = rules.filter((col("rule_kind") == "tax") & isnotnull("rate"))
    with_rates = join_effective_rule(
        lines,
        rates.select(*join_keys, "rule_id", "rate", "valid_from", "valid_to"),
        join_keys,
        date_col,
    )
    default_rates = [
        when(col("tax_category") == category, rate)
        for category, rate in _DEFAULT_RATES.items()
    ]
    with_rates = with_rates.withColumns(
        {"is_default": isnull("rate"), "rate": coalesce("rate", *default_rates)}
    )
    return with_rates.withColumn("tax_amount", at_rate("net_amount", "rate"))


def _read_orders_with_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_latest(spark, data_dir, "wholesale_orders").withColumn(
        "order_date", utc_day("order_ts")
    )


def _get_non_default_tax_categories(catalog: DataFrame) -> DataFrame:
    """Return products whose latest catalog record has a known, non-default tax category."""
    latest_products = last_per_key(catalog, ["product_id"], CATALOG_ORDER)
    categorized = compute_once(
        latest_products, tax_category=get_json_field("attributes_json", "tax_category")
    )
    non_default_categories = [
        category for category in _DEFAULT_RATES if category != _DEFAULT_CATEGORY
    ]
    return categorized.filter(col("tax_category").isin(non_default_categories)).select(
        "product_id", "tax_category"
    )
