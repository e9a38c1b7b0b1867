"""Tests for key and value constraints that the file formats do not enforce."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from tillhouse.functions.keys import key_text
from tillhouse.operators.checks import column_values, find_orphans, run_checks
from tillhouse.operators.frames import empty_as_null, union_all
from tillhouse.plans.quality.declared import LOOKUP_CHECKS, column_checks
from tillhouse.plans.staging.products import filter_latest_pull
from tillhouse.sources.feeds import TYPED_FEEDS, read_feed, read_latest

# Each entry is (child column, parent column, filter on the child rows).
FEED_RELATIONSHIPS = {
    "shop_customer": ("shop_order_lines.customer_id", "shop_customer_rows.id", "true"),
    "shop_product": (
        "shop_order_lines.product_id",
        "market_catalog_rows.product_id",
        "true",
    ),
    "receipt_product": (
        "pos_receipts.receipt_lines.product_id",
        "market_catalog_rows.product_id",
        "true",
    ),
    "wholesale_account": (
        "wholesale_orders.org_account_id",
        "master_accounts.account_id",
        "true",
    ),
    "payment_invoice": ("payment_tx.invoice_id", "wholesale_orders.invoice_id", "true"),
    "payment_shop_order": (
        "payment_tx.order_id",
        "shop_order_lines.order_id",
        "channel_code = 'DTC'",
    ),
}


def raw_source_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the not-null and unique tests from the typed feeds' contracts, including old versions and duplicates.

    Loads enforce types but not key constraints, so duplicate and null keys are detected here. Every test is reported,
    and a failure does not stop the remaining tests.
    """
    feeds = {name: read_feed(spark, data_dir, name) for name in TYPED_FEEDS}
    return run_checks(
        feeds,
        [
            check
            for contract in TYPED_FEEDS.values()
            for check in column_checks(contract)
        ],
    )


def lookup_table_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared tests on the customer and account lookups and the latest catalog. Empty strings count as null.

    These tables are maintained manually, and a duplicate id causes join fan-out in the orders that reference it.
    """
    read = partial(read_feed, spark, data_dir)
    lookups = {
        "master_customers": read("master_customers"),
        "master_accounts": read("master_accounts"),
        "market_catalog_rows": filter_latest_pull(read("market_catalog_rows")),
    }
    return run_checks(
        {name: empty_as_null(df) for name, df in lookups.items()}, LOOKUP_CHECKS
    )


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw foreign key values that have no matching record in the parent feed.

    These rows go unmatched in downstream joins. Old versions and duplicates are included on both sides, and null
    foreign keys pass.
    """

    def read_column_values(qualified_column: str, condition: str = "true") -> DataFrame:
        feed, _, column = qualified_column.partition(".")
        return column_values(read_feed(spark, data_dir, feed).filter(condition), column)

    return union_all(
        find_orphans(
            read_column_values(child, condition), read_column_values(parent)
        ).select(
            lit(name).alias("relationship"),
            col("value").alias("orphan_value"),
            "child_rows",
        )
        for name, (child, parent, condition) in FEED_RELATIONSHIPS.items()
    )


def composite_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate composite keys in the catalog and the price list, and flag those with conflicting prices.

    Duplicates with the same price are harmless. If the prices differ, downstream jobs have to pick one, and the source
    should be corrected.
    """
    catalog = read_feed(spark, data_dir, "market_catalog_rows")
    prices = read_latest(spark, data_dir, "price_list")
    return union_all(
        [
            _find_duplicate_keys(
                catalog, "market_catalog_rows", ["pull_date", "product_id"], "price"
            ),
            _find_duplicate_keys(
                prices,
                "price_list",
                ["product_id", "currency", "effective_from"],
                "contract_price",
            ),
        ]
    )


def _find_duplicate_keys(
    df: DataFrame, table_name: str, key_columns: Sequence[str], price_column: str
) -> DataFrame:
    return (
        df.dropna(subset=key_columns)
        .groupBy(
            lit(table_name).alias("table_name"),
            key_text(*key_columns).alias("key_text"),
        )
        .agg(
            count("*").alias("row_count"),
            count_distinct(price_column).alias("price_count"),
        )
        .filter(col("row_count") > 1)
        .withColumn("conflicting", col("price_count") > 1)
    )
