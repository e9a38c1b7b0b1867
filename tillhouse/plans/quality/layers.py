"""Referential integrity tests across the staging, harmonized and semantic layers."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, isnull, lit, when

from tillhouse.functions.money import total
from tillhouse.operators.frames import literal_rows, union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.harmonized.history import build_customer_versions
from tillhouse.plans.harmonized.order_lines import build_order_lines
from tillhouse.plans.harmonized.returns import conform_returns, parse_online_refunds
from tillhouse.plans.inventory.ledger import filter_stock_movements
from tillhouse.plans.inventory.positions import build_daily_snapshots
from tillhouse.plans.period import LAST_DAY, LAST_MONTH
from tillhouse.plans.quality.declared import MODEL_RELATIONSHIPS, Relationship
from tillhouse.plans.semantic.dimensions import (
    build_date_dimension,
    build_buyer_dimension,
    build_product_dimension,
)
from tillhouse.plans.semantic.facts import roll_up_lines, build_signed_payments
from tillhouse.plans.staging.order_lines import build_shop_lines
from tillhouse.session import checkpoint, run_concurrently
from tillhouse.sources.feeds import read_feed, read_latest
from tillhouse.sources.lake import Lake, Layer

_ORDER_KEY = ("channel_code", "order_id")


def cross_layer_tests(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Validate foreign keys from lines and facts to their dimensions and orders, and report every test result.

    Rows with a null in a tested column pass. Orphan values and their row counts are stored in a report table for
    investigation.
    """
    return run_relationship_tests(
        _build_tested_models(spark, data_dir),
        MODEL_RELATIONSHIPS,
        Lake(spark, lake_dir),
    )


def run_relationship_tests(
    models: Mapping[str, DataFrame], tests: Sequence[Relationship], lake: Lake
) -> DataFrame:
    """Run the tests, store their orphan values and return one summary row per test."""
    key_counts, orphans = zip(
        *run_concurrently(
            lake.spark,
            partial(_count_values_and_find_orphans, models),
            _group_tests_by_join(models, tests),
        )
    )
    stored_orphans = lake.store(
        Layer.REPORTS, "cross_layer_orphans", union_all(orphans)
    )
    # A test with an empty child model produces no counts but must still appear in the result.
    model_pairs = [(test.child, test.parent) for test in tests]
    declared_tests = literal_rows(
        lake.spark, "child_model string, parent_model string", model_pairs
    )
    counts = union_all(
        [
            declared_tests,
            *key_counts,
            stored_orphans.withColumnRenamed("child_rows", "orphan_rows"),
        ]
    )
    return counts.groupBy("child_model", "parent_model").agg(
        total("child_rows").alias("total_rows"),
        total(when(col("has_null"), col("child_rows"))).alias("null_rows"),
        total("orphan_rows").alias("orphan_rows"),
        count("orphan_rows").alias("orphan_values"),
        (count("orphan_rows") == 0).alias("passed"),
    )


def _build_tested_models(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Build the models under test. Models shared by several tests are checkpointed with only the required columns."""
    feed = partial(read_feed, spark, data_dir)
    latest = partial(read_latest, spark, data_dir)
    lines = build_order_lines(spark, data_dir)
    lines = _checkpoint_columns(
        lines, *_ORDER_KEY, "buyer_id", "product_id", "ordered_at", "is_cancelled"
    )
    receipts = _checkpoint_columns(
        latest("pos_receipts"), "receipt_id", "tenders", "return_lines"
    )
    payments = _checkpoint_columns(
        latest("payment_tx"), *_ORDER_KEY, "tx_type", "refund_line_items"
    )
    returns = conform_returns(receipts, parse_online_refunds(payments))
    return {
        "stage_shop_lines": build_shop_lines(spark, data_dir),
        "customer_history_scd2": build_customer_versions(feed("shop_customer_rows")),
        "conformed_order_lines": lines.select(*_ORDER_KEY, "product_id"),
        "conformed_returns": checkpoint(returns.select(*_ORDER_KEY, "product_id")),
        "dim_product": checkpoint(
            build_product_dimension(feed("market_catalog_rows")).select("product_id")
        ),
        "dim_buyer": build_buyer_dimension(
            feed("master_customers"), feed("master_accounts")
        ),
        "dim_date": build_date_dimension(
            feed("pos_receipts"), feed("wholesale_orders"), feed("payment_tx")
        ),
        "fact_orders": checkpoint(
            roll_up_lines(lines).select(*_ORDER_KEY, "order_date", "buyer_id")
        ),
        "fact_payments": build_signed_payments(payments, receipts).select(*_ORDER_KEY),
        "fact_inventory_daily": build_daily_snapshots(
            filter_stock_movements(latest("stock_moves")), LAST_MONTH, LAST_DAY
        ),
    }


def _checkpoint_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Checkpoint only the given columns, so that the others are pruned from upstream shuffles.

    Pruned columns stay in the schema as typed nulls for transformations that reference them. From those results, select
    only columns derived from ``columns``, so that testing any other column raises an error instead of passing on nulls.
    """
    null_columns = {
        field.name: lit(None).cast(field.dataType)
        for field in df.schema
        if field.name not in columns
    }
    return checkpoint(df.select(*columns)).withColumns(null_columns)


def _group_tests_by_join(
    models: Mapping[str, DataFrame], tests: Sequence[Relationship]
) -> list[list[Relationship]]:
    """Group tests that can share a join because they have the same parent and the same join key names and types."""
    groups = defaultdict(list)
    for test in tests:
        groups[
            test.parent,
            *test.columns.values(),
            *models[test.child].select(*test.columns).dtypes,
        ].append(test)
    return list(groups.values())


def _count_values_and_find_orphans(
    models: Mapping[str, DataFrame], tests: Sequence[Relationship]
) -> tuple[DataFrame, DataFrame]:
    """Return child row counts per key, aggregated before the shuffle, and orphan keys for tests that share a join."""
    _, parent, columns = tests[0]
    children = union_all(
        models[test.child].select(lit(test.child).alias("child_model"), *columns)
        for test in tests
    )
    key_counts = checkpoint(
        children.groupBy("child_model", *columns).agg(count("*").alias("child_rows"))
    )
    has_null = reduce(or_, map(isnull, columns))
    # Duplicate parent keys do not affect an anti join, so skip deduplication and the shuffle it needs.
    orphans = lookup_join(
        key_counts.filter(~has_null),
        models[parent].select(*columns.values()),
        columns,
        "left_anti",
    )
    model_columns = ("child_model", lit(parent).alias("parent_model"))
    key_array = array(*(col(name).cast("string") for name in columns))
    return (
        key_counts.select(*model_columns, has_null.alias("has_null"), "child_rows"),
        orphans.select(*model_columns, key_array.alias("value"), "child_rows"),
    )
