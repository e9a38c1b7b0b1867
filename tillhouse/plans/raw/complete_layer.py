"""Build the complete raw layer by populating every catalog table from its source feed or ingestion job."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    expr,
    inline,
    isnull,
    lit,
    sort_array,
    when,
)

from tillhouse.operators.checks import Check, run_checks
from tillhouse.operators.frames import literal_rows
from tillhouse.plans.ingest.market_catalog import refresh_market_catalog
from tillhouse.plans.ingest.market_orders import ingest_market_orders
from tillhouse.plans.ingest.shop_customers import ingest_shop_customers
from tillhouse.plans.ingest.shop_orders import ingest_shop_orders
from tillhouse.plans.quality.declared import column_checks, foreign_key_checks
from tillhouse.plans.raw.landed import land_records, promote_records, read_landed
from tillhouse.plans.raw.order_lines import promote_market_items, promote_shop_lines
from tillhouse.plans.raw.promotion import promote, read_validated_feeds
from tillhouse.session import checkpoint, run_concurrently
from tillhouse.sources.catalog import (
    CONTRACTS_BY_SOURCE,
    RAW_CONTRACTS,
    marketplace,
    stores,
    web_shop,
    wholesale,
)
from tillhouse.sources.contracts import TableContract
from tillhouse.sources.feeds import read_with_source_schema, read_feed
from tillhouse.sources.lake import Lake, Layer
from tillhouse.sources.records import RECORD_TABLES
from tillhouse.sources.schemas import conform_to_schema


@dataclass(frozen=True)
class SourceMapping:
    """Mapping from a feed to a flat raw table. Columns match by name unless ``columns`` provides a SQL expression."""

    contract: TableContract
    feed: str
    elements_of: str | None = None
    where: str = "true"
    columns: dict[str, str] = field(default_factory=dict)

    def rows(self, feed_df: DataFrame) -> DataFrame:
        """Extract the table's rows from the feed, filling missing columns with null."""
        df = feed_df.filter(self.where)
        if self.elements_of:
            df = df.select("*", inline(self.elements_of))
        derived_columns = {
            name: expr(expression) for name, expression in self.columns.items()
        }
        return conform_to_schema(df.withColumns(derived_columns), self.contract.schema)


SOURCE_MAPPINGS = (
    SourceMapping(stores.RECEIPT, "pos_receipts"),
    SourceMapping(stores.RECEIPT_LINE, "pos_receipts", elements_of="receipt_lines"),
    SourceMapping(stores.TENDER, "pos_receipts", elements_of="tenders"),
    SourceMapping(stores.RETURNS, "pos_receipts", elements_of="return_lines"),
    SourceMapping(wholesale.ORDER, "wholesale_orders"),
    SourceMapping(wholesale.ORDER_LINE, "wholesale_orders", elements_of="order_lines"),
    SourceMapping(wholesale.SHIPMENT_ITEM, "wholesale_orders", elements_of="shipments"),
    SourceMapping(
        wholesale.INVOICE, "wholesale_orders", where="invoice_id IS NOT NULL"
    ),
    SourceMapping(wholesale.PAYMENT_TX, "payment_tx", where="channel_code = 'WS'"),
    SourceMapping(wholesale.INVENTORY_TRANSACTIONS, "stock_moves"),
    SourceMapping(wholesale.PRICE_LIST, "price_list"),
    SourceMapping(
        marketplace.SETTLEMENT_TX,
        "payment_tx",
        where="channel_code = 'AMZ'",
        columns={
            "posted_date": "date_from_unix_date(floor(unix_seconds(tx_ts) / 86400))",
            "transaction_type": "tx_type",
            "amazon_order_id": "order_id",
        },
    ),
    SourceMapping(
        web_shop.TRANSACTION,
        "payment_tx",
        where="channel_code = 'DTC'",
        columns={"id": "payment_tx_id", "kind": "tx_type", "processed_at": "tx_ts"},
    ),
    SourceMapping(
        web_shop.REFUNDS,
        "payment_tx",
        where="channel_code = 'DTC' AND tx_type = 'refund'",
        columns={"id": "payment_tx_id", "created_at": "tx_ts"},
    ),
    SourceMapping(
        web_shop.INVENTORY_DAILY,
        "stock_snapshots",
        where="channel_code = 'DTC'",
        columns={"inventory_item_id": "product_id", "available": "quantity"},
    ),
    SourceMapping(
        stores.INVENTORY_DAILY,
        "stock_snapshots",
        where="channel_code = 'POS'",
        columns={"store_id": "location_id", "on_hand": "quantity"},
    ),
)
_SOURCE_MAPPING_BY_TABLE = {
    mapping.contract.name: mapping for mapping in SOURCE_MAPPINGS
}

# The full history is landed at once. Uncompressed, it would be larger than all raw tables combined.
_LANDING_CODEC = "gzip"

# Tables with a dedicated ingestion job, mapped to (feed, job). All remaining tables are loaded from landed records.
_LOADS = {
    marketplace.ORDER.name: (
        "market_order_pulls",
        partial(ingest_market_orders, landing_codec=_LANDING_CODEC),
    ),
    marketplace.ORDER_ITEM.name: ("market_order_pulls", promote_market_items),
    marketplace.CATALOG.name: (
        "market_catalog_rows",
        partial(refresh_market_catalog, landing_codec=_LANDING_CODEC),
    ),
    web_shop.ORDER.name: (
        "shop_order_lines",
        partial(ingest_shop_orders, landing_codec=_LANDING_CODEC),
    ),
    web_shop.ORDER_LINE.name: ("shop_order_lines", promote_shop_lines),
    web_shop.CUSTOMER.name: (
        "shop_customer_rows",
        partial(ingest_shop_customers, landing_codec=_LANDING_CODEC),
    ),
}


def create_all_raw_tables(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Create every raw table, populate it from the feeds, and run the data quality checks in its contract.

    Returns one row per table with its contract metadata, row count and failed checks. Individual check results are
    written to a report table. Orphans cannot be detected against an empty parent table, so such a parent is listed in
    ``unloaded_parents`` and its foreign key check does not count as failed.
    """
    lake = Lake(spark, lake_dir)
    feeds = read_validated_feeds(spark, data_dir)
    feeds["stock_snapshots"] = read_with_source_schema(
        spark, data_dir, "stock_snapshots"
    )
    landing_dirs = land_records(spark, data_dir, lake)

    def load_table(contract: TableContract) -> DataFrame:
        if mapping := _SOURCE_MAPPING_BY_TABLE.get(contract.name):
            promote(mapping.rows(feeds[mapping.feed]), contract, lake)
        elif contract.name in _LOADS:
            feed_name, load_fn = _LOADS[contract.name]
            if not read_feed(spark, data_dir, feed_name).isEmpty():
                load_fn(spark, data_dir, lake_dir=lake.root)
        else:
            promote_records(
                read_landed(spark, landing_dirs[contract.name]), contract, lake
            )
        return lake.raw_table(contract).read_all()

    raw_dfs = dict(
        zip(
            RAW_CONTRACTS,
            run_concurrently(spark, load_table, RAW_CONTRACTS.values()),
            strict=True,
        )
    )
    checks = [
        check
        for table in RAW_CONTRACTS.values()
        for check in column_checks(table) + foreign_key_checks(table)
    ]
    results = lake.store(
        Layer.REPORTS,
        "raw_layer_tests",
        _mark_unloaded_parents(run_checks(raw_dfs, checks), checks),
    )

    is_failure = ~col("passed") & isnull("unloaded_parent")
    failure_label = when(
        is_failure, concat("check_name", lit("("), "column_name", lit(")"))
    )
    summary_df = results.groupBy("table_name").agg(
        F.max("total_rows").alias("row_count"),
        count("*").alias("test_count"),
        count(failure_label).alias("failed_count"),
        array_join(sort_array(collect_list(failure_label)), ", ").alias("failed_tests"),
        array_join(sort_array(collect_set("unloaded_parent")), ", ").alias(
            "unloaded_parents"
        ),
    )
    return _describe_contracts(spark).join(summary_df, "table_name")


def _mark_unloaded_parents(results: DataFrame, checks: Sequence[Check]) -> DataFrame:
    results = checkpoint(results)
    fk_rows = [
        (check.table, check.column, check.name, check.parent.split(".")[0])
        for check in checks
        if check.parent
    ]
    schema = "table_name string, column_name string, check_name string, unloaded_parent string"
    empty_tables = results.filter("total_rows = 0").select(
        col("table_name").alias("unloaded_parent")
    )
    unloaded_df = literal_rows(results.sparkSession, schema, fk_rows).join(
        empty_tables, "unloaded_parent", "left_semi"
    )
    return results.join(
        unloaded_df, ["table_name", "column_name", "check_name"], "left"
    )


def _describe_contracts(spark: SparkSession) -> DataFrame:
    feed_by_table = {mapping.contract.name: mapping.feed for mapping in SOURCE_MAPPINGS}
    feed_by_table |= {name: feed for name, (feed, _) in _LOADS.items()} | dict.fromkeys(
        RECORD_TABLES, "source_records"
    )
    return literal_rows(
        spark,
        """table_name string, source string, filled_from string, column_count int, primary_key string,
        foreign_keys string, partition_column string, cluster_columns string""",
        [
            (
                contract.name,
                source,
                feed_by_table[contract.name],
                len(contract.schema),
                contract.key,
                ", ".join(
                    f"{column} -> {parent}"
                    for column, parent in contract.references.items()
                ),
                contract.partition_by,
                ", ".join(contract.cluster_by),
            )
            for source, contracts in CONTRACTS_BY_SOURCE.items()
            for contract in contracts
        ],
    )
