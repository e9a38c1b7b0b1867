"""Order-level views of the staged lines, not yet conformed across sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct, lit, when

from tillhouse.functions.parsing import parse_flag
from tillhouse.functions.text import normalize_lowercase
from tillhouse.operators.dedup import top_n_per_key
from tillhouse.operators.frames import labelled_union, union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.ingest import market_orders, shop_orders
from tillhouse.plans.ingest.buyers import with_buyer_details
from tillhouse.plans.ingest.market_payloads import validate_pulls, extract_order_records
from tillhouse.plans.staging.order_lines import build_market_lines, build_shop_lines
from tillhouse.session import checkpoint
from tillhouse.sources.feeds import read_buyer_lookups, read_feed, read_latest
from tillhouse.sources.seeds import ORDER_STATUS_MAPPING, SOURCE_SYSTEMS


def shop_order_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate product count, quantity and exact total per web shop order, combining orders split across runs."""
    group_columns = ["order_id", "created_at", "currency", "customer_id", "is_b2b"]
    return (
        build_shop_lines(spark, data_dir)
        .groupBy(*group_columns)
        .agg(
            count_distinct("product_id").alias("product_count"),
            F.sum("quantity").alias("total_quantity"),
            F.sum("total_price").alias("total_price"),
        )
        .dropna(subset=group_columns)
    )


def cap_orders_per_buyer(
    spark: SparkSession, data_dir: str, *, shop_limit: int = 14, market_limit: int = 4
) -> DataFrame:
    """Return each buyer's earliest orders up to the channel's limit, with their total order count in that channel.

    The cap prevents a single reseller from skewing analyses and test data.
    """
    lines = labelled_union(
        {
            "DTC": build_shop_lines(spark, data_dir),
            "AMZ": build_market_lines(spark, data_dir),
        },
        "channel_code",
    )
    buyer_keys = ["channel_code", "customer_id"]
    orders = checkpoint(
        lines.dropna(subset=buyer_keys)
        .groupBy(*buyer_keys, "order_id")
        .agg(F.min("created_at").alias("created_at"))
    )
    earliest = top_n_per_key(
        orders,
        buyer_keys,
        ["created_at", "order_id"],
        max(shop_limit, market_limit),
        "order_no",
    )
    channel_limit = when(col("channel_code") == "DTC", shop_limit).otherwise(
        market_limit
    )
    order_counts = orders.groupBy(*buyer_keys).agg(count("*").alias("buyer_orders"))
    return earliest.filter(col("order_no") <= channel_limit).join(
        order_counts, buyer_keys
    )


def buyer_name_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich marketplace orders with buyer details, choosing the company or customer name based on ``is_b2b``.

    The raw load uses the company name whenever one exists. This view handles ids that match both a customer and an
    account, where only the order's flag can disambiguate the buyer.
    """
    pulls = validate_pulls(read_feed(spark, data_dir, "market_order_pulls"))
    records = extract_order_records(pulls, ["order_id", "customer_id", "is_b2b"])
    orders = records.select(
        "order_id", "customer_id", parse_flag("is_b2b").alias("is_b2b")
    ).distinct()
    customers, accounts = read_buyer_lookups(spark, data_dir)
    enriched_orders = with_buyer_details(
        orders, customers, accounts, nulls_match=True, name_by_flag=True
    )
    return enriched_orders.drop("customer_row_id", "account_row_id")


def normalize_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every wholesale and online order with its raw source status and its standardized status.

    Orders whose status is missing from the mapping are retained as ``Unmapped``. This includes the marketplace status
    ``Dispatched``.
    """

    def build_online_orders(lines: DataFrame, status: str) -> DataFrame:
        return lines.select("order_id").distinct().withColumn("raw_status", lit(status))

    orders_by_channel = {
        "WS": read_latest(spark, data_dir, "wholesale_orders").select(
            "order_id", col("status").alias("raw_status")
        ),
        "DTC": build_online_orders(
            build_shop_lines(spark, data_dir),
            shop_orders.FIXED_VALUES["financial_status"],
        ),
        "AMZ": build_online_orders(
            build_market_lines(spark, data_dir),
            market_orders.FIXED_VALUES["order_status"],
        ),
    }
    orders = union_all(
        df.withColumns(
            {
                "channel_code": lit(channel),
                "source_system": lit(SOURCE_SYSTEMS[channel]),
            }
        )
        for channel, df in orders_by_channel.items()
    )
    return with_standard_status(orders).select(
        "channel_code", "order_id", "raw_status", "standard_status"
    )


def with_standard_status(orders: DataFrame) -> DataFrame:
    """Look up ``standard_status`` by ``source_system`` and the trimmed, lowercased ``raw_status``."""
    mapping = broadcast(ORDER_STATUS_MAPPING.read(orders.sparkSession))
    normalized = orders.withColumn("_status", normalize_lowercase("raw_status"))
    mapped = lookup_join(
        normalized, mapping, {"source_system": "source_system", "_status": "raw_status"}
    )
    return mapped.fillna({"standard_status": "Unmapped"}).drop("_status")
