"""Supply chain fact tables: order fulfillment and purchase orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    isnull,
    lit,
    when,
)

from tillhouse.functions.dates import utc_day
from tillhouse.functions.parsing import parse_date
from tillhouse.functions.text import matches_any_word
from tillhouse.operators.frames import labelled_union, union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.staging.order_lines import build_market_lines, build_shop_lines
from tillhouse.sources.catalog import common, marketplace, stores, web_shop, wholesale
from tillhouse.sources.lake import Lake, Layer
from tillhouse.sources.records import read_latest_records
from tillhouse.sources.table import Layout

_ORDER_MONTH_LAYOUT = Layout(
    "order_date", monthly=True, cluster_by=("order_date", "channel_code")
)
_PURCHASE_STATUSES = {
    "open": "Pending",
    "closed": "Completed",
    "cancelled": "Cancelled",
}


def fact_fulfillment(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Write shipment metrics and lead times for each marketplace and web shop order, including unshipped orders.

    An order is delivered once all its shipments are delivered; the web shop provides no delivery dates. Lines and
    shipments are unioned and aggregated together to avoid join fan-out.
    """
    lines = labelled_union(
        {
            "AMZ": build_market_lines(spark, data_dir),
            "DTC": build_shop_lines(spark, data_dir),
        },
        "channel_code",
    )
    shipment_items = read_latest_records(spark, data_dir, marketplace.SHIPMENT_ITEM)
    fulfillments = read_latest_records(spark, data_dir, web_shop.FULFILLMENT).filter(
        matches_any_word("status", "success")
    )
    shipments_by_channel = {
        "AMZ": shipment_items.select(
            col("amazon_order_id").alias("order_id"), "ship_date", "delivery_date"
        ),
        "DTC": fulfillments.select(
            "order_id", utc_day("created_at").alias("ship_date")
        ),
    }
    is_shipment = isnull("created_at")
    orders = (
        union_all([lines, labelled_union(shipments_by_channel, "channel_code")])
        .groupBy("channel_code", "order_id")
        .agg(
            utc_day(F.min("created_at")).alias("order_date"),
            count_if(is_shipment).alias("shipment_count"),
            F.min("ship_date").alias("first_ship_date"),
            F.max("ship_date").alias("last_ship_date"),
            when(
                count("delivery_date") == count_if(is_shipment), F.max("delivery_date")
            ).alias("delivered_date"),
        )
        .dropna(subset=["order_date"])
        .withColumn("days_to_ship", date_diff("last_ship_date", "order_date"))
        .withColumn("days_to_deliver", date_diff("delivered_date", "order_date"))
    )
    return Lake(spark, lake_dir).store(
        Layer.SEMANTIC, "fact_fulfillment", orders, _ORDER_MONTH_LAYOUT
    )


def fact_purchase_orders(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Write store and wholesale purchase orders in a common schema, with supplier, status and lead time.

    Store purchase orders have no status field, so they are marked completed once they have a delivery date. The
    wholesale ``expected_delivery`` field is free text and is used only if it parses as a date.
    """
    status_cases = (
        when(matches_any_word("status", raw), standard)
        for raw, standard in _PURCHASE_STATUSES.items()
    )
    store_orders = read_latest_records(
        spark, data_dir, stores.PURCHASE_ORDERS
    ).withColumn(
        "standard_status",
        when(isnull("delivery_date"), "Pending").otherwise("Completed"),
    )
    wholesale_orders = read_latest_records(
        spark, data_dir, wholesale.PURCHASE_ORDERS
    ).withColumns(
        {
            "order_id": col("po_id"),
            "delivery_date": parse_date("expected_delivery"),
            "standard_status": coalesce(*status_cases, lit("Unmapped")),
        }
    )
    suppliers = read_latest_records(
        spark, data_dir, common.SUPPLIER, "supplier_id"
    ).select("supplier_id", "supplier_name")
    orders = labelled_union(
        {"POS": store_orders, "WS": wholesale_orders}, "channel_code"
    )
    purchase_orders = lookup_join(orders, suppliers, ["supplier_id"]).select(
        "channel_code",
        col("order_id").alias("purchase_order_id"),
        *(
            "supplier_id",
            "supplier_name",
            "product_id",
            "order_date",
            "quantity",
            "delivery_date",
            "standard_status",
        ),
        date_diff("delivery_date", "order_date").alias("lead_days"),
    )
    return Lake(spark, lake_dir).store(
        Layer.SEMANTIC, "fact_purchase_orders", purchase_orders, _ORDER_MONTH_LAYOUT
    )
