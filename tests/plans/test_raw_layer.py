import gzip
import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.support import (
    at,
    bytes_shuffled,
    build_feed_table,
    get_file_mtimes,
    collect_rows,
    make_shop_lines,
    stopped_before_commit,
    collect_values,
)
from tillhouse.errors import SchemaError, TillhouseError
from tillhouse.plans.ingest.shop_customers import ingest_shop_customers
from tillhouse.plans.quality.loads import raw_layer_freshness
from tillhouse.plans.raw.compaction import compact_receipts
from tillhouse.plans.raw.complete_layer import create_all_raw_tables
from tillhouse.plans.raw.current_state import (
    current_orders_table,
    merge_order_versions,
    upsert_wholesale_orders,
)
from tillhouse.plans.raw.deliveries import (
    append_deduplicated,
    append_with_schema_evolution,
)
from tillhouse.plans.raw.landed import promote_landed_table
from tillhouse.plans.raw.order_lines import promote_shop_lines
from tillhouse.plans.raw.promotion import (
    promote,
    promote_raw_layer,
    read_partition_range,
)
from tillhouse.sources.feeds import POS_RECEIPTS, TYPED_FEEDS, get_feed_path
from tillhouse.sources.lake import Layer


@pytest.fixture
def receipts(spark):
    def make_receipts_df(*rows):
        records = [
            {"business_date": day and date(2025, 3, day), "store_id": store}
            for day, store in rows
        ]
        return spark.createDataFrame(build_feed_table("pos_receipts", records))

    return make_receipts_df


def test_schema_drift_in_any_feed_fails_promotion_before_writing(spark, tmp_path, lake):
    for feed in TYPED_FEEDS:
        feed_table = build_feed_table(feed, [{}])
        input_table = (
            feed_table.select(feed_table.column_names[::-1])
            if feed == "price_list"
            else feed_table
        )
        pq.write_table(input_table, get_feed_path(str(tmp_path), feed))
    with pytest.raises(SchemaError, match="price_list"):
        promote_raw_layer(spark, str(tmp_path), lake_dir=lake.root)
    assert get_file_mtimes(lake.root) == {}


def test_promotion_overwrites_target_partitions_and_records_primary_key(lake, receipts):
    promote(receipts((1, "a"), (2, "b"), (3, "c")), POS_RECEIPTS, lake)
    promote(receipts((1, "d")), POS_RECEIPTS, lake)
    table = promote(
        receipts((1, "x"), (2, "e")),
        POS_RECEIPTS,
        lake,
        days=(date(2025, 3, 2), date(2025, 3, 3)),
    )
    assert collect_values(table.read_all(), "store_id") == ["d", "e"]
    assert table.read_all().columns == POS_RECEIPTS.schema.names
    assert table.notes()["primary_key"] == "receipt_id"


def test_range_read_prunes_partitions(spark, feeds):
    timestamps = [
        "2025-02-28T23:59:59",
        "2025-03-01",
        "2025-03-31T23:59:59",
        "2025-04-01",
    ]
    march_df = read_partition_range(
        spark, feeds(payment_tx=[{}, *({"tx_ts": at(ts)} for ts in timestamps)])
    )
    assert sorted(path.split("/")[-2] for path in march_df.inputFiles()) == [
        "dt=2025-03-01",
        "dt=2025-03-31",
    ]


def test_landed_table_is_promoted_by_date_range(spark, feeds, lake):
    def land_records(*days):
        records = [
            {
                "record": json.dumps(
                    {"receipt_id": day, "business_date": day, "unknown": []}
                )
            }
            for day in days
        ]
        return f"{feeds(source_records=records)}/source_records.parquet"

    def promote_days(landing_dir, first_day, last_day):
        date_range = {
            "first_day": date(2025, 3, first_day),
            "last_day": date(2025, 3, last_day),
        }
        promote_landed_table(
            spark,
            landing_dir,
            table="raw_pos_receipt",
            lake_dir=lake.root,
            **date_range,
        )
        return collect_values(
            lake.table(Layer.RAW, "raw_pos_receipt").read_all(), "receipt_id"
        )

    landing_dir = land_records("2025-03-01", "2025-03-02", "2025-03-03", "soon", None)
    assert promote_days(landing_dir, 1, 2) == ["2025-03-01", "2025-03-02"]
    assert promote_days(land_records("2025-03-01"), 2, 3) == [
        "2025-03-01",
        "2025-03-02",
        "2025-03-03",
    ]
    rejected_df = lake.table(Layer.QUARANTINE, "raw_pos_receipt_records").read_all()
    assert collect_values(rejected_df, "reason") == ["no day", "unreadable"]
    for table, first_day in [("raw_nothing", date.min), ("raw_brand", None)]:
        with pytest.raises(TillhouseError, match=table):
            promote_landed_table(
                spark,
                land_records(),
                table=table,
                first_day=first_day,
                last_day=date.max,
            )


def test_all_raw_tables_are_created_loaded_and_validated(spark, feeds, lake):
    lines = [{"receipt_line_id": "l1", "product_id": "p1"}, {"receipt_line_id": "l1"}]
    data_dir = feeds(
        pos_receipts=[{"receipt_lines": lines}],
        wholesale_orders=[{"order_id": "w1", "invoice_id": "i1"}, {}],
        payment_tx=[
            {"channel_code": "WS", "order_id": "w1", "invoice_id": "i2"},
            {"channel_code": "AMZ", "tx_ts": at("2025-03-02T00:30")},
            {"channel_code": "DTC", "tx_type": "refund", "order_id": "o1"},
        ],
        shop_order_lines=[
            {"order_item_id": "l1", "order_id": "o1", "quantity": "many"}
        ],
        stock_snapshots=[{"channel_code": "POS", "product_id": "p2"}],
        source_records=[
            {
                "raw_table": "raw_pos_product",
                "record": '{"product_id": "p2", "category_id": 1}',
            }
        ],
    )
    report_df = create_all_raw_tables(spark, data_dir, lake_dir=lake.root)
    results = {
        name: tuple(rest)
        for name, *rest in collect_rows(
            report_df, "table_name", "row_count", "failed_tests"
        )
    }
    assert len(results) == 53
    assert results["raw_pos_receipt_line"] == (
        2,
        "not_null(product_id), relationships(product_id), unique(receipt_line_id)",
    )
    assert results["raw_wholesale_payment_tx"] == (1, "relationships(invoice_id)")
    assert results["raw_wholesale_invoice"] == results["raw_shopify_refunds"] == (1, "")
    assert results["raw_brand"] == (0, "")
    assert results["raw_pos_product"] == results["raw_pos_inventory_daily"] == (1, "")
    assert results["raw_shopify_order_line"] == (1, "")
    assert collect_values(
        report_df.filter("table_name = 'raw_shopify_refunds'"), "unloaded_parents"
    ) == ["raw_shopify_order"]
    assert collect_values(
        lake.table(Layer.RAW, "raw_amazon_settlement_tx").read_all(), "posted_date"
    ) == [date(2025, 3, 2)]

    freshness_df = raw_layer_freshness(spark, lake.root, checked_at=at("2025-03-02"))
    assert collect_values(freshness_df.filter("verdict = 'pass'"), "table_name") == [
        "raw_pos_product",
        "raw_shopify_refunds",
    ]


def test_lines_already_clustered_by_day_are_promoted_without_shuffle(
    spark, feeds, lake
):
    lines = make_shop_lines(5000)
    data_dir = feeds(shop_order_lines=lines)
    assert bytes_shuffled(
        spark, lambda: promote_shop_lines(spark, data_dir, lake_dir=lake.root)
    ) < len(lines)
    stored_df = lake.table(Layer.RAW, "raw_shopify_order_line").read_all()
    assert collect_values(stored_df, "id") == sorted(
        line["order_item_id"] for line in lines
    )


def test_compressed_and_uncompressed_landing_files_load_same_rows(spark, feeds, lake):
    # The customers and their edge-case addresses are synthetic.
    data_dir = feeds(
        shop_customer_rows=[
            {"id": "a", "addresses_json": 'two\r\n"lines", ä'},
            {"id": "b"},
        ]
    )
    loaded_df = ingest_shop_customers(
        spark, data_dir, lake_dir=lake.root, landing_codec="gzip"
    )
    assert collect_rows(loaded_df) == collect_rows(
        ingest_shop_customers(spark, data_dir)
    )
    (landing_file,) = Path(lake.root).glob("landing/**/hr=00/*.csv.gz")
    assert gzip.decompress(landing_file.read_bytes()).startswith(b"ingested_at,id,")


def test_append_deduplicates_across_overlapping_batches_and_restart(spark, lake):
    def make_batch(*uuids):
        return spark.createDataFrame(
            build_feed_table(
                "stock_moves", [{"tx_id": "t", "ingestion_uuid": u} for u in uuids]
            )
        )

    with stopped_before_commit("l0_raw/moves", after=1):
        append_deduplicated(
            lake, "moves", [make_batch("a", "a", "b"), make_batch("b", "c")]
        )
    table = append_deduplicated(lake, "moves", [make_batch("b", "c")] * 2)
    assert collect_rows(table.read_all(), "ingestion_uuid", "delivery") == [
        ("a", 1),
        ("b", 1),
        ("c", 2),
    ]
    assert collect_rows(lake.table(Layer.REPORTS, "moves").read_all()) == [
        (1, 2, 1),
        (2, 1, 1),
        (3, 0, 2),
    ]


def test_schema_evolution_adds_columns_without_rewriting_files(spark, lake):
    payments_df = spark.createDataFrame(
        build_feed_table("payment_tx", [{"fee_type": "commission"}])
    )
    mtimes_before = get_file_mtimes(
        append_with_schema_evolution(
            lake, "payments", [payments_df.drop("fee_type")]
        ).path
    )
    table = append_with_schema_evolution(lake, "payments", [payments_df])
    assert collect_values(table.read_all(), "fee_type") == [None, "commission"]
    assert mtimes_before.items() < get_file_mtimes(table.path).items()
    for invalid_df in (
        payments_df.withColumn("amount", lit(1.5)),
        payments_df.withColumnRenamed("amount", "Amount"),
    ):
        with pytest.raises(SchemaError):
            append_with_schema_evolution(lake, "payments", [invalid_df])


def test_compaction_rewrites_only_recent_partitions_and_resumes_without_data_loss(
    spark, lake, receipts
):
    table = lake.raw_table(POS_RECEIPTS)
    for store in "cab":
        table.append(receipts((None, store), (1, store), (2, store), (15, store)))
    rows_before = collect_rows(table.read_all(), "receipt_id", "store_id")
    with stopped_before_commit(table.path):
        compact_receipts(spark, lake.root)
    assert collect_rows(
        compact_receipts(spark, lake.root),
        "business_date",
        "compacted",
        "files_before",
        "files_after",
    ) == [
        (None, False, 3, 3),
        (date(2025, 3, 1), False, 3, 3),
        (date(2025, 3, 2), True, 3, 1),
        (date(2025, 3, 15), True, 3, 1),
    ]
    assert collect_rows(table.read_all(), "receipt_id", "store_id") == rows_before
    assert [
        row["store_id"] for row in table.read_partitions([date(2025, 3, 2)]).collect()
    ] == ["a", "b", "c"]


def order_version(order_id, order_ts, ingested_at, status):
    return {
        "order_id": order_id,
        "order_ts": order_ts and at(order_ts),
        "ingested_at": at(ingested_at),
        "status": status,
    }


def test_upsert_resumes_and_preserves_unaffected_partitions(spark, feeds, lake):
    data_dir = feeds(
        wholesale_orders=[
            order_version("old", "2024-12-05", "2025-01-05", "open"),
            order_version("moved", None, "2025-01-06", "open"),
            order_version("moved", "2025-01-06", "2025-02-01", None),
        ]
    )
    table = current_orders_table(lake)
    with stopped_before_commit(table.path, after=2):
        upsert_wholesale_orders(spark, data_dir, lake_dir=lake.root)
    assert collect_values(table.read_all(), "status") == ["open", "open"]
    december_files = table.read_partitions([date(2024, 12, 1)]).inputFiles()

    current_df = upsert_wholesale_orders(spark, data_dir, lake_dir=lake.root)
    assert collect_rows(current_df, "order_id", "status", "first_ingested_at") == [
        ("moved", None, at("2025-01-06")),
        ("old", "open", at("2025-01-05")),
    ]
    assert table.read_partitions([date(2024, 12, 1)]).inputFiles() == december_files

    feeds(
        wholesale_orders=[order_version("moved", "2025-01-06", "2025-02-20", "closed")]
    )
    assert collect_values(
        upsert_wholesale_orders(spark, data_dir, lake_dir=lake.root), "status"
    ) == ["closed", "open"]


def test_merge_handles_out_of_order_and_duplicate_batches(spark, lake):
    table = current_orders_table(lake)
    for ingested_at, status in [
        ("2025-02-01", "closed"),
        ("2025-01-01", "open"),
        ("2025-01-01", "open"),
    ]:
        batch = build_feed_table(
            "wholesale_orders", [order_version("w1", "2025-01-01", ingested_at, status)]
        )
        merge_order_versions(table, spark.createDataFrame(batch))
    assert collect_rows(table.read_all(), "status", "first_ingested_at") == [
        ("closed", at("2025-01-01"))
    ]
