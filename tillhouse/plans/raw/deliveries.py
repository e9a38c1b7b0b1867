"""Append batches to raw tables with deduplication or schema evolution."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.operators.frames import literal_rows
from tillhouse.operators.merge import append_new
from tillhouse.sources.lake import Lake, Layer
from tillhouse.sources.table import Layout, Table

_BY_LOAD_DAY = Layout("ingested_at")


def append_deduplicated(
    lake: Lake, table_name: str, batches: Iterable[DataFrame]
) -> Table:
    """Append batches to a raw table in order, keeping only the first occurrence of each ``ingestion_uuid``.

    Batch IDs continue from the table's last batch and are stored in the ``delivery`` column. Each batch is committed
    atomically, so an interrupted one is safe to retry. Added and skipped row counts per batch are written to the report
    table of the same name.
    """
    table = lake.table(Layer.RAW, table_name, _BY_LOAD_DAY)
    for batch_id, batch_df in enumerate(
        batches, start=table.notes().get("last_delivery", 0) + 1
    ):
        tagged_df = batch_df.withColumn("delivery", lit(batch_id))
        added_count = append_new(
            table, tagged_df, ["ingestion_uuid"], {"last_delivery": batch_id}
        ).count()
        counts = [(batch_id, added_count, batch_df.count() - added_count)]
        report_df = literal_rows(
            lake.spark, "delivery int, added_rows bigint, skipped_rows bigint", counts
        )
        lake.table(Layer.REPORTS, table_name).append(report_df)
    return table


def append_with_schema_evolution(
    lake: Lake, table_name: str, batches: Iterable[DataFrame]
) -> Table:
    """Append batches to a raw table in order, matching columns by name.

    New columns are added as nullable and read as null for existing rows, without rewriting their files. A batch that
    changes a column's type is rejected before anything is written.
    """
    table = lake.table(Layer.RAW, table_name, _BY_LOAD_DAY)
    for batch_df in batches:
        table.append(batch_df, add_columns=True)
    return table
