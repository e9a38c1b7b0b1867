"""Idempotent table writes: deduplicated appends, upserts and partition overwrites."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit

from tillhouse.functions.keys import rows_checksum
from tillhouse.operators.frames import union_all
from tillhouse.session import checkpoint
from tillhouse.sources.table import Audit, CommitMetadata, Partition, Table


def append_new(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    metadata: CommitMetadata | None = None,
) -> DataFrame:
    """Deduplicate ``df`` on ``keys``, append the rows whose key is not yet in the table, and return them.

    Duplicates must map to the same partition, because only the partitions present in ``df`` are scanned.
    """
    new_df = df.dropDuplicates(list(keys))
    if table.exists() and table.partitions():
        existing_keys_df = table.read_partitions(table.partitions_of(df)).select(*keys)
        new_df = new_df.join(existing_keys_df, list(keys), "left_anti").select(
            *df.columns
        )
    return table.append(new_df, metadata)


def find_new_rows(table: Table, df: DataFrame) -> DataFrame:
    """Return the distinct rows not yet in the table, using null-safe equality. Only their partitions are scanned."""
    return df.distinct().subtract(table.read_partitions(table.partitions_of(df)))


def upsert(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    deduplicate: Callable[[DataFrame], DataFrame],
    metadata: CommitMetadata | None = None,
) -> None:
    """Upsert ``df`` into a table with one row per key. ``deduplicate`` reduces all versions of a key to one row.

    An update may move a row to a different partition, so the existing keys are looked up first. Only partitions with
    an inserted, removed or updated row are rewritten.
    """
    table.create(df.schema)
    matched_df = table.read_all().join(
        df.select(*keys).distinct(), list(keys), "left_semi"
    )
    partitions = table.partitions_of(union_all([df, matched_df]))
    table.replace_partitions(
        deduplicate(union_all([table.read_partitions(partitions), df])),
        partitions,
        metadata,
    )


def overwrite_changed_partitions(
    table: Table, df: DataFrame, metadata: CommitMetadata, audit: Audit
) -> None:
    """Overwrite the table with ``df`` if it passes the audit. Unchanged partitions are not rewritten."""
    if (
        not table.exists()
        or table.partitions() <= {None}
        or table.read_partitions([]).dtypes != df.dtypes
    ):
        table.replace_all(df, metadata, audit)
        return

    def collect_checksums(contents_df: DataFrame) -> set[Row]:
        return set(
            contents_df.groupBy(table.partition_value())
            .agg(rows_checksum(*contents_df.columns))
            .collect()
        )

    df = checkpoint(df)
    audit(df)
    changed_partitions = {
        partition
        for partition, _ in collect_checksums(df) ^ collect_checksums(table.read_all())
    }
    table.replace_partitions(
        filter_to_partitions(table, df, changed_partitions),
        changed_partitions,
        metadata,
    )


def filter_to_partitions(
    table: Table, df: DataFrame, partitions: Collection[Partition]
) -> DataFrame:
    """Filter ``df`` to the rows that belong to the given table partitions."""
    value = table.partition_value()
    return df.filter(
        value.isin(list(set(partitions) - {None}))
        | (value.isNull() & lit(None in partitions))
    )
