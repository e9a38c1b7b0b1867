from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, year

from tests.support import (
    executed_plan,
    get_file_mtimes,
    collect_rows,
    stopped_before_commit,
    collect_values,
)
from tillhouse.errors import (
    CheckFailedError,
    ConcurrentWriteError,
    MissingInputError,
    PartitionFilterError,
    SchemaError,
)
from tillhouse.operators.frames import literal_rows
from tillhouse.session import scoped_settings
from tillhouse.sources import files
from tillhouse.sources.lake import Layer
from tillhouse.sources.table import Layout, Snapshot, Table

FIRST, SECOND = date(2025, 3, 1), date(2025, 3, 2)


@pytest.fixture
def sales(spark):
    return lambda *rows: literal_rows(spark, "id int, sold_at timestamp", rows)


@pytest.fixture
def table(lake, sales):
    table = lake.table(Layer.RAW, "sales", Layout("sold_at", cluster_by=("id",)))
    table.append(
        sales(
            (2, "2025-03-01T00:00:00Z"),
            (1, "2025-03-01T23:59:59Z"),
            (3, "2025-03-02T00:00:00Z"),
        )
    )
    table.append(sales((4, None)))
    return table


def test_rows_are_partitioned_by_utc_date_and_sorted_by_cluster_key(spark, table):
    reopened = Table(spark, table.path)
    assert reopened.file_counts() == {FIRST: 1, SECOND: 1, None: 1}
    (path,) = reopened.read(FIRST, FIRST).inputFiles()
    assert "/dt=2025-03-01/" in path
    assert pq.ParquetFile(path.removeprefix("file://")).read()["id"].to_pylist() == [
        1,
        2,
    ]
    assert collect_values(reopened.read_partitions([None]), "id") == [4]


@pytest.mark.parametrize("bounds", [(), (FIRST,), (None, SECOND)])
def test_read_requires_both_partition_bounds(lake, sales, bounds):
    table = lake.table(Layer.RAW, "sales", Layout("sold_at")).create(sales().schema)
    with pytest.raises(PartitionFilterError):
        table.read(*bounds)


def test_reading_missing_table_raises(lake):
    with pytest.raises(MissingInputError):
        lake.table(Layer.RAW, "nothing").read_all()


def test_replace_partitions_preserves_other_partitions_and_existing_files(table, sales):
    mtimes_before = get_file_mtimes(table.path)
    table.replace_partitions(sales((5, "2025-03-01T12:00:00Z")), partitions=[None])
    assert collect_values(table.read_all(), "id") == [3, 5]
    assert mtimes_before.items() <= get_file_mtimes(table.path).items()


def test_interrupted_write_leaves_rows_and_metadata_unchanged(table, sales):
    with stopped_before_commit(table.path):
        table.replace_all(sales((9, None)), {"batch": 1})
    assert collect_values(table.read_all(), "id") == [1, 2, 3, 4]
    assert table.notes() == {}
    assert len(table.unused_folders()) == 1


def test_failed_audit_preserves_existing_rows(table, sales):
    def fail_audit(staged_df):
        raise CheckFailedError(str(collect_values(staged_df, "id")))

    with pytest.raises(CheckFailedError, match="9"):
        table.replace_all(sales((9, None)), audit=fail_audit)
    assert table.read_all().count() == 4


def test_commit_fails_after_concurrent_write(spark, table, sales):
    Table(spark, table.path).append(sales((9, None)))
    with pytest.raises(ConcurrentWriteError):
        table.append(sales((9, None)))
    assert collect_values(table.read_all(), "id") == [1, 2, 3, 4, 9]


def test_exactly_one_concurrent_publish_succeeds(spark, tmp_path):
    with ThreadPoolExecutor(8) as pool:
        for attempt in range(40):
            path = f"{tmp_path}/odd name 100%/{attempt}.json"
            futures = {
                name: pool.submit(files.publish_text, spark, path, name)
                for name in "abcdefgh"
            }
            winners = [
                name
                for name, future in futures.items()
                if not isinstance(future.exception(), FileExistsError)
            ]
            assert winners == [files.read_text(spark, path)]


def test_append_enforces_schema_unless_add_columns_is_enabled(table, sales):
    extra_column_df = sales((5, None)).select(
        lit("gift").alias("note"), "sold_at", "id"
    )
    with pytest.raises(SchemaError):
        table.append(extra_column_df)
    table.append(extra_column_df, add_columns=True)
    table.append(sales((6, None)), add_columns=True)
    assert collect_rows(table.read_partitions([None])) == [
        (4, None, None),
        (5, None, "gift"),
        (6, None, None),
    ]


def test_large_partition_is_written_by_multiple_tasks(spark, lake):
    df = spark.range(0, 60_000, 1, 12).selectExpr(
        "sha2(string(id), 256) AS id", f"DATE '{FIRST}' AS day"
    )
    table = lake.table(Layer.RAW, "busy", Layout("day"))
    with scoped_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}
    ):
        table.append(df)
    assert table.file_counts()[FIRST] > 1


def test_sql_views_prune_partitions(spark, lake, table):
    assert lake.register_views() == []
    assert lake.register_views((date(2025, 3, 1), date(2025, 3, 31))) == [
        "l0_raw_sales"
    ]
    query = spark.sql("SELECT id FROM l0_raw_sales WHERE dt = DATE '2025-03-02'")
    assert collect_values(query, "id") == [3]
    assert "PartitionFilters: [isnotnull(dt" in executed_plan(query)


def test_compaction_limits_file_count_across_appends(spark, tmp_path):
    table = Table(spark, str(tmp_path / "log"))
    for row_id in range(17):
        table.append(spark.range(row_id, row_id + 1, 1, 1))
        table.merge_small_writes()
    assert table.file_counts() == {None: 3}
    assert collect_rows(Table(spark, table.path).read_all()) == [
        (row_id,) for row_id in range(17)
    ]


def test_date_after_year_9999_is_stored_in_max_month_partition(spark, tmp_path):
    table = Table(spark, str(tmp_path / "facts"), Layout("day", monthly=True))
    table.append(spark.sql("SELECT date_add(DATE '9999-12-31', 1) AS day"))
    assert table.partitions() == {date(9999, 12, 1)}
    assert collect_values(
        table.read_all().select(year("day").alias("year")), "year"
    ) == [10_000]


def test_snapshot_isolates_reads_and_unpublished_writes(spark, table, sales):
    old_snapshot = Snapshot(Table(spark, table.path))
    staged_snapshot = Snapshot(table)
    staged_snapshot.replace_partitions(
        sales((5, "2025-03-01T00:00:00Z")), [None], {"batch": 7}
    )
    assert collect_values(staged_snapshot.read_all(), "id") == [3, 5]
    assert collect_values(table.read_all(), "id") == [1, 2, 3, 4]

    staged_snapshot.publish()
    assert collect_values(table.read_all(), "id") == [3, 5] and table.notes() == {
        "batch": 7
    }
    assert collect_values(old_snapshot.read_all(), "id") == [1, 2, 3, 4]
    with pytest.raises(ConcurrentWriteError):
        old_snapshot.publish()
