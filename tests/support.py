"""Test helpers for building small feeds and comparing results."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime
from hashlib import sha256
from itertools import count
from pathlib import Path
from unittest import mock
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.sources import files
from tillhouse.sources.feeds import (
    LANDED_FEEDS,
    TYPED_FEEDS,
    get_feed_path,
    get_feed_schema,
)

FEEDS = (*LANDED_FEEDS, *TYPED_FEEDS)

_row_counter = count(1)


def at(text: str) -> datetime:
    """Parse an ISO date or timestamp as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def build_feed_table(feed: str, rows: Sequence[Mapping[str, object]]) -> pa.Table:
    """Build an Arrow table for a feed. Non-nullable columns get defaults with increasing IDs; others default to null."""
    records = []
    for row in rows:
        row_number = next(_row_counter)
        default_ts = at("2025-03-01")
        defaults = {
            **dict.fromkeys(("row_id", "pull_id", "rule_id"), row_number),
            **dict.fromkeys(("interval_start", "file_modified_at"), default_ts),
            "file_name": "export.csv",
            "pull_date": date(2025, 3, 1),
        }
        if "load_at" in get_feed_schema(feed).names:
            defaults |= dict.fromkeys(
                ("ingested_at", "load_at", "source_ts"),
                row.get("ingested_at", default_ts),
            )
            defaults |= {
                "load_id": "load",
                "source_file": "file",
                "ingestion_uuid": f"{row_number:08d}",
            }
        if feed in TYPED_FEEDS:
            defaults |= {
                TYPED_FEEDS[feed].key: f"{row_number:08d}",
                "channel_code": "DTC",
            }
        records.append({**defaults, **row})
    return pa.Table.from_pylist(records, to_arrow_schema(get_feed_schema(feed)))


def write_feeds(
    data_dir: Path, rows_by_feed: Mapping[str, Sequence[Mapping[str, object]]]
) -> str:
    """Append one Parquet file to each given feed. Other feeds are created empty if they do not exist yet."""
    for feed in FEEDS:
        path = Path(get_feed_path(str(data_dir), feed))
        if feed in rows_by_feed or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                build_feed_table(feed, rows_by_feed.get(feed, [])),
                path / f"{next(_row_counter):08d}.parquet",
            )
    return str(data_dir)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps in UTC and nulls first."""
    return _sorted_tuples((df.select(*columns) if columns else df).toArrow())


def collect_values(df: DataFrame, column: str) -> list:
    """Collect one column as a sorted list."""
    return [value for (value,) in collect_rows(df, column)]


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that ``df`` has the query's columns and rows, ignoring row order. Floats are compared with a tolerance."""
    found = df.toArrow()
    expected = run_sql(statement, data_dir)
    assert found.column_names == expected.column_names
    for found_row, expected_row in zip(
        _sorted_tuples(found), _sorted_tuples(expected), strict=False
    ):
        assert all(
            map(_values_match, found_row, expected_row)
        ), f"found {found_row}, expected {expected_row}"
    assert (
        found.num_rows == expected.num_rows
    ), f"found {found.num_rows} rows, expected {expected.num_rows}"


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def bytes_shuffled(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the number of shuffle bytes its tasks wrote."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    job()
    return get_total_shuffle_bytes() - bytes_before


def rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the number of rows its tasks read from data files."""
    context = spark.sparkContext
    group_id = uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        job()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context._jsc.sc().statusStore()
    stages = {
        stage
        for job_id in tracker.getJobIdsForGroup(group_id)
        for stage in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        store.lastStageAttempt(stage).inputRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


def hex_id(*parts: object) -> str:
    """Return a synthetic ID of 64 hex digits that compresses as poorly as a real one."""
    return sha256(repr(parts).encode()).hexdigest()


def make_shop_lines(line_count: int) -> list[dict[str, str]]:
    """Generate synthetic web shop order lines with unique IDs, 50 per order."""
    common = {
        "created_at": "2025-03-01T00:00:00",
        "quantity": "1",
        "price": "5",
        "total_price": "5",
        "currency": "EUR",
    }
    return [
        {
            "order_item_id": hex_id("line", n),
            "product_id": hex_id("product", n),
            "order_id": str(n // 50),
            **common,
        }
        for n in range(line_count)
    ]


def get_file_mtimes(directory: str) -> dict[Path, int]:
    """Return the modification time of every Parquet file under a directory."""
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


@contextmanager
def stopped_before_commit(table_path: str, after: int = 0) -> Iterator[None]:
    """Allow ``after`` commits to a table, then make the enclosed job fail just before the next commit."""
    original_publish = files.publish_text
    commit_counter = count()

    def publish_or_fail(spark, path, text):
        if f"{table_path}/_commits" in path and next(commit_counter) >= after:
            raise InterruptedError("stopped by the test")
        original_publish(spark, path, text)

    with mock.patch.object(files, "publish_text", publish_or_fail), pytest.raises(
        Exception
    ) as exc_info:
        yield
    assert "stopped by the test" in repr(exc_info.value) + str(exc_info.value)


def _sorted_tuples(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected
