"""Declarative data quality checks. All checks across all tables run as a single aggregation."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
)

from tillhouse.errors import CheckFailedError
from tillhouse.functions.keys import key_text
from tillhouse.functions.money import zero_if_null, total
from tillhouse.operators.frames import literal_rows, union_all

# The input has one row per distinct value, with its counts in the tested column, the accepted list and the parent.
_FAILURES_BY_CHECK = """map(
    'not_null', sum(seen) FILTER (WHERE value IS NULL),
    'unique', count(value) FILTER (WHERE seen > 1),
    'accepted_values', count(value) FILTER (WHERE seen > 0 AND listed = 0),
    'relationships', count(value) FILTER (WHERE seen > 0 AND parent = 0)
)"""


@dataclass(frozen=True)
class Check:
    """A data quality check. ``column`` is a column, an array field (``lines.id``) or a composite key (``a|b``)."""

    table: str
    column: str
    name: str
    accepted: tuple[str, ...] = ()
    parent: str | None = None


def not_null(table: str, *columns: str) -> list[Check]:
    """Build checks that count each null value as a failure."""
    return [Check(table, column, "not_null") for column in columns]


def unique(table: str, *columns: str) -> list[Check]:
    """Build checks that count each distinct duplicated value as a failure. Nulls are ignored."""
    return [Check(table, column, "unique") for column in columns]


def accepted_values(table: str, column: str, *values: str) -> list[Check]:
    """Build a check that counts each distinct value not in ``values`` as a failure. Nulls are ignored."""
    return [Check(table, column, "accepted_values", accepted=values)]


def relationships(table: str, column: str, parent: str) -> list[Check]:
    """Build a referential integrity check against ``parent`` (``table.column``).

    Each distinct value missing from the parent is a failure. Only one parent per column is supported.
    """
    return [Check(table, column, "relationships", parent=parent)]


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Return one row per check, passed or failed, with its tested row count and failure count.

    Tested and allowed values are unpivoted into rows and partially aggregated before the shuffle, so a column with
    only a not-null check shuffles at most two rows per task.
    """
    spark = next(iter(tables.values())).sparkSession
    checks_by_column = defaultdict(list)
    for check in checks:
        checks_by_column[check.table, check.column].append(check)
    indexed_checks = [
        (col_id, check)
        for col_id, group in enumerate(checks_by_column.values())
        for check in group
    ]

    accepted_rows = [
        (col_id, value, "listed")
        for col_id, check in indexed_checks
        for value in check.accepted
    ]
    accepted_df = literal_rows(
        spark, "tested int, value string, role string", accepted_rows
    )
    column_stats_df = (
        union_all([accepted_df, *_scan(tables, _probes(checks_by_column.values()))])
        .groupBy("tested", "value")
        .agg(
            *(
                count_if(col("role") == role).alias(role)
                for role in ("seen", "listed", "parent")
            )
        )
        .groupBy("tested")
        .agg(
            F.sum("seen").alias("total_rows"),
            expr(_FAILURES_BY_CHECK).alias("failures_by_check"),
        )
    )
    checks_df = literal_rows(
        spark,
        "tested int, table_name string, column_name string, check_name string",
        [
            (col_id, check.table, check.column, check.name)
            for col_id, check in indexed_checks
        ],
    )
    failures = zero_if_null(col("failures_by_check")[col("check_name")])
    # Safe to broadcast: there is only one row per checked column.
    return checks_df.join(broadcast(column_stats_df), "tested", "left").select(
        "table_name",
        "column_name",
        "check_name",
        zero_if_null("total_rows").alias("total_rows"),
        failures.alias("failures"),
        (failures == 0).alias("passed"),
    )


def column_values(df: DataFrame, column: str) -> DataFrame:
    """Return all values of a column or array field as a string column named ``value``."""
    values_df = df.select(
        (explode(column) if "." in column else col(column)).alias("value")
    )
    return values_df.select(col("value").cast("string"))


def find_orphans(child_df: DataFrame, parent_df: DataFrame) -> DataFrame:
    """Return each non-null ``value`` in ``child_df`` that is missing from ``parent_df``, with its row count."""
    counts_df = child_df.dropna().groupBy("value").agg(count("*").alias("child_rows"))
    return counts_df.join(parent_df.distinct(), "value", "left_anti")


def validate_key(
    df: DataFrame, keys: Sequence[str], source: str, is_unique: bool = True
) -> int:
    """Validate that the key has no nulls and, if ``is_unique``, no duplicates. Return the row count."""
    counts_df = (
        df.groupBy(*keys).agg(count("*").alias("copies"))
        if is_unique
        else df.withColumn("copies", lit(1))
    )
    is_invalid = (col("copies") > 1) | key_text(*keys).isNull()
    row_count, invalid_key_count = counts_df.agg(
        total("copies"), count_if(is_invalid)
    ).first()
    if invalid_key_count:
        raise CheckFailedError(
            f"{source} has {invalid_key_count} null or repeated values of {', '.join(keys)}"
        )
    return row_count


class _Probe(NamedTuple):
    """A column to scan when checking the column with ID ``tested``: either that column or its parent."""

    table: str
    column: str
    tested: int
    role: str
    only_nulls: bool = False


def _probes(checks_by_column: Iterable[Sequence[Check]]) -> Iterator[_Probe]:
    for col_id, checks in enumerate(checks_by_column):
        only_nulls = all(check.name == "not_null" for check in checks)
        yield _Probe(checks[0].table, checks[0].column, col_id, "seen", only_nulls)
        for check in checks:
            if check.parent:
                yield _Probe(*check.parent.split(".", 1), col_id, "parent")


def _scan(
    tables: Mapping[str, DataFrame], probes: Iterable[_Probe]
) -> Iterator[DataFrame]:
    """Yield the values of the probed columns, using one scan per table plus one per array column."""
    exprs_by_scan = defaultdict(list)
    for probe in probes:
        array_col, _, field = probe.column.rpartition(".")
        string_expr = " || '|' || ".join(
            f"CAST(`{part}` AS string)" for part in field.split("|")
        )
        value_expr = (
            f"if(`{field}` IS NULL, NULL, '')" if probe.only_nulls else string_expr
        )
        struct_expr = f"struct({probe.tested} AS tested, {value_expr} AS value, '{probe.role}' AS role)"
        exprs_by_scan[probe.table, array_col].append(struct_expr)
    for (table, array_col), struct_exprs in exprs_by_scan.items():
        df = tables[table].select(inline(array_col)) if array_col else tables[table]
        yield df.selectExpr(f"inline(array({', '.join(struct_exprs)}))")
