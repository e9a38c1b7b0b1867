"""Slowly changing dimensions (SCD Type 2): one row per record version, valid until the next version starts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, isnull, lag, lead, row_number, struct


def build_scd2_versions(
    df: DataFrame, key: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD2 versions from repeated observations, starting a new version whenever a tracked column changes.

    Requires one row per key and ``time_col``. If ``time_col`` is a run timestamp, the number of rows per key is
    bounded by the number of runs.
    """
    window = Window.partitionBy(key).orderBy(time_col)
    values = struct(*tracked_cols)
    changes_df = df.withColumn(
        "_changed", ~values.eqNullSafe(lag(values).over(window))
    ).filter("_changed")
    versions_df = changes_df.select(
        key,
        row_number().over(window).alias("version_no"),
        *tracked_cols,
        col(time_col).alias("valid_from"),
        lead(time_col).over(window).alias("valid_to"),
    )
    return versions_df.withColumn("is_current", isnull("valid_to"))


def apply_snapshot(
    open_versions_df: DataFrame,
    snapshot_df: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    snapshot_date: date,
) -> DataFrame:
    """Apply a full snapshot, with one row per key, to the open SCD2 versions as of ``snapshot_date``.

    Unchanged versions stay open, the others are closed as ``changed`` or ``removed``, and new values open a version.
    """
    values_expr = f"struct({', '.join(tracked_cols)})"
    date_literal = f"DATE '{snapshot_date}'"
    existing_df = open_versions_df.selectExpr(
        key, "valid_from AS since", f"{values_expr} AS old"
    )
    joined_df = existing_df.join(
        snapshot_df.selectExpr(key, f"{values_expr} AS new"), key, "full"
    )
    versions_df = joined_df.selectExpr(
        key,
        f"""stack(2,
            since, if(old <=> new, NULL, {date_literal}), if(new IS NULL, 'removed', if(old = new, NULL, 'changed')), old,
            {date_literal}, NULL, NULL, if(old <=> new, NULL, new)
        ) AS (valid_from, valid_to, end_reason, version)""",
    )
    return versions_df.filter("version IS NOT NULL").select(
        key, "valid_from", "valid_to", "end_reason", "version.*"
    )
