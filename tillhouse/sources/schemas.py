"""Schema validation, projection and evolution. Nullability is ignored because files do not preserve it."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from tillhouse.errors import SchemaError


@cache
def parse_schema(columns: str) -> StructType:
    """Parse a DDL string such as ``"id string, amount decimal(38,9)"`` into a schema."""
    return StructType.fromDDL(columns)


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def require_columns(
    actual_columns: Sequence[str], required_columns: Sequence[str], source: str
) -> None:
    """Raise a ``SchemaError`` listing any required columns missing from ``source``."""
    missing_columns = [name for name in required_columns if name not in actual_columns]
    if missing_columns:
        raise SchemaError(f"{source} lacks the columns {', '.join(missing_columns)}")


def select_required(
    df: DataFrame, required_columns: Sequence[str], source: str
) -> DataFrame:
    """Select the required columns by name, raising ``SchemaError`` if any are missing."""
    require_columns(df.columns, required_columns, source)
    return df.select(*required_columns)


def require_same_types(
    expected_schema: StructType, actual_schema: StructType, source: str
) -> None:
    """Raise ``SchemaError`` if a column present in both schemas has mismatched types."""
    expected_types = _get_column_types(expected_schema)
    mismatches = [
        f"{name} is {dtype}, not {expected_types[name]}"
        for name, dtype in _get_column_types(actual_schema).items()
        if expected_types.get(name, dtype) != dtype
    ]
    if mismatches:
        raise SchemaError(f"{source} changes column types: {'; '.join(mismatches)}")


def require_same_schema(
    expected_schema: StructType, actual_schema: StructType, source: str
) -> None:
    """Raise ``SchemaError`` unless column names, order and types match exactly."""
    if actual_schema.names != expected_schema.names:
        raise SchemaError(
            f"{source} has the columns {actual_schema.names}, not {expected_schema.names}"
        )
    require_same_types(expected_schema, actual_schema, source)


def evolve_schema(
    existing_schema: StructType, incoming_schema: StructType, source: str
) -> StructType:
    """Return the existing schema with new incoming columns appended, rejecting changes to a column's type or case."""
    require_same_types(existing_schema, incoming_schema, source)
    new_fields = [
        StructField(field.name, field.dataType)
        for field in incoming_schema
        if field.name not in existing_schema.names
    ]
    existing_names = {name.lower() for name in existing_schema.names}
    case_conflicts = [
        field.name for field in new_fields if field.name.lower() in existing_names
    ]
    if case_conflicts:
        raise SchemaError(
            f"{source} changes the case of the columns {', '.join(case_conflicts)}"
        )
    return StructType([*existing_schema, *new_fields])


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema`` by column name. Extra columns are dropped; missing columns and NaN become null."""

    def build_cast_expr(name: str, dtype: str) -> str:
        cast_expr = f"CAST({f'`{name}`' if name in df.columns else 'NULL'} AS {dtype})"
        return (
            f"nanvl({cast_expr}, NULL) AS `{name}`"
            if dtype in ("float", "double")
            else f"{cast_expr} AS `{name}`"
        )

    return df.selectExpr(
        *(
            build_cast_expr(name, dtype)
            for name, dtype in _get_column_types(schema).items()
        )
    )
