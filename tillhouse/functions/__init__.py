"""Native Spark column expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a Column, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value
