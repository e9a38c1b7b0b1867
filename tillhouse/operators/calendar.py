"""Date spine generators for filling in days and months with no activity."""

from pyspark.sql import Column
from pyspark.sql.functions import explode, expr, sequence

from tillhouse.functions import ColumnOrName


def explode_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Generate one row per day from ``start`` to ``end`` inclusive, or no rows if either is null."""
    return explode(sequence(start, end))


def explode_months(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Generate one row per month from ``start`` to ``end`` inclusive, with months represented by their first day."""
    return explode(sequence(start, end, expr("INTERVAL 1 MONTH")))
