"""Aggregations over the nested arrays in receipts and orders, computed without exploding them."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array_size, lit

from tillhouse.functions import ColumnOrName
from tillhouse.functions.money import MONEY, zero_if_null, plus


def element_count(elements: ColumnOrName) -> Column:
    """Return the size of an array, or zero if it is null."""
    return zero_if_null(array_size(elements))


def sum_quantities(elements: ColumnOrName) -> Column:
    """Sum the ``quantity`` field over an array, ignoring nulls."""
    zero = lit(0).cast("bigint")
    return zero_if_null(
        aggregate(
            elements, zero, lambda acc, element: acc + zero_if_null(element["quantity"])
        )
    )


def sum_amounts(
    elements: ColumnOrName, get_amount: Callable[[Column], Column]
) -> Column:
    """Sum ``get_amount`` over an array without losing precision, ignoring nulls."""
    zero = lit(0).cast(MONEY)
    return zero_if_null(
        aggregate(
            elements,
            zero,
            lambda acc, element: plus(acc, zero_if_null(get_amount(element))),
        )
    )
