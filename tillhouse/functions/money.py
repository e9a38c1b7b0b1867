"""Exact arithmetic on monetary amounts stored as ``decimal(38,9)``.

When a result's precision could exceed 38, Spark silently reduces its scale: to six for a product of two amounts and
eight for a difference. Rounding that result to cents would cause double rounding. These functions cast their operands
to a lower precision first to preserve the scale.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, ceil, coalesce, floor, lit, try_divide, when

from tillhouse.functions import ColumnOrName, as_column

MONEY = "decimal(38,9)"
_SUMMAND_TYPE = "decimal(37,9)"


def cents(amount: ColumnOrName) -> Column:
    """Round to cents using half-up rounding (ties round away from zero)."""
    return F.round(amount, 2).cast(MONEY)


def cents_half_even(amount: ColumnOrName) -> Column:
    """Round to cents using half-even (banker's) rounding."""
    return bround(amount, 2).cast(MONEY)


def plus(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Add two amounts without losing precision."""
    return as_column(left).cast(_SUMMAND_TYPE) + as_column(right).cast(_SUMMAND_TYPE)


def minus(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Subtract ``right`` from ``left`` without losing precision."""
    return as_column(left).cast(_SUMMAND_TYPE) - as_column(right).cast(_SUMMAND_TYPE)


def line_amount(quantity: ColumnOrName, unit_price: ColumnOrName) -> Column:
    """Multiply any integer quantity by a unit price, rounding once to cents.

    The full product exceeds the maximum precision, so the price's integer and fractional parts are multiplied separately.
    """
    units, (price_int, price_frac) = as_column(quantity).cast("decimal(19,0)"), _parts(
        unit_price
    )
    return cents(plus(units * price_int, units * price_frac))


def at_rate(amount: ColumnOrName, rate: ColumnOrName) -> Column:
    """Multiply an amount by an exchange or tax rate, rounding once to cents.

    Integer and fractional parts are multiplied separately. Only the product of the two fractional parts has more than
    nine decimal places, and truncating it to nine cannot move the total across a half-cent boundary.
    """
    (amount_int, amount_frac), (rate_int, rate_frac) = _parts(amount), _parts(rate)
    frac_product = amount_frac * rate_frac
    truncated = when(frac_product < 0, ceil(frac_product, 9)).otherwise(
        floor(frac_product, 9)
    )
    return cents(
        plus(
            plus(amount_int * rate_int, amount_int * rate_frac),
            plus(amount_frac * rate_int, truncated),
        )
    )


def zero_if_null(amount: ColumnOrName) -> Column:
    """Replace a null amount with zero."""
    return coalesce(amount, lit(0))


def total(amount: ColumnOrName) -> Column:
    """Sum amounts or quantities across rows, returning zero if there are no non-null values."""
    return zero_if_null(F.sum(amount))


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double, or null if the divisor is zero."""
    return try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )


def _parts(amount: ColumnOrName) -> tuple[Column, Column]:
    """Split an amount into integer and fractional parts, both with the sign of the amount."""
    fraction = (as_column(amount) % 1).cast("decimal(9,9)")
    return minus(amount, fraction).cast("decimal(28,0)"), fraction
