"""Strict parsers for exported timestamps, dates, numbers and booleans.

Spark's casts accept far more than an exporter should ever write (``1e3``, ``2025``, ``yes``). Each parser accepts one
format, with optional surrounding whitespace; any other input is *malformed* and parses to null.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, substring, when

from tillhouse.functions import ColumnOrName, as_column
from tillhouse.functions.money import MONEY
from tillhouse.functions.text import matches_any_word, padded

Parser = Callable[[ColumnOrName], Column]

# Each pattern captures the part to cast. A timestamp's Z suffix is not captured, so only numeric offsets remain.
_TIMESTAMP_PATTERN = (
    r"((?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:[+-]\d\d:\d\d(?!Z))?)Z?"
)
_DATE_PATTERN = r"((?!0000)\d{4}-\d\d-\d\d)"
_QUANTITY_PATTERN = r"(-?\d{1,9})"
_AMOUNT_PATTERN = r"(-?\d{1,12}(?:\.\d{1,6})?)"


def parse_time(text: ColumnOrName) -> Column:
    """Parse an ISO timestamp with second precision, assuming UTC if it has no offset."""
    # Always append the UTC offset; the substring drops it again if the input already had an offset.
    with_offset = concat(_extract_full_match(text, _TIMESTAMP_PATTERN), lit("+00:00"))
    return substring(with_offset, 1, len("yyyy-MM-ddTHH:mm:ss+HH:MM")).try_cast(
        "timestamp"
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return _extract_full_match(text, _DATE_PATTERN).try_cast("date")


def parse_quantity(text: ColumnOrName) -> Column:
    """Parse an integer of up to nine digits."""
    return _extract_full_match(text, _QUANTITY_PATTERN).try_cast("bigint")


def parse_amount(text: ColumnOrName) -> Column:
    """Parse a plain decimal with up to twelve integer and six fractional digits, without losing precision."""
    return _extract_full_match(text, _AMOUNT_PATTERN).try_cast(MONEY)


def parse_flag(text: ColumnOrName) -> Column:
    """Parse ``true`` or ``false`` as a boolean, ignoring case."""
    return when(matches_any_word(text, "false"), False).when(
        matches_any_word(text, "true"), True
    )


def is_malformed(text: ColumnOrName, parser: Parser) -> Column:
    """Check whether ``parser`` rejects a non-null string. Null counts as missing rather than malformed."""
    return as_column(text).isNotNull() & parser(text).isNull()


def _extract_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return the capture group if the trimmed text fully matches, otherwise an empty string, which fails every cast."""
    return regexp_extract(text, padded(pattern), 1)
