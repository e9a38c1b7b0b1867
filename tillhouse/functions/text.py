"""Cleaning and normalization of manually entered and exported text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    greatest,
    least,
    lit,
    lower,
    nullif,
    substr,
    upper,
    when,
)

from tillhouse.functions import ColumnOrName, as_column

# Every code point with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholders that exporters write for missing values. Matching is case-sensitive because "None" can be a real name.
MISSING_MARKERS = ("", "nan", "none")

# Strings that exporters use for boolean true.
TRUTHY_VALUES = ("true", "1", "yes", "y", "t")


def padded(pattern: str) -> str:
    """Build an anchored regex that matches ``pattern`` with optional surrounding whitespace."""
    return rf"\A\p{{IsWhite_Space}}*+(?:{pattern})\p{{IsWhite_Space}}*+\z"


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    text = as_column(text)
    # Fast path: nearly all values start and end with visible ASCII, and checking is several times cheaper than trimming.
    first_code = F.ascii(text)
    last_code = F.ascii(substr(text, lit(-1)))
    is_trimmed = (least(first_code, last_code) > ord(" ")) & (
        greatest(first_code, last_code) <= ord("~")
    )
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null, without trimming."""
    return nullif(text, lit(""))


def non_blank(text: ColumnOrName) -> Column:
    """Trim a string, returning null if the result is empty."""
    return null_if_empty(trimmed(text))


def cleaned(text: ColumnOrName) -> Column:
    """Trim a string, returning null if the result is a missing-value marker."""
    value = trimmed(text)
    return when(~value.isin(*MISSING_MARKERS), value)


def upper_code(text: ColumnOrName) -> Column:
    """Trim and uppercase a currency or country code, returning null if blank."""
    return upper(non_blank(text))


def normalize_lowercase(text: ColumnOrName) -> Column:
    """Trim and lowercase a status, reason or email address, returning null if blank."""
    return lower(non_blank(text))


def currency_or_unknown(text: ColumnOrName) -> Column:
    """Normalize a currency code for use as a grouping key, defaulting to ``UNKNOWN`` if null or blank."""
    return coalesce(upper_code(text), lit("UNKNOWN"))


def matches_any_word(text: ColumnOrName, *words: str) -> Column:
    """Check whether a string equals one of the given plain words, ignoring case and surrounding whitespace."""
    return as_column(text).rlike("(?i)" + padded("|".join(words)))


def is_verified(text: ColumnOrName) -> Column:
    """Parse a verification field, which holds either a yes/no value or the verified email address. Never null."""
    return coalesce(
        matches_any_word(text, *TRUTHY_VALUES) | as_column(text).contains("@"),
        lit(False),
    )


def full_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Join first and last name with a space and trim the result. Returns an empty string if both are missing."""
    return trimmed(concat_ws(" ", first_name, last_name))
