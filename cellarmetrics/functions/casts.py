"""Lenient reads of raw text columns.

Raw tables hold every business field as text exactly as it arrived.  These
expressions turn text into numbers and dates without ever failing a job:
text that is not a clean numeral becomes NULL.  All of them are built-in
Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# ``\z`` is the very end; ``$`` would also match before a last line break.
# Optional sign and ASCII digits only: '12.0', '1e3' and '' are not integers.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Optional sign, digits with an optional fractional part (or a bare fraction).
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Calendar day text as the loaders write it.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

MONEY_TYPE = "decimal(18,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c) -> Column:
    """Remove leading and trailing U+0020 spaces only (tabs are kept)."""
    return F.trim(_col(c))


def lenient_int(c, blank_as_zero: bool = False) -> Column:
    """Text to bigint: outer spaces removed, optional sign plus digits within
    64 bits; anything else (including overflow) is NULL.

    ``blank_as_zero`` reads an empty (or all-space) field as 0 instead of
    NULL, as some SQL dialects cast '' to integer 0.
    """
    t = strip_spaces(c)
    value = F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))
    if blank_as_zero:
        value = F.when(t == "", F.lit(0).cast("bigint")).otherwise(value)
    return value


def lenient_money(c, type_name: str = MONEY_TYPE) -> Column:
    """Text to a cent-rounded decimal.

    The numeral is rounded half away from zero to two places per value,
    before any summing, so '1.005' is 1.01; non-numerals are NULL.
    """
    t = strip_spaces(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(type_name))


def _plain(name: str) -> Column:
    """Text compared character by character, whatever its collation; patterns need that."""
    return F.collate(name, "UTF8_BINARY")


def int_column(df: DataFrame, name: str) -> Column:
    """A column as bigint: a typed one as it is, text by ``lenient_int``."""
    return lenient_int(_plain(name)) if isinstance(df.schema[name].dataType, StringType) else F.col(name).cast("bigint")


def money_column(df: DataFrame, name: str) -> Column:
    """A column as cents: a typed one as it is, text by ``lenient_money``."""
    return lenient_money(_plain(name)) if isinstance(df.schema[name].dataType, StringType) else F.col(name).cast(MONEY_TYPE)


def lenient_date(c) -> Column:
    """Text 'YYYY-MM-DD' to a date; any other text or an impossible day is NULL."""
    t = _col(c)
    return F.when(t.rlike(DATE_PATTERN), t.try_cast("date"))
