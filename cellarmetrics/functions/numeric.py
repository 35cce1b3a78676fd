"""Exact rounding, guarded ratios and report formatting as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _unscaled(c: Column, scale: int) -> Column:
    """A decimal with ``scale`` places as an integer-valued decimal(38,0)."""
    return (c * F.lit(10 ** scale)).cast("decimal(38,0)")


def rounded_quotient(numerator, denominator, *, num_scale: int = 2, den_scale: int = 2,
                     multiplier: int = 1) -> Column:
    """``multiplier * numerator / denominator`` as decimal(18,2), rounded half
    away from zero from the exact quotient.

    Both operands are exact decimals (or integers, scale 0).  The quotient is
    computed in integer hundredths with exact integer division, so there is
    no intermediate rounding.  A zero denominator gives 0; a NULL operand
    gives NULL.
    """
    num = _col(numerator)
    den = _col(denominator)
    # value(num) = a / 10^num_scale and value(den) = b / 10^den_scale, so the
    # result in hundredths is 100 * m * a * 10^den_scale / (b * 10^num_scale).
    top = (_unscaled(num, num_scale) * F.lit(100 * multiplier * 10 ** den_scale)).cast("decimal(38,0)")
    bottom = (_unscaled(den, den_scale) * F.lit(10 ** num_scale)).cast("decimal(38,0)")
    # round(|top| / |bottom|) half up == floor((2|top| + |bottom|) / (2|bottom|)).
    x = (F.abs(top) * F.lit(2) + F.abs(bottom)).cast("decimal(38,0)")
    y = (F.abs(bottom) * F.lit(2)).cast("decimal(38,0)")
    safe_y = F.when(y == 0, F.lit(1).cast("decimal(38,0)")).otherwise(y)
    q = ((x - F.pmod(x, safe_y)) / safe_y).cast("decimal(38,0)")
    signed = q * (F.signum(top) * F.signum(bottom)).cast("decimal(1,0)")
    exact = (signed / F.lit(100)).cast("decimal(18,2)")
    return F.when(den == 0, F.lit(0).cast("decimal(18,2)")).otherwise(exact)


def round_half_even(c, places: int = 2) -> Column:
    """Round a double to ``places`` decimals, halves to even, as pandas does."""
    scale = float(10 ** places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def dollar_label(c) -> Column:
    """Short dollar label of a double: '$1.23M', '$1.12K', '$123'.

    With a = |v|: v / 1e6 to 2 places and 'M' when a >= 1e6, v / 1e3 to 2
    places and 'K' when a >= 1e3, else v with no decimals.  Rounding is half
    to even on the exact double; the sign follows '$'.
    """
    v = _col(c).cast("double")
    a = F.abs(v)
    millions = F.regexp_replace(F.format_number(v / F.lit(1e6), 2), ",", "")
    thousands = F.regexp_replace(F.format_number(v / F.lit(1e3), 2), ",", "")
    units = F.regexp_replace(F.format_number(v, 0), ",", "")
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(a >= F.lit(1e6), F.concat(F.lit("$"), millions, F.lit("M")))
            .when(a >= F.lit(1e3), F.concat(F.lit("$"), thousands, F.lit("K")))
            .otherwise(F.concat(F.lit("$"), units)))
