"""Exact decimal parsing, rounding and averaging."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# After commas are removed: optional sign, digits with at most one point,
# optional exponent.
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def parse_decimal(c: Column | str, dtype: str = "decimal(18,6)") -> Column:
    """Text to an exact decimal, rounded half away from zero; junk gives NULL.

    Thousands commas are dropped first. Empty text, infinities, NaN and
    values too large for ``dtype`` give NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract(F.regexp_replace(col, ",", ""), _NUMBER, 0).try_cast(dtype)


def whole_int(c: Column) -> Column:
    """A decimal as an int when it is whole (7.00 -> 7), else NULL."""
    return F.regexp_extract(c.cast("string"), r"^(-?\d+)(\.0*)?$", 1).try_cast("int")


def round_to(c: Column, scale: int, dtype: str) -> Column:
    """Round half away from zero and cast to the output decimal type."""
    return F.round(c, scale).cast(dtype)


def mean_half_up(c: Column | str, scale: int = 2, dtype: str = "decimal(12,2)") -> Column:
    """Aggregate: mean of the non-NULL values, rounded half away from zero.

    ``avg`` on decimals rounds an intermediate at scale + 4 first, which can
    push a value just under a half up (0.0049998 -> 0.005 -> 0.01). Dividing
    the exact sum by the count keeps 18 fractional digits, enough to decide
    the final rounding exactly.
    """
    col = F.col(c) if isinstance(c, str) else c
    return round_to(F.try_divide(F.sum(col), F.count(col).cast("decimal(20,0)")), scale, dtype)


def float_text(c: Column) -> Column:
    """Render a decimal the way a double prints at its shortest.

    Trailing zeros go, keeping one digit after the point (2.0, 1806.5,
    0.25). Decimals of at most 15 significant digits survive a round trip
    through a double, so their own text is the shortest; longer ones are
    written from the double.
    """

    def trimmed(text: Column) -> Column:
        return F.rtrim(F.rtrim(text, F.lit("0")), F.lit("."))

    own = trimmed(F.concat(c.cast("string"), F.when(c.cast("string").contains("."), "").otherwise(".")))
    digits = F.length(F.ltrim(F.regexp_replace(own, "[-.]", ""), F.lit("0")))
    text = F.when(digits > 15, trimmed(c.cast("double").cast("string").cast("decimal(38,12)").cast("string"))).otherwise(own)
    return F.when(text.contains("."), text).otherwise(F.concat(text, F.lit(".0")))


def exact_pct(numerator: Column, denominator: Column, dtype: str = "decimal(18,2)") -> Column:
    """100 * numerator / denominator, rounded half away from zero to 2 places, exactly.

    Both operands are decimals with at most 2 fractional digits. In whole
    cents a = |n| and b = |d|, the percentage in hundredths is
    floor((20000 a + b) / (2 b)): an exact integer division, with the sign
    restored afterwards. NULL when the denominator is NULL or 0.
    """
    a = F.abs(numerator * 100).cast("decimal(38,0)")
    b = F.abs(denominator * 100).cast("decimal(38,0)")
    top = a * F.lit(20000) + b
    bottom = b * F.lit(2)
    hundredths = ((top - F.pmod(top, bottom)) / bottom).cast("decimal(38,0)")
    signed = F.when((numerator < 0) != (denominator < 0), -hundredths).otherwise(hundredths)
    return F.when(denominator != 0, (signed / F.lit(100)).cast(dtype))
