"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: the Unicode category Zs
# (U+0020, U+00A0, U+1680, U+2000..U+200A, U+202F, U+205F, U+3000) plus
# U+0009..U+000D, U+001C..U+001F, U+0085, U+2028 and U+2029.
# U+200B (zero width space) is not white space.
WHITESPACE_CODE_POINTS = (
    0x20, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x202F, 0x205F, 0x3000,
    *range(0x09, 0x0E), *range(0x1C, 0x20), 0x85, 0x2028, 0x2029,
)
WHITESPACE = "".join(chr(c) for c in WHITESPACE_CODE_POINTS)

# Tokens a CSV reader treats as a missing value (compared after unquoting,
# before any trimming); the empty field is missing too.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.btrim(col, F.lit(WHITESPACE))


def null_if_missing(c: Column | str) -> Column:
    """NULL for the empty string and the missing-value tokens, else the value."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~col.isin(*MISSING_TOKENS), col)


def upper_trim_spaces(c: Column | str) -> Column:
    """Upper-case (Unicode), then drop leading/trailing U+0020 only."""
    col = F.col(c) if isinstance(c, str) else c
    return F.btrim(F.upper(col), F.lit(" "))


def header_name(c: Column) -> Column:
    """Header field to column name: lower case, spaces become underscores."""
    return F.regexp_replace(F.lower(strip_ws(c)), " ", "_")
