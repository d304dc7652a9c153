"""Date parsing for report text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MDY = r"^(\d{1,2})-(\d{1,2})-(\d{2})$"


def parse_mdy(c: Column | str, pivot_year: int = 69) -> Column:
    """Month-day-two-digit-year text to a date.

    Month and day take one or two digits, the year exactly two. Years from
    ``pivot_year`` to 99 are 19xx, the rest 20xx. Anything else, and
    impossible dates such as 02-30-22, give NULL. The input is referenced
    once, so the expression stays small when nested.
    """
    col = F.col(c) if isinstance(c, str) else c
    parsed = F.try_to_date(F.regexp_extract(col, _MDY, 0), "M-d-yy")
    # yy reads 00..99 as 2000..2099; shift the pivot years back a century.
    return F.add_months(parsed, F.when(F.year(parsed) >= 2000 + pivot_year, -1200).otherwise(0))
