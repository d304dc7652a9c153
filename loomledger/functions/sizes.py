"""Size label normalisation."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact, case-sensitive size spellings and the standard label each maps to.
# Spellings not listed (xs, Xl, Small, ...) are left as they are.
SIZE_LABELS = {
    "s": "S", "m": "M", "l": "L", "xl": "XL", "xxl": "XXL", "xxxl": "XXXL",
    "4xl": "4XL", "5xl": "5XL",
    "free": "FREE", "Free": "FREE", "FREE": "FREE",
    "pcs": "PCS", "Pcs": "PCS", "PCS": "PCS",
}

# Standard sizes accepted by the staged-sales check.
ACCEPTED_SIZES = ("S", "M", "L", "XL", "XXL", "XXXL", "4XL", "5XL", "FREE", "PCS")


def normalize_size(c: Column | str, labels: dict[str, str] | None = None) -> Column:
    """Map known spellings onto their label; others pass through, NULL stays."""
    col = F.col(c) if isinstance(c, str) else c
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable((labels or SIZE_LABELS).items())])
    return F.coalesce(F.try_element_at(mapping, col), col)
