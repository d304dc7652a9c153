"""Cleaning of extracted report rows into typed, deduplicated rows.

Each section is annotated once: trimmed text, parsed dates and numbers,
normalised sizes, filled SKUs, and a ``reason`` that is NULL for a kept
row or says why the row was dropped. Clean rows, rejected rows and the
cleaning metrics are all filters or aggregates of that one annotated plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from loomledger.functions.dates import parse_mdy
from loomledger.functions.numbers import float_text, parse_decimal, whole_int
from loomledger.functions.sizes import normalize_size
from loomledger.functions.text import strip_ws
from loomledger.sources.reports import SALES_FIELDS, STOCK_FIELDS

SKU_INFIX = "-KR-"
SALES_KEY = ("transaction_date", "customer_name", "sku", "size")
STOCK_KEY = ("transaction_date", "customer_name", "sku")
MISMATCH_TOLERANCE = "1.00"

CLEAN_SALES_COLUMNS = ("file_name", "line_no", "transaction_date", "month_year", "customer_name", "style",
                       "sku", "size", "quantity", "unit_price", "gross_amount", "transaction_id")
CLEAN_STOCK_COLUMNS = ("file_name", "line_no", "transaction_date", "month_year", "customer_name", "style",
                       "sku", "quantity", "unit_price", "gross_amount", "stock")


def trim_strings(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Strip Unicode white space from both ends of the given text columns."""
    return df.withColumns({c: strip_ws(c) for c in columns})


def fill_missing_sku(sku: Column, style: Column, size: Column, infix: str = SKU_INFIX) -> Column:
    """Empty SKU -> style + infix + size; any SKU starting or ending with the infix -> NULL."""
    filled = F.when(sku.isNull() | (sku == ""),
                    F.concat(F.coalesce(style, F.lit("")), F.lit(infix), F.coalesce(size, F.lit("")))).otherwise(sku)
    return F.when(~(filled.startswith(infix) | filled.endswith(infix)), filled)


def business_key_hash(date: Column, customer: Column, sku: Column, size: Column,
                      quantity: Column, unit_price: Column) -> Column:
    """First 16 hex digits of the MD5 of date|customer|sku|size|quantity|price.

    The date is written with a midnight time; text as it is; numbers as the
    shortest double text; every NULL as ``nan``.
    """
    nan = F.lit("nan")
    parts = [
        F.coalesce(F.concat(F.date_format(date, "yyyy-MM-dd"), F.lit(" 00:00:00")), nan),
        F.coalesce(customer, nan), F.coalesce(sku, nan), F.coalesce(size, nan),
        F.coalesce(float_text(quantity), nan), F.coalesce(float_text(unit_price), nan),
    ]
    return F.substring(F.md5(F.concat_ws("|", *parts)), 1, 16)


def typed_sales(raw: DataFrame) -> DataFrame:
    """Extracted sales rows with trimmed text and typed values (no rows removed).

    Keeps the trimmed source texts (``*_text``) for the metrics. Each stage
    is its own projection over the previous one's columns, which keeps the
    generated code of every stage small.
    """
    keep = ["file_name", "line_no", "row_ord", *(["line"] if "line" in raw.columns else [])]
    t = trim_strings(raw, SALES_FIELDS)
    typed = t.select(
        *keep,
        F.col("date").alias("date_text"),
        parse_mdy(F.col("date")).alias("transaction_date"),
        F.col("months").alias("month_year"),
        F.col("customer").alias("customer_name"),
        F.col("style"),
        F.col("sku").alias("sku_text"),
        F.col("size").alias("size_text"),
        normalize_size(F.col("size")).alias("size"),
        F.col("pcs").alias("pcs_text"), F.col("rate").alias("rate_text"), F.col("gross_amt").alias("gross_text"),
        parse_decimal(F.col("pcs")).alias("quantity"),
        parse_decimal(F.col("rate")).alias("unit_price"),
        parse_decimal(F.col("gross_amt")).alias("gross_amount"),
    )
    return typed.withColumn("sku", fill_missing_sku(F.col("sku_text"), F.col("style"), F.col("size")))


def typed_stock(raw: DataFrame) -> DataFrame:
    """Extracted stock rows with trimmed text and typed values (no rows removed)."""
    keep = ["file_name", "line_no", "row_ord", *(["line"] if "line" in raw.columns else [])]
    t = trim_strings(raw, STOCK_FIELDS)
    typed = t.select(
        *keep,
        F.col("date").alias("date_text"),
        parse_mdy(F.col("date")).alias("transaction_date"),
        F.col("months").alias("month_year"),
        F.col("customer").alias("customer_name"),
        F.col("style"),
        F.col("sku").alias("sku_text"),
        F.col("sku"),
        F.col("pcs").alias("pcs_text"), F.col("rate").alias("rate_text"), F.col("gross_amt").alias("gross_text"),
        F.col("stock").alias("stock_text"),
        parse_decimal(F.col("pcs")).alias("quantity"),
        parse_decimal(F.col("rate")).alias("unit_price"),
        parse_decimal(F.col("gross_amt")).alias("gross_amount"),
        parse_decimal(F.col("stock")).alias("_stock_value"),
    )
    return typed.withColumn("stock", whole_int(F.col("_stock_value"))).drop("_stock_value")


def annotate(typed: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Add ``reason``: NULL for a kept row, else missing_date / missing_customer / duplicate.

    Among the rows with a date and a customer the earliest by (file_name,
    line_no) of each key is kept; NULL key values compare equal. The earliest
    position per key is a hash aggregate of one long, combined map-side, so a
    key repeated millions of times ships one value per task; rows are then
    matched back on that unique position, which spreads evenly whatever the
    key skew. ``typed`` is read twice for it. There are nearly as many
    positions as rows, so they are never broadcast, however small stored
    rows make them look. Rows without a date or customer are
    left out inside the aggregate: a filter would move below the parsing and
    parse each line again for every field that it reads.
    """
    missing = (
        F.when(F.col("transaction_date").isNull(), F.lit("missing_date"))
        .when(F.col("customer_name").isNull(), F.lit("missing_customer"))
    )
    firsts = (typed.groupBy(*key).agg(F.min(F.when(missing.isNull(), F.col("row_ord"))).alias("row_ord"))
              .select("row_ord", F.lit(True).alias("_first")).hint("merge"))
    repeated = F.when(F.col("_first").isNull(), F.lit("duplicate"))
    return typed.join(firsts, "row_ord", "left").withColumn("reason", F.coalesce(missing, repeated)).drop("_first")


def mismatch(tolerance: str = MISMATCH_TOLERANCE) -> Column:
    """True where |gross - quantity * price| exceeds the tolerance (exact decimals)."""
    diff = F.abs(F.col("gross_amount") - F.col("quantity") * F.col("unit_price"))
    return F.coalesce(diff > F.lit(tolerance).cast("decimal(10,2)"), F.lit(False))


def observe_cleaning(annotated: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Attach counts of extracted rows, kept rows and kept rows with an amount mismatch.

    They are there after the next action on the returned rows.
    """
    obs, kept = Observation(name), F.col("reason").isNull()
    return annotated.observe(obs, F.count(F.lit(1)).alias("extracted"), F.count_if(kept).alias("kept"),
                             F.count_if(kept & mismatch()).alias("mismatches")), obs


def with_transaction_id(kept_sales: DataFrame) -> DataFrame:
    return kept_sales.withColumn("transaction_id", business_key_hash(
        F.col("transaction_date"), F.col("customer_name"), F.col("sku"), F.col("size"),
        F.col("quantity"), F.col("unit_price")))


def kept_rows(annotated: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Kept rows with those of ``columns`` that they have."""
    return annotated.where(F.col("reason").isNull()).select(*(c for c in columns if c in annotated.columns))


def clean_sales_from(annotated_sales: DataFrame) -> DataFrame:
    return with_transaction_id(kept_rows(annotated_sales, CLEAN_SALES_COLUMNS)).select(*CLEAN_SALES_COLUMNS)


def amount_reconciliation(clean_sales: DataFrame, clean_stock: DataFrame) -> DataFrame:
    """Per section: cleaned rows and rows whose amount misses quantity x price by > 1.00."""
    def one(df: DataFrame, section: str) -> DataFrame:
        agg = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(mismatch()).alias("mismatches"))
        return agg.select(F.lit(section).alias("section"), F.col("rows").cast("long"),
                          F.col("mismatches").cast("long"),
                          F.when(F.col("rows") > 0, F.col("mismatches") * 100.0 / F.col("rows")).alias("mismatch_pct"))
    return one(clean_sales, "sales").unionByName(one(clean_stock, "stock"))


def cleaning_metrics(annotated_sales: DataFrame, annotated_stock: DataFrame) -> DataFrame:
    """Per section: rows in, unparsable values, missing SKUs, dropped and duplicate rows."""
    def bad(text: str, value: str) -> Column:
        return F.count_if(F.col(text).isNotNull() & F.col(value).isNull()).cast("long")

    def one(df: DataFrame, section: str, stock: bool) -> DataFrame:
        agg = df.agg(
            F.count(F.lit(1)).cast("long").alias("rows_in"),
            F.count_if(F.col("date_text").isNotNull() & (F.col("date_text") != "") & F.col("transaction_date").isNull()).cast("long").alias("invalid_dates"),
            bad("pcs_text", "quantity").alias("invalid_quantity"),
            bad("rate_text", "unit_price").alias("invalid_unit_price"),
            bad("gross_text", "gross_amount").alias("invalid_gross_amount"),
            (bad("stock_text", "stock") if stock else F.lit(None).cast("long")).alias("invalid_stock"),
            (F.lit(None).cast("long") if stock else F.count_if(F.col("sku_text").isNull() | (F.col("sku_text") == "")).cast("long")).alias("missing_sku"),
            F.count_if(F.col("reason").isin("missing_date", "missing_customer")).cast("long").alias("dropped_missing"),
            F.count_if(F.col("reason") == "duplicate").cast("long").alias("duplicates"),
        )
        return agg.select(F.lit(section).alias("section"), "*").withColumn(
            "rows_out", F.col("rows_in") - F.col("dropped_missing") - F.col("duplicates"))
    return one(annotated_sales, "sales", False).unionByName(one(annotated_stock, "stock", True))


def rejected_rows(annotated_sales: DataFrame, annotated_stock: DataFrame) -> DataFrame:
    """Every extracted row that cleaning did not keep, with its reason and line text."""
    cols = ["file_name", "line_no", "section", "reason", "line"]
    s = annotated_sales.where(F.col("reason").isNotNull()).withColumn("section", F.lit("sales")).select(*cols)
    k = annotated_stock.where(F.col("reason").isNotNull()).withColumn("section", F.lit("stock")).select(*cols)
    return s.unionByName(k)
