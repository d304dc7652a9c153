"""Staging views over the raw sales and stock tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomledger.functions.text import upper_trim_spaces

STG_SALES_COLUMNS = ("raw_id", "transaction_id", "transaction_date", "month_key", "month_year", "customer_name",
                     "style", "sku", "size", "quantity", "unit_price", "gross_amount", "loaded_at")
STG_STOCK_COLUMNS = ("raw_id", "transaction_date", "month_key", "month_year", "customer_name", "style", "sku",
                     "quantity", "unit_price", "gross_amount", "stock_level", "loaded_at")


def staged_sales_filter() -> F.Column:
    """Rows staging keeps: a date, a customer and a positive quantity."""
    return F.col("transaction_date").isNotNull() & F.col("customer_name").isNotNull() & (F.col("quantity") > 0)


def stg_sales(raw_sales: DataFrame) -> DataFrame:
    """Dated sales with a customer and positive quantity; text upper-cased and space-trimmed.

    ``transaction_id`` is the MD5 of id|date|customer|sku as stored in the
    raw table (NULLs as empty text), so repeated raw rows keep distinct ids.
    """
    empty = F.lit("")
    row_hash = F.md5(F.concat_ws(
        "|",
        F.coalesce(F.col("id").cast("string"), empty),
        F.coalesce(F.date_format("transaction_date", "yyyy-MM-dd"), empty),
        F.coalesce(F.col("customer_name"), empty),
        F.coalesce(F.col("sku"), empty),
    ))
    return raw_sales.where(staged_sales_filter()).select(
        F.col("id").alias("raw_id"),
        row_hash.alias("transaction_id"),
        "transaction_date",
        F.date_format("transaction_date", "yyyy-MM").alias("month_key"),
        "month_year",
        upper_trim_spaces("customer_name").alias("customer_name"),
        upper_trim_spaces("style").alias("style"),
        upper_trim_spaces("sku").alias("sku"),
        upper_trim_spaces("size").alias("size"),
        "quantity", "unit_price", "gross_amount", "loaded_at",
    )


def stg_stock(raw_stock: DataFrame) -> DataFrame:
    """Dated stock rows with a customer; text upper-cased and space-trimmed."""
    keep = F.col("transaction_date").isNotNull() & F.col("customer_name").isNotNull()
    return raw_stock.where(keep).select(
        F.col("id").alias("raw_id"),
        "transaction_date",
        F.date_format("transaction_date", "yyyy-MM").alias("month_key"),
        "month_year",
        upper_trim_spaces("customer_name").alias("customer_name"),
        upper_trim_spaces("style").alias("style"),
        upper_trim_spaces("sku").alias("sku"),
        "quantity", "unit_price", "gross_amount",
        F.col("stock").alias("stock_level"),
        "loaded_at",
    )


def customer_name_variants(raw_sales: DataFrame) -> DataFrame:
    """Staged customer names that merge more than one raw spelling."""
    kept = raw_sales.where(staged_sales_filter()).select(
        upper_trim_spaces("customer_name").alias("staged"), F.col("customer_name").alias("raw"))
    per_spelling = kept.groupBy("staged", "raw").agg(F.count(F.lit(1)).alias("n"))
    return (per_spelling.groupBy("staged")
            .agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("rows"))
            .where(F.col("spellings") > 1)
            .select(F.col("staged").alias("customer_name"), F.col("spellings").cast("long"), F.col("rows").cast("long")))


# Reference SQL (DuckDB) over the raw tables, as tests of the functions above.
STG_SALES_SQL = """
SELECT id AS raw_id,
       md5(concat_ws('|', coalesce(CAST(id AS VARCHAR), ''), coalesce(strftime(transaction_date, '%Y-%m-%d'), ''),
                     coalesce(customer_name, ''), coalesce(sku, ''))) AS transaction_id,
       transaction_date, strftime(transaction_date, '%Y-%m') AS month_key, month_year,
       trim(upper(customer_name), ' ') AS customer_name, trim(upper(style), ' ') AS style,
       trim(upper(sku), ' ') AS sku, trim(upper(size), ' ') AS size,
       quantity, unit_price, gross_amount, loaded_at
FROM sales_transactions
WHERE transaction_date IS NOT NULL AND customer_name IS NOT NULL AND quantity > 0
"""

STG_STOCK_SQL = """
SELECT id AS raw_id, transaction_date, strftime(transaction_date, '%Y-%m') AS month_key, month_year,
       trim(upper(customer_name), ' ') AS customer_name, trim(upper(style), ' ') AS style,
       trim(upper(sku), ' ') AS sku, quantity, unit_price, gross_amount, stock AS stock_level, loaded_at
FROM stock_inventory
WHERE transaction_date IS NOT NULL AND customer_name IS NOT NULL
"""

CUSTOMER_NAME_VARIANTS_SQL = """
SELECT trim(upper(customer_name), ' ') AS customer_name, count(DISTINCT customer_name) AS spellings, count(*) AS rows
FROM sales_transactions
WHERE transaction_date IS NOT NULL AND customer_name IS NOT NULL AND quantity > 0
GROUP BY 1 HAVING count(DISTINCT customer_name) > 1
"""
