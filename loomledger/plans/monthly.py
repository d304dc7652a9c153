"""A star schema kept current by rewriting only the months that changed.

The sales fact is stored month by month. A refresh compares each month of the
raw table with what its fact was built from, writes the months that differ and
leaves the files of all others alone. Customers and products keep their keys
for good: each key is written down once, and only new names get new ones. A
fact row's id is that of its raw row.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomledger.operators import marts
from loomledger.operators.ordering import nulls_last, number_rows
from loomledger.plans.loading import RAW_SCHEMAS
from loomledger.plans.warehouse import open_warehouse
from loomledger.session import materialize
from loomledger.sources import store

CUSTOMER_KEYS, PRODUCT_KEYS, FACT_MONTHS, BUILT_FROM = "customer_keys", "product_keys", "fact_months", "built_from"
# What a refresh remembers besides the marts; the last one lists folders of raw rows, the others are tables.
MONTHLY_STATE = (CUSTOMER_KEYS, PRODUCT_KEYS, FACT_MONTHS, BUILT_FROM)

_MONTHS_SCHEMA = "month_key string, rows long, revenue decimal(14,2), content long"


def month_figures(stg_sales: DataFrame) -> DataFrame:
    """Per month: staged sales, their revenue, and a digest of all that a fact row takes from them."""
    taken = ("transaction_id", "customer_name", "sku", "style", "size", "quantity", "unit_price", "gross_amount", "loaded_at")
    return stg_sales.groupBy("month_key").agg(
        F.count("*").alias("rows"), F.coalesce(F.sum("gross_amount"), F.lit(0)).cast("decimal(14,2)").alias("revenue"),
        F.bit_xor(F.xxhash64(*taken)).alias("content"))


def _same(left: DataFrame, right: DataFrame, columns: tuple[str, ...]) -> Column:
    return reduce(and_, (left[c].eqNullSafe(right[c]) for c in columns))


def _with_lasting_keys(version: store.Version, figures: DataFrame, columns: tuple[str, ...],
                       table: str, key: str) -> tuple[DataFrame, list[str]]:
    """``figures`` with the keys that ``table`` holds, new names numbered after all earlier ones; and its folders."""
    folders = version.folders(table)
    kinds = dict(figures.dtypes)
    held = version.read(table, ", ".join(f"{c} {kinds[c]}" for c in columns) + f", {key} long")
    last = held.agg(F.max(key)).first()[0] or 0
    new = number_rows(figures.join(held, _same(figures, held, columns), "left_anti").select(*columns), nulls_last(columns), key, start=last + 1)
    if not new.isEmpty():
        folders = [*folders, store.write(new, version.root, table)]
        held = version.spark.read.parquet(*(f"{version.root}/{f}" for f in folders))
    return figures.join(held, _same(figures, held, columns)).select(figures["*"], held[key]), folders


def _fact_of(months: list[str], stg_sales: DataFrame, dates: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    first, last = F.lit(f"{min(months)}-01").cast("date"), F.last_day(F.lit(f"{max(months)}-01").cast("date"))
    # The range of dates reaches the Parquet scan; the months themselves are computed there.
    sales = stg_sales.where(F.col("transaction_date").between(first, last) & F.col("month_key").isin(months))
    lines = marts.fact_lines(sales, dates, customers, products, match_style=True)
    fact = lines.withColumn("sale_id", F.col("raw_id")).select(*marts.FACT_COLUMNS, F.date_format("sale_date", "yyyy-MM").alias("month_key"))
    # Many tasks share a large month, and a task sees few months.
    return fact.repartitionByRange("month_key", "sale_id")


def refresh(spark: SparkSession, root: str) -> DataFrame:
    """Bring the marts of a warehouse up to date with its raw tables, in one step at the end.

    Returns a row per month that has staged sales now or had some before:
    month_key, rows_before, revenue_before, rows_after, revenue_after. A first
    refresh builds everything; one with nothing new writes nothing.
    """
    version = store.latest(spark, root)
    before = version.read(FACT_MONTHS, _MONTHS_SCHEMA)
    sources = [folder for table in RAW_SCHEMAS for folder in version.folders(table)]
    after = before
    if version.folders(BUILT_FROM) != sources:
        after = _rebuild(version, before, sources)
    sides = [side.select("month_key", F.col("rows").alias(f"rows_{name}"), F.col("revenue").alias(f"revenue_{name}"))
             for side, name in ((before, "before"), (after, "after"))]
    return sides[0].join(sides[1], "month_key", "full").na.fill(0)


def _rebuild(version: store.Version, before: DataFrame, sources: list[str]) -> DataFrame:
    spark, root = version.spark, version.root
    raw = open_warehouse(version)
    sales, stock = raw.stg_sales, raw.stg_stock
    months_folder = store.write(month_figures(sales), root, FACT_MONTHS)
    after = spark.read.schema(_MONTHS_SCHEMA).parquet(f"{root}/{months_folder}")
    # One row per calendar month on both sides.
    unchanged = after.join(before, ["month_key", "rows", "content"], "left_semi")
    changed = [r[0] for r in after.join(unchanged, "month_key", "left_anti").select("month_key").collect()]

    dates = materialize(marts.dim_date(marts.date_spine(spark)))
    customers, customer_keys = _with_lasting_keys(version, materialize(marts.customer_figures(sales)), marts.CUSTOMER_ORDER,
                                                  CUSTOMER_KEYS, "customer_key")
    products, product_keys = _with_lasting_keys(version, materialize(marts.product_figures(sales, stock)), marts.PRODUCT_ORDER,
                                                PRODUCT_KEYS, "product_key")
    held = {folder.rpartition("month_key=")[2]: folder for folder in version.folders("fact_sales")}
    if changed:
        held |= store.write_by(_fact_of(changed, sales, dates, customers, products), root, "fact_sales", "month_key")
    current = {r[0] for r in after.select("month_key").collect()}
    version.commit({
        "dim_date": [store.write(dates, root, "dim_date")],
        "dim_customer": [store.write(customers.select(*marts.DIM_CUSTOMER_COLUMNS), root, "dim_customer")],
        "dim_product": [store.write(marts.dim_product(products), root, "dim_product")],
        "fact_sales": [folder for month, folder in sorted(held.items()) if month in current],
        CUSTOMER_KEYS: customer_keys, PRODUCT_KEYS: product_keys, FACT_MONTHS: [months_folder], BUILT_FROM: sources})
    return after


def refresh_changed_months(spark: SparkSession, root: str) -> DataFrame:
    """Refresh after rows were added; returns each current month before and after, and whether it grew."""
    months = refresh(spark, root).where("rows_after > 0")
    return months.withColumn("changed", F.col("rows_after") > F.col("rows_before"))
