"""Star schema: calendar, customer and product dimensions and the sales fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomledger.functions.numbers import mean_half_up, round_to
from loomledger.functions.sqltext import mean_half_up_sql as _mean
from loomledger.operators.staging import STG_SALES_SQL, STG_STOCK_SQL
from loomledger.operators.ordering import nulls_last, number_rows

CALENDAR_START = dt.date(2010, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)

# Lifetime revenue thresholds of the customer tiers, highest first; the
# rest (NULL and negative revenue included) is Bronze.
TIER_THRESHOLDS = (("Platinum", 100000), ("Gold", 50000), ("Silver", 10000))
TIER_DEFAULT = "Bronze"
TIER_LABELS = ("Platinum", "Gold", "Silver", "Bronze")
LOW_STOCK_LIMIT = 5
STOCK_LABELS = ("In Stock", "Low Stock", "Out of Stock")
UNKNOWN_SIZE = "UNKNOWN"

DIM_CUSTOMER_COLUMNS = ("customer_key", "customer_name", "first_purchase_date", "last_purchase_date",
                        "total_active_days", "total_line_items", "total_units_purchased", "total_revenue",
                        "avg_order_line_value", "days_since_last_purchase", "customer_tier")
DIM_PRODUCT_COLUMNS = ("product_key", "sku", "style", "size", "times_sold", "total_units_sold", "total_revenue",
                       "avg_unit_price", "min_unit_price", "max_unit_price", "first_sale_date", "last_sale_date",
                       "total_stock", "avg_stock_level", "max_stock_level", "stock_status")
FACT_COLUMNS = ("sale_id", "date_key", "customer_key", "product_key", "transaction_id", "sku", "size", "style",
                "month_year", "quantity", "unit_price", "gross_amount", "expected_amount", "discount_amount",
                "loaded_at", "sale_date")

# What names a customer or product, in the order in which they get their keys (NULL last).
CUSTOMER_ORDER = ("customer_name",)
PRODUCT_ORDER = ("style", "sku", "size")


def date_spine(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
               unit: str = "day") -> DataFrame:
    """``start`` plus whole steps of ``unit`` (day, week or month) up to ``end`` inclusive.

    Empty when end < start; never a date past ``end``. The number of steps
    follows from the parameters alone, so the range is generated on the
    executors without reading any table.
    """
    if end < start:
        return spark.range(0).select(F.lit(start).alias("date_day"))
    if unit == "day":
        steps, step = (end - start).days + 1, lambda i: F.date_add(F.lit(start), i)
    elif unit == "week":
        steps, step = (end - start).days // 7 + 1, lambda i: F.date_add(F.lit(start), i * 7)
    elif unit == "month":
        months = (end.year - start.year) * 12 + end.month - start.month + 1
        steps, step = months, lambda i: F.add_months(F.lit(start), i)
    else:
        raise ValueError(f"unknown date unit {unit!r}")
    days = spark.range(0, steps).select(step(F.col("id").cast("int")).alias("date_day"))
    return days.where(F.col("date_day") <= F.lit(end))


def sales_outside(raw_sales: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row: how many sales are dated outside the calendar, and their first and last date.

    Such sales get no date key. The bounds reach the Parquet scan, whose
    statistics answer for every row group within the calendar.
    """
    day = F.col("transaction_date")
    return raw_sales.where((day < F.lit(start)) | (day > F.lit(end))).agg(
        F.count("*").alias("sales"), F.min(day).alias("first_date"), F.max(day).alias("last_date"))


def dim_date(spine: DataFrame) -> DataFrame:
    """Calendar attributes per day; full names padded to 9 characters, ISO week, Sunday = 0."""
    d = F.col("date_day")
    dow = F.dayofweek(d) - 1
    return spine.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month_num"),
        F.rpad(F.date_format(d, "MMMM"), 9, " ").alias("month_name"),
        F.date_format(d, "MMM").alias("month_short"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.weekofyear(d).alias("week_of_year"),
        dow.cast("int").alias("day_of_week"),
        F.rpad(F.date_format(d, "EEEE"), 9, " ").alias("day_name"),
        F.date_format(d, "EEE").alias("day_short"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        dow.isin(0, 6).alias("is_weekend"),
        (~dow.isin(0, 6)).alias("is_weekday"),
        F.year(d).alias("fiscal_year"),
        F.quarter(d).alias("fiscal_quarter"),
    )


def customer_tier(revenue: Column, thresholds=TIER_THRESHOLDS, default: str = TIER_DEFAULT) -> Column:
    """Highest tier whose threshold the revenue reaches; NULL revenue is the default tier."""
    expr = None
    for label, limit in thresholds:
        cond = revenue >= F.lit(limit)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def customer_revenue(stg_sales: DataFrame, thresholds=TIER_THRESHOLDS) -> DataFrame:
    """Lifetime revenue and tier per staged customer."""
    per = stg_sales.groupBy("customer_name").agg(F.sum("gross_amount").cast("decimal(14,2)").alias("total_revenue"))
    return per.withColumn("customer_tier", customer_tier(F.col("total_revenue"), thresholds))


def customer_figures(stg_sales: DataFrame, thresholds=TIER_THRESHOLDS) -> DataFrame:
    """One row per staged customer with lifetime figures, recency and tier, without a key.

    Recency is measured against the latest staged date, an uncorrelated
    scalar subquery evaluated once.
    """
    latest = stg_sales.agg(F.max("transaction_date")).scalar()
    return stg_sales.groupBy("customer_name").agg(
        F.min("transaction_date").alias("first_purchase_date"),
        F.max("transaction_date").alias("last_purchase_date"),
        F.count_distinct("transaction_date").cast("long").alias("total_active_days"),
        F.count(F.lit(1)).cast("long").alias("total_line_items"),
        F.sum("quantity").cast("decimal(12,2)").alias("total_units_purchased"),
        F.sum("gross_amount").cast("decimal(14,2)").alias("total_revenue"),
        mean_half_up("gross_amount", 2, "decimal(12,2)").alias("avg_order_line_value"),
    ).select(
        "*",
        F.datediff(latest, F.col("last_purchase_date")).cast("int").alias("days_since_last_purchase"),
        customer_tier(F.col("total_revenue"), thresholds).alias("customer_tier"),
    )


def dim_customer(stg_sales: DataFrame, thresholds=TIER_THRESHOLDS) -> DataFrame:
    """The customer dimension: keys number customers by name in code-point order, without funnelling rows through one task."""
    figures = customer_figures(stg_sales, thresholds)
    return number_rows(figures, nulls_last(CUSTOMER_ORDER), "customer_key").select(*DIM_CUSTOMER_COLUMNS)


def stock_by_sku(stg_stock: DataFrame) -> DataFrame:
    """Sum, mean and maximum stock level per SKU over every snapshot."""
    return stg_stock.where(F.col("sku").isNotNull()).groupBy("sku").agg(
        F.count(F.lit(1)).cast("long").alias("stock_rows"),
        F.sum("stock_level").cast("long").alias("total_stock"),
        mean_half_up("stock_level", 2, "decimal(10,2)").alias("avg_stock_level"),
        F.max("stock_level").cast("int").alias("max_stock_level"),
    )


def stock_status(total_stock: Column, low_limit: int = LOW_STOCK_LIMIT) -> Column:
    """Out of Stock at 0 (or NULL), Low Stock below the limit (negatives too), else In Stock."""
    return (F.when(total_stock.isNull() | (total_stock == 0), "Out of Stock")
            .when(total_stock < low_limit, "Low Stock")
            .otherwise("In Stock"))


def stock_status_by_sku(stg_sales: DataFrame, stg_stock: DataFrame, low_limit: int = LOW_STOCK_LIMIT) -> DataFrame:
    """Every SKU sold, with its total stock (0 when none) and status."""
    sold = stg_sales.where(F.col("sku").isNotNull()).select("sku").distinct()
    stock = stock_by_sku(stg_stock).select("sku", "total_stock")
    joined = sold.join(stock, "sku", "left").select("sku", F.coalesce("total_stock", F.lit(0)).cast("long").alias("total_stock"))
    return joined.withColumn("stock_status", stock_status(F.col("total_stock"), low_limit))


def product_figures(stg_sales: DataFrame, stg_stock: DataFrame, low_limit: int = LOW_STOCK_LIMIT) -> DataFrame:
    """One row per (sku, style, size) sold, with sales figures and stock totals but no key; sizes as staged.

    Both inputs are aggregated before the join on SKU.
    """
    sales = stg_sales.where(F.col("sku").isNotNull()).groupBy("sku", "style", "size").agg(
        F.count(F.lit(1)).cast("long").alias("times_sold"),
        F.sum("quantity").cast("decimal(12,2)").alias("total_units_sold"),
        F.sum("gross_amount").cast("decimal(14,2)").alias("total_revenue"),
        mean_half_up("unit_price", 2, "decimal(12,2)").alias("avg_unit_price"),
        F.min("unit_price").cast("decimal(12,2)").alias("min_unit_price"),
        F.max("unit_price").cast("decimal(12,2)").alias("max_unit_price"),
        F.min("transaction_date").alias("first_sale_date"),
        F.max("transaction_date").alias("last_sale_date"),
    )
    stock = stock_by_sku(stg_stock).drop("stock_rows")
    return sales.join(stock, "sku", "left").select(
        *sales.columns,
        F.coalesce("total_stock", F.lit(0)).cast("int").alias("total_stock"),
        F.coalesce("avg_stock_level", F.lit(0)).cast("decimal(10,2)").alias("avg_stock_level"),
        F.coalesce("max_stock_level", F.lit(0)).cast("int").alias("max_stock_level"),
    ).withColumn("stock_status", stock_status(F.col("total_stock"), low_limit))


def numbered_products(stg_sales: DataFrame, stg_stock: DataFrame, low_limit: int = LOW_STOCK_LIMIT) -> DataFrame:
    """:func:`product_figures` with keys that order by style, sku and size (NULL last)."""
    return number_rows(product_figures(stg_sales, stg_stock, low_limit), nulls_last(PRODUCT_ORDER), "product_key")


def dim_product(products: DataFrame) -> DataFrame:
    """The product dimension of :func:`numbered_products`; a NULL size reads UNKNOWN."""
    return products.withColumn("size", F.coalesce("size", F.lit(UNKNOWN_SIZE))).select(*DIM_PRODUCT_COLUMNS)


def latest_stock_by_sku(stg_stock: DataFrame, low_limit: int = LOW_STOCK_LIMIT) -> DataFrame:
    """Stock per SKU over each customer's latest snapshot; of several on one date the first loaded counts."""
    snapshot = F.max_by("stock_level", F.struct("transaction_date", -F.col("raw_id"))).alias("stock_level")
    latest = (stg_stock.where(F.col("sku").isNotNull()).groupBy("sku", "customer_name")
              .agg(snapshot, F.max("transaction_date").alias("latest_date")))
    return latest.groupBy("sku").agg(
        F.count(F.lit(1)).alias("customers"), F.max("latest_date").alias("latest_date"),
        F.sum("stock_level").cast("long").alias("total_stock"),
    ).withColumn("stock_status", stock_status(F.col("total_stock"), low_limit))


def amount_variance_columns() -> list[Column]:
    """expected = round(qty * price, 2); discount = round(gross - qty * price, 2)."""
    product = F.col("quantity") * F.col("unit_price")
    return [round_to(product, 2, "decimal(14,2)").alias("expected_amount"),
            round_to(F.col("gross_amount") - product, 2, "decimal(14,2)").alias("discount_amount")]


def amount_variance(stg_sales: DataFrame) -> DataFrame:
    return stg_sales.select("raw_id", *amount_variance_columns())


def fact_lines(stg_sales: DataFrame, dates: DataFrame, customers: DataFrame, products: DataFrame,
               match_style: bool = False) -> DataFrame:
    """Each staged sale with its date, customer and product keys, measures and variance, not numbered yet.

    Products are keyed by (sku, style, size) but matched on (sku, size), so a
    SKU under two styles yields two fact rows. ``match_style`` gives exactly
    one row per sale: it matches the style too, and sizes as staged, so
    ``products`` must then come from :func:`numbered_products`. Unmatched
    sales keep NULL keys; those without a SKU, which match nothing, stay out
    of the product join, where they would all meet in one task. The calendar
    has a fixed size and is always broadcast.
    """
    cal = F.broadcast(dates.select(F.col("full_date").alias("_d"), "date_key"))
    cust = customers.select(F.col("customer_name").alias("_c"), "customer_key")
    prod = products.select(F.col("sku").alias("_p_sku"), F.col("size").alias("_p_size"), F.col("style").alias("_p_style"), "product_key")
    s = stg_sales.where(F.col("sku").isNotNull())
    if match_style:
        same = s["size"].eqNullSafe(prod["_p_size"]) & s["style"].eqNullSafe(prod["_p_style"])
    else:
        same = F.coalesce(s["size"], F.lit(UNKNOWN_SIZE)) == prod["_p_size"]
    with_product = s.join(prod, (s["sku"] == prod["_p_sku"]) & same, "left").select(s["*"], "product_key")
    without_sku = stg_sales.where(F.col("sku").isNull()).withColumn("product_key", F.lit(None).cast("long"))
    joined = (with_product.unionByName(without_sku).join(cal, F.col("transaction_date") == F.col("_d"), "left")
              .join(cust, F.col("customer_name") == F.col("_c"), "left"))
    return joined.select(
        "date_key", "customer_key", "product_key", "transaction_id", "sku", "size", "style", "month_year",
        "quantity", "unit_price", "gross_amount", *amount_variance_columns(), "loaded_at",
        F.col("transaction_date").alias("sale_date"), "customer_name", "raw_id")


def fact_sales(lines: DataFrame) -> DataFrame:
    """The sales fact: fact lines numbered by date, customer, SKU and size."""
    order = [F.col("sale_date").asc_nulls_last(), F.col("customer_name").asc_nulls_last(),
             F.col("sku").asc_nulls_last(), F.col("size").asc_nulls_last(), F.col("raw_id").asc_nulls_last(),
             F.col("product_key").asc_nulls_last()]
    return number_rows(lines, order, "sale_id").select(*FACT_COLUMNS)


def sku_style_conflicts(stg_sales: DataFrame, products: DataFrame) -> DataFrame:
    """(sku, size) pairs with several product rows, and the fact rows and revenue they duplicate."""
    dup = (products.groupBy("sku", "size").agg(F.count(F.lit(1)).alias("product_rows"))
           .where(F.col("product_rows") > 1))
    sales = (stg_sales.where(F.col("sku").isNotNull())
             .groupBy("sku", F.coalesce("size", F.lit(UNKNOWN_SIZE)).alias("size"))
             .agg(F.count(F.lit(1)).alias("sales_rows"), F.sum("gross_amount").alias("_revenue")))
    joined = dup.join(sales, ["sku", "size"], "left")
    extra = F.col("product_rows") - 1
    return joined.select(
        "sku", "size", F.col("product_rows").cast("long"),
        F.coalesce("sales_rows", F.lit(0)).cast("long").alias("sales_rows"),
        (F.coalesce("sales_rows", F.lit(0)) * extra).cast("long").alias("extra_fact_rows"),
        (F.coalesce("_revenue", F.lit(0)) * extra).cast("decimal(16,2)").alias("duplicated_revenue"),
    )


# Reference SQL (DuckDB) over the raw tables, as tests of the functions above.

DATE_SPINE_SQL = """
SELECT CAST(d AS DATE) AS date_day
FROM generate_series(TIMESTAMP '2010-01-01', TIMESTAMP '2030-12-31', INTERVAL 1 DAY) AS t(d)
"""

DIM_DATE_SELECT = f"""
SELECT CAST(strftime(date_day, '%Y%m%d') AS INTEGER) AS date_key, date_day AS full_date,
       CAST(year(date_day) AS INTEGER) AS year, CAST(quarter(date_day) AS INTEGER) AS quarter,
       CAST(month(date_day) AS INTEGER) AS month_num, rpad(strftime(date_day, '%B'), 9, ' ') AS month_name,
       strftime(date_day, '%b') AS month_short, strftime(date_day, '%Y-%m') AS year_month,
       CAST(weekofyear(date_day) AS INTEGER) AS week_of_year, CAST(dayofweek(date_day) AS INTEGER) AS day_of_week,
       rpad(strftime(date_day, '%A'), 9, ' ') AS day_name, strftime(date_day, '%a') AS day_short,
       CAST(day(date_day) AS INTEGER) AS day_of_month, CAST(dayofyear(date_day) AS INTEGER) AS day_of_year,
       dayofweek(date_day) IN (0, 6) AS is_weekend, dayofweek(date_day) NOT IN (0, 6) AS is_weekday,
       CAST(year(date_day) AS INTEGER) AS fiscal_year, CAST(quarter(date_day) AS INTEGER) AS fiscal_quarter
FROM ({DATE_SPINE_SQL}) AS spine
"""
DIM_DATE_SQL = DIM_DATE_SELECT

DIM_CUSTOMER_SELECT = f"""
WITH s AS ({STG_SALES_SQL}),
per AS (
  SELECT customer_name, min(transaction_date) AS first_purchase_date, max(transaction_date) AS last_purchase_date,
         count(DISTINCT transaction_date) AS total_active_days, count(*) AS total_line_items,
         CAST(sum(quantity) AS DECIMAL(12,2)) AS total_units_purchased,
         CAST(sum(gross_amount) AS DECIMAL(14,2)) AS total_revenue,
         {_mean('gross_amount')} AS avg_order_line_value
  FROM s GROUP BY customer_name)
SELECT row_number() OVER (ORDER BY customer_name) AS customer_key, customer_name, first_purchase_date,
       last_purchase_date, total_active_days, total_line_items, total_units_purchased, total_revenue,
       avg_order_line_value,
       CAST(date_diff('day', last_purchase_date, (SELECT max(transaction_date) FROM s)) AS INTEGER)
         AS days_since_last_purchase,
       CASE WHEN total_revenue >= 100000 THEN 'Platinum' WHEN total_revenue >= 50000 THEN 'Gold'
            WHEN total_revenue >= 10000 THEN 'Silver' ELSE 'Bronze' END AS customer_tier
FROM per
"""
DIM_CUSTOMER_SQL = DIM_CUSTOMER_SELECT

CUSTOMER_TIER_SQL = f"""
SELECT customer_name, total_revenue, customer_tier FROM ({DIM_CUSTOMER_SELECT}) AS c
"""

STOCK_BY_SKU_SQL = f"""
SELECT sku, count(*) AS stock_rows, CAST(sum(stock_level) AS BIGINT) AS total_stock,
       {_mean('stock_level', 'DECIMAL(10,2)')} AS avg_stock_level, CAST(max(stock_level) AS INTEGER) AS max_stock_level
FROM ({STG_STOCK_SQL}) AS k WHERE sku IS NOT NULL GROUP BY sku
"""

STOCK_STATUS_SQL = f"""
WITH sold AS (SELECT DISTINCT sku FROM ({STG_SALES_SQL}) AS s WHERE sku IS NOT NULL),
     st AS ({STOCK_BY_SKU_SQL})
SELECT sold.sku, CAST(coalesce(st.total_stock, 0) AS BIGINT) AS total_stock,
       CASE WHEN coalesce(st.total_stock, 0) = 0 THEN 'Out of Stock'
            WHEN coalesce(st.total_stock, 0) < 5 THEN 'Low Stock' ELSE 'In Stock' END AS stock_status
FROM sold LEFT JOIN st ON sold.sku = st.sku
"""

DIM_PRODUCT_SELECT = f"""
WITH s AS ({STG_SALES_SQL}),
sales AS (
  SELECT sku, style, size, count(*) AS times_sold, CAST(sum(quantity) AS DECIMAL(12,2)) AS total_units_sold,
         CAST(sum(gross_amount) AS DECIMAL(14,2)) AS total_revenue, {_mean('unit_price')} AS avg_unit_price,
         CAST(min(unit_price) AS DECIMAL(12,2)) AS min_unit_price, CAST(max(unit_price) AS DECIMAL(12,2)) AS max_unit_price,
         min(transaction_date) AS first_sale_date, max(transaction_date) AS last_sale_date
  FROM s WHERE sku IS NOT NULL GROUP BY sku, style, size),
st AS ({STOCK_BY_SKU_SQL})
SELECT row_number() OVER (ORDER BY sales.style NULLS LAST, sales.sku NULLS LAST, sales.size NULLS LAST) AS product_key,
       sales.sku, sales.style, coalesce(sales.size, 'UNKNOWN') AS size, times_sold, total_units_sold, total_revenue,
       avg_unit_price, min_unit_price, max_unit_price, first_sale_date, last_sale_date,
       CAST(coalesce(st.total_stock, 0) AS INTEGER) AS total_stock,
       CAST(coalesce(st.avg_stock_level, 0) AS DECIMAL(10,2)) AS avg_stock_level,
       CAST(coalesce(st.max_stock_level, 0) AS INTEGER) AS max_stock_level,
       CASE WHEN coalesce(st.total_stock, 0) = 0 THEN 'Out of Stock'
            WHEN coalesce(st.total_stock, 0) < 5 THEN 'Low Stock' ELSE 'In Stock' END AS stock_status
FROM sales LEFT JOIN st ON sales.sku = st.sku
"""
DIM_PRODUCT_SQL = DIM_PRODUCT_SELECT

FACT_SALES_SELECT = f"""
WITH s AS ({STG_SALES_SQL}),
dd AS ({DIM_DATE_SELECT}),
dc AS ({DIM_CUSTOMER_SELECT}),
dp AS ({DIM_PRODUCT_SELECT})
SELECT row_number() OVER (ORDER BY s.transaction_date NULLS LAST, s.customer_name NULLS LAST, s.sku NULLS LAST,
                                   s.size NULLS LAST, s.raw_id, dp.product_key NULLS LAST) AS sale_id,
       dd.date_key, dc.customer_key, dp.product_key, s.transaction_id, s.sku, s.size, s.style, s.month_year,
       s.quantity, s.unit_price, s.gross_amount,
       CAST(round(s.quantity * s.unit_price, 2) AS DECIMAL(14,2)) AS expected_amount,
       CAST(round(s.gross_amount - s.quantity * s.unit_price, 2) AS DECIMAL(14,2)) AS discount_amount,
       s.loaded_at, s.transaction_date AS sale_date
FROM s
LEFT JOIN dd ON dd.full_date = s.transaction_date
LEFT JOIN dc ON dc.customer_name = s.customer_name
LEFT JOIN dp ON dp.sku = s.sku AND dp.size = coalesce(s.size, 'UNKNOWN')
"""
FACT_SALES_SQL = FACT_SALES_SELECT

AMOUNT_VARIANCE_SQL = f"""
SELECT raw_id, CAST(round(quantity * unit_price, 2) AS DECIMAL(14,2)) AS expected_amount,
       CAST(round(gross_amount - quantity * unit_price, 2) AS DECIMAL(14,2)) AS discount_amount
FROM ({STG_SALES_SQL}) AS s
"""

SKU_STYLE_CONFLICTS_SQL = f"""
WITH dp AS ({DIM_PRODUCT_SELECT}),
dup AS (SELECT sku, size, count(*) AS product_rows FROM dp GROUP BY sku, size HAVING count(*) > 1),
sales AS (SELECT sku, coalesce(size, 'UNKNOWN') AS size, count(*) AS sales_rows, sum(gross_amount) AS revenue
          FROM ({STG_SALES_SQL}) AS s WHERE sku IS NOT NULL GROUP BY 1, 2)
SELECT dup.sku, dup.size, dup.product_rows, coalesce(sales.sales_rows, 0) AS sales_rows,
       coalesce(sales.sales_rows, 0) * (dup.product_rows - 1) AS extra_fact_rows,
       CAST(coalesce(sales.revenue, 0) * (dup.product_rows - 1) AS DECIMAL(16,2)) AS duplicated_revenue
FROM dup LEFT JOIN sales ON dup.sku = sales.sku AND dup.size = sales.size
"""
