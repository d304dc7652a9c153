"""Reports over the star schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomledger.functions.numbers import exact_pct, mean_half_up, round_to
from loomledger.functions.sqltext import mean_half_up_sql as _mean
from loomledger.functions.sqltext import pct_sql as _pct
from loomledger.operators.marts import (DIM_CUSTOMER_SELECT, DIM_DATE_SELECT, DIM_PRODUCT_SELECT, FACT_SALES_SELECT,
                                        UNKNOWN_SIZE)
from loomledger.operators.ordering import dense_rank_by

TREND_START = dt.date(2021, 6, 1)
TREND_END = dt.date(2022, 4, 30)
TREND_WINDOW_DAYS = 7
TOP_K = 8


def monthly_revenue(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Per calendar month with sales: lines, customers, units, revenue and growth.

    Growth compares with the previous month present in the result, so
    months without sales are skipped. The month rows are at most the
    calendar's months, so the ordered window over them is small by
    construction.
    """
    cal = F.broadcast(dates.select("date_key", "year", "month_num", "year_month",
                                   F.btrim(F.col("month_name")).alias("month_name")))
    monthly = (fact.where(F.col("date_key").isNotNull()).join(cal, "date_key")
               .groupBy("year", "month_num", "year_month", "month_name")
               .agg(F.count(F.lit(1)).cast("long").alias("total_transactions"),
                    F.count_distinct("customer_key").cast("long").alias("active_customers"),
                    F.sum("quantity").cast("decimal(12,2)").alias("total_units_sold"),
                    F.sum("gross_amount").cast("decimal(14,2)").alias("total_revenue"),
                    mean_half_up("gross_amount", 2, "decimal(12,2)").alias("avg_transaction_value")))
    prev = F.lag("total_revenue").over(Window.orderBy("year", "month_num"))
    with_prev = monthly.withColumn("prev_month_revenue", prev.cast("decimal(14,2)"))
    growth = exact_pct(F.col("total_revenue") - F.col("prev_month_revenue"), F.col("prev_month_revenue"))
    return with_prev.withColumn("mom_growth_pct", growth).orderBy("year", "month_num")


def daily_sales_trend(fact: DataFrame, dates: DataFrame, start: dt.date = TREND_START, end: dt.date = TREND_END,
                      window_days: int = TREND_WINDOW_DAYS) -> DataFrame:
    """Every calendar day of [start, end] with lines, units, revenue and a trailing mean.

    Facts are aggregated per day before meeting the calendar, so the ordered
    window runs over one row per day of the range.
    """
    first_key, last_key = int(start.strftime("%Y%m%d")), int(end.strftime("%Y%m%d"))
    daily = (fact.where(F.col("date_key").between(first_key, last_key))
             .groupBy("date_key")
             .agg(F.count(F.lit(1)).alias("_n"), F.sum("quantity").alias("_units"), F.sum("gross_amount").alias("_rev")))
    days = dates.where(F.col("full_date").between(F.lit(start), F.lit(end))).select(
        F.col("full_date").alias("sale_date"), "date_key", F.btrim(F.col("day_name")).alias("day_name"), "is_weekend")
    filled = days.join(daily, "date_key", "left").select(
        "sale_date", "date_key", "day_name", "is_weekend",
        F.coalesce("_n", F.lit(0)).cast("long").alias("daily_transactions"),
        F.coalesce("_units", F.lit(0)).cast("decimal(10,2)").alias("daily_units"),
        F.coalesce("_rev", F.lit(0)).cast("decimal(14,2)").alias("daily_revenue"))
    w = Window.orderBy("sale_date").rowsBetween(-(window_days - 1), 0)
    mean = F.sum("daily_revenue").over(w) / F.count(F.lit(1)).over(w).cast("decimal(20,0)")
    return filled.withColumn("moving_avg_7d_revenue", round_to(mean, 2, "decimal(14,2)")).orderBy("sale_date")


def top_products(products: DataFrame) -> DataFrame:
    """Every sold product with dense ranks by revenue and by units (NULL first, rank 1)."""
    sold = products.where(F.col("times_sold") > 0).select(
        "product_key", "sku", "style", "size", "times_sold", "total_units_sold", "total_revenue",
        "avg_unit_price", "total_stock", "stock_status")
    ranked = dense_rank_by(dense_rank_by(sold, "total_revenue", "revenue_rank"), "total_units_sold", "units_rank")
    return ranked.select(*sold.columns, "revenue_rank", "units_rank")


def customer_segments(customers: DataFrame) -> DataFrame:
    """Every customer with tier, lifetime metrics and a dense revenue rank."""
    cols = ["customer_key", "customer_name", "customer_tier", "total_revenue", "total_units_purchased",
            "total_line_items", "total_active_days", "first_purchase_date", "last_purchase_date",
            "days_since_last_purchase", "avg_order_line_value"]
    return dense_rank_by(customers.select(*cols), "total_revenue", "customer_revenue_rank").select(
        *cols, "customer_revenue_rank")


def size_distribution(fact: DataFrame) -> DataFrame:
    """Per size (NULL as UNKNOWN): lines, units, revenue, mean price and shares of the totals.

    The grand totals are one uncorrelated scalar subquery, not a join.
    """
    totals = fact.agg(F.struct(F.sum("gross_amount").alias("rev"), F.sum("quantity").alias("units"))).scalar()
    per = fact.groupBy(F.coalesce("size", F.lit(UNKNOWN_SIZE)).alias("size")).agg(
        F.count(F.lit(1)).cast("long").alias("transaction_count"),
        F.sum("quantity").alias("_units"),
        F.sum("gross_amount").alias("_rev"),
        mean_half_up("unit_price", 2, "decimal(12,2)").alias("avg_unit_price"))
    return per.select(
        "size", "transaction_count",
        F.col("_units").cast("decimal(12,2)").alias("total_units_sold"),
        F.col("_rev").cast("decimal(14,2)").alias("total_revenue"),
        "avg_unit_price",
        exact_pct(F.col("_rev"), totals["rev"]).alias("pct_of_revenue"),
        exact_pct(F.col("_units"), totals["units"]).alias("pct_of_units"),
    ).orderBy(F.col("total_revenue").desc_nulls_first(), "size")


def sales_kpis(fact: DataFrame) -> DataFrame:
    """Distinct customers, units, revenue and mean line value over the fact."""
    return fact.agg(
        F.count_distinct("customer_key").cast("long").alias("customers"),
        F.sum("quantity").cast("decimal(20,2)").alias("total_units"),
        F.sum("gross_amount").cast("decimal(20,2)").alias("total_revenue"),
        mean_half_up("gross_amount", 2, "decimal(12,2)").alias("avg_order_value"),
    )


def dashboard_kpis(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """One row of headline figures, including the share of customers with a tier.

    Figures per customer are aggregated first (map-side combined) and then
    summed, so only one distinct count over the fact is needed per figure;
    distinct SKUs and months are scalar subqueries over their own
    distinct values instead of one Expand-based multi-distinct aggregate.
    """
    per = fact.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_units"),
        F.sum("gross_amount").alias("_rev"), F.count("gross_amount").alias("_n_gross"))
    tiers = customers.select("customer_key", F.col("customer_tier").isNotNull().alias("_tiered"))
    tiered = per.join(tiers, "customer_key", "left")
    skus = fact.where(F.col("sku").isNotNull()).select("sku").distinct().agg(F.count(F.lit(1))).scalar()
    months = (fact.where(F.col("sale_date").isNotNull()).select(F.trunc("sale_date", "month").alias("m"))
              .distinct().agg(F.count(F.lit(1))).scalar())
    agg = tiered.agg(
        F.sum("_rev").alias("rev"), F.sum("_lines").alias("lines"), F.sum("_units").alias("units"),
        F.sum("_n_gross").alias("n_gross"), F.count("customer_key").alias("customers"),
        F.count_if(F.col("customer_key").isNotNull() & F.coalesce("_tiered", F.lit(False))).alias("tiered"))
    avg = F.try_divide(F.col("rev"), F.col("n_gross").cast("decimal(20,0)"))
    pct = F.try_divide(F.col("tiered") * 100, F.col("customers").cast("decimal(20,0)"))
    return agg.select(
        F.col("rev").cast("decimal(20,2)").alias("total_revenue"),
        F.coalesce("lines", F.lit(0)).cast("long").alias("line_items"),
        F.col("units").cast("decimal(20,2)").alias("total_units"),
        skus.cast("long").alias("distinct_skus"),
        round_to(avg, 2, "decimal(12,2)").alias("avg_order_value"),
        months.cast("long").alias("months_covered"),
        F.col("customers").cast("long").alias("customers"),
        round_to(pct, 2, "decimal(5,2)").alias("pct_customers_tiered"),
    )


def tier_distribution(segments: DataFrame) -> DataFrame:
    """Customers per tier."""
    return segments.groupBy("customer_tier").agg(F.count(F.lit(1)).cast("long").alias("customers"))


def top_skus(top: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k products first by revenue rank, then product key."""
    return top.orderBy("revenue_rank", "product_key").limit(k).select(
        "revenue_rank", "product_key", "sku", "style", "size", "total_revenue", "total_units_sold",
        "avg_unit_price", "stock_status", "total_stock")


def top_sizes(sizes: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k sizes with the largest revenue share, numbered 1..k.

    After the top-k limit there are at most k rows, so numbering them with
    an ordered window is cheap.
    """
    order = [F.col("pct_of_revenue").desc_nulls_last(), F.col("size").asc()]
    top = sizes.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("position"),
                      "size", "pct_of_revenue", "total_revenue", "transaction_count")


# Relative standard deviation of the HyperLogLog++ sketches: 1%, so the
# estimates stay well inside a 5% relative error.
APPROX_RSD = 0.01


def approx_dashboard_kpis(stg_sales: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Exact lines and revenue, sketched distinct customers and SKUs, in one pass.

    The sketches merge map-side, so no distinct values are shuffled.
    """
    return stg_sales.agg(
        F.count(F.lit(1)).cast("long").alias("line_items"),
        F.sum("gross_amount").cast("decimal(20,2)").alias("total_revenue"),
        F.approx_count_distinct("customer_name", rsd).cast("double").alias("customers_approx"),
        F.approx_count_distinct("sku", rsd).cast("double").alias("skus_approx"),
    )


def approx_monthly_active_customers(stg_sales: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Exact lines and sketched distinct customers per month."""
    return stg_sales.groupBy("month_key").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.approx_count_distinct("customer_name", rsd).cast("double").alias("active_customers_approx"),
    )


# Reference SQL (DuckDB) over the raw tables, as tests of the functions above.
MONTHLY_REVENUE_SQL = f"""
WITH f AS ({FACT_SALES_SELECT}), dd AS ({DIM_DATE_SELECT}),
m AS (
  SELECT dd.year, dd.month_num, dd.year_month, trim(dd.month_name) AS month_name,
         count(f.sale_id) AS total_transactions, count(DISTINCT f.customer_key) AS active_customers,
         CAST(sum(f.quantity) AS DECIMAL(12,2)) AS total_units_sold,
         CAST(sum(f.gross_amount) AS DECIMAL(14,2)) AS total_revenue,
         {_mean('f.gross_amount')} AS avg_transaction_value
  FROM f JOIN dd ON f.date_key = dd.date_key
  GROUP BY 1, 2, 3, 4),
p AS (SELECT *, lag(total_revenue) OVER (ORDER BY year, month_num) AS prev_month_revenue FROM m)
SELECT year, month_num, year_month, month_name, total_transactions, active_customers, total_units_sold,
       total_revenue, avg_transaction_value, prev_month_revenue,
       {_pct('total_revenue - prev_month_revenue', 'prev_month_revenue')} AS mom_growth_pct
FROM p
"""

DAILY_SALES_TREND_SQL = f"""
WITH f AS ({FACT_SALES_SELECT}), dd AS ({DIM_DATE_SELECT}),
daily AS (SELECT date_key, count(sale_id) AS n, sum(quantity) AS units, sum(gross_amount) AS rev
          FROM f WHERE date_key BETWEEN 20210601 AND 20220430 GROUP BY date_key),
d AS (
  SELECT dd.full_date AS sale_date, dd.date_key, trim(dd.day_name) AS day_name, dd.is_weekend,
         CAST(coalesce(daily.n, 0) AS BIGINT) AS daily_transactions,
         CAST(coalesce(daily.units, 0) AS DECIMAL(10,2)) AS daily_units,
         CAST(coalesce(daily.rev, 0) AS DECIMAL(14,2)) AS daily_revenue
  FROM dd LEFT JOIN daily ON dd.date_key = daily.date_key
  WHERE dd.full_date BETWEEN DATE '2021-06-01' AND DATE '2022-04-30')
SELECT sale_date, date_key, day_name, is_weekend, daily_transactions, daily_units, daily_revenue,
       CAST(CAST(sign(w_sum) * ((2 * abs(w_sum) + w_n) // (2 * w_n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(14,2))
         AS moving_avg_7d_revenue
FROM (SELECT *, sum(CAST(round(daily_revenue * 100) AS HUGEINT)) OVER w AS w_sum, count(*) OVER w AS w_n
      FROM d WINDOW w AS (ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)) AS t
"""

TOP_PRODUCTS_SQL = f"""
SELECT product_key, sku, style, size, times_sold, total_units_sold, total_revenue, avg_unit_price, total_stock,
       stock_status,
       dense_rank() OVER (ORDER BY total_revenue DESC NULLS FIRST) AS revenue_rank,
       dense_rank() OVER (ORDER BY total_units_sold DESC NULLS FIRST) AS units_rank
FROM ({DIM_PRODUCT_SELECT}) AS p WHERE times_sold > 0
"""

CUSTOMER_SEGMENTS_SQL = f"""
SELECT customer_key, customer_name, customer_tier, total_revenue, total_units_purchased, total_line_items,
       total_active_days, first_purchase_date, last_purchase_date, days_since_last_purchase, avg_order_line_value,
       dense_rank() OVER (ORDER BY total_revenue DESC NULLS FIRST) AS customer_revenue_rank
FROM ({DIM_CUSTOMER_SELECT}) AS c
"""

SIZE_DISTRIBUTION_SQL = f"""
WITH f AS ({FACT_SALES_SELECT}),
t AS (SELECT sum(gross_amount) AS rev, sum(quantity) AS units FROM f),
per AS (SELECT coalesce(size, 'UNKNOWN') AS size, count(*) AS transaction_count, sum(quantity) AS units,
               sum(gross_amount) AS rev, {_mean('unit_price')} AS avg_unit_price
        FROM f GROUP BY 1)
SELECT per.size, per.transaction_count, CAST(per.units AS DECIMAL(12,2)) AS total_units_sold,
       CAST(per.rev AS DECIMAL(14,2)) AS total_revenue, per.avg_unit_price,
       {_pct('per.rev', 't.rev')} AS pct_of_revenue, {_pct('per.units', 't.units')} AS pct_of_units
FROM per, t
"""

SALES_KPIS_SQL = f"""
SELECT count(DISTINCT customer_key) AS customers, CAST(sum(quantity) AS DECIMAL(20,2)) AS total_units,
       CAST(sum(gross_amount) AS DECIMAL(20,2)) AS total_revenue, {_mean('gross_amount')} AS avg_order_value
FROM ({FACT_SALES_SELECT}) AS f
"""

DASHBOARD_KPIS_SQL = f"""
WITH f AS ({FACT_SALES_SELECT}), c AS ({DIM_CUSTOMER_SELECT}),
k AS (SELECT CAST(sum(gross_amount) AS DECIMAL(20,2)) AS total_revenue, count(*) AS line_items,
             CAST(sum(quantity) AS DECIMAL(20,2)) AS total_units, count(DISTINCT sku) AS distinct_skus,
             {_mean('gross_amount')} AS avg_order_value,
             count(DISTINCT date_trunc('month', sale_date)) AS months_covered,
             count(DISTINCT customer_key) AS customers FROM f),
t AS (SELECT count(DISTINCT f.customer_key) AS tiered FROM f JOIN c ON f.customer_key = c.customer_key
      WHERE c.customer_tier IS NOT NULL)
SELECT total_revenue, line_items, total_units, distinct_skus, avg_order_value, months_covered, customers,
       CASE WHEN customers = 0 THEN NULL
            ELSE CAST(CAST((20000 * tiered + customers) // (2 * customers) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2))
       END AS pct_customers_tiered
FROM k, t
"""

TIER_DISTRIBUTION_SQL = f"""
SELECT customer_tier, count(*) AS customers FROM ({DIM_CUSTOMER_SELECT}) AS c GROUP BY customer_tier
"""

TOP_SKUS_SQL = f"""
SELECT revenue_rank, product_key, sku, style, size, total_revenue, total_units_sold, avg_unit_price, stock_status,
       total_stock
FROM ({TOP_PRODUCTS_SQL}) AS t ORDER BY revenue_rank, product_key LIMIT 8
"""

TOP_SIZES_SQL = f"""
SELECT row_number() OVER (ORDER BY pct_of_revenue DESC NULLS LAST, size) AS position, size, pct_of_revenue,
       total_revenue, transaction_count
FROM ({SIZE_DISTRIBUTION_SQL}) AS s ORDER BY pct_of_revenue DESC NULLS LAST, size LIMIT 8
"""
