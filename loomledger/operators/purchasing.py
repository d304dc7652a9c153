"""What buyers order by: how long stock lasts, how much each style will sell, and how much of each SKU to order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomledger.operators.marts import latest_stock_by_sku
from loomledger.session import materialize

COVER_DAYS = 28
# Weeks forecast at a time, and the numbers of past weeks whose mean may serve as the forecast.
HORIZON = 4
WINDOWS = (1, 2, 4, 8)


def stock_cover(stg_sales: DataFrame, stg_stock: DataFrame, days: int = COVER_DAYS) -> DataFrame:
    """Days that the latest stock of each SKU lasts at the pace of its last ``days`` days of sales.

    SKUs without a sale in that time have no pace and no row; missing or
    negative stock lasts 0 days.
    """
    latest = stg_sales.agg(F.max("transaction_date")).scalar()
    sold = (stg_sales.where(F.col("sku").isNotNull() & (F.col("transaction_date") > F.date_sub(latest, days)))
            .groupBy("sku").agg(F.sum("quantity").cast("decimal(12,2)").alias("units_sold")))
    stock = latest_stock_by_sku(stg_stock).select("sku", "total_stock")
    joined = sold.join(stock, "sku", "left").withColumn("total_stock", F.coalesce("total_stock", F.lit(0).cast("long")))
    # Tenths of a day, rounded half up, in whole numbers.
    exact = joined.withColumns({"hundredths": (F.col("units_sold") * 100).cast("long"), "left": F.greatest("total_stock", F.lit(0))})
    tenths = F.expr(f"(left * {2000 * days} + hundredths) div (2 * hundredths)")
    return exact.select("sku", "units_sold", "total_stock", (tenths.cast("decimal(18,0)") / 10).cast("decimal(18,1)").alias("days_of_cover"))


def demand_forecast(stg_sales: DataFrame) -> DataFrame:
    """Weekly units per style: the last four weeks beside what was forecast for them, and the next four.

    Week 0 ends on the latest sale. A forecast is the style's mean over some
    past weeks; how many is decided for all styles together, by the error
    each choice would have had over the four weeks before the forecast.
    """
    sales = stg_sales.where(F.col("style").isNotNull())
    latest = sales.agg(F.max("transaction_date")).scalar()
    ago = F.floor(F.datediff(latest, "transaction_date") / 7)
    weeks = 2 * HORIZON + max(WINDOWS)
    sums = (F.coalesce(F.sum(F.when(F.col("ago") == w, F.col("quantity"))), F.lit(0)).cast("decimal(14,2)") for w in range(weeks))
    styles = materialize(sales.select("style", "quantity", ago.alias("ago"), latest.alias("latest"))
                         .groupBy("style", "latest").agg(F.array(*sums).alias("units"), F.max("ago").alias("oldest"))
                         .where(F.col("oldest") >= HORIZON).drop("oldest"))

    def units(week: int) -> Column:
        return F.get("units", F.lit(-week)).cast("double")

    def mean(last_week: int, window: int) -> Column:
        return sum((units(last_week - k) for k in range(1, window)), units(last_week)) / window

    def error(last_week: int, window: int) -> Column:
        return F.sum(sum((F.abs(units(last_week + k) - mean(last_week, window)) for k in range(2, HORIZON + 1)),
                         F.abs(units(last_week + 1) - mean(last_week, window))))

    tried = styles.agg(*(error(last, w) for last in (-2 * HORIZON, -HORIZON) for w in WINDOWS)).first()
    rows = []
    for last, errors in ((-HORIZON, tried[:len(WINDOWS)]), (0, tried[len(WINDOWS):])):
        best = min(zip((e or 0.0 for e in errors), WINDOWS))[1]
        for week in range(last + 1, last + HORIZON + 1):
            actual = F.get("units", F.lit(-week)) if week <= 0 else F.lit(None).cast("decimal(14,2)")
            rows.append(F.struct(F.lit(week).alias("week"), F.date_add("latest", 7 * week - 6).alias("week_start"),
                                 actual.alias("actual_units"), mean(last, best).alias("predicted_units")))
    return styles.select("style", F.explode(F.array(*rows)).alias("w")).select("style", "w.*")


def reorder_plan(stg_sales: DataFrame, stg_stock: DataFrame) -> DataFrame:
    """Pieces of each SKU to order for the next weeks: its forecast demand less its latest stock, in whole pieces.

    A style's demand is divided among its SKUs by what was sold of each. SKUs with enough stock stay, with 0.
    """
    demand = demand_forecast(stg_sales).where("week > 0").groupBy("style").agg(F.sum("predicted_units").alias("demand"))
    sold = materialize(stg_sales.where(F.col("style").isNotNull() & F.col("sku").isNotNull())
                       .groupBy("style", "sku").agg(F.sum("quantity").alias("units")))
    of_style = sold.groupBy("style").agg(F.sum("units").alias("style_units"))
    share = F.col("demand") * F.col("units").cast("double") / F.col("style_units").cast("double")
    skus = sold.join(of_style, "style").join(demand, "style").groupBy("sku").agg(F.sum(share).alias("predicted_units"))
    stock = latest_stock_by_sku(stg_stock).select("sku", "total_stock")
    return skus.join(stock, "sku", "left").select(
        "sku", "predicted_units", F.greatest("total_stock", F.lit(0)).cast("long").alias("total_stock")).withColumn(
        "order_units", F.greatest(F.ceil(F.col("predicted_units") - F.col("total_stock")), F.lit(0)).cast("long"))


# Reference SQL (DuckDB) over the raw tables, as a test of the stock cover.
STOCK_COVER_SQL = """
WITH sales AS (SELECT trim(upper(sku), ' ') AS sku, transaction_date, quantity FROM sales_transactions
               WHERE transaction_date IS NOT NULL AND customer_name IS NOT NULL AND quantity > 0),
sold AS (SELECT sku, sum(quantity) AS units FROM sales
         WHERE sku IS NOT NULL AND transaction_date > (SELECT max(transaction_date) FROM sales) - 28 GROUP BY 1),
snapshots AS (SELECT trim(upper(sku), ' ') AS sku, stock, row_number() OVER (
                  PARTITION BY trim(upper(sku), ' '), trim(upper(customer_name), ' ') ORDER BY transaction_date DESC, id) AS place
              FROM stock_inventory WHERE transaction_date IS NOT NULL AND customer_name IS NOT NULL AND sku IS NOT NULL),
stock AS (SELECT sku, sum(stock) AS total FROM snapshots WHERE place = 1 GROUP BY 1)
SELECT sku, units AS units_sold, coalesce(total, 0) AS total_stock,
       CAST((CAST(greatest(coalesce(total, 0), 0) AS HUGEINT) * 56000 + CAST(units * 100 AS HUGEINT))
            // (2 * CAST(units * 100 AS HUGEINT)) AS DECIMAL(18,0)) * 0.1 AS days_of_cover
FROM sold LEFT JOIN stock USING (sku)
"""
