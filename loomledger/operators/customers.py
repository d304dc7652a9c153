"""Customer reports beyond the tiers: merged names, monthly cohorts, and recency, frequency and revenue scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomledger.operators.marts import TIER_THRESHOLDS, customer_tier
from loomledger.operators.ordering import number_rows
from loomledger.session import materialize


def customer_master(stg_sales: DataFrame, thresholds=TIER_THRESHOLDS) -> DataFrame:
    """Staged customers merged where their names differ only in white space, with whole revenue and tier."""
    per_name = stg_sales.groupBy("customer_name").agg(F.count("*").alias("lines"), F.sum("gross_amount").alias("revenue"))
    common = F.btrim(F.regexp_replace("customer_name", r"\p{IsWhite_Space}+", " "), F.lit(" "))
    merged = per_name.groupBy(common.alias("customer_name")).agg(
        F.count("*").alias("staged_names"), F.sum("lines").alias("total_line_items"),
        F.sum("revenue").cast("decimal(14,2)").alias("total_revenue"))
    return merged.withColumn("customer_tier", customer_tier(F.col("total_revenue"), thresholds))


def customer_cohorts(stg_sales: DataFrame) -> DataFrame:
    """For customers won in each month: how many of them buy in each later month, and for how much.

    The share is rounded half up. Customers are reduced to one row per month before the window over their months.
    """
    months = stg_sales.groupBy("customer_name", "month_key").agg(F.sum("gross_amount").alias("revenue"))
    won = months.withColumn("cohort", F.min("month_key").over(Window.partitionBy("customer_name")))
    active = won.groupBy("cohort", "month_key").agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    # All customers of a cohort are active in its own month.
    size = F.max(F.when(F.col("month_key") == F.col("cohort"), F.col("active_customers"))).over(Window.partitionBy("cohort"))

    def month_number(key: str) -> Column:
        parts = F.split(key, "-")
        return parts[0].cast("int") * 12 + parts[1].cast("int")

    hundredths = F.expr("(active_customers * 20000 + customers) div (2 * customers)").cast("decimal(7,0)")
    return active.withColumn("customers", size).select(
        "cohort", "month_key", (month_number("month_key") - month_number("cohort")).alias("months_since"), "customers",
        "active_customers", (hundredths / 100).cast("decimal(5,2)").alias("retention_pct"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(14,2)").alias("revenue"))


def _better(customers: DataFrame, value: str, best_first: Column) -> DataFrame:
    """Each distinct ``value`` with the number of customers that are strictly better."""
    placed = number_rows(customers.select(value, "customer_name"), [best_first, F.col("customer_name")], "place", start=0)
    return placed.groupBy(F.col(value).alias("of")).agg(F.min("place").alias("better"))


def customer_rfm(stg_sales: DataFrame) -> DataFrame:
    """Scores from 5 (best) to 1 for recency, frequency and revenue, each by the share of customers that are better.

    Equal values share a score; customers without any amount come last in revenue.
    """
    latest = stg_sales.agg(F.max("transaction_date")).scalar()
    scored = materialize(stg_sales.groupBy("customer_name").agg(
        F.max("transaction_date").alias("last_date"), F.count_distinct("transaction_date").alias("frequency"),
        F.sum("gross_amount").cast("decimal(14,2)").alias("monetary"),
    ).select("customer_name", F.datediff(latest, "last_date").alias("recency_days"), "frequency", "monetary"))
    customers, total = scored, F.lit(scored.count())
    for value, best_first, score in (("recency_days", F.col("recency_days").asc(), "recency_score"),
                                     ("frequency", F.col("frequency").desc(), "frequency_score"),
                                     ("monetary", F.col("monetary").desc_nulls_last(), "monetary_score")):
        steps = F.floor(5 * F.col("better") / total).cast("int")
        scored = (scored.join(_better(customers, value, best_first), F.col(value).eqNullSafe(F.col("of")))
                  .withColumn(score, 5 - steps).drop("of", "better"))
    return scored


# Reference SQL (DuckDB) over staged sales, as tests of the functions above.
CUSTOMER_COHORTS_SQL = """
WITH stg AS (SELECT trim(upper(customer_name), ' ') AS customer, date_trunc('month', transaction_date) AS month, gross_amount
             FROM sales_transactions WHERE transaction_date IS NOT NULL AND customer_name IS NOT NULL AND quantity > 0),
first AS (SELECT customer, min(month) AS cohort FROM stg GROUP BY 1),
size AS (SELECT cohort, count(*) AS customers FROM first GROUP BY 1)
SELECT strftime(cohort, '%Y-%m') AS cohort, strftime(month, '%Y-%m') AS month_key, datediff('month', cohort, month) AS months_since,
       any_value(customers) AS customers, count(DISTINCT customer) AS active_customers,
       CAST((count(DISTINCT customer) * 20000 + any_value(customers)) // (2 * any_value(customers)) AS DECIMAL(7,0)) * 0.01 AS retention_pct,
       coalesce(sum(gross_amount), 0) AS revenue
FROM stg JOIN first USING (customer) JOIN size USING (cohort) GROUP BY cohort, month
"""

CUSTOMER_RFM_SQL = """
WITH stg AS (SELECT trim(upper(customer_name), ' ') AS customer_name, transaction_date, gross_amount FROM sales_transactions
             WHERE transaction_date IS NOT NULL AND customer_name IS NOT NULL AND quantity > 0),
per AS (SELECT customer_name, (SELECT max(transaction_date) FROM stg) - max(transaction_date) AS recency_days,
               count(DISTINCT transaction_date) AS frequency, CAST(sum(gross_amount) AS DECIMAL(14,2)) AS monetary
        FROM stg GROUP BY 1)
SELECT customer_name, recency_days, frequency, monetary,
       5 - (5 * (rank() OVER (ORDER BY recency_days) - 1)) // count(*) OVER () AS recency_score,
       5 - (5 * (rank() OVER (ORDER BY frequency DESC) - 1)) // count(*) OVER () AS frequency_score,
       5 - (5 * (rank() OVER (ORDER BY monetary DESC NULLS LAST) - 1)) // count(*) OVER () AS monetary_score
FROM per
"""
