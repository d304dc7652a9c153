"""The history of customer tiers, kept in the warehouse and continued load by load.

Two tables hold it: periods that have ended, to which rows are only added, and
the current period of every customer, with the revenue so far. A new load is
added to these sums, so earlier sales are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomledger.operators.marts import TIER_THRESHOLDS, customer_tier
from loomledger.session import materialize
from loomledger.sources import store

ENDED, CURRENT = "ended_customer_tiers", "current_customer_tiers"
_PERIOD = "customer_name string, customer_tier string, valid_from date, valid_to date, total_revenue decimal(14,2)"
_CURRENT = f"{_PERIOD}, revenue_so_far decimal(14,2), last_load date"


def tier_history(version: store.Version) -> DataFrame:
    """Every period in which a customer had one tier; ``valid_to`` is NULL for the current one."""
    current = version.read(CURRENT, _CURRENT)
    return version.read(ENDED, _PERIOD).unionByName(current.drop("revenue_so_far", "last_load"))


def add_loads(root: str, stg_sales: DataFrame, thresholds=TIER_THRESHOLDS) -> DataFrame:
    """Continue the history with all loads of ``stg_sales`` that are newer than those it has; returns the whole history.

    A load is all rows whose ``loaded_at`` falls on one day; rows without it
    belong to none. One load at a time or all at once gives the same history,
    and a load that was added before changes nothing.
    """
    version = store.latest(stg_sales.sparkSession, root)
    current = version.read(CURRENT, _CURRENT)
    last = current.agg(F.max("last_load")).first()[0]
    day = F.to_date("loaded_at")
    new = stg_sales.where(day.isNotNull() if last is None else day > F.lit(last))
    loads = materialize(new.groupBy("customer_name", day.alias("day")).agg(F.sum("gross_amount").cast("decimal(14,2)").alias("revenue")))
    newest = loads.agg(F.max("day")).first()[0]
    if newest is None:
        return tier_history(version)

    # A customer has one row per load, and one for what came before.
    known = current.select("customer_name", F.col("last_load").alias("day"), F.col("revenue_so_far").alias("revenue"),
                           "valid_from", "total_revenue")
    in_order = Window.partitionBy("customer_name").orderBy("day")
    sums = known.unionByName(loads, allowMissingColumns=True).withColumns({
        "so_far": F.sum("revenue").over(in_order).cast("decimal(14,2)"),
        "in_all": F.sum("revenue").over(Window.partitionBy("customer_name")).cast("decimal(14,2)")})
    tiers = sums.withColumn("customer_tier", customer_tier(F.col("so_far"), thresholds))
    before = F.lag("customer_tier").over(in_order)
    started = tiers.withColumn("starts", before.isNull() | (before != F.col("customer_tier"))).where("starts")
    periods = materialize(started.select(
        "customer_name", "customer_tier", F.coalesce("valid_from", "day").alias("valid_from"),
        F.lead("day").over(in_order).alias("valid_to"),
        F.when(F.col("valid_from").isNotNull(), F.col("total_revenue")).otherwise(F.col("so_far")).alias("total_revenue"),
        F.col("in_all").alias("revenue_so_far"), F.lit(newest).alias("last_load")))
    ended = store.write(periods.where("valid_to is not null").drop("revenue_so_far", "last_load"), root, ENDED)
    going_on = store.write(periods.where("valid_to is null"), root, CURRENT)
    return tier_history(version.commit({ENDED: [*version.folders(ENDED), ended], CURRENT: [going_on]}))


# Reference SQL (DuckDB) over the raw tables, as a test of the functions above.
CUSTOMER_TIER_HISTORY_SQL = """
WITH loads AS (SELECT trim(upper(customer_name), ' ') AS customer_name, CAST(loaded_at AS DATE) AS day, sum(gross_amount) AS revenue
               FROM sales_transactions
               WHERE transaction_date IS NOT NULL AND customer_name IS NOT NULL AND quantity > 0 AND loaded_at IS NOT NULL
               GROUP BY 1, 2),
sums AS (SELECT *, sum(revenue) OVER (PARTITION BY customer_name ORDER BY day) AS so_far FROM loads),
tiers AS (SELECT *, CASE WHEN so_far >= 100000 THEN 'Platinum' WHEN so_far >= 50000 THEN 'Gold'
                         WHEN so_far >= 10000 THEN 'Silver' ELSE 'Bronze' END AS tier FROM sums),
marked AS (SELECT *, lag(tier) OVER (PARTITION BY customer_name ORDER BY day) AS before FROM tiers)
SELECT customer_name, tier AS customer_tier, day AS valid_from,
       lead(day) OVER (PARTITION BY customer_name ORDER BY day) AS valid_to, CAST(so_far AS DECIMAL(14,2)) AS total_revenue
FROM marked WHERE before IS NULL OR before <> tier
"""
