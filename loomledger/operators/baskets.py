"""What customers buy together on one day."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomledger.session import materialize

MIN_SHARE = "0.001"


def bought_together(stg_sales: DataFrame, min_share: str = MIN_SHARE) -> DataFrame:
    """Pairs of styles in at least ``min_share`` of all baskets, and how much more often than by chance (``lift``).

    A basket is the set of styles that a customer bought on one date. A pair
    is never in more baskets than either of its styles, so only styles that
    reach the share themselves are paired; how many there can be depends on
    the share and the size of baskets, not on the number of sales.
    """
    bought = materialize(stg_sales.where(F.col("style").isNotNull()).select("customer_name", "transaction_date", "style").distinct())
    total = bought.select("customer_name", "transaction_date").distinct().count()
    enough = F.lit(Decimal(min_share) * total)
    styles = materialize(bought.groupBy("style").agg(F.count("*").alias("baskets")).where(F.col("baskets") >= enough))
    baskets = (bought.join(styles.select("style"), "style").groupBy("customer_name", "transaction_date")
               .agg(F.array_sort(F.collect_list("style")).alias("styles")))
    first = baskets.select("styles", F.posexplode("styles").alias("place", "style_a"))
    pairs = (first.select("style_a", F.explode(F.slice("styles", F.col("place") + 2, F.size("styles"))).alias("style_b"))
             .groupBy("style_a", "style_b").agg(F.count("*").alias("baskets_both")).where(F.col("baskets_both") >= enough))
    for side in ("a", "b"):
        pairs = pairs.join(styles.select(F.col("style").alias(f"style_{side}"), F.col("baskets").alias(f"baskets_{side}")), f"style_{side}")
    by_chance = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return pairs.select("style_a", "style_b", "baskets_a", "baskets_b", "baskets_both",
                        (F.col("baskets_both").cast("double") * total / by_chance).alias("lift"))


# Reference SQL (DuckDB) over the raw tables, as a test of the function above.
BOUGHT_TOGETHER_SQL = """
WITH bought AS (SELECT DISTINCT trim(upper(customer_name), ' ') AS customer, transaction_date AS day, trim(upper(style), ' ') AS style
                FROM sales_transactions
                WHERE transaction_date IS NOT NULL AND customer_name IS NOT NULL AND quantity > 0 AND style IS NOT NULL),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT customer, day FROM bought)),
per AS (SELECT style, count(*) AS n FROM bought GROUP BY 1),
pairs AS (SELECT a.style AS style_a, b.style AS style_b, count(*) AS n
          FROM bought AS a JOIN bought AS b ON a.customer = b.customer AND a.day = b.day AND a.style < b.style GROUP BY 1, 2)
SELECT style_a, style_b, a.n AS baskets_a, b.n AS baskets_b, pairs.n AS baskets_both,
       CAST(pairs.n AS DOUBLE) * total.n / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN per AS a ON a.style = style_a JOIN per AS b ON b.style = style_b, total
WHERE pairs.n * 1000 >= total.n
"""
