"""Data-quality checks of the warehouse.

Each check returns its violations as a DataFrame; an empty result passes.
The suite evaluates all of them and gives one pass / warn / fail row per
check. Not-null checks of one relation are fused into a single aggregate,
so each relation is scanned once for them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomledger.functions.sizes import ACCEPTED_SIZES
from loomledger.operators.marts import STOCK_LABELS, TIER_LABELS

Relations = Callable[[str], DataFrame]

# Columns declared unique (each is also declared not null).
UNIQUE_COLUMNS = (
    ("sales_transactions", "id"), ("stock_inventory", "id"),
    ("stg_sales", "raw_id"), ("stg_sales", "transaction_id"), ("stg_stock", "raw_id"),
    ("dim_date", "date_key"), ("dim_date", "full_date"),
    ("dim_customer", "customer_key"), ("dim_customer", "customer_name"),
    ("dim_product", "product_key"), ("fact_sales", "sale_id"),
    ("monthly_revenue", "year_month"), ("top_products", "product_key"),
    ("customer_segments", "customer_key"), ("customer_segments", "customer_name"),
    ("size_distribution", "size"), ("daily_sales_trend", "sale_date"),
)
# Columns declared not null only.
NOT_NULL_ONLY = (
    ("stg_sales", "transaction_date"), ("stg_sales", "customer_name"), ("stg_sales", "quantity"),
    ("stg_stock", "transaction_date"), ("stg_stock", "customer_name"),
    ("dim_date", "year"), ("dim_date", "month_num"), ("dim_date", "day_of_week"),
    ("dim_customer", "customer_tier"), ("dim_customer", "total_revenue"), ("dim_customer", "first_purchase_date"),
    ("dim_product", "sku"), ("dim_product", "stock_status"),
    ("fact_sales", "date_key"), ("fact_sales", "customer_key"), ("fact_sales", "quantity"),
    ("fact_sales", "gross_amount"),
    ("monthly_revenue", "total_revenue"), ("top_products", "revenue_rank"),
)
NOT_NULL_COLUMNS = UNIQUE_COLUMNS + NOT_NULL_ONLY
# (relation, column, allowed values, severity)
ACCEPTED_VALUES = (
    ("stg_sales", "size", ACCEPTED_SIZES, "warn"),
    ("dim_date", "month_num", tuple(range(1, 13)), "error"),
    ("dim_date", "day_of_week", tuple(range(0, 7)), "error"),
    ("dim_customer", "customer_tier", TIER_LABELS, "error"),
    ("dim_product", "stock_status", STOCK_LABELS, "error"),
)
# (fact column, dimension, dimension column, severity)
RELATIONSHIPS = (
    ("date_key", "dim_date", "date_key", "warn"),
    ("customer_key", "dim_customer", "customer_key", "error"),
    ("product_key", "dim_product", "product_key", "warn"),
)
GROSS_AMOUNT_FACTOR = "1.5"
# A task that looks for repeated values keeps each distinct one in memory, so it gets about this many rows.
ROWS_PER_TASK = 1_000_000


def _as_text(c: Column) -> Column:
    return c.cast("string")


def _row_counts(relations: Relations, names: list[str]) -> dict[str, int]:
    return dict(_union([relations(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("relation"), "rows")
                        for name in names]).collect())


def check_unique(relations: Relations, columns=UNIQUE_COLUMNS, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """One row per declared-unique column and non-NULL value occurring more than once.

    Values are dealt to as many tasks as the relation has rows for. Left to
    their size in bytes, ids compress so well that one task would get, and
    hold in memory, tens of millions of them.
    """
    rows = _row_counts(relations, list(dict.fromkeys(rel for rel, _col in columns)))
    parts = []
    for rel, col in columns:
        values = relations(rel).where(F.col(col).isNotNull()).select(col)
        dup = (values.repartition(1 + rows[rel] // rows_per_task, col).groupBy(col)
               .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1))
        parts.append(dup.select(F.lit(rel).alias("relation"), F.lit(col).alias("column_name"),
                                _as_text(F.col(col)).alias("value"), F.col("occurrences").cast("long")))
    return _union(parts)


def check_not_null(relations: Relations, columns=NOT_NULL_COLUMNS) -> DataFrame:
    """NULL count of every declared not-null column; one aggregate per relation."""
    by_rel: dict[str, list[str]] = {}
    for rel, col in columns:
        by_rel.setdefault(rel, []).append(col)
    parts = []
    for rel, cols in by_rel.items():
        counts = relations(rel).agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
        stacked = F.stack(F.lit(len(cols)), *[x for i, c in enumerate(cols) for x in (F.lit(c), F.col(f"n{i}"))])
        parts.append(counts.select(stacked.alias("column_name", "failures")).select(
            F.lit(rel).alias("relation"), "column_name", F.col("failures").cast("long")))
    return _union(parts)


def check_accepted_values(relations: Relations, rules=ACCEPTED_VALUES) -> DataFrame:
    """One row per rule and distinct non-NULL value outside its list; NULL passes."""
    parts = []
    for rel, col, allowed, _severity in rules:
        bad = (relations(rel).where(F.col(col).isNotNull() & ~F.col(col).isin(*allowed))
               .groupBy(col).agg(F.count(F.lit(1)).alias("occurrences")))
        parts.append(bad.select(F.lit(rel).alias("relation"), F.lit(col).alias("column_name"),
                                _as_text(F.col(col)).alias("value"), F.col("occurrences").cast("long")))
    return _union(parts)


def check_relationships(relations: Relations, rules=RELATIONSHIPS) -> DataFrame:
    """Fact rows whose non-NULL key has no dimension row (anti-join per key).

    Dimension keys go into the join as they are. Removing repeats first would
    change nothing, and would keep Spark from dealing a customer with very
    many sales to several tasks.
    """
    fact = relations("fact_sales")
    parts = []
    for col, dim, dim_col, _severity in rules:
        keys = relations(dim).select(F.col(dim_col).alias(col))
        orphans = fact.where(F.col(col).isNotNull()).join(keys, col, "left_anti")
        parts.append(orphans.select(F.lit(col).alias("column_name"), "sale_id",
                                    F.col(col).cast("long").alias("key_value")))
    return _union(parts)


def check_gross_amount(fact: DataFrame, factor: str = GROSS_AMOUNT_FACTOR) -> DataFrame:
    """Fact rows with a non-positive amount, price or quantity, or amount > factor x qty x price."""
    product = F.col("quantity") * F.col("unit_price")
    bad = ((F.col("gross_amount") <= 0) | (F.col("unit_price") <= 0) | (F.col("quantity") <= 0)
           | (F.col("gross_amount") > product * F.lit(factor).cast("decimal(4,1)")))
    return fact.where(bad).select("sale_id", "transaction_id", "quantity", "unit_price", "gross_amount",
                                  product.cast("decimal(22,4)").alias("undiscounted_amount"))


def quality_suite(relations: Relations) -> DataFrame:
    """All 62 checks: one row each with failures, severity and pass / warn / fail.

    Unique checks count duplicated values, not-null checks NULL rows,
    accepted-values checks distinct bad values, relationship checks orphan
    rows, and the amount check bad fact rows.
    """
    spark = relations("fact_sales").sparkSession
    uniq = (check_unique(relations).groupBy("relation", "column_name").agg(F.count(F.lit(1)).alias("failures")))
    acc = (check_accepted_values(relations).groupBy("relation", "column_name").agg(F.count(F.lit(1)).alias("failures")))
    rel = (check_relationships(relations).groupBy("column_name").agg(F.count(F.lit(1)).alias("failures"))
           .select(F.lit("fact_sales").alias("relation"), "column_name", "failures"))
    nn = check_not_null(relations).select("relation", "column_name", "failures")
    gross = check_gross_amount(relations("fact_sales")).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("fact_sales").alias("relation"), F.lit(None).cast("string").alias("column_name"), "failures")

    catalog = _check_catalog(spark)
    found = _union([
        uniq.withColumn("check", F.lit("unique")),
        nn.withColumn("check", F.lit("not_null")),
        acc.withColumn("check", F.lit("accepted_values")),
        rel.withColumn("check", F.lit("relationships")),
        gross.withColumn("check", F.lit("gross_amount_valid")),
    ]).select("relation", "column_name", "check", F.col("failures").cast("long"))
    joined = _match(catalog, found)
    failures = F.coalesce(F.col("failures"), F.lit(0)).cast("long")
    status = F.when(failures == 0, "pass").when(F.col("severity") == "warn", "warn").otherwise("fail")
    return joined.select("relation", "column_name", "check", "severity", failures.alias("failures"),
                         status.alias("status"))


def _match(catalog: DataFrame, found: DataFrame) -> DataFrame:
    cond = ((catalog["relation"] == found["relation"]) & (catalog["check"] == found["check"])
            & catalog["column_name"].eqNullSafe(found["column_name"]))
    return catalog.join(found, cond, "left").select(catalog["relation"], catalog["column_name"], catalog["check"],
                                                   catalog["severity"], found["failures"])


def _check_catalog(spark: SparkSession) -> DataFrame:
    """The 62 declared checks with their severity (rule metadata, not data)."""
    rows = [(r, c, "unique", "error") for r, c in UNIQUE_COLUMNS]
    rows += [(r, c, "not_null", "error") for r, c in NOT_NULL_COLUMNS]
    rows += [(r, c, "accepted_values", sev) for r, c, _v, sev in ACCEPTED_VALUES]
    rows += [("fact_sales", c, "relationships", sev) for c, _d, _dc, sev in RELATIONSHIPS]
    rows += [("fact_sales", None, "gross_amount_valid", "error")]
    return spark.createDataFrame(rows, "relation string, column_name string, check string, severity string")


def blocking_failures(suite: DataFrame) -> DataFrame:
    """Checks of severity error that failed; any row here blocks the export."""
    return suite.where((F.col("severity") == "error") & (F.col("status") == "fail"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
