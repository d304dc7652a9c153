"""Running aggregates over raw rows arriving in load order.

Each stream keeps exact per-key state in Spark's state store (restored
from the checkpoint on restart) and writes the keys a micro-batch changed
into a folder named by the batch id. A replayed batch overwrites its own
folder, so nothing is counted twice. The current result reads the latest
state of every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loomledger.functions.numbers import round_to
from loomledger.operators.staging import stg_sales, stg_stock
from loomledger.plans.loading import RAW_SALES_SCHEMA, RAW_STOCK_SCHEMA
from loomledger.streaming.landing import landed


def _write_updates(df: DataFrame, batch_id: int, sink: str) -> None:
    df.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id:012d}")


def _start(source: DataFrame, sink: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (source.writeStream.outputMode("update")
              .foreachBatch(lambda df, bid: _write_updates(df, bid, sink))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _latest(spark: SparkSession, sink: str, key: list[str]) -> DataFrame:
    """The last written state of every key."""
    updates = spark.read.parquet(sink)
    values = [c for c in updates.columns if c not in (*key, "batch_id")]
    latest = updates.groupBy(*key).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in values])


def start_monthly_revenue(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                          files_per_trigger: int = 1, available_now: bool = True,
                          bytes_per_trigger: int | None = None) -> StreamingQuery:
    """Keep lines, units and revenue per (month, customer) current as raw sales arrive.

    The state is per month and customer, so distinct customers per month
    stay exact without holding any month's customers in one value. No
    watermark: a late row still counts in its own month.
    """
    raw = landed(spark, landing, RAW_SALES_SCHEMA, files_per_trigger, bytes_per_trigger)
    per = stg_sales(raw).groupBy("month_key", "customer_name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum("gross_amount").alias("revenue"))
    return _start(per, sink, checkpoint, available_now)


def monthly_revenue_result(spark: SparkSession, sink: str) -> DataFrame:
    """Current monthly figures from the latest per-customer state."""
    per = _latest(spark, sink, ["month_key", "customer_name"])
    return per.groupBy("month_key").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.sum("units").cast("decimal(20,2)").alias("units"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.count(F.lit(1)).cast("long").alias("customers"))


def start_stock_levels(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                       files_per_trigger: int = 1, available_now: bool = True,
                       bytes_per_trigger: int | None = None) -> StreamingQuery:
    """Keep per-SKU stock row counts, sums, non-NULL counts and maxima current."""
    raw = landed(spark, landing, RAW_STOCK_SCHEMA, files_per_trigger, bytes_per_trigger)
    per = stg_stock(raw).where(F.col("sku").isNotNull()).groupBy("sku").agg(
        F.count(F.lit(1)).alias("stock_rows"), F.sum("stock_level").alias("total_stock"),
        F.count("stock_level").alias("levels"), F.max("stock_level").alias("max_stock_level"))
    return _start(per, sink, checkpoint, available_now)


def stock_levels_result(spark: SparkSession, sink: str) -> DataFrame:
    """Current per-SKU stock figures; the mean is the exact sum over the count, rounded."""
    per = _latest(spark, sink, ["sku"])
    mean = F.try_divide(F.col("total_stock").cast("decimal(20,0)"), F.col("levels").cast("decimal(20,0)"))
    return per.select("sku", F.col("stock_rows").cast("long"), F.col("total_stock").cast("long"),
                      round_to(mean, 2, "decimal(10,2)").alias("avg_stock_level"),
                      F.col("max_stock_level").cast("int"))
