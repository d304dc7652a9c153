"""Analytics over the loader's run log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomledger.session import materialize


def _order():
    """Event order within a run: started_at, then id."""
    return F.struct("started_at", "id")


def etl_run_summary(log: DataFrame) -> DataFrame:
    """One row per run: first/last event, duration, events, outcome, last step, rows loaded, error.

    A run's events are few, so one aggregate per run_id suffices; the
    latest matching event is picked with ``max_by`` over (started_at, id).
    """
    is_pipe = F.col("step") == "pipeline"
    agg = log.groupBy("run_id").agg(
        F.min("started_at").alias("first_event_at"),
        F.max("started_at").alias("last_event_at"),
        F.count(F.lit(1)).cast("long").alias("events"),
        F.max((is_pipe & (F.col("status") == "success")).cast("int")).alias("_ok"),
        F.max((is_pipe & (F.col("status") == "failed")).cast("int")).alias("_failed"),
        F.max_by("step", _order()).alias("last_step"),
        F.max_by("rows_processed", F.when((F.col("step") == "load") & (F.col("status") == "success"), _order())).alias("rows_loaded"),
        F.max_by("details", F.when(is_pipe & (F.col("status") == "failed"), _order())).alias("error"),
    )
    micros = F.timestamp_diff("MICROSECOND", F.col("first_event_at"), F.col("last_event_at"))
    outcome = F.when(F.col("_ok") == 1, "success").when(F.col("_failed") == 1, "failed").otherwise("interrupted")
    return agg.select("run_id", "first_event_at", "last_event_at", (micros / 1e6).alias("duration_seconds"),
                      "events", outcome.alias("outcome"), "last_step", F.col("rows_loaded").cast("int"), "error")


def interrupted_runs(log: DataFrame) -> DataFrame:
    """Runs with no pipeline outcome whose last event is a ``started`` event."""
    is_outcome = (F.col("step") == "pipeline") & F.col("status").isin("success", "failed")
    agg = log.groupBy("run_id").agg(
        F.max(is_outcome.cast("int")).alias("_ended"),
        F.max_by(F.struct("step", "status", "started_at"), _order()).alias("_last"),
        F.count_distinct(F.when(F.col("status") == "success", F.col("step"))).cast("long").alias("completed_steps"),
    )
    return agg.where((F.col("_ended") == 0) & (F.col("_last.status") == "started")).select(
        "run_id", F.col("_last.step").alias("stopped_step"), F.col("_last.started_at").alias("stopped_at"),
        "completed_steps")


# Reference SQL (DuckDB) over etl_log, as tests of the functions above.
ETL_RUN_SUMMARY_SQL = """
SELECT run_id, min(started_at) AS first_event_at, max(started_at) AS last_event_at,
       CAST(date_diff('microsecond', min(started_at), max(started_at)) AS DOUBLE) / 1e6 AS duration_seconds,
       count(*) AS events,
       CASE WHEN bool_or(step = 'pipeline' AND status = 'success') THEN 'success'
            WHEN bool_or(step = 'pipeline' AND status = 'failed') THEN 'failed' ELSE 'interrupted' END AS outcome,
       list(step ORDER BY started_at DESC, id DESC)[1] AS last_step,
       (list(rows_processed ORDER BY started_at DESC, id DESC) FILTER (WHERE step = 'load' AND status = 'success'))[1]
         AS rows_loaded,
       (list(details ORDER BY started_at DESC, id DESC) FILTER (WHERE step = 'pipeline' AND status = 'failed'))[1]
         AS error
FROM etl_log GROUP BY run_id
"""

INTERRUPTED_RUNS_SQL = """
SELECT run_id, list(step ORDER BY started_at DESC, id DESC)[1] AS stopped_step,
       list(started_at ORDER BY started_at DESC, id DESC)[1] AS stopped_at,
       count(DISTINCT step) FILTER (WHERE status = 'success') AS completed_steps
FROM etl_log GROUP BY run_id
HAVING NOT bool_or(step = 'pipeline' AND status IN ('success', 'failed'))
   AND list(status ORDER BY started_at DESC, id DESC)[1] = 'started'
"""


def _lag_of(table: DataFrame, name: str) -> DataFrame:
    # One row per load and transaction date: few, however many rows were loaded.
    days = materialize(table.where("loaded_at is not null")
                       .groupBy(F.to_date("loaded_at").alias("load_date"), "transaction_date").agg(F.count(F.lit(1)).alias("n")))
    loads = days.groupBy("load_date").agg(F.max("transaction_date").alias("latest"))
    earlier = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, -1)
    marked = loads.select(F.col("load_date").alias("of"), F.max("latest").over(earlier).alias("mark"))
    dates = loads.agg(F.collect_set("load_date")).scalar()
    dated = days.join(marked, F.col("load_date") == F.col("of")).withColumn("dates", dates)
    # Loads after the end of the row's month and up to its own: the first of them was due.
    since = F.size(F.filter("dates", lambda d: (d > F.last_day("transaction_date")) & (d <= F.col("load_date"))))
    late = F.when(F.col("transaction_date").isNull(), 0).otherwise(F.greatest(since - 1, F.lit(0)))
    return dated.withColumn("late", late).groupBy("load_date").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("late") > 0, F.col("n")).otherwise(0)).alias("late_rows"),
        F.max("late").cast("long").alias("max_loads_late"),
        F.sum(F.when(F.col("transaction_date") <= F.col("mark"), F.col("n")).otherwise(0)).alias("rows_below_mark"),
    ).select(F.lit(name).alias("table_name"), "*")


def load_lag(tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw table and load: rows, rows that came after the load they were due in, and rows below the earlier mark."""
    return reduce(DataFrame.union, (_lag_of(table, name) for name, table in tables.items()))
