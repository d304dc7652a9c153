"""Publishing the warehouse: mart tables, views, the check gate, exports and summaries."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomledger.operators import quality, reports
from loomledger.plans.etl import run_etl
from loomledger.plans.loading import RAW_SCHEMAS, read_raw
from loomledger.plans.monthly import MONTHLY_STATE
from loomledger.plans.warehouse import EXPORT_ORDER, MART_NAMES, REPORT_NAMES, STAGING_NAMES, Warehouse
from loomledger.sources import store
from loomledger.sources.exports import export_csv

ROW_COUNT_RELATIONS = ("sales_transactions", "stock_inventory", "dim_date", "dim_customer", "dim_product",
                       "fact_sales", "monthly_revenue", "top_products")


def publish(w: Warehouse, root: str) -> store.Version:
    """Write the four marts, each after its inputs, and make all of them current in one step.

    Every later relation of ``w`` is then built from the stored marts, and
    the views show the new state. If a mart fails, all the old ones stay.
    Keys are numbered afresh, so nothing is kept of a refresh by months.
    """
    spark = SparkSession.active()
    version = store.latest(spark, root)
    written = {name: [] for name in MONTHLY_STATE}
    for name in MART_NAMES:
        written[name] = [store.write(w.relation(name), root, name)]
        w.replace(name, spark.read.parquet(f"{root}/{written[name][0]}"))
    version = version.commit(written)
    publish_views(w)
    return version


def publish_views(w: Warehouse) -> None:
    """Register staging, marts and reports as temporary views by name, in place of earlier ones.

    A session that did not write the marts calls this with ``open_warehouse(store.latest(spark, root))``.
    """
    for name in (*STAGING_NAMES, *MART_NAMES, *REPORT_NAMES):
        w.relation(name).createOrReplaceTempView(name)


def materialize_layers(w: Warehouse, root: str) -> DataFrame:
    """Write the marts, publish the views and count each relation read back by name."""
    spark = SparkSession.active()
    publish(w, root)
    layout = ([(n, "staging", "view") for n in STAGING_NAMES] + [(n, "marts", "table") for n in MART_NAMES]
              + [(n, "analytics", "view") for n in REPORT_NAMES])
    return spark.createDataFrame([(*row, spark.table(row[0]).count()) for row in layout],
                                 "relation string, layer string, kind string, rows long")


def export_all(w: Warehouse, folder: str) -> DataFrame:
    """Export the nine relations as CSV; one failure does not stop the others.

    Returns a manifest: relation, status (success / failed), rows, error.
    The fact is stored first, so that its joins run once and not for every
    report; if that fails, its own row says why.
    """
    spark = SparkSession.active()
    with suppress(Exception):
        w.relation("fact_sales")
    rows = []
    for name in EXPORT_ORDER:
        try:
            rows.append((name, "success", export_csv(w.relation(name), f"{folder}/{name}"), None))
        except Exception as exc:
            rows.append((name, "failed", None, str(exc)))
    return spark.createDataFrame(rows, "relation string, status string, rows long, error string")


def gated_export(w: Warehouse, folder: str, suite: DataFrame) -> DataFrame:
    """Export only when no error-severity check failed; one row per exported relation.

    status is ``exported``, ``blocked`` (the gate stopped the export) or
    ``failed`` (that relation's own export failed); rows is the relation's
    row count as built.
    """
    spark = SparkSession.active()
    blocked = quality.blocking_failures(suite).limit(1).count() > 0
    counts = {name: w.relation(name).count() for name in EXPORT_ORDER}
    if blocked:
        rows = [(name, counts[name], "blocked") for name in EXPORT_ORDER]
    else:
        manifest = {r["relation"]: r["status"] for r in export_all(w, folder).collect()}
        rows = [(name, counts[name], "exported" if manifest[name] == "success" else "failed") for name in EXPORT_ORDER]
    return spark.createDataFrame(rows, "relation string, rows long, status string")


def quality_gated_export(w: Warehouse, root: str, folder: str) -> DataFrame:
    """Write the marts, run all checks (kept with the run) and export only if none blocks.

    Each report is computed once for the checks, the counts and the export.
    """
    publish(w, root)
    w.store_reports()
    spark = SparkSession.active()
    checks = store.write(quality.quality_suite(w.relation), root, "quality_suite")
    store.latest(spark, root).commit({"quality_suite": [checks]})
    return gated_export(w, folder, spark.read.parquet(f"{root}/{checks}"))


def table_row_counts(relations, names=ROW_COUNT_RELATIONS) -> DataFrame:
    """Row count per relation; an unreadable relation gets its error text and a NULL count."""
    spark = SparkSession.active()
    rows = []
    for name in names:
        try:
            rows.append((name, relations(name).count(), None))
        except Exception as exc:
            rows.append((name, None, str(exc)))
    return spark.createDataFrame(rows, "relation string, row_count long, error string")


def run_summary(w: Warehouse) -> DataFrame:
    """Row counts of the raw tables, marts and two reports, then the sales KPIs."""
    spark = SparkSession.active()
    rows = []
    for name in ROW_COUNT_RELATIONS:
        try:
            rows.append((f"rows.{name}", w.relation(name).count()))
        except Exception:
            rows.append((f"rows.{name}", None))
    try:
        k = reports.sales_kpis(w.relation("fact_sales")).first()
        kpis = [k["customers"], k["total_units"], k["total_revenue"], k["avg_order_value"]]
    except Exception:
        kpis = [None] * 4
    for name, value in zip(("customers", "total_units", "total_revenue", "avg_order_value"), kpis):
        rows.append((f"kpi.{name}", value))
    df = spark.createDataFrame([(n, None if v is None else str(v)) for n, v in rows], "name string, value string")
    return df.select("name", F.col("value").cast("decimal(20,2)").alias("value"))


def refresh_warehouse(spark: SparkSession, lines: DataFrame, root: str, folder: str) -> DataFrame:
    """The daily job: full load, staging, marts, reports, all checks, gated export, summary.

    The marts are replaced even when the checks then fail; the export is
    what the gate holds back. The summary is written next to the run.
    """
    run_etl(spark, lines, root, incremental=False)
    version = store.latest(spark, root)
    w = Warehouse(*(read_raw(version, table) for table in RAW_SCHEMAS))
    result = quality_gated_export(w, root, folder)
    summary = store.write(run_summary(w), root, "run_summary")
    store.latest(spark, root).commit({"run_summary": [summary]})
    return result
