"""Runnable jobs over a data folder.

Every function takes a SparkSession and the folder holding the input
tables (``report_lines``, ``sales_transactions``, ``stock_inventory``,
``etl_log`` as ``<name>.parquet``) and returns a DataFrame. Jobs that
write tables or files put them in a fresh folder under the session's
shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomledger.operators import baskets, cleaning, customers, marts, purchasing, quality, reports, runlog, staging
from loomledger.plans import loading
from loomledger.plans.etl import LOG_TABLE, RunLog, run_etl, split_and_clean
from loomledger.plans.publish import (export_all as _export_all, materialize_layers as _materialize_layers,
                                      quality_gated_export as _quality_gated_export,
                                      refresh_warehouse as _refresh_warehouse, run_summary as _run_summary,
                                      table_row_counts as _table_row_counts)
from loomledger.plans.warehouse import StoredWarehouse, Warehouse
from loomledger.session import work_dir
from loomledger.sources import exports, reports as report_files, store
from loomledger.sources.reports import SALES_FIELDS
from loomledger.sources.tables import read_table

LOGGER = logging.getLogger(__name__)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "report_lines")


def _warehouse(spark: SparkSession, folder: str) -> Warehouse:
    return StoredWarehouse(lambda name: read_table(spark, folder, name))


def _checked_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """A warehouse whose reports are computed once, however many checks read them."""
    return _warehouse(spark, folder).store_reports()


def _typed(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    labelled = report_files.labelled_lines(_lines(spark, folder))
    return (cleaning.typed_sales(report_files.sales_rows(labelled)),
            cleaning.typed_stock(report_files.stock_rows(labelled)))


# --- report files: split and extract -------------------------------------------------------

def section_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    return report_files.section_boundaries(_lines(spark, folder))


def extract_report(spark: SparkSession, folder: str) -> DataFrame:
    return report_files.extract_report(_lines(spark, folder))


def extract_sales(spark: SparkSession, folder: str) -> DataFrame:
    return report_files.extract_sales(_lines(spark, folder))


def extract_stock(spark: SparkSession, folder: str) -> DataFrame:
    return report_files.extract_stock(_lines(spark, folder))


def section_discards(spark: SparkSession, folder: str) -> DataFrame:
    return report_files.section_discards(_lines(spark, folder))


# --- report files: cleaning steps ----------------------------------------------------------

def trim_strings(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.trim_strings(report_files.extract_sales(_lines(spark, folder)), SALES_FIELDS)


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    sales, stock = _typed(spark, folder)
    cols = ["file_name", "line_no", "section", "date_text", "transaction_date"]
    return (sales.withColumn("section", F.lit("sales")).select(*cols)
            .unionByName(stock.withColumn("section", F.lit("stock")).select(*cols)))


def normalize_sizes(spark: SparkSession, folder: str) -> DataFrame:
    sales, _ = _typed(spark, folder)
    return sales.select("file_name", "line_no", "size_text", "size")


def cast_numeric(spark: SparkSession, folder: str) -> DataFrame:
    sales, stock = _typed(spark, folder)
    cols = ["file_name", "line_no", "section", "quantity", "unit_price", "gross_amount", "stock"]
    return (sales.select("*", F.lit("sales").alias("section"), F.lit(None).cast("int").alias("stock")).select(*cols)
            .unionByName(stock.withColumn("section", F.lit("stock")).select(*cols)))


def fill_missing_sku(spark: SparkSession, folder: str) -> DataFrame:
    sales, _ = _typed(spark, folder)
    return sales.select("file_name", "line_no", "sku")


def drop_missing_critical(spark: SparkSession, folder: str) -> DataFrame:
    sales, stock = _typed(spark, folder)
    keep = F.col("transaction_date").isNotNull() & F.col("customer_name").isNotNull()
    return (sales.where(keep).select("file_name", "line_no", F.lit("sales").alias("section"))
            .unionByName(stock.where(keep).select("file_name", "line_no", F.lit("stock").alias("section"))))


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    s = split_and_clean(_lines(spark, folder))
    kept = F.col("reason").isNull()
    return (s.annotated_sales.where(kept).select("file_name", "line_no", F.lit("sales").alias("section"))
            .unionByName(s.annotated_stock.where(kept).select("file_name", "line_no", F.lit("stock").alias("section"))))


def business_key_hash(spark: SparkSession, folder: str) -> DataFrame:
    return split_and_clean(_lines(spark, folder)).clean_sales.select("file_name", "line_no", "transaction_id")


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned sales rows; rows whose amount is not quantity times price are counted and logged."""
    return split_and_clean(_lines(spark, folder)).clean_sales


def clean_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned stock rows; rows whose amount is not quantity times price are counted and logged."""
    return split_and_clean(_lines(spark, folder)).clean_stock


def cleaning_metrics(spark: SparkSession, folder: str) -> DataFrame:
    s = split_and_clean(_lines(spark, folder))
    return cleaning.cleaning_metrics(s.annotated_sales, s.annotated_stock)


def amount_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    s = split_and_clean(_lines(spark, folder))
    return cleaning.amount_reconciliation(s.clean_sales, s.clean_stock)


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows, written to a quarantine table and read back from it."""
    s = split_and_clean(_lines(spark, folder), keep_line=True)
    root = work_dir(spark, "warehouse")
    rejected = store.write(cleaning.rejected_rows(s.annotated_sales, s.annotated_stock), root, "rejected_rows")
    return store.latest(spark, root).commit({"rejected_rows": [rejected]}).read("rejected_rows")


# --- loads ---------------------------------------------------------------------------------

def load_full(spark: SparkSession, folder: str) -> DataFrame:
    """Fully load the cleaned report rows into fresh raw tables; returns the sales table."""
    clean = split_and_clean(_lines(spark, folder)).clean
    return loading.load_full(work_dir(spark, "warehouse"), clean, loading.load_time())[loading.SALES]


def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    return loading.high_water_marks(read_table(spark, folder, "sales_transactions"),
                                    read_table(spark, folder, "stock_inventory"))


def late_rows_below_mark(spark: SparkSession, folder: str) -> DataFrame:
    s = split_and_clean(_lines(spark, folder))
    return loading.late_rows_below_mark(s.clean_sales, s.clean_stock, read_table(spark, folder, "sales_transactions"),
                                        read_table(spark, folder, "stock_inventory"))


def verify_load(spark: SparkSession, folder: str) -> DataFrame:
    return loading.verify_load(read_table(spark, folder, "sales_transactions"),
                               read_table(spark, folder, "stock_inventory"))


def run_etl_full(spark: SparkSession, folder: str) -> DataFrame:
    return run_etl(spark, _lines(spark, folder), work_dir(spark, "warehouse")).select("stage", "section", "rows")


def etl_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Events that one full load run appended to the run log."""
    root = work_dir(spark, "warehouse")
    run_id = run_etl(spark, _lines(spark, folder), root).select("run_id").first()[0]
    return (RunLog(spark, f"{root}/{LOG_TABLE}").read().where(F.col("run_id") == run_id)
            .select("run_id", "step", "status", F.col("rows_processed").try_cast("int").alias("rows_processed"), "details",
                    "started_at", "completed_at"))


def jdbc_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Round trip of the raw sales table through an in-process embedded database."""
    url = f"jdbc:derby:memory:loomledger_{uuid.uuid4().hex[:8]};create=true"
    sales = read_table(spark, folder, "sales_transactions")
    exports.jdbc_write(sales, url, "sales_transactions")
    bounds = sales.agg(F.min("id"), F.max("id")).first()
    back = exports.jdbc_read(spark, url, "sales_transactions", "id", bounds[0] or 0, bounds[1] or 0,
                             max(sales.rdd.getNumPartitions(), 1))
    return back.select(*[F.col(c.upper()).cast(t).alias(c) for c, t in (
        ("id", "long"), ("transaction_date", "date"), ("month_year", "string"), ("customer_name", "string"),
        ("style", "string"), ("sku", "string"), ("size", "string"), ("quantity", "decimal(10,2)"),
        ("unit_price", "decimal(12,2)"), ("gross_amount", "decimal(12,2)"), ("loaded_at", "timestamp_ntz"))])


# --- staging and marts ---------------------------------------------------------------------

def stg_sales(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_sales(read_table(spark, folder, "sales_transactions"))


def stg_stock(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_stock(read_table(spark, folder, "stock_inventory"))


def customer_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return staging.customer_name_variants(read_table(spark, folder, "sales_transactions"))


def _calendar(spark: SparkSession, folder: str) -> DataFrame:
    """The days of the calendar; sales dated outside it are counted and logged."""
    outside = marts.sales_outside(read_table(spark, folder, "sales_transactions")).first()
    if outside["sales"]:
        LOGGER.warning("%s sales lie outside the calendar, from %s to %s", *outside)
    return marts.date_spine(spark)


def date_spine(spark: SparkSession, folder: str) -> DataFrame:
    return _calendar(spark, folder)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return marts.dim_date(_calendar(spark, folder))


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return _warehouse(spark, folder).dim_customer


def customer_tier(spark: SparkSession, folder: str) -> DataFrame:
    return marts.customer_revenue(_warehouse(spark, folder).stg_sales)


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return _warehouse(spark, folder).dim_product


def stock_by_sku(spark: SparkSession, folder: str) -> DataFrame:
    return marts.stock_by_sku(_warehouse(spark, folder).stg_stock)


def stock_status(spark: SparkSession, folder: str) -> DataFrame:
    w = _warehouse(spark, folder)
    return marts.stock_status_by_sku(w.stg_sales, w.stg_stock)


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _warehouse(spark, folder).fact_sales


def fact_sales_by_style(spark: SparkSession, folder: str) -> DataFrame:
    w = _warehouse(spark, folder)
    w.match_style = True
    return w.fact_sales


def latest_stock_by_sku(spark: SparkSession, folder: str) -> DataFrame:
    return marts.latest_stock_by_sku(_warehouse(spark, folder).stg_stock)


def load_lag(spark: SparkSession, folder: str) -> DataFrame:
    tables = ("sales_transactions", "stock_inventory")
    return runlog.load_lag({name: read_table(spark, folder, name) for name in tables})


def customer_master(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_master(_warehouse(spark, folder).stg_sales)


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_rfm(_warehouse(spark, folder).stg_sales)


def stock_cover(spark: SparkSession, folder: str) -> DataFrame:
    w = _warehouse(spark, folder)
    return purchasing.stock_cover(w.stg_sales, w.stg_stock)


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return purchasing.demand_forecast(_warehouse(spark, folder).stg_sales)


def reorder_plan(spark: SparkSession, folder: str) -> DataFrame:
    w = _warehouse(spark, folder)
    return purchasing.reorder_plan(w.stg_sales, w.stg_stock)


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_cohorts(_warehouse(spark, folder).stg_sales)


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.bought_together(_warehouse(spark, folder).stg_sales)


def amount_variance(spark: SparkSession, folder: str) -> DataFrame:
    return marts.amount_variance(_warehouse(spark, folder).stg_sales)


def sku_style_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    w = _warehouse(spark, folder)
    return marts.sku_style_conflicts(w.stg_sales, w.dim_product)


# --- reports -------------------------------------------------------------------------------

def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return _warehouse(spark, folder).monthly_revenue


def daily_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    return _warehouse(spark, folder).daily_sales_trend


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    return _warehouse(spark, folder).top_products


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return _warehouse(spark, folder).customer_segments


def size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return _warehouse(spark, folder).size_distribution


def sales_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_kpis(_warehouse(spark, folder).fact_lines)


def dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    w = _warehouse(spark, folder)
    return reports.dashboard_kpis(w.fact_lines, w.dim_customer)


def tier_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.tier_distribution(_warehouse(spark, folder).customer_segments)


def top_skus(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_skus(_warehouse(spark, folder).top_products)


def top_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_sizes(_warehouse(spark, folder).size_distribution)


def approx_dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_dashboard_kpis(_warehouse(spark, folder).stg_sales)


def approx_monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_monthly_active_customers(_warehouse(spark, folder).stg_sales)


# --- checks --------------------------------------------------------------------------------

def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique(_checked_warehouse(spark, folder).relation)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(_checked_warehouse(spark, folder).relation)


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_accepted_values(_warehouse(spark, folder).relation)


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_relationships(_warehouse(spark, folder).relation)


def check_gross_amount(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_gross_amount(_warehouse(spark, folder).fact_sales)


def quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_suite(_checked_warehouse(spark, folder).relation)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _table_row_counts(_warehouse(spark, folder).relation)


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _run_summary(_warehouse(spark, folder))


# --- publishing ----------------------------------------------------------------------------

def materialize_layers(spark: SparkSession, folder: str) -> DataFrame:
    return _materialize_layers(_warehouse(spark, folder), work_dir(spark, "warehouse"))


def export_csv(spark: SparkSession, folder: str, relation: str = "fact_sales") -> DataFrame:
    rows = exports.export_csv(_warehouse(spark, folder).relation(relation), f"{work_dir(spark, 'exports')}/{relation}")
    return spark.createDataFrame([(relation, rows)], "relation string, rows long")


def export_all(spark: SparkSession, folder: str) -> DataFrame:
    return _export_all(_warehouse(spark, folder), work_dir(spark, "exports"))


def quality_gated_export(spark: SparkSession, folder: str) -> DataFrame:
    return _quality_gated_export(_warehouse(spark, folder), work_dir(spark, "warehouse"),
                                 work_dir(spark, "exports"))


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    return _refresh_warehouse(spark, _lines(spark, folder), work_dir(spark, "warehouse"),
                              work_dir(spark, "exports"))


# --- run log -------------------------------------------------------------------------------

def etl_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return runlog.etl_run_summary(read_table(spark, folder, "etl_log"))


def interrupted_runs(spark: SparkSession, folder: str) -> DataFrame:
    return runlog.interrupted_runs(read_table(spark, folder, "etl_log"))
