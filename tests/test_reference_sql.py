"""Each query equals its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from loomledger.operators import baskets, customers, marts, purchasing, reports, runlog, staging
from loomledger.plans import jobs, loading
from loomledger.sources import reports as report_files
from tests.conftest import assert_same_rows

CASES = {
    "section_boundaries": (jobs.section_boundaries, report_files.SECTION_BOUNDARIES_SQL),
    "section_discards": (jobs.section_discards, report_files.SECTION_DISCARDS_SQL),
    "extract_report": (jobs.extract_report, report_files.EXTRACT_REPORT_SQL),
    "stg_sales": (jobs.stg_sales, staging.STG_SALES_SQL),
    "stg_stock": (jobs.stg_stock, staging.STG_STOCK_SQL),
    "customer_name_variants": (jobs.customer_name_variants, staging.CUSTOMER_NAME_VARIANTS_SQL),
    "date_spine": (jobs.date_spine, marts.DATE_SPINE_SQL),
    "dim_date": (jobs.dim_date, marts.DIM_DATE_SQL),
    "dim_customer": (jobs.dim_customer, marts.DIM_CUSTOMER_SQL),
    "customer_tier": (jobs.customer_tier, marts.CUSTOMER_TIER_SQL),
    "stock_by_sku": (jobs.stock_by_sku, marts.STOCK_BY_SKU_SQL),
    "stock_status": (jobs.stock_status, marts.STOCK_STATUS_SQL),
    "dim_product": (jobs.dim_product, marts.DIM_PRODUCT_SQL),
    "fact_sales": (jobs.fact_sales, marts.FACT_SALES_SQL),
    "customer_rfm": (jobs.customer_rfm, customers.CUSTOMER_RFM_SQL),
    "customer_cohorts": (jobs.customer_cohorts, customers.CUSTOMER_COHORTS_SQL),
    "bought_together": (jobs.bought_together, baskets.BOUGHT_TOGETHER_SQL),
    "stock_cover": (jobs.stock_cover, purchasing.STOCK_COVER_SQL),
    "amount_variance": (jobs.amount_variance, marts.AMOUNT_VARIANCE_SQL),
    "sku_style_conflicts": (jobs.sku_style_conflicts, marts.SKU_STYLE_CONFLICTS_SQL),
    "monthly_revenue": (jobs.monthly_revenue, reports.MONTHLY_REVENUE_SQL),
    "daily_sales_trend": (jobs.daily_sales_trend, reports.DAILY_SALES_TREND_SQL),
    "top_products": (jobs.top_products, reports.TOP_PRODUCTS_SQL),
    "customer_segments": (jobs.customer_segments, reports.CUSTOMER_SEGMENTS_SQL),
    "size_distribution": (jobs.size_distribution, reports.SIZE_DISTRIBUTION_SQL),
    "sales_kpis": (jobs.sales_kpis, reports.SALES_KPIS_SQL),
    "dashboard_kpis": (jobs.dashboard_kpis, reports.DASHBOARD_KPIS_SQL),
    "tier_distribution": (jobs.tier_distribution, reports.TIER_DISTRIBUTION_SQL),
    "top_skus": (jobs.top_skus, reports.TOP_SKUS_SQL),
    "top_sizes": (jobs.top_sizes, reports.TOP_SIZES_SQL),
    "etl_run_summary": (jobs.etl_run_summary, runlog.ETL_RUN_SUMMARY_SQL),
    "interrupted_runs": (jobs.interrupted_runs, runlog.INTERRUPTED_RUNS_SQL),
    "high_water_mark": (jobs.high_water_mark, loading.HIGH_WATER_MARK_SQL),
    "verify_load": (jobs.verify_load, loading.VERIFY_LOAD_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, small_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, small_dir), sql, small_dir)
