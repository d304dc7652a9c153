"""A small hand-made report file, followed from raw lines to checks and reports.

The rows below are made up for the test; every expected figure was worked
out by hand from the cleaning and model rules.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loomledger.operators import cleaning, quality, reports
from loomledger.plans import loading, publish
from loomledger.plans.etl import split_and_clean
from loomledger.plans.warehouse import Warehouse
from loomledger.session import work_dir
from loomledger.sources import reports as report_files, store

# Made-up report: header, 9 sales lines, a 2-line product summary, the stock header and 4 stock lines.
GOLDEN = """index,DATE,Months,CUSTOMER,Style,SKU,Size,PCS,RATE,GROSS AMT
0,06-05-21,Jun-21,Acme,AB1,AB1-KR-L,L,2.00,500.00,1000.00
1,06-05-21,Jun-21, Acme ,AB1,AB1-KR-L,l,9.00,500.00,4500.00
2,06-06-21,Jun-21,acme,AB1,,m,10.00,"1,000.00","9,000.00"
3,6-7-21,Jun-21,Bolt,CD2,CD2-KR-XS,Xs,100.00,500.00,50000.00
4,02-30-21,Feb-21,Bolt,CD2,CD2-KR-S,S,1.00,500.00,500.00
5,06-08-21,Jun-21,N/A,CD2,CD2-KR-S,S,1.00,500.00,500.00
6,08-01-21,Aug-21,Core,EF3,EF3-KR-FREE,Free,200.00,500.00,100000.00
7,08-02-21,Aug-21,Dune,,,,1.00,100.00,200.00
8,08-03-21,Aug-21,Dune,AB1,AB1-KR-L,L,abc,500.00,500.00
9,SKU,,,,,,,,
10,AB1,12,,,,,,,
11,CUSTOMER,DATE,Months,Style,SKU,PCS,RATE,GROSS AMT,Stock
12,Acme,06-05-21,Jun-21,AB1,AB1-KR-L,1.00,500.00,500.00,3.00
13,Acme,06-05-21,Jun-21,AB1,AB1-KR-L,1.00,500.00,500.00,50.00
14,Bolt,06-07-21,Jun-21,AB1,AB1-KR-L,1.00,500.00,500.00,2.00
15,Bolt,06-07-21,Jun-21,CD2,CD2-KR-XS,1.00,500.00,500.00,4.00"""
FILE = "landing/reports/2021/08/sales_stock_20210803_b000001.csv"


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(FILE, i, text) for i, text in enumerate(GOLDEN.split("\n"))]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


@pytest.fixture(scope="module")
def sections(lines):
    return split_and_clean(lines, keep_line=True)


@pytest.fixture(scope="module")
def warehouse(spark, sections):
    at = loading.load_time(dt.datetime(2021, 8, 4, 6, 0, 0))
    return Warehouse(*loading.load_full(work_dir(spark, "golden"), sections.clean, at).values())


def test_bounds(lines):
    b = report_files.section_boundaries(lines).collect()[0]
    assert (b.part1_end, b.part2_start, b.part2_end, b.part3_header, b.part3_start, b.total_lines) == (9, 10, 11, 12, 13, 17)


def test_extract_counts_and_binding(lines):
    sales = report_files.extract_sales(lines)
    stock = report_files.extract_stock(lines)
    assert sales.count() == 9 and stock.count() == 4
    first = stock.orderBy("line_no").first()
    assert (first.customer, first.date, first.sku, first.stock) == ("Acme", "06-05-21", "AB1-KR-L", "3.00")
    quoted = sales.where(F.col("line_no") == 3).first()
    assert (quoted.rate, quoted.gross_amt, quoted.sku) == ("1,000.00", "9,000.00", None)
    missing = sales.where(F.col("line_no") == 6).first()
    assert missing.customer is None


def test_clean_keeps_expected_rows(sections):
    kept_sales = sorted(r.line_no - 1 for r in sections.clean_sales.select("line_no").collect())
    kept_stock = sorted(r.line_no - 1 for r in sections.clean_stock.select("line_no").collect())
    assert kept_sales == [0, 2, 3, 6, 7, 8]
    assert kept_stock == [12, 14, 15]


def test_clean_values(sections):
    rows = {r.line_no - 1: r for r in sections.clean_sales.collect()}
    assert rows[2].sku == "AB1-KR-M" and rows[2].size == "M" and rows[2].customer_name == "acme"
    assert rows[3].size == "Xs" and rows[3].transaction_date == dt.date(2021, 6, 7)
    assert rows[7].sku is None and rows[7].size is None
    assert rows[8].quantity is None
    assert rows[6].size == "FREE" and rows[6].gross_amount == Decimal("100000")
    stock = {r.line_no - 1: r.stock for r in sections.clean_stock.collect()}
    assert stock == {12: 3, 14: 2, 15: 4}


def test_cleaning_metrics(sections):
    m = {r.section: r for r in cleaning.cleaning_metrics(sections.annotated_sales, sections.annotated_stock).collect()}
    s = m["sales"]
    assert (s.rows_in, s.invalid_dates, s.invalid_quantity, s.missing_sku, s.dropped_missing, s.duplicates, s.rows_out) == \
        (9, 1, 1, 2, 2, 1, 6)
    assert m["stock"].duplicates == 1 and m["stock"].rows_out == 3 and m["stock"].invalid_stock == 0
    rec = {r.section: r for r in cleaning.amount_reconciliation(sections.clean_sales, sections.clean_stock).collect()}
    assert (rec["sales"].rows, rec["sales"].mismatches) == (6, 2)


def test_rejected_rows_partition_the_extract(sections):
    rej = {(r.line_no - 1, r.reason) for r in cleaning.rejected_rows(sections.annotated_sales, sections.annotated_stock).collect()}
    assert rej == {(1, "duplicate"), (4, "missing_date"), (5, "missing_customer"), (13, "duplicate")}


def test_dimensions(warehouse):
    cust = {r.customer_name: r for r in warehouse.dim_customer.collect()}
    got = {n: (r.customer_key, r.total_revenue, r.customer_tier, r.days_since_last_purchase) for n, r in cust.items()}
    assert got == {"ACME": (1, Decimal("10000.00"), "Silver", 57), "BOLT": (2, Decimal("50000.00"), "Gold", 56),
                   "CORE": (3, Decimal("100000.00"), "Platinum", 1), "DUNE": (4, Decimal("200.00"), "Bronze", 0)}
    prod = {r.sku: (r.product_key, r.total_stock, r.stock_status) for r in warehouse.dim_product.collect()}
    assert prod == {"AB1-KR-L": (1, 5, "In Stock"), "AB1-KR-M": (2, 0, "Out of Stock"),
                    "CD2-KR-XS": (3, 4, "Low Stock"), "EF3-KR-FREE": (4, 0, "Out of Stock")}


def test_fact(warehouse):
    fact = {r.sale_id: r for r in warehouse.fact_sales.collect()}
    assert len(fact) == 5
    assert fact[2].discount_amount == Decimal("-1000.00")
    assert fact[5].discount_amount == Decimal("100.00") and fact[5].product_key is None


def test_reports(warehouse):
    months = {r.year_month: (r.total_revenue, r.mom_growth_pct) for r in warehouse.monthly_revenue.collect()}
    assert months == {"2021-06": (Decimal("60000.00"), None), "2021-08": (Decimal("100200.00"), Decimal("67.00"))}
    trend = {r.sale_date: r.moving_avg_7d_revenue for r in warehouse.daily_sales_trend.collect()}
    assert len(trend) == 334
    assert [trend[dt.date(2021, 6, d)] for d in (5, 6, 7)] == [Decimal("200.00"), Decimal("1666.67"), Decimal("8571.43")]
    sizes = {r.size: r.pct_of_revenue for r in warehouse.size_distribution.collect()}
    assert sizes == {"FREE": Decimal("62.42"), "XS": Decimal("31.21"), "M": Decimal("5.62"), "L": Decimal("0.62"),
                     "UNKNOWN": Decimal("0.12")}
    k = reports.sales_kpis(warehouse.fact_sales).first()
    assert (k.customers, k.total_units, k.total_revenue, k.avg_order_value) == \
        (4, Decimal("313.00"), Decimal("160200.00"), Decimal("32040.00"))


def test_checks(warehouse):
    suite = quality.quality_suite(warehouse.relation).collect()
    assert len(suite) == 62
    status = {(r.relation, r.column_name, r.check): r.status for r in suite}
    assert sum(1 for s in status.values() if s == "pass") == 60
    assert status[("stg_sales", "size", "accepted_values")] == "warn"
    assert status[("fact_sales", None, "gross_amount_valid")] == "fail"
    bad = quality.check_gross_amount(warehouse.fact_sales).collect()
    assert [r.sale_id for r in bad] == [5]


# Made-up file whose stock header lists its columns in another order than usual.
REORDERED = """index,DATE,Months,CUSTOMER,Style,SKU,Size,PCS,RATE,GROSS AMT
0,06-05-21,Jun-21,Acme,AB1,AB1-KR-L,L,2.00,500.00,1000.00
1,CUSTOMER,DATE,Months,SKU,Style,Stock,RATE,PCS,GROSS AMT,Stock
2,Acme,06-05-21,Jun-21,AB1-KR-L,AB1,7,500.00,1.00,500.00,"1,234\""""


def test_stock_columns_bind_by_the_file_header(spark):
    rows = [("landing/reports/x.csv", i, t) for i, t in enumerate(REORDERED.split("\n"))]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    r = report_files.extract_stock(lines).first()
    assert (r.customer, r.date, r.sku, r.style, r.pcs, r.rate, r.gross_amt) == \
        ("Acme", "06-05-21", "AB1-KR-L", "AB1", "1.00", "500.00", "500.00")
    assert r.stock == "7"


def test_file_without_stock_header_fails(spark):
    rows = [("landing/reports/y.csv", 0, "index,DATE,Months,CUSTOMER,Style,SKU,Size,PCS,RATE,GROSS AMT"),
            ("landing/reports/y.csv", 1, "0,06-05-21,Jun-21,Acme,AB1,AB1-KR-L,L,2.00,500.00,1000.00")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    with pytest.raises(Exception, match="no stock header"):
        report_files.section_boundaries(lines).collect()


def _built(spark, text: str) -> tuple[Warehouse, str]:
    rows = [(FILE, i, t) for i, t in enumerate(text.split("\n"))]
    sections = split_and_clean(spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    root = work_dir(spark, "golden-export")
    at = loading.load_time(dt.datetime(2021, 8, 4, 6, 0, 0))
    return Warehouse(*loading.load_full(root, sections.clean, at).values()), root


def test_failed_check_blocks_the_export(spark):
    w, root = _built(spark, GOLDEN)
    folder = work_dir(spark, "golden-csv")
    out = {r.relation: (r.rows, r.status) for r in publish.quality_gated_export(w, root, folder).collect()}
    assert len(out) == 9 and {s for _n, s in out.values()} == {"blocked"}
    assert out["fact_sales"][0] == 5
    assert store.latest(spark, root).read("fact_sales").count() == 5


def test_clean_warehouse_exports_every_relation(spark):
    text = "\n".join(line for line in GOLDEN.split("\n") if not line.startswith("7,"))
    w, root = _built(spark, text)
    folder = work_dir(spark, "golden-csv")
    out = {r.relation: (r.rows, r.status) for r in publish.quality_gated_export(w, root, folder).collect()}
    assert {s for _n, s in out.values()} == {"exported"}
    assert spark.read.options(header="true").csv(f"{folder}/fact_sales").count() == out["fact_sales"][0] == 4


def test_layers_are_readable_by_name(spark):
    w, root = _built(spark, GOLDEN)
    out = {r.relation: (r.layer, r.kind, r.rows) for r in publish.materialize_layers(w, root).collect()}
    assert len(out) == 11
    assert {n for n, (_l, k, _r) in out.items() if k == "view"} == {
        "stg_sales", "stg_stock", "monthly_revenue", "top_products", "customer_segments", "size_distribution",
        "daily_sales_trend"}
    assert out["fact_sales"] == ("marts", "table", 5) and out["dim_date"][2] == 7670
    assert spark.table("monthly_revenue").count() == out["monthly_revenue"][2] == 2
