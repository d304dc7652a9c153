"""Customer merging and scores, stock cover and the demand forecast."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from loomledger.operators import baskets, customers, purchasing
from loomledger.plans import history, jobs
from loomledger.session import work_dir
from tests.conftest import assert_same_rows


def test_names_that_differ_in_white_space_are_one_customer(spark):
    # Names made up for the test.
    rows = [("ANN LEE", Decimal(60000)), ("ANN \tLEE", Decimal(50000)), ("ANN\u00a0 LEE\u3000", None), ("ANNLEE", None)]
    got = {r.customer_name: r for r in customers.customer_master(
        spark.createDataFrame(rows, "customer_name string, gross_amount decimal(12,2)")).collect()}
    assert set(got) == {"ANN LEE", "ANNLEE"}
    assert (got["ANN LEE"].staged_names, got["ANN LEE"].total_line_items, got["ANN LEE"].customer_tier) == (3, 3, "Platinum")
    assert got["ANNLEE"].total_revenue is None and got["ANNLEE"].customer_tier == "Bronze"


def test_merging_keeps_lines_and_revenue(spark, small_dir):
    totals = jobs.customer_master(spark, small_dir).agg(F.sum("total_line_items"), F.sum("total_revenue")).first()
    assert tuple(totals) == tuple(jobs.stg_sales(spark, small_dir).agg(F.count("*"), F.sum("gross_amount")).first())


def test_forecast_beats_repeating_the_last_week(spark, small_dir):
    sales = jobs.stg_sales(spark, small_dir).where("style is not null").select("style", "transaction_date", "quantity").collect()
    latest = max(s.transaction_date for s in sales)
    units: dict[tuple[str, int], Decimal] = defaultdict(Decimal)
    for s in sales:
        units[s.style, -((latest - s.transaction_date).days // 7)] += s.quantity
    rows = jobs.demand_forecast(spark, small_dir).collect()
    assert {(r.style, r.week) for r in rows} == {(style, w) for style, week in units if week < -3 for w in range(-3, 5)}
    assert all(r.predicted_units >= 0 and r.week_start == latest + dt.timedelta(7 * r.week - 6) for r in rows)
    assert all(r.actual_units == (units.get((r.style, r.week), 0) if r.week <= 0 else None) for r in rows)
    tested = [r for r in rows if r.week <= 0]
    own = sum(abs(r.predicted_units - float(r.actual_units)) for r in tested)
    assert own <= sum(abs(float(units.get((r.style, -4), 0) - r.actual_units)) for r in tested)


def test_reports_of_no_sales_are_empty(spark, small_dir):
    sales, stock = jobs.stg_sales(spark, small_dir).limit(0), jobs.stg_stock(spark, small_dir).limit(0)
    for report in (customers.customer_master(sales), customers.customer_rfm(sales), purchasing.stock_cover(sales, stock),
                   purchasing.demand_forecast(sales), purchasing.reorder_plan(sales, stock), customers.customer_cohorts(sales),
                   baskets.bought_together(sales), history.add_loads(work_dir(spark, "warehouse"), sales)):
        assert report.count() == 0


def test_orders_cover_the_forecast(spark, small_dir):
    plan = jobs.reorder_plan(spark, small_dir).collect()
    demand = jobs.demand_forecast(spark, small_dir).where("week > 0").agg(F.sum("predicted_units")).first()[0]
    # Every style with a forecast has a SKU in these rows, or its demand is left out.
    styles = jobs.stg_sales(spark, small_dir).where("style is not null and sku is not null").select("style").distinct()
    covered = jobs.demand_forecast(spark, small_dir).where("week > 0").join(styles, "style").agg(F.sum("predicted_units")).first()[0]
    assert abs(sum(r.predicted_units for r in plan) - covered) < 1e-6 * demand and len({r.sku for r in plan}) == len(plan)
    assert all(0 <= r.order_units and r.order_units - 1 < max(r.predicted_units - r.total_stock, 0) <= r.order_units for r in plan)


def test_tier_history_is_the_same_load_by_load(spark, small_dir):
    sales, root = jobs.stg_sales(spark, small_dir), work_dir(spark, "warehouse")
    days = [r[0] for r in sales.select(F.to_date("loaded_at").alias("day")).where("day is not null").distinct().orderBy("day").collect()]
    for day in [*days[:1], days[len(days) // 2], days[-1]]:
        by_load = history.add_loads(root, sales.where(F.to_date("loaded_at") <= F.lit(day)))
    assert_same_rows(by_load, history.CUSTOMER_TIER_HISTORY_SQL, small_dir)
    assert_same_rows(history.add_loads(root, sales), history.CUSTOMER_TIER_HISTORY_SQL, small_dir)


def test_a_customer_can_return_to_a_tier(spark):
    # Loads made up for the test: revenue rises to Silver, falls by a correction and rises again.
    loads = [("ANN LEE", amount and Decimal(amount), dt.datetime(2022, 1, day)) for day, amount in
             ((1, None), (2, 12000), (3, -5000), (4, 100), (5, 9000))]
    rows = spark.createDataFrame(loads, "customer_name string, gross_amount decimal(12,2), loaded_at timestamp_ntz")
    root = work_dir(spark, "warehouse")
    for day in range(1, 6):
        got = history.add_loads(root, rows.where(F.to_date("loaded_at") == F.lit(dt.date(2022, 1, day))))
    want = [("Bronze", 1, 2, None), ("Silver", 2, 3, 12000), ("Bronze", 3, 5, 7000), ("Silver", 5, None, 16100)]
    assert [(r.customer_tier, r.valid_from.day, r.valid_to and r.valid_to.day, r.total_revenue)
            for r in got.orderBy("valid_from").collect()] == want
