"""Numbering, loads, restarts, streams, check firing and plan shape."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from loomledger.operators import cleaning, marts, quality, staging
from loomledger.operators.marts import stock_by_sku
from loomledger.operators.ordering import dense_rank_by, number_rows
from loomledger.plans import jobs, loading, publish
from loomledger.plans.etl import split_and_clean
from loomledger.plans.warehouse import Warehouse
from loomledger.session import work_dir
from loomledger.sources import reports as report_files
from loomledger.sources import store
from loomledger.sources.tables import read_table
from loomledger.streaming.aggregates import (monthly_revenue_result, start_monthly_revenue, start_stock_levels,
                                             stock_levels_result)


def test_number_rows_equals_sorted_enumeration(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["b", "a", None, "c"]), rnd.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v int, id int").repartition(7)
    got = {r.id: r.n for r in number_rows(df, [F.col("k").asc_nulls_last(), F.col("v").desc(), F.col("id").asc()], "n").collect()}
    order = sorted(rows, key=lambda r: (r[0] is None, r[0] or "", -r[1], r[2]))
    assert got == {r[2]: i + 1 for i, r in enumerate(order)}


def test_dense_rank_with_nulls_and_ties(spark):
    rows = [(1, 10), (2, None), (3, 10), (4, 5), (5, None), (6, 7)]
    df = spark.createDataFrame(rows, "id int, v int")
    got = {r.id: r.rk for r in dense_rank_by(df, "v", "rk").collect()}
    assert got == {2: 1, 5: 1, 1: 2, 3: 2, 6: 3, 4: 4}


def test_clean_does_not_depend_on_partitioning(spark, small_dir):
    lines = read_table(spark, small_dir, "report_lines")
    one = sorted(tuple(r) for r in split_and_clean(lines.repartition(1)).clean_sales.collect())
    many = sorted(tuple(r) for r in split_and_clean(lines.repartition(13, "line_no")).clean_sales.collect())
    assert one == many


def _seeded(spark, folder) -> str:
    root = work_dir(spark, "test-warehouse")
    store.latest(spark, root).commit({name: [store.write(read_table(spark, folder, name), root, name)] for name in loading.RAW_SCHEMAS})
    return root


def test_incremental_load_is_idempotent(spark, small_dir):
    root = _seeded(spark, small_dir)
    clean = {loading.SALES: split_and_clean(read_table(spark, small_dir, "report_lines")).clean_sales}
    raw = loading.read_raw(store.latest(spark, root))
    mark = raw.agg(F.max("transaction_date")).first()[0]
    max_id = raw.agg(F.max("id")).first()[0]
    first = loading.load_incremental(root, clean, loading.load_time())[loading.SALES]
    expected = clean[loading.SALES].where(F.col("transaction_date") > F.lit(mark)).count()
    assert first.count() == expected > 0
    assert first.agg(F.min("id"), F.max("id")).first()[:] == (max_id + 1, max_id + expected)
    again = loading.load_incremental(root, clean, loading.load_time())[loading.SALES]
    assert again.count() == 0
    assert loading.read_raw(store.latest(spark, root)).count() == raw.count() + expected


def test_uncommitted_append_is_ignored(spark, small_dir):
    root = _seeded(spark, small_dir)
    before = loading.read_raw(store.latest(spark, root)).count()
    store.write(read_table(spark, small_dir, "sales_transactions").limit(10), root, loading.SALES)
    assert loading.read_raw(store.latest(spark, root)).count() == before


def _land(groups, landing):
    for i, df in enumerate(groups):
        df.coalesce(1).write.parquet(f"{landing}/{i:06d}")


def test_stock_stream_equals_batch(spark, small_dir):
    root = work_dir(spark, "test-stream")
    raw = read_table(spark, small_dir, "stock_inventory")
    stamps = [r[0] for r in raw.select("loaded_at").distinct().orderBy("loaded_at").collect()]
    groups = [raw.where(F.col("loaded_at").eqNullSafe(F.lit(s))) for s in stamps]
    _land(groups[: len(groups) // 2], f"{root}/landing")
    start_stock_levels(spark, f"{root}/landing", f"{root}/sink", f"{root}/ckpt", files_per_trigger=3).awaitTermination()
    for i, df in enumerate(groups[len(groups) // 2:], len(groups) // 2):
        df.coalesce(1).write.parquet(f"{root}/landing/{i:06d}")
    start_stock_levels(spark, f"{root}/landing", f"{root}/sink", f"{root}/ckpt", files_per_trigger=3).awaitTermination()
    got = sorted(tuple(r) for r in stock_levels_result(spark, f"{root}/sink").collect())
    want = sorted(tuple(r) for r in stock_by_sku(staging.stg_stock(raw)).collect())
    assert got == want


def test_monthly_stream_equals_batch(spark, small_dir):
    root = work_dir(spark, "test-stream")
    raw = read_table(spark, small_dir, "sales_transactions")
    stamps = [r[0] for r in raw.select("loaded_at").distinct().orderBy("loaded_at").collect()]
    _land([raw.where(F.col("loaded_at").eqNullSafe(F.lit(s))) for s in stamps], f"{root}/landing")
    start_monthly_revenue(spark, f"{root}/landing", f"{root}/sink", f"{root}/ckpt", files_per_trigger=4).awaitTermination()
    got = sorted(tuple(r) for r in monthly_revenue_result(spark, f"{root}/sink").collect())
    stg = staging.stg_sales(raw)
    want = sorted(tuple(r) for r in stg.groupBy("month_key").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("decimal(20,2)"),
        F.sum("gross_amount").cast("decimal(20,2)"), F.count_distinct("customer_name")).collect())
    assert got == want


def test_a_backlog_is_read_by_size(spark, small_dir):
    root = work_dir(spark, "test-stream")
    raw = read_table(spark, small_dir, "stock_inventory")
    _land([raw.where(F.col("id") % 5 == i) for i in range(5)], f"{root}/landing")
    start_stock_levels(spark, f"{root}/landing", f"{root}/sink", f"{root}/ckpt", bytes_per_trigger=1 << 30).awaitTermination()
    assert len(store.folder_names(spark, f"{root}/sink")) == 1
    got = sorted(tuple(r) for r in stock_levels_result(spark, f"{root}/sink").collect())
    assert got == sorted(tuple(r) for r in stock_by_sku(staging.stg_stock(raw)).collect())


def test_checks_fire_on_defects(spark, small_dir):
    sales = read_table(spark, small_dir, "sales_transactions")
    dup = sales.unionByName(sales.limit(3))
    w = Warehouse(dup, read_table(spark, small_dir, "stock_inventory"))
    uniq = quality.check_unique(w.relation).where(F.col("relation") == "sales_transactions").count()
    assert uniq == 3
    w2 = Warehouse(sales, read_table(spark, small_dir, "stock_inventory"))
    w2.replace("fact_sales", w2.fact_sales)
    w2.replace("dim_customer", w2.dim_customer.where(F.col("customer_key") > 1))
    orphans = quality.check_relationships(w2.relation).where(F.col("column_name") == "customer_key")
    assert orphans.count() > 0
    bad_tier = w2.dim_customer.withColumn("customer_tier", F.lit("gold"))
    w2.replace("dim_customer", bad_tier)
    acc = quality.check_accepted_values(w2.relation).where(F.col("column_name") == "customer_tier").collect()
    assert [(r.value, r.occurrences) for r in acc] == [("gold", bad_tier.count())]


def test_missing_values_are_counted_per_column(spark, small_dir):
    w = Warehouse(read_table(spark, small_dir, "sales_transactions"), read_table(spark, small_dir, "stock_inventory"))
    w.replace("stg_sales", w.stg_sales.withColumn("quantity", F.when(F.col("raw_id") > 7, F.col("quantity"))))
    w.replace("monthly_revenue", w.monthly_revenue.withColumn("total_revenue", F.lit(None).cast("decimal(14,2)")))
    gaps = {(r.relation, r.column_name): r.failures for r in quality.check_not_null(w.relation).where("failures > 0").collect()}
    assert gaps[("stg_sales", "quantity")] == w.stg_sales.where("raw_id <= 7").count() > 0
    assert gaps[("monthly_revenue", "total_revenue")] == w.monthly_revenue.count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm(spark, small_dir):
    for job in (jobs.clean_sales, jobs.fact_sales, jobs.monthly_revenue, jobs.quality_suite):
        plan = _plan(job(spark, small_dir))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_fact_is_not_funnelled_through_one_partition(spark, small_dir):
    fact = jobs.fact_sales(spark, small_dir)
    assert "SinglePartition" not in _plan(fact)
    assert fact.rdd.getNumPartitions() >= 1


def test_scan_prunes_columns(spark, small_dir):
    df = read_table(spark, small_dir, "sales_transactions").select("id", "transaction_date").where(
        F.col("transaction_date") > F.lit("2021-12-01").cast("date"))
    plan = _plan(df)
    assert "ReadSchema: struct<id:bigint,transaction_date:date>" in plan
    assert "PushedFilters" in plan


def test_full_load_fails_on_overflow_and_keeps_old_table(spark, small_dir):
    root = work_dir(spark, "test-warehouse")
    clean = split_and_clean(read_table(spark, small_dir, "report_lines")).clean_sales
    assert loading.load_full(root, {loading.SALES: clean}, loading.load_time())[loading.SALES].count() == clean.count()
    too_big = clean.withColumn("quantity", F.when(F.col("line_no") == F.lit(5), F.lit(123456789).cast("decimal(18,6)"))
                               .otherwise(F.col("quantity")))
    with pytest.raises(Exception):
        loading.load_full(root, {loading.SALES: too_big}, loading.load_time())
    assert loading.read_raw(store.latest(spark, root)).count() == clean.count()


def test_full_run_logs_its_steps(spark, small_dir):
    events = jobs.etl_audit_log(spark, small_dir).orderBy("started_at", "step").collect()
    assert [(e.step, e.status) for e in sorted(events, key=lambda e: (e.started_at, e.status != "started"))] == [
        ("extract", "started"), ("extract", "success"), ("transform", "started"), ("transform", "success"),
        ("load", "started"), ("load", "success"), ("pipeline", "success")]
    assert len({e.run_id for e in events}) == 1
    assert re.fullmatch(r"run_\d{8}_\d{6}_[0-9a-f]{6}", events[0].run_id)
    for e in events:
        if e.status == "started":
            assert e.rows_processed is None and e.completed_at is None
        else:
            assert e.completed_at == e.started_at
    by_step = {(e.step, e.status): e for e in events}
    load = by_step[("load", "success")]
    assert re.fullmatch(r"Sales: \d+ rows, Stock: \d+ rows", load.details)
    sales, stock = (int(x) for x in re.findall(r"\d+", load.details))
    assert load.rows_processed == sales + stock == by_step[("pipeline", "success")].rows_processed
    assert re.fullmatch(r"Pipeline completed in \d+\.\ds", by_step[("pipeline", "success")].details)


def test_numbered_rows_are_read_where_they_are_stored(spark):
    numbered = number_rows(spark.range(1000).toDF("value"), [F.col("value").desc()], "place")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the rows were too many to broadcast
    try:
        plan = _plan(numbered)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning" not in plan and "Sort" not in plan
    assert numbered.where("value + place != 1000").count() == 0


def test_repeated_values_are_sought_in_tasks_of_bounded_size(spark):
    ids = spark.range(1000).union(spark.range(7, 8))
    found = quality.check_unique(lambda _name: ids, (("sales_transactions", "id"),), rows_per_task=100)
    assert [tuple(r) for r in found.collect()] == [("sales_transactions", "id", "7", 2)]
    assert found.rdd.getNumPartitions() == 11


def test_relationship_checks_join_dimensions_as_they_are(spark, small_dir):
    w = Warehouse(read_table(spark, small_dir, "sales_transactions"), read_table(spark, small_dir, "stock_inventory"))
    plan = quality.check_relationships(w.relation)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LeftAnti") == 3 and "Aggregate" not in plan


@pytest.mark.parametrize("use", [lambda w, folder: publish.export_all(w, folder), lambda w, _: w.store_reports().fact_sales])
def test_reports_share_the_joins_of_the_fact(spark, small_dir, use):
    joins = []

    class Counted(Warehouse):
        def _fact_lines(self):
            joins.append(1)
            return super()._fact_lines()

    use(Counted(read_table(spark, small_dir, "sales_transactions"), read_table(spark, small_dir, "stock_inventory")), work_dir(spark, "exports"))
    assert len(joins) == 1


def test_keep_first_equals_python_brute_force(spark, small_dir):
    labelled = report_files.labelled_lines(read_table(spark, small_dir, "report_lines"))
    for typed, key in ((cleaning.typed_sales(report_files.sales_rows(labelled)), cleaning.SALES_KEY),
                       (cleaning.typed_stock(report_files.stock_rows(labelled)), cleaning.STOCK_KEY)):
        rows = typed.select("file_name", "line_no", *key).collect()
        first = {}
        for r in rows:
            if r.transaction_date is None or r.customer_name is None:
                continue
            k = tuple(r[c] for c in key)
            pos = (r.file_name, r.line_no)
            first[k] = min(first.get(k, pos), pos)
        kept = cleaning.annotate(typed, key).where(F.col("reason").isNull()).select("file_name", "line_no").collect()
        assert sorted((r.file_name, r.line_no) for r in kept) == sorted(first.values())


def test_no_filter_parses_lines(spark, small_dir):
    labelled = report_files.labelled_lines(read_table(spark, small_dir, "report_lines"))
    for typed, key in ((cleaning.typed_sales(report_files.sales_rows(labelled)), cleaning.SALES_KEY),
                       (cleaning.typed_stock(report_files.stock_rows(labelled)), cleaning.STOCK_KEY)):
        plan = cleaning.annotate(typed, key)._jdf.queryExecution().optimizedPlan().toString()
        assert "from_csv" in plan
        assert not [node for node in plan.splitlines() if "Filter" in node and "from_csv" in node]


def test_late_rows_equal_python_brute_force(spark, small_dir):
    jobs_rows = jobs.late_rows_below_mark(spark, small_dir).collect()
    sections = split_and_clean(read_table(spark, small_dir, "report_lines"))
    marks = {r.table_name: r.high_water_mark for r in jobs.high_water_mark(spark, small_dir).collect()}
    want = set()
    for section, df, table in (("sales", sections.clean_sales, "sales_transactions"),
                               ("stock", sections.clean_stock, "stock_inventory")):
        for r in df.select("file_name", "line_no", "transaction_date").collect():
            if r.transaction_date <= marks[table]:
                want.add((r.file_name, r.line_no, section, (marks[table] - r.transaction_date).days))
    assert {(r.file_name, r.line_no, r.section, r.days_before_mark) for r in jobs_rows} == want


def test_sku_style_conflicts_explain_fact_duplication(spark, small_dir):
    w = Warehouse(read_table(spark, small_dir, "sales_transactions"), read_table(spark, small_dir, "stock_inventory"))
    conflicts = marts.sku_style_conflicts(w.stg_sales, w.dim_product)
    extra = conflicts.agg(F.sum("extra_fact_rows")).first()[0] or 0
    assert w.fact_sales.count() - w.stg_sales.count() == extra > 0
    by_style = marts.fact_lines(w.stg_sales, w.dim_date, w.dim_customer, w.products, match_style=True)
    assert by_style.count() == w.stg_sales.count()


def test_a_load_stores_only_the_cleaned_columns(spark):
    # A report made up for the test; each section has one row twice and one without a date.
    report = """index,DATE,Months,CUSTOMER,Style,SKU,Size,PCS,RATE,GROSS AMT
0,06-05-21,Jun-21,Acme,AB1,AB1-KR-L,L,2.00,500.00,1000.00
1,06-05-21,Jun-21,Acme,AB1,AB1-KR-L,L,3.00,500.00,1500.00
2,02-30-21,Feb-21,Acme,AB1,AB1-KR-L,L,1.00,500.00,500.00
3,CUSTOMER,DATE,Months,Style,SKU,PCS,RATE,GROSS AMT,Stock
4,Acme,06-05-21,Jun-21,AB1,AB1-KR-L,1.00,500.00,500.00,3.00
5,Acme,06-05-21,Jun-21,AB1,AB1-KR-L,1.00,500.00,500.00,9.00
6,Acme,02-30-21,Feb-21,AB1,AB1-KR-L,1.00,500.00,500.00,1.00"""
    lines = spark.createDataFrame([("a.csv", i, line) for i, line in enumerate(report.split("\n"))],
                                  "file_name string, line_no long, line string")
    lean, full = split_and_clean(lines), split_and_clean(lines)
    for section, columns in (("sales", cleaning.CLEAN_SALES_COLUMNS), ("stock", cleaning.CLEAN_STOCK_COLUMNS)):
        clean = getattr(lean, f"clean_{section}")
        stored = spark.read.parquet(*clean.inputFiles())
        assert set(stored.columns) == set(columns) - {"transaction_id"}
        getattr(full, f"annotated_{section}")
        assert sorted(map(str, clean.collect())) == sorted(map(str, getattr(full, f"clean_{section}").collect()))
        assert lean.counts[section] == full.counts[section] == {"extracted": 3, "kept": 1, "mismatches": 0}
