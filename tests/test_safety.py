"""Loads, exports and bindings under awkward input. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loomledger.functions.numbers import float_text
from loomledger.operators import marts, runlog
from loomledger.plans import loading, publish
from loomledger.plans.warehouse import StoredWarehouse
from loomledger.session import work_dir
from loomledger.sources import reports, store


def test_wide_stock_header_binds_every_column(spark):
    extra = ",".join(f'"X, {i}"' for i in range(40))
    blanks = "," * 39
    text = ["index,DATE,Months,CUSTOMER,Style,SKU,Size,PCS,RATE,GROSS AMT", "1,01-05-22,Jan-22,A,S,S-KR-M,M,1,2,2",
            f"2,CUSTOMER,DATE,{extra},Months,Style,SKU,PCS,RATE,GROSS AMT,Stock", f"3,A,01-05-22,{blanks},Jan-22,S,S-KR-M,1,2,2,7"]
    lines = spark.createDataFrame([("f", i, line) for i, line in enumerate(text)], "file_name string, line_no long, line string")
    row = reports.extract_stock(lines).first()
    assert (row.customer, row.sku, row.stock) == ("A", "S-KR-M", "7")


def _tables(spark, **rows: int) -> str:
    root = work_dir(spark, "warehouse")
    store.latest(spark, root).commit({name: [store.write(spark.range(n).toDF("id"), root, name)] for name, n in rows.items()})
    return root


def test_written_rows_count_only_once_committed(spark):
    root = _tables(spark, t=3)
    old = store.latest(spark, root)
    written = store.write(spark.range(5).toDF("id"), root, "t")
    assert store.latest(spark, root).read("t").count() == 3
    old.commit({"t": [written]})
    assert store.latest(spark, root).read("t").count() == 5
    assert old.read("t").count() == 3


def test_a_commit_after_another_one_changes_nothing(spark):
    root = _tables(spark, t=3)
    seen = store.latest(spark, root)
    seen.commit({"t": []})
    with pytest.raises(store.ChangedMeanwhile):
        seen.commit({"t": [store.write(spark.range(9).toDF("id"), root, "t")]})
    assert store.latest(spark, root).read("t", "id long").count() == 0


def test_a_failed_load_leaves_both_raw_tables(spark, monkeypatch):
    root = _tables(spark, sales_transactions=2, stock_inventory=2)

    def written(rows, start, stock):
        return rows.withColumn("id", F.raise_error(F.lit("too large")).cast("long")) if stock else rows

    monkeypatch.setattr(loading, "with_ids", written)
    monkeypatch.setattr(loading, "narrowed", lambda rows, at, stock: rows)
    with pytest.raises(Exception, match="too large"):
        loading.load_full(root, {table: spark.range(9).toDF("id") for table in loading.RAW_SCHEMAS}, F.lit(None))
    assert all(store.latest(spark, root).read(table).count() == 2 for table in loading.RAW_SCHEMAS)


def test_a_redone_batch_sees_what_others_added(spark):
    root = _tables(spark, t=1)
    for rows, label in ((2, "batch-1"), (4, "rows")):
        version = store.latest(spark, root)
        version.commit({"t": [*version.folders("t"), store.write(spark.range(rows).toDF("id"), root, "t", label)]})
    assert store.latest(spark, root).read("t", skip="batch-1").count() == 5


def test_sales_outside_the_calendar_are_counted(spark):
    days = [dt.date(1969, 3, 14), dt.date(2009, 12, 31), dt.date(2010, 1, 1), dt.date(2030, 12, 31), None]
    sales = spark.createDataFrame([(d,) for d in days], "transaction_date date")
    assert tuple(marts.sales_outside(sales).first()) == (2, days[0], days[1])


def test_unreadable_tables_are_reported_beside_the_others(spark):
    def read(name: str):
        if name == "stock_inventory":
            raise FileNotFoundError("no such table: " + "x" * 600)
        return spark.createDataFrame([], loading.RAW_SALES_SCHEMA)

    rows = {r.relation: r for r in publish.table_row_counts(StoredWarehouse(read).relation).collect()}
    assert rows["sales_transactions"].row_count == 0 and rows["dim_date"].row_count > 0
    assert rows["stock_inventory"].row_count is None and len(rows["stock_inventory"].error) > 600


def test_long_numbers_print_like_doubles(spark):
    texts = ["123456789012.123456", "2.000000", "0.250000", "1806.500000", "100.000000", "-7.100000", "0.000001"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(float_text(F.col("t").cast("decimal(18,6)")).alias("x"))
    assert [r.x for r in rows.collect()] == ["123456789012.12346", "2.0", "0.25", "1806.5", "100.0", "-7.1", "0.000001"]


def test_latest_snapshot_of_each_customer_counts(spark):
    rows = [(1, "A", "K", dt.date(2022, 1, 1), 50), (2, "A", "K", dt.date(2022, 2, 1), 3), (3, "A", "K", dt.date(2022, 2, 1), 9),
            (4, "B", "K", dt.date(2022, 1, 5), 4), (5, "B", "L", dt.date(2022, 1, 1), 8), (6, "B", "L", dt.date(2022, 1, 2), None)]
    staged = spark.createDataFrame(rows, "raw_id long, customer_name string, sku string, transaction_date date, stock_level int")
    got = {r.sku: tuple(r)[1:] for r in marts.latest_stock_by_sku(staged).collect()}
    assert got == {"K": (2, dt.date(2022, 2, 1), 7, "In Stock"), "L": (1, dt.date(2022, 1, 2), None, "Out of Stock")}


def test_rows_loaded_after_their_due_load_are_late(spark):
    loads = [dt.datetime(2022, m, 2, 5) for m in (2, 3, 4)]
    rows = [(dt.date(2022, 1, 9), loads[0]), (dt.date(2022, 1, 9), loads[1]), (dt.date(2022, 2, 9), loads[1]),
            (dt.date(2022, 1, 3), loads[2]), (dt.date(2022, 4, 1), loads[2]), (None, loads[2]), (dt.date(2022, 1, 1), None)]
    table = spark.createDataFrame(rows, "transaction_date date, loaded_at timestamp_ntz")
    got = [tuple(r)[2:] for r in runlog.load_lag({"t": table}).orderBy("load_date").collect()]
    assert got == [(1, 0, 0, 0), (2, 1, 1, 1), (3, 1, 2, 1)]
