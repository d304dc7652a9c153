"""Merged loads, rows taken back out, and marts refreshed month by month, against brute force and full rebuilds."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from loomledger.operators import marts
from loomledger.plans import corrections, loading, monthly, publish
from loomledger.plans.etl import load_reports, split_and_clean
from loomledger.plans.warehouse import REPORT_NAMES, Warehouse, open_warehouse
from loomledger.session import work_dir
from loomledger.sources import reports, store
from loomledger.sources.tables import read_table


@pytest.fixture(scope="module")
def clean(spark, small_dir):
    return split_and_clean(read_table(spark, small_dir, "report_lines")).clean


@pytest.fixture
def root(spark, small_dir):
    folder = work_dir(spark, "warehouse")
    store.latest(spark, folder).commit({name: [store.write(read_table(spark, small_dir, name), folder, name)] for name in loading.RAW_SCHEMAS})
    return folder


def _rows(df, without: tuple[str, ...] = ()) -> list[tuple]:
    return sorted((tuple(r) for r in df.drop(*without).collect()), key=repr)


def test_merge_adds_what_the_tables_lack_and_only_once(spark, root, clean):
    for table, key in loading.BUSINESS_KEYS.items():
        # A row that the cleaned ones repeat, with NULL in its key: it must not be added again.
        known = clean[table].where(F.col("sku").isNull()).limit(1)
        loading.append_rows(store.latest(spark, root), {table: known}, loading.load_time())
    before = {table: loading.read_raw(store.latest(spark, root), table) for table in clean}
    added = loading.merge_load(root, clean, loading.load_time())
    for table, key in loading.BUSINESS_KEYS.items():
        held = {tuple(r) for r in before[table].select(*key).collect()}
        want = [r for r in clean[table].orderBy("file_name", "line_no").collect() if tuple(r[k] for k in key) not in held]
        got = added[table].orderBy("id").collect()
        assert [tuple(r[k] for k in key) for r in got] == [tuple(r[k] for k in key) for r in want]
        last, mark = before[table].agg(F.max("id"), F.max("transaction_date")).first()
        assert [r.id for r in got] == list(range(last + 1, last + 1 + len(want)))
        assert all(r.late == (r.transaction_date <= mark) for r in got) and any(r.late for r in got)
    assert all(rows.isEmpty() for rows in loading.merge_load(root, clean, loading.load_time()).values())


def test_a_failed_merge_changes_neither_table(spark, root, clean):
    before = store.latest(spark, root)
    broken = clean[loading.STOCK].withColumn("quantity", F.lit(10).cast("decimal(18,6)") * 10_000_000)
    with pytest.raises(Exception, match="does not fit"):
        loading.merge_load(root, {**clean, loading.STOCK: broken}, loading.load_time())
    assert store.latest(spark, root).tables == before.tables


def test_reloaded_rows_equal_brute_force(spark, root):
    version = store.latest(spark, root)
    groups = defaultdict(list)
    for table in loading.RAW_SCHEMAS:
        for r in loading.read_raw(version, table).collect():
            texts = (r.customer_name, r.style, r.sku, r.size if table == loading.SALES else None)
            what = (table, r.transaction_date, r.quantity, r.unit_price, r.gross_amount, *(t and t.upper().strip(" ") for t in texts))
            if r.loaded_at:
                groups[what].append((r.loaded_at.date(), r.id))
    want = {(what[0], i, min(rows)[1]) for what, rows in groups.items() for day, i in rows if day > min(rows)[0]}
    removed = corrections.remove_reloaded_rows(spark, root)
    assert {(r.table_name, r.id, r.first_id) for r in removed.collect()} == want and want
    after = store.latest(spark, root)
    for table in loading.RAW_SCHEMAS:
        kept, taken = loading.read_raw(after, table), after.read(corrections.RELOADED + table).drop("first_id")
        assert _rows(kept.unionByName(taken)) == _rows(loading.read_raw(version, table))
    assert corrections.remove_reloaded_rows(spark, root).isEmpty()


def _assert_like_full_rebuild(spark, root):
    version = store.latest(spark, root)
    now = open_warehouse(version)
    fresh = Warehouse(*(loading.read_raw(version, table) for table in loading.RAW_SCHEMAS), match_style=True)
    keys = ("customer_key", "product_key", "sale_id")
    for name in ("dim_date", "dim_customer", "dim_product", "fact_sales", *REPORT_NAMES):
        assert _rows(now.relation(name), keys) == _rows(fresh.relation(name), keys), name
    fact = now.fact_sales
    assert fact.count() == fact.select("sale_id").distinct().count() == now.stg_sales.count()
    joined = fact.join(now.dim_product.select("product_key", F.col("sku").alias("of")), "product_key")
    assert joined.where("sku <> of").isEmpty() and joined.count() == fact.where("sku is not null").count()


def test_refresh_writes_changed_months_and_equals_a_full_rebuild(spark, root, clean):
    monthly.refresh(spark, root)
    _assert_like_full_rebuild(spark, root)
    before = store.latest(spark, root)
    old_keys = before.read("dim_product").select("product_key", "sku", "style", "size")
    loading.merge_load(root, clean, loading.load_time())
    months = {r.month_key: r for r in monthly.refresh_changed_months(spark, root).collect()}
    changed = {m for m, r in months.items() if r.changed}
    after = store.latest(spark, root)
    new_files = {f.rpartition("=")[2] for f in set(after.folders("fact_sales")) - set(before.folders("fact_sales"))}
    assert new_files == changed and 0 < len(changed) < len(months)
    assert before.read("fact_sales").count() == sum(r.rows_before for r in months.values())
    _assert_like_full_rebuild(spark, root)
    assert old_keys.exceptAll(after.read("dim_product").select(*old_keys.columns)).isEmpty()
    assert not any(r.changed for r in monthly.refresh_changed_months(spark, root).collect())
    assert store.latest(spark, root).tables == after.tables


def test_an_undone_load_can_be_put_back(spark, root):
    before = store.latest(spark, root)
    months = corrections.undo_load(spark, root).collect()
    assert any(r.rows_after < r.rows_before for r in months)
    _assert_like_full_rebuild(spark, root)
    after = store.latest(spark, root)
    for table in loading.RAW_SCHEMAS:
        taken = after.read(corrections.UNDONE + table)
        assert taken.select(F.to_date("loaded_at")).distinct().count() <= 1
        assert _rows(loading.read_raw(after, table).unionByName(taken)) == _rows(loading.read_raw(before, table))


def test_views_show_the_marts_of_the_last_write(spark, root, monkeypatch):
    raw = [loading.read_raw(store.latest(spark, root), table) for table in loading.RAW_SCHEMAS]
    publish.publish(Warehouse(*raw), root)
    old = spark.table("monthly_revenue").count()
    fewer = raw[0].where("month(transaction_date) <> 8")
    publish.publish(Warehouse(fewer, raw[1]), root)
    assert spark.table("monthly_revenue").count() == old - 1
    assert spark.table("stg_sales").count() < raw[0].count()
    rows = spark.table("fact_sales").count()
    monkeypatch.setattr(marts, "fact_sales", lambda lines: lines.withColumn("sale_id", F.raise_error(F.lit("disk full"))))
    with pytest.raises(Exception, match="disk full"):
        publish.publish(Warehouse(*raw), root)
    assert store.latest(spark, root).read("fact_sales").count() == spark.table("fact_sales").count() == rows


def _folder(tmp_path, text: bytes) -> str:
    target = tmp_path / "2022 01" / "a+b.csv"
    target.parent.mkdir(parents=True)
    target.write_bytes(text)
    return str(tmp_path)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_line_numbers_do_not_depend_on_splits(spark, tmp_path, end):
    lines = [f"{i},é{'x' * (i % 37)}" if i % 11 else "" for i in range(500)]
    folder = _folder(tmp_path, end.join(lines).encode())
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("97b", "1k", usual):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            got = sorted(tuple(r) for r in reports.read_report_folder(spark, folder).collect())
            assert got == [("2022 01/a+b.csv", i, line) for i, line in enumerate(lines)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)


def test_stock_columns_follow_each_header(spark, tmp_path):
    # Made-up reports: one header is reordered, lacks the rate and has a column of its own.
    sales = "index,DATE,Months,CUSTOMER,Style,SKU,Size,PCS,RATE,GROSS AMT\n0,01-05-22,Jan-22,A,S,S-KR-M,M,1,2,2\n"
    (tmp_path / "a.csv").write_text(sales + "1,CUSTOMER,DATE,Months,Style,SKU,PCS,RATE,GROSS AMT,Stock\n2,A,01-05-22,Jan-22,S,S-KR-M,1,2,2,7\n")
    (tmp_path / "b.csv").write_text(sales + "1,CUSTOMER,DATE,SKU,Colour,Style,Months,PCS,GROSS AMT,Stock\r\n2,B,01-05-22,T-KR-M,red,T,Jan-22,1,2,8")
    root = work_dir(spark, "warehouse")
    stock = load_reports(spark, str(tmp_path), root)[loading.STOCK].orderBy("id").collect()
    assert [(r.id, r.customer_name, r.style, r.sku, r.unit_price, r.stock) for r in stock] == [
        (1, "A", "S", "S-KR-M", 2, 7), (2, "B", "T", "T-KR-M", None, 8)]
    (tmp_path / "c.csv").write_text(sales)
    with pytest.raises(Exception, match="no stock header"):
        load_reports(spark, str(tmp_path), root)
    assert loading.read_raw(store.latest(spark, root), loading.STOCK).count() == 2


def test_amount_mismatches_are_reported(spark, small_dir, caplog):
    sections = split_and_clean(read_table(spark, small_dir, "report_lines"))
    with caplog.at_level("INFO"):
        rows = sections.clean_sales.collect()
    wrong = sum(1 for r in rows if None not in (r.gross_amount, r.quantity, r.unit_price) and abs(r.gross_amount - r.quantity * r.unit_price) > 1)
    assert sections.counts["sales"]["mismatches"] == wrong > 0
    assert f"{wrong} of {len(rows)} cleaned rows differ" in caplog.text


def test_sales_behind_a_stray_line_are_loaded_once(spark, root):
    # A report made up for the test: a note ends its sales early, and one of the lost lines repeats a sale before it.
    def sale(day: int, customer: str) -> str:
        return f"1,01-{day:02}-22,Jan-22,{customer},ST1,ST1-KR-M,M,2,10.00,20.00"

    text = ["index,DATE,Months,CUSTOMER,Style,SKU,Size,PCS,RATE,GROSS AMT", sale(1, "ANN LEE"), "x,see next page,,,,,,,,", sale(1, "ANN LEE"),
            sale(2, "BO RAY"), sale(2, "BO RAY"), ",ST1,,,,,,,,", sale(3, "CY DOE"),
            "index,CUSTOMER,DATE,Months,Style,SKU,PCS,RATE,GROSS AMT,Stock", "1,ANN LEE,01-01-22,Jan-22,ST1,ST1-KR-M,1,10.00,10.00,5"]
    lines = spark.createDataFrame([("made-up.csv", i, line) for i, line in enumerate(text)], "file_name string, line_no long, line string")
    before = loading.read_raw(store.latest(spark, root))
    last = before.agg(F.max("id")).first()[0]
    found = corrections.recover_discarded_sales(root, lines, loading.load_time()).orderBy("id").collect()
    assert [(r.line_no, r.id, r.customer_name) for r in found] == [(4, last + 1, "BO RAY"), (7, last + 2, "CY DOE")]
    after = loading.read_raw(store.latest(spark, root))
    assert after.count() == before.count() + 2
    assert corrections.recover_discarded_sales(root, lines, loading.load_time()).isEmpty()


def test_recovered_sales_of_the_reports_are_those_discarded(spark, small_dir, root):
    lines = read_table(spark, small_dir, "report_lines")
    lost = reports.section_discards(lines).where("sales_like_lines > 0")
    found = corrections.recover_discarded_sales(root, lines, loading.load_time())
    assert found.join(lost, "file_name", "left_anti").isEmpty()
    assert found.count() <= (lost.agg(F.sum("sales_like_lines")).first()[0] or 0)
