"""Loading cleaned report rows into the raw sales and stock tables."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomledger.operators.cleaning import SALES_KEY, STOCK_KEY
from loomledger.operators.ordering import number_rows
from loomledger.sources import store

RAW_SALES_COLUMNS = ("id", "transaction_date", "month_year", "customer_name", "style", "sku", "size",
                     "quantity", "unit_price", "gross_amount", "loaded_at")
RAW_STOCK_COLUMNS = ("id", "transaction_date", "month_year", "customer_name", "style", "sku",
                     "quantity", "unit_price", "gross_amount", "stock", "loaded_at")
RAW_SALES_SCHEMA = ("id long, transaction_date date, month_year string, customer_name string, style string, "
                    "sku string, size string, quantity decimal(10,2), unit_price decimal(12,2), "
                    "gross_amount decimal(12,2), loaded_at timestamp_ntz")
RAW_STOCK_SCHEMA = ("id long, transaction_date date, month_year string, customer_name string, style string, "
                    "sku string, quantity decimal(10,2), unit_price decimal(12,2), gross_amount decimal(12,2), "
                    "stock int, loaded_at timestamp_ntz")

# Names of the two raw tables.
SALES, STOCK = "sales_transactions", "stock_inventory"
RAW_SCHEMAS = {SALES: RAW_SALES_SCHEMA, STOCK: RAW_STOCK_SCHEMA}
BUSINESS_KEYS = {SALES: SALES_KEY, STOCK: STOCK_KEY}


def load_time(now: dt.datetime | None = None) -> Column:
    """One load timestamp for a whole run, as a zone-less literal."""
    stamp = (now or dt.datetime.now()).strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(stamp).cast("timestamp_ntz")


def _narrow(name: str, precision: int) -> Column:
    """Round half away from zero to 2 places; a value that does not fit fails the job."""
    rounded = F.round(name, 2)
    limit = F.lit(10 ** (precision - 2)).cast("decimal(20,0)")
    fits = rounded.isNull() | (F.abs(rounded) < limit)
    message = F.concat(F.lit(f"{name} does not fit decimal({precision},2): "), rounded.cast("string"))
    return F.when(fits, rounded).otherwise(F.raise_error(message)).cast(f"decimal({precision},2)").alias(name)


def narrowed(clean: DataFrame, loaded_at: Column, stock: bool) -> DataFrame:
    """Cleaned rows in the raw table's types; a value too large fails the whole load."""
    cols = [
        "file_name", "line_no", "transaction_date", "month_year", "customer_name", "style", "sku",
        *([] if stock else ["size"]),
        _narrow("quantity", 10), _narrow("unit_price", 12), _narrow("gross_amount", 12),
        *([F.col("stock").cast("int")] if stock else []),
        loaded_at.alias("loaded_at"),
    ]
    return clean.select(*cols)


def with_ids(rows: DataFrame, start: int, stock: bool) -> DataFrame:
    numbered = number_rows(rows, [F.col("file_name").asc(), F.col("line_no").asc()], "id", start=start)
    return numbered.select(*(RAW_STOCK_COLUMNS if stock else RAW_SALES_COLUMNS))


def read_raw(version: store.Version, table: str = SALES, skip: str | None = None) -> DataFrame:
    """Rows of a raw table; an empty frame when it was never loaded."""
    return version.read(table, RAW_SCHEMAS[table], skip)


def _written(version: store.Version, clean: dict[str, DataFrame], starts: dict[str, int], loaded_at: Column,
             label: str = "rows") -> dict[str, str]:
    """Write cleaned rows with ids from ``starts`` on; returns the new folder of each table."""
    return {table: store.write(with_ids(narrowed(rows, loaded_at, table == STOCK), starts[table], table == STOCK),
                               version.root, table, label)
            for table, rows in clean.items()}


def _rows_of(version: store.Version, folders: dict[str, str]) -> dict[str, DataFrame]:
    return {table: version.spark.read.schema(RAW_SCHEMAS[table]).parquet(f"{version.root}/{folder}")
            for table, folder in folders.items()}


def load_full(root: str, clean: dict[str, DataFrame], loaded_at: Column) -> dict[str, DataFrame]:
    """Replace the raw tables with cleaned rows, ids 1.. in (file_name, line_no) order; returns each new table.

    ``clean`` has the cleaned rows by table name. All tables change in one
    step once all are written; until then, and if the load fails, the old
    ones stay.
    """
    version = store.latest(next(iter(clean.values())).sparkSession, root)
    folders = _written(version, clean, dict.fromkeys(clean, 1), loaded_at)
    return _rows_of(version.commit({table: [folder] for table, folder in folders.items()}), folders)


def append_rows(version: store.Version, new: dict[str, DataFrame], loaded_at: Column,
                batch: str | None = None) -> dict[str, DataFrame]:
    """Add cleaned rows to their raw tables, ids continuing, all tables in one step; returns the rows added.

    Rows of an earlier attempt at the same ``batch`` are replaced.
    """
    starts = {table: (read_raw(version, table, batch).agg(F.max("id")).first()[0] or 0) + 1 for table in new}
    folders = _written(version, new, starts, loaded_at, batch or "rows")
    version = version.commit({table: [*version.folders(table, batch), folder] for table, folder in folders.items()})
    return _rows_of(version, folders)


def high_water_mark(raw: DataFrame) -> Column:
    """Latest non-NULL transaction_date of a raw table, as a scalar subquery."""
    return raw.agg(F.max("transaction_date")).scalar()


def high_water_marks(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """One row per raw table with its mark (NULL when empty or undated)."""
    return (sales.agg(F.max("transaction_date").alias("high_water_mark")).select(F.lit("sales_transactions").alias("table_name"), "high_water_mark")
            .unionByName(stock.agg(F.max("transaction_date").alias("high_water_mark")).select(F.lit("stock_inventory").alias("table_name"), "high_water_mark")))


def rows_after_mark(clean: DataFrame, raw: DataFrame) -> DataFrame:
    """Cleaned rows dated strictly after the table's mark; all of them when there is none."""
    mark = raw.agg(F.max("transaction_date")).first()[0]
    return clean if mark is None else clean.where(F.col("transaction_date") > F.lit(mark))


def load_incremental(root: str, clean: dict[str, DataFrame], loaded_at: Column) -> dict[str, DataFrame]:
    """Append the cleaned rows that are newer than each table's mark; returns the rows added to each table.

    The mark and the largest id come from committed rows only, so a stopped
    run leaves no trace, and running again on the same input adds nothing.
    """
    version = store.latest(next(iter(clean.values())).sparkSession, root)
    new = {table: rows_after_mark(rows, read_raw(version, table)) for table, rows in clean.items()}
    return append_rows(version, new, loaded_at)


def missing_rows(clean: DataFrame, raw: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Cleaned rows whose business key is not in the table yet (NULL equals NULL).

    The key holds the transaction date, so only table rows of the cleaned
    rows' dates can match. Their range reaches the Parquet scan, whose
    statistics skip files outside it, and rows of other dates leave before
    the shuffle. Report dates span a hundred years at most, so the distinct
    ones can always be broadcast.
    """
    low, high = clean.agg(F.min("transaction_date"), F.max("transaction_date")).first()
    if low is None:
        return clean
    dates = F.broadcast(clean.select("transaction_date").distinct())
    held = (raw.where(F.col("transaction_date").between(F.lit(low), F.lit(high))).join(dates, "transaction_date", "left_semi")
            .select(*(F.col(k).alias(f"_held_{k}") for k in key)))
    same = reduce(and_, (clean[k].eqNullSafe(held[f"_held_{k}"]) for k in key))
    return clean.join(held.distinct(), same, "left_anti")


def merge_load(root: str, clean: dict[str, DataFrame], loaded_at: Column) -> dict[str, DataFrame]:
    """Append every cleaned row that its raw table does not hold yet, whatever its date; returns the rows added.

    ``late`` marks rows dated on or before the table's mark, which an
    incremental load would have skipped. Both tables change in one step, and
    a second run on the same input adds nothing.
    """
    version = store.latest(next(iter(clean.values())).sparkSession, root)
    marks = {table: read_raw(version, table).agg(F.max("transaction_date")).first()[0] for table in clean}
    new = {table: missing_rows(rows, read_raw(version, table), BUSINESS_KEYS[table]) for table, rows in clean.items()}
    return {table: rows.withColumn("late", F.coalesce(F.col("transaction_date") <= F.lit(marks[table]), F.lit(False)))
            for table, rows in append_rows(version, new, loaded_at).items()}


def late_rows_below_mark(clean_sales: DataFrame, clean_stock: DataFrame, raw_sales: DataFrame,
                         raw_stock: DataFrame) -> DataFrame:
    """Cleaned rows an incremental load would skip: dated on or before their table's mark."""
    def one(clean: DataFrame, raw: DataFrame, section: str, size: Column) -> DataFrame:
        mark = high_water_mark(raw)
        return clean.where(F.col("transaction_date") <= mark).select(
            "file_name", "line_no", F.lit(section).alias("section"), "transaction_date", "customer_name", "sku",
            size.alias("size"), "gross_amount",
            F.datediff(mark, F.col("transaction_date")).cast("int").alias("days_before_mark"))
    return one(clean_sales, raw_sales, "sales", F.col("size")).unionByName(
        one(clean_stock, raw_stock, "stock", F.lit(None).cast("string")))


def verify_load(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """One row: counts and date ranges of both raw tables, distinct raw customers and SKUs."""
    s = sales.agg(
        F.count(F.lit(1)).cast("long").alias("sales_count"),
        F.min("transaction_date").alias("sales_min_date"), F.max("transaction_date").alias("sales_max_date"),
        F.count_distinct("customer_name").cast("long").alias("unique_customers"),
        F.count_distinct("sku").cast("long").alias("unique_skus"))
    k = stock.agg(
        F.count(F.lit(1)).cast("long").alias("stock_count"),
        F.min("transaction_date").alias("stock_min_date"), F.max("transaction_date").alias("stock_max_date"))
    row = s.select(
        "sales_count", k.select("stock_count").scalar().alias("stock_count"),
        "sales_min_date", "sales_max_date",
        k.select("stock_min_date").scalar().alias("stock_min_date"),
        k.select("stock_max_date").scalar().alias("stock_max_date"),
        "unique_customers", "unique_skus")
    return row


# Reference SQL (DuckDB) over the raw tables, as tests of the functions above.
HIGH_WATER_MARK_SQL = """
SELECT 'sales_transactions' AS table_name, max(transaction_date) AS high_water_mark FROM sales_transactions
UNION ALL
SELECT 'stock_inventory', max(transaction_date) FROM stock_inventory
"""

VERIFY_LOAD_SQL = """
SELECT s.sales_count, k.stock_count, s.sales_min_date, s.sales_max_date, k.stock_min_date, k.stock_max_date,
       s.unique_customers, s.unique_skus
FROM (SELECT count(*) AS sales_count, min(transaction_date) AS sales_min_date, max(transaction_date) AS sales_max_date,
             count(DISTINCT customer_name) AS unique_customers, count(DISTINCT sku) AS unique_skus
      FROM sales_transactions) AS s,
     (SELECT count(*) AS stock_count, min(transaction_date) AS stock_min_date, max(transaction_date) AS stock_max_date
      FROM stock_inventory) AS k
"""
