"""Correcting the raw tables: rows loaded twice and whole bad loads go, sales lost in report files come in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomledger.functions.text import upper_trim_spaces
from loomledger.operators import cleaning
from loomledger.operators.ordering import number_rows
from loomledger.plans.etl import split_and_clean
from loomledger.plans.loading import RAW_SALES_COLUMNS, RAW_SCHEMAS, SALES, missing_rows, narrowed, read_raw
from loomledger.plans.monthly import refresh
from loomledger.session import materialize
from loomledger.sources import reports, store

RELOADED, UNDONE = "reloaded_", "undone_"


def _load_day() -> Column:
    return F.to_date("loaded_at")


def _take_out(version: store.Version, marked: dict[str, DataFrame], into: str) -> dict[str, DataFrame]:
    """Rewrite raw tables without the rows marked ``taken``; returns the rows taken from each.

    Kept and taken rows come from one pass over a table. The taken ones stay
    whole in a table of their own, named after the raw one, and all tables
    change in one step.
    """
    changes, taken = {}, {}
    for table, rows in marked.items():
        folders = store.write_by(rows, version.root, table, "taken")
        gone = [folders["true"]] if "true" in folders else []
        changes[table] = [folders["false"]] if "false" in folders else []
        changes[into + table] = version.folders(into + table) + gone
        taken[table] = version.spark.read.schema(rows.drop("taken").schema).parquet(*(f"{version.root}/{f}" for f in gone)) if gone \
            else version.spark.createDataFrame([], rows.drop("taken").schema)
    version.commit(changes)
    return taken


def _sold_or_counted(table: str) -> Column:
    """What makes two rows of a table equal, as one value; NULLs in it are equal to each other."""
    texts = ("customer_name", "style", "sku", *(["size"] if table == SALES else []))
    return F.struct("transaction_date", *(upper_trim_spaces(c).alias(c) for c in texts), "quantity", "unit_price", "gross_amount")


def _mark_reloaded(raw: DataFrame, table: str) -> DataFrame:
    """``raw`` with ``first_id``, the first row of the earliest load that has an equal row, and ``taken``.

    Only what occurs in several loads is joined back, one row per group of
    equal rows, so a group of any size costs one value per task.
    """
    what = _sold_or_counted(table).alias("what")
    loads = (raw.where(F.col("loaded_at").isNotNull()).groupBy(what)
             .agg(F.min(F.struct(_load_day().alias("day"), "id")).alias("first"), F.max(_load_day()).alias("last_day"))
             .where(F.col("last_day") > F.col("first.day")).select("what", "first"))
    later = F.coalesce(_load_day() > F.col("first.day"), F.lit(False))
    return (raw.withColumn("what", what).join(loads, "what", "left")
            .select(*raw.columns, F.when(later, F.col("first.id")).alias("first_id"), later.alias("taken")))


def remove_reloaded_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite both raw tables without rows that a later load wrote again; returns the removed ones.

    A load is all rows of a table with one day of ``loaded_at``. The rows of
    the earliest load that has them stay, as do rows without that time.
    """
    version = store.latest(spark, root)
    taken = _take_out(version, {table: _mark_reloaded(read_raw(version, table), table) for table in RAW_SCHEMAS}, RELOADED)
    listed = [rows.select(F.lit(table).alias("table_name"), "id", "first_id", _load_day().alias("load_date"),
                          "transaction_date", "gross_amount") for table, rows in taken.items()]
    return listed[0].unionByName(listed[1])


def undo_load(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Take the load of one day, by default the latest, out of both raw tables and the marts.

    Returns every month that had staged sales, before and after.
    """
    refresh(spark, root)
    version = store.latest(spark, root)
    raw = {table: read_raw(version, table) for table in RAW_SCHEMAS}
    if day is None:
        day = max((d for d in (rows.agg(F.max(_load_day())).first()[0] for rows in raw.values()) if d), default=None)
    of_day = F.coalesce(_load_day() == F.lit(day), F.lit(False))
    _take_out(version, {table: rows.withColumn("taken", of_day) for table, rows in raw.items()}, UNDONE)
    return refresh(spark, root).where("rows_before > 0")


def recover_discarded_sales(root: str, lines: DataFrame, loaded_at: Column) -> DataFrame:
    """Load sales lines that a stray line in their report file had cut off; returns each new row with its source line.

    Rows whose date, customer, SKU and size the table or the regular sales
    rows of the reports have are left out, so a second run adds nothing. The
    table changes in one step or not at all.
    """
    version = store.latest(lines.sparkSession, root)
    lost = cleaning.typed_sales(reports.lost_sales_rows(reports.labelled_lines(lines)))
    clean = materialize(cleaning.clean_sales_from(cleaning.annotate(lost, cleaning.SALES_KEY)))
    raw = read_raw(version)
    for known in (split_and_clean(lines).clean_sales, raw):
        clean = missing_rows(clean, known, cleaning.SALES_KEY)
    start = (raw.agg(F.max("id")).first()[0] or 0) + 1
    rows = materialize(number_rows(narrowed(clean, loaded_at, stock=False), [F.col("file_name"), F.col("line_no")], "id", start=start))
    if not rows.isEmpty():
        folder = store.write(rows.select(*RAW_SALES_COLUMNS), root, SALES)
        version.commit({SALES: [*version.folders(SALES), folder]})
    return rows.select("file_name", "line_no", *RAW_SALES_COLUMNS)
