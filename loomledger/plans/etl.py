"""The loader: split, clean and load report files, logging each step."""

from __future__ import annotations

import datetime as dt
import logging
import secrets
import time
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomledger.operators import cleaning
from loomledger.plans import loading
from loomledger.session import materialize
from loomledger.sources import reports, store

LOG_SCHEMA = ("id long, run_id string, step string, status string, rows_processed long, details string, "
              "started_at timestamp_ntz, completed_at timestamp_ntz")
LOG_TABLE = "etl_log"
ERROR_TEXT_LIMIT = 500
SECTIONS = ("sales", "stock")
TABLES = dict(zip(SECTIONS, loading.RAW_SCHEMAS))
LOGGER = logging.getLogger(__name__)


class RunLog:
    """Append-only log of loader step events.

    Every event is a file of its own, so the events of a run that stops
    part-way are still there afterwards.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._last_id: int | None = None

    @staticmethod
    def new_run_id(now: dt.datetime | None = None) -> str:
        now = now or dt.datetime.now()
        return f"run_{now:%Y%m%d_%H%M%S}_{secrets.token_hex(3)}"

    def read(self) -> DataFrame:
        if not store.folder_names(self.spark, self.path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.path)

    def event(self, run_id: str, step: str, status: str, rows: int | None = None, details: str | None = None) -> None:
        """Append one event; completed_at is set for success and failed, not for started.

        The largest id is read once per log object; one run writes through
        one object, and runs do not overlap.
        """
        if self._last_id is None:
            self._last_id = self.read().agg(F.max("id")).first()[0] or 0
        self._last_id += 1
        next_id = self._last_id
        now = dt.datetime.now()
        done = now if status in ("success", "failed") else None
        row = [(next_id, run_id, step, status, rows, details, now, done)]
        self.spark.createDataFrame(row, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)


class CleanSections:
    """Annotated and cleaned rows of both sections, with their counts.

    Each section is built and stored on first use, so a job that needs only
    one section does not pay for the other, and one that needs only the
    cleaned rows stores neither the dropped ones nor the source texts. What
    the store job observed is in ``counts``: rows extracted and kept, and
    kept rows whose amount is not quantity times price.
    """

    def __init__(self, lines: DataFrame, keep_line: bool = False):
        self._labelled = reports.labelled_lines(lines)
        self._keep_line = keep_line
        self.counts: dict[str, dict[str, int]] = {}

    def _stored(self, section: str, annotated: DataFrame, kept: tuple[str, ...] | None = None) -> DataFrame:
        """All annotated rows, or only the columns ``kept`` of the cleaned ones; the counts are of all rows."""
        observed, counts = cleaning.observe_cleaning(annotated, f"clean_{section}")
        stored = materialize(cleaning.kept_rows(observed, kept) if kept else observed)
        self.counts[section] = counts.get
        LOGGER.info("%s: %s of %s cleaned rows differ from quantity x price by more than %s", section,
                    counts.get["mismatches"], counts.get["kept"], cleaning.MISMATCH_TOLERANCE)
        return stored

    def _typed(self, section: str) -> DataFrame:
        if section == "sales":
            return cleaning.typed_sales(reports.sales_rows(self._labelled, self._keep_line))
        return cleaning.typed_stock(reports.stock_rows(self._labelled, self._keep_line))

    def _kept(self, section: str, columns: tuple[str, ...]) -> DataFrame:
        """Cleaned rows, from the annotated ones if those are stored already.

        Otherwise the few columns needed are stored as parsed, since finding
        repeated rows reads them twice and parsing costs more than storing.
        """
        if f"annotated_{section}" in self.__dict__:
            return cleaning.kept_rows(self.__dict__[f"annotated_{section}"], columns)
        typed = self._typed(section)
        parsed = materialize(typed.select("row_ord", *(c for c in columns if c in typed.columns)))
        return self._stored(section, cleaning.annotate(parsed, loading.BUSINESS_KEYS[TABLES[section]]), columns)

    @cached_property
    def annotated_sales(self) -> DataFrame:
        return self._stored("sales", cleaning.annotate(self._typed("sales"), cleaning.SALES_KEY))

    @cached_property
    def annotated_stock(self) -> DataFrame:
        return self._stored("stock", cleaning.annotate(self._typed("stock"), cleaning.STOCK_KEY))

    @cached_property
    def clean_sales(self) -> DataFrame:
        return cleaning.with_transaction_id(self._kept("sales", cleaning.CLEAN_SALES_COLUMNS)).select(*cleaning.CLEAN_SALES_COLUMNS)

    @cached_property
    def clean_stock(self) -> DataFrame:
        return self._kept("stock", cleaning.CLEAN_STOCK_COLUMNS)

    @property
    def clean(self) -> dict[str, DataFrame]:
        """The cleaned rows by the name of the raw table that they go to."""
        return {loading.SALES: self.clean_sales, loading.STOCK: self.clean_stock}


def split_and_clean(lines: DataFrame, keep_line: bool = False) -> CleanSections:
    """Split report lines into sections; each section is cleaned when first used.

    ``keep_line`` keeps each row's line text, which only a list of rejected rows needs.
    """
    return CleanSections(lines, keep_line)


def load_reports(spark: SparkSession, reports_folder: str, root: str) -> dict[str, DataFrame]:
    """Load all report files below a folder into fresh raw tables; returns each table.

    Stock fields belong to the names in their own file's header. A file
    without a stock header fails the load and leaves the old tables.
    """
    return loading.load_full(root, split_and_clean(reports.read_report_folder(spark, reports_folder)).clean, loading.load_time())


def _details(rows: dict[str, int]) -> str:
    return f"Sales: {rows['sales']} rows, Stock: {rows['stock']} rows"


def run_etl(spark: SparkSession, lines: DataFrame, root: str, incremental: bool = False,
            now: dt.datetime | None = None) -> DataFrame:
    """Split, clean and load all report files; returns rows per stage and section.

    A full run replaces both raw tables; an incremental run appends rows
    newer than each table's mark. Each step logs ``started`` then
    ``success``; the run ends with one ``pipeline`` event. On an error a
    ``pipeline``/``failed`` event carries the first 500 characters of the
    message and the error is raised again; raw tables keep their last
    committed state.
    """
    log = RunLog(spark, f"{root}/{LOG_TABLE}")
    run_id = RunLog.new_run_id(now)
    began = time.monotonic()
    loaded_at = loading.load_time(now)
    stages: dict[str, dict[str, int]] = {}

    def done(step: str, rows: dict[str, int]) -> None:
        stages[step] = rows
        log.event(run_id, step, "success", sum(rows.values()), _details(rows))

    try:
        log.event(run_id, "extract", "started")
        sections = split_and_clean(lines)
        clean = sections.clean
        done("extract", {section: int(sections.counts[section]["extracted"]) for section in SECTIONS})
        log.event(run_id, "transform", "started")
        done("transform", {section: int(sections.counts[section]["kept"]) for section in SECTIONS})

        log.event(run_id, "load", "started")
        loaded = (loading.load_incremental if incremental else loading.load_full)(root, clean, loaded_at)
        version = store.latest(spark, root)
        check = loading.verify_load(*(loading.read_raw(version, table) for table in loading.RAW_SCHEMAS)).first()
        LOGGER.info("load verified: %s", check.asDict())
        done("load", {section: loaded[table].count() for section, table in zip(SECTIONS, loading.RAW_SCHEMAS)})
        log.event(run_id, "pipeline", "success", sum(stages["load"].values()), f"Pipeline completed in {time.monotonic() - began:.1f}s")
    except Exception as exc:
        log.event(run_id, "pipeline", "failed", None, str(exc)[:ERROR_TEXT_LIMIT])
        raise
    rows = [(stage, section, counts[section], run_id) for stage, counts in stages.items() for section in SECTIONS]
    return spark.createDataFrame(rows, "stage string, section string, rows long, run_id string")
