"""Ingest report files as they land, each row once, resumable after a stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loomledger.plans import loading
from loomledger.plans.etl import split_and_clean
from loomledger.sources import store
from loomledger.streaming.landing import landed

LINES_SCHEMA = "file_name string, line_no long, line string"


def process_files(batch_lines: DataFrame, batch_id: int, root: str) -> None:
    """One micro-batch of whole report files: split, clean, drop keys already loaded, append.

    Within the batch the earliest row per key wins, as in a batch load;
    keys already in the table come from earlier files. The rows are labelled
    with the batch id, so a batch replayed after a stop replaces its own
    earlier attempt and reads the tables without it.
    """
    clean = split_and_clean(batch_lines).clean
    batch = f"batch-{batch_id:012d}"
    version = store.latest(batch_lines.sparkSession, root)
    new = {table: loading.missing_rows(rows, loading.read_raw(version, table, batch), loading.BUSINESS_KEYS[table])
           for table, rows in clean.items()}
    loading.append_rows(version, new, loading.load_time(), batch)


def start_report_ingest(spark: SparkSession, landing: str, root: str, checkpoint: str,
                        files_per_trigger: int = 1, available_now: bool = True,
                        bytes_per_trigger: int | None = None) -> StreamingQuery:
    """Stream report files (one landed file per report) into the raw tables of the warehouse at ``root``.

    Progress (which files were processed) is kept in ``checkpoint``;
    restarting resumes with the next unprocessed file.
    """
    source = landed(spark, landing, LINES_SCHEMA, files_per_trigger, bytes_per_trigger)
    writer = source.writeStream.foreachBatch(lambda df, bid: process_files(df, bid, root)).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
