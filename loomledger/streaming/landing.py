"""Landing folders as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def landed(spark: SparkSession, folder: str, schema: str, files_per_trigger: int = 1,
           bytes_per_trigger: int | None = None) -> DataFrame:
    """Parquet files below ``folder`` as a stream, oldest first.

    A micro-batch takes whole files: up to ``files_per_trigger`` of them or,
    if ``bytes_per_trigger`` is given, as many as make up
    that size. Every micro-batch has a fixed cost, so a long backlog of small
    files is read faster by size.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    limit = ("maxBytesPerTrigger", bytes_per_trigger) if bytes_per_trigger else ("maxFilesPerTrigger", files_per_trigger)
    return reader.option(*limit).parquet(folder)
