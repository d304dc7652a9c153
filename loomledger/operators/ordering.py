"""Gap-free numbering and dense ranks over a global order, without one partition.

A window with ``orderBy`` and no ``partitionBy`` moves every row into a
single task. Here the rows are range-partitioned and sorted by the key and
written once to the shared checkpoint folder: every task writes its sorted
range as one Parquet file, so a row's number is the rows in the files
before its own plus its position in its file (``_metadata.row_index``).
Only one count per file reaches the Spark driver, and the stored files make the
numbers stable even if executors are lost and stages rerun.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomledger.session import work_dir

_PART = re.compile(r"part-(\d+)")


def _part_number(file_name: str) -> int:
    found = _PART.search(file_name)
    return int(found.group(1)) if found else 0


def nulls_last(columns: Iterable[str]) -> list[Column]:
    """Ascending order by the named columns."""
    return [F.col(c).asc_nulls_last() for c in columns]


def number_rows(df: DataFrame, order: list[Column], name: str, start: int = 1) -> DataFrame:
    """Add ``name``: start, start+1, ... in ``order``; the order must be total."""
    spark = df.sparkSession
    path = work_dir(spark, "ordered")
    df.orderBy(*order).write.parquet(path)
    stored = spark.read.parquet(path)
    located = stored.select("*", F.col("_metadata.file_name").alias("_ll_file"),
                            F.col("_metadata.row_index").alias("_ll_pos"))
    counts = sorted(((r[0], r[1]) for r in located.groupBy("_ll_file").count().collect()),
                    key=lambda fc: (_part_number(fc[0]), fc[0]))
    offsets = [0, *accumulate(c for _f, c in counts)][:len(counts)]
    if not counts:
        return stored.withColumn(name, F.lit(None).cast("long"))
    # One row per part file, joined by name, so the cost of a row does not grow with the number of files. Spark cannot
    # tell how small this table is; unless told, it would gather each file's rows in one task again at every read.
    before = spark.createDataFrame([(f, o) for (f, _c), o in zip(counts, offsets)], "_ll_part string, _ll_offset long")
    numbered = located.join(F.broadcast(before), F.col("_ll_file") == F.col("_ll_part"))
    return (numbered.withColumn(name, F.col("_ll_offset") + F.col("_ll_pos") + F.lit(start).cast("long"))
            .drop("_ll_file", "_ll_pos", "_ll_part", "_ll_offset"))


def _sort_key(col: Column, descending: bool, nulls_first: bool) -> Column:
    if descending:
        return col.desc_nulls_first() if nulls_first else col.desc_nulls_last()
    return col.asc_nulls_first() if nulls_first else col.asc_nulls_last()


def dense_rank_by(df: DataFrame, value: str, name: str, descending: bool = True,
                  nulls_first: bool = True) -> DataFrame:
    """Add a dense rank of ``value``: equal values share a rank, no gaps.

    The distinct values are numbered with :func:`number_rows` and joined
    back null-safely, so NULL gets a rank of its own.
    """
    values = df.select(F.col(value).alias("_ll_v")).distinct()
    ranks = number_rows(values, [_sort_key(F.col("_ll_v"), descending, nulls_first)], name)
    joined = df.join(ranks, df[value].eqNullSafe(ranks["_ll_v"]), "left")
    return joined.drop("_ll_v")
