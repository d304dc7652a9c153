"""Tables of a warehouse, all named by one manifest.

Every write goes to a folder of its own that nobody reads yet. A commit then
writes the next manifest, a small file that lists the folders of each table,
so any number of tables change in one step or not at all::

    <root>/<table>/<folder>/               rows, as Spark wrote them
    <root>/manifests/00000000000000000007  the tables after the seventh commit

A job that stops half-way leaves folders that no manifest lists, and whoever
reads an older version goes on reading the same rows. Files are reached
through Hadoop's FileSystem API, so the same code works on local disks and
HDFS. An object store needs a committer and a rename that never replaces.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

_MANIFESTS = "manifests"


def _fs(spark: SparkSession, path: str):
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder, sorted; none if there is no such folder."""
    fs, where = _fs(spark, path)
    return sorted(entry.getPath().getName() for entry in fs.listStatus(where)) if fs.exists(where) else []


class ChangedMeanwhile(RuntimeError):
    """Another job committed after this one had read the tables."""


@dataclass(frozen=True)
class Version:
    """The tables of a warehouse as one commit left them."""

    spark: SparkSession
    root: str
    number: int = 0
    tables: dict[str, list[str]] = field(default_factory=dict)

    def folders(self, table: str, skip: str | None = None) -> list[str]:
        """Folders that hold the table's rows, without those written under the label ``skip``."""
        return [f for f in self.tables.get(table, []) if skip is None or f"/{skip}." not in f]

    def read(self, table: str, schema: str | None = None, skip: str | None = None) -> DataFrame | None:
        """The table's rows. A table without folders is None, or empty if ``schema`` is given."""
        folders = self.folders(table, skip)
        if not folders:
            return self.spark.createDataFrame([], schema) if schema else None
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*(f"{self.root}/{f}" for f in folders))

    def commit(self, changes: dict[str, list[str]]) -> Version:
        """Give each table in ``changes`` its new folders, all in one step; other tables stay.

        Raises :class:`ChangedMeanwhile`, and changes nothing, if this is no longer the latest version.
        """
        after = Version(self.spark, self.root, self.number + 1, {**self.tables, **changes})
        fs, target = _fs(self.spark, f"{self.root}/{_MANIFESTS}/{after.number:020d}")
        _, draft = _fs(self.spark, f"{self.root}/{_MANIFESTS}/.draft-{uuid.uuid4().hex}")
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps(after.tables).encode()))
        out.close()
        if fs.exists(target) or not fs.rename(draft, target):
            raise ChangedMeanwhile(f"{self.root} has a newer version than {self.number}")
        return after


def latest(spark: SparkSession, root: str) -> Version:
    """The current version of a warehouse; a new one has no tables."""
    numbers = [name for name in folder_names(spark, f"{root}/{_MANIFESTS}") if name.isdigit()]
    if not numbers:
        return Version(spark, root)
    fs, where = _fs(spark, f"{root}/{_MANIFESTS}/{numbers[-1]}")
    source = fs.open(where)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()
    return Version(spark, root, int(numbers[-1]), json.loads(text))


def write(df: DataFrame, root: str, table: str, label: str = "rows") -> str:
    """Write rows to a new folder of the table; returns its name for a commit."""
    folder = f"{table}/{label}.{uuid.uuid4().hex}"
    df.write.parquet(f"{root}/{folder}")
    return folder


def write_by(df: DataFrame, root: str, table: str, column: str, label: str = "rows") -> dict[str, str]:
    """Write rows to one new folder per value of ``column``; returns each value's folder.

    The column itself is not stored. Values must be plain text such as ``2022-01``.
    """
    folder = f"{table}/{label}.{uuid.uuid4().hex}"
    df.write.partitionBy(column).parquet(f"{root}/{folder}")
    parts = (name for name in folder_names(df.sparkSession, f"{root}/{folder}") if name.startswith(f"{column}="))
    return {name.partition("=")[2]: f"{folder}/{name}" for name in parts}
