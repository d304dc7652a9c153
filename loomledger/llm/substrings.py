"""Removal of every 50-byte string that an earlier document also has.

Suffixes are compared to a depth of ``LENGTH`` bytes. A sample of positions is
precomputed so that any two equal strings of that length hold a sampled
position at the same place: the one whose next ``GRAM`` bytes have the lowest
hash. Samples that occur in one document only are dropped, with all strings
around them. The rest are dealt into buckets by their sampled bytes, and one
bucket at a time is sorted in one task, ties being settled by the name of the
whole string. A bucket holds short contexts, never documents, and the number of
buckets grows with the input, so a task's memory does not. Strings around a
sample that is found in very many places are split from the buckets: Spark
aggregates them by name. Exact copies of a text are folded first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomledger.session import materialize
from loomledger.sources.tables import read_table

LENGTH = 50
GRAM = 16
# Bytes of a text handled at a time; pieces overlap by a string less one byte.
PIECE = 1 << 22
# Samples in one bucket on average, and the number of places from which on a sample gets no bucket.
BUCKET_SAMPLES = 200_000
COMMON = 20_000
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD
    return x ^ (x >> np.uint64(29))


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number."""
    x = data.astype(np.uint64)
    for step in (1, 2, 4):
        x = x[:-step] | x[step:] << np.uint64(8 * step)
    return x


def _names(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A hash of the whole string that begins at each position, from the words of its text."""
    name = np.zeros(len(at), np.uint64)
    for k in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        name = _mix(name + words[at + k])
    return name


def samples(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For text bytes: the sampled positions, the hashes of their grams, and for each the first string it stands for."""
    words = _words(data)
    grams = _mix(_mix(words[:-8]) + words[8:])
    # Lowest hash first, then the leftmost place.
    lowest = (grams >> np.uint64(24) << np.uint64(24)) | np.arange(len(grams), dtype=np.uint64)
    width, places = 1, LENGTH - GRAM + 1
    while 2 * width <= places:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    if places > width:
        lowest = np.minimum(lowest[:width - places], lowest[places - width:])
    at = (lowest & np.uint64((1 << 24) - 1)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    return at[first], grams[at[first]].view(np.int64), first


def _pieces(text: str) -> Iterator[tuple[int, np.ndarray]]:
    data = np.frombuffer(text.encode(), np.uint8)
    for start in range(0, len(data) - LENGTH + 1, PIECE):
        yield start, data[start:start + PIECE + LENGTH - 1]


def _each_partition(work: Callable[[pd.DataFrame], pd.DataFrame]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(frames)
        if parts:
            yield work(pd.concat(parts, ignore_index=True))
    return run


def _gathered(parts: Iterator[dict[str, np.ndarray | list]], rows: int = 500_000) -> Iterator[pd.DataFrame]:
    """Columns of many texts joined into frames of about ``rows`` rows, which costs far less than a frame for each."""
    waiting: list[dict[str, np.ndarray | list]] = []
    size = 0
    for part in parts:
        waiting.append(part)
        size += len(part["doc_id"])
        if size >= rows:
            yield _joined(waiting)
            waiting, size = [], 0
    if waiting:
        yield _joined(waiting)


def _joined(parts: list[dict[str, np.ndarray | list]]) -> pd.DataFrame:
    return pd.DataFrame({name: list(chain.from_iterable(p[name] for p in parts)) if name == "bytes"
                         else np.concatenate([p[name] for p in parts]) for name in parts[0]})


def _sampled(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def each() -> Iterator[dict[str, np.ndarray | list]]:
        for frame in frames:
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                for _, data in _pieces(text):
                    grams, n = np.unique(samples(data)[1], return_counts=True)
                    yield {"gram": grams, "doc_id": np.full(len(grams), doc_id), "n": n}

    return _gathered(each())


def _wanted(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each piece of text: doc_id, its place, its bytes, and the wanted samples with the first and last string of each."""
    for frame in frames:
        for doc_id, text, grams in zip(frame["doc_id"], frame["text"], frame["grams"]):
            grams = np.sort(np.asarray(grams, np.int64))
            for start, data in _pieces(text):
                _, own, first = samples(data)
                last = np.r_[first[1:], len(data) - LENGTH + 1] - 1
                chosen = np.flatnonzero(grams[np.minimum(np.searchsorted(grams, own), len(grams) - 1)] == own)
                yield doc_id, start, data, own[chosen], first[chosen], last[chosen]


def _contexts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes that all strings of a shared sample span, with the position of the first."""
    return _gathered({"gram": grams, "doc_id": np.full(len(grams), doc_id), "start": first + start,
                      "bytes": [raw[a:b + LENGTH] for raw in (data.tobytes(),) for a, b in zip(first.tolist(), last.tolist())]}
                     for doc_id, start, data, grams, first, last in _wanted(frames))


def _strings(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The name and position of every string of a shared sample."""
    def each() -> Iterator[dict[str, np.ndarray | list]]:
        for doc_id, start, data, _, first, last in _wanted(frames):
            count = last - first + 1
            at = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
            yield {"name": _names(_words(data), at).view(np.int64), "doc_id": np.full(len(at), doc_id), "start": at + start}

    return _gathered(each())


def _repeated(rows: pd.DataFrame) -> pd.DataFrame:
    """The byte ranges of one bucket's strings that also start in a document with a lower id."""
    sizes = rows["bytes"].str.len().to_numpy()
    words = _words(np.frombuffer(b"".join(rows["bytes"]), np.uint8))
    count = sizes - LENGTH + 1
    row = np.repeat(np.arange(len(rows)), count)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    at = (np.cumsum(sizes) - sizes)[row] + inside
    name = _names(words, at)
    doc = rows["doc_id"].to_numpy()[row]
    order = np.argsort(name)
    starts = np.flatnonzero(np.r_[True, name[order][1:] != name[order][:-1]])
    lowest = np.empty_like(doc)
    lowest[order] = np.repeat(np.minimum.reduceat(doc[order], starts), np.diff(np.r_[starts, len(order)]))
    again = lowest < doc
    begins = again & np.r_[True, ~again[:-1] | (row[1:] != row[:-1])]
    ends = again & np.r_[~again[1:] | (row[1:] != row[:-1]), True]
    start = rows["start"].to_numpy()
    return pd.DataFrame({"doc_id": doc[begins], "start": start[row[begins]] + inside[begins],
                         "end": start[row[ends]] + inside[ends] + LENGTH})


def _common_ranges(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc_id, start, end) of repeated strings around samples that are found in very many places, without any bucket."""
    strings = materialize(texts.join(wanted, "doc_id").mapInPandas(_strings, "name long, doc_id long, start long"))
    firsts = materialize(strings.groupBy("name").agg(F.min("doc_id").alias("first")))
    return (strings.join(firsts, "name").where("first < doc_id")
            .select("doc_id", "start", (F.col("start") + LENGTH).alias("end")))


def repeated_ranges(docs: DataFrame, common: int = COMMON) -> DataFrame:
    """(doc_id, ranges): byte ranges (start, end) of ``text`` covered by strings of an earlier document; they may overlap.

    Samples found in more than ``common`` places are handled without buckets; the result is the same.
    """
    sized = docs.select("doc_id", "text").where(F.octet_length("text") >= LENGTH)
    keyed = materialize(sized.select("doc_id", F.md5("text").alias("key"), F.octet_length("text").cast("long").alias("end")))
    firsts = materialize(keyed.groupBy("key").agg(F.min("doc_id").alias("first")))
    copies = materialize(keyed.join(firsts, "key").where("doc_id > first").select("doc_id", F.lit(0).cast("long").alias("start"), "end"))
    texts = sized.join(copies, "doc_id", "left_anti")

    grams = materialize(texts.mapInPandas(_sampled, "gram long, doc_id long, n long"))
    shared = materialize(grams.groupBy("gram").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.sum("n").alias("times"))
                         .where("low < high").select("gram", (F.col("times") > common).alias("common")))
    wanted = materialize(grams.join(shared, "gram").groupBy("doc_id", "common").agg(F.collect_list("gram").alias("grams")))
    rare = wanted.where("not common")
    spark = docs.sparkSession
    in_buckets = rare.agg(F.sum(F.size("grams"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + in_buckets // BUCKET_SAMPLES)
    ranges = (texts.join(rare, "doc_id").mapInPandas(_contexts, "gram long, doc_id long, start long, bytes binary")
              .repartition(buckets, "gram").mapInPandas(_each_partition(_repeated), "doc_id long, start long, end long"))
    often = wanted.where("common")
    if not often.isEmpty():
        ranges = ranges.union(_common_ranges(texts, often))
    return ranges.union(copies).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))


def _cut(data: bytes, ranges: list | None) -> tuple[bytes, int]:
    """What is left of the bytes, and the number of separate runs removed."""
    kept, at, runs = [], 0, 0
    end = -1
    for start, stop in sorted((r["start"], r["end"]) for r in (ranges if ranges is not None else ())):
        if start > end:
            kept.append(data[at:start])
            runs += 1
        at = end = max(end, stop)
    return b"".join([*kept, data[at:]]), runs


def remove_repeated_strings(docs: DataFrame, common: int = COMMON) -> DataFrame:
    """(doc_id, n_bytes, kept, n_spans) for each row of ``docs`` (doc_id, text); NULL counts as empty.

    ``kept`` holds the remaining bytes; a cut may fall inside a character.
    """

    @F.pandas_udf("n_bytes long, kept binary, n_spans long")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        data = [(t or "").encode() for t in texts]
        left = [_cut(d, r) for d, r in zip(data, ranges)]
        return pd.DataFrame({"n_bytes": list(map(len, data)), "kept": [k for k, _ in left], "n_spans": [n for _, n in left]})

    ranges = materialize(repeated_ranges(docs, common))
    return docs.select("doc_id", "text").join(ranges, "doc_id", "left").select("doc_id", cut("text", "ranges").alias("c")).select("doc_id", "c.*")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes of what is removed from every document, and a digest of what stays."""
    cut = remove_repeated_strings(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))
