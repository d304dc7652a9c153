"""Removal of passages that documents share with earlier documents, line by line.

Documents meet through the passages they share: short runs of lines, told by
their hash. Each names the earliest document that has it, and only with those
is a later document compared, by patience diff: lines that occur once in both
are matched in order, then the gaps between them. Common blocks of enough
characters go from the later document.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from loomledger.session import materialize
from loomledger.sources.tables import read_table

# Shorter blocks are left: chance, headings and single formulas.
MIN_BLOCK_CHARS = 100
_RANGES = ArrayType(StructType([StructField("first", LongType()), StructField("last", LongType())]))


def _in_order(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of (i, j), given in order of i, in which j grows as well."""
    tops: list[int] = []
    ends: list[int] = []
    back: list[int] = []
    for k, (_, j) in enumerate(pairs):
        pile = bisect_left(tops, j)
        back.append(ends[pile - 1] if pile else -1)
        tops[pile:pile + 1], ends[pile:pile + 1] = [j], [k]
    chain, k = [], ends[-1] if ends else -1
    while k >= 0:
        chain.append(pairs[k])
        k = back[k]
    return chain[::-1]


def patience_matches(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Positions (i, j) of the lines of ``a`` and ``b`` that patience diff aligns, in order."""
    found: list[tuple[int, int]] = []
    gaps = [(0, len(a), 0, len(b))]
    while gaps:
        i, i_end, j, j_end = gaps.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            found.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            found.append((i_end, j_end))
        if i == i_end or j == j_end:
            continue
        in_a, in_b = Counter(a[i:i_end]), Counter(b[j:j_end])
        place = {line: k for k, line in enumerate(b[j:j_end], j) if in_b[line] == 1}
        anchors = _in_order([(k, place[line]) for k, line in enumerate(a[i:i_end], i) if in_a[line] == 1 and line in place])
        for k, m in anchors:
            gaps.append((i, k, j, m))
            found.append((k, m))
            i, j = k + 1, m + 1
        if anchors:
            gaps.append((i, i_end, j, j_end))
    return sorted(found)


def passages(sizes: list[int], min_chars: int) -> set[tuple[int, int]]:
    """(first, end) of the shortest runs of lines with ``min_chars`` characters, from every line onward and back to it.

    Whatever two documents share of that length is made up of such runs.
    """
    sums = np.r_[0, np.cumsum(sizes)]
    onward = np.searchsorted(sums, sums[:-1] + min_chars)
    back = np.searchsorted(sums, sums[1:] - min_chars, "right") - 1
    return {(i, int(end)) for i, end in enumerate(onward) if end <= len(sizes)} | {(int(i), end) for end, i in enumerate(back, 1) if i >= 0}


def common_blocks(later: list[int], sizes: list[int], earlier: list[int], earlier_sizes: list[int], min_chars: int) -> list[tuple[int, int]]:
    """First and last line of the blocks of ``later`` that ``earlier`` has too, with at least ``min_chars`` characters.

    Patience diff passes over what the earlier document has twice or in
    another order. Such passages are then matched one by one.
    """
    blocks: list[list[int]] = []
    last = (-2, -2)
    for i, j in patience_matches(later, earlier):
        if (i - 1, j - 1) == last:
            blocks[-1][1] = i
        else:
            blocks.append([i, i])
        last = (i, j)
    found = [(i, k) for i, k in blocks if sum(sizes[i:k + 1]) >= min_chars]
    cut = {line for i, k in found for line in range(i, k + 1)}
    held = {tuple(earlier[j:end]) for j, end in passages(earlier_sizes, min_chars)}
    for i, end in sorted(passages(sizes, min_chars)):
        if not cut.issuperset(range(i, end)) and tuple(later[i:end]) in held:
            found.append((i, end - 1))
            cut.update(range(i, end))
    return found


def shared_blocks(docs: DataFrame, min_chars: int = MIN_BLOCK_CHARS) -> DataFrame:
    """(doc_id, blocks): line ranges (first, last; 0-based) that repeat an earlier document, by doc_id.

    Lines without text do not count, but go with the block around them. Each
    passage names the earliest document that has it, so one found everywhere
    adds one pair per document.
    """

    @F.pandas_udf("array<long>")
    def hashes_of_passages(lines: pd.Series, sizes: pd.Series) -> pd.Series:
        found = []
        for hashes, counts in zip(lines, sizes):
            hashes, counts = np.asarray(hashes, "<i8"), np.asarray(counts)
            hashes, counts = hashes[counts > 0], counts[counts > 0]
            found.append([int.from_bytes(xxhash.xxh64_digest(hashes[i:end].tobytes()), signed=True) for i, end in passages(counts, min_chars)])
        return pd.Series(found, dtype=object)

    @F.pandas_udf(_RANGES)
    def align(later: pd.Series, sizes: pd.Series, earlier: pd.Series, earlier_sizes: pd.Series) -> pd.Series:
        found = []
        for a, n, b, m in zip(later, sizes, earlier, earlier_sizes):
            a, n, b, m = map(np.asarray, (a, n, b, m))
            lines = np.flatnonzero(n > 0)
            found.append([(int(lines[i]), int(lines[k])) for i, k in
                          common_blocks(a[lines].tolist(), n[lines].tolist(), b[m > 0].tolist(), m[m > 0].tolist(), min_chars)])
        return pd.Series(found, dtype=object)

    lines = docs.select("doc_id", F.transform(F.split("text", "\n"), lambda line: F.btrim(line)).alias("lines")).where("lines is not null")
    hashed = materialize(lines.select("doc_id", F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"),
                                      F.transform("lines", lambda line: F.length(line)).alias("sizes")))
    each = materialize(hashed.select("doc_id", F.explode(hashes_of_passages("hashes", "sizes")).alias("passage")))
    shared = materialize(each.groupBy("passage").agg(F.min("doc_id").alias("earlier"), F.max("doc_id").alias("latest"))
                         .where("earlier < latest").select("passage", "earlier"))
    pairs = materialize(each.join(shared, "passage").where("earlier < doc_id").select("doc_id", "earlier").distinct())
    first = hashed.select(F.col("doc_id").alias("earlier"), F.col("hashes").alias("earlier_hashes"), F.col("sizes").alias("earlier_sizes"))
    aligned = pairs.join(hashed, "doc_id").join(first, "earlier").select(
        "doc_id", align("hashes", "sizes", "earlier_hashes", "earlier_sizes").alias("blocks"))
    return aligned.where(F.size("blocks") > 0).groupBy("doc_id").agg(F.flatten(F.collect_list("blocks")).alias("blocks"))


def _without(text: Column, blocks: Column) -> Column:
    kept = F.filter(F.split(text, "\n"), lambda line, i: ~F.exists(blocks, lambda b: i.between(b["first"], b["last"])))
    return F.when(blocks.isNull(), text).otherwise(F.array_join(kept, "\n"))


def remove_shared_lines(docs: DataFrame, min_chars: int = MIN_BLOCK_CHARS) -> DataFrame:
    """``docs`` with repeated blocks cut from ``text``, and ``n_removed_lines``.

    White space around a line does not count. A column of the latter name is
    replaced. A copy of an earlier document
    keeps its row with an empty text; NULL and empty texts stay as they are.
    """
    blocks = materialize(shared_blocks(docs, min_chars)).select(F.struct("doc_id", "blocks").alias("cut"))
    # Both sides are sorted by id whatever their size, so the job needs the same at every size.
    joined = (docs.select(F.struct("*").alias("doc")).hint("merge")
              .join(blocks, F.col("doc.doc_id") == F.col("cut.doc_id"), "left"))
    before = F.col("doc.text")
    text = _without(before, F.col("cut.blocks"))
    count = F.size(F.split(before, "\n")) - F.when(text == "", 0).otherwise(F.size(F.split(text, "\n")))
    columns = [text.alias("text") if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns if c != "n_removed_lines"]
    return joined.select(*columns, F.when(F.col("cut.blocks").isNull(), 0).otherwise(count).alias("n_removed_lines"))


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the passages that earlier documents have."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_shared_lines(docs).select("doc_id", "n_removed_lines", "text")
