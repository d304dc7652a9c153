"""Near-duplicate documents by SimHash fingerprints and a Gray-order index.

Fingerprints that differ in at most ``radius`` bits agree wholly in at least
one of ``radius + 1`` blocks of bits, so each distinct fingerprint is dealt to
the groups named by its blocks. A group that is still large is dealt again by
blocks of the bits not used yet. Within a group the fingerprints are sorted
by Gray rank, which puts those with common bit patterns side by side, and a
tree is built over them: an inner node keeps the bits that all its members
share. Two nodes whose shared bits already differ too often are dropped with
all their members; two nodes that cannot differ too often are linked as one.

Copies share a fingerprint and take part once, so a large group of copies
costs no more than one document. What leaves a group is one link per
fingerprint, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomledger.llm.components import connected_components
from loomledger.session import materialize
from loomledger.sources.tables import read_table

BITS = 64
SEED = 42
# Groups of more fingerprints are dealt again while unused bits remain.
LARGE_GROUP = 1_000
LEVELS = 3
# Rows handed to one task, and pairs of nodes compared at a time.
SHARD_ROWS = 100_000
PAIRS = 1 << 20
FANOUT = 8


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, 1 << 16):
        block = hashes[i:i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int = 4) -> Column:
    """The fingerprint of a string column; NULL counts as an empty text."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each 64-bit word in Gray-code order."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayTree:
    """Fingerprints sorted by group and Gray rank, with the bits shared by ever larger runs."""

    def __init__(self, groups: np.ndarray, codes: np.ndarray):
        self.order = np.lexsort((gray_rank(codes), groups))
        codes, groups = codes[self.order], groups[self.order]
        self.levels = [(codes, codes, np.arange(len(codes) + 1))]
        while len(groups) > 1 and (groups[1:] == groups[:-1]).any():
            first = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
            place = np.arange(len(groups)) - np.repeat(first, np.diff(np.r_[first, len(groups)]))
            starts = np.flatnonzero(place % FANOUT == 0)
            low, high, _ = self.levels[-1]
            self.levels.append((np.bitwise_and.reduceat(low, starts), np.bitwise_or.reduceat(high, starts),
                                np.r_[starts, len(groups)]))
            groups = groups[starts]

    def near(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Links (positions in the input) that connect all fingerprints within ``radius`` of each other."""
        roots = np.arange(len(self.levels[-1][0]))
        waiting = [(len(self.levels) - 1, roots, roots)]
        while waiting:
            level, a, b = waiting.pop()
            if len(a) > PAIRS:
                waiting += [(level, a[i:i + PAIRS], b[i:i + PAIRS]) for i in range(0, len(a), PAIRS)]
                continue
            low, high, children = self.levels[level]
            mixed = (low[a] ^ high[a]) | (low[b] ^ high[b])
            apart = np.bitwise_count((low[a] ^ low[b]) & ~mixed)
            close = apart + np.bitwise_count(mixed) <= radius
            if level == 0:
                close &= a != b
                yield self.order[a[close]], self.order[b[close]]
                continue
            yield from self._members(level, a[close], b[close])
            a, b = a[(apart <= radius) & ~close], b[(apart <= radius) & ~close]
            if len(a):
                waiting.append((level - 1, *self._children(children, a, b)))

    @staticmethod
    def _children(children: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        wide, high = children[a + 1] - children[a], children[b + 1] - children[b]
        pair = np.repeat(np.arange(len(a)), wide * high)
        k = np.arange(len(pair)) - np.repeat(np.cumsum(wide * high) - wide * high, wide * high)
        x, y = children[a][pair] + k // high[pair], children[b][pair] + k % high[pair]
        once = (a[pair] != b[pair]) | (x <= y)
        return x[once], y[once]

    def _members(self, level: int, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Links from the first fingerprint below each ``a`` to all below ``a`` and ``b``."""
        starts = np.arange(len(self.levels[level][0]) + 1)
        for k in range(level, 0, -1):
            starts = self.levels[k][2][starts]
        for node in (a, b):
            size = starts[node + 1] - starts[node]
            pair = np.repeat(np.arange(len(a)), size)
            member = np.arange(len(pair)) - np.repeat(np.cumsum(size) - size, size) + starts[node][pair]
            yield self.order[starts[a][pair]], self.order[member]


def _join(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Roots (lowest member) after the links between ``a`` and ``b`` are added."""
    while True:
        x, y = roots[a], roots[b]
        apart = x != y
        if not apart.any():
            return roots
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
        while (roots != (up := roots[roots])).any():
            roots = up


def link_groups(rows: pd.DataFrame, radius: int) -> pd.DataFrame:
    """Links (a, b) between the ids of near fingerprints; ``rows`` has group, code and id."""
    rows = rows.sort_values("id", ignore_index=True)
    tree = GrayTree(rows["group"].to_numpy(), rows["code"].to_numpy().view(np.uint64))
    roots = np.arange(len(rows))
    for a, b in tree.near(radius):
        roots = _join(roots, a, b)
    ids, linked = rows["id"].to_numpy(), roots != np.arange(len(rows))
    return pd.DataFrame({"a": ids[linked], "b": ids[roots[linked]]}).drop_duplicates()


def _blocks(used: int, parts: int) -> list[int]:
    """The bits not in ``used`` as ``parts`` masks of nearly equal size."""
    free = [1 << i for i in range(BITS) if not used >> i & 1]
    masks = [sum(free[len(free) * k // parts:len(free) * (k + 1) // parts]) for k in range(parts)]
    return masks


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def near_links(codes: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect the ids of all fingerprints within ``radius`` bits; ``codes`` has distinct code, and id."""
    parts = radius + 1
    rows = codes.select("id", "code", F.lit(0).cast("long").alias("group"), F.lit(0).cast("long").alias("used"))
    used, links = [0], []
    for level in range(LEVELS):
        masks = F.create_map(*(x for u in used for x in (
            F.lit(_signed(u)).cast("long"), F.array(*(F.lit(_signed(m)).cast("long") for m in _blocks(u, parts))))))
        dealt = rows.select("id", "code", "group", "used", F.explode(F.element_at(masks, F.col("used"))).alias("mask"))
        rows = materialize(dealt.select(
            "id", "code", F.xxhash64("group", "mask", F.col("code").bitwiseAND(F.col("mask"))).alias("group"),
            F.col("used").bitwiseOR(F.col("mask")).alias("used")))
        used = [u | m for u in used for m in _blocks(u, parts)]
        if level < LEVELS - 1:
            large = materialize(rows.groupBy("group").count().where(F.col("count") > LARGE_GROUP).select("group"))
            few = rows.join(large, "group", "left_anti")
            rows = rows.join(large, "group", "left_semi")
        else:
            few, large = rows, None
        shards = 1 + few.count() // SHARD_ROWS
        links.append(few.select("id", "code", "group", F.pmod("group", F.lit(shards)).alias("shard"))
                     .groupBy("shard").applyInPandas(lambda part: link_groups(part, radius), "a long, b long"))
        if large is None or large.isEmpty():
            break
    found = links[0]
    for more in links[1:]:
        found = found.union(more)
    return found


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """(doc_id, code, component_id) for each row of ``docs`` (doc_id, text).

    Fingerprints are linked when they differ in at most ``radius`` bits; the
    component is the lowest doc_id reachable over links. Texts that are NULL,
    empty or without words have fingerprint 0, which links like any other.
    """
    coded = materialize(docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("code")))
    codes = materialize(coded.groupBy("code").agg(F.min("doc_id").alias("id")))
    nodes = connected_components(near_links(codes, radius))
    groups = materialize(codes.join(nodes, codes["id"] == nodes["node"], "left")
                         .select("code", F.coalesce("component", "id").alias("component_id")))
    return coded.join(groups, "code").select("doc_id", "code", "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")
