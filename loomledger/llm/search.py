"""Ranked lexical search with the Best Position Algorithm.

Every text is read once, for its length and for how often it holds each term
of the queries. The documents then lie in shards of bounded size. A shard keeps
one list per term, highest impact first, and answers each query by itself: it
reads its lists from the top, looks a document up in all other lists as soon as
it is seen, and notes in every list the place up to which all have been seen.
What stands at those places bounds the score of any unseen document. The
search ends when that bound is below the k-th best score; at an equal score an
unseen document could still win by its lower id. The best of all shards are
then ranked together.

Scores are whole numbers, so they do not depend on how documents are dealt.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomledger.session import materialize
from loomledger.sources.tables import read_table

TOP_K = 10
# Share of a document's weight, in percent, that follows its length.
LENGTH_PERCENT = 75
# Queries answered in one pass; more are answered in several.
QUERIES_PER_PASS = 10_000
# Term counts in one shard: about 100 MB while it is searched.
SHARD_SIZE = 1 << 21
# Places read from each list before the bound is computed for the first time; doubled each time.
FIRST_READ = 64

# Terms are runs of ASCII letters and digits and of everything beyond ASCII; only A-Z is lower-cased.
_FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8; none for NULL."""
    return (text or "").encode().translate(_FOLD).split()


class _Shard:
    """Documents with their term counts, searched together."""

    def __init__(self, docs: pd.DataFrame, weights: np.ndarray, documents: int, length: int):
        self.ids = docs["doc_id"].to_numpy()
        sizes = docs["terms"].str.len().to_numpy(np.int64)
        term = np.concatenate([*docs["terms"], np.empty(0, np.int32)]).astype(np.int64)
        times = np.concatenate([*docs["times"], np.empty(0, np.int32)]).astype(np.int64)
        doc = np.repeat(np.arange(len(docs)), sizes)
        norm = 100 - LENGTH_PERCENT + LENGTH_PERCENT * docs["n"].to_numpy(np.int64) * documents // max(length, 1)
        impact = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * norm[doc]))
        # The same entries twice: by impact for reading, by document for looking up.
        by_doc = np.argsort(term, kind="stable")
        by_impact = np.lexsort((-impact, term))
        self.starts = np.searchsorted(term[by_doc], np.arange(len(weights) + 1))
        place = np.empty(len(term), np.int64)
        place[by_impact] = np.arange(len(term))
        self.doc, self.impact, self.place = doc[by_doc], impact[by_doc], place[by_doc]
        self.read_doc, self.read_impact = doc[by_impact], impact[by_impact]

    def best(self, query: np.ndarray, times: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents for distinct terms that occur so many times in the query."""
        starts, ends = self.starts[query], self.starts[query + 1]
        seen = [np.zeros(end - start + 1, bool) for start, end in zip(starts, ends)]
        best_place = np.zeros(len(query), np.int64)
        known = np.zeros(len(self.ids), bool)
        docs, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        depth, block = 0, FIRST_READ
        while depth < (ends - starts).max(initial=0):
            new = np.unique(np.concatenate([self.read_doc[min(s + depth, e):min(s + depth + block, e)] for s, e in zip(starts, ends)]))
            new = new[~known[new]]
            known[new] = True
            total = np.zeros(len(new), np.int64)
            bound = 0
            for t, (start, end) in enumerate(zip(starts, ends)):
                at = start + np.searchsorted(self.doc[start:end], new)
                held = at < end
                held[held] = self.doc[at[held]] == new[held]
                total[held] += times[t] * self.impact[at[held]]
                seen[t][self.place[at[held]] - start] = True
                # The last element is never seen, so the first unseen place always exists.
                best_place[t] += np.argmin(seen[t][best_place[t]:])
                if start + best_place[t] < end:
                    bound += int(times[t] * self.read_impact[start + max(best_place[t] - 1, 0)])
            docs, scores = np.concatenate([docs, new]), np.concatenate([scores, total])
            first = np.lexsort((self.ids[docs], -scores))[:k]
            docs, scores = docs[first], scores[first]
            if len(scores) == k and bound < scores[-1]:
                break
            depth, block = depth + block, 2 * block
        return self.ids[docs[scores > 0]], scores[scores > 0]


def _shards(frames: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Frames joined, or cut, to about ``size`` term counts each."""
    waiting, held = [], 0
    for frame in frames:
        cuts = frame["terms"].str.len().cumsum() // size
        for _, part in frame.groupby(cuts, sort=True):
            waiting.append(part)
            held += int(part["terms"].str.len().sum())
            if held >= size:
                yield pd.concat(waiting)
                waiting, held = [], 0
    if waiting:
        yield pd.concat(waiting)


def _count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, times): each document's number of terms, and how often it holds those that have a number."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame["text"]:
                found = terms(text)
                counts = Counter(filter(None.__ne__, map(numbers.get, found)))
                rows.append((len(found), np.fromiter(counts, np.int32), np.fromiter(counts.values(), np.int32)))
            yield pd.DataFrame(rows, columns=["n", "terms", "times"]).assign(doc_id=frame["doc_id"].to_numpy())[["doc_id", "n", "terms", "times"]]

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInPandas(count, f"doc_id {kind}, n long, terms array<int>, times array<int>")


def _search(docs: DataFrame, queries: list[tuple], id_type: str, k: int) -> DataFrame:
    """The best documents for one pass of queries (item_id, text)."""
    asked = [(item, Counter(terms(text))) for item, text in queries]
    numbers = {term: i for i, term in enumerate(sorted({term for _, counts in asked for term in counts}))}
    counted = materialize(_count_terms(docs, numbers)).where("n > 0")
    documents, length = counted.agg(F.count("*"), F.sum("n")).first()
    # One row per term of the queries.
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    df = np.array([holding.get(i, 0) for i in range(len(numbers))], np.float64)
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * df + 1))).astype(np.int64)
    plans = [(item, np.array([numbers[t] for t in counts], np.int64), np.array([*counts.values()], np.int64)) for item, counts in asked]

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _shards(frames, SHARD_SIZE):
            shard = _Shard(part, weights, documents, length)
            for item, query, times in plans:
                ids, scores = shard.best(query, times, k)
                yield pd.DataFrame({"item_id": item, "doc_id": ids, "score": scores})

    kind = dict(docs.dtypes)["doc_id"]
    return counted.mapInPandas(search, f"item_id {id_type}, doc_id {kind}, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = TOP_K) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best rows of ``docs`` (doc_id, text) for each row of ``items`` (item_id, text).

    Terms that a query repeats count as often. Documents that share no term of
    any weight with a query are left out, so a query may get fewer rows, or
    none. Equal scores go by ascending doc_id. NULL and empty texts hold no
    terms and do not count as documents.
    """
    kind = dict(items.dtypes)["item_id"]
    rows = items.select("item_id", "text").toLocalIterator()
    found = None
    while queries := [tuple(row) for row in islice(rows, QUERIES_PER_PASS)]:
        part = _search(docs, queries, kind, k)
        found = part if found is None else found.union(part)
    if found is None:
        found = docs.sparkSession.createDataFrame([], f"item_id {kind}, doc_id {dict(docs.dtypes)['doc_id']}, score long")
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
