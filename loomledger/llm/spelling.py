"""Groups of spelling variants: words one edit apart, found through variable-length grams.

Frequent character pairs say little about a word, so a dictionary names the
grams that are too frequent and must be read on by one more character. Every
word is cut into one gram per place by it. An edit can only change the grams
that span it; the most that any single edit of a word can change bounds how
many of its grams a near word may lack. So it is enough to put a word under so
many of its rarest grams and one more: two near words always share one of
those. A shared gram keeps its distance from the start of the word if it comes
before the edit, or from the end if it comes after, which splits the lists
further. Pairs from the lists are then verified.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomledger.session import materialize

MIN_LENGTH = 5
MIN_COUNT = 3
# A gram this long is never read on. It is no longer than the shortest word, so an edit always leaves one gram.
LONGEST_GRAM = 5
# A gram is too frequent when it stands at more than one in so many places; so there are at most that many of each length.
DICTIONARY = 4096
# A form is at least so many times as frequent as its variant.
FORM_FACTOR = 2

# Distinct words that a task counts before it passes them on.
_COUNTED = 500_000
# How rare a gram is comes from a table of 2^RARITY_BITS counts; grams of one hash share theirs.
RARITY_BITS = 18

# Letters up to U+00FF in one byte each, A-Z lower-cased; everything else separates words.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 192 else 32 for b in range(256))


def letter_runs(text: str | None) -> list[bytes]:
    """Runs of letters up to U+00FF in order, as Latin-1, with only A-Z lower-cased; none for NULL."""
    return (text or "").encode("latin-1", "replace").translate(_FOLD).split()


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): how often each word stands in the whole texts of ``docs``."""

    def rows(found: Counter[bytes]) -> pd.DataFrame:
        return pd.DataFrame({"word": [word.decode("latin-1") for word in found], "n": np.fromiter(found.values(), np.int64)})

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[bytes] = Counter()
        for frame in frames:
            for text in frame["text"]:
                found.update(letter_runs(text))
                if len(found) > _COUNTED:
                    yield rows(found)
                    found.clear()
        if found:
            yield rows(found)

    return docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _marked(word: str) -> str:
    return f"^{word}$"


def frequent_grams(words: DataFrame, size: int = DICTIONARY) -> set[str]:
    """Grams of 2 to ``LONGEST_GRAM - 1`` characters that stand at more than one in ``size`` places of all words."""
    marked = words.select(F.concat(F.lit("^"), "word", F.lit("$")).alias("marked"))
    cuts = [F.transform(F.sequence(F.lit(1), F.length("marked") - (k - 1)), lambda i, k=k: F.substring("marked", i, F.lit(k)))
            for k in range(2, LONGEST_GRAM)]
    places = marked.agg(F.sum(F.length("marked") - 1)).first()[0] or 0
    counted = marked.select(F.explode(F.concat(*cuts)).alias("gram")).groupBy("gram").agg(F.count("*").alias("n"))
    return {row[0] for row in counted.where(F.col("n") > places / size).select("gram").collect()}


def grams(word: str, frequent: set[str]) -> list[str]:
    """One gram per place of the marked word: two characters, and more as long as that is a frequent gram."""
    marked = _marked(word)
    found = []
    for start in range(len(marked) - 1):
        end = start + 2
        while end < len(marked) and end - start < LONGEST_GRAM and marked[start:end] in frequent:
            end += 1
        found.append(marked[start:end])
    return found


def most_affected(cut: list[str]) -> int:
    """The most grams that one edit can change: those over one character of the word."""
    over = [0] * (len(cut) + 1)
    for start, gram in enumerate(cut):
        for place in range(start, start + len(gram)):
            over[place] += 1
    return max(over[1:-1])


def _hash(gram: str) -> int:
    value = 0
    for char in gram:
        value = (value * 0x100000001B3 + ord(char) + 1) & 0xFFFFFFFFFFFFFFFF
    return value * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF


def list_names(cut: list[str], rarity: np.ndarray) -> set[tuple[str, int]]:
    """The lists that a word with these grams stands in.

    A near word lacks at most :func:`most_affected` of the grams, so among one
    more of the rarest there is a common one. A gram has two lists: by its
    distance from the start (from 0) and from the end (below 0).
    """
    order = sorted((int(rarity[_hash(gram) >> 64 - RARITY_BITS]), gram) for gram in cut)
    last = order[min(most_affected(cut), len(order) - 1)]
    rare = {gram for _, gram in order[:order.index(last) + 1]}
    return {(gram, place) for start, gram in enumerate(cut) if gram in rare for place in (start, start - len(cut) - 1)}


def near_words(words: DataFrame) -> DataFrame:
    """(a, b) in both directions for all distinct words of ``words`` that differ by one inserted, deleted or replaced character.

    Words must have at least ``LONGEST_GRAM`` characters.
    """
    frequent = frequent_grams(words)
    spark = words.sparkSession
    known = spark.sparkContext.broadcast(frequent)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << RARITY_BITS, np.int64)
        for frame in frames:
            for word in frame["word"]:
                for gram in grams(word, known.value):
                    counts[_hash(gram) >> 64 - RARITY_BITS] += 1
        held = np.flatnonzero(counts)
        yield pd.DataFrame({"slot": held, "n": counts[held]})

    slots = words.select("word").mapInPandas(count, "slot long, n long").groupBy("slot").agg(F.sum("n")).collect()
    rarity = np.zeros(1 << RARITY_BITS, np.int64)
    for slot, n in slots:
        rarity[slot] = n
    rare = spark.sparkContext.broadcast(rarity)

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(gram, place, word) for word in frame["word"] for gram, place in list_names(grams(word, known.value), rare.value)]
            yield pd.DataFrame(rows, columns=["gram", "place", "word"])

    dealt = materialize(words.select("word").mapInPandas(deal, "gram string, place int, word string"))
    other = dealt.withColumnRenamed("word", "other")
    # Each pair is verified where its list is merged, so that only near words leave the join.
    near = (F.col("word") < F.col("other")) & (F.levenshtein("word", "other", 1) == 1)
    pairs = materialize(dealt.join(other, ["gram", "place"]).where(near).select(F.col("word").alias("a"), F.col("other").alias("b")).distinct())
    return pairs.union(pairs.select("b", "a"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for every word of ``forms`` (word, form): the end of its chain of forms.

    Each pass doubles the length that a word has followed. Counts at least
    double along a chain, so a chain is short.
    """
    ways = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = ways.select(F.col("word").alias("at"), F.col("root").alias("next"))
        longer = materialize(ways.join(onward, F.col("root") == F.col("at"), "left")
                             .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        ways = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return ways


def group_variants(docs: DataFrame, min_count: int = MIN_COUNT, factor: int = FORM_FACTOR) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for each word of the whole texts of ``docs`` (text).

    Words have at least five letters and occur ``min_count`` times. ``form``
    is the most frequent near word (the first by code points, if several) when
    it is at least ``factor`` times as frequent; ``root`` is where following
    forms ends, the word itself if it has none.
    """
    words = materialize(count_words(docs).where((F.length("word") >= MIN_LENGTH) & (F.col("n") >= min_count)))
    near = near_words(words).join(words.select(F.col("word").alias("b"), F.col("n").alias("b_n")), "b")
    # The largest count first, then the lowest word.
    best = near.groupBy("a").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("minus"), "b")).alias("best"))
    joined = materialize(words.join(best, F.col("word") == F.col("a"), "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(-F.col("best.minus") >= factor * F.col("n"), F.struct(F.col("best.b").alias("form"), (-F.col("best.minus")).alias("form_n"))).alias("f"),
    ).select("word", "n", "n_near", "f.form", "f.form_n"))
    roots = _roots(joined.where("form is not null")).withColumnRenamed("word", "of")
    return joined.join(roots, F.col("word") == F.col("of"), "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
