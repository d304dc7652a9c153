"""Documents that contain items of a benchmark.

An item is looked for in windows of its own number of words. A window can
only be similar enough if it shares a word shingle with an item of that size,
so windows are laid wherever such a shingle occurs, in line with the item.
Each window gets a SimHash of its shingles; an index over eight blocks of the
fingerprints finds every item within ``RADIUS`` bits, since one block then
differs in at most two bits. What it proposes is verified by the exact
similarity of the two weighted shingle sets. Items with fewer words than a
shingle are looked for word by word. Only Spark expressions are used.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomledger.session import materialize
from loomledger.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BLOCKS, BLOCK_BITS, BLOCK_FLIPS = 8, 8, 2
# Differing in more bits than this, every block may differ in three.
RADIUS = BLOCKS * (BLOCK_FLIPS + 1) - 1
_LANES = 0x0000000100000001
_WHITE_SPACE = " \t\n\x0b\x0c\r"


def _words() -> Column:
    """The lower-cased words of ``text``; a text without any has one empty word."""
    return F.split(F.btrim(F.lower(F.coalesce("text", F.lit(""))), F.lit(_WHITE_SPACE)), "[\\x20\\x09-\\x0D]+")


def shingled(texts: DataFrame, key: str) -> DataFrame:
    """(key, n_words, shingles): hashes of the lower-cased word shingles of ``text`` in order, repeats included."""
    cut = texts.select(key, _words().alias("words"))
    count = F.greatest(F.size("words") - (SHINGLE_WORDS - 1), F.lit(0))
    return cut.select(key, F.size("words").alias("n_words"), F.transform(
        F.slice("words", F.lit(1), count),
        lambda word, i: F.xxhash64(word, *(F.get("words", i + k) for k in range(1, SHINGLE_WORDS)))).alias("shingles"))


def _fingerprint(shingle: Column) -> Column:
    """SimHash aggregate: a bit is 1 if it is set in over half the shingles. Each sum counts two bits in its halves."""
    code = F.lit(0).cast("long")
    for k in range(32):
        ones = F.sum(F.shiftrightunsigned(shingle, k).bitwiseAND(F.lit(_LANES)))
        for bit, count in ((k, ones.bitwiseAND(F.lit(0xFFFFFFFF))), (k + 32, F.shiftrightunsigned(ones, 32))):
            mask = (1 << bit) - (1 << 64) * (bit == 63)
            code = code.bitwiseOR(F.when(2 * count > F.count("*"), F.lit(mask).cast("long")).otherwise(F.lit(0).cast("long")))
    return code


def _blocks(code: Column) -> Column:
    return F.array(*(F.struct(F.lit(b).alias("block"), F.shiftrightunsigned(code, b * BLOCK_BITS)
                              .bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)).alias("bits")) for b in range(BLOCKS)))


def _flips() -> list[int]:
    """Every pattern of at most two set bits in a block."""
    return [sum(1 << bit for bit in bits) for n in range(BLOCK_FLIPS + 1) for bits in combinations(range(BLOCK_BITS), n)]


def find_items(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, item_id, start_word, n_words, similarity): the best place of each item that a document contains.

    ``docs`` has doc_id and text, ``items`` item_id and text. Items shorter
    than a shingle must occur word by word. Texts without a word contain
    nothing and are found nowhere. A document shorter than an item of at
    least a shingle is compared whole.
    """
    short = materialize(items.select("item_id", _words().alias("words")).where(F.size("words") < SHINGLE_WORDS)
                        .select("item_id", F.size("words").alias("size"), F.array_join("words", " ").alias("phrase"))
                        .where("phrase != ''").distinct())
    found = _find_similar(docs, items, similarity)
    # At most one size for each number of words below a shingle's.
    sizes = sorted(row["size"] for row in short.select("size").distinct().collect())
    if sizes:
        found = found.unionByName(_find_phrases(docs, short, sizes))
    best = F.max_by(F.struct("start_word", "n_words", "similarity"), F.struct("similarity", "n_words", -F.col("start_word")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("b")).select("doc_id", "item_id", "b.*")


def _find_phrases(docs: DataFrame, phrases: DataFrame, sizes: list[int]) -> DataFrame:
    """The places of phrases (item_id, phrase) of the given numbers of words in the documents."""
    def runs(size: int) -> Column:
        return F.transform(F.slice("words", F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(0))), lambda word, i: F.struct(
            i.alias("start_word"), F.lit(size).alias("n_words"),
            F.concat_ws(" ", word, *(F.get("words", i + k) for k in range(1, size))).alias("phrase")))

    words = docs.select("doc_id", _words().alias("words"))
    return (words.select("doc_id", F.explode_outer(F.flatten(F.array(*map(runs, sizes)))).alias("r")).select("doc_id", "r.*")
            .join(phrases.select("item_id", "phrase"), "phrase")
            .select("doc_id", "item_id", "start_word", "n_words", F.lit(1.0).alias("similarity")))


def _find_similar(docs: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    """Every place where an item of at least a shingle is found."""
    # The outer forms of explode keep Spark from testing the size of each array first, which would hash the text again
    # for every word.
    parts = materialize(shingled(items, "item_id").select(
        "item_id", F.col("n_words").alias("size"), F.posexplode_outer("shingles").alias("at", "shingle"))).where("shingle is not null")
    # A small table of what to look for, which Spark may broadcast by its stored size.
    places = materialize(parts.select("size", "at", "shingle").distinct())

    hashed = shingled(docs, "doc_id")
    hits = hashed.select("doc_id", "n_words", F.posexplode_outer("shingles").alias("position", "shingle")).join(places, "shingle")
    last = F.greatest(F.col("n_words") - F.col("size"), F.lit(0))
    start = F.greatest(F.least(F.col("position") - F.col("at"), last), F.lit(0))
    windows = materialize(hits.select(F.col("doc_id").alias("of"), "size", start.alias("start")).distinct())

    inside = F.slice("shingles", F.col("start") + 1, F.col("size") - (SHINGLE_WORDS - 1))
    window = ["doc_id", "size", "start"]
    laid = materialize(shingled(docs, "doc_id").join(windows, F.col("doc_id") == F.col("of"))
                       .select(*window, F.explode_outer(inside).alias("shingle")))
    coded = laid.groupBy(*window).agg(_fingerprint(F.col("shingle")).alias("code"), F.count("*").alias("total"))
    known = materialize(parts.groupBy("item_id", "size").agg(_fingerprint(F.col("shingle")).alias("item_code"),
                                                             F.count("*").alias("item_total")))
    index = (known.select("*", F.explode(_blocks(F.col("item_code"))).alias("b"))
             .select("item_id", "size", "item_code", "item_total", "b.block",
                     F.explode(F.array(*(F.col("b.bits").bitwiseXOR(F.lit(f)) for f in _flips()))).alias("bits")))
    near = (coded.select("*", F.explode(_blocks(F.col("code"))).alias("b")).select(*window, "code", "total", "b.*")
            .join(index, ["size", "block", "bits"])
            .where(F.bit_count(F.col("code").bitwiseXOR(F.col("item_code"))) <= RADIUS)
            .select(*window, "total", "item_id", "item_total").distinct())

    weights = laid.groupBy(*window, "shingle").agg(F.count("*").alias("weight"))
    item_weights = parts.groupBy("item_id", "shingle").agg(F.count("*").alias("item_weight"))
    common = (near.join(weights, window).join(item_weights, ["item_id", "shingle"])
              .groupBy(*window, "item_id", "total", "item_total").agg(F.sum(F.least("weight", "item_weight")).alias("common")))
    alike = F.col("common") / (F.col("total") + F.col("item_total") - F.col("common"))
    return (common.withColumn("alike", alike).where(F.col("alike") >= similarity)
            .select("doc_id", "item_id", F.col("start").alias("start_word"), F.col("size").alias("n_words"),
                    F.col("alike").alias("similarity")))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items found in each document."""
    return find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
