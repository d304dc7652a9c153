"""Quality rules whose cutoffs come with a guarantee on labelled documents.

Every rule scores a document from 0 to 10,000, higher being worse. A document's
level is the smallest share of its language that scores as badly by some rule,
so one limit on the level sets the cutoffs of all rules together. For each
language it is the highest one whose false rejections among labelled good
documents are so few that, by the exact binomial distribution, the true rate
lies within the allowed risk; the error rate is shared among the languages.
Limits are tested from the mildest up, which needs no further correction.
Languages with too few labels to prove anything alone are tested together, and
if these are still too few, with all others.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomledger.session import materialize
from loomledger.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Share of good documents that all rules together may reject, and the chance
# that any cutoff breaks its share of it.
RISK = 0.02
ERROR = 0.05

_MEASURES = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long, n_upper long"
_has_word = re.compile(r"[^\x20\x09-\x0D]").search


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """How many words lie in a run of ``window`` words that occurs twice or more in the list."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(n, np.uint64)
    for k in range(window):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + n]
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    again = np.zeros(n, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += again
    edges[window:window + n] -= again
    return int((np.cumsum(edges) > 0).sum())


def _measure(text: str | None) -> tuple[int, ...]:
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = list(filter(_has_word, text.split("\n")))
    codes = np.frombuffer(data, np.uint8)
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)), len(lines),
            len(lines) - len(set(lines)), repeated_words(words), int(((codes >= 65) & (codes <= 90)).sum()))


def measures(text: Column) -> Column:
    """Counts of a text as one struct; NULL counts as empty."""

    @F.pandas_udf(_MEASURES)
    def of(texts: pd.Series) -> pd.DataFrame:
        names = [part.split()[0] for part in _MEASURES.split(", ")]
        return pd.DataFrame([_measure(t) for t in texts], columns=names, dtype="int64")

    return of(text)


def _share(part: Column, whole: Column) -> Column:
    return F.least(F.lit(10_000), F.floor(10_000 * part / F.greatest(whole, F.lit(1)))).cast("int")


def scores() -> dict[str, Column]:
    """Each rule's score over the columns of :func:`measures`."""
    return {
        "symbols": _share(F.col("n_symbols"), F.col("word_chars")),
        "duplicate_lines": _share(F.col("n_dup_lines"), F.col("n_lines")),
        "repeated_words": _share(F.col("n_repeat_words"), F.col("n_words")),
        "upper_case": _share(F.col("n_upper"), F.col("word_chars")),
        "long_words": _share(F.col("word_chars"), 100 * F.col("n_words")),
    }


def allowed_rejections(n: int, risk: float, error: float) -> int:
    """The most rejections among ``n`` good documents that still prove a true rate of at most ``risk``; -1 if none do.

    With k rejections the proof fails with probability P(Binomial(n, risk) <= k).
    """
    k = np.arange(int(n * risk) + 1, dtype=float)
    steps = np.log(np.maximum(n - k[:-1], 1)) - np.log(k[1:]) + math.log(risk) - math.log1p(-risk)
    logs = n * math.log1p(-risk) + np.r_[0.0, np.cumsum(steps)]
    return int(np.searchsorted(np.logaddexp.accumulate(logs), math.log(error), "right")) - 1


def _limits(levels: DataFrame, risk: float, error: float) -> DataFrame:
    """(lang, below): the level that the documents of each language must reach to be kept.

    ``levels`` has the number of labelled good documents for each lang and level.
    """
    totals = {r["lang"]: int(r["n"]) for r in levels.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    per_test = error / (len(totals) + 1)

    def proven(n: int) -> int:
        return allowed_rejections(n, risk, per_test)

    few = [lang for lang, n in totals.items() if proven(n) < 0]
    pool = few if proven(sum(totals[lang] for lang in few)) >= 0 else list(totals)
    tests = [([lang], [lang]) for lang in totals if lang not in few] + ([(few, pool)] if few else [])
    rows = []
    for judged, labelled in tests:
        allowed = proven(sum(totals[lang] for lang in labelled))
        if allowed >= 0:
            rows += [(lang, other, allowed) for lang in judged for other in labelled]
    tested = levels.sparkSession.createDataFrame(rows, "of string, labelled string, allowed long")
    counted = (tested.join(levels, F.col("labelled").eqNullSafe(F.col("lang"))).groupBy("of", "allowed", "level")
               .agg(F.sum("n").alias("n")).withColumn("rejected", F.expr("sum(n) over (partition by of order by level)")))
    # The first level whose rejection would be one too many.
    return counted.where(F.col("rejected") > F.col("allowed")).groupBy(F.col("of").alias("lang")).agg(F.min("level").alias("below"))


def cutoffs(measured: DataFrame, labels: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """(lang, cutoffs): for each language a map from rule to the score from which it rejects.

    ``measured`` has doc_id, lang and the measures; ``labels`` has doc_id and
    quality, 1 for good.
    """
    each = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), s.alias("score")) for r, s in scores().items()))).alias("s")
    # At most 10,001 scores per language and rule, however many documents.
    counts = measured.select("lang", each).groupBy("lang", "s.rule", "s.score").agg(F.count("*").alias("n"))
    worse = F.expr("sum(n) over (partition by lang, rule order by score desc) / sum(n) over (partition by lang, rule)")
    shares = materialize(counts.select("lang", "rule", "score", worse.alias("share")))
    good = measured.join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", "lang", each)
    of = shares.select(F.col("lang").alias("of"), F.col("rule").alias("by"), F.col("score").alias("at"), "share")
    levels = (good.join(of, F.col("lang").eqNullSafe(F.col("of")) & (F.col("s.rule") == F.col("by")) & (F.col("s.score") == F.col("at")))
              .groupBy("doc_id", "lang").agg(F.min("share").alias("level")))
    limits = _limits(materialize(levels.groupBy("lang", "level").agg(F.count("*").alias("n"))), risk, error).withColumnRenamed("lang", "of")
    return (shares.join(limits, F.col("lang").eqNullSafe(F.col("of"))).where(F.col("share") < F.col("below"))
            .groupBy("lang", "rule").agg(F.min("score").alias("cutoff"))
            .groupBy("lang").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")))


def judge(docs: DataFrame, labels: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """Measures, ``base_failed``, the broken rules and ``kept`` for each row of ``docs`` (doc_id, lang, text)."""
    measured = materialize(docs.select("doc_id", "lang", measures(F.col("text")).alias("m")).select("doc_id", "lang", "m.*"))
    limits = materialize(cutoffs(measured, labels, risk, error)).withColumnRenamed("lang", "of")
    broken = F.array_compact(F.array(*(F.when(s >= F.element_at("cutoffs", F.lit(r)), F.lit(r)) for r, s in scores().items())))
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (measured.join(limits, F.col("lang").eqNullSafe(F.col("of")), "left")
            .withColumns({"base_failed": base, "broken_rules": broken})
            .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)).drop("of", "cutoffs"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the quality rules on every document."""
    judged = judge(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "broken_rules")
