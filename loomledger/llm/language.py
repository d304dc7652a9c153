"""Language identification with a string kernel.

Two texts are as alike as the share of character n-grams, of one to four
characters, that both hold (a blended-spectrum presence kernel). A bounded
sample of labelled documents trains the classifier: some of them are landmarks,
and Nystroem's method describes every text by its kernel values with these
alone. Ridge regression on that description separates each language from the
rest.

A kernel value with a landmark is a product of two presence vectors, so the
coefficients of all landmarks fold into one weight per n-gram and language, and
a batch of documents is scored by one matrix product. What is sent to the
executors is that table; its size is fixed by parameters.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomledger.session import materialize
from loomledger.sources.tables import read_table

LONGEST = 4
# N-grams share 2^BITS features by their hash.
BITS = 16
# Labelled documents of each language that train the classifier, and those of them that serve as landmarks.
SAMPLE = 400
LANDMARKS = 100
RIDGE = 0.1
UNKNOWN = "und"

# Texts of one matrix product, and the characters that they have together unless a single one has more.
_ROWS, _CHARS = 128, 1 << 20
_TABLE: list[np.ndarray] = []


def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 for anything that is no letter."""
    if not _TABLE:
        chars = map(chr, range(sys.maxunicode + 1))
        _TABLE.append(np.array([ord(c.lower()[0]) if c.isalpha() else 0 for c in chars], np.uint32))
    return _TABLE[0]


def presence(texts: list[str | None]) -> np.ndarray:
    """One row per text with a 1 for every feature that the text holds; texts without letters hold none."""
    texts = [f" {t or ''} " for t in texts]
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    folded = _letters()[codes]
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    # Anything between words is one space.
    kept = np.r_[True, (folded[1:] != 0) | (folded[:-1] != 0) | (rows[1:] != rows[:-1])] if len(folded) else np.zeros(0, bool)
    folded, rows = folded[kept].astype(np.uint64), rows[kept]
    found = np.zeros((len(texts), 1 << BITS), np.float32)
    gram = np.zeros(len(folded), np.uint64)
    for size in range(1, LONGEST + 1):
        # Each pass puts one more character behind the n-grams that start at every place.
        gram = gram[:len(folded) - size + 1] * np.uint64(0x100000001B3) + folded[size - 1:] + np.uint64(size)
        whole = rows[:len(gram)] == rows[size - 1:]
        feature = (gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)
        found[rows[:len(gram)][whole], feature[whole].astype(np.int64)] = 1
    found[np.bincount(rows, folded > 0, len(texts)) == 0] = 0
    return found


def _normalised(found: np.ndarray) -> np.ndarray:
    return found / np.sqrt(np.maximum(found.sum(1, keepdims=True), 1))


def _unpacked(bits: pd.Series) -> np.ndarray:
    """Normalised presence vectors from packed bits."""
    return _normalised(np.unpackbits(np.frombuffer(b"".join(bits), np.uint8).reshape(len(bits), -1), axis=1).astype(np.float32))


@dataclass(frozen=True)
class LanguageModel:
    """Weights of each feature for each language."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The language of each text and a score from 0 to 1; texts without letters get UNKNOWN and 0."""
        found = presence(texts)
        if not self.languages:
            return np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        margins = _normalised(found) @ self.weights
        best = margins.argmax(1)
        known = found.any(1)
        score = np.clip((margins[np.arange(len(texts)), best] + 1) / 2, 0, 1)
        return np.where(known, np.array(self.languages, object)[best], UNKNOWN), np.where(known, score, 0.0)


def _batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        cuts = frame["text"].str.len().fillna(0).cumsum() // _CHARS
        for _, part in frame.groupby(cuts, sort=True):
            for at in range(0, len(part), _ROWS):
                yield part.iloc[at:at + _ROWS]


def _sampled(labelled: DataFrame, size: int) -> DataFrame:
    """``size`` rows of each language, those of the lowest hash, with the features of their texts as packed bits."""
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    # Ids are chosen first, so that no text is sorted.
    chosen = materialize(labelled.select("lang", "doc_id").withColumn("place", place).where(F.col("place") <= size))

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _batches(frames):
            bits = np.packbits(presence([*part["text"]]).astype(bool), axis=1)
            yield pd.DataFrame({"lang": part["lang"], "place": part["place"], "bits": [row.tobytes() for row in bits]})

    rows = labelled.select("doc_id", "text").join(chosen, "doc_id").select("lang", "place", "text")
    return rows.mapInPandas(features, "lang string, place int, bits binary")


def train(labelled: DataFrame, sample: int = SAMPLE, landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel:
    """Fit the classifier on at most ``sample`` rows of each language of ``labelled`` (doc_id, lang, text).

    Rows without a language or without letters teach nothing.
    """
    rows = _sampled(labelled.where("lang is not null"), sample).toPandas().sort_values(["lang", "place"])
    rows = rows[rows["bits"].map(any).astype(bool)]
    languages = sorted(rows["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32))
    marks = _unpacked(rows["bits"][rows.groupby("lang").cumcount() < landmarks])
    # Kernel values are taken for some rows at a time, since unpacked features are 32 times as large.
    alike = np.vstack([_unpacked(rows["bits"].iloc[at:at + _ROWS]) @ marks.T for at in range(0, len(rows), _ROWS)])
    # Nystroem: with K the kernel of the landmarks, K^(-1/2) turns kernel values with them into coordinates.
    size, axes = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    axes = (axes / np.sqrt(np.maximum(size, 1e-12)))[:, size > 1e-6 * size[-1]]
    points = alike @ axes
    wanted = np.where(rows["lang"].to_numpy()[:, None] == np.array(languages, object), 1.0, -1.0)
    # Every language weighs the same in its own regression, however many rows it has.
    weights = []
    for target in wanted.T:
        weigh = np.where(target > 0, 0.5 / (target > 0).sum(), 0.5 / max((target < 0).sum(), 1))[:, None] * len(rows)
        left = points.T @ (points * weigh) + ridge * np.eye(points.shape[1])
        weights.append(np.linalg.solve(left, points.T @ (target[:, None] * weigh)))
    return LanguageModel(languages, (marks.T @ (axes @ np.hstack(weights))).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for each row of ``docs`` (doc_id, text), from the whole text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _batches(frames):
            languages, scores = shared.value.predict([*part["text"]])
            yield pd.DataFrame({"doc_id": part["doc_id"], "lang_pred": languages, "score": scores})

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInPandas(predict, f"doc_id {kind}, lang_pred string, score double")


def identified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; ``held_out`` marks the others."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    return identify(docs, train(docs.where(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
