"""Lexical search and spelling variants against brute force, and languages on held-out text. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomledger.llm import language, search, spelling
from loomledger.sources.tables import read_table

DOCS = "doc_id long, text string"
ODD_TEXTS = [None, "", " \t\n", "!!! ---", "Ünï-ÇØDÉ straße 漢字 été", "word " * 20_000, "a\x00b\x85c d", "x" * 50_000]


def _ranked(docs, items, k):
    term = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")

    def terms(text):
        return term.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))

    held = {doc: Counter(found) for doc, text in docs if (found := terms(text))}
    length = sum(sum(c.values()) for c in held.values())
    out = []
    for item, text in items:
        scores = Counter()
        for t in terms(text):
            df = sum(t in c for c in held.values())
            weight = math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df + 1)))
            for doc, c in held.items():
                norm = 25 + 75 * sum(c.values()) * len(held) // length
                scores[doc] += weight * (10**9 * c[t] // (1000 * c[t] + 8 * norm)) if t in c else 0
        best = sorted(((-s, doc) for doc, s in scores.items() if s > 0))[:k]
        out += [(item, i, doc, -s) for i, (s, doc) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("shard_size", [40, 1 << 21])
def test_search_equals_brute_force(spark, monkeypatch, shard_size):
    monkeypatch.setattr(search, "SHARD_SIZE", shard_size)
    monkeypatch.setattr(search, "FIRST_READ", 2)
    monkeypatch.setattr(search, "QUERIES_PER_PASS", 7)
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(30)] + ["Été", "漢字"]
    texts = [" ".join(rnd.choices(words, range(32, 0, -1), k=rnd.randint(1, 40))) for _ in range(150)]
    # Repeated rows give equal scores, which go by id.
    docs = [*enumerate([*texts, *texts[:30], *ODD_TEXTS])]
    rnd.shuffle(docs)
    items = [*enumerate([" ".join(rnd.choices(words, k=rnd.randint(1, 12))) for _ in range(15)] + ["nowhere", "", None, "W0 w0 w0,w1"])]
    got = search.rank_documents(spark.createDataFrame(docs, DOCS).withColumn("rank", F.lit("own")).repartition(3),
                                spark.createDataFrame(items, "item_id long, text string").withColumn("score", F.lit(1)), k=6)
    assert sorted(tuple(r) for r in got.collect()) == _ranked(docs, items, 6)


def test_search_stops_before_the_end_of_its_lists():
    # One list falls steeply, so the bound is below the best score after the first places.
    import pandas as pd
    docs = pd.DataFrame({"doc_id": range(5000), "n": 10, "terms": [np.array([0], np.int32)] * 5000,
                         "times": [np.array([9 if i == 17 else 1], np.int32) for i in range(5000)]})
    shard = search._Shard(docs, np.array([700]), 5000, 50_000)
    reads = []
    shard.read_doc = type("Reads", (), {"__getitem__": lambda _, part, own=shard.read_doc: reads.append(part) or own[part]})()
    ids, _ = shard.best(np.array([0]), np.array([1]), 1)
    assert ids.tolist() == [17] and len(reads) == 1


def test_search_of_empty_tables(spark):
    empty, item = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search.rank_documents(empty, item).isEmpty()
    assert search.rank_documents(spark.createDataFrame([(1, "a")], DOCS), item.limit(0)).isEmpty()


def _variants(texts):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    out, forms = {}, {}
    for w, n in words.items():
        around = [v for v in words if near(w, v)]
        form = min(around, key=lambda v: (-words[v], v), default=None)
        forms[w] = form if form and words[form] >= 2 * n else None
        out[w] = [n, len(around), forms[w], words.get(forms[w])]
    for w in words:
        root = w
        while forms[root]:
            root = forms[root]
        out[w].append(root)
    return {w: tuple(v) for w, v in out.items()}


@pytest.mark.parametrize("dictionary", [1, 4096])
def test_variants_equal_brute_force(spark, monkeypatch, dictionary):
    # With a dictionary of one place in 1, no gram is frequent; the other way, nearly all are read on to the end.
    monkeypatch.setattr(spelling, "DICTIONARY", dictionary)
    monkeypatch.setattr(spelling.frequent_grams, "__defaults__", (dictionary,))
    rnd = random.Random(3)
    base = ["banana", "ananas", "colour", "größe", "étude", "aaaaa", "aaaaaa", "abababab", *("".join(rnd.choices("abcé", k=rnd.randint(5, 9))) for _ in range(40))]
    words = []
    for word in base:
        for _ in range(6):
            at = rnd.randrange(len(word))
            variant = rnd.choice([word[:at] + word[at + 1:], word[:at] + "b" + word[at:], word[:at] + "c" + word[at + 1:], word])
            words += [variant] * rnd.randint(1, 20)
    rnd.shuffle(words)
    texts = [" ".join(words[i::9]) for i in range(9)] + ["COLOUR, Colour; colouR", *ODD_TEXTS]
    rows = spelling.group_variants(spark.createDataFrame([*enumerate(texts)], DOCS).withColumn("word", F.lit(0))).collect()
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in rows} == _variants(texts)


def test_variants_of_an_empty_table(spark):
    assert spelling.group_variants(spark.createDataFrame([], DOCS)).isEmpty()
    assert spelling.group_variants(spark.createDataFrame([(1, None), (2, "once only")], DOCS)).isEmpty()


def test_languages_of_held_out_documents(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").where("text is not null and lang is not null")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language.identify(docs.where(held_out), language.train(docs.where(~held_out)))
    right = found.join(docs.select("doc_id", "lang"), "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_odd_texts_get_a_defined_language(spark):
    teach = [(i, lang, text) for i, (lang, text) in enumerate([("xx", "abc abd abe"), ("yy", "uvw uvx uvz"), (None, "abc"), ("zz", None), ("zz", "123")] * 3)]
    model = language.train(spark.createDataFrame(teach, "doc_id long, lang string, text string"))
    assert model.languages == ["xx", "yy"]
    asked = [*ODD_TEXTS, "ABC 12", "uvw", "\ud7ff", "\U0001f600 12", "𐐷𐐷"]
    docs = spark.createDataFrame([*enumerate(asked)], DOCS).withColumn("lang", F.lit("yy"))
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(docs, model).collect()}
    assert len(got) == len(asked) and all(0 <= score <= 1 for _, score in got.values())
    for i, text in enumerate(asked):
        assert (got[i][0] == "und") == (not any(c.isalpha() for c in text or "")), text and text[:20]
    assert got[asked.index("ABC 12")][0] == "xx" and got[asked.index("uvw")][0] == "yy"


def test_without_labels_no_language_is_known(spark):
    model = language.train(spark.createDataFrame([], "doc_id long, lang string, text string"))
    assert [tuple(r) for r in language.identify(spark.createDataFrame([(1, "text")], DOCS), model).collect()] == [(1, "und", 0.0)]
    assert language.identify(spark.createDataFrame([], DOCS), model).isEmpty()
