"""Byte-level BPE encoding and decoding with a public vocabulary.

The vocabulary is a rank file: one base64 token and its rank per line. Texts
are cut into pre-tokens by the vocabulary's split pattern, and each pre-token is
merged by rank on its own, both by the tiktoken library inside Spark's tasks.

Token ids travel as packed little-endian unsigned 32-bit integers, the form
in which training shards are usually stored.
"""

from __future__ import annotations

import base64
import hashlib
import os
from itertools import chain

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomledger.sources.tables import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"

# Longer texts are cut into pre-tokens before they reach tiktoken, whose own cutting fails at a million white spaces in a row.
LONG_TEXT = 500_000


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file in rank order; ranks must run from 0 without a gap."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"{path}: ranks are not consecutive from 0")
    return [ranks[i] for i in range(len(ranks))]


class _Encoder:
    """Encodes texts to packed ids and decodes these."""

    def __init__(self, tokens: list[bytes], pattern: str):
        ranks = {token: rank for rank, token in enumerate(tokens)}
        self.tokens = tokens
        self.pieces = regex.compile(pattern).findall
        self.of_text = tiktoken.Encoding("text", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.of_piece = tiktoken.Encoding("piece", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        ids = self.of_text(text) if len(text) <= LONG_TEXT else [*chain.from_iterable(map(self.of_piece, self.pieces(text)))]
        return np.array(ids, "<u4").tobytes()

    def decode(self, ids: bytes | None) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids or b"").cast("I")))


_encoders: dict[str, _Encoder] = {}


def _encoder(tokens: list[bytes], pattern: str, key: str) -> _Encoder:
    """The worker's encoder for this vocabulary, kept between tasks."""
    if key not in _encoders:
        _encoders[key] = _Encoder(tokens, pattern)
    return _encoders[key]


class ByteBpe:
    """Encoding and decoding columns for one vocabulary.

    The vocabulary is read once, where the session runs, and broadcast; its
    size is that of the rank file and does not grow with the data.
    """

    def __init__(self, spark: SparkSession, rank_file: str, pattern: str = SPLIT_PATTERN):
        tokens = read_ranks(rank_file)
        self._shared = spark.sparkContext.broadcast((tokens, pattern))
        self._key = hashlib.sha256(b"\n".join([pattern.encode(), *map(base64.b64encode, tokens)])).hexdigest()

    def encode(self, text: Column) -> Column:
        """Packed token ids of a string column; NULL and empty texts give no tokens."""
        shared, key = self._shared, self._key

        @F.pandas_udf("binary")
        def encode_texts(texts: pd.Series) -> pd.Series:
            return texts.map(_encoder(*shared.value, key).encode)

        return encode_texts(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that packed token ids stand for; NULL gives no bytes."""
        shared, key = self._shared, self._key

        @F.pandas_udf("binary")
        def decode_ids(packed: pd.Series) -> pd.Series:
            return packed.map(_encoder(*shared.value, key).decode)

        return decode_ids(ids)


def rank_file(folder: str | None = None) -> str:
    """The rank file in a folder of tokenizers, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode_documents(docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Documents with ``token_ids`` (packed) and ``n_tokens``; columns of these names are replaced."""
    return (docs.withColumn("token_ids", bpe.encode(F.col("text")))
            .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long")))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the bytes decoded from them."""
    bpe = ByteBpe(spark, rank_file())
    encoded = encode_documents(read_table(spark, folder, "documents").select("doc_id", "text"), bpe)
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(bpe.decode(F.col("token_ids")), 256).alias("decoded_sha256"))
