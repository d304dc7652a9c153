"""From raw documents to token ids: the stages of a training corpus.

Each stage takes the documents that the one before kept and returns
documents with the same columns; the last one adds their token ids. Stages
are written as Parquet to the shared checkpoint folder and read again, so a
lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomledger.llm import bpe, decontaminate, lines, perplexity, simhash
from loomledger.session import materialize
from loomledger.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the perplexity classifier rejects."""
    rejected = perplexity.classify(docs, read_table(spark, sf_dir, "labels")).where("not kept").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def cut_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that earlier documents have; ``n_chars`` follows the text."""
    cut = lines.remove_shared_lines(docs).select(docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id of each near-duplicate group."""
    first = simhash.near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    found = decontaminate.find_items(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(materialize(found), "doc_id", "left_anti").select(docs.columns)


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add packed token ids and their number."""
    return bpe.encode_documents(docs, bpe.ByteBpe(spark, bpe.rank_file()))


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", cut_shared_lines),
    ("near dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_text),
    ("token encoding", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
