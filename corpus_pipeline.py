"""Prepare a corpus for training: drop toxic documents and near copies, mix sources, encode.

Each stage takes the documents that the one before it kept. ``run`` writes
every stage's result to the shared folder and reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import bpe, jaccard_join, mixing, toxicity
from panelcast.session import cut_lineage

#: The columns of documents; others that a table has besides aren't carried along.
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    model = toxicity.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    kept = toxicity.score(docs.select(*COLUMNS, F.col("text").alias("body")), model).where("score < 0.5")
    return kept.withColumnRenamed("body", "text").select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near copies, that with the smallest doc_id.

    Rows with the same doc_id and different texts are different documents. Of
    rows with the same doc_id and text, one stays. Rows without a doc_id can't
    be compared and stay.
    """
    key = ["doc_id", "text_id"]
    texts = jaccard_join.join_texts(docs).groupBy(*key).agg(F.first("group").alias("group"), F.count("*").alias("rows"))
    texts = cut_lineage(texts, "texts")
    first = texts.where("group IS NOT NULL").groupBy("group").agg(F.min(F.struct(*key)).alias("first"))
    texts = texts.join(first, "group", "left").withColumn("stays", F.col("first").isNull() | (F.col("first") == F.struct(*key)))
    docs = docs.select(*COLUMNS, jaccard_join.text_id().alias("text_id"))
    single = docs.join(texts.where("NOT stays OR rows > 1").select(key), key, "left_anti")
    repeated = docs.join(texts.where("stays AND rows > 1").select(key), key, "left_semi").dropDuplicates(key)
    return single.unionByName(repeated).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.repeated(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's token ids."""
    encoded = bpe.encode(docs.select("doc_id", "source", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return encoded.select("doc_id", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
