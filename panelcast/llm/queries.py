"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import bpe, filter_audit, hard_negatives, html_text, jaccard_join, mixing, range_join, repeats, sharding, toxicity
from panelcast.session import cut_lineage

SHARDS = 40


def even_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of equally many rows, equal texts together where they fit."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("link"),
    )
    placed = sharding.even_shards(cut_lineage(docs, "links"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that the mix takes from each document, with its source's size and target."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sized = cut_lineage(mixing.sized(docs).select("doc_id", "source", "size"), "sizes")
    taken = (F.col("copies") * F.col("size")).cast("long")
    return mixing.mix(sized).select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source", "copies")


def shingle_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their number of shingles and the component of near copies they belong to."""
    return jaccard_join.join_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings with the number of their near copies and the component they belong to."""
    return range_join.near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents encoded with a byte-level BPE vocabulary and decoded again, as counts and digests."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = bpe.encode(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), path)
    return bpe.decode(encoded, path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(bpe.ids_text(F.col("ids")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents scored for toxicity by a model that never saw the labels of the held-out fifth."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = toxicity.score(docs, toxicity.fit(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of all pages, laid out."""
    return html_text.extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages of 35 words or more that are there twice, as counts and a digest."""
    kept = repeats.without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def hard_negatives_of_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hard negatives of every hundredth vector, for each of its five nearest ones of the same label.

    Components are whole numbers, 256 to one. Every seventh vector has a wrong
    label, as mined labels do, so that its near ones count as negatives.
    """
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = vectors.where(sound).select("vec_id", label.alias("label"), scaled.alias("vector"))
    return hard_negatives.mine(vectors, F.col("vec_id") % 100 == 0)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five quality filters removes from all documents, by language, order and step."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return filter_audit.audit(filter_audit.judged(docs, labels), filter_audit.FILTERS)
