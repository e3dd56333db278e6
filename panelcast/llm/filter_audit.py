"""How quality filters interact: what each removes at every place of every order.

A document is removed by the first filter in the order that it fails. Its
removal step is a min-plus product: the minimum over filters of its mask, which
is 0 where it fails and infinite where it passes, plus the filter's position in
the order. The positions are the inverse of the order's permutation.

Documents that fail the same filters share all their steps, so they are counted
first. Only these counts, one for each part and set of failed filters, meet the
orders. Every text is read once, and a digest of it finds exact copies.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import cut_lineage

#: The filters in the order of the bits of ``failed``: few words, repeated words, capitals, symbols, copies.
FILTERS = "ABCDE"

LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
SYMBOLS = b"#$%&*|"
COPY = 1 << FILTERS.index("E")

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_CONTINUED = bytes(range(0x80, 0xC0))  # bytes of a UTF-8 character after its first


def failed(text: bytes) -> int:
    """The filters that a UTF-8 text fails by itself, as bits."""
    words = text.split()
    characters = len(text.translate(None, _CONTINUED))
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    fails = (
        len(words) < LEAST_WORDS,
        100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words),
        100 * capitals > MOST_CAPITALS_PERCENT * characters,
        len(text.translate(None, SYMBOLS)) < len(text),
    )
    return sum(fail << bit for bit, fail in enumerate(fails))


def _judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text.as_py() or b"" for text in batch.column("text")]
        masks = pa.array(map(failed, texts), pa.int32())
        digests = pa.array(map(xxhash.xxh3_128_digest, texts), pa.binary())
        yield pa.record_batch([batch.column("doc_id"), batch.column("part"), masks, digests], ["doc_id", "part", "failed", "digest"])


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``, ``lang``): its part, the filters it fails, and its labels.

    Null texts are empty, and a null language is an empty one. A text is a copy
    if a row with a smaller doc_id has the same; a row without doc_id is none.
    ``good`` and ``toxic`` are 1 where ``labels`` (``doc_id``, ``quality``,
    ``toxic``) has a row that says so, and else 0.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.col("text").cast("binary").alias("text"))
    rows = cut_lineage(rows.mapInArrow(_judge, f"doc_id {kind}, part string, failed int, digest binary"), "judged")
    # Joined by digest and doc_id, so that no key has more rows than a doc_id, however common a text is.
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    told = [F.max((F.col(c) == 1).cast("int")).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))]
    labels = labels.select("doc_id", "quality", "toxic").groupBy("doc_id").agg(*told)
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return (
        rows.join(firsts, ["digest", "doc_id"], "left")
        .join(labels, "doc_id", "left")
        .select(
            "part",
            F.when(copy, F.col("failed") + COPY).otherwise(F.col("failed")).alias("failed"),
            *[F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")],
        )
    )


def _audit(filters: str):
    count = len(filters)
    orders = np.array(list(permutations(range(count))))
    position = np.argsort(orders, axis=1)  # of each filter in each order
    row = np.arange(len(orders))[:, None]

    def audit(counts: pd.DataFrame) -> pd.DataFrame:
        fails = (counts["failed"].to_numpy()[:, None] >> np.arange(count)) & 1 == 1
        n, good, toxic = (counts[c].to_numpy(np.int64) for c in ("n", "good", "toxic"))
        # Orders x masks: the step that removes the documents, or the number of filters if none does.
        step = np.where(fails[None], position[:, None], count).min(axis=2)

        def removed(weight: np.ndarray) -> np.ndarray:
            total = np.zeros((len(orders), count + 1), np.int64)
            np.add.at(total, (row, step), weight[None])
            return total[:, :count]

        gone = removed(n)
        failing = (n @ fails)[orders]
        only = (n @ (fails & (fails.sum(axis=1) == 1)[:, None]))[orders]
        shapley = np.zeros(count, np.int64)
        np.add.at(shapley, orders, gone)
        values = {
            "kept": n.sum() - np.cumsum(gone, axis=1),
            "removed": gone,
            "redundant": failing - gone,
            "unique_fails": only,
            "good_lost": removed(good),
            "toxic_lost": removed(toxic),
            "shapley": shapley[orders],
        }
        names = ["".join(filters[k] for k in order) for order in orders]
        keys = {"part": counts["part"].iloc[0], "filter_order": np.repeat(names, count), "step": np.tile(np.arange(1, count + 1, dtype=np.int32), len(orders))}
        return pd.DataFrame(keys | {name: value.ravel() for name, value in values.items()})

    return audit


def audit(rows: DataFrame, filters: str) -> DataFrame:
    """Per part, order of ``filters`` and step: what the filter at that step does to ``rows``.

    ``rows`` have ``part``, ``failed`` (bit k: fails filter k), and ``good`` and
    ``toxic`` (0 or 1). Each filter is one letter. Returns how many rows are
    ``kept`` after the step and ``removed`` by it, how many fail its filter but
    were removed before (``redundant``) or fail no other one (``unique_fails``),
    how many of the removed were good or toxic, and the filter's removals summed
    over all orders (``shapley``). A part without rows has no result. The result
    has ``len(filters)`` factorial orders for each part.
    """
    if factorial(len(filters)) > 50_000:
        raise ValueError("too many filters to try all their orders")
    counts = rows.groupBy("part", "failed").agg(F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    measures = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    return counts.groupBy("part").applyInPandas(_audit(filters), "part string, filter_order string, step int, " + ", ".join(f"{m} long" for m in measures))
