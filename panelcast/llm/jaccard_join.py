"""Join documents by the Jaccard similarity of their word shingles, exactly.

Two documents are linked if they share at least 75% of the shingles that
either has. This is a T-occurrence search: a partner of a document with n
shingles stands in at least T = 3n/4 of the inverted lists of its shingles. As
in DivideSkip, the T - 1 longest lists can be left out of the merge, since a
partner stands in at least one of the others; the long lists are then only
probed for the candidates found.

1. Texts with equal sets become one class. Shingles with long lists are found.
2. Each class sends its n - T + 1 shingles with the shortest lists to their
   lists. Where list neighbours can be partners by their sizes and positions,
   they meet in the cell of the smallest class of the list. Near copies have
   most lists in common, and so meet in few cells.
3. Cells search their documents independently. Large cells are dealt out in
   blocks, and each pair of blocks is searched by itself.
4. Linked classes are joined to components.

Which lists count as long decides only how fast this is, never what is found.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrow import runs, whole_groups
from panelcast.llm.components import Forest, components
from panelcast.llm.words import shingle_set
from panelcast.session import cut_lineage

#: A list is long from so many classes on; so many of the longest are told to all tasks (1 MB).
LONG_LIST = 50
LONG_LISTS = 1 << 17

#: Shingles counted together in a task, and documents of a cell searched together.
COUNTED_SHINGLES = 1 << 22
BLOCK = 2000


def _least_overlap(n: int) -> int:
    """Shingles that a partner of a document with n shares at least."""
    return -(-3 * n // 4)


def _set_id(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def _texts(batch: pa.RecordBatch) -> Iterator[bytes | None]:
    for text in batch.column("text").cast(pa.binary()):
        yield text.as_py()


def _describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's number of shingles and the id of its set; then how many sets have a shingle, if several here do."""
    names = ["doc_id", "text_id", "set_id", "n", "shingle"]
    seen: dict[int, np.ndarray] = {}
    held = 0

    def counted() -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate([*seen.values(), np.empty(0, np.uint64)]), return_counts=True)
        values, counts = values[counts > 1].view(np.int64), counts[counts > 1]
        none = pa.nulls(len(values), pa.int64())
        return pa.record_batch([none, none, none, pa.array(counts, pa.int64()), pa.array(values)], names)

    for batch in batches:
        ids, sizes = [], []
        for text in _texts(batch):
            shingles = shingle_set(text)
            ids.append(_set_id(shingles))
            sizes.append(len(shingles))
            if ids[-1] not in seen:
                seen[ids[-1]] = shingles
                held += len(shingles)
            if held > COUNTED_SHINGLES:
                yield counted()
                seen, held = {}, 0
        yield pa.record_batch([batch.column("doc_id"), batch.column("text_id"), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.nulls(len(ids), pa.int64())], names)
    yield counted()


def _postings(long_lists):
    """Each set's shingles that are merged, those with long lists last, with their places in that order."""

    def post(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        long = np.frombuffer(long_lists.value, np.uint64)
        seen: set[int] = set()
        for batch in batches:
            found, sets, sizes, places = [], [], [], []
            for text in _texts(batch):
                shingles = shingle_set(text)
                set_id = _set_id(shingles)
                if not len(shingles) or set_id in seen:
                    continue
                seen.add(set_id)
                if len(long):
                    is_long = long[np.minimum(np.searchsorted(long, shingles), len(long) - 1)] == shingles
                    shingles = np.concatenate([shingles[~is_long], shingles[is_long]])
                merged = len(shingles) - _least_overlap(len(shingles)) + 1
                found.append(shingles[:merged])
                sets.append(set_id)
                sizes.append(len(shingles))
                places.append(merged)
            if found:
                count = np.array(places)
                place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                columns = [np.concatenate(found).view(np.int64), np.repeat(np.array(sets, np.int64), count), np.repeat(np.array(sizes, np.int32), count), place.astype(np.int32)]
                yield pa.record_batch([pa.array(c) for c in columns], ["shingle", "set_id", "n", "place"])

    return post


def _meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cells in which members of the same list meet; rows come sorted by shingle and size."""
    for lists in whole_groups(batches, "shingle"):
        shingle, set_id, n, place = (lists.column(c).to_numpy() for c in ("shingle", "set_id", "n", "place"))
        n, place = n.astype(np.int64), place.astype(np.int64)
        for _ in range(3):
            # A set with this shingle as its first common one has partners between these sizes.
            starts, ends = runs(shingle)
            of_list = np.repeat(np.arange(len(starts)), ends - starts) << 32
            most = (7 * (n - place)) // 3 - n
            first = np.searchsorted(of_list + n, of_list - (-3 * n // 4), "left")
            last = np.searchsorted(of_list + n, of_list + np.maximum(most, 0), "right")
            kept = last - first - ((n <= most) & (n > 0)) > 0
            shingle, set_id, n, place = shingle[kept], set_id[kept], n[kept], place[kept]
        if len(n):
            apart = np.r_[True, (shingle[1:] != shingle[:-1]) | (4 * n[:-1] < 3 * n[1:])]
            starts, ends = runs(np.cumsum(apart))
            cell = np.repeat(np.minimum.reduceat(set_id, starts), ends - starts)
            pairs = np.unique(np.stack([cell, set_id]), axis=1)
            yield pa.record_batch([pa.array(pairs[0]), pa.array(pairs[1])], ["cell", "set_id"])


def linked(sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links between sorted shingle sets, by position: enough of them to join all that are linked."""
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    forest = Forest(len(sets))
    lists: dict[int, list[int]] = {}
    for place, i in enumerate(order):
        shingles = sets[i]
        own = shingles.tolist()
        least = _least_overlap(len(own))
        shared = sorted((s for s in own if s in lists), key=lambda s: len(lists[s]))
        if own and len(shared) >= least:
            short, long = shared[: len(shared) - least + 1], np.sort(np.array(shared[len(shared) - least + 1 :], np.uint64))
            merged = [(-sum(1 for _ in same), other) for other, same in groupby(heapq.merge(*[lists[s] for s in short]))]
            for count, other in sorted(merged):
                j = order[other]
                theirs = sets[j]
                if 4 * len(theirs) < 3 * len(own) or forest.root(i) == forest.root(j):
                    continue
                probed = theirs[np.minimum(np.searchsorted(theirs, long), len(theirs) - 1)] == long
                both = int(probed.sum()) - count
                if 100 * both >= 75 * (len(own) + len(theirs) - both) and forest.join(i, j):
                    yield i, j
        for s in own:
            lists.setdefault(s, []).append(place)


def _search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each cell; rows come sorted by cell."""
    for cells in whole_groups(batches, "part"):
        part, set_id = (cells.column(c).to_numpy() for c in ("part", "set_id"))
        texts = cells.column("text").cast(pa.binary())
        a, b = [], []
        for start, end in zip(*runs(part), strict=True):
            sets, ids = [], []
            for k in range(start, end):
                shingles = shingle_set(texts[k].as_py())
                if _set_id(shingles) == set_id[k]:  # of rows with the same doc_id, the one that is meant
                    sets.append(shingles)
                    ids.append(set_id[k])
            for i, j in linked(sets):
                a.append(ids[i])
                b.append(ids[j])
        yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def text_id() -> Column:
    """Tells apart the texts of rows with the same doc_id."""
    return F.xxhash64("text")


def join_documents(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_shingles`` and ``component_id``.

    The component is the smallest doc_id that links reach. Null and wordless
    texts have no shingles and no links. Rows with a null doc_id are left out.
    """
    return join_texts(docs).select("doc_id", "n_shingles", "component_id")


def join_texts(docs: DataFrame) -> DataFrame:
    """As ``join_documents``, with the row's ``text_id`` and its ``group``.

    Rows are in the same group if links join their texts, whatever their
    doc_ids. Texts without shingles have none.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    told = docs.withColumn("text_id", text_id()).mapInArrow(_describe, "doc_id long, text_id long, set_id long, n long, shingle long")
    told = cut_lineage(told, "sets")
    counts = told.where("shingle IS NOT NULL").groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= LONG_LIST)
    longest = counts.orderBy(F.desc("n"), "shingle").limit(LONG_LISTS).select("shingle").toPandas()["shingle"].to_numpy(np.int64)
    long_lists = spark.sparkContext.broadcast(np.sort(longest.view(np.uint64)).tobytes())

    described = told.where("shingle IS NULL").select("doc_id", "text_id", "set_id", "n")
    # A stored table, so that joins with it can split a class with very many copies.
    classes = cut_lineage(described.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id")), "classes")
    postings = docs.mapInArrow(_postings(long_lists), "shingle long, set_id long, n int, place int")
    lists = postings.repartition("shingle").sortWithinPartitions("shingle", "n")
    met = cut_lineage(lists.mapInArrow(_meet, "cell long, set_id long").distinct(), "cells")

    blocks = met.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("members")).where("members > 1")
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    met = met.join(blocks, "cell").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    part = F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other"))
    members = met.select("set_id", part.alias("part")).distinct().join(classes, "set_id").withColumnRenamed("first_id", "doc_id")
    parts = members.groupBy("doc_id", "set_id").agg(F.collect_list("part").alias("parts"))
    cells = docs.join(parts, "doc_id").select(F.explode("parts").alias("part"), "doc_id", "set_id", "text")
    links = cells.repartition("part").sortWithinPartitions("part").mapInArrow(_search, "a long, b long")

    joined = components(links).withColumnRenamed("node", "set_id").join(classes, "set_id")
    least = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    joined = joined.join(least, "component").select("set_id", "component", "component_id")
    return (
        described.join(classes, "set_id", "left")
        .join(joined, "set_id", "left")
        .select(
            "doc_id",
            "text_id",
            F.col("n").alias("n_shingles"),
            F.coalesce("component_id", "first_id", "doc_id").alias("component_id"),
            F.when(F.col("n") > 0, F.coalesce("component", "set_id")).alias("group"),
        )
    )
