"""Long repeated passages, found on a compacted De Bruijn graph of word sequences.

``LEAST`` words in a row are an edge of the graph. A text is a walk along its
edges, one for each word that such a sequence can start with. An edge that is
walked twice, by one text or by two, is a repeated passage.

A walk is stored in steps. The anchor of an edge is the eight words in it that
hash lowest, so equal edges have equal anchors, and the edges of a step are
neighbours with the same anchor. That makes about a tenth as many rows as
edges. A step whose anchor is nowhere else has no repeated edge.

Steps walked twice are compacted: one that always follows a certain other one,
and is all that ever follows it, continues its path. Paths have no branches, so
all places of a path hold the same words, and reading these words at their
places in the texts verifies the path as a whole. Where the graph branches, a
step is repeated in part only, and its edges are read and compared singly.

Steps are told apart by 64-bit hashes and places by 128-bit digests of their
words. A path whose digest stands alone owes its place to equal hashes of
different words; all edges with its anchors are then compared singly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrow import runs
from panelcast.session import cut_lineage

#: Words in a row that count as a passage when they are repeated.
LEAST = 35

#: Words of an anchor.
ANCHOR = 8

#: Bytes of a text that are hashed at once, unless ``LEAST`` words are longer.
PIECE = 1 << 22

_BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
_BYTES = np.random.default_rng(1).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_PLACE = "doc long, text_id long, start int, edges int"


def tidy(text: bytes | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of a UTF-8 text with one space after each, and where each word starts and ends."""
    given = np.frombuffer((text or b"") + b" ", np.uint8)
    blank = _BLANK[given]
    kept = ~blank
    kept[1:] |= kept[:-1].copy()
    letters = np.where(blank, np.uint8(32), given)[kept]
    ends = np.flatnonzero(blank[kept])
    return letters, np.r_[0, ends[:-1] + 1] if len(ends) else ends, ends


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.cumprod(np.full(size, base, np.uint64)) for base in (_BASE, pow(_BASE, -1, 1 << 64)))


def _hashes(letters: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes the stretches of ``letters`` between given starts and ends."""
    up, down = _powers(1 << int(len(letters)).bit_length())
    total = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(_BYTES[letters] * up[: len(letters)], out=total[1:])

    def between(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = (total[ends] - total[starts]) * down[starts]
        found = (found ^ (found >> np.uint64(32))) * np.uint64(_BASE)
        return found ^ (found >> np.uint64(29))

    return between


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    done = 1
    while 2 * done <= width:
        values, done = np.minimum(values[:-done], values[done:]), 2 * done
    rest = width - done
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def steps(text: bytes | None, least: int = LEAST) -> Iterator[tuple[np.ndarray, ...]]:
    """The walk of a text, a piece at a time: each step's first word, its edges, and hashes of its anchor and words."""
    letters, starts, ends = tidy(text)
    anchor, first = min(ANCHOR, least), 0
    while first + least <= len(ends):
        last = max(first + least, int(np.searchsorted(ends, starts[first] + PIECE)))
        begin, end = starts[first:last] - starts[first], ends[first:last] - starts[first]
        between = _hashes(letters[starts[first] : ends[min(last, len(ends)) - 1]])
        grams = between(begin[: len(begin) - anchor + 1], end[anchor - 1 :])
        # The place in the low half tells which one is lowest, the first of equal ones.
        order = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
        lowest = (_lowest(order, least - anchor + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        step, after = runs(lowest)
        yield first + step, after - step, grams[lowest[step]], between(begin[step], end[after + least - 2])
        first = last - least + 1


def _walk(least: int, bits: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            walks = [(row, *piece) for row, text in enumerate(batch.column("text")) for piece in steps(text.as_py(), least)]
            if walks:
                rows = pa.array(np.repeat([walk[0] for walk in walks], [len(walk[1]) for walk in walks]))
                start, edges, anchor, path = (np.concatenate([walk[k] for walk in walks]) for k in range(1, 5))
                columns = [start.astype(np.int32), edges.astype(np.int32), anchor.view(np.int64), (path >> np.uint64(64 - bits)).view(np.int64)]
                columns = [batch.column("doc").take(rows), batch.column("text_id").take(rows), *map(pa.array, columns)]
                yield pa.record_batch(columns, ["doc", "text_id", "start", "edges", "anchor", "path"])

    return walk


def _read(least: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Digests of the words at the places named in ``steps``: of whole paths, and of single edges."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, list] = {c: [] for c in ("doc", "text_id", "start", "edges", "single", "digest")}
            for doc, text_id, text, walk in zip(*(batch.column(c) for c in ("doc", "text_id", "text", "steps")), strict=True):
                letters, starts, ends = tidy(text.as_py())
                words = memoryview(letters)
                places: list[list] = []
                path = [-1, 0, False]
                for step in walk.as_py():
                    start, edges = step["start"], step["edges"]
                    if step["single"]:
                        places += [[k, 1, True] for k in range(start, start + edges)]
                    if step["whole"]:
                        if step["continues"] and path[0] + path[1] == start:
                            path[1] += edges
                        else:
                            path = [start, edges, False]
                            places.append(path)
                for start, edges, single in places:
                    found["digest"].append(xxhash.xxh3_128_digest(words[starts[start] : ends[start + edges + least - 2]]))
                    for name, value in (("start", start), ("edges", edges), ("single", single)):
                        found[name].append(value)
                found["doc"] += [doc.as_py()] * len(places)
                found["text_id"] += [text_id.as_py()] * len(places)
            kinds = {"doc": pa.int64(), "text_id": pa.int64(), "start": pa.int32(), "edges": pa.int32(), "single": pa.bool_(), "digest": pa.binary()}
            yield pa.record_batch([pa.array(found[c], kind) for c, kind in kinds.items()], list(kinds))

    return read


def _texts(docs: DataFrame) -> DataFrame:
    """Rows with the same ``doc`` and ``text_id`` have the same text, and so the same passages."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc"), F.xxhash64(text).alias("text_id"), text.cast("binary").alias("text"))


def _places(texts: DataFrame, walks: DataFrame, least: int) -> DataFrame:
    """The paths and single edges of ``walks``, read at their places, and whether their words are elsewhere too."""
    read = texts.join(walks, ["doc", "text_id"]).mapInArrow(_read(least), f"{_PLACE}, single boolean, digest binary")
    read = cut_lineage(read, "places")
    shared = read.groupBy("digest", "single").agg(F.count("*").alias("places")).where("places > 1")
    shared = cut_lineage(shared.select("digest", "single", F.lit(True).alias("shared")), "shared")
    return cut_lineage(read.join(shared, ["digest", "single"], "left").where("shared OR NOT single"), "repeated")


def _walks(near: DataFrame, flags: dict[str, Column]) -> DataFrame:
    """One row per text with its steps in order; a text that several rows have is walked once."""
    step = F.struct("start", "edges", *[flag.alias(name) for name, flag in flags.items()])
    return near.groupBy("doc", "text_id").agg(F.sort_array(F.collect_set(step)).alias("steps"))


def _continuing(walks: DataFrame) -> DataFrame:
    """The repeated steps (``path``) that continue another one wherever either of them is."""
    here = F.transform("steps", lambda s, i: F.struct(s, F.get("steps", i - 1).alias("before"), F.get("steps", i + 1).alias("after")))
    rows = walks.select(F.inline(here)).toDF("step", "before", "after").where("step.whole")
    joined = rows.select(
        F.col("step.path").alias("path"),
        F.when(F.expr("before.whole AND before.start + before.edges = step.start"), F.col("before.path")).alias("before"),
        F.when(F.expr("after.whole AND step.start + step.edges = after.start"), F.col("after.path")).alias("after"),
    )
    only = [F.when((F.count(c) == F.count("*")) & (F.min(c) == F.max(c)), F.min(c)).alias(c) for c in ("before", "after")]
    ends = cut_lineage(joined.groupBy("path").agg(*only), "ends")
    follows = ends.where("after IS NOT NULL").select(F.col("path").alias("before"), F.col("after").alias("path"))
    return ends.join(follows, ["path", "before"]).select("path", F.lit(True).alias("continues"))


def repeated_passages(docs: DataFrame, least: int = LEAST, bits: int = 64) -> DataFrame:
    """The places of all passages of at least ``least`` words that ``docs`` (``doc_id``, ``text``) hold twice or more.

    Returns ``doc`` and ``text_id``, which name a text, ``start`` (the passage's
    first word, from 0), ``n_words`` and ``digest``, which is the same wherever
    the passage is. Passages end where the graph branches, so a text's passages
    can overlap. ``bits`` is the length of the hashes that tell steps apart.
    """
    texts = _texts(docs).drop("doc_id")
    walked = cut_lineage(texts.mapInArrow(_walk(least, bits), f"{_PLACE}, anchor long, path long"), "walked")
    # Tables are stored before joins with them, so that Spark can split the joins where a passage is very common.
    anchors = cut_lineage(walked.groupBy("anchor").agg(F.count("*").alias("steps")).where("steps > 1").select("anchor"), "anchors")
    near = cut_lineage(walked.join(anchors, "anchor", "left_semi"), "near")

    place = F.struct("doc", "text_id", "start")
    paths = near.groupBy("anchor", "path").agg(F.count("*").alias("n"), F.min(place).alias("first"))
    branching = paths.groupBy("anchor").agg(F.count("*").alias("paths")).where("paths > 1").select("anchor", F.lit(True).alias("branches"))
    paths = cut_lineage(paths.join(branching, "anchor", "left"), "paths")
    # Where an anchor's steps differ, each is compared edge by edge; of equal ones, one stands for all.
    whole = F.col("n") > 1
    single = F.col("branches").isNotNull() & (~whole | (F.col("first") == place))
    near = cut_lineage(near.join(paths, ["anchor", "path"]).select("doc", "text_id", "start", "edges", "anchor", "path", whole.alias("whole"), single.alias("single")), "steps")

    continuing = cut_lineage(_continuing(_walks(near, {"path": F.col("path"), "whole": F.col("whole")})), "continuing")
    marked = near.where("whole OR single").join(continuing, "path", "left")
    flags = {"whole": F.col("whole"), "single": F.col("single"), "continues": F.coalesce("continues", F.lit(False))}
    found = _places(texts, _walks(marked, flags), least)

    alone = found.where("shared IS NULL")
    if not alone.isEmpty():
        inside = (F.col("at") <= F.col("start")) & (F.col("start") < F.col("at") + F.col("length"))
        alone = alone.select("doc", "text_id", F.col("start").alias("at"), F.col("edges").alias("length"))
        doubtful = near.join(alone, ["doc", "text_id"]).where(inside).select("anchor").distinct()
        again = near.join(cut_lineage(doubtful, "doubtful"), "anchor", "left_semi")
        flags = {"whole": F.lit(False), "single": F.lit(True), "continues": F.lit(False)}
        found = found.unionByName(_places(texts, _walks(again, flags), least))
    return found.where("shared").select("doc", "text_id", "start", (F.col("edges") + least - 1).alias("n_words"), "digest")


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the words of its passages."""
    for batch in batches:
        texts, n_words, n_removed = [], [], []
        for text, passages in zip(batch.column("text"), batch.column("passages"), strict=True):
            letters, starts, ends = tidy(text.as_py())
            change = np.zeros(len(ends) + 1, np.int64)
            if passages.is_valid:
                start, length = (passages.values.field(c).to_numpy() for c in ("start", "n_words"))
                np.add.at(change, start, 1)
                np.add.at(change, start + length, -1)
            removed = np.cumsum(change[:-1]) > 0
            texts.append(letters[~np.repeat(removed, ends + 1 - starts)].tobytes()[:-1])
            n_words.append(len(ends))
            n_removed.append(int(removed.sum()))
        yield pa.record_batch([batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(texts, pa.binary())], ["doc_id", "n_words", "n_removed", "kept"])


def without_repeats(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): its words without those of repeated passages.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the other words
    joined by single spaces. All places of a passage are removed, the first one
    included. Null and empty texts have no words; texts of fewer than ``least``
    words stay whole. Rows that are there twice are two documents with the same
    text, so their passages are repeated.
    """
    passages = repeated_passages(docs, least).groupBy("doc", "text_id").agg(F.collect_list(F.struct("start", "n_words")).alias("passages"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    kept = _texts(docs).join(passages, ["doc", "text_id"], "left").select("doc_id", "text", "passages").mapInArrow(_remove, f"doc_id {kind}, n_words long, n_removed long, kept binary")
    return kept.withColumn("kept", F.col("kept").cast("string"))
