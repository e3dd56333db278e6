"""Hard negatives of anchors: near vectors of another label, each a little less alike than a positive.

An anchor's positives are its nearest vectors of the same label. The negatives
of a positive lie in a window of scores below the positive's own, so the windows
of one anchor overlap. The windows' upper limits split the scores into disjoint
slots, and only the best few candidates of each slot are kept: first by each
task that scores a block of vectors, then by Spark before and after it brings an
anchor's slots together. From the lowest slot up, a slot's candidates followed
by the best of the slots below are the best under that slot's limit; what is
left of them above the window's lower limit answers the window. So every
candidate is scored once, however many windows it lies in.

Anchors meet all vectors in cells of two blocks. A cell's size doesn't depend on
the table's, nor on how many vectors have the same label or are equal.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import cut_lineage

POSITIVES = 5
NEGATIVES = 10

#: A negative's score as a share of the positive's, in percent.
LEAST_PERCENT = 30
MOST_PERCENT = 90

#: Anchors and vectors of a cell.
ANCHOR_BLOCK = 2048
VECTOR_BLOCK = 16384

#: Anchors of a cell that are scored at once.
_SOME = 64

#: Scores beyond this count as this, so that a hundred times a score is a 64-bit number too.
_MOST_SCORE = 1 << 56
_NONE = np.iinfo(np.int64).min


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers; shorter ones end in zeros."""
    column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(column), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return rows


def _scores(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products."""
    largest = [float(np.abs(side.astype(float)).max(initial=0)) for side in (anchors, vectors)]
    if largest[0] * largest[1] * anchors.shape[1] < 2**53:
        return (anchors.astype(float) @ vectors.T.astype(float)).astype(np.int64)
    return np.clip(anchors.astype(object) @ vectors.T.astype(object), -_MOST_SCORE, _MOST_SCORE).astype(np.int64)


def _best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest allowed scores of each row, and of all that equal the last of them."""
    if scores.shape[1] > k:
        masked = np.where(allowed, scores, _NONE)
        allowed = allowed & (masked >= np.partition(masked, -k, axis=1)[:, [-k]])
    return np.nonzero(allowed)


def _score_cell(choose: Callable, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Candidates of a cell's anchors: the best ``k`` of each slot, ties to the smaller id."""

    def score(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
        found = [np.empty((4, 0), np.int64)]
        if anchors.num_rows and vectors.num_rows:
            ids, labels = (vectors.column(c).to_numpy() for c in ("vec_id", "label"))
            width = max(pc.max(pc.list_value_length(side.column("vector"))).as_py() for side in (anchors, vectors))
            matrix = _matrix(vectors.column("vector"), width)
            for start in range(0, anchors.num_rows, _SOME):
                some = anchors.slice(start, _SOME)
                own, own_label = (some.column(c).to_numpy()[:, None] for c in ("vec_id", "label"))
                scores = _scores(_matrix(some.column("vector"), width), matrix)
                for slot, allowed in choose(some, scores, own_label == labels, own != ids):
                    row, column = _best(scores, allowed, k)
                    order = np.lexsort((ids[column], -scores[row, column], row))
                    row, column = row[order], column[order]
                    first = np.arange(len(row)) - np.searchsorted(row, row) < k
                    row, column = row[first], column[first]
                    found.append(np.stack([own[row, 0], np.full(len(row), slot), ids[column], scores[row, column]]))
        return pa.table(list(np.concatenate(found, axis=1)), ["anchor_id", "slot", "vec_id", "score"])

    return score


def _positive(anchors: pa.Table, scores: np.ndarray, same: np.ndarray, other: np.ndarray):
    yield 0, same & other


def _negative(anchors: pa.Table, scores: np.ndarray, same: np.ndarray, other: np.ndarray):
    """Candidates by slot: slot k is under the upper limits of the positives 0 to k, and above that of the next."""
    positives = anchors.column("positives").to_pylist()
    count = max(map(len, positives), default=0)
    limits = np.array([[MOST_PERCENT * p for p in row] + [_NONE] * (count - len(row)) for row in positives], np.int64)
    under = 100 * scores[:, :, None] <= limits[:, None, :]
    slot = under.sum(axis=2) - 1
    for k in range(count):
        yield k, ~same & (slot == k)


def _best_in_slots(anchors: DataFrame, vectors: DataFrame, keys: list[str], choose: Callable, k: int) -> DataFrame:
    """Score ``anchors`` against ``vectors``, in cells of equal ``keys``, and keep the best ``k`` of each anchor and slot."""
    blocks = [max(1, -(-df.count() // size)) for df, size in ((anchors, ANCHOR_BLOCK), (vectors, VECTOR_BLOCK))]

    def dealt(df: DataFrame, mine: int) -> DataFrame:
        own = F.pmod(F.xxhash64("vec_id"), F.lit(blocks[mine])).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(blocks[1 - mine] - 1)))
        return df.withColumn(f"block{mine}", own).withColumn(f"block{1 - mine}", every)

    cell = [*keys, "block0", "block1"]
    scored = dealt(anchors, 0).groupBy(*cell).cogroup(dealt(vectors, 1).groupBy(*cell)).applyInArrow(_score_cell(choose, k), "anchor_id long, slot long, vec_id long, score long")
    best = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _answers(slots: Column, count: Column, k: int) -> Column:
    """The best ``k`` candidates of each slot and all below it, merged from the last slot to the first."""
    none = F.array().cast("array<struct<score:bigint,vec_id:bigint>>")
    return F.aggregate(
        F.sequence(count - 1, F.lit(0), F.lit(-1)),
        F.array().cast("array<array<struct<score:bigint,vec_id:bigint>>>"),
        lambda below, slot: F.array_prepend(below, F.slice(F.concat(F.coalesce(slots[slot.cast("long")], none), F.coalesce(F.get(below, F.lit(0)), none)), 1, k)),
    )


def mine(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` (``vec_id``, ``label``, ``vector`` of whole numbers) that are anchors.

    A score is the inner product with the anchor; of equal ones, that with the
    smaller vec_id comes first. Returns, for each anchor (``anchor_id``) and each
    of its first ``positives`` rows of the same label (``positive_id``), the first
    ``negatives`` rows of another label that score between ``LEAST_PERCENT`` and
    ``MOST_PERCENT`` of the positive: their ``rank`` from 1, ``negative_id``, and
    both scores.

    Rows without a vec_id, label or vector, or with a null component, take no
    part. Of rows with the same vec_id, the one with the smallest label and
    vector counts. The shorter of two vectors counts as if it ended in zeros.
    """
    sound = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    rows = vectors.where(sound).select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), F.col("vector").cast("array<bigint>").alias("vector")).alias("row"))
    rows = cut_lineage(rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "vectors")
    anchors = rows.where(is_anchor)

    near = _best_in_slots(anchors, rows, ["label"], _positive, positives)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("rank", "score", F.col("vec_id").alias("id")))).alias("near"))
    anchors = cut_lineage(anchors.join(near, "vec_id").withColumn("positives", F.col("near.score")), "positives")

    best = _best_in_slots(anchors.drop("near"), rows, [], _negative, negatives)
    best = best.groupBy("anchor_id", "slot").agg(F.sort_array(F.collect_list(F.struct("rank", "score", "vec_id"))).alias("best"))
    best = best.withColumn("best", F.transform("best", lambda c: F.struct(c["score"].alias("score"), c["vec_id"].alias("vec_id"))))
    slots = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.map_from_entries(F.collect_list(F.struct("slot", "best"))).alias("slots"))
    answers = anchors.join(slots, "vec_id").select(F.col("vec_id").alias("anchor_id"), F.explode(F.arrays_zip("near", _answers(F.col("slots"), F.size("near"), negatives).alias("answer"))).alias("a"))
    above = F.filter("a.answer", lambda c: 100 * c["score"] >= LEAST_PERCENT * F.col("a.near.score"))
    found = answers.select("anchor_id", F.col("a.near.id").alias("positive_id"), F.posexplode(above).alias("place", "negative"), F.col("a.near.score").alias("positive_score"))
    return found.select("anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("negative.vec_id").alias("negative_id"), "positive_score", F.col("negative.score").alias("negative_score"))
