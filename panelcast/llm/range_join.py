"""Near copies among embeddings: an exact range join by cosine similarity.

On unit vectors, a cosine of at least ``LEAST`` is a distance of at most
``REACH``. Each label gets pivots; a vector's home cell is that of its nearest
one. By the triangle inequality, a vector can only be within reach of one at
home with pivot q if its own distance to q exceeds that to its nearest pivot p
by no more than twice the reach. For the straight distances used here the plane
halfway between p and q gives a tighter bound, and both must hold.

In many dimensions most cells are within reach of a vector, so it isn't copied to
each. Neighbouring cells form groups as large as a task can hold, and a vector is
copied once to each group with a cell within reach. Every pair is counted once
from each side, where the other vector is at home.

Equal vectors are joined before and compared once. Groups with many members are
compared in blocks. Pivots, groups and blocks decide only how fast this is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.arrow import runs, whole_groups
from panelcast.llm.components import components
from panelcast.session import cut_lineage

LEAST = 0.98

#: Vectors for each pivot, and the most pivots a label can have.
CELL = 2000
PIVOTS = 256

#: Components of all vectors that a task compares with as many others.
BLOCK = 2_000_000


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one dimension as the rows of a matrix, scaled to length 1."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # very large and very small ones keep their digits
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _groups(pivots: np.ndarray, cells: int) -> np.ndarray:
    """The group of each pivot's cell, with ``cells`` in each: every next one is the nearest of those left."""
    left, order = np.ones(len(pivots), dtype=bool), [0]
    for _ in range(len(pivots) - 1):
        left[order[-1]] = False
        order.append(int(np.where(left, pivots @ pivots[order[-1]], -np.inf).argmax()))
    groups = np.empty(len(pivots), np.int32)
    groups[order] = np.arange(len(pivots)) // cells
    return groups


def _deal(pivots: dict[tuple[int, int], np.ndarray], groups: dict[tuple[int, int], np.ndarray], reach: float):
    """Send vectors to the group of their home cell and to all that may hold one within reach."""
    slack = 1e-9

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, width = batch.column("label").to_numpy(), batch.column("width").to_numpy()
            for key in np.unique(np.stack([label, width]), axis=1).T:
                part = batch.filter(pa.array((label == key[0]) & (width == key[1])))
                vectors, near = _matrix(part.column("vector")), pivots[int(key[0]), int(key[1])]
                likeness = vectors @ near.T
                distance = np.sqrt(np.maximum(2 - 2 * likeness, 0))
                home = likeness.argmax(axis=1)
                rows = np.arange(len(vectors))
                between = np.sqrt(np.maximum(2 - 2 * near @ near.T, 0))[home]
                plane = likeness[rows, home][:, None] - likeness <= between * reach + slack
                triangle = distance - distance[rows, home][:, None] <= 2 * reach + slack
                in_cell = plane & triangle
                in_cell[rows, home] = True
                group = groups[int(key[0]), int(key[1])]
                in_group = np.stack([in_cell[:, group == g].any(axis=1) for g in range(group.max() + 1)], axis=1)
                row, cell = np.nonzero(in_group)
                chosen = part.take(pa.array(row))
                columns = [chosen.column(c) for c in ("label", "width", "first_id", "copies", "vector")]
                yield pa.record_batch([*columns, pa.array(cell.astype(np.int32)), pa.array(cell == group[home][row])], ["label", "width", "first_id", "copies", "vector", "part", "home"])

    return deal


def _compare(least: float):
    """Links of the members of each part of a cell: how many each has, and enough of them to join all."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "part"):
            part = table.column("part").to_numpy()
            for start, end in zip(*runs(part), strict=True):
                cell = table.slice(start, end - start)
                ids, copies = cell.column("first_id").to_numpy(), cell.column("copies").to_numpy()
                asks, home = (cell.column(c).to_numpy(zero_copy_only=False) for c in ("asks", "answers"))
                vectors = _matrix(cell.column("vector"))
                ask, answer = np.flatnonzero(asks), np.flatnonzero(home)
                found, tree = np.zeros(len(ids), np.int64), np.arange(len(ids))
                above = []
                for some in range(0, len(ask), 128):
                    mine = ask[some : some + 128]
                    near = vectors[mine] @ vectors[answer].T >= least
                    near &= ids[mine][:, None] != ids[answer][None, :]
                    found[mine] += near @ copies[answer]
                    for k in np.flatnonzero(near.any(axis=1)):
                        i, others = mine[k], answer[near[k]]
                        for root, first in zip(*np.unique(tree[others], return_index=True), strict=True):
                            if root != tree[i]:
                                above.append((ids[i], ids[others[first]], 0))
                                tree[tree == root] = tree[i]
                linked = np.flatnonzero(found)
                rows = np.array([*above, *zip(ids[linked], ids[linked], found[linked], strict=True)], np.int64).reshape(-1, 3)
                yield pa.record_batch([pa.array(rows[:, k]) for k in range(3)], ["a", "b", "found"])

    return compare


def near_vectors(vectors: DataFrame, least: float = LEAST) -> DataFrame:
    """Per row of ``vectors`` (``vec_id``, ``embedding``, ``label``): its links and component.

    Rows are linked if their labels are equal and their cosine is at least
    ``least``. Returns ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest vec_id that links reach) and ``kept``
    (whether that is the row's own). Vectors that are null, empty or zero or
    have null or non-finite parts, and rows without a label, link with nothing,
    as do vectors of different lengths.
    """
    spark = vectors.sparkSession
    reach = float(np.sqrt(2 - 2 * least))
    vector = F.col("embedding").cast("array<double>")
    sound = F.col("label").isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.when(sound, vector).alias("vector"))
    # Minus zero equals zero.
    rows = cut_lineage(rows.withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0))), "vectors")
    classes = rows.where("vector IS NOT NULL").groupBy("label", "vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    classes = cut_lineage(classes.withColumn("width", F.size("vector").cast("long")), "classes")

    # At most PIVOTS vectors for a label and length.
    order = Window.partitionBy("label", "width").orderBy(F.xxhash64("first_id"), "first_id")
    wanted = classes.groupBy("label", "width").agg(F.count("*").alias("members"), F.least(F.ceil(F.count("*") / CELL), F.lit(PIVOTS)).alias("pivots"))
    chosen = classes.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PIVOTS).join(wanted, ["label", "width"]).where("rank <= pivots")
    pivots: dict[tuple[int, int], list] = {}
    members: dict[tuple[int, int], int] = {}
    for r in chosen.orderBy("label", "width", "rank").select("label", "width", "vector", "members").collect():
        pivots.setdefault((r["label"], r["width"]), []).append(r["vector"])
        members[r["label"], r["width"]] = r["members"]
    unit = {k: _matrix(pa.array(v, pa.list_(pa.float64()))) for k, v in pivots.items()}

    groups = {k: _groups(v, max(1, BLOCK * len(v) // (members[k] * k[1]))) for k, v in unit.items()}

    dealt = classes.mapInArrow(_deal(unit, groups, reach), "label long, width long, first_id long, copies long, vector array<double>, part int, home boolean")
    dealt = cut_lineage(dealt, "groups")
    key = ["label", "width", "part"]

    def blocks(members) -> Column:
        return F.greatest(F.ceil(members * F.first("width") / BLOCK), F.lit(1)).cast("int")

    sizes = dealt.groupBy(*key).agg(blocks(F.count("*")).alias("asking"), blocks(F.count_if("home")).alias("answering"))
    dealt = dealt.join(sizes, key)
    dealt = dealt.withColumn("from", F.pmod(F.xxhash64("first_id"), F.col("asking")).cast("int"))
    dealt = dealt.withColumn("to", F.pmod(F.xxhash64("first_id", F.lit(1)), F.col("answering")).cast("int"))
    # All members ask, each block of them those at home, block by block.
    asks = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("answering") - 1)))
    asks = asks.select(*key, "from", F.col("other").alias("to"), "first_id", "copies", "vector", F.lit(True).alias("asks"), (F.col("home") & (F.col("to") == F.col("other"))).alias("answers"))
    answers = dealt.where("home").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("asking") - 1))).where(F.col("other") != F.col("from"))
    answers = answers.select(*key, F.col("other").alias("from"), "to", "first_id", "copies", "vector", F.lit(False).alias("asks"), F.lit(True).alias("answers"))
    parts = asks.unionByName(answers).select(F.xxhash64(*key, "from", "to").alias("part"), "first_id", "copies", "vector", "asks", "answers")
    found = parts.repartition("part").sortWithinPartitions("part").mapInArrow(_compare(least), "a long, b long, found long")
    found = cut_lineage(found, "found")

    counts = found.where("a = b").groupBy(F.col("a").alias("first_id")).agg(F.sum("found").alias("found"))
    joined = components(found.select("a", "b")).withColumnRenamed("node", "first_id")
    classes = classes.join(counts, "first_id", "left").join(joined, "first_id", "left")
    classes = classes.select("label", "vector", (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first_id").alias("component_id"))
    same = (rows["label"] == classes["label"]) & (rows["vector"] == classes["vector"])
    out = rows.join(classes, same, "left").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
