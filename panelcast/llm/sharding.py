"""Even shards that keep linked documents together: balanced label propagation.

Documents start in shards by a hash. In each round, the documents that share a
link ask to move to where most of them are, among the shards that can take them
all; a link with more documents than any shard can take asks for several, and
fills one after the other. Shards grant what they have room for, large links
first. What no shard granted is laid out link by link over the places left, the
largest remainders in the emptiest shards, and documents without links fill the
rest. So every shard has the same number of rows, give or take one.

Rounds work on one row for each link and shard, not on documents or pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.running import add_total_before
from panelcast.session import cut_lineage

ROUNDS = 4

#: Running totals over links are taken in so many parts, by a hash of the link.
PARTS = 1024

#: The documents of a link are dealt to so many parts for each shard, so that no task has to take them all.
PIECES = 16


def _largest_first(rows: Column) -> Column:
    """A number that is smaller for more rows, the same for similar ones."""
    return -F.floor(F.log2(rows))


def _grants(near: DataFrame, free: list[int]) -> DataFrame:
    """How many documents of a link may move to which shard, as ``link``, ``shard`` and ``n``."""
    room, left = F.get(F.array(*[F.lit(n).cast("long") for n in free]), F.col("shard")), F.col("left")
    able = near.withColumn("room", room).where(F.col("room") >= F.when(left <= max(free), left).otherwise(1))
    best = Window.partitionBy("link").orderBy(F.desc(F.least("room", left)), F.desc("votes"), F.xxhash64("link", "shard"))
    before = F.coalesce(F.sum("room").over(best.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    asked = able.withColumn("before", before).where(F.col("before") < left)
    asked = cut_lineage(asked.select("link", "shard", "room", F.least("room", left - F.col("before")).alias("n")), "asked")
    part = F.pmod(F.xxhash64("link"), F.lit(PARTS))
    asked = add_total_before(asked, "so_far", F.col("n"), ["shard"], [_largest_first(F.col("n")), part], [F.desc("n"), F.col("link")])
    return asked.where(F.col("so_far") + F.col("n") <= F.col("room")).select("link", "shard", "n")


def even_shards(docs: DataFrame, shards: int, rounds: int = ROUNDS) -> DataFrame:
    """Add ``shard`` and ``slot``, a document's place in its shard from 0 on without gaps.

    ``docs`` has ``doc_id`` and ``link``; rows with equal links belong together,
    and null ones with nothing. It is read once for each use, so it should be a
    stored table. Shards hold equally many rows, or one more or less. A link
    with more rows than a shard fills as few shards as have room for it.
    """
    total = docs.count()
    size = [total // shards + (s < total % shards) for s in range(shards)]
    free = list(size)
    rows = docs.withColumn("_piece", F.pmod(F.xxhash64("doc_id"), F.lit(shards * PIECES)).cast("int"))
    pieces = cut_lineage(rows.where("link IS NOT NULL").groupBy("link", "_piece").agg(F.count("*").alias("n")), "pieces")
    votes = pieces.groupBy("link", (F.col("_piece") % shards).alias("shard")).agg(F.sum("n").alias("votes"))
    near = cut_lineage(votes.withColumn("left", F.sum("votes").over(Window.partitionBy("link"))).where("left > 1"), "near")
    grants = [near.select("link", "shard", F.col("left").alias("n")).limit(0)]
    for _ in range(rounds):
        grants.append(cut_lineage(_grants(near, free), "grants"))
        for r in grants[-1].groupBy("shard").agg(F.sum("n").alias("n")).collect():
            free[r["shard"]] -= r["n"]
        met = grants[-1].groupBy("link").agg(F.sum("n").alias("met"))
        near = near.join(met, "link", "left").withColumn("left", F.col("left") - F.coalesce("met", F.lit(0)))
        near = cut_lineage(near.where("left > 0").drop("met"), "near")

    # A link's documents are numbered; each of its shards takes those up to an end.
    spans = reduce(DataFrame.unionByName, grants).withColumn("end", F.sum("n").over(Window.partitionBy("link").orderBy("shard", "n").rowsBetween(Window.unboundedPreceding, 0)))
    spans = spans.groupBy("link").agg(F.sort_array(F.collect_list(F.struct("end", "shard"))).alias("_spans"))
    spans = spans.join(near.groupBy("link").agg(F.first("left").alias("_left")), "link", "full")
    earlier = Window.partitionBy("link").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.select("link", "_piece", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_start")).join(spans, "link")
    number = F.col("_start") + F.row_number().over(Window.partitionBy("link", "_piece").orderBy("doc_id")) - 1
    placed = rows.join(starts, ["link", "_piece"], "left").withColumn("_number", number)
    placed = placed.withColumn("shard", F.get(F.filter("_spans", lambda span: span["end"] > F.col("_number")), F.lit(0))["shard"])
    placed = cut_lineage(placed.drop("_start", "_spans", "_number"), "placed")

    one, order = F.lit(1), [F.col("link"), F.col("doc_id")]
    fits = add_total_before(placed.where("shard IS NOT NULL"), "slot", one, ["shard"], [F.col("_piece")], order)
    left = F.coalesce("_left", one)
    buckets = [_largest_first(left), F.pmod(F.xxhash64(F.coalesce("link", "doc_id")), F.lit(PARTS)), F.when(left > PARTS, F.col("_piece"))]
    rest = add_total_before(placed.where("shard IS NULL").drop("shard"), "_place", one, [], buckets, order)
    emptiest = sorted(range(shards), key=lambda s: -free[s])
    ends = [sum(free[s] for s in emptiest[: k + 1]) for k in range(shards)]
    at = F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end <= F.col("_place")))
    shift = F.array(*[F.lit(size[s] - end) for s, end in zip(emptiest, ends)])
    rest = rest.withColumn("shard", F.get(F.array(*map(F.lit, emptiest)), at)).withColumn("slot", F.col("_place") + F.get(shift, at))
    return fits.unionByName(rest.drop("_place")).drop("_piece", "_left").withColumn("slot", F.col("slot").cast("long"))
