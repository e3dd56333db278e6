"""Mix sources to target weights by systematic sampling.

Every source gets a share of the corpus's words by its weight, but no more
than ``MOST_COPIES`` times what it has; the excess goes to the others by
weight. A document's expected copies are its source's target over its size.
Laid end to end within the source, they cross whole numbers; shifted by one
random offset, a document is emitted once for each whole number it crosses.
So each document's copies are its expected number rounded up or down, and as
documents are laid out by size, a source's words stay close to its target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.running import add_total_before
from panelcast.llm.words import word_count

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3

#: Parts of one expected copy: expected copies are added up as whole numbers.
PARTS = 1 << 24

#: Documents of one size and source are laid out in so many parts.
SPREAD = 16


def source_targets(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Words each source has and the words the mix takes from it.

    Sources take the weights in turn by code point order, a null source last.
    With sources in the order of size over weight, those at their limit come
    first: one is if its share of what the earlier ones leave exceeds it.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    sizes = sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights)))))
    by_need = Window.orderBy(F.col("source_size") / F.col("weight"), F.asc_nulls_last("source"))
    earlier, later = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    limit = F.col("source_size") * F.lit(float(most))
    left = F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(earlier), F.lit(0))
    sizes = sizes.withColumns({"limit": limit, "rate": left / F.sum("weight").over(later)})
    sizes = sizes.withColumn("free", F.col("rate") * F.col("weight") < F.col("limit"))
    everyone = by_need.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rate = F.first(F.when(F.col("free"), F.col("rate")), ignorenulls=True).over(everyone)
    target = F.least(F.col("limit"), F.coalesce(rate * F.col("weight"), F.col("limit")))
    return sizes.select("source", "source_size", target.alias("target"))


def mix(docs: DataFrame, seed: int = 0, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, how often the mix takes a document.

    ``docs`` has ``doc_id``, ``source`` and ``size``, a number of words. The same rows and seed
    give the same mix. Documents without words may be taken too; they add none.
    """
    targets = source_targets(docs, weights, most).withColumnRenamed("source", "_source")
    rows = docs.join(targets, docs["source"].eqNullSafe(targets["_source"])).drop("_source")
    expected = F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * PARTS)).otherwise(0).cast("long")
    rows = rows.withColumn("_expected", expected)
    part = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(SPREAD))
    rows = add_total_before(rows, "_before", F.col("_expected"), ["source"], [F.col("size"), part], [F.col("doc_id")])
    shifted = F.col("_before") + F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(PARTS))
    passed = F.shiftright(shifted, PARTS.bit_length() - 1)
    copies = F.shiftright(shifted + F.col("_expected"), PARTS.bit_length() - 1) - passed
    return rows.withColumn("copies", copies).drop("_expected", "_before")


def sized(docs: DataFrame) -> DataFrame:
    """Documents with their number of words as ``size``."""
    return docs.withColumn("size", word_count(F.col("text")))


def repeated(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it."""
    mixed = mix(sized(docs.select("doc_id", "text", "lang", "source", "n_chars"))).where("copies > 0")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc_id", "text", "lang", "source", "n_chars")
