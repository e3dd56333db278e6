"""Document fingerprints: bottom-k sketches of shingle hashes.

A sketch is the sorted array of the ``SIZE`` smallest distinct 64-bit hashes of
a text's word shingles. A text with fewer shingles is kept whole, so every
estimate from it is exact. Sketches of parts merge into the sketch of the
whole, in any order, and two of them estimate resemblance, containment and
the number of distinct shingles. All of it is made of SQL functions.

Letters count as small ones. Null and wordless texts have an empty sketch; two
empty sketches are alike (1), an empty and another one are not (0).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.words import SHINGLE_WORDS, words

#: Hashes in a sketch. The standard error of a resemblance is 0.044 at most.
SIZE = 128

#: Parts into which a key's hashes are split before its sketch is made.
MERGE_PARTS = 64


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _smallest(hashes: Column, size: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def sketch(text: Column, size: int = SIZE) -> Column:
    """The bottom-k sketch of a text."""

    def shingles(hashes: Column) -> Column:
        n = F.size(hashes)
        return (
            F.when(n == 0, F.array().cast("array<bigint>"))
            .when(n < SHINGLE_WORDS, F.array(F.xxhash64(hashes)))
            .otherwise(
                F.transform(
                    F.sequence(F.lit(0), F.greatest(n - SHINGLE_WORDS, F.lit(0))),
                    lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(SHINGLE_WORDS)]),
                )
            )
        )

    hashed = F.transform(words(F.lower(text)), lambda w: F.xxhash64(w))
    return _smallest(_once(hashed, shingles), size)


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of two parts taken together."""
    return _smallest(F.concat(a, b), size)


def merge_by(df: DataFrame, keys: list[str], column: str, size: int = SIZE) -> DataFrame:
    """One merged sketch for each key.

    A key's hashes are ranked within ``MERGE_PARTS`` parts first, so that a key
    with most of the rows is not sorted in one task.
    """
    hashes = df.select(*keys, F.explode(column).alias("_hash")).distinct()
    part = F.pmod(F.xxhash64("_hash"), F.lit(MERGE_PARTS))
    for by in ([*keys, part], keys):
        rank = F.row_number().over(_window(by))
        hashes = hashes.withColumn("_rank", rank).where(F.col("_rank") <= size).drop("_rank")
    merged = hashes.groupBy(*keys).agg(F.sort_array(F.collect_list("_hash")).alias(column))
    empty = F.array().cast("array<bigint>")
    same = F.lit(True)
    all_keys, merged = df.select(*keys).distinct(), merged.withColumnsRenamed({k: f"_{k}" for k in keys})
    for k in keys:
        same = same & all_keys[k].eqNullSafe(merged[f"_{k}"])
    return all_keys.join(merged, same, "left").select(*keys, F.coalesce(column, empty).alias(column))


def _window(by: list):
    from pyspark.sql import Window

    return Window.partitionBy(*by).orderBy("_hash")


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of either text that both have."""
    both = F.array_intersect(a, b)
    shared = _once(merge(a, b, size), lambda u: F.try_divide(F.size(F.array_intersect(u, both)), F.size(u)))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(F.coalesce(shared, F.lit(0.0)))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too.

    Only hashes up to the smaller of the two sketches' ends are compared: below
    it, both sketches hold every hash of their text.
    """
    last = F.lit(2**63 - 1)
    end = F.least(*[F.when(F.size(x) < size, last).otherwise(F.array_max(x)) for x in (a, b)])

    def share(known: Column) -> Column:
        return F.try_divide(F.size(F.array_intersect(known, b)), F.size(known))

    below = _once(F.struct(end.alias("end"), a.alias("a")), lambda s: F.filter(s["a"], lambda h: h <= s["end"]))
    return F.when(F.size(a) == 0, 1.0).otherwise(F.coalesce(_once(below, share), F.lit(0.0)))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below the size of a sketch."""
    span = F.array_max(a).cast("double") + F.lit(2.0**63)
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) * F.lit(2.0**64) / span)


def as_text(a: Column) -> Column:
    """A sketch as text: its hashes in order, 16 hexadecimal digits each, in base 64."""
    digits = F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0"))
    return F.base64(F.unhex(F.array_join(digits, "")))
