"""Running totals over keys that may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def add_total_before(df: DataFrame, name: str, value: Column, by: list[str], buckets: list[Column], order: list[Column]) -> DataFrame:
    """Add the total of a whole-numbered ``value`` over the earlier rows of the same key.

    A key's rows come in the order of ``buckets``, and by ``order`` within one.
    Only the buckets' totals are lined up for the whole key, so no task sorts
    more rows than one bucket has. Keys and buckets may be null.
    """
    keys = [f"_bucket{i}" for i in range(len(buckets))]
    rows = df.withColumns(dict(zip(keys, buckets)) | {"_value": value.cast("long")})
    totals = rows.groupBy(*by, *keys).agg(F.sum("_value").alias("_total"))
    before = Window.partitionBy(*by).orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*[F.col(k).alias(f"_at_{k}") for k in [*by, *keys]], F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start"))
    same = F.lit(True)
    for k in [*by, *keys]:
        same = same & rows[k].eqNullSafe(starts[f"_at_{k}"])
    within = Window.partitionBy(*by, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    joined = rows.join(starts, same).withColumn(name, F.col("_start") + F.coalesce(F.sum("_value").over(within), F.lit(0)))
    return joined.select(*df.columns, name)
