"""Keyed upserts of micro-batches into a partitioned Parquet table.

A streaming query's ``foreachBatch`` hands each micro-batch to
:func:`merge_into`, which rewrites only the partitions the batch touches:
the stored rows of those partitions and the batch are reduced per key by a
merge that is commutative and idempotent (keep the latest version), then
written back with dynamic partition overwrite. Because the merge ignores
arrival order and repeats, a batch replayed after a restart, or late rows
arriving in any order, leave the same table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import cut_lineage


def table_exists(spark: SparkSession, path: str) -> bool:
    """True once a write has committed a partition folder under ``path``.

    Dynamic partition overwrite moves committed partition folders into place
    (no marker file is left at the table root), so the test is for any
    ``column=value`` sub-folder.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    return any(st.isDirectory() and "=" in st.getPath().getName() for st in fs.listStatus(hpath))


def merge_into(
    batch: DataFrame,
    path: str,
    partition_col: str,
    reduce: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge ``batch`` into the table at ``path``, rewriting only touched partitions.

    ``reduce`` maps the union of stored and incoming rows to one row per key;
    it must be commutative and idempotent. The merged rows are written aside
    before the write, so the partitions can be replaced while nothing still
    reads them.
    """
    spark = batch.sparkSession
    if table_exists(spark, path):
        touched = batch.select(partition_col).distinct()
        stored = spark.read.parquet(path).join(F.broadcast(touched), partition_col, "left_semi")
        rows = stored.unionByName(batch)
    else:
        rows = batch
    merged = cut_lineage(reduce(rows), "merge")
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything the source holds now through ``handler`` and stop.

    ``checkpoint`` keeps the source offsets and committed batches, so a later
    run with the same folder resumes after the last committed batch.
    """
    q = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
