"""Streaming upserts end equal to the batch tables, whatever the arrival order or restarts."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelcast.plans import bars as PB
from panelcast.plans import streams as PS
from panelcast.plans import training as PT
from panelcast.streaming import bars as SB
from tests.oracle import spark_rows


def _split(src: str, out: str, parts: int, seed: int, order_by: str | None = None) -> list[str]:
    """Write the table at ``src`` as ``parts`` files in shuffled (or ``order_by``) order."""
    table = pq.read_table(src)
    df = table.to_pandas()
    if order_by:
        df = df.sort_values(order_by, kind="stable")
    else:
        df = df.sample(frac=1.0, random_state=seed)
    os.makedirs(out, exist_ok=True)
    paths = []
    for i, chunk in enumerate(np.array_split(df, parts)):
        p = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pandas(chunk.reset_index(drop=True), schema=table.schema, preserve_index=False), p)
        paths.append(p)
    return paths


def test_bar_upserts_equal_batch_in_any_order(spark, sf_small, scratch):
    src = os.path.join(scratch, "src")
    _split(os.path.join(sf_small, "daily_bars.parquet"), src, 5, seed=3)
    root = os.path.join(scratch, "t")
    path = PS.run_bar_upserts(spark, src, root, "*.parquet", max_files_per_trigger=1)
    assert spark_rows(SB.read_bars(spark, path)) == spark_rows(PB.ingest_bars(spark, sf_small))


def test_bar_upserts_resume_after_stop(spark, sf_small, scratch):
    staged = os.path.join(scratch, "staged")
    files = _split(os.path.join(sf_small, "daily_bars.parquet"), staged, 4, seed=11, order_by="ingested_at")
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    root = os.path.join(scratch, "t")
    for f in files[:2]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    PS.run_bar_upserts(spark, src, root, "*.parquet", max_files_per_trigger=1)
    for f in files[2:]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    path = PS.run_bar_upserts(spark, src, root, "*.parquet", max_files_per_trigger=1)
    path = PS.run_bar_upserts(spark, src, root, "*.parquet")  # nothing new: a no-op rerun
    assert spark_rows(SB.read_bars(spark, path)) == spark_rows(PB.ingest_bars(spark, sf_small))


def test_history_upserts_equal_batch(spark, sf_small, scratch):
    src = os.path.join(scratch, "src")
    _split(os.path.join(sf_small, "training_log.parquet"), src, 4, seed=5)
    path = PS.run_history_upserts(spark, src, os.path.join(scratch, "t"), "*.parquet", max_files_per_trigger=1)
    assert spark_rows(SB.read_history(spark, path)) == spark_rows(PT.training_history(spark, sf_small))


def test_registered_stream_queries_run(spark, sf_tiny):
    assert PS.stream_bar_upserts(spark, sf_tiny).count() == PB.ingest_bars(spark, sf_tiny).count()
    assert PS.stream_training_history(spark, sf_tiny).count() == PT.training_history(spark, sf_tiny).count()


def _in_folders(src: str, out: str, name: str) -> str:
    """A data folder whose table ``name`` is a folder of several files."""
    _split(os.path.join(src, f"{name}.parquet"), os.path.join(out, f"{name}.parquet"), 3, seed=1)
    return out


def test_bar_stream_reads_table_of_several_files(spark, sf_tiny, scratch):
    found = PS.stream_bar_upserts(spark, _in_folders(sf_tiny, scratch, "daily_bars"))
    assert spark_rows(found) == spark_rows(PB.ingest_bars(spark, sf_tiny))


def test_history_stream_reads_table_of_several_files(spark, sf_tiny, scratch):
    found = PS.stream_training_history(spark, _in_folders(sf_tiny, scratch, "training_log"))
    assert spark_rows(found) == spark_rows(PT.training_history(spark, sf_tiny))
