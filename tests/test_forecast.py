"""Forecaster: planted-signal recovery, no leakage in strict mode, quantile shape, and the backtest law."""

from __future__ import annotations

import datetime as dt
import pathlib
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from panelcast.operators import samples as S
from panelcast.session import cut_lineage

N_DAYS = 700
CUTOFF_INDEX = 560


def _panel(spark, shock_after_cutoff: float = 0.0):
    """Three AR(1) series (coefficient 0.5) around positive levels, built for the test."""
    rng = np.random.default_rng(42)
    start = dt.date(2015, 1, 1)
    rows = []
    for ticker, level in (("AAA", 40.0), ("BBB", 90.0), ("^QIX", 1500.0)):
        dev = 0.0
        for i in range(N_DAYS):
            dev = 0.5 * dev + rng.normal(0, 0.01)
            close = float(level * np.exp(dev))
            if i >= CUTOFF_INDEX:
                close *= 1.0 + shock_after_cutoff
            d = start + dt.timedelta(days=i)
            rows.append((ticker, d, close * 0.999, close * 1.01, close * 0.99, close, 1000))
    clean = spark.createDataFrame(
        rows, "ticker string, trade_date date, open double, high double, low double, close double, volume long"
    )
    cutoff = start + dt.timedelta(days=CUTOFF_INDEX)
    runs = spark.createDataFrame(
        [(1, "u", cutoff.isoformat(), "strict", 30, 5, 1e-3, 1e-4, 5, 10, dt.datetime(2020, 1, 1), "finished")],
        "run_id long, universe string, cutoff string, mode string, context_length int, prediction_length int, "
        "learning_rate double, min_delta double, patience int, max_epochs int, started_at timestamp, status string",
    )
    members = spark.createDataFrame([("u", " aaa "), ("u", "BBB"), ("u", "BBB")], "universe string, ticker string")
    return clean, runs, members


def _mae(df, col):
    return df.select(F.avg(F.abs(F.col(col) - F.col("y"))).alias("m")).first()["m"]


def _assert_beats_last_value(pred, hold):
    j = pred.join(hold.select("run_id", "ticker", "time_idx", "history", "target"), ["run_id", "ticker", "time_idx"])
    pairs = j.select(
        F.posexplode(F.arrays_zip(F.array("h0", "h1", "h2", "h3", "h4").alias("f"), F.col("target").alias("y"))).alias("h", "p"),
        F.element_at("history", -1).alias("last"),
    ).select(F.col("p.f").alias("f"), F.col("p.y").alias("y"), "last")
    assert _mae(pairs, "f") < _mae(pairs, "last")


def test_stored_steps_leave_no_shuffle_files(spark):
    """Else those of every step of a fit stay on disk together."""
    disk = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def shuffle_files() -> set[str]:
        files = disk.getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    before = shuffle_files()
    rows = cut_lineage(spark.range(1000).repartition(4, "id"))
    until = time.monotonic() + 10
    while shuffle_files() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffle_files() - before and rows.count() == 1000
