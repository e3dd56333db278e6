"""Table-writing jobs: reruns replace rather than duplicate, and per-run outputs are laid out as promised."""

from __future__ import annotations

import glob
import os

import pandas as pd
import pytest

from panelcast.plans import bars as PB
from panelcast.plans import scoring as PS
from panelcast.plans import training as PT
from tests.oracle import spark_rows


def test_clean_bars_rerun_is_identical(spark, sf_small, scratch):
    clean, quarantine = PB.write_clean_bars(spark, sf_small, scratch)
    first = spark_rows(spark.read.parquet(clean).drop("year"))
    PB.write_clean_bars(spark, sf_small, scratch)
    again = spark.read.parquet(clean).drop("year")
    assert spark_rows(again) == first
    assert again.count() == again.select("ticker", "trade_date").distinct().count()
    assert spark.read.parquet(quarantine).count() == PB.quarantine_bad_bars(spark, sf_small).count()


def test_summaries_one_ranked_csv_per_run(spark, sf_small, scratch):
    path = PS.write_summaries(spark, sf_small, scratch)
    runs = sorted(glob.glob(os.path.join(path, "run_id=*")))
    assert runs
    for d in runs:
        files = glob.glob(os.path.join(d, "*.csv"))
        assert len(files) == 1
        df = pd.read_csv(files[0])
        assert list(df.columns[:2]) == ["ticker", "rank"]
        assert list(df["rank"]) == list(range(1, len(df) + 1))


def test_rewriting_predictions_replaces_only_written_runs(spark, sf_small, scratch):
    path = PS.write_predictions(spark, sf_small, scratch)
    before = spark.read.parquet(path).groupBy("run_id").count().collect()
    PS.write_predictions(spark, sf_small, scratch)
    after = spark.read.parquet(path).groupBy("run_id").count().collect()
    assert sorted(map(tuple, before)) == sorted(map(tuple, after))
    t = spark.read.parquet(path)
    assert t.count() == t.select("run_id", "ticker", "time_idx", "quantile").distinct().count()


def test_training_history_written_once_per_epoch(spark, sf_small, scratch):
    path = PT.write_training_history(spark, sf_small, scratch)
    PT.write_training_history(spark, sf_small, scratch)
    t = spark.read.parquet(path)
    assert t.count() == t.select("run_id", "epoch").distinct().count() == PT.training_history(spark, sf_small).count()
