"""Samples, run splits and scalers agree with their SQL statements."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from panelcast.operators import samples as S
from panelcast.plans import samples as P
from panelcast.plans.features import build_features
from tests.oracle import assert_same, duck

CASES = {
    "forecast_samples": (P.forecast_samples, P.SAMPLES_SQL),
    "holdout_samples": (P.holdout_samples, P.HOLDOUT_SAMPLES_SQL),
    "holdout_boundary_index": (P.holdout_boundary_index, P.HOLDOUT_BOUNDARY_SQL),
    "cutoff_presence": (P.cutoff_presence, P.CUTOFF_PRESENCE_SQL),
    "target_scaling_stats": (P.target_scaling_stats, P.TARGET_SCALING_SQL),
    "ticker_codes": (P.ticker_codes, P.TICKER_CODES_SQL),
    "drift_baseline_top10": (P.drift_baseline_top10, P.DRIFT_BASELINE_TOP10_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("sf", ["sf0.01", "odd", "sf0.001"])
def test_matches_sql(spark, data_root, name, sf):
    job, sql = CASES[name]
    d = f"{data_root}/{sf}"
    assert_same(job(spark, d), duck(d), sql, rel=1e-6, abs_=1e-6)


@pytest.mark.parametrize("n,expected", [(34, 0), (35, 1), (40, 6)])
def test_sample_counts(spark, n, expected):
    start = dt.date(2020, 1, 1)
    rows = [("A", start + dt.timedelta(days=i), float(10 + i)) for i in range(n)]
    df = spark.createDataFrame(rows, "ticker string, trade_date date, close double")
    smp = S.windows(df).collect()
    assert len(smp) == expected
    for r in smp:
        assert r.history == [float(10 + j) for j in range(r.time_idx - 30, r.time_idx)]
        assert r.target == [float(10 + j) for j in range(r.time_idx, r.time_idx + 5)]
