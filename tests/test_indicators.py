"""Indicators on a small exact case, and properties: order, partitioning and other series do not matter."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from panelcast.operators import indicators as I

START = dt.date(2021, 3, 1)
COLS = ("ticker string, trade_date date, open double, high double, low double, close double, volume long")


def _frame(spark, series: dict[str, list[tuple[float, float, float]]], partitions: int = 1):
    rows = []
    for t, bars in series.items():
        for i, (h, lo, c) in enumerate(bars):
            rows.append((t, START + dt.timedelta(days=i), c, h, lo, c, 1))
    return spark.createDataFrame(rows, COLS).repartition(partitions)


def test_small_exact_case(spark):
    bars = [(11, 9, 10), (12, 10, 11), (15, 12, 13), (13, 10, 12), (13, 11, 12)]
    df = I.with_row(_frame(spark, {"A": [tuple(map(float, b)) for b in bars]}))
    df = I.add_sma(df, (3,))
    df = I.add_bollinger(df, n=3)
    df = I.add_ema(df, (3,))
    df = I.add_macd(df, fast=2, slow=3, signal=2)
    df = I.add_rsi(df, n=3)
    df = I.add_cci(df, n=3)
    df = I.add_dx(df, n=3)
    got = df.orderBy("trade_date").toPandas()
    expect = {
        "close_3_sma": [10, 10.5, 11.333333, 12, 12.333333],
        "boll_ub": [None, 11.914214, 14.388384, 14, 13.488034],
        "ema_3": [10, 10.666667, 12, 12, 12],
        "macd": [0, 0.083333, 0.307692, 0.1, 0.033058],
        "rsi_3": [None, 100, 100, 64, 64],
        "cci_3": [None, 66.666667, 100, -25, -33.333333],
        "dx_3": [None, 100, 100, 10, 10],
    }
    for col, vals in expect.items():
        for g, w in zip(got[col], vals):
            if w is None:
                assert g is None or np.isnan(g), col
            else:
                assert g == pytest.approx(w, abs=1e-6), col


price = st.floats(min_value=1.0, max_value=500.0, allow_nan=False)
bar = st.tuples(price, price, price).map(lambda t: (max(t) * 1.01, min(t) * 0.99, t[1]))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=st.lists(bar, min_size=1, max_size=80), b=st.lists(bar, min_size=0, max_size=40), parts=st.integers(1, 5))
def test_series_independent_of_order_partitions_and_neighbours(spark, a, b, parts):
    alone = I.add_all(_frame(spark, {"A": a}, 1)).orderBy("trade_date").toPandas()
    mixed = I.add_all(_frame(spark, {"A": a, "B": b}, parts)).where("ticker = 'A'").orderBy("trade_date").toPandas()
    cols = ["macd", "boll_ub", "boll_lb", "rsi_30", "cci_30", "dx_30", "close_30_sma", "close_60_sma"]
    for c in cols:
        x = alone[c].to_numpy(dtype=float)
        y = mixed[c].to_numpy(dtype=float)
        assert np.allclose(x, y, rtol=1e-12, atol=1e-12, equal_nan=True), c
    for c in ("rsi_30", "dx_30"):
        v = alone[c].dropna().to_numpy(dtype=float)
        assert ((v >= -1e-9) & (v <= 100 + 1e-9)).all()


def test_exponential_mean_matches_recurrence_on_long_series(spark):
    rng = np.random.default_rng(3)
    closes = [float(c) for c in 50 * np.exp(np.cumsum(rng.normal(0, 0.02, 3000)))]
    df = I.add_ema(I.with_row(_frame(spark, {"A": [(c * 1.01, c * 0.99, float(c)) for c in closes]}, 3)), (12, 26))
    got = df.orderBy("trade_date").toPandas()
    for span in (12, 26):
        d = 1 - 2 / (span + 1)
        num, den, want = 0.0, 0.0, []
        for c in closes:
            num = c + d * num
            den = 1 + d * den
            want.append(num / den)
        assert np.allclose(got[f"ema_{span}"].to_numpy(), want, rtol=1e-12)


def test_ratios_hold_over_a_long_flat_stretch(spark):
    """RSI and DX keep their value while nothing moves, however many rows ago the last movement was."""
    n = 5000
    closes = [100.0, 110.0] + [105.0] * (n - 2)
    df = I.with_row(_frame(spark, {"A": [(c + 1, c - 1, c) for c in closes]}, partitions=3))
    got = I.add_dx(I.add_rsi(df)).orderBy("trade_date").toPandas()
    d = 1 - 1 / 30
    assert np.allclose(got["rsi_30"].to_numpy(float)[2:], 100 * 10 * d / (10 * d + 5), rtol=1e-9)
    assert np.allclose(got["dx_30"].to_numpy(float)[2:], 100 * (10 * d - 5) / (10 * d + 5), rtol=1e-9)


def test_all_indicators_sort_a_task_twice(spark):
    columns = "ticker string, trade_date date, open double, high double, low double, close double, volume long"
    found = I.add_all(spark.createDataFrame([], columns))
    assert found._jdf.queryExecution().sparkPlan().toString().count("Window") > 2
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("Sort [") == 2
