"""Turbulence against a direct NumPy pseudo-inverse and a small exact case."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelcast.operators import calendar as C
from panelcast.operators import turbulence as TU
from panelcast.plans import bars as PB


def _panel(spark, closes: dict[str, list[float]]):
    start = dt.date(2020, 1, 1)
    rows = []
    for t, cs in closes.items():
        for i, c in enumerate(cs):
            if c is not None:
                rows.append((t, start + dt.timedelta(days=i), float(c)))
    return spark.createDataFrame(rows, "ticker string, trade_date date, close double")


def _expected(returns: pd.DataFrame, period: int) -> dict[int, float]:
    """Turbulence by date ordinal, from each symbol's dated returns.

    The history of a date is that of the symbols with a return on every date of
    the longest one that any symbol has. With the centred history as a linear
    map, the shortest combination of its dates that gives today's deviation has
    the squared Mahalanobis distance as its length, but for the degrees of freedom.
    """
    known = {t: dict(zip(g["ordinal"], g["ret"])) for t, g in returns.dropna(subset=["ret"]).groupby("ticker")}
    dates = sorted(returns["ordinal"].unique())
    distances = {}
    for today in dates[period:]:
        window = range(today - period, today)
        held = {t: [o for o in window if o in r] for t, r in known.items()}
        length = max(map(len, held.values()))
        last = list(window)[period - length :]
        full = [t for t in known if set(last) <= set(held[t])]
        if not full or length < 2:
            distances[today] = 0.0
            continue
        past = np.array([[known[t][o] for o in last] for t in full])
        centre = past.mean(axis=1)
        change = np.array([known[t].get(today, np.nan) for t in full]) - centre
        if np.isnan(change).any():
            distances[today] = 0.0
            continue
        mix = np.linalg.lstsq(past - centre[:, None], change, rcond=1e-7)[0]
        distances[today] = float(mix @ mix) * (length - 1)
    positive = [o for o, d in distances.items() if d > 0]
    return {o: distances.get(o, 0.0) if o in positive[3:] else 0.0 for o in dates}


FIXTURE = [100, 110, 99, 108.9, 119.79, 107.811, 129.3732, 129.3732]
EXPECTED = [0, 0, 0, 0, 0, 0, 2.083333, 0.190476]


@pytest.mark.parametrize("copies", [1, 2])
def test_small_exact_case(spark, copies):
    panel = _panel(spark, {f"S{k}": FIXTURE for k in range(copies)})
    got = TU.market_turbulence(panel, period=3, block=2).orderBy("trade_date").toPandas()
    assert np.allclose(got["turbulence"].to_numpy(), EXPECTED, atol=1e-6)


def test_raw_values_before_warmup(spark):
    panel = _panel(spark, {"S": FIXTURE})
    cal = C.trading_calendar(panel)
    raw = TU.raw_turbulence(C.calendar_returns(panel, cal), period=3, block=3).orderBy("ordinal").toPandas()
    assert np.allclose(raw["raw"].to_numpy(), [0.5, 1 / 3, 4 / 3, 2.083333, 0.190476], atol=1e-6)


def test_gaps_late_listing_and_singular(spark):
    rng = np.random.default_rng(7)
    n = 60
    base = 50 * np.exp(np.cumsum(rng.normal(0, 0.02, n)))
    series = {
        "A": list(base),
        "B": list(base * 1.0),  # identical returns: singular covariance
        "C": [None] * 20 + list(30 * np.exp(np.cumsum(rng.normal(0, 0.03, n - 20)))),  # late listing
        "D": [c if i % 7 else None for i, c in enumerate(40 * np.exp(np.cumsum(rng.normal(0, 0.01, n))))],  # gaps
    }
    panel = _panel(spark, series)
    cal = C.trading_calendar(panel)
    rets = C.calendar_returns(panel, cal).toPandas()
    want = _expected(rets, 10)
    got = TU.market_turbulence(panel, period=10, block=4).join(cal, "trade_date").toPandas()
    for o, v in zip(got["ordinal"], got["turbulence"]):
        assert v == pytest.approx(want[o], rel=1e-7, abs=1e-9)


def _expected_shares(panel, period: int) -> dict[tuple, tuple]:
    """By date ordinal and symbol: deviation and contribution, with the covariance matrix and its pseudo-inverse."""
    rets = C.calendar_returns(panel, C.trading_calendar(panel)).toPandas()
    wide = rets.pivot(index="ordinal", columns="ticker", values="ret")
    found = {}
    for today in range(period + 1, len(wide)):
        past = wide.loc[today - period : today - 1].dropna(axis=1)
        change = wide.loc[today, past.columns] - past.mean()
        weight = np.linalg.pinv(np.atleast_2d(np.cov(past.to_numpy(), rowvar=False)), rcond=1e-13) @ change
        found |= {(today, t): (change[t], change[t] * w) for t, w in zip(past.columns, weight)}
    return found


@pytest.mark.parametrize("tickers", [64, 3])
def test_covariance_matches_numpy(spark, tickers):
    rng = np.random.default_rng(2)
    n, period = 40, 12
    series = {f"T{k}": [None] * (k % 3 * 7) + list(20 * np.exp(np.cumsum(rng.normal(0, 10.0 ** -(k % 4 + 1), n - k % 3 * 7)))) for k in range(9)}
    series["T0"][20] *= 1e6  # one extreme return, and the way back
    panel = _panel(spark, series)
    rets = C.calendar_returns(panel, C.trading_calendar(panel))
    wide = rets.toPandas().pivot(index="trade_date", columns="ticker", values="ret")
    got = {(r["trade_date"], r["ticker_a"], r["ticker_b"]): r for r in TU.rolling_covariance(rets, period, 8, tickers).collect()}
    count = 0
    for i in range(period + 1, n):
        past = wide.iloc[i - period : i].dropna(axis=1)
        covariance, mean = past.cov(), past.mean()
        for a in past.columns:
            for b in past.columns[past.columns >= a]:
                r = got[wide.index[i], a, b]
                size = np.sqrt(covariance.loc[a, a] * covariance.loc[b, b])
                assert r["covariance"] == pytest.approx(covariance.loc[a, b], rel=1e-9, abs=1e-12 * size)
                assert (r["mean_a"], r["mean_b"]) == pytest.approx((mean[a], mean[b]), rel=1e-9, abs=1e-15)
                count += 1
    assert count == sum(day > wide.index[period] for day, *_ in got) > 500


def test_contributions_match_pseudo_inverse(spark):
    rng = np.random.default_rng(11)
    n = 50

    def prices(scale: float, length: int = n) -> list[float]:
        return list(50 * np.exp(np.cumsum(rng.normal(0, scale, length))))

    series = {
        "A": prices(0.02),
        "C": [None] * 15 + prices(0.03, n - 15),  # late listing
        "D": [c if i % 7 else None for i, c in enumerate(prices(0.01))],  # gaps
        "STILL": [9.0] * 45 + prices(0.01, n - 45),  # no returns for a long time
    } | {f"M{k}": prices(0.02) for k in range(9)}  # more symbols than history dates in the end
    series["B"] = list(series["A"])
    panel = _panel(spark, series)
    dates = {r["trade_date"]: r["ordinal"] for r in C.trading_calendar(panel).collect()}
    index = {dates[r["trade_date"]]: r["turbulence"] for r in TU.market_turbulence(panel, period=10, block=4).collect()}
    want = {k: v for k, v in _expected_shares(panel, 10).items() if index[k[0]] > 0}
    got = {(dates[r["trade_date"]], r["ticker"]): r for r in TU.contributions(panel, period=10, block=4).collect()}
    assert got.keys() == want.keys() and len(got) > 300
    for key, r in got.items():
        assert (r["deviation"], r["contribution"]) == pytest.approx(want[key], rel=1e-6, abs=1e-7 * index[key[0]])
        assert r["share"] == pytest.approx(r["contribution"] / index[key[0]])
    assert all(got[day, "A"]["contribution"] == got[day, "B"]["contribution"] for day, t in got if t == "A")
    assert all(r["contribution"] == 0 for (day, t), r in got.items() if t == "STILL" and day <= 45)


def test_close_matrix_round_trips_and_rejects_duplicates(spark, sf_small):
    from pyspark.sql import functions as F

    clean = PB.clean_bars(spark, sf_small)
    wide = TU.pivot_closes(clean)
    tickers = [c for c in wide.columns if c != "trade_date"]
    long = wide.select("trade_date", F.explode(F.map_from_arrays(F.array(*[F.lit(t) for t in tickers]), F.array(*[F.col(f"`{t}`") for t in tickers]))).alias("ticker", "close"))
    back = long.where(F.col("close").isNotNull())
    assert back.count() == clean.count()
    assert back.join(clean.select("trade_date", "ticker", "close"), ["trade_date", "ticker", "close"], "left_anti").count() == 0
    dup = clean.unionByName(clean.limit(1))
    with pytest.raises(Exception):
        TU.pivot_closes(dup).collect()


def test_covariance_deals_each_return_to_few_parts(spark):
    days = F.date_add(F.lit("2020-01-01").cast("date"), F.col("ordinal").cast("int"))
    returns = spark.range(130).select(F.col("id").cast("string").alias("ticker")).crossJoin(spark.range(300).toDF("ordinal"))
    returns = returns.select("ticker", days.alias("trade_date"), "ordinal", F.when(F.col("ordinal") > 0, F.rand(1)).alias("ret"))
    dealt = TU._by_pair(returns, 252, TU.COVARIANCE_DATES, TU.COVARIANCE_TICKERS)
    assert dealt.agg(F.sum(F.size("days"))).first()[0] <= 2 * 130 * 300
