"""The forecaster of all symbols: later closes it never saw, a planted signal, and odd series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators import pooled_forecast as PF
from panelcast.operators import samples as S
from panelcast.plans import bars as PB
from panelcast.spec import QUANTILES

HS = [f"h{h}" for h in range(5)]


def _losses(found) -> dict[str, np.ndarray]:
    """Mean pinball loss by quantile of the forecasts and of repeating the last close, and the share of closes below."""
    rows = found.toPandas()
    actual, own = np.vstack(rows["target"]), rows[HS].to_numpy()
    last = np.vstack(rows["last"])[:, [0]] if rows["last"].dtype == object else rows["last"].to_numpy()[:, None]
    q = rows["quantile"].to_numpy()[:, None]

    def by_level(values):
        return np.array([values[rows["quantile"] == level].mean() for level in QUANTILES])

    def loss(forecast):
        return by_level(np.maximum(q * (actual - forecast), (q - 1) * (actual - forecast)))

    return {"own": loss(own), "last": loss(last + 0 * own), "below": by_level(actual <= own)}


@pytest.fixture(scope="module")
def later(spark, sf_small):
    """A model of the table's earlier bars, and its forecasts from every later day."""
    clean = PB.clean_bars(spark, sf_small).select("ticker", "trade_date", "close")
    cutoff = clean.agg(F.expr("date_sub(max(trade_date), 500)")).first()[0]
    model = PF.fit(clean.where(F.col("trade_date") < cutoff))
    samples = S.windows(clean).where(F.col("first_target_date") >= cutoff)
    rows = samples.select("ticker", "time_idx", "history", "target", F.element_at("history", -1).alias("last"))
    return model, PF.forecast(model, rows)


def test_beats_last_close_on_later_days(later):
    model, found = later
    loss = _losses(found)
    assert (loss["own"] <= loss["last"] * (1 + 1e-9)).all() and loss["own"].mean() < 0.8 * loss["last"].mean()
    assert np.abs(loss["below"] - QUANTILES).max() < 0.05
    assert len(model.history) > 5 and min(r[2] for r in model.history) < model.history[0][2]


def test_forecasts_have_order(later):
    rows = later[1].orderBy("ticker", "time_idx", "quantile").select(*HS).toPandas().to_numpy().reshape(-1, len(QUANTILES), 5)
    assert np.isfinite(rows).all() and (rows > 0).all() and (np.diff(rows, axis=1) >= 0).all()


def _bars(spark, closes: dict[str, np.ndarray]):
    start = dt.date(2020, 1, 1)
    rows = [(t, start + dt.timedelta(days=i), float(c)) for t, cs in closes.items() for i, c in enumerate(cs)]
    return spark.createDataFrame(rows, "ticker string, trade_date date, close double")


def test_learns_a_planted_signal(spark):
    """Made-up prices that fall back halfway after each move, at three levels."""
    rng = np.random.default_rng(5)
    closes = {}
    for ticker, level in (("A", 3.0), ("B", 200.0), ("C", 9000.0)):
        gap = np.zeros(900)
        for i in range(1, 900):
            gap[i] = 0.5 * gap[i - 1] + rng.normal(0, 0.02)
        closes[ticker] = level * np.exp(gap)
    clean = _bars(spark, closes)
    model = PF.fit(clean.where("trade_date < '2022-01-01'"), epochs=40)
    samples = S.windows(clean).where("first_target_date >= '2022-01-01' AND ticker = 'B'")
    loss = _losses(PF.forecast(model, samples.select("history", "target", F.element_at("history", -1).alias("last"))))
    middle = QUANTILES.index(0.5)
    assert loss["own"][middle] < 0.93 * loss["last"][middle]


def test_short_and_flat_series(spark):
    clean = _bars(spark, {"FLAT": np.full(60, 7.0), "SHORT": np.full(29, 5.0), "ENOUGH": np.linspace(1, 2, 30)})
    for model in (PF.fit(clean.where("ticker <> 'FLAT'")), PF.fit(clean), PF.fit(clean.limit(0))):
        rows = PF.forecast(model, PF.latest(clean)).collect()
        assert {r["ticker"] for r in rows} == {"FLAT", "ENOUGH"} and len(rows) == 2 * len(QUANTILES)
        assert all(r[h] == pytest.approx(7.0) for r in rows if r["ticker"] == "FLAT" for h in HS)
