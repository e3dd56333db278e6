"""Training-log queries agree with their SQL statements and the stopping rule."""

from __future__ import annotations

import datetime as dt

import pytest

from panelcast.operators import training as T
from panelcast.plans import training as P
from tests.oracle import assert_same, duck

CASES = {
    "training_history": (P.training_history, P.TRAINING_HISTORY_SQL),
    "early_stop_epochs": (P.early_stop_epochs, P.EARLY_STOP_SQL),
    "lr_plateau_cuts": (P.lr_plateau_cuts, P.LR_PLATEAU_CUTS_SQL),
    "training_restarts": (P.training_restarts, P.TRAINING_RESTARTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("sf", ["sf0.01", "odd", "sf0.1"])
def test_matches_sql(spark, data_root, name, sf):
    job, sql = CASES[name]
    d = f"{data_root}/{sf}"
    assert_same(job(spark, d), duck(d), sql, rel=1e-9, abs_=1e-9)


def test_early_stop_example(spark):
    hist = spark.createDataFrame(
        [(1, e, v) for e, v in enumerate([1.0, 0.94, 0.88, 0.87, 0.86])], "run_id long, epoch long, val_loss double"
    )
    runs = spark.createDataFrame([(1, 0.1, 2)], "run_id long, min_delta double, patience int")
    r = T.early_stop(hist, runs).collect()[0]
    assert (r.stop_epoch, r.stopped_early, r.best_epoch) == (4, True, 4)
    assert r.best_val_loss == pytest.approx(0.86)


def test_early_stop_without_stop_keeps_last_epoch(spark):
    hist = spark.createDataFrame(
        [(1, 0, None), (1, 1, 0.5), (1, 2, 0.4), (1, 3, 0.4)], "run_id long, epoch long, val_loss double"
    )
    runs = spark.createDataFrame([(1, 0.0, 5)], "run_id long, min_delta double, patience int")
    r = T.early_stop(hist, runs).collect()[0]
    assert (r.stop_epoch, r.stopped_early, r.best_epoch, r.best_val_loss) == (3, False, 2, 0.4)


def test_history_latest_write_wins(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [
        (1, 0, 10, "val_loss", 0.9, t0),
        (1, 0, 10, "val_loss", 0.8, t0 + dt.timedelta(hours=5)),
        (1, 0, 10, "val_loss", 0.8, t0 + dt.timedelta(hours=5)),
        (1, 0, 10, "lr-Adam", float("nan"), t0),
        (1, 1, 20, "train_loss_epoch", 0.7, t0),
        (1, 1, 20, "unrelated", 3.0, t0),
    ]
    log = spark.createDataFrame(rows, "run_id long, epoch long, step long, metric string, value double, logged_at timestamp")
    h = {r.epoch: r for r in T.history(log).collect()}
    assert h[0].val_loss == 0.8 and h[0].lr is None and h[0].train_loss is None
    assert h[1].train_loss == 0.7 and h[1].val_loss is None
    rs = T.restarts(log).collect()
    assert [(r.epoch, r.n_logs, r.val_loss_first, r.val_loss_last) for r in rs] == [(0, 2, 0.9, 0.8)]
