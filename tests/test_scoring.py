"""Forecast ingest and scoring agree with their SQL statements."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from panelcast.operators import scoring as SC
from panelcast.plans import scoring as P
from tests.oracle import assert_same, duck

CASES = {
    "forecast_times_utc": (P.forecast_times_utc, P.FORECAST_TIMES_UTC_SQL),
    "ingest_predictions": (P.ingest_predictions, P.INGEST_PREDICTIONS_SQL),
    "quantile_crossing": (P.quantile_crossing, P.QUANTILE_CROSSING_SQL),
    "forecast_coverage": (P.forecast_coverage, P.FORECAST_COVERAGE_SQL),
    "attach_forecast_dates": (P.attach_forecast_dates, P.ATTACH_FORECAST_DATES_SQL),
    "align_actuals": (P.align_actuals, P.ALIGN_ACTUALS_SQL),
    "horizon_errors": (P.horizon_errors, P.HORIZON_ERRORS_SQL),
    "horizon_means": (P.horizon_means, P.HORIZON_MEANS_SQL),
    "evaluate_forecasts": (P.evaluate_forecasts, P.EVALUATE_FORECASTS_SQL),
    "literal_summary": (P.literal_summary, P.LITERAL_SUMMARY_SQL),
    "top_trend_symbols": (P.top_trend_symbols, P.TOP_TREND_SYMBOLS_SQL),
    "trend_skill": (P.trend_skill, P.TREND_SKILL_SQL),
    "pinball_loss": (P.pinball_loss, P.PINBALL_LOSS_SQL),
    "forecast_accuracy_by_horizon": (P.forecast_accuracy_by_horizon, P.FORECAST_ACCURACY_SQL),
    "quantile_coverage": (P.quantile_coverage, P.QUANTILE_COVERAGE_SQL),
    "skill_vs_last_value": (P.skill_vs_last_value, P.SKILL_VS_LAST_VALUE_SQL),
    "run_leaderboard": (P.run_leaderboard, P.RUN_LEADERBOARD_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, sf):
    job, sql = CASES[name]
    d = f"{data_root}/{sf}"
    assert_same(job(spark, d), duck(d), sql, rel=1e-6, abs_=1e-6)


def test_leaderboard_sorts_runs_in_ranges(spark, sf_small):
    plan = P.run_leaderboard(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    sorts = [line for line in plan.splitlines() if "Window [" in line and "pinball" in line]
    assert sorts and all("windowspecdefinition(range" in line for line in sorts)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that few runs make several ranges
    try:
        rows = P.run_leaderboard(spark, sf_small).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [r["rank"] for r in sorted(rows, key=lambda r: (r["pinball"], r["run_id"]))] == list(range(1, len(rows) + 1))


def test_error_percentiles_rank_bound(spark, sf_small):
    con = duck(sf_small)
    errs = con.execute(
        f"WITH {P._TERMS_SQL.strip()} SELECT run_id, list_sort(list(100 * abs(f - y) / y)) FROM terms "
        "WHERE quantile = 0.5 GROUP BY run_id"
    ).fetchall()
    want = {r: e for r, e in errs}
    got = P.error_percentiles(spark, sf_small).collect()
    assert {r.run_id for r in got} == set(want)
    for r in got:
        e = want[r.run_id]
        n = len(e)
        assert r.n_terms == n
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(e) if x == v]
            assert ranks, "percentile is not one of the errors"
            assert min(abs(k - exact) for k in ranks) <= 0.01 * n


def test_shared_index_by_hand(spark):
    """Made-up case: LATE lacks the first date, so its positions are one behind, and a position stands for two dates."""
    day = "2024-01-0{}".format
    early = [("EARLY", day(k + 1), k, 10.0 + k) for k in range(6)]
    late = [("LATE", day(k + 2), k, 20.0 + k) for k in range(5)]
    actuals = spark.createDataFrame([*early, *late], "ticker string, trade_date string, time_idx long, close double").withColumn("trade_date", F.to_date("trade_date"))
    forecasts = spark.createDataFrame([(1, t, k, *[float(k)] * 5) for t in ("EARLY", "LATE") for k in (1, 2, 3)], "run_id long, ticker string, time_idx long, h0 double, h1 double, h2 double, h3 double, h4 double")
    runs = spark.createDataFrame([(1, day(3)), (2, day(3))], "run_id long, cutoff string")
    got = {(r["ticker"], r["time_idx"], r["trade_date"].day, r["y0"], r["y4"]) for r in SC.align_by_shared_index(forecasts, actuals, runs).collect()}
    # The cutoff is EARLY's position 2. Positions 2 and 3 are 3, 4 and 4, 5 January; the 5th is the latest date.
    assert got == {("EARLY", 2, 3, 12.0, 12.0), ("EARLY", 2, 4, 13.0, 13.0), ("EARLY", 3, 4, 13.0, 13.0), ("LATE", 2, 3, 21.0, 21.0), ("LATE", 2, 4, 22.0, 22.0), ("LATE", 3, 4, 22.0, 22.0)}
