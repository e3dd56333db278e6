"""Jobs that cut samples, split them per backtest run and fit the run scalers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators import bars as B
from panelcast.operators import baselines
from panelcast.operators import samples as S
from panelcast.operators import scaling as SC
from panelcast.plans.bars import CLEAN_BARS_SQL, GOOD_BAR_SQL, raw_bars
from panelcast.plans.features import all_features
from panelcast.sources.tables import read_table
from panelcast.spec import BENCHMARK

# Cutoff of the drift-baseline report: the first holdout trading date.
DRIFT_CUTOFF = dt.date(2023, 1, 3)

SAMPLES_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL}),
w AS (
    SELECT ticker, trade_date,
        row_number() OVER s - 1 AS time_idx,
        list(close) OVER (s ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS history,
        list(close) OVER (s ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS target,
        lead(trade_date, 4) OVER s AS last_target_date
    FROM clean WINDOW s AS (PARTITION BY ticker ORDER BY trade_date)
)
SELECT ticker, time_idx, trade_date AS first_target_date, history, target
FROM w WHERE len(history) = 30 AND len(target) = 5
"""

RUN_SYMBOLS_SQL = f"""
run_symbols AS (
    SELECT DISTINCT r.run_id, upper(trim(m.ticker)) AS ticker
    FROM backtest_runs r JOIN universe_members m USING (universe)
    UNION
    SELECT run_id, '{BENCHMARK}' FROM backtest_runs
)
"""

HOLDOUT_SAMPLES_SQL = f"""
WITH {RUN_SYMBOLS_SQL.strip()},
clean AS ({CLEAN_BARS_SQL}),
w AS (
    SELECT ticker, trade_date, row_number() OVER s - 1 AS time_idx,
        count(*) OVER (s ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS nh,
        lead(trade_date, 4) OVER s AS last_target_date
    FROM clean WINDOW s AS (PARTITION BY ticker ORDER BY trade_date)
),
smp AS (SELECT * FROM w WHERE nh = 30 AND last_target_date IS NOT NULL),
j AS (
    SELECT rs.run_id, smp.ticker, smp.time_idx, smp.trade_date AS first_target_date, smp.last_target_date,
           CAST(r.cutoff AS DATE) AS cutoff, r.mode
    FROM smp JOIN run_symbols rs USING (ticker) JOIN backtest_runs r USING (run_id)
)
SELECT run_id, ticker, time_idx, 'train' AS split, first_target_date FROM j
WHERE mode = 'overlap' OR last_target_date < cutoff
UNION ALL
SELECT run_id, ticker, time_idx, 'holdout' AS split, first_target_date FROM j
WHERE first_target_date >= cutoff
"""

HOLDOUT_BOUNDARY_SQL = f"""
WITH {RUN_SYMBOLS_SQL.strip()},
clean AS ({CLEAN_BARS_SQL}),
pos AS (SELECT ticker, trade_date, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) - 1 AS p FROM clean)
SELECT rs.run_id, rs.ticker,
    min(p) FILTER (WHERE trade_date >= CAST(r.cutoff AS DATE)) AS boundary_idx,
    min(trade_date) FILTER (WHERE trade_date >= CAST(r.cutoff AS DATE)) AS boundary_date
FROM run_symbols rs JOIN backtest_runs r USING (run_id) JOIN pos USING (ticker)
GROUP BY rs.run_id, rs.ticker
"""

CUTOFF_PRESENCE_SQL = f"""
WITH {RUN_SYMBOLS_SQL.strip()},
good AS (SELECT DISTINCT ticker, CAST(substr(date, 1, 10) AS DATE) AS trade_date FROM daily_bars WHERE {GOOD_BAR_SQL}),
n AS (
    SELECT r.run_id, count(DISTINCT g.ticker) AS n
    FROM backtest_runs r JOIN run_symbols rs USING (run_id)
    JOIN good g ON g.ticker = rs.ticker AND g.trade_date = CAST(r.cutoff AS DATE)
    GROUP BY r.run_id
)
SELECT r.run_id, CAST(r.cutoff AS DATE) AS cutoff, coalesce(n.n, 0) AS n_symbols_on_cutoff, coalesce(n.n, 0) > 0 AS present
FROM backtest_runs r LEFT JOIN n USING (run_id)
"""

TARGET_SCALING_SQL = f"""
WITH {RUN_SYMBOLS_SQL.strip()},
clean AS ({CLEAN_BARS_SQL})
SELECT rs.run_id, rs.ticker, count(*) AS n_obs,
    avg(c.close + ln(1 - exp(-c.close))) AS mean_u, stddev_samp(c.close + ln(1 - exp(-c.close))) AS std_u
FROM run_symbols rs JOIN backtest_runs r USING (run_id) JOIN clean c USING (ticker)
WHERE r.mode = 'overlap' OR c.trade_date < CAST(r.cutoff AS DATE)
GROUP BY rs.run_id, rs.ticker
"""

TICKER_CODES_SQL = f"""
WITH {RUN_SYMBOLS_SQL.strip()},
kept AS (SELECT * FROM run_symbols WHERE ticker IN (SELECT ticker FROM daily_bars))
SELECT run_id, ticker, row_number() OVER (PARTITION BY run_id ORDER BY ticker) - 1 AS code FROM kept
"""

DRIFT_BASELINE_TOP10_SQL = f"""
WITH smp AS ({SAMPLES_SQL}),
f AS (
    SELECT ticker, target AS y,
        list_transform(range(5), lambda h: history[30] + (h + 1) * (history[30] - history[1]) / 29) AS p
    FROM smp WHERE first_target_date >= DATE '{DRIFT_CUTOFF.isoformat()}'
),
per AS (
    SELECT ticker,
        list_avg(list_transform(range(5), lambda h: abs(p[h + 1] - y[h + 1]))) AS mae,
        list_avg(list_transform(range(5), lambda h: 100 * abs(p[h + 1] - y[h + 1]) / y[h + 1])) AS mape,
        list_avg(p) AS app, p[5] - p[1] AS trend, list_avg(y) AS act
    FROM f
),
agg AS (
    SELECT ticker, avg(app) AS average_predicted_price, avg(trend) AS predicted_trend, avg(mae) AS mae,
           avg(mape) AS mape, avg(act) AS actual_price, avg(app) AS predicted_price
    FROM per GROUP BY ticker
)
SELECT row_number() OVER (ORDER BY predicted_trend DESC NULLS LAST, ticker) AS rank, *
FROM agg ORDER BY rank LIMIT 10
"""


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.clean_bars(raw_bars(spark, data_dir))


def _runs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    runs = read_table(spark, data_dir, "backtest_runs")
    members = read_table(spark, data_dir, "universe_members")
    return runs, S.run_symbols(runs, members)


def forecast_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stride-one samples (30 history closes, 5 target closes) of every symbol."""
    return S.windows(_clean(spark, data_dir)).select("ticker", "time_idx", "first_target_date", "history", "target")


def holdout_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's samples split into training and holdout by its cutoff and mode."""
    runs, symbols = _runs(spark, data_dir)
    smp = S.windows(_clean(spark, data_dir)).select("ticker", "time_idx", "first_target_date", "last_target_date")
    return S.split_samples(smp, runs, symbols).select("run_id", "ticker", "time_idx", "split", "first_target_date")


def holdout_boundary_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and symbol, the series position where the holdout starts."""
    runs, symbols = _runs(spark, data_dir)
    return S.boundary_index(_clean(spark, data_dir), runs, symbols)


def cutoff_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, whether its cutoff date has good bars of its symbols."""
    runs, symbols = _runs(spark, data_dir)
    return S.cutoff_presence(B.good_bars(raw_bars(spark, data_dir)), runs, symbols)


def target_scaling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and symbol, the softplus-space target scaler."""
    runs, symbols = _runs(spark, data_dir)
    return SC.target_stats(_clean(spark, data_dir), runs, symbols)


def covariate_scaling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the global z-score of each real covariate of the feature table."""
    runs, symbols = _runs(spark, data_dir)
    return SC.covariate_stats(all_features(spark, data_dir), runs, symbols)


def ticker_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, 0-based codes of its symbols in sorted order."""
    runs, symbols = _runs(spark, data_dir)
    return S.ticker_codes(raw_bars(spark, data_dir), symbols)


def drift_report(samples: DataFrame, cutoff, k: int = 10) -> DataFrame:
    """Top ``k`` symbols by predicted five-step trend of a drift forecast from ``cutoff``.

    Per holdout sample the drift forecast is scored against its own five
    target closes; per-symbol means are ranked by trend (ties by symbol).
    """
    h = samples.where(F.col("first_target_date") >= F.lit(cutoff).cast("date")).withColumn("p", baselines.drift("history"))
    pairs = F.arrays_zip("p", "target")
    per = h.select(
        "ticker",
        F.aggregate(F.transform(pairs, lambda z: F.abs(z["p"] - z["target"])), F.lit(0.0), lambda a, x: a + x).alias("ae"),
        F.aggregate(
            F.transform(pairs, lambda z: F.lit(100.0) * F.abs(z["p"] - z["target"]) / z["target"]), F.lit(0.0), lambda a, x: a + x
        ).alias("ape"),
        F.aggregate("p", F.lit(0.0), lambda a, x: a + x).alias("sp"),
        F.aggregate("target", F.lit(0.0), lambda a, x: a + x).alias("sy"),
        (F.element_at("p", -1) - F.element_at("p", 1)).alias("trend"),
        F.size("p").alias("n"),
    )
    agg = per.groupBy("ticker").agg(
        F.avg(F.col("sp") / F.col("n")).alias("average_predicted_price"),
        F.avg("trend").alias("predicted_trend"),
        F.avg(F.col("ae") / F.col("n")).alias("mae"),
        F.avg(F.col("ape") / F.col("n")).alias("mape"),
        F.avg(F.col("sy") / F.col("n")).alias("actual_price"),
    )
    order = [F.desc_nulls_last("predicted_trend"), F.asc("ticker")]
    top = agg.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
        "ticker",
        "average_predicted_price",
        "predicted_trend",
        "mae",
        "mape",
        "actual_price",
        F.col("average_predicted_price").alias("predicted_price"),
    )


def drift_baseline_top10(spark: SparkSession, data_dir: str, cutoff=DRIFT_CUTOFF) -> DataFrame:
    """Which ten symbols have the strongest five-step drift trend from the cutoff, and how accurate it was."""
    return drift_report(S.windows(_clean(spark, data_dir)), cutoff, 10)
