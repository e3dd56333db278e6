"""Jobs that ingest written forecasts and score them against actual closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators import scoring as SC
from panelcast.operators.samples import run_settings
from panelcast.plans.bars import CLEAN_BARS_SQL, nan_sql, raw_bars
from panelcast.session import cut_lineage, scratch_path
from panelcast.sources.tables import read_table
from panelcast.spec import POINT_QUANTILE

_H = range(5)

# Distinct forecast rows with NaN values as NULL.
_FORECASTS_SQL = "fc AS (SELECT DISTINCT run_id, ticker, time_idx, quantile, date, " + ", ".join(
    f"CASE WHEN {nan_sql(f'h{h}')} THEN NULL ELSE h{h} END AS h{h}" for h in _H
) + " FROM predictions)"

# Each ticker's delivered dates numbered from 0, with the latest good close of that date.
_ACTUALS_SQL = f"""
idx AS (
    SELECT ticker, trade_date, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) - 1 AS time_idx
    FROM (SELECT DISTINCT ticker, CAST(substr(date, 1, 10) AS DATE) AS trade_date FROM daily_bars)
),
clean AS ({CLEAN_BARS_SQL}),
act AS (SELECT i.ticker, i.time_idx, i.trade_date, c.close FROM idx i LEFT JOIN clean c USING (ticker, trade_date))
"""

_ALIGNED_SQL = f"""
{_ACTUALS_SQL.strip()},
{_FORECASTS_SQL},
aligned AS (
    SELECT p.run_id, p.ticker, p.time_idx, {", ".join(f"p.h{h}" for h in _H)},
        max(a.trade_date) FILTER (WHERE a.time_idx = p.time_idx) AS trade_date,
        {", ".join(f"max(a.close) FILTER (WHERE a.time_idx = p.time_idx + {h}) AS y{h}" for h in _H)}
    FROM fc p JOIN act a ON a.ticker = p.ticker AND a.time_idx BETWEEN p.time_idx AND p.time_idx + 4
    WHERE p.quantile = {POINT_QUANTILE}
    GROUP BY p.run_id, p.ticker, p.time_idx, {", ".join(f"p.h{h}" for h in _H)}
    HAVING {" AND ".join(f"y{h} IS NOT NULL" for h in _H)}
)
"""

ALIGN_ACTUALS_SQL = f"""
WITH {_ALIGNED_SQL.strip()}
SELECT run_id, ticker, time_idx, trade_date, y0, y1, y2, y3, y4 FROM aligned
"""

HORIZON_ERRORS_SQL = f"""
WITH {_ALIGNED_SQL.strip()}
SELECT run_id, ticker, time_idx,
    {", ".join(f"abs(h{h} - y{h}) AS mae_{h}" for h in _H)},
    {", ".join(f"100 * abs(h{h} - y{h}) / y{h} AS mape_{h}" for h in _H)}
FROM aligned
"""

_MEANS_SQL = f"""
means AS (
    SELECT run_id, ticker, time_idx,
        list_avg([{", ".join(f"abs(h{h} - y{h})" for h in _H)}]) AS mae,
        list_avg([{", ".join(f"100 * abs(h{h} - y{h}) / y{h}" for h in _H)}]) AS mape,
        list_avg([{", ".join(f"h{h}" for h in _H)}]) AS average_predicted_price,
        h4 - h0 AS predicted_trend,
        ({" + ".join(f"y{h}" for h in _H)}) / 5 AS actual_price
    FROM aligned
)
"""

HORIZON_MEANS_SQL = f"""
WITH {_ALIGNED_SQL.strip()}, {_MEANS_SQL.strip()}
SELECT * FROM means
"""

# Means of each symbol's scores, ranked by predicted trend.
_RANKED_SQL = """
agg AS (
    SELECT run_id, ticker, count(*) AS n, avg(average_predicted_price) AS average_predicted_price,
        avg(predicted_trend) AS predicted_trend, avg(mae) AS mae, avg(mape) AS mape, avg(actual_price) AS actual_price
    FROM means GROUP BY run_id, ticker
),
summary AS (
    SELECT run_id, ticker,
        row_number() OVER (PARTITION BY run_id ORDER BY predicted_trend DESC NULLS LAST, ticker) AS rank,
        average_predicted_price, predicted_trend, mae, mape, actual_price, average_predicted_price AS predicted_price
    FROM agg
)
"""

_SUMMARY_SQL = f"{_ALIGNED_SQL.strip()}, {_MEANS_SQL.strip()}, {_RANKED_SQL.strip()}"

EVALUATE_FORECASTS_SQL = f"WITH {_SUMMARY_SQL.strip()} SELECT * FROM summary"

# Scored with one boundary for all symbols of a run, dates looked up by position alone, and one close for all horizons.
LITERAL_SUMMARY_SQL = f"""
WITH {_ACTUALS_SQL.strip()},
{_FORECASTS_SQL},
point AS (SELECT * FROM fc WHERE quantile = {POINT_QUANTILE}),
members AS (SELECT DISTINCT run_id, ticker FROM point),
boundary AS (
    SELECT run_id, arg_min(a.time_idx, ticker) AS boundary
    FROM members JOIN backtest_runs r USING (run_id) JOIN act a USING (ticker)
    WHERE a.trade_date = CAST(r.cutoff AS DATE) GROUP BY run_id
),
held_out AS (SELECT p.* FROM point p JOIN boundary USING (run_id) WHERE time_idx >= boundary),
dates AS (
    SELECT DISTINCT h.run_id, h.time_idx, a.trade_date
    FROM (SELECT DISTINCT run_id, time_idx FROM held_out) h JOIN members m USING (run_id)
    JOIN act a ON a.ticker = m.ticker AND a.time_idx = h.time_idx
),
aligned AS (
    SELECT h.*, {", ".join(f"a.close AS y{h}" for h in _H)}
    FROM held_out h JOIN dates d USING (run_id, time_idx)
    JOIN act a ON a.ticker = h.ticker AND a.trade_date = d.trade_date
    WHERE a.close IS NOT NULL AND d.trade_date < (SELECT max(x.trade_date) FROM dates x WHERE x.run_id = h.run_id)
),
{_MEANS_SQL.strip()}, {_RANKED_SQL.strip()}
SELECT run_id, ticker, s.rank, agg.n AS n_pairs, s.average_predicted_price, s.predicted_trend, s.mae, s.mape, s.actual_price, s.predicted_price
FROM summary s JOIN agg USING (run_id, ticker)
"""

TOP_TREND_SYMBOLS_SQL = f"""
WITH {_SUMMARY_SQL.strip()}
SELECT run_id, rank, ticker, predicted_trend, average_predicted_price, mae, mape, actual_price, predicted_price
FROM summary WHERE rank <= 10
"""

# One term per forecast row and horizon with a forecast value and an actual close.
_TERMS_SQL = f"""
{_ACTUALS_SQL.strip()},
{_FORECASTS_SQL},
fcp AS (
    SELECT f.*, ap.close AS c FROM fc f LEFT JOIN act ap ON ap.ticker = f.ticker AND ap.time_idx = f.time_idx - 1
),
terms AS (
    SELECT * FROM (
        SELECT f.run_id, f.ticker, f.time_idx, f.quantile, a.time_idx - f.time_idx AS horizon,
            CASE a.time_idx - f.time_idx {" ".join(f"WHEN {h} THEN f.h{h}" for h in _H)} END AS f,
            a.close AS y, f.c
        FROM fcp f JOIN act a ON a.ticker = f.ticker AND a.time_idx BETWEEN f.time_idx AND f.time_idx + 4
    ) WHERE f IS NOT NULL AND y IS NOT NULL
)
"""

_PINBALL_SQL = f"""
{_TERMS_SQL.strip()},
pin AS (
    SELECT run_id, quantile, count(*) AS n_terms,
        avg(greatest(quantile * (y - f), (quantile - 1) * (y - f))) AS pinball
    FROM terms GROUP BY run_id, quantile
)
"""

PINBALL_LOSS_SQL = f"WITH {_PINBALL_SQL.strip()} SELECT * FROM pin"

FORECAST_ACCURACY_SQL = f"""
WITH {_TERMS_SQL.strip()}
SELECT run_id, CAST(horizon AS INTEGER) AS horizon, count(*) AS n_terms, avg(abs(y - f)) AS mae, avg(abs(y - f) / y) AS mape
FROM terms WHERE quantile = {POINT_QUANTILE} GROUP BY run_id, horizon
"""

QUANTILE_COVERAGE_SQL = f"""
WITH {_TERMS_SQL.strip()}
SELECT run_id, quantile, count(*) AS n_terms, avg(CASE WHEN y <= f THEN 1.0 ELSE 0.0 END) AS coverage,
    avg(CASE WHEN y <= f THEN 1.0 ELSE 0.0 END) - quantile AS gap
FROM terms GROUP BY run_id, quantile
"""

SKILL_VS_LAST_VALUE_SQL = f"""
WITH {_TERMS_SQL.strip()}
SELECT run_id, ticker, count(*) AS n_terms, avg(abs(y - f)) AS mae_model, avg(abs(y - c)) AS mae_last,
    CASE WHEN avg(abs(y - c)) = 0 THEN NULL ELSE 1 - avg(abs(y - f)) / avg(abs(y - c)) END AS skill
FROM terms WHERE quantile = {POINT_QUANTILE} AND c IS NOT NULL GROUP BY run_id, ticker
"""

RUN_LEADERBOARD_SQL = f"""
WITH {_PINBALL_SQL.strip()},
overall AS (SELECT run_id, avg(pinball) AS pinball FROM pin GROUP BY run_id),
pmae AS (SELECT run_id, avg(abs(y - f)) AS mae FROM terms WHERE quantile = {POINT_QUANTILE} GROUP BY run_id)
SELECT r.run_id, r.mode, r.status, CAST(r.cutoff AS DATE) AS cutoff, o.pinball, m.mae,
    row_number() OVER (ORDER BY o.pinball, r.run_id) AS rank
FROM backtest_runs r JOIN overall o USING (run_id) LEFT JOIN pmae m USING (run_id)
"""

TREND_SKILL_SQL = f"""
WITH {_ALIGNED_SQL.strip()},
t AS (SELECT run_id, trade_date, h4 - h0 AS p, y4 - y0 AS a FROM aligned WHERE h4 - h0 IS NOT NULL),
ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY run_id, trade_date ORDER BY p) + count(*) OVER (PARTITION BY run_id, trade_date, p) / 2.0 AS rp,
        rank() OVER (PARTITION BY run_id, trade_date ORDER BY a) + count(*) OVER (PARTITION BY run_id, trade_date, a) / 2.0 AS ra
    FROM t
),
dated AS (
    SELECT run_id, trade_date, corr(rp, ra) AS c FROM ranked
    GROUP BY run_id, trade_date HAVING min(p) < max(p) AND min(a) < max(a)
),
per_run AS (SELECT run_id, count(*) AS n, avg(c) AS c FROM dated GROUP BY run_id)
SELECT t.run_id, count(*) AS n_forecasts,
    avg(CASE WHEN a <> 0 THEN CAST(sign(p) = sign(a) AS INTEGER) END) AS hit_rate,
    coalesce(any_value(n), 0) AS n_dates, any_value(c) AS rank_corr
FROM t LEFT JOIN per_run USING (run_id) GROUP BY t.run_id
"""

INGEST_PREDICTIONS_SQL = f"""
WITH {_ACTUALS_SQL.strip()},
{_FORECASTS_SQL},
lower_max AS (
    SELECT *, {", ".join(f"max(h{h}) OVER w AS m{h}" for h in _H)}
    FROM fc WINDOW w AS (PARTITION BY run_id, ticker, time_idx ORDER BY quantile
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT l.run_id, l.ticker, l.time_idx, l.quantile,
    coalesce(CAST(substr(l.date, 1, 10) AS DATE), i.trade_date) AS trade_date,
    strptime(l.date, '%Y-%m-%d %H:%M:%S%z') AS ts,
    {", ".join(f"l.h{h}" for h in _H)},
    coalesce({" OR ".join(f"l.h{h} < l.m{h}" for h in _H)}, false) AS crossed
FROM lower_max l LEFT JOIN idx i USING (ticker, time_idx)
"""

QUANTILE_CROSSING_SQL = f"""
WITH {_FORECASTS_SQL},
lower_max AS (
    SELECT *, {", ".join(f"max(h{h}) OVER w AS m{h}" for h in _H)}
    FROM fc WINDOW w AS (PARTITION BY run_id, ticker, time_idx ORDER BY quantile
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
per AS (
    SELECT run_id, ticker, time_idx, {", ".join(f"bool_or(coalesce(h{h} < m{h}, false)) AS c{h}" for h in _H)}
    FROM lower_max GROUP BY run_id, ticker, time_idx
)
SELECT run_id, ticker, time_idx, {" + ".join(f"CAST(c{h} AS BIGINT)" for h in _H)} AS n_crossed,
    CAST(CASE {" ".join(f"WHEN c{h} THEN {h}" for h in _H)} END AS INTEGER) AS first_crossed
FROM per WHERE {" OR ".join(f"c{h}" for h in _H)}
"""

FORECAST_COVERAGE_SQL = """
WITH d AS (SELECT DISTINCT run_id, ticker, time_idx, quantile, date FROM predictions)
SELECT run_id, count(DISTINCT ticker) AS n_tickers, count(DISTINCT (ticker, time_idx)) AS n_origins,
    count(*) AS n_rows, min(CAST(substr(date, 1, 10) AS DATE)) AS first_date,
    max(CAST(substr(date, 1, 10) AS DATE)) AS last_date, count(*) FILTER (WHERE date IS NULL) AS n_null_date
FROM d GROUP BY run_id
"""

ATTACH_FORECAST_DATES_SQL = f"""
WITH {_ACTUALS_SQL.strip()},
d AS (SELECT DISTINCT run_id, ticker, time_idx, quantile, date FROM predictions)
SELECT d.run_id, d.ticker, d.time_idx, d.quantile, i.trade_date,
    CAST(substr(d.date, 1, 10) AS DATE) AS written_date,
    CASE WHEN i.trade_date IS NOT NULL AND d.date IS NOT NULL
         THEN i.trade_date = CAST(substr(d.date, 1, 10) AS DATE) END AS matches
FROM d LEFT JOIN idx i USING (ticker, time_idx)
"""

FORECAST_TIMES_UTC_SQL = """
WITH t AS (SELECT date FROM daily_bars UNION SELECT date FROM predictions)
SELECT date AS date_text,
    timezone('UTC', strptime(date, '%Y-%m-%d %H:%M:%S%z')) AS utc_ts,
    CAST(substr(date, 1, 10) AS DATE) AS trade_date,
    CAST(timezone('UTC', strptime(date, '%Y-%m-%d %H:%M:%S%z')) AS DATE) AS utc_date
FROM t WHERE date IS NOT NULL
"""


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predictions")


def _actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return SC.actuals_by_position(raw_bars(spark, data_dir))


def forecast_times_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct date texts of bars and forecasts as naive UTC instants and dates."""
    texts = (
        raw_bars(spark, data_dir)
        .select(F.col("date").alias("date_text"))
        .unionByName(_predictions(spark, data_dir).select(F.col("date").alias("date_text")))
    )
    return SC.utc_times(texts)


def ingest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast table, one row per run, ticker, origin and quantile, written by run and read back."""
    clean = SC.ingest(_predictions(spark, data_dir), raw_bars(spark, data_dir))
    return spark.read.schema(clean.schema).parquet(write_predictions(spark, data_dir, scratch_path(spark, "ingest"))).select(clean.columns)


def write_predictions(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Write the forecast table partitioned by run; a rewritten run replaces its old rows.

    Dynamic partition overwrite replaces only the run folders present in this
    write, so loading one run again never duplicates or drops another run.
    """
    path = f"{out_dir.rstrip('/')}/forecasts"
    (
        SC.ingest(_predictions(spark, data_dir), raw_bars(spark, data_dir))
        .repartition("run_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(path)
    )
    return path


def quantile_crossing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast origins whose quantiles cross."""
    return SC.quantile_crossing(_predictions(spark, data_dir))


def forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, forecast symbols and date bounds."""
    return SC.coverage(_predictions(spark, data_dir))


def attach_forecast_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts with the trading date of their step index in their own series."""
    return SC.attach_dates(_predictions(spark, data_dir), raw_bars(spark, data_dir))


def _aligned(spark: SparkSession, data_dir: str, mode: str = "horizon") -> DataFrame:
    return SC.align(SC.point_forecasts(_predictions(spark, data_dir)), _actuals(spark, data_dir), mode)


def align_actuals(spark: SparkSession, data_dir: str, align: str = "horizon") -> DataFrame:
    """Point forecasts with the closes they are scored against."""
    return _aligned(spark, data_dir, align).select("run_id", "ticker", "time_idx", "trade_date", "y0", "y1", "y2", "y3", "y4")


def horizon_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per point forecast, absolute and percentage error of each horizon."""
    return SC.horizon_errors(_aligned(spark, data_dir))


def horizon_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per point forecast, mean error, percent error and price over horizons."""
    return SC.horizon_means(_aligned(spark, data_dir))


def evaluate_forecasts(spark: SparkSession, data_dir: str, align: str = "horizon") -> DataFrame:
    """Per run and symbol: accuracy and mean prices, ranked by predicted trend."""
    return SC.summarize(SC.horizon_means(_aligned(spark, data_dir, align)))


def literal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and symbol, the summary by the rules of ``align_by_shared_index``, to compare with those published under them."""
    forecasts = SC.point_forecasts(_predictions(spark, data_dir))
    pairs = SC.align_by_shared_index(forecasts, _actuals(spark, data_dir), read_table(spark, data_dir, "backtest_runs"))
    means = SC.horizon_means(pairs)
    counts = means.groupBy("run_id", "ticker").agg(F.count("*").alias("n_pairs"))
    return SC.summarize(means).join(counts, ["run_id", "ticker"]).select(
        "run_id", "ticker", "rank", "n_pairs", "average_predicted_price", "predicted_trend", "mae", "mape", "actual_price", "predicted_price"
    )


def write_summaries(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Write each run's summary as one CSV file with a header, rows in rank order."""
    path = f"{out_dir.rstrip('/')}/summaries"
    (
        evaluate_forecasts(spark, data_dir)
        .repartition("run_id")
        .sortWithinPartitions("run_id", "rank")
        .write.mode("overwrite")
        .partitionBy("run_id")
        .option("header", True)
        .csv(path)
    )
    return path


def top_trend_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the ten symbols of highest predicted trend with their accuracy."""
    s = evaluate_forecasts(spark, data_dir)
    return s.where(F.col("rank") <= 10).select(
        "run_id", "rank", "ticker", "predicted_trend", "average_predicted_price", "mae", "mape", "actual_price", "predicted_price"
    )


def trend_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, how well predicted trends foretold the direction and the order of the trends that followed."""
    return SC.trend_skill(_aligned(spark, data_dir))


def _terms(spark: SparkSession, data_dir: str, point_only: bool = False) -> DataFrame:
    preds = _predictions(spark, data_dir)
    if point_only:
        preds = preds.where(F.col("quantile") == POINT_QUANTILE)
    return SC.terms(SC.distinct_forecasts(preds), _actuals(spark, data_dir))


def _pinball(t: DataFrame) -> DataFrame:
    return t.groupBy("run_id", "quantile").agg(
        F.count(F.lit(1)).alias("n_terms"), F.avg(SC.pinball(F.col("quantile"), F.col("y"), F.col("f"))).alias("pinball")
    )


def pinball_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and quantile, mean pinball loss over all horizons."""
    return _pinball(_terms(spark, data_dir))


def forecast_accuracy_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and horizon, MAE and MAPE (a fraction) of the point forecast."""
    t = _terms(spark, data_dir, point_only=True)
    return t.groupBy("run_id", "horizon").agg(
        F.count(F.lit(1)).alias("n_terms"),
        F.avg(F.abs(F.col("y") - F.col("f"))).alias("mae"),
        F.avg(F.abs(F.col("y") - F.col("f")) / F.col("y")).alias("mape"),
    )


def quantile_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and quantile, the share of actuals at or below the forecast."""
    t = _terms(spark, data_dir)
    cov = F.avg((F.col("y") <= F.col("f")).cast("double"))
    return t.groupBy("run_id", "quantile").agg(F.count(F.lit(1)).alias("n_terms"), cov.alias("coverage")).withColumn(
        "gap", F.col("coverage") - F.col("quantile")
    )


def skill_vs_last_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and symbol, point-forecast MAE against repeating the last close."""
    t = _terms(spark, data_dir, point_only=True).where(F.col("c").isNotNull())
    agg = t.groupBy("run_id", "ticker").agg(
        F.count(F.lit(1)).alias("n_terms"),
        F.avg(F.abs(F.col("y") - F.col("f"))).alias("mae_model"),
        F.avg(F.abs(F.col("y") - F.col("c"))).alias("mae_last"),
    )
    return agg.withColumn("skill", F.lit(1.0) - F.try_divide(F.col("mae_model"), F.col("mae_last")))


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs ranked by overall pinball loss, with point MAE and settings.

    Runs are dealt to ranges of the loss and numbered within each, so no task
    sorts all of them.
    """
    t = _terms(spark, data_dir)
    overall = _pinball(t).groupBy("run_id").agg(F.avg("pinball").alias("pinball"))
    pmae = t.where(F.col("quantile") == POINT_QUANTILE).groupBy("run_id").agg(F.avg(F.abs(F.col("y") - F.col("f"))).alias("mae"))
    runs = run_settings(read_table(spark, data_dir, "backtest_runs")).select("run_id", "mode", "status", "cutoff")
    j = runs.join(overall, "run_id").join(pmae, "run_id", "left")
    order = ["pinball", "run_id"]
    # Stored, so that every later step sees the same ranges.
    runs = cut_lineage(j.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranges")
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.groupBy("range").agg(F.count("*").alias("n")).select("range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    rank = F.col("before") + F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return runs.join(starts, "range").select("run_id", "mode", "status", "cutoff", "pinball", "mae", rank.alias("rank"))


def error_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per run, approximate 50th, 90th and 99th percentiles of point-forecast percent error.

    ``percentile_approx`` keeps a bounded sketch per run, so a run with many
    terms never gathers them in one place; its rank error is about
    ``n / accuracy``.
    """
    t = _terms(spark, data_dir, point_only=True)
    err = F.lit(100.0) * F.abs(F.col("f") - F.col("y")) / F.col("y")
    agg = t.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_terms"), F.percentile_approx(err, [0.5, 0.9, 0.99], accuracy).alias("p")
    )
    return agg.select("run_id", "n_terms", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"), F.col("p")[2].alias("p99"))
