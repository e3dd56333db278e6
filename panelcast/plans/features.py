"""Jobs that add indicators, returns and turbulence to clean bars.

Indicator jobs read the raw deliveries, keep the latest good bar per ticker
and day, and add their columns with window expressions over each ticker's
series; ``build_features`` assembles the 16-column feature table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.numeric import fill_non_finite
from panelcast.operators import bars as B
from panelcast.operators import calendar as C
from panelcast.operators import indicators as I
from panelcast.operators import turbulence as TU
from panelcast.plans.bars import CLEAN_BARS_SQL, GOOD_BAR_SQL, raw_bars
from panelcast.session import cut_lineage, scratch_path
from panelcast.spec import INDICATOR_COLUMNS

# Each series with its 0-based row, first differences and directional moves.
_SERIES_SQL = f"""
clean AS ({CLEAN_BARS_SQL}),
s AS (
    SELECT ticker, trade_date, open, high, low, close, volume,
        row_number() OVER w - 1 AS t,
        coalesce(close - lag(close) OVER w, 0) AS dc,
        coalesce(high - lag(high) OVER w, 0) AS u,
        coalesce(lag(low) OVER w - low, 0) AS v
    FROM clean WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
),
m AS (
    SELECT *, greatest(dc, 0) AS g, greatest(-dc, 0) AS l,
        CASE WHEN u > greatest(v, 0) THEN u ELSE 0 END AS p,
        CASE WHEN v > greatest(u, 0) THEN v ELSE 0 END AS q
    FROM s
)
"""

# Exponential means by their recurrence: numerator n[t] = x[t] + d * n[t-1],
# divided by the weight total sum(d^k), k = 0..t. Factors: spans 12, 26, 9
# (d = 11/13, 25/27, 8/10) and Wilder's 1/30 (d = 29/30).
EXPONENTIAL_SERIES_SQL = f"""
WITH RECURSIVE {_SERIES_SQL.strip()},
r AS (
    SELECT ticker, t, close AS n12, close AS n26,
           close - close AS nsig, g AS ng, l AS nl, p AS np_, q AS nq
    FROM m WHERE t = 0
    UNION ALL
    SELECT m.ticker, m.t,
        m.close + (11.0 / 13) * r.n12,
        m.close + (25.0 / 27) * r.n26,
        ((m.close + (11.0 / 13) * r.n12) * (2.0 / 13) / (1 - pow(11.0 / 13, m.t + 1))
         - (m.close + (25.0 / 27) * r.n26) * (2.0 / 27) / (1 - pow(25.0 / 27, m.t + 1)))
         + 0.8 * r.nsig,
        m.g + (29.0 / 30) * r.ng,
        m.l + (29.0 / 30) * r.nl,
        m.p + (29.0 / 30) * r.np_,
        m.q + (29.0 / 30) * r.nq
    FROM r JOIN m ON m.ticker = r.ticker AND m.t = r.t + 1
),
e AS (
    SELECT m.ticker, m.trade_date, m.t, m.open, m.high, m.low, m.close, m.volume,
        r.n12 * (2.0 / 13) / (1 - pow(11.0 / 13, m.t + 1)) AS ema_12,
        r.n26 * (2.0 / 27) / (1 - pow(25.0 / 27, m.t + 1)) AS ema_26,
        r.nsig * 0.2 / (1 - pow(0.8, m.t + 1)) AS macds,
        r.ng / 30 / (1 - pow(29.0 / 30, m.t + 1)) AS sg,
        r.nl / 30 / (1 - pow(29.0 / 30, m.t + 1)) AS sl,
        r.np_ / 30 / (1 - pow(29.0 / 30, m.t + 1)) AS sp,
        r.nq / 30 / (1 - pow(29.0 / 30, m.t + 1)) AS sq
    FROM r JOIN m USING (ticker, t)
)
"""

EXPONENTIAL_MEANS_SQL = EXPONENTIAL_SERIES_SQL + "SELECT ticker, trade_date, ema_12, ema_26 FROM e"

MACD_SQL = EXPONENTIAL_SERIES_SQL + """
SELECT ticker, trade_date, ema_12 - ema_26 AS macd, macds, ema_12 - ema_26 - macds AS macdh FROM e
"""

RSI_SQL = EXPONENTIAL_SERIES_SQL + """
SELECT ticker, trade_date, CASE WHEN sg + sl = 0 THEN NULL ELSE 100 * sg / (sg + sl) END AS rsi_30 FROM e
"""

DX_SQL = EXPONENTIAL_SERIES_SQL + """
SELECT ticker, trade_date, CASE WHEN sp + sq = 0 THEN NULL ELSE 100 * abs(sp - sq) / (sp + sq) END AS dx_30 FROM e
"""

MOVING_AVERAGES_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL})
SELECT ticker, trade_date, close,
    avg(close) OVER (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS close_30_sma,
    avg(close) OVER (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS close_60_sma
FROM clean
"""

BOLLINGER_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL}),
b AS (
    SELECT ticker, trade_date,
        avg(close) OVER w AS mid, stddev_samp(close) OVER w AS s
    FROM clean WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT ticker, trade_date, mid + 2 * s AS boll_ub, mid - 2 * s AS boll_lb FROM b
"""

CCI_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL}),
f AS (
    SELECT ticker, trade_date, (high + low + close) / 3 AS tp,
        list((high + low + close) / 3) OVER (PARTITION BY ticker ORDER BY trade_date
                                             ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS tps
    FROM clean
),
g AS (SELECT *, list_avg(tps) AS mean_tp FROM f),
h AS (SELECT *, list_avg(list_transform(tps, lambda x: abs(x - mean_tp))) AS mad FROM g)
SELECT ticker, trade_date,
    CASE WHEN mad > 1e-12 * abs(mean_tp) THEN (tp - mean_tp) / (0.015 * mad) END AS cci_30
FROM h
"""

CALENDAR_RETURNS_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL}),
cal AS (SELECT DISTINCT trade_date FROM clean),
firsts AS (SELECT ticker, min(trade_date) AS first_date FROM clean GROUP BY ticker),
grid AS (
    SELECT f.ticker, c.trade_date FROM firsts f JOIN cal c ON c.trade_date >= f.first_date
),
carried AS (
    SELECT g.ticker, g.trade_date,
        (SELECT b.close FROM clean b WHERE b.ticker = g.ticker AND b.trade_date <= g.trade_date
         ORDER BY b.trade_date DESC LIMIT 1) AS c
    FROM grid g
)
SELECT ticker, trade_date, c / lag(c) OVER (PARTITION BY ticker ORDER BY trade_date) - 1 AS ret FROM carried
"""


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.clean_bars(raw_bars(spark, data_dir))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """30- and 60-row simple moving averages of the close on every clean bar."""
    return I.add_sma(_series(spark, data_dir)).select("ticker", "trade_date", "close", "close_30_sma", "close_60_sma")


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper and lower Bollinger bands (20 rows, two sample deviations)."""
    return I.add_bollinger(_series(spark, data_dir)).select("ticker", "trade_date", "boll_ub", "boll_lb")


def exponential_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted exponential means of the close with spans 12 and 26."""
    return I.add_ema(I.with_row(_series(spark, data_dir))).select("ticker", "trade_date", "ema_12", "ema_26")


def macd_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD (12, 26), its 9-span signal line and histogram."""
    return I.add_macd(I.with_row(_series(spark, data_dir))).select("ticker", "trade_date", "macd", "macds", "macdh")


def rsi_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-row relative strength index."""
    return I.add_rsi(I.with_row(_series(spark, data_dir))).select("ticker", "trade_date", "rsi_30")


def cci_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-row commodity channel index."""
    return I.add_cci(_series(spark, data_dir)).select("ticker", "trade_date", "cci_30")


def dx_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-row directional movement index (unsmoothed)."""
    return I.add_dx(I.with_row(_series(spark, data_dir))).select("ticker", "trade_date", "dx_30")


def calendar_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple daily returns on the shared calendar, last close carried over gaps."""
    raw = raw_bars(spark, data_dir)
    clean = B.clean_bars(raw)
    cal = C.trading_calendar(clean)
    return C.calendar_returns(clean, cal).select("ticker", "trade_date", "ret")


def features(clean: DataFrame, turbulence: DataFrame) -> DataFrame:
    """The feature table from clean bars and a per-date turbulence table.

    Indicators are cleaned of NULL, NaN and +infinity (to 0) in their own
    columns only. The turbulence table has one row per calendar date, so it is
    broadcast onto the bars.
    """
    ind = I.add_all(clean)
    cleaned = {c: fill_non_finite(c) for c in INDICATOR_COLUMNS}
    return (
        ind.withColumns(cleaned)
        .join(F.broadcast(turbulence.select("trade_date", "turbulence")), "trade_date", "left")
        .select(
            "ticker",
            "trade_date",
            "open",
            "high",
            "low",
            "close",
            "volume",
            *INDICATOR_COLUMNS,
            F.coalesce("turbulence", F.lit(0.0)).alias("turbulence"),
        )
    )


def all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars, eight indicators and turbulence, in 16 columns."""
    clean = cut_lineage(_series(spark, data_dir), "clean")
    return features(clean, TU.market_turbulence(clean))


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16-column feature table, written by trading year and read back."""
    table = all_features(spark, data_dir)
    return spark.read.schema(table.schema).parquet(_write_by_year(table, scratch_path(spark, "features"))).select(table.columns)


def _write_by_year(table: DataFrame, path: str) -> str:
    years = table.withColumn("year", F.year("trade_date")).hint("rebalance", "year")
    years.write.mode("overwrite").partitionBy("year").parquet(path)
    return path


def write_features(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Write the feature table (overwrite, partitioned by trading year); returns its path."""
    return _write_by_year(all_features(spark, data_dir), f"{out_dir.rstrip('/')}/features")


def close_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean closes pivoted to one row per trading date and one column per symbol.

    The symbol list is taken from the data (it sizes the output schema), and a
    duplicate (date, symbol) cell raises instead of silently keeping one.
    """
    clean = _series(spark, data_dir)
    return TU.pivot_closes(clean)


__all__ = [
    "GOOD_BAR_SQL",
    "build_features",
    "close_matrix",
]
