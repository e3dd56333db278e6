"""Technical indicators of each symbol's clean bar series.

All frames count rows of one series, include the current row and may be
partial at its start; series never mix. Every indicator is a window over a
ticker's bars in date order, so a whole indicator set costs a single shuffle by
ticker, and a task sorts its bars once for the windows by date and once for those
by row. A ticker's series holds at most one row per trading date, which bounds
every window partition by the calendar length.

Definitions (NULL where a value is undefined):

* SMA(n): mean close of the last ``n`` rows.
* Bollinger(20, 2): mean of 20 closes plus or minus two sample deviations.
* EMA(n): adjusted exponential mean with factor ``2 / (n + 1)``.
* MACD: EMA12 - EMA26 of the close; signal EMA9 of MACD; histogram the difference.
* RSI(30): ``100 G / (G + L)`` of Wilder-smoothed (factor 1/30) gains and losses.
* CCI(30): ``(tp - m) / (0.015 mad)``, tp the typical price, m the frame mean,
  mad the frame's mean absolute deviation from that same m.
* DX(30): ``100 |P - M| / (P + M)`` of Wilder-smoothed directional movements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.ewm import BLOCK, Ewm, add_ewm, span_alpha, wilder_alpha, with_block

KEY = "ticker"
TIME = "trade_date"
ROW = "_row"


def _series() -> Window:
    return Window.partitionBy(KEY).orderBy(TIME)


def _frame(n: int) -> Window:
    return _series().rowsBetween(-(n - 1), 0)


def _rows() -> Window:
    """A series in date order, as exponential means sort it; needs :func:`with_row`."""
    return Window.partitionBy(KEY).orderBy(BLOCK, ROW)


def with_row(df: DataFrame) -> DataFrame:
    """Add the 0-based row of each bar within its series, and its block (needed by exponential means)."""
    return with_block(df.withColumn(ROW, F.row_number().over(_series()) - 1), ROW)


def add_sma(df: DataFrame, windows: tuple[int, ...] = (30, 60), col: str = "close") -> DataFrame:
    """``close_<n>_sma`` for each window length."""
    return df.withColumns({f"{col}_{n}_sma": F.avg(col).over(_frame(n)) for n in windows})


def add_bollinger(df: DataFrame, n: int = 20, k: float = 2.0, col: str = "close") -> DataFrame:
    """``boll_ub`` and ``boll_lb``; both NULL on a series' first row."""
    mid = F.avg(col).over(_frame(n))
    s = F.stddev_samp(col).over(_frame(n))
    return df.withColumns({"boll_ub": mid + F.lit(k) * s, "boll_lb": mid - F.lit(k) * s})


def add_ema(df: DataFrame, spans: tuple[int, ...] = (12, 26), col: str = "close") -> DataFrame:
    """``ema_<n>`` for each span; needs :func:`with_row`."""
    return add_ewm(df, [Ewm(f"ema_{n}", col, span_alpha(n)) for n in spans], KEY, ROW)


def add_macd(df: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9, col: str = "close") -> DataFrame:
    """``macd``, its signal ``macds`` and histogram ``macdh``; needs :func:`with_row`."""
    out = add_ewm(
        df,
        [Ewm("_ema_fast", col, span_alpha(fast)), Ewm("_ema_slow", col, span_alpha(slow))],
        KEY,
        ROW,
    )
    out = out.withColumn("macd", F.col("_ema_fast") - F.col("_ema_slow"))
    out = add_ewm(out, [Ewm("macds", "macd", span_alpha(signal))], KEY, ROW)
    return out.withColumn("macdh", F.col("macd") - F.col("macds")).drop("_ema_fast", "_ema_slow")


def add_rsi(df: DataFrame, n: int = 30, col: str = "close") -> DataFrame:
    """``rsi_<n>``; NULL while gains and losses are both 0. Needs :func:`with_row`."""
    delta = F.coalesce(F.col(col) - F.lag(col).over(_rows()), F.lit(0.0))
    out = df.withColumn("_delta", delta).withColumns(
        {"_gain": F.greatest("_delta", F.lit(0.0)), "_loss": F.greatest(-F.col("_delta"), F.lit(0.0))}
    )
    a = wilder_alpha(n)
    out = add_ewm(out, [Ewm("_g", "_gain", a), Ewm("_l", "_loss", a)], KEY, ROW)
    rsi = F.try_divide(F.lit(100.0) * F.col("_g"), F.col("_g") + F.col("_l"))
    return out.withColumn(f"rsi_{n}", rsi).drop("_delta", "_gain", "_loss", "_g", "_l")


def add_cci(df: DataFrame, n: int = 30, flat_tolerance: float = 1e-12) -> DataFrame:
    """``cci_<n>``; NULL on a flat frame, where the mean deviation is rounding noise."""
    tp = (F.col("high") + F.col("low") + F.col("close")) / F.lit(3.0)
    out = df.withColumn("_tp", tp).withColumn("_tps", F.collect_list("_tp").over(_frame(n)))
    m = F.aggregate("_tps", F.lit(0.0), lambda acc, x: acc + x) / F.size("_tps")
    out = out.withColumn("_m", m)
    mad = F.aggregate("_tps", F.lit(0.0), lambda acc, x: acc + F.abs(x - F.col("_m"))) / F.size("_tps")
    out = out.withColumn("_mad", mad)
    cci = F.when(
        F.col("_mad") > F.lit(flat_tolerance) * F.abs("_m"),
        (F.col("_tp") - F.col("_m")) / (F.lit(0.015) * F.col("_mad")),
    )
    return out.withColumn(f"cci_{n}", cci).drop("_tp", "_tps", "_m", "_mad")


def add_dx(df: DataFrame, n: int = 30) -> DataFrame:
    """``dx_<n>``, the unsmoothed directional movement index. Needs :func:`with_row`."""
    w = _rows()
    u = F.coalesce(F.col("high") - F.lag("high").over(w), F.lit(0.0))
    v = F.coalesce(F.lag("low").over(w) - F.col("low"), F.lit(0.0))
    out = df.withColumns({"_u": u, "_v": v})
    out = out.withColumns(
        {
            "_p": F.when(F.col("_u") > F.greatest("_v", F.lit(0.0)), F.col("_u")).otherwise(F.lit(0.0)),
            "_q": F.when(F.col("_v") > F.greatest("_u", F.lit(0.0)), F.col("_v")).otherwise(F.lit(0.0)),
        }
    )
    a = wilder_alpha(n)
    out = add_ewm(out, [Ewm("_sp", "_p", a), Ewm("_sq", "_q", a)], KEY, ROW)
    dx = F.try_divide(F.lit(100.0) * F.abs(F.col("_sp") - F.col("_sq")), F.col("_sp") + F.col("_sq"))
    return out.withColumn(f"dx_{n}", dx).drop("_u", "_v", "_p", "_q", "_sp", "_sq")


def add_all(df: DataFrame) -> DataFrame:
    """The eight feature indicators of the feature table (plus MACD's helper columns)."""
    out = with_row(add_sma(add_cci(add_bollinger(df))))
    return add_dx(add_rsi(add_macd(out))).drop(ROW, BLOCK)
