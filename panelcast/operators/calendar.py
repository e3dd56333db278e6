"""The shared trading calendar, per-series step indexes, gaps and calendar returns.

The calendar has one row per trading date, so it is bounded by the number of
days in the data's span (about 250 a year), never by the number of symbols
or rows. That bound is what makes it safe to number it with an unpartitioned
window and to broadcast it into joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions import times


def trading_calendar(good: DataFrame) -> DataFrame:
    """Distinct trading dates of ``good`` bars numbered from 0 in date order."""
    dates = good.select("trade_date").distinct()
    return dates.select(
        "trade_date",
        (F.row_number().over(Window.orderBy("trade_date")) - 1).cast("long").alias("ordinal"),
    )


def series_time_index(raw: DataFrame) -> DataFrame:
    """Each ticker's distinct trading dates (any validity) numbered from 0.

    This is the step index that written forecasts refer to.
    """
    days = raw.select("ticker", times.trade_date("date").alias("trade_date")).distinct()
    w = Window.partitionBy("ticker").orderBy("trade_date")
    return days.select("ticker", "trade_date", (F.row_number().over(w) - 1).cast("long").alias("time_idx"))


def with_time_index(series: DataFrame, key: str = "ticker", time: str = "trade_date", name: str = "time_idx") -> DataFrame:
    """Add the 0-based position of each row within its series."""
    w = Window.partitionBy(key).orderBy(time)
    return series.withColumn(name, (F.row_number().over(w) - 1).cast("long"))


def panel_gaps(good: DataFrame, calendar: DataFrame) -> DataFrame:
    """Calendar dates strictly inside each ticker's span on which it has no usable bar.

    Consecutive usable dates of a ticker are compared by calendar ordinal; a
    jump of more than one expands into the missing ordinals, each tagged with
    the length of its gap. No ticker-by-date product is formed.
    """
    cal = F.broadcast(calendar)
    days = good.select("ticker", "trade_date").distinct().join(cal, "trade_date")
    w = Window.partitionBy("ticker").orderBy("ordinal")
    jumps = (
        days.withColumn("prev", F.lag("ordinal").over(w))
        .where(F.col("ordinal") - F.col("prev") > 1)
        .select(
            "ticker",
            (F.col("ordinal") - F.col("prev") - 1).alias("run_length"),
            F.explode(F.sequence(F.col("prev") + 1, F.col("ordinal") - 1)).alias("ordinal"),
        )
    )
    return jumps.join(cal, "ordinal").select("ticker", "trade_date", F.col("run_length").cast("long"))


def calendar_returns(clean: DataFrame, calendar: DataFrame) -> DataFrame:
    """Simple daily returns of each ticker on the shared calendar.

    Each bar carries its close forward to the day before the ticker's next
    bar (or to the last calendar date): its own date gets the return against
    the previous bar's close, the carried days return 0. The first bar's
    return is NULL. Output: ``ticker, trade_date, ordinal, ret``.
    """
    cal = F.broadcast(calendar)
    cal_end = F.broadcast(calendar.withColumn("last_ordinal", F.max("ordinal").over(Window.partitionBy())))
    w = Window.partitionBy("ticker").orderBy("ordinal")
    bars = (
        clean.select("ticker", "trade_date", "close")
        .join(cal_end, "trade_date")
        .select(
            "ticker",
            "ordinal",
            F.try_subtract(F.try_divide("close", F.lag("close").over(w)), F.lit(1.0)).alias("bar_ret"),
            F.coalesce(F.lead("ordinal").over(w) - 1, F.col("last_ordinal")).alias("until"),
        )
    )
    spread = bars.select(
        "ticker",
        F.posexplode(F.sequence("ordinal", "until")).alias("k", "ordinal"),
        "bar_ret",
    ).select("ticker", "ordinal", F.when(F.col("k") == 0, F.col("bar_ret")).otherwise(F.lit(0.0)).alias("ret"))
    return spread.join(cal, "ordinal").select("ticker", "trade_date", "ordinal", "ret")
