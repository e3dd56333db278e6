"""Forecast ingest and scoring against actual closes.

Forecasts refer to a step index: the 0-based position of a date among its
ticker's distinct delivered trading dates. The actual close at a position is
that date's latest good delivery, missing if the date has none. Each
position's next ``horizon`` closes are gathered once with ``lead`` over the
ticker's positions (dense, so row offsets are position offsets); scoring a
forecast is then a single equi-join on ``(ticker, time_idx)``.

Forecast rows carry the horizon values ``h0 .. h4``; NaN counts as NULL, and
exact repeats of a row count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions import times
from panelcast.functions.numeric import nan_to_null, row_mean
from panelcast.operators import bars as B
from panelcast.operators import calendar as C
from panelcast.spec import POINT_QUANTILE, PREDICTION_LENGTH

HORIZONS = tuple(f"h{h}" for h in range(PREDICTION_LENGTH))
FORECAST_KEY = ("run_id", "ticker", "time_idx", "quantile")
ORIGIN_KEY = ("run_id", "ticker", "time_idx")


def distinct_forecasts(predictions: DataFrame) -> DataFrame:
    """Forecast rows with exact repeats dropped and NaN values as NULL.

    Rows equal in run, ticker, index and quantile are copies of one write, so
    the key identifies a distinct row.
    """
    return predictions.dropDuplicates(list(FORECAST_KEY)).withColumns({h: nan_to_null(h) for h in HORIZONS})


def point_forecasts(predictions: DataFrame) -> DataFrame:
    """Distinct rows of the point (median) forecast."""
    return distinct_forecasts(predictions.where(F.col("quantile") == POINT_QUANTILE))


def actuals_by_position(raw: DataFrame, horizon: int = PREDICTION_LENGTH) -> DataFrame:
    """Per ticker and position: its date, close, the next ``horizon`` closes and the previous close.

    Output ``ticker, time_idx, trade_date, close, y (array), prev_close``;
    closes are NULL on positions whose date has no good delivery.
    """
    idx = C.series_time_index(raw)
    clean = B.clean_bars(raw).select("ticker", "trade_date", "close")
    w = Window.partitionBy("ticker").orderBy("time_idx")
    return idx.join(clean, ["ticker", "trade_date"], "left").select(
        "ticker",
        "time_idx",
        "trade_date",
        "close",
        F.array(*[F.lead("close", h).over(w) for h in range(horizon)]).alias("y"),
        F.lag("close", 1).over(w).alias("prev_close"),
    )


def with_actuals(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Forecast rows joined to their origin's actuals (``y``, ``prev_close``, ``trade_date``)."""
    return forecasts.join(actuals, ["ticker", "time_idx"], "left")


def align(forecasts: DataFrame, actuals: DataFrame, mode: str = "horizon") -> DataFrame:
    """Point forecasts with the actual closes they are scored against.

    ``horizon``: ``y_h`` is the close ``h`` positions after the origin, and a
    forecast missing any of them is dropped. ``origin``: every ``y_h`` is the
    origin day's close, so all horizons are scored against one price.
    """
    j = forecasts.join(actuals, ["ticker", "time_idx"], "inner")
    if mode == "horizon":
        ys = [F.col("y")[h] for h in range(PREDICTION_LENGTH)]
    elif mode == "origin":
        ys = [F.col("close")] * PREDICTION_LENGTH
    else:
        raise ValueError(f"align must be 'horizon' or 'origin', not {mode!r}")
    out = j.select(*forecasts.columns, "trade_date", *[y.alias(f"y{h}") for h, y in enumerate(ys)])
    complete = F.lit(True)
    for h in range(PREDICTION_LENGTH):
        complete = complete & F.col(f"y{h}").isNotNull()
    return out.where(complete)


def align_by_shared_index(forecasts: DataFrame, actuals: DataFrame, runs: DataFrame) -> DataFrame:
    """Point forecasts by the rules of scripts that forget that each symbol has its own positions.

    A run's holdout starts, for all its symbols, at the position that the cutoff
    date has in the series of its first symbol with that date. A forecast's
    position stands for every date that any of the run's symbols has there, so
    one forecast can meet several dates. It is scored against its symbol's close
    on each, the same for all horizons, except on the latest date of the run.
    Runs without a bar on their cutoff date are left out.
    """
    symbols = forecasts.select("run_id", "ticker").distinct()
    cutoffs = runs.select("run_id", F.to_date("cutoff").alias("trade_date"))
    at_cutoff = symbols.join(cutoffs, "run_id").join(actuals.select("ticker", "trade_date", "time_idx"), ["ticker", "trade_date"])
    boundary = at_cutoff.groupBy("run_id").agg(F.min_by("time_idx", "ticker").alias("boundary"))
    held_out = forecasts.join(boundary, "run_id").where("time_idx >= boundary").drop("boundary")
    # Joined by symbol and position: the benchmark is in every run, but no position of it is needed more than once by each.
    wanted = held_out.select("run_id", "time_idx").distinct().join(symbols, "run_id")
    dates = wanted.join(actuals.select("ticker", "time_idx", "trade_date"), ["ticker", "time_idx"]).select("run_id", "time_idx", "trade_date").distinct()
    latest = dates.groupBy("run_id").agg(F.max("trade_date").alias("latest"))
    pairs = held_out.join(dates.join(latest, "run_id").where("trade_date < latest").drop("latest"), ["run_id", "time_idx"])
    closes = actuals.where("close IS NOT NULL").select("ticker", "trade_date", "close")
    found = pairs.join(closes, ["ticker", "trade_date"])
    return found.select(*forecasts.columns, "trade_date", *[F.col("close").alias(f"y{h}") for h in range(PREDICTION_LENGTH)])


def horizon_errors(aligned: DataFrame) -> DataFrame:
    """Absolute and percentage error of every horizon against its own actual."""
    hs = range(PREDICTION_LENGTH)
    ae = {h: F.abs(F.col(f"h{h}") - F.col(f"y{h}")) for h in hs}
    cols = [ae[h].alias(f"mae_{h}") for h in hs] + [(F.lit(100.0) * ae[h] / F.col(f"y{h}")).alias(f"mape_{h}") for h in hs]
    return aligned.select(*ORIGIN_KEY, *cols)


def horizon_means(aligned: DataFrame) -> DataFrame:
    """Row-wise means over horizons of error, percent error and price, and the trend."""
    hs = range(PREDICTION_LENGTH)
    ae = [F.abs(F.col(f"h{h}") - F.col(f"y{h}")) for h in hs]
    ape = [F.lit(100.0) * F.abs(F.col(f"h{h}") - F.col(f"y{h}")) / F.col(f"y{h}") for h in hs]
    return aligned.select(
        *ORIGIN_KEY,
        row_mean(ae).alias("mae"),
        row_mean(ape).alias("mape"),
        row_mean([F.col(f"h{h}") for h in hs]).alias("average_predicted_price"),
        (F.col(f"h{PREDICTION_LENGTH - 1}") - F.col("h0")).alias("predicted_trend"),
        row_mean([F.col(f"y{h}") for h in hs]).alias("actual_price"),
    )


def trend_skill(aligned: DataFrame) -> DataFrame:
    """Per run: ``n_forecasts``, ``hit_rate``, ``n_dates`` and ``rank_corr``.

    A hit has the sign of the actual trend; actual trends of 0 are not counted.
    ``rank_corr`` is the mean over dates of the rank correlation between
    predicted and actual trends of the run's symbols, where both differ.
    """
    last = PREDICTION_LENGTH - 1
    trends = aligned.select(
        "run_id", "trade_date", (F.col(f"h{last}") - F.col("h0")).alias("predicted"), (F.col(f"y{last}") - F.col("y0")).alias("actual")
    ).where("predicted IS NOT NULL")
    hit = F.when(F.col("actual") != 0, (F.signum("predicted") == F.signum("actual")).cast("double"))

    def mean_rank(c: str) -> Column:
        day = Window.partitionBy("run_id", "trade_date")
        return F.rank().over(day.orderBy(c)) + (F.count("*").over(Window.partitionBy("run_id", "trade_date", c)) - 1) / 2

    ranked = trends.withColumns({"hit": hit, "by_predicted": mean_rank("predicted"), "by_actual": mean_rank("actual")})
    differ = (F.min("predicted") < F.max("predicted")) & (F.min("actual") < F.max("actual"))
    days = ranked.groupBy("run_id", "trade_date").agg(
        F.count("*").alias("n"),
        F.count("hit").alias("moved"),
        F.sum("hit").alias("hits"),
        F.when(differ, F.corr("by_predicted", "by_actual")).alias("correlation"),
    )
    return days.groupBy("run_id").agg(
        F.sum("n").alias("n_forecasts"),
        F.try_divide(F.sum("hits"), F.sum("moved")).alias("hit_rate"),
        F.count("correlation").alias("n_dates"),
        F.avg("correlation").alias("rank_corr"),
    )


def summarize(means: DataFrame) -> DataFrame:
    """Per run and ticker: means of the per-forecast scores, ranked by predicted trend."""
    agg = means.groupBy("run_id", "ticker").agg(
        F.avg("average_predicted_price").alias("average_predicted_price"),
        F.avg("predicted_trend").alias("predicted_trend"),
        F.avg("mae").alias("mae"),
        F.avg("mape").alias("mape"),
        F.avg("actual_price").alias("actual_price"),
    )
    w = Window.partitionBy("run_id").orderBy(F.desc_nulls_last("predicted_trend"), F.asc("ticker"))
    return agg.select(
        "run_id",
        "ticker",
        F.row_number().over(w).cast("long").alias("rank"),
        "average_predicted_price",
        "predicted_trend",
        "mae",
        "mape",
        "actual_price",
        F.col("average_predicted_price").alias("predicted_price"),
    )


def terms(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """One row per forecast row and horizon with a forecast and an actual.

    Output ``run_id, ticker, time_idx, quantile, horizon, f, y, c`` where ``c``
    is the close before the origin (may be NULL).
    """
    j = with_actuals(forecasts, actuals)
    pairs = F.arrays_zip(F.array(*[F.col(h) for h in HORIZONS]).alias("f"), F.col("y").alias("y"))
    ex = j.select(*FORECAST_KEY, "prev_close", F.posexplode(pairs).alias("horizon", "p"))
    return ex.select(
        *FORECAST_KEY,
        F.col("horizon").cast("int").alias("horizon"),
        F.col("p.f").alias("f"),
        F.col("p.y").alias("y"),
        F.col("prev_close").alias("c"),
    ).where(F.col("f").isNotNull() & F.col("y").isNotNull())


def pinball(q: Column, y: Column, f: Column) -> Column:
    """Pinball loss of quantile forecast ``f`` at level ``q`` for actual ``y``."""
    e = y - f
    return F.greatest(q * e, (q - F.lit(1.0)) * e)


def crossing_flags(distinct: DataFrame) -> DataFrame:
    """Per forecast row: whether some horizon lies below a lower quantile's value.

    Rows of one origin (one per quantile) are compared with the running maximum
    of the lower quantiles' non-NULL values.
    """
    w = Window.partitionBy(*ORIGIN_KEY).orderBy("quantile").rowsBetween(Window.unboundedPreceding, -1)
    flags = [F.coalesce(F.col(h) < F.max(h).over(w), F.lit(False)) for h in HORIZONS]
    return distinct.withColumn("crossed_h", F.array(*flags))


def ingest(predictions: DataFrame, raw: DataFrame) -> DataFrame:
    """The forecast table: distinct rows, dates parsed, NaN as NULL, crossing flagged.

    A NULL written date is recovered from the ticker's series at ``time_idx``.
    """
    d = crossing_flags(distinct_forecasts(predictions))
    idx = C.series_time_index(raw).withColumnRenamed("trade_date", "indexed_date")
    j = d.join(idx, ["ticker", "time_idx"], "left")
    return j.select(
        *FORECAST_KEY,
        F.coalesce(times.trade_date("date"), F.col("indexed_date")).alias("trade_date"),
        times.instant("date").alias("ts"),
        *HORIZONS,
        F.exists("crossed_h", lambda x: x).alias("crossed"),
    )


def quantile_crossing(predictions: DataFrame) -> DataFrame:
    """Origins whose quantile forecasts cross in at least one horizon."""
    f = crossing_flags(distinct_forecasts(predictions))
    per = f.groupBy(*ORIGIN_KEY).agg(*[F.max(F.col("crossed_h")[i]).alias(f"c{i}") for i in range(PREDICTION_LENGTH)])
    crossed = [F.col(f"c{i}") for i in range(PREDICTION_LENGTH)]
    n = sum((c.cast("long") for c in crossed[1:]), crossed[0].cast("long"))
    first = F.coalesce(*[F.when(c, F.lit(i)) for i, c in enumerate(crossed)])
    return per.select(*ORIGIN_KEY, n.alias("n_crossed"), first.cast("int").alias("first_crossed")).where(
        F.col("n_crossed") > 0
    )


def coverage(predictions: DataFrame) -> DataFrame:
    """Per run: forecast symbols, origins, rows and the date span they cover."""
    d = predictions.dropDuplicates(list(FORECAST_KEY)).select(
        "run_id", "ticker", "time_idx", times.trade_date("date").alias("d"), F.col("date").isNull().alias("null_date")
    )
    return d.groupBy("run_id").agg(
        F.countDistinct("ticker").alias("n_tickers"),
        F.countDistinct("ticker", "time_idx").alias("n_origins"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("d").alias("first_date"),
        F.max("d").alias("last_date"),
        F.count(F.when(F.col("null_date"), 1)).alias("n_null_date"),
    )


def attach_dates(predictions: DataFrame, raw: DataFrame) -> DataFrame:
    """Each distinct forecast with the date at its index in its own ticker's series."""
    d = predictions.dropDuplicates(list(FORECAST_KEY)).select(*FORECAST_KEY, "date")
    idx = C.series_time_index(raw)
    j = d.join(idx, ["ticker", "time_idx"], "left")
    written = times.trade_date("date")
    return j.select(
        *FORECAST_KEY,
        "trade_date",
        written.alias("written_date"),
        F.when(F.col("trade_date").isNotNull() & written.isNotNull(), F.col("trade_date") == written).alias("matches"),
    )


def utc_times(date_texts: DataFrame) -> DataFrame:
    """Per distinct offset-bearing date text: naive UTC instant, trading date and UTC date."""
    ts = times.instant("date_text")
    return date_texts.where(F.col("date_text").isNotNull()).distinct().select(
        "date_text",
        times.naive_utc(ts).alias("utc_ts"),
        times.trade_date("date_text").alias("trade_date"),
        times.utc_date(ts).alias("utc_date"),
    )
