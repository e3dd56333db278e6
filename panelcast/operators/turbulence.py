"""Cross-sectional market risk: eligibility, rolling covariance and turbulence.

Turbulence (Kritzman and Li, 2010) is the squared Mahalanobis distance of a
date's returns from the mean of their trailing history of ``period`` calendar
dates, with the pseudo-inverse of the sample covariance.

Returns are those of :func:`panelcast.operators.calendar.calendar_returns`:
NULL on and before a ticker's first date, never NULL afterwards. So a
ticker's missing returns in any history window are a leading run whose
length follows from its first ordinal ``f``. With ``F`` the least first
ordinal, the history of date ``i`` drops its first
``m(i) = clamp(F - i + period + 1, 0, period)`` rows, and a ticker is
eligible when its own leading run equals ``m(i)``. Eligibility therefore needs
only one first ordinal per ticker, not the returns themselves.

The distance needs every eligible ticker of a date at once, but not their
single returns: it is the squared length of the shortest combination of the
centred history dates that gives the date's deviation from the mean, and an
orthogonal change of the tickers leaves that as it is. So each partition
replaces its tickers' returns in a block of dates by their triangular QR
factor, which has no more rows than the block has dates, and one task per
block joins these factors and solves the block's dates. The memory of a task
does not depend on the number of tickers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators import calendar as C
from panelcast.session import cut_lineage
from panelcast.spec import TURBULENCE_PERIOD

# Singular values of the covariance below this fraction of the largest are ignored.
PINV_RCOND = 1e-15
# Positive results at the start of the index that are still reported as 0.
WARMUP_POSITIVES = 3
# Dates and tickers in each part of the rolling covariances.
COVARIANCE_DATES = 256
COVARIANCE_TICKERS = 512


def returns_panel(clean: DataFrame) -> DataFrame:
    """Calendar returns ``(ticker, trade_date, ordinal, ret)`` of clean bars."""
    return C.calendar_returns(clean, C.trading_calendar(clean))


def _history_trim(calendar: DataFrame, period: int) -> DataFrame:
    """Per calendar ordinal ``i >= period``: the rows ``m`` dropped from its history.

    The calendar's first date is the first bar of some ticker, so the least
    first ordinal is 0 and ``m(i) = clamp(period + 1 - i, 0, period)``.
    """
    m = F.least(F.greatest(F.lit(period + 1) - F.col("ordinal"), F.lit(0)), F.lit(period))
    return calendar.where(F.col("ordinal") >= period).select("trade_date", "ordinal", m.cast("long").alias("m"))


def eligible_series(returns: DataFrame, period: int = TURBULENCE_PERIOD) -> DataFrame:
    """Per date from ordinal ``period`` on, the tickers whose trimmed history is complete.

    Output ``(trade_date, ticker, n_history)``. A ticker first listed on the
    calendar's first date is eligible from ordinal ``period``; one first listed
    at ordinal ``f > 0`` once it has ``period`` returns, from ``f + period + 1``.
    Each ticker's eligible run is expanded with ``sequence`` and the calendar
    is broadcast, so no ticker-by-date product is formed.
    """
    spans = returns.groupBy("ticker").agg(F.min("ordinal").alias("f"), F.max("ordinal").alias("last"))
    start = F.when(F.col("f") == 0, F.lit(period)).otherwise(F.col("f") + F.lit(period + 1))
    rows = spans.where(start <= F.col("last")).select(
        "ticker", F.explode(F.sequence(start.cast("bigint"), F.col("last"))).alias("ordinal")
    )
    cal = returns.select("trade_date", "ordinal").distinct()
    trim = _history_trim(cal, period)
    return rows.join(F.broadcast(trim), "ordinal").select(
        "trade_date", "ticker", (F.lit(period) - F.col("m")).cast("long").alias("n_history")
    )


def _triangle(rows: list[np.ndarray]) -> np.ndarray:
    """At most as many rows as columns that have the same inner products of columns as ``rows``."""
    stacked = np.vstack(rows)
    return np.linalg.qr(stacked, mode="r") if len(stacked) > stacked.shape[1] else stacked


def _factors(
    batches: Iterable[pd.DataFrame], matrix: Callable[[pd.DataFrame], np.ndarray]
) -> Iterator[tuple[tuple[int, int, int], np.ndarray]]:
    """Per block, first eligible date and last date, by which rows come sorted: the triangle of their matrix rows."""
    key, held = None, []
    for pdf in batches:
        rows = matrix(pdf)
        keys = pdf[["block", "since", "last"]].to_numpy(dtype=np.int64)
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]) if len(keys) else []
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            if tuple(keys[start]) != key:
                if held:
                    yield key, _triangle(held)
                key, held = tuple(keys[start]), []
            held.append(rows[start:end])
            if sum(map(len, held)) > 4 * rows.shape[1]:
                held = [_triangle(held)]
    if held:
        yield key, _triangle(held)


def _matrix(pdf: pd.DataFrame, period: int, block: int) -> np.ndarray:
    """Returns of the tickers in ``pdf``, one row each, from ``period`` dates before their block to its end."""
    rows = np.zeros((len(pdf), period + block))
    if len(pdf):
        days = np.concatenate(pdf["days"].to_numpy())
        row = np.repeat(np.arange(len(pdf)), pdf["days"].map(len))
        first = np.repeat(pdf["block"].to_numpy() * block - period, pdf["days"].map(len))
        rows[row, days - first] = np.concatenate(pdf["rets"].to_numpy())
    return rows


def _history(date: int, number: int, period: int, block: int) -> slice:
    """The columns of a block's matrix that hold the history of ``date``."""
    first = date - number * block
    return slice(first + min(max(period + 1 - date, 0), period), first + period)


def _shrink(period: int, block: int):
    """Replace the tickers of a partition by triangles."""

    def shrink(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for (number, since, last), triangle in _factors(batches, lambda pdf: _matrix(pdf, period, block)):
            yield pd.DataFrame({"block": number, "since": since, "last": last, "row": list(triangle)})

    return shrink


def _distance(rows: np.ndarray, rcond: float) -> tuple[float, np.ndarray]:
    """Squared Mahalanobis distance of the last column from the others, and their weights in it.

    A ticker's entry in the inverse covariance times the deviation is the sum of
    its centred returns times these weights of the dates.
    """
    n = rows.shape[1] - 1
    if not len(rows) or n < 2:
        return 0.0, np.zeros(n)
    centred = rows - rows[:, :n].mean(axis=1, keepdims=True)
    u, s, vt = np.linalg.svd(centred[:, :n], full_matrices=False)
    kept = s * s > rcond * s[0] * s[0]
    along = u[:, kept].T @ centred[:, n] / s[kept]
    return float((n - 1) * np.sum(along**2)), (n - 1) * (along / s[kept] ** 2) @ vt[kept]


def _solve_blocks(period: int, block: int, rcond: float):
    """Distances of a block's dates from the triangles of its tickers."""

    def matrix(pdf: pd.DataFrame) -> np.ndarray:
        return np.vstack(pdf["row"].to_numpy()) if len(pdf) else np.zeros((0, period + block))

    def solve(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for number, parts in groupby(_factors(batches, matrix), key=lambda part: part[0][0]):
            waiting = list(parts)
            last = waiting[0][0][2]
            eligible = np.zeros((0, period + block))
            dates = range(max(number * block, period), last + 1)
            found = []
            for date in dates:
                while waiting and waiting[0][0][1] <= date:
                    eligible = _triangle([eligible, waiting.pop(0)[1]])
                past = _history(date, number, period, block)
                found.append(_distance(eligible[:, past.start : past.stop + 1], rcond))
            raw, weights = np.array([f[0] for f in found], dtype=float), [f[1] for f in found]
            yield pd.DataFrame({"ordinal": np.array(dates, dtype=np.int64), "raw": raw, "weights": weights})

    return solve


def _by_block(returns: DataFrame, period: int, block: int, first: int) -> DataFrame:
    """Each ticker's returns that the dates of a block need, for the blocks with dates from ``first`` on.

    A return at ordinal ``j`` is needed by dates ``j .. j + period``, so it is
    sent to blocks ``floor(j / block) .. floor((j + period) / block)``. Output:
    ``block, since, ticker, last, days, rets``, with the first date of the block
    on which the ticker is eligible, and the block's last date.
    """
    listed = F.min("ordinal").over(Window.partitionBy("ticker"))
    start = F.when(listed == 0, F.lit(period)).otherwise(listed + F.lit(period + 1)).cast("long")
    r = returns.select("ticker", "ordinal", "ret", start.alias("start"))
    r = r.where(F.col("ret").isNotNull() & (F.col("ordinal") >= F.lit(first // block * block - period)))
    lo = F.floor(F.col("ordinal") / block)
    hi = F.floor((F.col("ordinal") + period) / block)
    copies = r.withColumn("block", F.explode(F.sequence(lo, hi)))
    copies = copies.where(F.col("block") * block + block - 1 >= F.greatest(F.lit(first), F.col("start")))
    since = F.greatest(F.col("start"), F.col("block") * block)
    vectors = copies.groupBy("block", since.alias("since"), "ticker").agg(
        F.max("ordinal").alias("last"), F.collect_list("ordinal").alias("days"), F.collect_list("ret").alias("rets")
    )
    # Every ticker's returns reach the calendar's end, so those of a block share their last date.
    # A block past the end has histories but no dates.
    return vectors.where(F.col("last") >= F.col("since"))


def raw_turbulence(
    returns: DataFrame,
    period: int = TURBULENCE_PERIOD,
    block: int = 64,
    rcond: float = PINV_RCOND,
    from_ordinal: int = 0,
) -> DataFrame:
    """Ungated distance per ordinal ``i >= max(period, from_ordinal)``, by block: ``(ordinal, raw, weights)``.

    ``weights`` has one value for each date of the history (see ``contributions``).
    Dates of the first block before ``from_ordinal`` are solved too.
    """
    vectors = _by_block(returns, period, block, max(period, from_ordinal)).drop("ticker")
    order = ["block", "since", "last"]
    triangles = vectors.sortWithinPartitions(*order).mapInPandas(
        _shrink(period, block), "block long, since long, last long, row array<double>"
    )
    return (
        triangles.repartition("block")
        .sortWithinPartitions(*order)
        .mapInPandas(_solve_blocks(period, block, rcond), "ordinal long, raw double, weights array<double>")
    )


def _covariances(period: int, block: int):
    """Means and covariances of the pairs between two groups of tickers, on each date of a block."""

    def pairs(pdf: pd.DataFrame) -> Iterator[pd.DataFrame]:
        pdf = pdf.sort_values("ticker", ignore_index=True)
        returns, number = _matrix(pdf, period, block), int(pdf["block"].iloc[0])
        tickers, since, group = (pdf[c].to_numpy() for c in ("ticker", "since", "own"))
        across = group[:, None] != group if pdf["left"].iloc[0] != pdf["right"].iloc[0] else np.ones((len(pdf), len(pdf)), dtype=bool)
        wanted = np.triu(across)
        for date in range(max(number * block, period), int(pdf["last"].iloc[0]) + 1):
            past = returns[:, _history(date, number, period, block)]
            mean = past.mean(axis=1)
            centred = past - mean[:, None]
            a, b = np.nonzero(wanted & (since[:, None] <= date) & (since <= date))
            degrees = past.shape[1] - 1
            covariance = (centred @ centred.T)[a, b] / degrees if degrees else np.full(len(a), np.nan)
            yield pd.DataFrame({"ordinal": date, "ticker_a": tickers[a], "ticker_b": tickers[b], "mean_a": mean[a], "mean_b": mean[b], "covariance": covariance})

    def covariances(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, held = None, []
        for pdf in batches:
            for k, part in pdf.groupby(["block", "left", "right"], sort=False):
                if k != key and held:
                    yield from pairs(pd.concat(held))
                    held = []
                key = k
                held.append(part)
        if held:
            yield from pairs(pd.concat(held))

    return covariances


def _by_pair(returns: DataFrame, period: int, block: int, tickers: int) -> DataFrame:
    """Each ticker's returns that a block of dates needs (see ``_by_block``), for every pair of groups it is in."""
    groups = max(1, -(-returns.select("ticker").distinct().count() // tickers))
    own = F.pmod(F.xxhash64("ticker"), F.lit(groups)).cast("int")
    dealt = _by_block(returns, period, block, period).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    return dealt.withColumns({"left": F.least("own", "other"), "right": F.greatest("own", "other")}).drop("other")


def rolling_covariance(returns: DataFrame, period: int = TURBULENCE_PERIOD, block: int = COVARIANCE_DATES, tickers: int = COVARIANCE_TICKERS) -> DataFrame:
    """Per date, trailing means and sample covariance of every pair of eligible tickers.

    Tickers are dealt into groups of about ``tickers``. Each task takes two
    groups and a block of dates, centres their histories and multiplies them as
    matrices, and passes on each date's pairs before it turns to the next. The
    output is quadratic in tickers per date by definition; the memory of a task
    does not depend on their number. A return is sent to every group of tickers,
    for two blocks or fewer, so both are large.
    """
    calendar = returns.select("trade_date", "ordinal").distinct()
    key = ["block", "left", "right"]
    found = _by_pair(returns, period, block, tickers).repartition(*key).sortWithinPartitions(*key).mapInPandas(
        _covariances(period, block), "ordinal long, ticker_a string, ticker_b string, mean_a double, mean_b double, covariance double"
    )
    return found.join(F.broadcast(calendar), "ordinal").select("trade_date", "ticker_a", "ticker_b", "mean_a", "mean_b", F.nanvl("covariance", F.lit(None)).alias("covariance"))


def gate(raw: DataFrame, calendar: DataFrame, period: int = TURBULENCE_PERIOD, warmup: int = WARMUP_POSITIVES) -> DataFrame:
    """Per calendar date: 0 before ``period``, for non-positive or NaN values and
    for the first ``warmup`` positive ones; the raw value otherwise.

    The running count of earlier positive dates is an unpartitioned window over
    the calendar, which has one row per date.
    """
    pos = F.col("raw").isNotNull() & ~F.isnan("raw") & (F.col("raw") > 0)
    w = Window.orderBy("ordinal").rowsBetween(Window.unboundedPreceding, -1)
    joined = calendar.join(raw, "ordinal", "left").withColumn("pos", pos)
    earlier = F.coalesce(F.sum(F.col("pos").cast("int")).over(w), F.lit(0))
    value = F.when((F.col("ordinal") >= period) & F.col("pos") & (earlier >= warmup), F.col("raw")).otherwise(F.lit(0.0))
    return joined.select("trade_date", value.alias("turbulence"))


def market_turbulence(clean: DataFrame, period: int = TURBULENCE_PERIOD, block: int = 64) -> DataFrame:
    """Turbulence index per trading date of a clean bar panel: ``(trade_date, turbulence)``."""
    cal = C.trading_calendar(clean)
    rets = C.calendar_returns(clean, cal)
    return gate(raw_turbulence(rets, period, block), cal, period)


def _share_out(dates: np.ndarray, weights: np.ndarray, period: int):
    """Deviation and contribution of each ticker on the given ``dates``, from its returns in date order."""

    def share_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ticker, first, returns in zip(*(batch.column(c) for c in ("ticker", "first", "returns")), strict=True):
                known, start = returns.values.to_numpy(), first.as_py()  # the first return's date
                since = start + period if start > 1 else period
                mine = dates >= since
                if not mine.any():
                    continue
                at = dates[mine] - start
                past = np.lib.stride_tricks.sliding_window_view(known, period)[at - period]
                mean = past.mean(axis=1)
                centred = np.where((past == past[:, :1]).all(axis=1)[:, None], 0.0, past - mean[:, None])
                deviation = known[at] - mean
                weight = np.einsum("dp,dp->d", centred, weights[mine])
                columns = [pa.array([ticker.as_py()] * len(at)), pa.array(dates[mine]), pa.array(deviation), pa.array(deviation * weight)]
                yield pa.record_batch(columns, ["ticker", "ordinal", "deviation", "contribution"])

    return share_out


def contributions(clean: DataFrame, period: int = TURBULENCE_PERIOD, block: int = 64) -> DataFrame:
    """What each eligible ticker adds to the turbulence of each date on which it is positive.

    A ticker's contribution is its deviation from its mean times its entry ``w``
    in the pseudo-inverse covariance times all deviations. That vector lies in the
    span of the history's dates, so ``w`` is the sum of the ticker's centred
    returns times one weight per date, and no ticker-by-ticker matrix is formed.
    The weights of all dates together are as large as ``period`` calendars, and
    every task gets them. Output: ``trade_date, ticker, deviation, contribution,
    share``; a date's contributions add up to its turbulence.
    """
    spark = clean.sparkSession
    calendar = C.trading_calendar(clean)
    returns = cut_lineage(C.calendar_returns(clean, calendar), "returns")
    raw = cut_lineage(raw_turbulence(returns, period, block), "turbulence")
    calendar = cut_lineage(calendar, "calendar")
    index = gate(raw, calendar, period).where("turbulence > 0").join(calendar, "trade_date")
    index = index.join(raw.select("ordinal", "weights"), "ordinal").orderBy("ordinal").select("ordinal", "trade_date", "turbulence", "weights")
    solved = index.toPandas()
    dates = solved["ordinal"].to_numpy(np.int64)
    weights = np.stack(solved["weights"]) if len(solved) else np.zeros((0, period))
    by_day = F.sort_array(F.collect_list(F.struct("ordinal", "ret")))
    series = returns.where("ret IS NOT NULL").groupBy("ticker").agg(by_day.alias("days"))
    series = series.select("ticker", F.col("days")[0]["ordinal"].alias("first"), F.col("days.ret").alias("returns"))
    shared = series.mapInArrow(_share_out(dates, weights, period), "ticker string, ordinal long, deviation double, contribution double")
    totals = spark.createDataFrame(solved[["ordinal", "trade_date", "turbulence"]], "ordinal long, trade_date date, turbulence double")
    return shared.join(F.broadcast(totals), "ordinal").select(
        "trade_date", "ticker", "deviation", "contribution", (F.col("contribution") / F.col("turbulence")).alias("share")
    )


def stress_days(turbulence: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` dates of highest turbulence, ties to the earlier date, ranked from 1."""
    top = turbulence.orderBy(F.desc("turbulence"), F.asc("trade_date")).limit(k)
    w = Window.orderBy(F.desc("turbulence"), F.asc("trade_date"))
    return top.select(F.row_number().over(w).cast("long").alias("rank"), "trade_date", "turbulence")


def pivot_closes(clean: DataFrame) -> DataFrame:
    """Wide table: one row per trading date, one close column per ticker.

    The distinct tickers name the output columns, so the driver knows them, as
    it does any table's columns. A duplicate (date, ticker) cell raises instead
    of silently keeping one value.
    """
    tickers = [r[0] for r in clean.select("ticker").distinct().orderBy("ticker").collect()]
    cell = F.when(F.count(F.lit(1)) > 1, F.raise_error(F.lit("duplicate (trade_date, ticker) cell"))).otherwise(
        F.first("close")
    )
    return clean.groupBy("trade_date").pivot("ticker", tickers).agg(cell.cast("double"))
