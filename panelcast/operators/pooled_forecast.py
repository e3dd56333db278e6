"""One quantile forecaster for all symbols, which forecasts from any day on.

The model knows a symbol only by its last 30 closes. It takes their log returns
in units of the symbol's own recent volatility, and forecasts how far the next
closes lie from the last one, in the same units. So symbols of any price share
one set of weights, a new symbol needs no training, and a forecast without any
signal repeats the last close.

Each quantile and horizon has its own linear weights. They start at the
quantiles of all past moves and are trained on the mean pinball loss, with one
Spark job per epoch: every task cuts the samples of its symbols, adds up their
gradients, and returns one sum per weight. The driver holds only the weights.
The latest tenth of the dates is held back. It decides which epoch is kept, and
the errors on it set the quantiles' final offsets. A median that isn't clearly
better than the last close repeats it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.quantile_fit import CLEAR_ERRORS, CLEAR_OBSERVATIONS
from panelcast.session import cut_lineage
from panelcast.spec import CONTEXT_LENGTH, PREDICTION_LENGTH, QUANTILES

#: Bias, returns, and how lively the last 5 and 10 days were next to all.
INPUTS = CONTEXT_LENGTH + 2

EPOCHS = 25
RATE = 0.02
#: Epochs in a row without a better loss after which training ends; each cuts the rate to a third.
PATIENCE = 4
HELD_BACK = 0.1
#: A quantile and horizon that gains less than this share over the last close repeats it.
LEAST_GAIN = 0.005
#: Spans of the held-back dates on which a median must be better, by their standard error, or it repeats the last close.
SPANS = 8

#: The least volatility of a day; closes that never move have none.
LEAST_VOLATILITY = 1e-4
#: The largest forecast move, as a logarithm.
LARGEST_MOVE = 5.0

_LEVELS = np.array(QUANTILES)[:, None]
_SHAPE = (len(QUANTILES), PREDICTION_LENGTH, INPUTS)
_PAIRS = len(QUANTILES) * PREDICTION_LENGTH


@dataclass
class PooledModel:
    """Weights by quantile, horizon and input, with a row per epoch of their training."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(_SHAPE))
    history: list[tuple[int, float | None, float | None, float]] = field(default_factory=list)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights and the training history as tables under ``path``."""
        rows = [(q, h, self.weights[i, h].tolist()) for i, q in enumerate(QUANTILES) for h in range(PREDICTION_LENGTH)]
        tables = {
            "weights": spark.createDataFrame(rows, "quantile double, horizon int, weights array<double>"),
            "history": spark.createDataFrame(self.history, "epoch int, train_loss double, val_loss double, rate double"),
        }
        for name, table in tables.items():
            table.coalesce(1).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PooledModel:
        """Read a model that ``save`` has written."""
        weights, history = (spark.read.parquet(f"{path.rstrip('/')}/{name}") for name in ("weights", "history"))
        rows = weights.orderBy("quantile", "horizon").collect()
        return cls(np.array([r["weights"] for r in rows]).reshape(_SHAPE), [tuple(r) for r in history.orderBy("epoch").collect()])


def series(clean: DataFrame) -> DataFrame:
    """Each ticker's closes and their dates (days since 1970) in date order; a row is no longer than the calendar."""
    bars = clean.groupBy("ticker").agg(F.sort_array(F.collect_list(F.struct("trade_date", "close"))).alias("bars"))
    return bars.select("ticker", F.transform("bars", lambda b: F.unix_date(b["trade_date"])).alias("days"), F.col("bars.close").alias("closes"))


def inputs(history: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Model inputs of rows of ``CONTEXT_LENGTH`` closes, and each row's volatility."""
    returns = np.diff(np.log(history), axis=1)
    volatility = np.maximum(np.sqrt((returns**2).mean(axis=1)), LEAST_VOLATILITY)
    scaled = np.clip(returns / volatility[:, None], -5, 5)
    lively = [np.abs(scaled[:, -n:]).mean(axis=1) - np.abs(scaled).mean(axis=1) for n in (5, 10)]
    return np.column_stack([np.ones(len(history)), scaled, *lively]), volatility


def _samples(closes: np.ndarray, days: np.ndarray, since: int, until: int) -> tuple[np.ndarray, np.ndarray]:
    """Inputs and scaled moves of the samples of a series whose targets all lie on days from ``since`` to before ``until``."""
    length = CONTEXT_LENGTH + PREDICTION_LENGTH
    if len(closes) < length:
        return np.empty((0, INPUTS)), np.empty((0, PREDICTION_LENGTH))
    first, last = days[CONTEXT_LENGTH : len(days) - PREDICTION_LENGTH + 1], days[length - 1 :]
    rows = np.lib.stride_tricks.sliding_window_view(closes, length)[(first >= since) & (last < until)]
    x, volatility = inputs(rows[:, :CONTEXT_LENGTH])
    return x, np.log(rows[:, CONTEXT_LENGTH:] / rows[:, [CONTEXT_LENGTH - 1]]) / volatility[:, None]


def _each(work: Callable[[np.ndarray, np.ndarray], np.ndarray], since: int, until: int, total: bool):
    """Apply ``work`` to the samples of each series; with ``total``, a task returns one sum."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        so_far = None
        for batch in batches:
            for days, closes in zip(batch.column("days"), batch.column("closes"), strict=True):
                x, y = _samples(closes.values.to_numpy(), days.values.to_numpy(), since, until)
                if len(x) and total:
                    found = work(x, y)
                    so_far = found if so_far is None else so_far + found
                elif len(x):
                    yield pa.record_batch([pa.array(list(work(x, y)), pa.list_(pa.float64()))], ["values"])
        if so_far is not None:
            yield pa.record_batch([pa.array([so_far], pa.list_(pa.float64()))], ["values"])

    return run


def _errors(weights: np.ndarray):
    def errors(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return y[:, None] - np.einsum("ni,qhi->nqh", x, weights)

    return errors


def _loss(weights: np.ndarray, slope: bool = False):
    """The number of samples and the sum of their losses by quantile and horizon; with ``slope``, also its slope by weight."""
    errors = _errors(weights)

    def loss(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        error = errors(x, y)
        found = [[len(x)], np.maximum(_LEVELS * error, (_LEVELS - 1) * error).sum(axis=0).ravel()]
        if slope:
            found.append(np.einsum("nqh,ni->qhi", (error < 0) - _LEVELS, x).ravel())
        return np.concatenate(found)

    return loss


def _sum(rows: DataFrame, work: Callable, since: int, until: int) -> np.ndarray | None:
    """The sum of ``work`` over all samples; None if there are none."""
    parts = rows.mapInArrow(_each(work, since, until, True), "values array<double>").select(F.posexplode("values").alias("k", "v"))
    found = parts.groupBy("k").agg(F.sum("v").alias("v")).orderBy("k").collect()
    return np.array([r["v"] for r in found]) if found else None


def _offsets(rows: DataFrame, weights: np.ndarray, since: int, until: int) -> np.ndarray | None:
    """By quantile and horizon, the quantile of the errors that ``weights`` leave."""
    errors = _errors(weights)
    found = rows.mapInArrow(_each(lambda x, y: errors(x, y).reshape(len(x), -1), since, until, False), "values array<double>")
    levels = np.repeat(QUANTILES, PREDICTION_LENGTH)
    row = found.agg(*[F.percentile_approx(F.col("values")[k], float(q), 2000) for k, q in enumerate(levels)]).first()
    return None if row[0] is None else np.array(list(row)).reshape(_SHAPE[:2])


def _clear_gains(rows: DataFrame, dates: DataFrame, weights: np.ndarray, since: int, until: int) -> np.ndarray:
    """By quantile and horizon, whether ``weights`` are clearly better than the last close; no two spans share a close to forecast."""
    own, last = _loss(weights), _loss(np.zeros(_SHAPE))
    bounds = dates.where(F.col("day").between(since, until - 1)).agg(F.percentile("day", [k / SPANS for k in range(SPANS)])).first()[0]
    bounds = [*map(int, bounds), until]
    sums = [_sum(rows, lambda x, y: np.r_[len(x), (last(x, y) - own(x, y))[1:]], *span) for span in zip(bounds, bounds[1:])]
    gains = np.array([found[1:] / found[0] for found in sums if found is not None])
    if len(gains) < CLEAR_OBSERVATIONS:
        return np.zeros(_SHAPE[:2], dtype=bool)
    return (gains.mean(axis=0) > CLEAR_ERRORS * gains.std(axis=0, ddof=1) / np.sqrt(len(gains))).reshape(_SHAPE[:2])


def fit(clean: DataFrame, epochs: int = EPOCHS) -> PooledModel:
    """Train on the clean bars (``ticker``, ``trade_date``, ``close``) of all tickers.

    Without any series of 35 bars, the model repeats the last close.
    """
    rows = cut_lineage(series(clean), "series")
    model, never = PooledModel(), 1 << 30
    dates = rows.select(F.explode("days").alias("day")).distinct()
    # One row per trading date.
    split = dates.agg(F.percentile("day", 1 - HELD_BACK)).first()[0]
    split = never if split is None else int(split)
    start = _offsets(rows, model.weights, 0, split)
    if start is None:
        start, split = _offsets(rows, model.weights, 0, never), never
    if start is None:
        return model
    held_back = (split, never) if _sum(rows, _loss(model.weights), split, never) is not None else (0, split)
    model.weights[:, :, 0] = start
    best, failed, rate, weights = np.inf, 0, RATE, model.weights
    mean, square = np.zeros(_SHAPE), np.zeros(_SHAPE)
    for epoch in range(epochs):
        trained, held = _sum(rows, _loss(weights, slope=True), 0, split), _sum(rows, _loss(weights), *held_back)
        losses = [part[1 : 1 + _PAIRS].mean() / part[0] for part in (trained, held)]
        model.history.append((epoch, *map(float, losses), rate))
        if losses[1] < best:
            best, failed, model.weights = losses[1], 0, weights
            slope = trained[1 + _PAIRS :].reshape(_SHAPE) / trained[0]
            mean, square = 0.8 * mean + 0.2 * slope, 0.95 * square + 0.05 * slope**2
        else:
            failed, rate = failed + 1, rate / 3
        if failed >= PATIENCE:
            break
        weights = model.weights - rate * mean / (np.sqrt(square) + 1e-8)
    model.weights = model.weights.copy()
    model.weights[:, :, 0] += _offsets(rows, model.weights, *held_back)
    own, last = (_sum(rows, _loss(w), *held_back)[1:].reshape(_SHAPE[:2]) for w in (model.weights, np.zeros(_SHAPE)))
    median = QUANTILES.index(0.5)
    clear = _clear_gains(rows, dates, model.weights, *held_back)[median]
    model.weights[own > (1 - LEAST_GAIN) * last] = 0
    model.weights[median, ~clear] = 0
    return model


def _forecast(weights: np.ndarray):
    def forecast(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                history = batch.column("history").flatten().to_numpy().reshape(batch.num_rows, -1)
                x, volatility = inputs(history)
                moves = np.sort(np.einsum("ni,qhi->nqh", x, weights), axis=1) * volatility[:, None, None]
                prices = history[:, -1, None, None] * np.exp(np.clip(moves, -LARGEST_MOVE, LARGEST_MOVE))
                own = batch.drop_columns(["history"]).take(pa.array(np.repeat(np.arange(batch.num_rows), len(QUANTILES))))
                columns = [pa.array(np.tile(QUANTILES, batch.num_rows)), *[pa.array(prices[:, :, h].ravel()) for h in range(PREDICTION_LENGTH)]]
                yield pa.record_batch([*own.columns, *columns], [*own.schema.names, "quantile", *[f"h{h}" for h in range(PREDICTION_LENGTH)]])

    return forecast


def forecast(model: PooledModel, histories: DataFrame) -> DataFrame:
    """Quantile forecasts of the closes that follow each row's ``history`` of 30 closes.

    Adds ``quantile`` and ``h0`` to ``h4`` to the other columns. Forecasts are
    positive and finite, and never fall as the quantile rises.
    """
    own = [f"`{f.name}` {f.dataType.simpleString()}" for f in histories.schema if f.name != "history"]
    return histories.mapInArrow(_forecast(model.weights), ", ".join([*own, "quantile double", *[f"h{h} double" for h in range(PREDICTION_LENGTH)]]))


def latest(clean: DataFrame) -> DataFrame:
    """Each ticker with at least 30 clean bars: its latest date and close, and its last 30 closes as ``history``."""
    rows = series(clean).where(F.size("closes") >= CONTEXT_LENGTH)
    return rows.select("ticker", F.date_from_unix_date(F.element_at("days", -1)).alias("last_date"), F.element_at("closes", -1).alias("last_close"), F.slice("closes", -CONTEXT_LENGTH, CONTEXT_LENGTH).alias("history"))
