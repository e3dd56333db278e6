"""Forecast samples: fixed-length history and horizon windows of each series.

A sample of a series with positions ``0 .. n-1`` starts at position ``t``
with ``context <= t <= n - horizon``: ``history`` holds the closes at
``t - context .. t - 1`` and ``target`` those at ``t .. t + horizon - 1``, so
``n`` rows give ``max(0, n - context - horizon + 1)`` samples. Both arrays are
window aggregates over the series, collected in date order; samples never
cross series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.bars import normalize_symbol
from panelcast.spec import BENCHMARK, CONTEXT_LENGTH, PREDICTION_LENGTH


#: Parts that each series' samples are dealt into when they meet runs: every run uses the benchmark.
SERIES_PARTS = 32
#: Samples in a stretch at most.
STRETCH_SAMPLES = 512


def _series() -> Window:
    return Window.partitionBy("ticker").orderBy("trade_date")


def windows(
    clean: DataFrame,
    context: int = CONTEXT_LENGTH,
    horizon: int = PREDICTION_LENGTH,
    value: str = "close",
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Every full stride-one sample of every series.

    Output: ``ticker, time_idx, first_target_date, last_target_date,
    last_history_date, history, target`` plus any ``extra`` columns evaluated
    on the first target row.
    """
    w = _series()
    hist = w.rowsBetween(-context, -1)
    fut = w.rowsBetween(0, horizon - 1)
    cols = {
        "time_idx": (F.row_number().over(w) - 1).cast("long"),
        "history": F.collect_list(value).over(hist),
        "target": F.collect_list(value).over(fut),
        "last_target_date": F.last("trade_date").over(fut),
        "last_history_date": F.lag("trade_date", 1).over(w),
    }
    for k, v in (extra or {}).items():
        cols[k] = v
    out = clean.select("*", *[v.alias(k) for k, v in cols.items()])
    out = out.where((F.size("history") == context) & (F.size("target") == horizon))
    keep = [
        "ticker",
        "time_idx",
        F.col("trade_date").alias("first_target_date"),
        "last_target_date",
        "last_history_date",
        "history",
        "target",
    ]
    return out.select(*keep, *(extra or {}).keys())


def run_symbols(runs: DataFrame, members: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Per run, its universe's symbols (trimmed, upper-cased, distinct) plus the benchmark."""
    listed = members.select("universe", normalize_symbol("ticker").alias("ticker"))
    per_run = runs.select("run_id", "universe").join(listed, "universe").select("run_id", "ticker")
    bench = runs.select("run_id", F.lit(benchmark).alias("ticker"))
    return per_run.unionByName(bench).distinct()


def run_settings(runs: DataFrame) -> DataFrame:
    """Run parameters with the cutoff as a date."""
    return runs.select(
        "run_id",
        F.to_date("cutoff").alias("cutoff"),
        "mode",
        "status",
        "learning_rate",
        "min_delta",
        "patience",
        "max_epochs",
        "context_length",
        "prediction_length",
    )


def split_samples(samples: DataFrame, runs: DataFrame, symbols: DataFrame) -> DataFrame:
    """Each run's samples tagged ``train`` or ``holdout`` by the run's cutoff.

    Holdout: first target date on or after the cutoff (its history may precede
    it). Training: in ``strict`` mode only samples whose last target date is
    before the cutoff, so no close on or after the cutoff is learnt from; in
    ``overlap`` mode every sample. An overlap holdout sample is in both splits.
    """
    settings = run_settings(runs).select("run_id", "cutoff", "mode")
    parts = F.explode(F.sequence(F.lit(0), F.lit(SERIES_PARTS - 1)))
    users = symbols.join(settings, "run_id").withColumn("part", parts)
    dealt = samples.withColumn("part", F.pmod("time_idx", F.lit(SERIES_PARTS)).cast("int"))
    tagged = dealt.join(users, ["ticker", "part"]).drop("part")
    holdout = F.col("first_target_date") >= F.col("cutoff")
    train = (F.col("mode") == "overlap") | (F.col("last_target_date") < F.col("cutoff"))
    splits = F.filter(
        F.array(F.when(train, F.lit("train")), F.when(holdout, F.lit("holdout"))),
        lambda s: s.isNotNull(),
    )
    return tagged.withColumn("split", F.explode(splits))


def stretches(features: DataFrame, covariates: tuple[str, ...], context: int = CONTEXT_LENGTH, horizon: int = PREDICTION_LENGTH) -> DataFrame:
    """The samples of :func:`windows`, packed: one row for each stretch of successive samples of a series.

    Successive samples share all closes but one, so a stretch of ``m`` samples
    takes little more room than ``m`` rows of the series. Output: ``ticker``;
    ``time_idx`` of its first sample; ``days``, the dates from the first target
    on, as days since 1970; ``closes``, from the first history close to the last
    target; and ``covariates``, for each sample those of its last history row.
    """
    position = (F.row_number().over(_series()) - 1).cast("long")
    values = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in covariates])
    placed = features.select("ticker", position.alias("at"), F.unix_date("trade_date").alias("day"), "close", values.alias("values"))
    # A row is in the history or target of samples from the first of these positions to the last.
    first, last = F.greatest(F.col("at") - (horizon - 1), F.lit(0)), F.col("at") + context
    needed = F.explode(F.sequence(F.floor(first / STRETCH_SAMPLES), F.floor(last / STRETCH_SAMPLES)))
    rows = F.sort_array(F.collect_list(F.struct("at", "day", "close", "values")))
    packed = placed.withColumn("stretch", needed).groupBy("ticker", "stretch").agg(rows.alias("rows"))
    n = F.size("rows") - (context + horizon - 1)
    return packed.where(n > 0).select(
        "ticker",
        (F.col("rows")[0]["at"] + context).alias("time_idx"),
        F.slice(F.col("rows")["day"], F.lit(context + 1), n + (horizon - 1)).alias("days"),
        F.col("rows")["close"].alias("closes"),
        F.flatten(F.slice(F.col("rows")["values"], F.lit(context), n)).alias("covariates"),
    )


def split_stretches(packed: DataFrame, runs: DataFrame, symbols: DataFrame, split: str, n_covariates: int, context: int = CONTEXT_LENGTH, horizon: int = PREDICTION_LENGTH) -> DataFrame:
    """Each run's ``train`` or ``holdout`` samples, by the rules of :func:`split_samples`, from and as stretches.

    Runs' symbols and cutoffs are broadcast, as they are few beside the bars; so
    stretches are copied to their runs without being stored or shuffled.
    """
    settings = runs.select("run_id", F.unix_date("cutoff").alias("cutoff"), "mode")
    users = packed.join(F.broadcast(symbols.join(settings, "run_id")), "ticker")
    n = F.size("days") - (horizon - 1)

    def before_cutoff(step: int) -> Column:
        return F.size(F.filter(F.slice("days", F.lit(step + 1), n), lambda day: day < F.col("cutoff")))

    if split == "train":
        skipped, kept = F.lit(0), F.when(F.col("mode") == "overlap", n).otherwise(before_cutoff(horizon - 1))
    else:
        skipped, kept = before_cutoff(0), n - before_cutoff(0)
    cut = users.withColumns({"skipped": skipped, "kept": kept}).where("kept > 0")
    return cut.select(
        "run_id",
        "ticker",
        (F.col("time_idx") + F.col("skipped")).alias("time_idx"),
        F.slice("days", F.col("skipped") + 1, F.col("kept") + (horizon - 1)).alias("days"),
        F.slice("closes", F.col("skipped") + 1, F.col("kept") + (context + horizon - 1)).alias("closes"),
        F.slice("covariates", F.col("skipped") * n_covariates + 1, F.col("kept") * n_covariates).alias("covariates"),
    )


def boundary_index(clean: DataFrame, runs: DataFrame, symbols: DataFrame) -> DataFrame:
    """Per run and symbol with bars: the first position on or after the cutoff.

    Each series is cut on its own dates. ``boundary_idx`` is NULL when the
    series ends before the cutoff.
    """
    positioned = clean.select("ticker", "trade_date", (F.row_number().over(_series()) - 1).cast("long").alias("pos"))
    wanted = symbols.join(run_settings(runs).select("run_id", "cutoff"), "run_id")
    # Cutoffs take their place among the series' bars, after those of the same date; the latest bar before one, from the end, is its boundary.
    cutoffs = wanted.select("ticker", F.col("cutoff").alias("trade_date")).distinct()
    from_end = Window.partitionBy("ticker").orderBy(F.desc("trade_date"), F.col("pos").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    bar = F.when(F.col("pos").isNotNull(), F.struct("pos", "trade_date"))
    found = positioned.unionByName(cutoffs, allowMissingColumns=True).select(
        F.col("ticker").alias("series"),
        F.col("trade_date").alias("at"),
        "pos",
        F.when(F.col("trade_date").isNotNull(), F.last(bar, ignorenulls=True).over(from_end)).alias("b"),
        F.count("pos").over(Window.partitionBy("ticker")).alias("bars"),
    )
    found = found.where("pos IS NULL AND bars > 0")
    return (
        wanted.join(found, (F.col("ticker") == F.col("series")) & F.col("cutoff").eqNullSafe(F.col("at")))
        .groupBy("run_id", "ticker")
        .agg(F.min("b").alias("b"))
        .select("run_id", "ticker", F.col("b.pos").alias("boundary_idx"), F.col("b.trade_date").alias("boundary_date"))
    )


def cutoff_presence(good: DataFrame, runs: DataFrame, symbols: DataFrame) -> DataFrame:
    """Per run: how many of its symbols have a good bar on the cutoff date."""
    settings = run_settings(runs).select("run_id", "cutoff")
    wanted = symbols.join(settings, "run_id").select("run_id", "ticker", F.col("cutoff").alias("trade_date"))
    on_cutoff = (
        wanted.join(good.select("ticker", "trade_date"), ["ticker", "trade_date"], "left_semi")
        .groupBy("run_id")
        .agg(F.countDistinct("ticker").alias("n"))
    )
    return settings.join(on_cutoff, "run_id", "left").select(
        "run_id",
        "cutoff",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_symbols_on_cutoff"),
        (F.coalesce("n", F.lit(0)) > 0).alias("present"),
    )


def ticker_codes(raw: DataFrame, symbols: DataFrame) -> DataFrame:
    """Per run, 0-based codes of its symbols that have any delivered bar, in byte order."""
    delivered = raw.select("ticker").distinct()
    kept = symbols.join(delivered, "ticker", "left_semi")
    w = Window.partitionBy("run_id").orderBy("ticker")
    return kept.select("run_id", "ticker", (F.row_number().over(w) - 1).cast("long").alias("code"))
