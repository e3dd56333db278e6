"""Training logs: per-epoch history, early stopping, rate cuts and restarts.

The raw log has one row per run, epoch and metric, written when the epoch
ends; a resumed run logs some epochs again later, and the latest write of a
metric wins. Every operator here groups by run and epoch (or run), so the
work spreads over runs and the per-run state is one row per epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.numeric import nan_to_null
from panelcast.spec import HISTORY_COLUMNS, TRAINING_METRICS


def history(log: DataFrame) -> DataFrame:
    """One row per (run, epoch): each known metric's latest logged value, NaN as NULL.

    A single hash aggregate takes, per metric, the maximum of
    ``(logged_at, value)``: the latest write, since rows tied on
    ``logged_at`` are identical.
    """
    known = log.where(F.col("metric").isin(list(TRAINING_METRICS)))
    latest = [
        F.max(F.when(F.col("metric") == m, F.struct("logged_at", nan_to_null("value").alias("value")))).alias(col)
        for m, col in TRAINING_METRICS.items()
    ]
    epochs = log.select("run_id", "epoch").distinct()
    per = known.groupBy("run_id", "epoch").agg(*latest)
    out = epochs.join(per, ["run_id", "epoch"], "left")
    return out.select("run_id", "epoch", *[F.col(f"{c}.value").alias(c) for c in HISTORY_COLUMNS])


def early_stop(hist: DataFrame, runs: DataFrame) -> DataFrame:
    """Replay early stopping on validation loss, and find the best epoch.

    Walking a run's epochs in order with ``best = +inf``: an epoch improves if
    its loss is below ``best - min_delta`` (then ``best`` moves and the wait
    resets), otherwise the wait grows; the run stops at the first epoch where
    the wait reaches ``patience``. This is a fold, not a running minimum, so it
    runs as ``aggregate`` over the run's epochs sorted in one array (one entry
    per epoch, a few dozen per run).
    """
    params = runs.select("run_id", "min_delta", "patience")
    per_run = hist.groupBy("run_id").agg(F.sort_array(F.collect_list(F.struct("epoch", "val_loss"))).alias("e"))
    j = per_run.join(params, "run_id", "left")
    init = F.struct(
        F.lit(float("inf")).alias("best"), F.lit(0).alias("wait"), F.lit(None).cast("long").alias("stop")
    )

    def step(acc, x):
        improved = x["val_loss"].isNotNull() & (x["val_loss"] < acc["best"] - F.col("min_delta"))
        wait = F.when(improved, F.lit(0)).otherwise(acc["wait"] + 1)
        return F.when(acc["stop"].isNotNull(), acc).otherwise(
            F.struct(
                F.when(improved, x["val_loss"]).otherwise(acc["best"]).alias("best"),
                wait.alias("wait"),
                F.when(wait >= F.col("patience"), x["epoch"]).alias("stop"),
            )
        )

    folded = j.withColumn("f", F.aggregate("e", init, step))
    stop_epoch = F.coalesce(F.col("f.stop"), F.element_at("e", -1)["epoch"])
    out = folded.withColumn("stop_epoch", stop_epoch).withColumn("stopped_early", F.col("f.stop").isNotNull())
    candidates = F.filter("e", lambda x: x["val_loss"].isNotNull() & (x["epoch"] <= F.col("stop_epoch")))
    best = F.array_min(F.transform(candidates, lambda x: F.struct(x["val_loss"].alias("v"), x["epoch"].alias("epoch"))))
    return out.withColumn("best", best).select(
        "run_id",
        "stop_epoch",
        "stopped_early",
        F.col("best.epoch").alias("best_epoch"),
        F.col("best.v").alias("best_val_loss"),
    )


def rate_cuts(hist: DataFrame) -> DataFrame:
    """Epochs whose learning rate is below that of the previous epoch with a logged rate."""
    w = Window.partitionBy("run_id").orderBy("epoch")
    lr = hist.where(F.col("lr").isNotNull()).select("run_id", "epoch", F.col("lr").alias("lr_after"))
    return (
        lr.withColumn("lr_before", F.lag("lr_after").over(w))
        .where(F.col("lr_after") < F.col("lr_before"))
        .select("run_id", "epoch", "lr_before", "lr_after", (F.col("lr_after") / F.col("lr_before")).alias("ratio"))
    )


def restarts(log: DataFrame) -> DataFrame:
    """Epochs logged more than once (a stopped and resumed run), with pause and loss change.

    Distinct counts, minima and maxima ignore exact repeats, so no separate
    de-duplication pass is needed.
    """
    vl = F.when(F.col("metric") == "val_loss", F.struct("logged_at", nan_to_null("value").alias("value")))
    per_metric = log.groupBy("run_id", "epoch", "metric").agg(
        F.count_distinct("logged_at").alias("n"),
        F.min("logged_at").alias("lo"),
        F.max("logged_at").alias("hi"),
        F.min(vl).alias("vf"),
        F.max(vl).alias("vl"),
    )
    per_epoch = per_metric.groupBy("run_id", "epoch").agg(
        F.max("n").alias("n_logs"),
        F.min("lo").alias("first_logged_at"),
        F.max("hi").alias("last_logged_at"),
        F.max("vf").alias("vf"),
        F.max("vl").alias("vl"),
    )
    return per_epoch.where(F.col("n_logs") >= 2).select(
        "run_id",
        "epoch",
        "n_logs",
        "first_logged_at",
        "last_logged_at",
        F.col("vf.value").alias("val_loss_first"),
        F.col("vl.value").alias("val_loss_last"),
    )
