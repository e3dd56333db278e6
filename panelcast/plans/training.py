"""Jobs over training logs: the history table and the questions asked of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import training as T
from panelcast.plans.bars import nan_sql
from panelcast.session import scratch_path
from panelcast.sources.tables import read_table
from panelcast.spec import TRAINING_METRICS

# Latest write of each known metric per run and epoch, NaN as NULL, one column per metric.
TRAINING_HISTORY_SQL = """
WITH latest AS (
    SELECT run_id, epoch, metric, arg_max_null(value, logged_at) AS value
    FROM training_log GROUP BY run_id, epoch, metric
),
clean AS (SELECT run_id, epoch, metric, CASE WHEN {nan} THEN NULL ELSE value END AS value FROM latest)
SELECT e.run_id, e.epoch, {cols}
FROM (SELECT DISTINCT run_id, epoch FROM training_log) e LEFT JOIN clean c USING (run_id, epoch)
GROUP BY e.run_id, e.epoch
""".format(
    nan=nan_sql("value"),
    cols=", ".join(f"max(c.value) FILTER (WHERE c.metric = '{m}') AS {col}" for m, col in TRAINING_METRICS.items()),
)

# Early stopping replayed by its recurrence: walk each run's epochs in order,
# carrying the best loss so far and the number of epochs without improvement.
EARLY_STOP_SQL = f"""
WITH RECURSIVE h AS ({TRAINING_HISTORY_SQL}),
e AS (
    SELECT h.run_id, h.epoch, h.val_loss, r.min_delta, r.patience,
        row_number() OVER (PARTITION BY h.run_id ORDER BY h.epoch) AS k
    FROM h LEFT JOIN backtest_runs r USING (run_id)
),
walk AS (
    SELECT run_id, k, coalesce(val_loss, 'infinity'::DOUBLE) AS best,
        CASE WHEN val_loss IS NOT NULL THEN 0 ELSE 1 END AS wait
    FROM e WHERE k = 1
    UNION ALL
    SELECT e.run_id, e.k,
        CASE WHEN e.val_loss IS NOT NULL AND e.val_loss < w.best - e.min_delta THEN e.val_loss ELSE w.best END,
        CASE WHEN e.val_loss IS NOT NULL AND e.val_loss < w.best - e.min_delta THEN 0 ELSE w.wait + 1 END
    FROM walk w JOIN e ON e.run_id = w.run_id AND e.k = w.k + 1
),
ends AS (
    SELECT e.run_id,
        coalesce(min(e.epoch) FILTER (WHERE w.wait >= e.patience), max(e.epoch)) AS stop_epoch,
        min(e.epoch) FILTER (WHERE w.wait >= e.patience) IS NOT NULL AS stopped_early
    FROM e JOIN walk w USING (run_id, k) GROUP BY e.run_id
)
SELECT n.run_id, n.stop_epoch, n.stopped_early,
    first(e.epoch ORDER BY e.val_loss, e.epoch) AS best_epoch, min(e.val_loss) AS best_val_loss
FROM ends n LEFT JOIN e ON e.run_id = n.run_id AND e.epoch <= n.stop_epoch AND e.val_loss IS NOT NULL
GROUP BY n.run_id, n.stop_epoch, n.stopped_early
"""

LR_PLATEAU_CUTS_SQL = f"""
WITH h AS ({TRAINING_HISTORY_SQL}),
l AS (
    SELECT run_id, epoch, lr AS lr_after, lag(lr) OVER (PARTITION BY run_id ORDER BY epoch) AS lr_before
    FROM h WHERE lr IS NOT NULL
)
SELECT run_id, epoch, lr_before, lr_after, lr_after / lr_before AS ratio FROM l WHERE lr_after < lr_before
"""

TRAINING_RESTARTS_SQL = f"""
WITH d AS (SELECT DISTINCT run_id, epoch, metric, logged_at, value FROM training_log),
pm AS (SELECT run_id, epoch, metric, count(DISTINCT logged_at) AS n FROM d GROUP BY ALL),
rep AS (SELECT run_id, epoch, max(n) AS n_logs FROM pm GROUP BY ALL HAVING max(n) >= 2),
vl AS (
    SELECT run_id, epoch,
        arg_min_null(CASE WHEN {nan_sql('value')} THEN NULL ELSE value END, logged_at) AS val_loss_first,
        arg_max_null(CASE WHEN {nan_sql('value')} THEN NULL ELSE value END, logged_at) AS val_loss_last
    FROM d WHERE metric = 'val_loss' GROUP BY ALL
),
span AS (SELECT run_id, epoch, min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at FROM d GROUP BY ALL)
SELECT r.run_id, r.epoch, r.n_logs, s.first_logged_at, s.last_logged_at, v.val_loss_first, v.val_loss_last
FROM rep r JOIN span s USING (run_id, epoch) LEFT JOIN vl v USING (run_id, epoch)
"""


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_log")


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run and epoch with losses, errors and learning rate, written by run and read back."""
    history = T.history(_log(spark, data_dir))
    return spark.read.schema(history.schema).parquet(write_training_history(spark, data_dir, scratch_path(spark, "history"))).select(history.columns)


def write_training_history(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Write the training-history table (overwrite, partitioned by run); returns its path."""
    path = f"{out_dir.rstrip('/')}/training_history"
    T.history(_log(spark, data_dir)).repartition("run_id").write.mode("overwrite").partitionBy("run_id").parquet(path)
    return path


def early_stop_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the replayed stopping epoch and the best epoch by validation loss."""
    return T.early_stop(T.history(_log(spark, data_dir)), read_table(spark, data_dir, "backtest_runs"))


def lr_plateau_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epochs at which a run's learning rate was cut."""
    return T.rate_cuts(T.history(_log(spark, data_dir)))


def training_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epochs logged again after a run was stopped and resumed."""
    return T.restarts(_log(spark, data_dir))
