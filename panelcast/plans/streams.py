"""Streaming jobs that keep the bar, history and turbulence tables current.

Each job reads its source as a file stream, merges every micro-batch into
its table, and returns the table once everything the source holds now has
been processed. The table and the stream's saved progress live in a fresh
folder under the shared checkpoint folder; :func:`run_bar_upserts` and
friends take explicit folders so a stopped job can be restarted on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import bars as B
from panelcast.session import scratch_path
from panelcast.sources.tables import read_stream, stream_path
from panelcast.streaming import bars as SB
from panelcast.streaming.upsert import run_available


def run_bar_upserts(
    spark: SparkSession, source: str, root: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> str:
    """Upsert raw deliveries arriving in ``source`` into the clean bars table under ``root``."""
    bars_path = f"{root}/clean_bars"
    stream = read_stream(spark, source, "daily_bars", file_glob, max_files_per_trigger)
    run_available(stream, lambda batch, _id: SB.upsert_bars(batch, bars_path), f"{root}/_progress_bars")
    return bars_path


def run_history_upserts(
    spark: SparkSession, source: str, root: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> str:
    """Upsert metric rows arriving in ``source`` into the training-history table under ``root``."""
    path = f"{root}/training_history"
    stream = read_stream(spark, source, "training_log", file_glob, max_files_per_trigger)
    run_available(stream, lambda batch, _id: SB.upsert_history(batch, path), f"{root}/_progress_history")
    return path


def run_turbulence_updates(
    spark: SparkSession, source: str, root: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> str:
    """Keep clean bars and the turbulence table under ``root`` current as deliveries arrive.

    Per micro-batch the bars are upserted first; then turbulence is recomputed
    from the earliest trading date the batch delivered a good bar for.
    """
    bars_path = f"{root}/clean_bars"
    turb_path = f"{root}/turbulence"

    def handle(batch: DataFrame, _id: int) -> None:
        batch = batch.persist()
        changed = B.good_bars(batch).agg(F.min("trade_date").alias("d")).first()["d"]
        if changed is not None:
            SB.upsert_bars(batch, bars_path)
            SB.refresh_turbulence(spark, bars_path, turb_path, changed)
        batch.unpersist()

    stream = read_stream(spark, source, "daily_bars", file_glob, max_files_per_trigger)
    run_available(stream, handle, f"{root}/_progress_turbulence")
    return turb_path


def stream_bar_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean bars table maintained from daily_bars read as a stream."""
    root = scratch_path(spark, "stream-bars")
    return SB.read_bars(spark, run_bar_upserts(spark, stream_path(data_dir, "daily_bars"), root))


def stream_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training-history table maintained from training_log read as a stream."""
    root = scratch_path(spark, "stream-history")
    return SB.read_history(spark, run_history_upserts(spark, stream_path(data_dir, "training_log"), root))


def stream_turbulence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The turbulence table maintained from daily_bars read as a stream."""
    root = scratch_path(spark, "stream-turbulence")
    return SB.read_turbulence(spark, run_turbulence_updates(spark, stream_path(data_dir, "daily_bars"), root))
