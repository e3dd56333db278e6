"""Streaming maintenance of the clean bars, training-history and turbulence tables.

Each stream reads its source folder as a file stream with the declared
schema, and each micro-batch is merged into its table by key; late rows are
never dropped (there is no watermark), and a row only replaces a stored one
when it is newer. The tables are partitioned (bars and turbulence by trading
month, history by run) so a batch rewrites only what it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators import bars as B
from panelcast.operators import calendar as C
from panelcast.operators import turbulence as TU
from panelcast.functions.numeric import nan_to_null
from panelcast.spec import HISTORY_COLUMNS, TRAINING_METRICS, TURBULENCE_PERIOD
from panelcast.streaming.upsert import merge_into, table_exists

MONTH = "month"


def _latest_bar(rows: DataFrame) -> DataFrame:
    """One row per (ticker, trade_date): the version with the latest ``ingested_at``."""
    latest = F.max(F.struct("ingested_at", "ts", "open", "high", "low", "close", "volume")).alias("b")
    return rows.groupBy("ticker", "trade_date").agg(latest).select(
        "ticker",
        "trade_date",
        "b.ts",
        "b.open",
        "b.high",
        "b.low",
        "b.close",
        "b.volume",
        "b.ingested_at",
        F.date_format("trade_date", "yyyy-MM").alias(MONTH),
    )


def incoming_bars(batch: DataFrame) -> DataFrame:
    """A batch of raw deliveries reduced to its latest good bar per ticker and day."""
    clean = B.clean_bars(batch)
    return clean.select(*B.CLEAN_COLUMNS, F.date_format("trade_date", "yyyy-MM").alias(MONTH))


def upsert_bars(batch: DataFrame, bars_path: str) -> None:
    """Merge one batch of raw deliveries into the clean bars table."""
    merge_into(incoming_bars(batch), bars_path, MONTH, _latest_bar)


def read_bars(spark: SparkSession, bars_path: str) -> DataFrame:
    """The clean bars table in its published columns."""
    return spark.read.parquet(bars_path).select(*B.CLEAN_COLUMNS)


def _latest_metrics(rows: DataFrame) -> DataFrame:
    """Per (run, epoch): for each metric the stored or incoming write with the latest time."""
    return rows.groupBy("run_id", "epoch").agg(*[F.max(c).alias(c) for c in HISTORY_COLUMNS])


def incoming_history(batch: DataFrame) -> DataFrame:
    """A batch of metric rows as one row per (run, epoch) of ``(logged_at, value)`` structs."""
    epochs = batch.select("run_id", "epoch").distinct()
    known = batch.where(F.col("metric").isin(list(TRAINING_METRICS)))
    per = known.groupBy("run_id", "epoch").agg(
        *[
            F.max(F.when(F.col("metric") == m, F.struct("logged_at", nan_to_null("value").alias("value")))).alias(c)
            for m, c in TRAINING_METRICS.items()
        ]
    )
    return epochs.join(per, ["run_id", "epoch"], "left").withColumn("run", F.col("run_id"))


def upsert_history(batch: DataFrame, history_path: str) -> None:
    """Merge one batch of metric rows into the training-history table."""

    def reduce(rows: DataFrame) -> DataFrame:
        return _latest_metrics(rows).withColumn("run", F.col("run_id"))

    merge_into(incoming_history(batch), history_path, "run", reduce)


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """The training-history table in its published columns."""
    t = spark.read.parquet(history_path)
    return t.select("run_id", "epoch", *[F.col(f"{c}.value").alias(c) for c in HISTORY_COLUMNS])


def refresh_turbulence(
    spark: SparkSession,
    bars_path: str,
    turbulence_path: str,
    changed_from,
    period: int = TURBULENCE_PERIOD,
    block: int = 64,
) -> None:
    """Recompute turbulence for trading dates on or after ``changed_from``.

    A bar on date ``d`` only affects returns, calendar ordinals and histories
    of dates from ``d`` on, so earlier rows stay as stored; the warm-up count
    of earlier positive values is read from the stored raw values. Only blocks
    holding dates from ``d`` on are solved.
    """
    clean = read_bars(spark, bars_path)
    cal = C.trading_calendar(clean)
    rets = C.calendar_returns(clean, cal)
    start = cal.where(F.col("trade_date") >= F.lit(changed_from)).agg(F.min("ordinal").alias("o")).first()["o"]
    if start is None:
        return
    raw = TU.raw_turbulence(rets, period, block, from_ordinal=start).where(F.col("ordinal") >= start)
    prior = 0
    if table_exists(spark, turbulence_path):
        prior = (
            spark.read.parquet(turbulence_path)
            .where((F.col("trade_date") < F.lit(changed_from)) & (F.col("raw") > 0))
            .count()
        )
    fresh = cal.where(F.col("ordinal") >= start).join(raw, "ordinal", "left")
    pos = F.col("raw").isNotNull() & ~F.isnan("raw") & (F.col("raw") > 0)
    earlier = F.lit(prior) + F.coalesce(
        F.sum(pos.cast("int")).over(Window.orderBy("ordinal").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    value = F.when((F.col("ordinal") >= period) & pos & (earlier >= TU.WARMUP_POSITIVES), F.col("raw")).otherwise(0.0)
    rows = fresh.select(
        "trade_date",
        value.alias("turbulence"),
        F.coalesce("raw", F.lit(0.0)).alias("raw"),
        F.date_format("trade_date", "yyyy-MM").alias(MONTH),
    )

    def reduce(all_rows: DataFrame) -> DataFrame:
        # Rows recomputed now replace stored ones from the changed date on.
        keep_old = all_rows.where(F.col("trade_date") < F.lit(changed_from))
        return keep_old.unionByName(rows).dropDuplicates(["trade_date"])

    merge_into(rows, turbulence_path, MONTH, reduce)


def read_turbulence(spark: SparkSession, turbulence_path: str) -> DataFrame:
    """The turbulence table in its published columns."""
    return spark.read.parquet(turbulence_path).select("trade_date", "turbulence")
