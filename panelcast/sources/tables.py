"""Declared schemas of the input tables and readers that apply them.

Reading with a declared schema (never an inferred one) fixes column types at
the scan, lets Catalyst prune columns and push filters into the Parquet
reader, and fails fast when a delivery changes shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EXCHANGES = T.StructType(
    [
        T.StructField("exchange", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("tz", T.StringType()),
        T.StructField("currency", T.StringType()),
    ]
)

LISTINGS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("delisted_on", T.DateType()),
    ]
)

# Raw vendor deliveries: one bar per row, unordered, with repeats and restatements.
DAILY_BARS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("dividends", T.DoubleType()),
        T.StructField("stock_splits", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

UNIVERSE_MEMBERS = T.StructType(
    [
        T.StructField("universe", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("added_on", T.DateType()),
    ]
)

BACKTEST_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("universe", T.StringType()),
        T.StructField("cutoff", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("context_length", T.IntegerType()),
        T.StructField("prediction_length", T.IntegerType()),
        T.StructField("learning_rate", T.DoubleType()),
        T.StructField("min_delta", T.DoubleType()),
        T.StructField("patience", T.IntegerType()),
        T.StructField("max_epochs", T.IntegerType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
    ]
)

# Written quantile forecasts: one row per run, ticker, origin and quantile.
PREDICTIONS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("time_idx", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("quantile", T.DoubleType()),
        T.StructField("h0", T.DoubleType()),
        T.StructField("h1", T.DoubleType()),
        T.StructField("h2", T.DoubleType()),
        T.StructField("h3", T.DoubleType()),
        T.StructField("h4", T.DoubleType()),
    ]
)

TRAINING_LOG = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("epoch", T.LongType()),
        T.StructField("step", T.LongType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "exchanges": EXCHANGES,
    "listings": LISTINGS,
    "daily_bars": DAILY_BARS,
    "universe_members": UNIVERSE_MEMBERS,
    "backtest_runs": BACKTEST_RUNS,
    "predictions": PREDICTIONS,
    "training_log": TRAINING_LOG,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` for :func:`read_stream`, whether the table is one file or a folder of them.

    It is written as a pattern, as a file stream takes a single file only by one.
    """
    return table_path(data_dir, f"[{name[0]}]{name[1:]}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read Parquet files arriving in ``folder`` as a stream with table ``name``'s schema.

    ``file_glob`` selects the files of that table when the folder holds others;
    ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
