"""Validation, de-duplication and vendor-feed diagnostics of raw bar deliveries.

A delivered bar is *good* when its four prices are non-NULL, not NaN, above 0
and high is not below low. For each ticker (exact text) and trading date the
clean table keeps the good delivery with the latest ``ingested_at``; a bad
later delivery never hides an earlier good one.

De-duplication is a hash aggregate on ``(ticker, trade_date)``: map-side
partial aggregation collapses repeated deliveries before the shuffle, so a
symbol with many repeats never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions import times

PRICE_COLUMNS = ("open", "high", "low", "close")
CLEAN_COLUMNS = ("ticker", "trade_date", "ts", "open", "high", "low", "close", "volume", "ingested_at")


def bad_reason() -> Column:
    """First validation rule a raw bar fails, NULL for a good bar."""
    prices = [F.col(c) for c in PRICE_COLUMNS]
    missing = F.lit(False)
    non_positive = F.lit(False)
    for p in prices:
        missing = missing | p.isNull() | F.isnan(p)
        non_positive = non_positive | (p <= 0)
    return (
        F.when(missing, F.lit("missing_price"))
        .when(non_positive, F.lit("non_positive_price"))
        .when(F.col("high") < F.col("low"), F.lit("high_below_low"))
    )


def is_good() -> Column:
    """True for a bar whose four prices pass validation."""
    return bad_reason().isNull()


def with_trade_date(raw: DataFrame) -> DataFrame:
    """Add the local trading date written in the first ten characters of ``date``."""
    return raw.withColumn("trade_date", times.trade_date("date"))


def quarantine(raw: DataFrame) -> DataFrame:
    """Every bad delivery with the first reason it fails; repeats stay repeated."""
    return (
        raw.withColumn("reason", bad_reason())
        .where(F.col("reason").isNotNull())
        .select("ticker", "date", "ingested_at", "reason")
    )


def good_bars(raw: DataFrame) -> DataFrame:
    """Good deliveries only, with their trading date."""
    return with_trade_date(raw.where(is_good()))


def clean_bars(raw: DataFrame) -> DataFrame:
    """One row per (ticker, trade_date): the latest good delivery.

    ``max`` over a struct led by ``ingested_at`` picks the latest row in one
    hash aggregate; rows tied on it are identical deliveries.
    """
    latest = F.max(
        F.struct(
            F.col("ingested_at"),
            F.col("date"),
            F.col("open"),
            F.col("high"),
            F.col("low"),
            F.col("close"),
            F.col("volume"),
        )
    ).alias("b")
    return (
        good_bars(raw)
        .groupBy("ticker", "trade_date")
        .agg(latest)
        .select(
            "ticker",
            "trade_date",
            times.instant("b.date").alias("ts"),
            "b.open",
            "b.high",
            "b.low",
            "b.close",
            "b.volume",
            "b.ingested_at",
        )
    )


def distinct_deliveries(raw: DataFrame) -> DataFrame:
    """Raw rows with exact repeats collapsed, carrying their multiplicity ``n``.

    Rows equal in ticker, date and ingested_at are copies of one delivery, so
    those three columns identify a distinct row.
    """
    cols = [c for c in raw.columns if c not in ("ticker", "date", "ingested_at")]
    return raw.groupBy("ticker", "date", "ingested_at").agg(
        F.count(F.lit(1)).alias("n"), *[F.first(c).alias(c) for c in cols]
    )


def quality_report(raw: DataFrame) -> DataFrame:
    """Per ticker: deliveries, repeats, restatements, bad, NULL-volume and late rows, date span."""
    late = F.col("ingested_at") > times.instant("date") + F.expr("INTERVAL 48 HOURS")
    per_row = distinct_deliveries(raw).select(
        "ticker",
        times.trade_date("date").alias("trade_date"),
        "n",
        (F.col("n") * bad_reason().isNotNull().cast("long")).alias("n_bad"),
        (F.col("n") * F.col("volume").isNull().cast("long")).alias("n_null_volume"),
        (F.col("n") * late.cast("long")).alias("n_late"),
    )
    per_day = per_row.groupBy("ticker", "trade_date").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.sum("n_bad").alias("n_bad"),
        F.sum("n_null_volume").alias("n_null_volume"),
        F.sum("n_late").alias("n_late"),
    )
    return per_day.groupBy("ticker").agg(
        F.sum("n_rows").alias("n_rows"),
        (F.sum("n_rows") - F.sum("n_distinct")).alias("n_repeats"),
        F.count(F.lit(1)).alias("n_days"),
        F.count(F.when(F.col("n_distinct") >= 2, 1)).alias("n_restated_days"),
        F.sum("n_bad").alias("n_bad"),
        F.sum("n_null_volume").alias("n_null_volume"),
        F.sum("n_late").alias("n_late"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )


def restatements(raw: DataFrame) -> DataFrame:
    """Ticker-days delivered in two or more distinct versions, with first and latest close."""
    rows = distinct_deliveries(raw).select(
        "ticker",
        times.trade_date("date").alias("trade_date"),
        "ingested_at",
        F.when(~F.isnan("close"), F.col("close")).alias("close"),
    )
    first = F.min(F.struct("ingested_at", "close"))
    last = F.max(F.struct("ingested_at", "close"))
    return (
        rows.groupBy("ticker", "trade_date")
        .agg(F.count(F.lit(1)).alias("n_versions"), first.alias("f"), last.alias("l"))
        .where(F.col("n_versions") >= 2)
        .select(
            "ticker",
            "trade_date",
            "n_versions",
            F.col("f.ingested_at").alias("first_ingested_at"),
            F.col("l.ingested_at").alias("last_ingested_at"),
            F.col("f.close").alias("first_close"),
            F.col("l.close").alias("last_close"),
            (F.col("l.close") - F.col("f.close")).alias("close_change"),
        )
    )


def late_arrivals(raw: DataFrame, max_delay_hours: float = 48.0) -> DataFrame:
    """Distinct deliveries that arrived more than ``max_delay_hours`` after their session."""
    rows = raw.select("ticker", "date", "ingested_at").dropDuplicates(["ticker", "date", "ingested_at"])
    delay = times.hours_between("ingested_at", times.instant("date"))
    return (
        rows.select(
            "ticker",
            times.trade_date("date").alias("trade_date"),
            "ingested_at",
            delay.alias("delay_hours"),
        )
        .where(F.col("delay_hours") > max_delay_hours)
    )


def normalize_symbol(c: Column | str) -> Column:
    """A symbol as users typed it, trimmed of surrounding spaces and upper-cased."""
    x = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(x))


def scan_universe(raw: DataFrame, members: DataFrame, universe: str, start, end) -> DataFrame:
    """Clean bars of one universe's symbols with ``start <= trade_date < end``.

    Both restrictions act on the de-duplication key, so they are applied to
    the raw deliveries first: the date text begins with ``YYYY-MM-DD``, so the
    half-open date range is the same range on the text and reaches the
    Parquet scan as a pushed filter; the symbol list is a small left-semi
    join. Only the surviving rows are shuffled for de-duplication.
    """
    lo, hi = str(start)[:10], str(end)[:10]
    symbols = members.where(F.col("universe") == universe).select(normalize_symbol("ticker").alias("ticker")).distinct()
    narrowed = raw.where((F.col("date") >= F.lit(lo)) & (F.col("date") < F.lit(hi))).join(symbols, "ticker", "left_semi")
    return clean_bars(narrowed).select("ticker", "trade_date", "open", "high", "low", "close", "volume")


def resolve_universes(members: DataFrame, listings: DataFrame, raw: DataFrame) -> DataFrame:
    """Each requested symbol of each universe against listings and delivered bars."""
    requested = (
        members.select("universe", normalize_symbol("ticker").alias("symbol"))
        .groupBy("universe", "symbol")
        .agg(F.count(F.lit(1)).alias("n_entries"))
    )
    listed = listings.select(F.col("ticker").alias("symbol")).distinct().withColumn("listed", F.lit(True))
    days = (
        raw.select("ticker", times.trade_date("date").alias("d"))
        .groupBy("ticker")
        .agg(
            F.countDistinct("d").alias("n_bar_days"),
            F.min("d").alias("first_date"),
            F.max("d").alias("last_date"),
        )
        .withColumnRenamed("ticker", "symbol")
    )
    return (
        requested.join(listed, "symbol", "left")
        .join(days, "symbol", "left")
        .select(
            "universe",
            "symbol",
            "n_entries",
            F.coalesce("listed", F.lit(False)).alias("listed"),
            F.coalesce("n_bar_days", F.lit(0)).cast("long").alias("n_bar_days"),
            "first_date",
            "last_date",
        )
    )
