"""Jobs over raw bar deliveries: ingest, quarantine and feed diagnostics.

Each job takes a Spark session and the folder holding the input tables and
returns a lazy DataFrame; the ``write_*`` jobs also persist their tables.
The SQL constants state the same results in plain SQL over the input tables,
for cross-checking with an independent engine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import bars as B
from panelcast.operators import calendar as C
from panelcast.session import scratch_path
from panelcast.sources.tables import read_table



def nan_sql(x: str) -> str:
    """SQL test for a NaN value, written through its text form so that no scan
    filter pushdown can evaluate it on raw Parquet statistics."""
    return f"(lower(CAST({x} AS VARCHAR)) LIKE '%nan%')"


# A delivered bar is good when its four prices are present, positive and ordered.
GOOD_BAR_SQL = f"""
    open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    AND NOT {nan_sql('open')} AND NOT {nan_sql('high')} AND NOT {nan_sql('low')} AND NOT {nan_sql('close')}
    AND open > 0 AND high > 0 AND low > 0 AND close > 0 AND high >= low
"""

# Latest good delivery per ticker and trading date.
CLEAN_BARS_SQL = f"""
SELECT ticker, trade_date, strptime(date, '%Y-%m-%d %H:%M:%S%z') AS ts,
       open, high, low, close, volume, ingested_at
FROM (
    SELECT *, CAST(substr(date, 1, 10) AS DATE) AS trade_date,
           row_number() OVER (PARTITION BY ticker, substr(date, 1, 10) ORDER BY ingested_at DESC) AS rn
    FROM daily_bars
    WHERE {GOOD_BAR_SQL}
) WHERE rn = 1
"""

QUARANTINE_SQL = f"""
SELECT ticker, date, ingested_at, reason FROM (
    SELECT ticker, date, ingested_at,
        CASE
            WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
                 OR {nan_sql('open')} OR {nan_sql('high')} OR {nan_sql('low')} OR {nan_sql('close')} THEN 'missing_price'
            WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'non_positive_price'
            WHEN high < low THEN 'high_below_low'
        END AS reason
    FROM daily_bars
) WHERE reason IS NOT NULL
"""

BAR_QUALITY_SQL = f"""
WITH rows AS (
    SELECT *, CAST(substr(date, 1, 10) AS DATE) AS trade_date,
           CASE WHEN {GOOD_BAR_SQL} THEN 0 ELSE 1 END AS bad,
           CASE WHEN ingested_at > strptime(date, '%Y-%m-%d %H:%M:%S%z') + INTERVAL 48 HOURS THEN 1 ELSE 0 END AS late
    FROM daily_bars
),
per_day AS (
    SELECT ticker, trade_date, count(*) AS n_rows,
           count(DISTINCT (ingested_at, date)) AS n_distinct
    FROM rows GROUP BY ticker, trade_date
)
SELECT r.ticker, r.n_rows, r.n_rows - d.n_distinct AS n_repeats, d.n_days, d.n_restated_days,
       r.n_bad, r.n_null_volume, r.n_late, r.first_date, r.last_date
FROM (
    SELECT ticker, count(*) AS n_rows, sum(bad) AS n_bad,
           count(*) FILTER (WHERE volume IS NULL) AS n_null_volume, sum(late) AS n_late,
           min(trade_date) AS first_date, max(trade_date) AS last_date
    FROM rows GROUP BY ticker
) r JOIN (
    SELECT ticker, sum(n_distinct) AS n_distinct, count(*) AS n_days,
           count(*) FILTER (WHERE n_distinct >= 2) AS n_restated_days
    FROM per_day GROUP BY ticker
) d USING (ticker)
"""

RESTATED_BARS_SQL = f"""
WITH d AS (
    SELECT DISTINCT ticker, date, ingested_at, CASE WHEN {nan_sql('close')} THEN NULL ELSE close END AS close,
           CAST(substr(date, 1, 10) AS DATE) AS trade_date
    FROM daily_bars
)
SELECT ticker, trade_date, count(*) AS n_versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       arg_min_null(close, ingested_at) AS first_close, arg_max_null(close, ingested_at) AS last_close,
       arg_max_null(close, ingested_at) - arg_min_null(close, ingested_at) AS close_change
FROM d GROUP BY ticker, trade_date HAVING count(*) >= 2
"""

LATE_BAR_ARRIVALS_SQL = """
SELECT ticker, CAST(substr(date, 1, 10) AS DATE) AS trade_date, ingested_at,
       (epoch_us(ingested_at) - epoch_us(strptime(date, '%Y-%m-%d %H:%M:%S%z'))) / 3600000000.0 AS delay_hours
FROM (SELECT DISTINCT ticker, date, ingested_at FROM daily_bars)
WHERE (epoch_us(ingested_at) - epoch_us(strptime(date, '%Y-%m-%d %H:%M:%S%z'))) / 3600000000.0 > 48
"""

# Default scan: the universe of the earliest backtest run, over the year before its cutoff.
SCAN_UNIVERSE_BARS_SQL = f"""
WITH p AS (
    SELECT universe, CAST(cutoff AS DATE) - INTERVAL 365 DAY AS s, CAST(cutoff AS DATE) AS e
    FROM backtest_runs ORDER BY run_id LIMIT 1
),
syms AS (SELECT DISTINCT upper(trim(m.ticker)) AS ticker FROM universe_members m JOIN p USING (universe)),
clean AS ({CLEAN_BARS_SQL})
SELECT c.ticker, c.trade_date, c.open, c.high, c.low, c.close, c.volume
FROM clean c JOIN syms USING (ticker), p
WHERE c.trade_date >= CAST(p.s AS DATE) AND c.trade_date < p.e
"""

UNIVERSE_RESOLUTION_SQL = """
WITH req AS (
    SELECT universe, upper(trim(ticker)) AS symbol, count(*) AS n_entries
    FROM universe_members GROUP BY ALL
),
days AS (
    SELECT ticker, count(DISTINCT substr(date, 1, 10)) AS n_bar_days,
           min(CAST(substr(date, 1, 10) AS DATE)) AS first_date, max(CAST(substr(date, 1, 10) AS DATE)) AS last_date
    FROM daily_bars GROUP BY ticker
)
SELECT r.universe, r.symbol, r.n_entries,
       EXISTS (SELECT 1 FROM listings l WHERE l.ticker = r.symbol) AS listed,
       coalesce(d.n_bar_days, 0) AS n_bar_days, d.first_date, d.last_date
FROM req r LEFT JOIN days d ON d.ticker = r.symbol
"""

TRADING_CALENDAR_SQL = f"""
SELECT trade_date, row_number() OVER (ORDER BY trade_date) - 1 AS ordinal
FROM (SELECT DISTINCT CAST(substr(date, 1, 10) AS DATE) AS trade_date FROM daily_bars WHERE {GOOD_BAR_SQL})
"""

SERIES_TIME_INDEX_SQL = """
SELECT ticker, trade_date, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) - 1 AS time_idx
FROM (SELECT DISTINCT ticker, CAST(substr(date, 1, 10) AS DATE) AS trade_date FROM daily_bars)
"""

PANEL_GAPS_SQL = f"""
WITH good AS (
    SELECT DISTINCT ticker, CAST(substr(date, 1, 10) AS DATE) AS trade_date FROM daily_bars WHERE {GOOD_BAR_SQL}
),
cal AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS o FROM (SELECT DISTINCT trade_date FROM good)),
span AS (SELECT ticker, min(trade_date) AS lo, max(trade_date) AS hi FROM good GROUP BY ticker),
missing AS (
    SELECT s.ticker, c.trade_date, c.o FROM span s JOIN cal c ON c.trade_date > s.lo AND c.trade_date < s.hi
    WHERE NOT EXISTS (SELECT 1 FROM good g WHERE g.ticker = s.ticker AND g.trade_date = c.trade_date)
),
runs AS (SELECT *, o - row_number() OVER (PARTITION BY ticker ORDER BY o) AS grp FROM missing)
SELECT ticker, trade_date, count(*) OVER (PARTITION BY ticker, grp) AS run_length FROM runs
"""


def raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw delivery table, read with its declared schema."""
    return read_table(spark, data_dir, "daily_bars")


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars: the latest good delivery per ticker and trading day."""
    return B.clean_bars(raw_bars(spark, data_dir))


def ingest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean bars table, one row per ticker and trading day, written beside the quarantine table and read back."""
    path, _ = write_clean_bars(spark, data_dir, scratch_path(spark, "ingest"))
    schema = clean_bars(spark, data_dir).select(*B.CLEAN_COLUMNS).schema
    return spark.read.schema(schema).parquet(path).select(*B.CLEAN_COLUMNS)


def write_clean_bars(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[str, str]:
    """Write the clean bars and the quarantine of bad deliveries under ``out_dir``.

    Both tables are written in overwrite mode from the whole input, so a rerun
    after a stop replaces a partial result with the same table, never adding
    duplicates. The clean table is partitioned by trading year so later scans
    prune by date. Returns the two table paths.
    """
    raw = raw_bars(spark, data_dir)
    clean_path = f"{out_dir.rstrip('/')}/clean_bars"
    quarantine_path = f"{out_dir.rstrip('/')}/quarantine_bars"
    (
        B.clean_bars(raw)
        .select(*B.CLEAN_COLUMNS)
        .withColumn("year", F.year("trade_date"))
        .hint("rebalance", "year")
        .write.mode("overwrite")
        .partitionBy("year")
        .parquet(clean_path)
    )
    B.quarantine(raw).write.mode("overwrite").parquet(quarantine_path)
    return clean_path, quarantine_path


def quarantine_bad_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bad delivery with the first validation rule it fails."""
    return B.quarantine(raw_bars(spark, data_dir))


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-ticker feed diagnostics: repeats, restatements, bad and late rows."""
    return B.quality_report(raw_bars(spark, data_dir))


def restated_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker-days delivered in more than one version."""
    return B.restatements(raw_bars(spark, data_dir))


def late_bar_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries more than two days after their session."""
    return B.late_arrivals(raw_bars(spark, data_dir))


def scan_universe_bars(
    spark: SparkSession, data_dir: str, universe: str | None = None, start=None, end=None
) -> DataFrame:
    """Clean bars of one universe over ``[start, end)`` (dates or ``YYYY-MM-DD`` texts).

    Without arguments it scans the universe of the earliest backtest run over
    the 365 days before that run's cutoff, the training window of the run.
    """
    if universe is None or start is None or end is None:
        first = (
            read_table(spark, data_dir, "backtest_runs")
            .orderBy("run_id")
            .select("universe", F.to_date("cutoff").alias("e"))
            .first()
        )
        if first is None:
            raise ValueError("no backtest run to take a default universe from")
        universe = universe or first["universe"]
        end = end or first["e"]
        start = start or (dt.date.fromisoformat(str(end)[:10]) - dt.timedelta(days=365))
    members = read_table(spark, data_dir, "universe_members")
    return B.scan_universe(raw_bars(spark, data_dir), members, universe, start, end)


def universe_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested symbols of every universe, resolved against listings and bars."""
    return B.resolve_universes(
        read_table(spark, data_dir, "universe_members"),
        read_table(spark, data_dir, "listings"),
        raw_bars(spark, data_dir),
    )


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading dates with a good bar of any symbol, numbered from 0."""
    return C.trading_calendar(B.good_bars(raw_bars(spark, data_dir)))


def series_time_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's trading dates numbered from 0: the step index of forecasts."""
    return C.series_time_index(raw_bars(spark, data_dir))


def panel_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dates inside each symbol's span without a usable bar."""
    good = B.good_bars(raw_bars(spark, data_dir))
    return C.panel_gaps(good, C.trading_calendar(good))
