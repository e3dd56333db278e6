"""Column functions for offset-bearing date texts.

Dates arrive as ``YYYY-MM-DD HH:MM:SS+HH:MM``: local midnight of the trading
day at the listing's exchange, with that day's UTC offset. The first ten
characters are the trading date; the whole text denotes one instant. None of
these functions depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OFFSET_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ssXXX"


def trade_date(text: Column | str) -> Column:
    """The local trading date written in the first ten characters."""
    c = F.col(text) if isinstance(text, str) else text
    return F.to_date(F.substring(c, 1, 10))


def instant(text: Column | str) -> Column:
    """The instant (``TIMESTAMP``) the text denotes, its UTC offset applied."""
    c = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(c, F.lit(OFFSET_TEXT_FORMAT))


def naive_utc(ts: Column | str) -> Column:
    """An instant as naive UTC wall-clock time (``TIMESTAMP_NTZ``).

    Adds the instant's microseconds since the epoch to the naive epoch, so the
    session time zone never enters the conversion.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(naive_utc(ts))


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Fractional hours from ``earlier`` to ``later`` (both instants)."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)) / F.lit(3_600_000_000.0)
