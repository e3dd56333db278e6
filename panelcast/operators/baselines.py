"""Baseline forecasts computed from a sample's history alone.

They need no fitting, so they score a cutoff before any model exists and give
the bar a fitted forecaster must clear.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.spec import PREDICTION_LENGTH


def drift(history: Column | str, horizon: int = PREDICTION_LENGTH) -> Column:
    """Straight-line extrapolation of the history's first-to-last change.

    ``p[h] = last + (h + 1) * (last - first) / (n - 1)`` for ``h = 0 .. horizon-1``.
    """
    h = F.col(history) if isinstance(history, str) else history
    first = F.element_at(h, 1)
    last = F.element_at(h, -1)
    step = (last - first) / (F.size(h) - 1)
    return F.transform(F.sequence(F.lit(0), F.lit(horizon - 1)), lambda k: last + (k + 1) * step)


def last_value(history: Column | str, horizon: int = PREDICTION_LENGTH) -> Column:
    """The last history value repeated for every horizon."""
    h = F.col(history) if isinstance(history, str) else history
    return F.array_repeat(F.element_at(h, -1), horizon)
