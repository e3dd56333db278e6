"""Bar ingest and diagnostics agree with their SQL statements."""

from __future__ import annotations

import pytest

from panelcast.plans import bars as P
from tests.oracle import assert_same, duck

CASES = {
    "ingest_bars": (P.ingest_bars, P.CLEAN_BARS_SQL),
    "quarantine_bad_bars": (P.quarantine_bad_bars, P.QUARANTINE_SQL),
    "bar_quality_report": (P.bar_quality_report, P.BAR_QUALITY_SQL),
    "restated_bars": (P.restated_bars, P.RESTATED_BARS_SQL),
    "late_bar_arrivals": (P.late_bar_arrivals, P.LATE_BAR_ARRIVALS_SQL),
    "scan_universe_bars": (P.scan_universe_bars, P.SCAN_UNIVERSE_BARS_SQL),
    "universe_resolution": (P.universe_resolution, P.UNIVERSE_RESOLUTION_SQL),
    "trading_calendar": (P.trading_calendar, P.TRADING_CALENDAR_SQL),
    "series_time_index": (P.series_time_index, P.SERIES_TIME_INDEX_SQL),
    "panel_gaps": (P.panel_gaps, P.PANEL_GAPS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, sf):
    job, sql = CASES[name]
    d = f"{data_root}/{sf}"
    assert_same(job(spark, d), duck(d), sql)
