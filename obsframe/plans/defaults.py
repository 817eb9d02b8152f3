"""Default request parameters of the ready-made jobs.

The archive span is that of the observation store the jobs were written
for: ticks from 2025-01-01 to 2025-03-31. Single-time jobs default to one
hour inside it. Every job takes these as arguments.
"""

from __future__ import annotations

from datetime import timedelta

from obsframe.functions.timefuncs import TimeGrid, as_datetime

SPAN_START = "2025-01-01 00:00:00"
SPAN_END = "2025-03-31 23:00:00"
DEFAULT_T = "2025-02-01 12:00:00"
DEFAULT_METAR_T = "2025-02-01 11:50:00"
DEFAULT_SOUNDING_T = "2025-02-01 12:00:00"


def hourly_span(start: str = SPAN_START, end: str = SPAN_END) -> TimeGrid:
    """Every whole hour of the span."""
    return TimeGrid.of(start, end, 3600)


def metar_span(start: str = SPAN_START, end: str = SPAN_END) -> TimeGrid:
    """Every :20 and :50 report time of the span."""
    return TimeGrid.of(as_datetime(start) + timedelta(minutes=20), as_datetime(end) + timedelta(minutes=50), 1800)


def synoptic_span(start: str = SPAN_START, end: str = SPAN_END) -> TimeGrid:
    """00, 06, 12 and 18 h of every day of the span."""
    return TimeGrid.of(start, end, 6 * 3600)
