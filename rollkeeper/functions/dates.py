"""Validity dates of change-history versions.

The run date is always passed in, never read from a clock, so that a
backfill of old months gives the same history the monthly job would have.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def latest_action(columns: Iterable[str]) -> Column:
    """Latest non-null of the action dates; null when all are null."""
    cols = [F.col(c) for c in columns]
    return F.greatest(*cols) if len(cols) > 1 else cols[0]


def valid_from_floor(run_date: dt.date, lookback_days: int = 30) -> dt.date:
    """First day of the month holding (run date - lookback)."""
    back = run_date - dt.timedelta(days=lookback_days)
    return back.replace(day=1)


def closing_date(run_date: dt.date) -> dt.date:
    """Versions closed by a run end on the first day of the run's month."""
    return run_date.replace(day=1)


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)
