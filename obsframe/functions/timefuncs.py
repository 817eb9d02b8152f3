"""Zoneless time arithmetic and requested-time specifications.

All times are TIMESTAMP_NTZ. ``timestamp_add`` and ``timestamp_diff`` work on
them without consulting the session time zone, unlike ``date_trunc`` or casts
through TIMESTAMP, so results do not depend on where the job runs.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_FMT = "%Y-%m-%d %H:%M:%S"


def as_datetime(value: str | datetime) -> datetime:
    if isinstance(value, datetime):
        return value
    return datetime.fromisoformat(str(value))


def ntz(value: str | datetime) -> Column:
    """A TIMESTAMP_NTZ literal; folded to a constant, so it reaches scan filters."""
    return F.lit(as_datetime(value).strftime(_FMT)).cast("timestamp_ntz")


def plus_seconds(ts: Column, seconds: Column | int) -> Column:
    if isinstance(seconds, int):
        seconds = F.lit(seconds)
    return F.timestamp_add("SECOND", seconds, ts)


def minus_seconds(ts: Column, seconds: Column | int) -> Column:
    if isinstance(seconds, int):
        seconds = F.lit(seconds)
    return F.timestamp_add("SECOND", -seconds, ts)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``."""
    return F.timestamp_diff("SECOND", start, end)


def floor_hour(ts: Column) -> Column:
    """The whole hour at or before ``ts`` (stays TIMESTAMP_NTZ)."""
    return minus_seconds(ts, F.minute(ts) * 60 + F.second(ts))


@dataclass(frozen=True)
class TimeGrid:
    """Evenly spaced requested times ``start, start + step, ... <= end``.

    The grid stays on the driver as three numbers: a value row is tested for
    membership by arithmetic, and the grid's bounds become literal filters that
    reach the Parquet scan. No table of times is joined.
    """

    start: datetime
    end: datetime
    step_s: int = 3600

    @classmethod
    def of(cls, start: str | datetime, end: str | datetime, step_s: int = 3600) -> "TimeGrid":
        return cls(as_datetime(start), as_datetime(end), int(step_s))

    @classmethod
    def single(cls, t: str | datetime) -> "TimeGrid":
        t = as_datetime(t)
        return cls(t, t, 3600)

    @property
    def last(self) -> datetime:
        n = int((self.end - self.start).total_seconds()) // self.step_s
        return self.start + timedelta(seconds=n * self.step_s)

    def __len__(self) -> int:
        if self.end < self.start:
            return 0
        return int((self.end - self.start).total_seconds()) // self.step_s + 1

    def times(self) -> list[datetime]:
        return [self.start + timedelta(seconds=i * self.step_s) for i in range(len(self))]

    def contains(self, ts: Column) -> Column:
        """True when ``ts`` is one of the grid's times."""
        offset = seconds_between(ntz(self.start), ts)
        return ts.between(ntz(self.start), ntz(self.last)) & (F.pmod(offset, F.lit(self.step_s)) == 0)

    def array(self) -> Column:
        """All grid times as one array column, for ``explode``."""
        if len(self) == 0:
            return F.array().cast("array<timestamp_ntz>")
        return F.sequence(ntz(self.start), ntz(self.last), F.expr(f"INTERVAL {self.step_s} SECOND"))

    def explode(self, alias: str = "obs_time") -> Column:
        return F.explode(self.array()).alias(alias)

    def shifted(self, seconds: int) -> "TimeGrid":
        d = timedelta(seconds=seconds)
        return TimeGrid(self.start + d, self.end + d, self.step_s)

    def floor_on_grid(self, ts: Column) -> Column:
        """The greatest grid time at or before ``ts`` (may lie outside the grid's bounds)."""
        offset = seconds_between(ntz(self.start), ts)
        return plus_seconds(ntz(self.start), offset - F.pmod(offset, F.lit(self.step_s)))
