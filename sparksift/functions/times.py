"""Time bucketing and timestamp parsing. Results are independent of the session time zone."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparksift.functions.columns import ColumnLike, as_column

UNIT_MILLIS = {"ms": 1, "s": 1000, "m": 60_000, "h": 3_600_000, "d": 86_400_000}
_CLOCK_UNITS = {"second": "1s", "minute": "1m", "hour": "1h"}
_DAYS = {"day": 1, "week": 7}
_MONTHS = {"month": 1, "quarter": 3, "year": 12}
_DAYS_SINCE_MONDAY_AT_EPOCH = 3
_ISO_8601 = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"


def parse_utc(text: str) -> datetime:
    """Parse an ISO date or datetime string, interpreting it as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def epoch_millis(dt: datetime) -> int:
    return round(dt.timestamp() * 1000)


def millis(duration: str) -> int:
    """Convert a duration such as '90m', '1h' or '7d' to milliseconds."""
    match = re.fullmatch(r"(-?\d+)(ms|s|m|h|d)", _CLOCK_UNITS.get(duration, duration))
    if not match:
        raise ValueError(f"'{duration}' is not a duration such as 30s, 15m, 1h or 7d")
    return int(match[1]) * UNIT_MILLIS[match[2]]


def add_durations(ts: ColumnLike, *durations: str) -> Column:
    """Add fixed durations to `ts` as elapsed time, regardless of DST transitions."""
    return F.timestamp_micros(F.unix_micros(ts) + 1000 * sum(map(millis, durations)))


def local_date(ts: ColumnLike, zone: str = "UTC") -> Column:
    local_ts = ts if zone == "UTC" else F.from_utc_timestamp(ts, zone)
    return F.date_from_unix_date(
        F.floor(F.unix_millis(local_ts) / UNIT_MILLIS["d"]).cast("int")
    )


def add_utc_months(ts: ColumnLike, months: int) -> Column:
    """Add calendar months in UTC, preserving the time of day and clamping to the last day of the month."""
    days = F.datediff(F.add_months(local_date(ts), months), local_date(ts))
    return F.timestamp_micros(F.unix_micros(ts) + days * (1000 * UNIT_MILLIS["d"]))


@dataclass(frozen=True)
class Interval:
    """A calendar or fixed interval that maps timestamps to consecutively numbered buckets.

    `unit` is either a calendar unit in `zone` (day, week starting Monday, month, quarter or year) or a
    fixed duration such as '90m', aligned to the Unix epoch. `offset` shifts all bucket boundaries.
    """

    unit: str
    zone: str = "UTC"
    offset: str | None = None

    def __post_init__(self):
        if not self.is_calendar and millis(self.unit) <= 0:
            raise ValueError("an interval must be longer than zero")

    @property
    def is_calendar(self) -> bool:
        return self.unit in _DAYS or self.unit in _MONTHS

    def number(self, ts: ColumnLike) -> Column:
        """Return the number of the bucket containing `ts`."""
        if self.offset:
            ts = add_durations(ts, f"{-millis(self.offset)}ms")
        if not self.is_calendar:
            return F.floor(F.unix_millis(ts) / millis(self.unit))
        day = local_date(ts, self.zone)
        if self.unit in _DAYS:
            return F.floor(
                (F.unix_date(day) + _DAYS_SINCE_MONDAY_AT_EPOCH) / _DAYS[self.unit]
            )
        return F.floor((F.year(day) * 12 + F.month(day) - 1) / _MONTHS[self.unit])

    def start(self, bucket_number: ColumnLike) -> Column:
        """Return the start timestamp of the given bucket."""
        bucket_number = as_column(bucket_number)
        if self.is_calendar:
            midnight = F.timestamp_seconds(
                self._first_day(bucket_number).cast("long") * 86_400
            )
            start = (
                midnight
                if self.zone == "UTC"
                else F.to_utc_timestamp(midnight, self.zone)
            )
        else:
            start = F.timestamp_millis(bucket_number * millis(self.unit))
        return add_durations(start, self.offset) if self.offset else start

    def floor(self, ts: ColumnLike, shift: int = 0) -> Column:
        """Truncate `ts` to the start of its bucket, optionally moving `shift` buckets forward."""
        return self.start(self.number(ts) + shift if shift else self.number(ts))

    def _first_day(self, bucket_number: Column) -> Column:
        if self.unit in _DAYS:
            return bucket_number * _DAYS[self.unit] - _DAYS_SINCE_MONDAY_AT_EPOCH
        months = bucket_number * _MONTHS[self.unit]
        return F.unix_date(
            F.make_date(F.floor(months / 12), F.pmod(months, 12) + 1, F.lit(1))
        )


HOUR = Interval("1h")
DAY = Interval("1d")


def parse_time(text: ColumnLike, formats: Sequence[str], zone: str = "UTC") -> Column:
    """Parse a timestamp using the first matching format; return null if none matches or the date is invalid.

    A format is ISO8601 (with seconds and an offset), UNIX (10 digits), UNIX_MS (13 digits) or a Spark
    datetime pattern. Times without an offset are interpreted in `zone`. In a DST gap or overlap,
    the offset before the transition applies.
    """
    return F.coalesce(
        *(_parse_format(as_column(text), pattern, zone) for pattern in formats)
    )


def _parse_format(text: Column, pattern: str, zone: str) -> Column:
    if pattern == "ISO8601":
        return F.when(text.rlike(_ISO_8601), text.try_cast("timestamp"))
    if pattern == "UNIX":
        return F.timestamp_seconds(
            F.when(text.rlike(r"\A\d{10}(\.\d+)?\z"), text).cast("decimal(17,6)")
        )
    if pattern == "UNIX_MS":
        return F.timestamp_millis(F.when(text.rlike(r"\A\d{13}\z"), text).cast("long"))
    if re.search("[VzOXxZ]", re.sub("'[^']*'", "", pattern)):
        return F.try_to_timestamp(text, F.lit(pattern))
    return F.to_utc_timestamp(
        F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X")), zone
    )
