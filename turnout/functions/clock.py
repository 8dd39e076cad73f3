"""Local clock fields of epoch-millisecond instants.

Everything is plain arithmetic on epoch milliseconds, so the results do not
depend on the session time zone.
"""

from __future__ import annotations

import zoneinfo
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Monday first.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
# English month names, January first.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
MS_PER_MINUTE = 60_000


@lru_cache(maxsize=1)
def known_zones() -> tuple[str, ...]:
    """Names of the tz database, legacy aliases such as ``US/Pacific`` included."""
    return tuple(sorted(z for z in zoneinfo.available_timezones() if z not in {"Factory", "localtime"}))


def is_known_zone(zone: Column) -> Column:
    """True for a tz database name; false for null, empty or unknown text.

    Spark fails the whole query on an unknown zone, so zones are checked
    against this list before any shift.
    """
    return F.coalesce(zone.isin(list(known_zones())), F.lit(False))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_number(ms) -> Column:
    """Days since 1970-01-01 of a wall clock given as epoch millis."""
    return F.floor(_col(ms) / MS_PER_DAY).cast("int")


def hour_of(ms) -> Column:
    return F.pmod(F.floor(_col(ms) / MS_PER_HOUR), F.lit(24)).cast("int")


def minute_of(ms) -> Column:
    return F.pmod(F.floor(_col(ms) / MS_PER_MINUTE), F.lit(60)).cast("int")


def weekday_name(ms) -> Column:
    """English weekday; 1970-01-01 was a Thursday (index 3 from Monday)."""
    index = F.pmod(day_number(ms) + 3, F.lit(7)) + 1
    return F.when(_col(ms).isNotNull(), F.element_at(F.array(*[F.lit(d) for d in WEEKDAY_NAMES]), index.cast("int")))


def month_number(ms) -> Column:
    return F.month(F.date_from_unix_date(day_number(ms)))


def month_name(ms) -> Column:
    return F.when(
        _col(ms).isNotNull(), F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), month_number(ms))
    )


def hh_mm(ms) -> Column:
    return F.concat(
        F.lpad(hour_of(ms).cast("string"), 2, "0"), F.lit(":"), F.lpad(minute_of(ms).cast("string"), 2, "0")
    )


def zoned_wall_clock(ms, zone) -> Column:
    """Wall clock of instant ``ms`` in tz-database ``zone`` (daylight saving
    included) written as epoch millis; null for a null, empty or unknown zone."""
    ms, zone = _col(ms), _col(zone)
    return F.when(
        is_known_zone(zone) & ms.isNotNull(),
        F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(ms), zone)),
    )


def rsvp_local_fields(ms, zone) -> dict[str, Column]:
    """``local_date``, ``local_hour`` and ``week_day`` of an RSVP in its group's zone.

    ``local_date`` is the local wall clock as epoch millis, not truncated to a day.
    """
    local = zoned_wall_clock(ms, zone)
    return {"local_date": local, "local_hour": hour_of(local), "week_day": weekday_name(local)}


def event_local_fields(time, utc_offset) -> dict[str, Column]:
    """``month``, ``week_day``, ``local_time`` and ``local_hour`` of an event.

    The event's fixed ``utc_offset`` (millis) is added to its time, which is
    then read as a UTC wall clock; all four are null without an offset.
    """
    local = _col(time) + _col(utc_offset)
    return {
        "month": month_name(local),
        "week_day": weekday_name(local),
        "local_time": hh_mm(local),
        "local_hour": hour_of(local),
    }


def utc_day_start_ms(day: str) -> int:
    """Epoch millis of the UTC midnight starting ``day`` (``yyyy-mm-dd``)."""
    import datetime as _dt

    d = _dt.date.fromisoformat(day)
    return (d - _dt.date(1970, 1, 1)).days * MS_PER_DAY


def in_day_range(c, start: str, end: str, include_end: bool) -> Column:
    """Day-granular range on an epoch-millis column.

    Half-open ``[start, end)`` or, with ``include_end``, the whole last UTC
    day included.  Literal bounds let Parquet row groups be skipped.
    """
    lo = utc_day_start_ms(start)
    hi = utc_day_start_ms(end) + (MS_PER_DAY if include_end else 0)
    c = _col(c)
    return (c >= F.lit(lo)) & (c < F.lit(hi))
