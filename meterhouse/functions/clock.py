"""Calendar features and arithmetic on ``timestamp_ntz`` columns.

Meters record local time without a time zone. Several Spark functions (``date_trunc``,
``date_format``, ``timestampdiff``) convert such values through the session time zone, which shifts
them at daylight saving time (DST) transitions. This module is independent of the session time zone.
"""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterhouse.functions.numbers import int_div

MICROS_PER_MINUTE = 60_000_000

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Inclusive hour range of each day part. All other hours map to NIGHT.
DAY_PARTS = {"Morning": (5, 11), "Afternoon": (12, 16), "Evening": (17, 20)}
NIGHT = "Night"


def timestamp_ntz_literal(value: date) -> Column:
    """Return a ``timestamp_ntz`` literal. A plain date is interpreted as midnight."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def minute_interval(minutes: int) -> Column:
    """Return an interval literal for the given number of minutes."""
    return F.expr(f"INTERVAL '{minutes:d}' MINUTE")


def date_of(ts: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return _to_column(ts).cast("date")


def day_name(ts: Column | str) -> Column:
    """Return the full English name of the day of the week."""
    return F.get(F.lit(list(DAY_NAMES)), F.weekday(ts))


def is_weekend(ts: Column | str) -> Column:
    """Return true for Saturday and Sunday."""
    return F.weekday(ts) >= DAY_NAMES.index("Saturday")


def day_part(
    ts: Column | str,
    parts: Mapping[str, tuple[int, int]] = DAY_PARTS,
    default: str = NIGHT,
) -> Column:
    """Return the day part label for the timestamp's hour."""
    labels_by_hour = [
        next(
            (name for name, (first, last) in parts.items() if first <= hour <= last),
            default,
        )
        for hour in range(24)
    ]
    return F.get(F.lit(labels_by_hour), F.hour(ts))


def in_period(day: Column | str, start: date, end: date) -> Column:
    """Return true for dates in ``[start, end)``."""
    return (_to_column(day) >= start) & (_to_column(day) < end)


def dates_in_period(start: date, end: date) -> Column:
    """Return an array of the dates in ``[start, end)``."""
    if end <= start:
        raise ValueError(f"the period from {start} to {end} is empty")
    return F.sequence(F.lit(start), F.lit(end - timedelta(days=1)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return int_div(_to_column(end) - _to_column(start), _microsecond())


def epoch_micros(ts: Column | str) -> Column:
    """Return the microseconds since 1970-01-01 00:00:00, without time zone conversion."""
    return micros_between(_epoch(), ts)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the duration from ``start`` to ``end`` in fractional minutes."""
    return micros_between(start, end) / MICROS_PER_MINUTE


def floor_time(ts: Column | str, step_minutes: int) -> Column:
    """Round a timestamp down to a multiple of ``step_minutes``."""
    remainder = F.pmod(epoch_micros(ts), step_minutes * MICROS_PER_MINUTE)
    return _to_column(ts) - remainder * _microsecond()


def to_utc_timestamp_ntz(ts: Column) -> Column:
    """Convert a time zone-aware ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return _epoch() + F.unix_micros(ts) * _microsecond()


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _epoch() -> Column:
    return timestamp_ntz_literal(date(1970, 1, 1))


def _microsecond() -> Column:
    return F.expr("INTERVAL '0.000001' SECOND")
