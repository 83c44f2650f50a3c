"""Time arithmetic on ``timestamp_ntz`` values in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Group 1 is the wall-clock part; "Z" or an offset may follow it.
_ISO_TIME = r"\A((?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d++)?+)(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?+\z"
_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"
# Start hours of the morning, afternoon and night shifts.
_MORNING, _AFTERNOON, _NIGHT = 6, 14, 22


def parse_time(text: Column) -> Column:
    """Parse an ISO-8601 timestamp to UTC, returning null if invalid. Values without an offset are treated as UTC."""
    wall_clock = F.regexp_extract(text, _ISO_TIME, 1).try_cast("timestamp_ntz")
    sign = text.substr(-6, 1)
    hours = text.substr(-6, 3).try_cast("int")
    minutes = F.concat(sign, text.substr(-2, 2)).try_cast("int")
    offset = F.when(sign.isin("+", "-"), hours * 60 + minutes).otherwise(0)
    return wall_clock - offset * F.expr("interval 1 minute")


def time_literal(moment: date) -> Column:
    """Return a ``timestamp_ntz`` literal; plain ``lit`` would interpret the value in the system time zone."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def epoch_micros(moment: Column) -> Column:
    """Return microseconds since the Unix epoch."""
    return F.call_function(
        "div", moment - F.expr(_EPOCH), F.expr("interval '0.000001' second")
    )


def periods_between(origin: Column, moment: Column, period_seconds: int) -> Column:
    """Count whole periods from ``origin`` to ``moment``. The result is floored, so it is negative before ``origin``."""
    elapsed = epoch_micros(moment) - epoch_micros(origin)
    period = F.lit(period_seconds * 1_000_000)
    return F.call_function("div", elapsed - F.pmod(elapsed, period), period)


def clock_minute(moment: Column) -> Column:
    """Truncate a timestamp to the minute."""
    epoch = F.expr(_EPOCH)
    return epoch + periods_between(epoch, moment, 60) * F.expr("interval 1 minute")


def work_shift(moment: Column) -> Column:
    """Return the work shift for a timestamp: morning, afternoon or night."""
    hour = F.hour(moment)
    return (
        F.when((hour < _MORNING) | (hour >= _NIGHT), "night")
        .when(hour < _AFTERNOON, "morning")
        .when(hour < _NIGHT, "afternoon")
    )
