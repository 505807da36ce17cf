"""Arithmetic on UTC ``timestamp_ntz`` columns.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone, which
shifts timestamps that fall in a daylight saving gap. These helpers use epoch seconds instead.
"""

import datetime as dt
from collections.abc import Collection
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    expr,
    floor,
    lit,
    timestamp_add,
    to_date,
    unix_timestamp,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
EPOCH = dt.date(1970, 1, 1)

_HOURS_PER_DAY = 24
_MAX_TIME_RANGES = 64


def epoch_seconds(ts: Column | str) -> Column:
    return unix_timestamp(ts)


def from_epoch_seconds(seconds: Column) -> Column:
    return timestamp_add("SECOND", seconds, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))


def time_bucket(ts: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the time bucket containing ``ts``, counted from the epoch."""
    return floor(epoch_seconds(ts) / bucket_seconds)


def time_bucket_start(bucket_index: Column, bucket_seconds: int) -> Column:
    return from_epoch_seconds(bucket_index * bucket_seconds)


def event_date() -> Column:
    """Return the UTC date of a request, as opposed to the ``log_date`` of its source file."""
    return to_date("ts").alias("event_date")


def event_hour() -> Column:
    """Return the UTC hour of a request as hours since the epoch."""
    return time_bucket("ts", HOUR).alias("hour")


def is_in_periods(
    expression: str, periods: Collection[dt.date] | Collection[int]
) -> Column:
    """Build an ``IN`` predicate that tests a SQL expression against the given dates or integers.

    Unlike ``Column.isin``, a SQL string is fast to build for a long list, and supports the dates
    before the year 1000 that an unset system clock produces.
    """
    literals = (
        f"DATE '{period}'" if isinstance(period, dt.date) else f"{period:d}"
        for period in sorted(periods)
    )
    return expr(f"{expression} IN ({', '.join(literals)})") if periods else lit(False)


def within_hours(hours: Collection[int]) -> Column:
    """Build ``ts`` range filters covering the given ``event_hour`` values, for predicate pushdown.

    To keep the predicate short, ranges are merged across the smallest gaps when there are more
    than ``_MAX_TIME_RANGES``, so it may also match other hours.
    """
    if not hours:
        return lit(False)
    gaps = [
        (before, after)
        for before, after in pairwise(sorted(hours))
        if after > before + 1
    ]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_TIME_RANGES - 1]
    bounds = sorted(
        [min(hours), max(hours), *(hour for gap in largest_gaps for hour in gap)]
    )

    def format_ts_literal(hour: int, minutes_seconds: str) -> str:
        return f"TIMESTAMP_NTZ '{day_of(hour)} {hour % _HOURS_PER_DAY:02}:{minutes_seconds}'"

    range_predicates = (
        f"ts >= {format_ts_literal(first, '00:00')} AND ts <= {format_ts_literal(last, '59:59.999999')}"
        for first, last in zip(bounds[::2], bounds[1::2])
    )
    return expr(" OR ".join(range_predicates))


def within_days(days: Collection[dt.date]) -> Column:
    """Test whether ``ts`` falls on one of the given UTC days, with range filters for pushdown."""
    hours = [
        (day - EPOCH).days * _HOURS_PER_DAY + hour
        for day in days
        for hour in range(_HOURS_PER_DAY)
    ]
    return within_hours(hours) & is_in_periods("to_date(ts)", days)


def hour_bits() -> Column:
    """Aggregate the hours of day that have rows into a bitmask, so a day needs only one row."""
    return expr("bit_or(shiftleft(1, hour(ts))) AS hour_bits")


def decode_hour_bits(epoch_day: int, bitmask: int) -> set[int]:
    """Decode the ``hour_bits`` bitmask of an epoch day into ``event_hour`` values."""
    return {
        epoch_day * _HOURS_PER_DAY + hour
        for hour in range(_HOURS_PER_DAY)
        if bitmask >> hour & 1
    }


def collect_event_hours(df: DataFrame) -> set[int]:
    """Return the distinct ``event_hour`` values, collecting one row per day to the driver."""
    daily_bitmasks = df.groupBy(time_bucket("ts", DAY)).agg(hour_bits()).collect()
    return {
        hour
        for day, bitmask in daily_bitmasks
        for hour in decode_hour_bits(day, bitmask)
    }


def day_of(hour: int) -> dt.date:
    """Return the UTC date of an ``event_hour`` value."""
    return EPOCH + dt.timedelta(days=hour * HOUR // DAY)
