"""Helpers for instants (`timestamp`), wall-clock times (`timestamp_ntz`) and daily open and close anchors.

Spark's casts between the two types, `date_trunc` and `date_format` all depend on the session time zone.
These functions use epoch arithmetic instead, so their results are the same in every session.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    make_dt_interval,
    pmod,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    to_utc_timestamp,
    unix_date,
    unix_micros,
    unix_seconds,
)

from tickloom.functions.columns import ColumnOrName, as_column
from tickloom.market import BTC_OPEN_HOUR, GOLD_CLOSE_HOUR, MARKET_ZONE

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def instant(dt: datetime) -> Column:
    """Create a timestamp literal. Reject naive datetimes, whose meaning depends on the system time zone."""
    if dt.utcoffset() is None:
        raise ValueError(f"{dt} has no time zone")
    return lit(dt.isoformat()).cast("timestamp")


def epoch_to_instant(column: str) -> Column:
    """Convert Unix seconds to a timestamp. Return null on overflow so one bad value cannot fail every job."""
    return expr(epoch_sql(column))


def epoch_sql(column: str) -> str:
    """Return the SQL equivalent of `epoch_to_instant` for use in view definitions."""
    return f"timestamp_micros(try_multiply({column}, {micros(SECOND)}))"


def shift_instant(ts: ColumnOrName, offset: timedelta) -> Column:
    """Add `offset` to a timestamp."""
    return timestamp_micros(unix_micros(ts) + micros(offset))


def floor_instant(ts: ColumnOrName, interval: timedelta) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned window of length `interval`."""
    epoch_micros = unix_micros(ts)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(micros(interval))))


def floor_hour(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return floor_instant(ts, HOUR)


def floor_second(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the second."""
    return floor_instant(ts, SECOND)


def to_wall_clock(ts: ColumnOrName, zone: str = MARKET_ZONE) -> Column:
    """Convert a timestamp to wall-clock time (`timestamp_ntz`) in `zone`."""
    return timestamp_add(
        "MICROSECOND", unix_micros(from_utc_timestamp(ts, zone)), expr(_EPOCH)
    )


def wall_clock_sql(ts_expr: str) -> str:
    """Return SQL that applies `to_wall_clock` to a SQL expression, for use in view definitions."""
    return f"timestampadd(MICROSECOND, unix_micros(from_utc_timestamp({ts_expr}, '{MARKET_ZONE}')), {_EPOCH})"


def from_wall_clock(local_ts: ColumnOrName, zone: str = MARKET_ZONE) -> Column:
    """Convert a wall-clock time (`timestamp_ntz`) in `zone` to a timestamp."""
    epoch_seconds = (as_column(local_ts) - expr(_EPOCH)).cast("decimal(19,6)")
    return to_utc_timestamp(timestamp_seconds(epoch_seconds), zone)


def local_date(ts: ColumnOrName, zone: str = MARKET_ZONE) -> Column:
    """Return the date of a timestamp in `zone`."""
    seconds = unix_seconds(from_utc_timestamp(ts, zone))
    return date_from_unix_date(floor(seconds / DAY.total_seconds()).cast("int"))


def utc_date(ts: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return local_date(ts, "UTC")


def day_start(day: ColumnOrName, zone: str = MARKET_ZONE) -> Column:
    """Return the start-of-day timestamp for a date in `zone`."""
    return to_utc_timestamp(timestamp_micros(unix_date(day) * micros(DAY)), zone)


def hour_in_zone(local_ts: ColumnOrName, zone: str) -> Column:
    """Convert a market wall-clock time to `zone` and return the hour of day."""
    return F.hour(to_wall_clock(from_wall_clock(local_ts), zone))


def date_at_time(
    day: ColumnOrName, hour: int = 0, minute: int = 0, second: int = 0
) -> Column:
    """Combine a date and a time of day into a wall-clock time."""
    time_of_day = make_dt_interval(lit(0), lit(hour), lit(minute), lit(second))
    return as_column(day).cast("timestamp_ntz") + time_of_day


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole hours between two wall-clock times."""
    return (as_column(end) - as_column(start)).cast("interval hour").cast("bigint")


def to_hour_index(local_ts: ColumnOrName) -> Column:
    """Convert a wall-clock time to the number of whole hours since the epoch."""
    return hours_between(expr(_EPOCH), local_ts)


def from_hour_index(hour_index: ColumnOrName) -> Column:
    """Convert an index from `to_hour_index` back to its wall-clock hour."""
    return timestamp_add("HOUR", hour_index, expr(_EPOCH))


def btc_open_anchor(as_of: ColumnOrName) -> Column:
    """Return the bitcoin open time for the UTC date of `as_of`, as a market wall-clock time."""
    return to_wall_clock(shift_instant(floor_instant(as_of, DAY), BTC_OPEN_HOUR * HOUR))


def gold_close_anchor(as_of: ColumnOrName) -> Column:
    """Return the gold close time for the market date of `as_of`. Before the close, this is later than `as_of`."""
    return date_at_time(local_date(as_of), GOLD_CLOSE_HOUR)
