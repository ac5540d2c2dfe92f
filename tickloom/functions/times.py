"""UTC time arithmetic on epoch microseconds."""

from datetime import date

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.numbers import to_column

MICROS_PER_SECOND = 1_000_000
MINUTE, HOUR, DAY = 60, 3_600, 86_400

_YEAR_10000_EPOCH_SECONDS = 253_402_300_800
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def time_bucket(ts: Column | str, seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing ``ts``, counted from the epoch."""
    micros = F.unix_micros(ts)
    bucket_micros = F.lit(seconds * MICROS_PER_SECOND)
    return F.call_function("div", micros - F.pmod(micros, bucket_micros), bucket_micros)


def interval_start(ts: Column | str, seconds: int) -> Column:
    """Round ``ts`` down to the start of its UTC interval of the given length."""
    return F.timestamp_seconds(time_bucket(ts, seconds) * seconds)


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return F.date_from_unix_date(time_bucket(ts, DAY).cast("int"))


def to_epoch_day(day: date | str | int) -> int:
    """Convert a date to days since the epoch. Unlike Python dates, this covers any timestamp."""
    return int(np.datetime64(day, "D").astype(np.int64))


def add_seconds(ts: Column | str, seconds: int) -> Column:
    """Add the given number of seconds to ``ts``."""
    return F.timestamp_micros(F.unix_micros(ts) + seconds * MICROS_PER_SECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in seconds, with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def to_epoch_seconds(ts: Column | str) -> Column:
    """Convert ``ts`` to decimal epoch seconds, with microsecond precision."""
    return (F.unix_micros(ts).cast("decimal(19,0)") / MICROS_PER_SECOND).cast(
        "decimal(19,6)"
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Parse epoch seconds to the nearest microsecond; return null outside years 1970 to 9999."""
    decimal_seconds = seconds.try_cast("decimal(18,6)")
    return F.when(
        (decimal_seconds >= 0) & (decimal_seconds < _YEAR_10000_EPOCH_SECONDS),
        F.timestamp_seconds(decimal_seconds),
    )


def format_utc_timestamp(ts: Column | str) -> Column:
    """Format ``ts`` as UTC ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(ts), epoch).cast("string")


def parse_utc_timestamp(text: Column | str) -> Column:
    """Parse a UTC timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format; return null if invalid."""
    text = to_column(text)
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )
