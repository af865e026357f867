"""UTC date and time arithmetic, and ISO 8601 parsing and formatting.

Everything is computed from the epoch because `date_trunc`, `to_date` and `date_format` depend on
the session time zone, which must not affect job results.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

from eventpulse.settings import utc

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = utc("1970-01-01")

# ISO 8601 timestamps: the common format used by nearly all events, and the general format, in
# which separators, seconds, fractional seconds and time zone are optional.
_COMMON_ISO_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
_GENERAL_ISO_PATTERN = (
    r"\A(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?"
    r"(Z|[+-]\d\d(?::?\d\d)?)?\z"
)


def period_index(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the number of whole periods between the epoch and `timestamp`."""
    return floor(unix_seconds(timestamp) / (interval // SECOND))


def period_start(index: Column, interval: timedelta) -> Column:
    """Return the start timestamp of the period at `index`. Inverse of `period_index`."""
    return timestamp_seconds(index * (interval // SECOND))


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Truncate `timestamp` to the start of its period."""
    return period_start(period_index(timestamp, interval), interval)


def floor_datetime(dt: datetime, interval: timedelta) -> datetime:
    return utc(dt) - (utc(dt) - EPOCH) % interval


def ceil_datetime(dt: datetime, interval: timedelta) -> datetime:
    return utc(dt) + (EPOCH - utc(dt)) % interval


def collect_micros(df: DataFrame, agg_expr: Column) -> int | None:
    """Collect a timestamp aggregate as epoch microseconds, avoiding datetime's year limits."""
    return df.agg(unix_micros(agg_expr)).first()[0]


def micros_to_datetime(micros: int | None) -> datetime | None:
    """Convert epoch microseconds to a datetime: None before year 1, clamped after year 9999."""
    if micros is None or timedelta(microseconds=micros) < utc(datetime.min) - EPOCH:
        return None
    return EPOCH + min(timedelta(microseconds=micros), utc(datetime.max) - EPOCH)


def collect_utc_datetime(df: DataFrame, agg_expr: Column) -> datetime | None:
    """Collect a timestamp aggregate as a UTC datetime. A plain collect would return local time."""
    return micros_to_datetime(collect_micros(df, agg_expr))


def micros_to_timestamp(micros: int) -> Column:
    return timestamp_micros(lit(micros))


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def hour_of_day(timestamp: Column | str) -> Column:
    return pmod(period_index(timestamp, HOUR), 24)


def is_weekend(timestamp: Column | str) -> Column:
    return weekday(utc_date(timestamp)) >= 5


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in signed, fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1_000_000


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no time zone. Invalid input yields null.

    A plain cast would accept `2025` or `10:15` and default to the session time zone, so the
    string is validated and normalized first.
    """

    def extract_group(index: int, default: str) -> Column:
        extracted = regexp_extract(text, _GENERAL_ISO_PATTERN, index)
        return coalesce(nullif(extracted, lit("")), lit(default))

    normalized = concat(
        regexp_replace(text, _GENERAL_ISO_PATTERN, "$1-$2-$3T$4:$5:"),
        extract_group(6, "00"),
        lit("."),
        extract_group(7, "0"),
        extract_group(8, "Z"),
    )
    validated = when(text.rlike(_COMMON_ISO_PATTERN), text).when(
        text.rlike(_GENERAL_ISO_PATTERN), normalized
    )
    return validated.try_cast("timestamp")


def format_iso(timestamp: Column | str) -> Column:
    """Format `timestamp` in UTC with microsecond precision, e.g. `2025-03-20T11:59:07.000000Z`."""
    return concat(
        utc_date(timestamp).cast("string"),
        lit("T"),
        _zero_pad(hour_of_day(timestamp), 2),
        lit(":"),
        _zero_pad(pmod(period_index(timestamp, MINUTE), 60), 2),
        lit(":"),
        _zero_pad(pmod(unix_seconds(timestamp), 60), 2),
        lit("."),
        _zero_pad(pmod(unix_micros(timestamp), 1_000_000), 6),
        lit("Z"),
    )


def _zero_pad(number: Column, width: int) -> Column:
    return lpad(number.cast("string"), width, "0")
