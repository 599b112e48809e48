"""UTC date and timestamp functions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    struct,
    timestamp_micros,
    to_csv,
    unix_micros,
    when,
)

_MICROS_PER_MILLISECOND = 1_000
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?\z"


def _floor_micros(instant: Column | str, unit_micros: int) -> Column:
    micros = unix_micros(instant)
    return micros - pmod(micros, lit(unit_micros))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = call_function(
        "div", _floor_micros(instant, _MICROS_PER_DAY), lit(_MICROS_PER_DAY)
    )
    return date_from_unix_date(epoch_days.cast("int"))


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(_floor_micros(instant, _MICROS_PER_HOUR))


def cut_to_millis(instant: Column | str) -> Column:
    """Truncate a timestamp to the mart's millisecond precision."""
    return timestamp_micros(_floor_micros(instant, _MICROS_PER_MILLISECOND))


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in whole milliseconds, truncated toward zero."""
    return call_function(
        "div", unix_micros(end) - unix_micros(start), lit(_MICROS_PER_MILLISECOND)
    )


def format_utc(instant: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSS`` in UTC. Null becomes an empty string."""
    return to_csv(
        struct(instant),
        {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSS", "timeZone": "UTC"},
    )


def parse_utc(text: Column) -> Column:
    """Parse a full date and time with up to six fractional digits as a UTC timestamp. Returns null for other input."""
    return when(
        text.rlike(_TIMESTAMP_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )
