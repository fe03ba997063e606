"""UTC timestamp arithmetic and conversion to and from the JSON wire format."""

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000
HOUR = 3_600
DAY = 86_400

# Wire timestamp formats. The 12-hour format has no AM/PM marker, so PM times do not round-trip.
WIRE_12H = "dd-MM-yyyy hh:mm:ss"
WIRE_24H = "dd-MM-yyyy HH:mm:ss"

_WIRE_TIME_PATTERN = r"\A\d\d-\d\d-(?!0000)\d{4} \d\d:\d\d:\d\d\z"


class WireClock(Enum):
    """The timestamp format (12- or 24-hour) of a job's input and output records."""

    FULL_DAY = "24h"
    HALF_DAY = "12h"
    HALF_DAY_IN_FULL_DAY_OUT = "12h-to-24h"

    @property
    def reads_twelve_hour(self) -> bool:
        return self is not WireClock.FULL_DAY

    @property
    def writes_twelve_hour(self) -> bool:
        return self is WireClock.HALF_DAY


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding towards negative infinity."""
    divisor = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor), divisor)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / DAY).cast("int"))


def truncate(ts: Column | str, seconds: int = 1) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the epoch."""
    epoch = F.unix_seconds(ts)
    return F.timestamp_seconds(
        epoch if seconds == 1 else epoch - F.pmod(epoch, F.lit(seconds))
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS


def instant(micros: int | None) -> Column:
    """Create a timestamp literal from epoch microseconds, the format jobs use to persist times."""
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def wall_clock_as_utc(ts: Column) -> Column:
    """Interpret a ``timestamp_ntz`` as a UTC timestamp."""
    date_parts = F.year(ts), F.month(ts), F.day(ts)
    time_parts = F.hour(ts), F.minute(ts), F.extract(F.lit("SECOND"), ts)
    return F.make_timestamp(*date_parts, *time_parts, F.lit("UTC"))


def format_wire_time(ts: Column | str, twelve_hour: bool) -> Column:
    """Format a timestamp as a UTC wire-format string, with hours 01-12 or 00-23."""
    second = F.pmod(F.unix_seconds(ts), F.lit(DAY))
    hour = F.floor(second / HOUR)
    if twelve_hour:
        hour = (hour + 11) % 12 + 1
    hh, mm, ss = (
        F.lpad(part, 2, "0") for part in (hour, F.floor(second / 60) % 60, second % 60)
    )
    colon = F.lit(":")
    return F.concat(
        F.date_format(utc_date(ts), "dd-MM-yyyy "), hh, colon, mm, colon, ss
    )


def parse_wire_time(column: str, twelve_hour: bool) -> Column:
    """Parse a wire-format string column as UTC timestamps, returning null for invalid values.

    Hours 00-23 are parsed as written, except that 12 maps to 00 in 12-hour mode.
    """
    return F.expr(parse_wire_time_sql(column, twelve_hour))


def parse_wire_time_sql(text: str, twelve_hour: bool) -> str:
    """Return the SQL for ``parse_wire_time``, for use inside a larger expression."""
    normalized = f"replace({text}, ' 12:', ' 00:')" if twelve_hour else text
    parsed = f"try_to_timestamp(concat({normalized}, 'Z'), '{WIRE_24H}X')"
    return f"if({text} rlike r'{_WIRE_TIME_PATTERN}', {parsed}, null)"
