"""Extract date parts, and parse and format timestamps and durations.

Source timestamps have no time zone. ``date_format`` and ``date_trunc`` would convert them through
the session time zone and shift those in a daylight-saving gap, so this module avoids both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions import ColumnOrName, as_column
from tripmart.functions.numbers import floor_div

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# Indonesian month abbreviations, January to December.
MONTH_LABELS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "Mei",
    "Jun",
    "Jul",
    "Agu",
    "Sep",
    "Okt",
    "Nov",
    "Des",
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
_DURATION_PATTERN = r"\A-?\d+ days \+?\d\d:\d\d:\d\d\z"
_HOURS_PATTERN = r"\A-?\d+:\d\d:\d\d\z"
_TIME_OF_DAY_PATTERN = r"\A(([01]\d|2[0-3]):[0-5]\d|24:00)\z"


def month_label(time: ColumnOrName, labels: Sequence[str] = MONTH_LABELS) -> Column:
    return F.try_element_at(F.lit(list(labels)), F.month(time))


def month_key(time: ColumnOrName) -> Column:
    """Return the month as ``yyyy-MM``."""
    return F.substring(as_column(time).cast("date").cast("string"), 1, 7)


def start_of_month(time: ColumnOrName) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(as_column(time).cast("date"), "month")


def start_of_day(time: ColumnOrName) -> Column:
    return as_column(time).cast("date").cast("timestamp_ntz")


def start_of_hour(time: ColumnOrName) -> Column:
    return F.timestamp_add("HOUR", F.hour(time), start_of_day(time))


def is_before(time: ColumnOrName, cutoff: str) -> Column:
    """Return whether ``time`` precedes ``cutoff``, a date or timestamp string. False for null."""
    time = as_column(time)
    return time.isNotNull() & (time < F.lit(cutoff).cast("timestamp_ntz"))


def epoch_seconds(time: ColumnOrName) -> Column:
    """Return whole seconds since 1970-01-01 00:00:00, without time zone conversion."""
    return (as_column(time) - F.expr(_EPOCH)).cast("long")


def format_timestamp(time: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return F.substring_index(as_column(time).cast("string"), ".", 1)


def try_parse_timestamp(text: ColumnOrName, more_formats: Sequence[str] = ()) -> Column:
    """Parse text as a timestamp, returning null if it can't be parsed.

    Accepts only ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-dd`` and any Spark patterns in
    ``more_formats``. A plain cast would also accept time-of-day strings and postal codes.
    """
    text = as_column(text)
    parsed = F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    return F.coalesce(
        parsed, *(_parse_pattern(text, pattern) for pattern in more_formats)
    )


def _parse_pattern(text: Column, pattern: str) -> Column:
    instant = F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X"))
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH))


def parse_timestamp(text: ColumnOrName, more_formats: Sequence[str] = ()) -> Column:
    """Like ``try_parse_timestamp``, but fail the job on unparseable text. Nulls are preserved."""
    return _raise_if_unparsed(
        try_parse_timestamp(text, more_formats), as_column(text), "timestamp"
    )


def duration_to_text(seconds: ColumnOrName) -> Column:
    """Seconds as ``1 days 01:00:00``. Days count downwards: -3600 is ``-1 days +23:00:00``."""
    seconds = as_column(seconds)
    seconds_of_day = F.pmod(seconds, F.lit(SECONDS_PER_DAY))
    # Looking up the zero-padded fields is twice as fast as formatting them.
    padded_numbers = F.split(
        F.lit(" ".join(f"{number:02d}" for number in range(60))), " "
    )
    hour, minute, second = (
        F.get(padded_numbers, (seconds_of_day / unit).cast("int") % 60)
        for unit in (3600, 60, 1)
    )
    days = floor_div(seconds, SECONDS_PER_DAY).cast("string")
    separator = F.when(seconds < 0, " days +").otherwise(" days ")
    return F.concat(days, separator, hour, F.lit(":"), minute, F.lit(":"), second)


def duration_to_seconds(text: ColumnOrName) -> Column:
    """Parse a duration string into seconds; the inverse of ``duration_to_text``.

    Also accepts database-style durations such as ``25:00:00`` or ``-01:00:00``. Any other text
    fails the job. Nulls are preserved.
    """
    text = as_column(text)
    seconds_of_hour = _parse_two_digits(text, -5) * 60 + _parse_two_digits(text, -2)
    days, hours = (
        F.substring_index(text, delimiter, 1).try_cast("long") for delimiter in " :"
    )
    from_days_format = (
        days * SECONDS_PER_DAY
        + _parse_two_digits(text, -8) * SECONDS_PER_HOUR
        + seconds_of_hour
    )
    sign = F.when(text.startswith("-"), -1).otherwise(1)
    from_hours_format = sign * (F.abs(hours) * SECONDS_PER_HOUR + seconds_of_hour)
    seconds = F.when(text.rlike(_DURATION_PATTERN), from_days_format).when(
        text.rlike(_HOURS_PATTERN), from_hours_format
    )
    return _raise_if_unparsed(seconds, text, "duration")


def clock_to_seconds(text: ColumnOrName) -> Column:
    """Parse strict ``HH:MM`` into seconds since midnight, with ``24:00`` as 0; null otherwise."""
    text = as_column(text)
    seconds = (
        _parse_two_digits(text, 1) % 24 * SECONDS_PER_HOUR
        + _parse_two_digits(text, 4) * 60
    )
    return F.when(text.rlike(_TIME_OF_DAY_PATTERN), seconds)


def _parse_two_digits(text: Column, position: int) -> Column:
    return F.substring(text, position, 2).try_cast("int")


def _raise_if_unparsed(parsed: Column, text: Column, type_name: str) -> Column:
    error = F.raise_error(F.concat(F.lit(f"Not a {type_name}: "), text))
    return F.coalesce(parsed, F.when(text.isNotNull(), error))
