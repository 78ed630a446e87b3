"""Parse dates and times from the formats used by source sites.

Strings are validated against a regex before casting, because Spark's casts are too lenient and are
slow on invalid input.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotlake.functions.text import null_unless_matches, get_split_part, trim_whitespace

# Month and weekday names as they appear on the sites, in calendar order.
ENGLISH_MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
SHORT_ENGLISH_MONTHS = tuple(month[:3] for month in ENGLISH_MONTHS)
DUTCH_MONTHS = (
    "januari",
    "februari",
    "maart",
    "april",
    "mei",
    "juni",
    "juli",
    "augustus",
    "september",
    "oktober",
    "november",
    "december",
)
ENGLISH_WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
DUTCH_WEEKDAYS = (
    "Maandag",
    "Dinsdag",
    "Woensdag",
    "Donderdag",
    "Vrijdag",
    "Zaterdag",
    "Zondag",
)

DAY_FIRST_FORMAT = "dd/MM/yyyy"
SLOT_SEPARATOR = " - "

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_TIME_24H_PATTERN = "([01]?[0-9]|2[0-3]):[0-5]?[0-9]"
_TIME_12H_PATTERN = "(0?[1-9]|1[0-2]):[0-5]?[0-9] [AaPp][Mm]"
_ISO_DATETIME_PATTERN = (
    _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
)
_DAY_MONTH_PATTERN = r"([0-9]{1,2})\p{IsWhite_Space}+(\p{L}+)"


def parse_month_name(month_name: Column, *month_lists: Sequence[str]) -> Column:
    """Look up a month name case-insensitively and return 1 to 12, or null if it is not listed."""
    position = F.find_in_set(F.lower(month_name), F.lit(",".join(chain(*month_lists))))
    return F.get(F.sequence(F.lit(1), F.lit(12)), (position - 1) % 12)


def weekday_name(weekday: Column, names: Sequence[str] = ENGLISH_WEEKDAYS) -> Column:
    """Return the name for a weekday index, where Monday is 0."""
    return F.get(F.lit(list(names)), weekday)


def try_make_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from its parts, or return null if they do not form a valid date."""
    dash = F.lit("-")
    return F.concat(
        year.cast("string"), dash, month.cast("string"), dash, day
    ).try_cast("date")


def day_first_date(text: Column) -> Column:
    """Strictly parse a day-first date such as ``3/6/2025`` or ``03/06/2025``."""
    day_first = null_unless_matches(text, "[0-9]{1,2}/[0-9]{1,2}/" + _YEAR_PATTERN)
    return F.regexp_replace(
        day_first, "([0-9]+)/([0-9]+)/([0-9]+)", "$3-$2-$1"
    ).try_cast("date")


def parse_numeric_date(text: Column) -> Column:
    """Strictly parse a date such as ``3/6/2025`` or ``2025-6-3``, with optional leading zeros."""
    year_first = null_unless_matches(
        text, _YEAR_PATTERN + "-[0-9]{1,2}-[0-9]{1,2}"
    ).try_cast("date")
    return F.coalesce(day_first_date(text), year_first)


def parse_iso_date(text: Column) -> Column:
    """Strictly parse an ISO string such as ``2025-06-03`` or ``2025-06-03 09:00:00`` as a date."""
    return null_unless_matches(text, _ISO_DATETIME_PATTERN).try_cast("date")


def worded_date(text: Column, year: Column, *month_lists: Sequence[str]) -> Column:
    """Parse a date such as ``FRIDAY 6 JUNE``, using the first number followed by a word.

    The weekday is ignored. The text has no year, so if ``year`` is the capture year, a January
    class captured in December is dated one year too early.
    """
    day, month_name = (
        F.regexp_extract(text, _DAY_MONTH_PATTERN, group) for group in (1, 2)
    )
    return try_make_date(year, parse_month_name(month_name, *month_lists), day)


def parse_date(text: Column, captured_at: Column) -> Column:
    """Parse trimmed text as ``TODAY`` or as an ISO, day-first, English or Dutch date."""
    return F.coalesce(
        day_first_date(text),
        parse_iso_date(text),
        F.when(text.rlike(r"(?i)\Atoday\z"), F.to_date(captured_at)),
        worded_date(text, F.year(captured_at), ENGLISH_MONTHS, DUTCH_MONTHS),
    )


def swap_day_and_month(text: Column) -> Column:
    """Swap day and month in an ISO string if both orders are valid; otherwise leave it as is."""
    swapped = F.regexp_replace(text, r"\A(.{4})-(..)-(..)", "$1-$3-$2")
    return F.when(F.dayofmonth(parse_iso_date(text)) <= 12, swapped).otherwise(text)


def _concat_date_time(date: Column, time_text: Column) -> Column:
    return F.concat(date.cast("string"), F.lit(" "), time_text)


def parse_24h_time(date: Column, time_text: Column) -> Column:
    """Combine ``date`` and a 24-hour time such as ``9:05`` into a timestamp."""
    return _concat_date_time(
        date, null_unless_matches(time_text, _TIME_24H_PATTERN)
    ).try_cast("timestamp")


def parse_12h_time(date: Column, time_text: Column) -> Column:
    """Combine ``date`` and a case-insensitive 12-hour time such as ``9:05 AM`` into a timestamp."""
    text = _concat_date_time(date, null_unless_matches(time_text, _TIME_12H_PATTERN))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd h:m a"))


def parse_slot_times(date: Column, slot: Column) -> tuple[Column, Column]:
    """Return the start and end timestamps of a slot such as ``09:00 - 09:50``.

    Each is parsed independently, and both fall on ``date`` even if the slot crosses midnight.
    """
    start, end = (
        parse_24h_time(date, trim_whitespace(get_split_part(slot, SLOT_SEPARATOR, i)))
        for i in (0, 1)
    )
    return start, end


def week_start(time: Column | str) -> Column:
    """Return the Monday on or before the date of ``time``."""
    return F.trunc(F.to_date(time), "week")


def next_midnight(time: Column | str) -> Column:
    """Return the start of the day after ``time`` as a timestamp."""
    return F.date_add(F.to_date(time), 1).cast("timestamp")


def micros_to_datetime(micros: int | None) -> datetime | None:
    """Convert a Spark ``unix_micros`` value to a UTC datetime."""
    epoch = datetime.fromtimestamp(0, UTC)
    return None if micros is None else epoch + timedelta(microseconds=micros)
