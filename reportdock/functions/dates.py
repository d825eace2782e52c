"""Column functions for dates, all independent of the session time zone and the current time."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reportdock.functions.text import WHITE_SPACE, ascii_lower, first_match

_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
_SPACE_PATTERN = "[" + WHITE_SPACE.replace("\n", "") + "]+"
# The portal's date format, `Jan 05, 2024 09:30 AM`. It must match a cell's entire first line.
_LISTED_DATE_PATTERN = (
    rf"\A([A-Za-z]{{3}}{_SPACE_PATTERN}[0-9]{{1,2}},{_SPACE_PATTERN}(?!0000)[0-9]{{4}})"
    rf"{_SPACE_PATTERN}(?:0?[1-9]|1[0-2]):[0-5]?[0-9]{_SPACE_PATTERN}[AaPp][Mm](?:\n|\z)"
)


def listed_date(text: Column | str) -> Column:
    """The day that a date cell shows; null for anything else, such as `Yesterday 11:10 PM`."""
    month = F.find_in_set(ascii_lower(F.substring(text, 1, 3)), F.lit(_MONTHS))
    day = F.regexp_extract(text, "([0-9]+)", 1)
    year = F.substring(first_match(text, _LISTED_DATE_PATTERN), -4, 4)
    return F.concat(year, F.lit("-"), month.cast("string"), F.lit("-"), day).try_cast(
        "date"
    )


def iso_date(text: Column | str) -> Column:
    """Parse a strict `yyyy-MM-dd` date, returning null if it is invalid."""
    return first_match(text, r"\A((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})\z").try_cast(
        "date"
    )


def time_bucket(instant: Column | str, seconds: int) -> Column:
    """Return the timestamp's bucket index, counting intervals of `seconds` from the Unix epoch."""
    return F.floor(F.unix_seconds(instant) / seconds)


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(instant, 86_400).cast("int"))


def truncate_to_utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(time_bucket(instant, 3_600) * 3_600)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)
