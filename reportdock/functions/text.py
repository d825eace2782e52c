"""Column functions for plain text."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, including non-breaking spaces, plus the separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def all_matches(text: Column | str, pattern: str) -> Column:
    """Extract group 1 of every match of `pattern`, in order."""
    return F.regexp_extract_all(text, F.lit(pattern))


def first_match(text: Column | str, pattern: str) -> Column:
    """Extract group 1 of the first match. Unlike `regexp_extract`, no match gives null, not ''."""
    return F.get(all_matches(text, pattern), 0)


def parse_id(text: Column | str) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint, returning null for any other input."""
    return F.regexp_extract(text, r"\A([0-9]{1,18})\z", 1).try_cast("bigint")


def parse_count(text: Column | str) -> Column:
    """Parse 1 to 9 ASCII digits as an int, returning null for any other input."""
    return F.regexp_extract(text, r"\A([0-9]{1,9})\z", 1).try_cast("int")


def parse_integer(text: Column | str, data_type: str) -> Column:
    """Parse a signed integer, also accepting `12.0`. Return null if it does not fit `data_type`."""
    return first_match(text, r"\A(-?[0-9]+)(?:\.0)?\z").try_cast(data_type)
