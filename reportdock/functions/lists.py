"""Column functions that parse a run's list-valued settings. Null input returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reportdock.functions.text import all_matches

# Sentinel in a country list that requests a backfill instead of naming a country.
BACKFILL_ENTRY = "Missing"

_QUOTED = r"""(?:'[^']*'|"[^"]*")"""
_SQL_STRING = r"(?:'[^']*')++"


def country_entries(text: Column) -> Column:
    """Parse the distinct names from `{'name': 'code', ...}`, preserving their order."""
    return F.array_distinct(
        _parse_quoted_items(text, r"\{", rf"({_QUOTED})\s*:\s*{_QUOTED}", r"\}")
    )


def searched_countries(text: Column) -> Column:
    """Return `country_entries` without the backfill sentinel."""
    return F.array_remove(country_entries(text), BACKFILL_ENTRY)


def extract_portal_code(text: Column, name: Column) -> Column:
    """Look up a name's code in `{'name': 'code', ...}`, using the last entry for duplicate keys."""
    names = _parse_quoted_items(text, r"\{", rf"({_QUOTED})\s*:\s*{_QUOTED}", r"\}")
    codes = _parse_quoted_items(text, r"\{", rf"{_QUOTED}\s*:\s*({_QUOTED})", r"\}")
    return F.get(
        F.reverse(codes), F.array_position(F.reverse(names), name).cast("int") - 1
    )


def broker_entries(text: Column) -> Column:
    """Parse the broker names from `('A', 'D''B')`. An empty string is treated as `('')`."""
    names = _parse_quoted_items(text, r"\(", f"({_SQL_STRING})", r"\)")
    unescaped = F.transform(
        names, lambda name: F.replace(name, F.lit("''"), F.lit("'"))
    )
    return F.when(text == "", F.array(F.lit(""))).otherwise(unescaped)


def bracketed_items(text: Column | str) -> Column:
    """Split `[a, b]` into an array. The delimiter is exactly a comma followed by one space."""
    return F.split(F.btrim(text, F.lit("[]")), ", ")


def _parse_quoted_items(
    text: Column, opening: str, item_pattern: str, closing: str
) -> Column:
    """Extract and unquote group 1 of each `item_pattern` match; null if the list is malformed."""
    is_well_formed = text.rlike(
        rf"\A\s*{opening}\s*{item_pattern}(?:\s*,\s*{item_pattern})*+\s*{closing}\s*\z"
    )
    quoted_items = F.when(is_well_formed, all_matches(text, item_pattern))
    return F.transform(
        quoted_items, lambda item: F.substring(item, 2, F.length(item) - 2)
    )
