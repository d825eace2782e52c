"""Column functions for the portal's links."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from reportdock.functions.text import first_match

# The portal's PDF format code. A listing row is loaded only if its link contains this string.
PDF_FORMAT_MARKER = "formatType=4&"


def extract_query_param(link: Column | str, name: str) -> Column:
    """Return the first non-empty value of a query parameter, URL-decoded, or null if there is none.

    Spark's `parse_url` would reject links with a space or `|`, return empty values and leave
    escapes undecoded. A `%` that does not start a valid escape is preserved.
    """
    value = first_match(link, rf"\A[^#?]*\?(?:[^#]*?&)??{re.escape(name)}=([^#&]+)")
    return F.try_url_decode(F.regexp_replace(value, "%(?![0-9A-Fa-f]{2})", "%25"))


def build_document_url(portal_url: str, link: Column | str) -> Column:
    """Build a document's absolute portal URL from its relative link."""
    return F.concat(F.lit(portal_url), link, F.lit("#"))
