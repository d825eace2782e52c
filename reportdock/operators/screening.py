"""Eligibility rules for listing rows, and the stop rule that truncates each listing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportdock.functions.links import PDF_FORMAT_MARKER
from reportdock.operators.joins import join_lookup, present_in
from reportdock.operators.universe import flag_in_universe
from reportdock.schemas import LISTING_KEY, LISTING_ORDER, REPORT_KEY

_POSITION = f"struct({', '.join(LISTING_ORDER)}, versionid)"


def add_rejection_reason(
    rows: DataFrame, universe: DataFrame, excluded_contributor: str
) -> DataFrame:
    """Add `rejection`, the first validation rule a parsed row fails, or null if it is eligible."""
    rejection = (
        F.when(F.col("misfiltered"), "misfiltered")
        .when(F.expr("NOT complete"), "incomplete")
        .when(F.col("contributor") == excluded_contributor, "excluded_contributor")
        .when(F.expr("NOT in_universe"), "outside_universe")
        .when(~F.col("document_link").contains(PDF_FORMAT_MARKER), "wrong_format")
        .when(F.expr("coalesce(pages, 0) < 1"), "bad_pages")
    )
    return (
        flag_in_universe(rows, universe)
        .withColumn("rejection", rejection)
        .drop("in_universe")
    )


def eligible(screened: DataFrame) -> DataFrame:
    """Return the rows that passed every validation rule."""
    return screened.filter("rejection IS NULL")


def flag_before_stop(rows: DataFrame, known_rows: DataFrame) -> DataFrame:
    """Add `stop`, the position and version id of the first of `known_rows` in the row's listing.

    `before_stop` is true if the row precedes the stop or the listing has none. The stop is a `min`
    aggregate per listing, so no listing has to be sorted or fit in one task.
    """
    stops = known_rows.groupBy(*LISTING_KEY).agg(F.expr(f"min({_POSITION}) AS stop"))
    before_stop = f"stop IS NULL OR {_POSITION} < stop AS before_stop"
    return join_lookup(rows, stops, LISTING_KEY).selectExpr("*", before_stop)


def truncate_at_first_known(rows: DataFrame, known_reports: DataFrame) -> DataFrame:
    """Truncate each listing of eligible rows at the first report whose key is in `known_reports`.

    Listings are sorted newest first, so rows after a known report were listed on an earlier day.
    `rows` is read twice and should be materialized.
    """
    flagged = flag_before_stop(rows, present_in(rows, known_reports, REPORT_KEY))
    return flagged.filter("before_stop").drop("stop", "before_stop")
