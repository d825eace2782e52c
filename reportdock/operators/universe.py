"""The company universe: which portal ids the firm covers, and in which markets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportdock.operators.joins import join_lookup
from reportdock.schemas import COMPANY_KEY, UNKNOWN_COMPANY_ID


def get_listed_companies(mapping: DataFrame, companies: DataFrame) -> DataFrame:
    """Return one row per portal id and listing country.

    `links` counts the matching pairs of mapping and company rows. Companies are aggregated before
    the join, so duplicates increase the count instead of causing join fan-out.
    """
    listing_counts = companies.groupBy(
        "companyid", F.expr("listingcountry AS country")
    ).count()
    joined = join_lookup(mapping, listing_counts, ["companyid"], "inner").dropna(
        subset=COMPANY_KEY
    )
    return joined.groupBy(*COMPANY_KEY).agg(F.expr("sum(count) AS links"))


def flag_in_universe(rows: DataFrame, universe: DataFrame) -> DataFrame:
    """Add `in_universe`, true if the row's company is listed in its country or it has no company."""
    in_universe = f"links IS NOT NULL OR snowflake_companyid <=> {UNKNOWN_COMPANY_ID} AS in_universe"
    return join_lookup(rows, universe, COMPANY_KEY).selectExpr(
        "* EXCEPT (links)", in_universe
    )


def is_active() -> Column:
    """Build a predicate for traded non-financial companies whose portal ticker is not defunct."""
    return F.expr(
        "price_active AND companytype = 'nonfin' AND ciqticker NOT LIKE 'D_CIQ%'"
    )


def get_active_universe(mapping: DataFrame, companies: DataFrame) -> DataFrame:
    """Join active companies to their portal ids. Duplicates on either side cause join fan-out."""
    active = companies.filter(is_active()).withColumnRenamed(
        "listingcountry", "country"
    )
    joined = active.join(mapping.filter("snowflake_companyid IS NOT NULL"), "companyid")
    return joined.select("country", "ciqticker", "snowflake_companyid", "companyid")
