"""Parse captured search pages into typed result rows and report records.

Python only extracts text and links from the HTML, in the task that reads the page. All type
conversions and business rules are column expressions.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from reportdock.functions.dates import listed_date, utc_day
from reportdock.functions.links import extract_query_param
from reportdock.functions.names import archive_path
from reportdock.functions.text import parse_count, parse_id
from reportdock.schemas import UNKNOWN_COMPANY_ID, RECORD_SCHEMA
from reportdock.sources.page_html import (
    FIRST_ROW_POS,
    GEOGRAPHY_LABEL,
    PAGE_CONTENT_TYPE,
    WATCH_LIST_LABEL,
    split_page_batches,
    parse_html_pages,
)
from reportdock.tasks import limit_arrow_batch_size

# How the searched country is displayed in the page header.
WATCH_LIST_SUFFIX = " Investible"
KOREA_SEARCH_NAME = "South Korea"
KOREA_DISPLAY_NAME = "Korea, South"


def parse_pages(pages: DataFrame) -> DataFrame:
    """Return one row per page, with `html` replaced by its parsed content.

    Adds `rows`, `row_count`, `state` ('results', 'empty' or 'unloaded'), `last_linked_page`,
    `header_label`, `header_value` and `misfiltered`. Regardless of partition size, Python holds
    only a few megabytes of pages in memory at a time, or a single larger page.
    """
    limit_arrow_batch_size(pages.sparkSession)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_page_batches(batches):
            yield batch.drop_columns(["html"]).append_column(
                "shown", parse_html_pages(batch["html"])
            )

    schema = pages.drop("html").schema.add("shown", from_arrow_type(PAGE_CONTENT_TYPE))
    return (
        pages.mapInArrow(parse_partition, schema)
        .selectExpr("* EXCEPT (shown)", "shown.*", "size(shown.rows) AS row_count")
        .withColumn("misfiltered", _has_country_mismatch())
    )


def parse_captures(pages: DataFrame) -> DataFrame:
    """Return the `parse_rows` output plus one row with a null `pos` per page without results.

    `opens_page` flags one row per page, so pages and rows can be counted in a single pass.
    """
    return (
        parse_pages(pages)
        .selectExpr("* EXCEPT (rows)", "posexplode_outer(rows) AS (index, row)")
        .selectExpr("* EXCEPT (index, row)", f"index + {FIRST_ROW_POS} AS pos", "row.*")
        .select("*", *_typed_columns())
        .selectExpr(
            "* EXCEPT (has_all_cells)",
            "has_all_cells AND isnotnull(versionid) AND isnotnull(snowflake_companyid) AS complete",
            f"pos IS NULL OR pos = {FIRST_ROW_POS} AS opens_page",
        )
    )


def parse_rows(pages: DataFrame) -> DataFrame:
    """Return one row per search result, including the columns of its page.

    Adds `pos`, the text and links of its cells, and the typed `versionid`, `snowflake_companyid`,
    `pages` and `listed_date`. A row is `complete` if it has all eight cells and both ids.
    """
    return parse_captures(pages).where("pos IS NOT NULL")


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Keep complete rows from pages that match the searched country."""
    return df.where("complete AND NOT misfiltered")


def to_records(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert complete rows to report records. Unparseable dates fall back to the capture date."""
    derived_cols = {
        "date_published": F.coalesce("listed_date", utc_day("captured_at")),
        "report_type": F.col("doctype"),
        "path_to_s3": archive_path(),
    }
    return df.withColumns(derived_cols).selectExpr(*RECORD_SCHEMA, *extra_cols)


def _has_country_mismatch() -> Column:
    label = F.col("header_label")
    header_value = F.col("header_value")
    country = F.col("country")
    is_korea = (header_value == KOREA_DISPLAY_NAME) | (country == KOREA_SEARCH_NAME)
    return (
        F.when(
            label == WATCH_LIST_LABEL,
            header_value != F.concat(country, F.lit(WATCH_LIST_SUFFIX)),
        )
        .when(label == GEOGRAPHY_LABEL, (header_value != country) & ~is_korea)
        .otherwise(False)
    )


def _typed_columns() -> list[Column]:
    company_id = parse_id(extract_query_param("company_link", "companyId"))
    ids = F.struct(
        parse_id(extract_query_param("document_link", "versionId")).alias("versionid"),
        F.when(F.col("company") == "", UNKNOWN_COMPANY_ID)
        .otherwise(company_id)
        .alias("snowflake_companyid"),
    )
    # Use a generator: Catalyst would copy a projected expression into every filter that uses it.
    return [
        F.inline(F.array(ids)),
        parse_count("pages_text").alias("pages"),
        listed_date("date_text").alias("listed_date"),
    ]
