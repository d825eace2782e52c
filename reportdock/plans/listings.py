"""Jobs that parse captured search pages, from extracting raw cells to selecting rows to load."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reportdock.operators.grid import parse_rows, to_records, filter_valid_rows
from reportdock.operators.joins import distinct_keys, flag_key_exists
from reportdock.operators.ordering import collapse_consecutive_rows
from reportdock.operators.records import get_first_captures
from reportdock.operators.screening import eligible, truncate_at_first_known
from reportdock.plans import steps
from reportdock.schemas import CAPTURE_ORDER, LISTING_KEY, RECORD_SCHEMA, REPORT_KEY
from reportdock.settings import DEFAULT_SETTINGS, Settings
from reportdock.sources.folders import materialize
from reportdock.sources.page_html import CELL_COLUMNS
from reportdock.workspace import Workspace


def grid_rows(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extract the result rows from every page, with their cell text and links."""
    workspace = Workspace(spark, source, settings)
    return parse_rows(workspace.read("listing_pages")).select(
        "page_id", "pos", *CELL_COLUMNS
    )


def research_records(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Convert complete result rows to typed records and quarantine incomplete rows.

    `date_defaulted` flags records whose publication date fell back to the capture date.
    """
    workspace = Workspace(spark, source, settings)
    rows = materialize(
        parse_rows(workspace.read("listing_pages")).drop("state", "last_linked_page")
    )
    steps.quarantine_rows(workspace, rows)
    records = to_records(rows.filter("complete"), "page_id", "pos", "listed_date")
    return records.selectExpr(
        "page_id", "pos", *RECORD_SCHEMA, "listed_date IS NULL AS date_defaulted"
    )


def listing_row_verdicts(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Label each result row with its rejection reason, or as 'known' or 'new' if not rejected."""
    workspace = Workspace(spark, source, settings)
    rows = steps.parse_and_validate_pages(workspace).filter("pos IS NOT NULL")
    rows = flag_key_exists(rows, workspace.read("broker_research"), REPORT_KEY, "known")
    verdict_expr = "coalesce(rejection, IF(known, 'known', 'new')) AS verdict"
    return rows.selectExpr("page_id", "pos", *REPORT_KEY, verdict_expr)


def stop_at_known(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the eligible rows before each listing's first loaded report, numbered in fetch order."""
    workspace = Workspace(spark, source, settings)
    rows = materialize(
        eligible(steps.parse_and_validate_pages(workspace))
        .select(*steps.OBSERVATION_COLUMNS)
        .drop("captured_at")
    )
    new_rows = truncate_at_first_known(rows, steps.read_pruned_reports(workspace, rows))
    # Number rows per page and add an offset, so the listing window holds only one count per page.
    page_key = [*LISTING_KEY, "page_no", "page_id"]
    running_total = F.sum("count").over(
        Window.partitionBy(*LISTING_KEY).orderBy("page_no", "page_id")
    )
    page_counts = new_rows.groupBy(*page_key).count()
    page_offsets = page_counts.select(
        "page_id", (running_total - F.col("count")).alias("before")
    )
    fetch_order = F.col("before") + F.row_number().over(
        Window.partitionBy("page_id").orderBy("pos")
    )
    with_offsets = new_rows.join(page_offsets, "page_id")
    return with_offsets.select(
        *LISTING_KEY, "page_id", "pos", "versionid", fetch_order.alias("place")
    )


def non_company_row_selection(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Select rows with no company, for a bulk download of sector and market reports."""
    workspace = Workspace(spark, source, settings)
    rows = parse_rows(workspace.read("listing_pages")).filter("company = ''")
    allowed_rows = rows.filter(F.col("contributor") != settings.excluded_contributor)
    return allowed_rows.select("page_id", "pos", *REPORT_KEY)


def company_name_search(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the listed reports for each tracked company, matching on country and company name."""
    workspace = Workspace(spark, source, settings)
    join_key = ["country", "company_name"]
    tracked = workspace.read("company_track").select(*join_key).dropna().distinct()
    listing_stats = (
        parse_rows(workspace.read("listing_pages"))
        .withColumnRenamed("company", "company_name")
        .groupBy(*join_key)
        .agg(
            F.countDistinct("versionid").alias("reports"),
            F.max("listed_date").alias("latest_date"),
        )
    )
    return tracked.join(listing_stats, join_key, "left").selectExpr(
        *join_key,
        "reports IS NOT NULL AS found",
        "coalesce(reports, 0) AS reports",
        "latest_date",
    )


def listing_revisions(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the SCD Type 2 history of each listed report's headline, type and page count.

    A revision covers consecutive captures with the same values and is valid until the next begins.
    """
    workspace = Workspace(spark, source, settings)
    tracked_cols = ["headline", "report_type", "pages"]
    records = to_records(
        filter_valid_rows(parse_rows(workspace.read("listing_pages"))), *CAPTURE_ORDER
    )
    observations = materialize(
        records.select(*REPORT_KEY, *CAPTURE_ORDER, *tracked_cols)
    )
    revisions = materialize(
        collapse_consecutive_rows(observations, REPORT_KEY, CAPTURE_ORDER, tracked_cols)
    )
    end_times = revisions.filter("stretch_no > 1").selectExpr(
        *REPORT_KEY, "stretch_no - 1 AS stretch_no", "start.captured_at AS valid_to"
    )
    history = revisions.join(end_times, [*REPORT_KEY, "stretch_no"], "left").selectExpr(
        *REPORT_KEY,
        "CAST(stretch_no AS int) AS revision_no",
        *tracked_cols,
        "length AS sightings",
        "start.captured_at AS valid_from",
        "valid_to",
    )
    return workspace.publish("listing_revisions", history)


def staging_refresh(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Insert listed reports that are missing from staging so that the backfill can find them.

    Existing staging rows are left unchanged. Returns the inserted rows.
    """
    workspace = Workspace(spark, source, settings)
    rows = filter_valid_rows(parse_rows(workspace.read("listing_pages")))
    records = to_records(rows, "document_link", *CAPTURE_ORDER)
    with_links = records.drop("path_to_s3").withColumnRenamed(
        "document_link", "path_to_s3"
    )
    staged_keys = distinct_keys(workspace.read("research_staging"), REPORT_KEY)
    new_records = get_first_captures(with_links).join(
        staged_keys, REPORT_KEY, "left_anti"
    )
    return workspace.staging.written_by(
        workspace.staging.upsert(new_records.select(*RECORD_SCHEMA))
    ).select(*RECORD_SCHEMA)
