"""Data quality audits for the captured pages and the daily load."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reportdock.functions.dates import utc_day
from reportdock.operators.documents import with_outcome
from reportdock.operators.grid import parse_captures, parse_pages
from reportdock.operators.joins import distinct_keys, present_in
from reportdock.operators.records import get_first_captures
from reportdock.operators.screening import (
    eligible,
    flag_before_stop,
    truncate_at_first_known,
)
from reportdock.plans import steps
from reportdock.schemas import LISTING_KEY, REPORT_KEY
from reportdock.settings import DEFAULT_SETTINGS, Settings
from reportdock.sources.folders import materialize
from reportdock.tasks import run_concurrently
from reportdock.workspace import Workspace


def page_validation(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Validate that each page loaded and shows the requested country.

    Pages for the wrong country are quarantined and their runs are written to `failed_runs`. Pages
    that failed to load are written to `pages_to_recapture`.
    """
    workspace = Workspace(spark, source, settings)
    result_cols = ["state", "row_count", "header_label", "header_value", "misfiltered"]
    pages = materialize(
        parse_pages(workspace.read("listing_pages")).select(
            *steps.PAGE_COLUMNS, *result_cols
        )
    )
    failed_runs = (
        pages.filter("misfiltered")
        .groupBy("run_id")
        .agg(F.count("*").alias("wrong_pages"))
    )
    unloaded_pages = pages.filter("state = 'unloaded'").select(*steps.PAGE_COLUMNS)
    run_concurrently(
        spark,
        lambda: steps.quarantine_pages(workspace, pages),
        lambda: workspace.publish("failed_runs", failed_runs),
        lambda: workspace.publish("pages_to_recapture", unloaded_pages),
    )
    return pages.select("page_id", *result_cols)


def search_window_check(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count each listing's rows inside and outside its expected search window."""
    workspace = Workspace(spark, source, settings)
    daily_counts = (
        parse_captures(workspace.read("listing_pages"))
        .groupBy(*LISTING_KEY, "listed_date")
        .agg(F.count("pos").alias("shown"), F.min("captured_at").alias("captured_at"))
    )
    # Each window partition has one row per date, regardless of listing size.
    window_to = utc_day(F.min("captured_at").over(Window.partitionBy(*LISTING_KEY)))
    conditions = {
        "rows_inside": "listed_date BETWEEN window_from AND window_to",
        "rows_before": "listed_date < window_from",
        "rows_after": "listed_date > window_to",
        "rows_undated": "listed_date IS NULL",
    }
    return (
        daily_counts.withColumn("window_to", window_to)
        .withColumn("window_from", F.date_sub("window_to", settings.search_days - 1))
        .groupBy(*LISTING_KEY, "window_from", "window_to")
        .agg(
            *(
                F.expr(f"sum(IF({cond}, shown, 0)) AS {name}")
                for name, cond in conditions.items()
            )
        )
    )


def pagination_audit(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find each listing's missing pages and count reports duplicated across pages."""
    workspace = Workspace(spark, source, settings)
    columns = [
        *LISTING_KEY,
        "page_no",
        "state",
        "last_linked_page",
        "opens_page",
        "versionid",
    ]
    captures = materialize(
        parse_captures(workspace.read("listing_pages")).select(*columns)
    )
    pages = captures.filter("opens_page")
    page_stats = pages.groupBy(*LISTING_KEY).agg(
        F.expr("count(*) AS captures"),
        F.expr("max(greatest(page_no, last_linked_page)) AS last_page"),
    )
    # The first gap is page 1 or follows a captured page, so the full range need not be generated.
    gap_candidates = (
        "stack(3, 1L, false, page_no + 0L, state <> 'unloaded', page_no + 1L, false)"
    )
    gaps = (
        pages.selectExpr(*LISTING_KEY, f"{gap_candidates} AS (number, present)")
        .filter("number >= 1")
        .groupBy(*LISTING_KEY, "number")
        .agg(F.expr("bool_or(present) AS present"))
        .groupBy(*LISTING_KEY)
        .agg(
            F.count_if("present").alias("found"),
            F.expr("min(IF(present, NULL, number)) AS gap"),
        )
    )
    duplicate_counts = (
        captures.filter("versionid IS NOT NULL")
        .groupBy(*LISTING_KEY, "versionid")
        .agg(F.expr("min(page_no) < max(page_no) AS slid"))
        .groupBy(*LISTING_KEY)
        .agg(F.count_if("slid").alias("slid"))
    )
    return (
        page_stats.join(gaps, LISTING_KEY)
        .join(duplicate_counts, LISTING_KEY, "left")
        .selectExpr(
            *LISTING_KEY,
            "captures",
            "last_page",
            "int(greatest(last_page, 0) - found) AS missing_pages",
            "int(IF(gap <= last_page, gap, NULL)) AS first_missing",
            "coalesce(slid, 0) AS repeated_reports",
        )
    )


def ingest_funnel(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the rows that pass each stage of the daily load, by capture day and country."""
    workspace = Workspace(spark, source, settings)
    captures = steps.parse_and_validate_pages(workspace).select(
        *steps.OBSERVATION_COLUMNS, "rejection"
    )
    captures = materialize(captures.withColumn("capture_day", utc_day("captured_at")))
    rows = truncate_at_first_known(
        eligible(captures), steps.read_pruned_reports(workspace, eligible(captures))
    )
    rows = materialize(
        with_outcome(rows, workspace.read("downloaded_files")).drop("file_id")
    )

    group_by = ["capture_day", "country"]
    listed_counts = captures.groupBy(*group_by).agg(
        F.expr("count(pos) AS listed"),
        F.expr("count_if(rejection IS NULL) AS eligible"),
    )
    candidate_counts = rows.groupBy(*group_by).agg(
        F.expr("count(*) AS before_stop"),
        F.expr("count_if(outcome = 'pdf') AS with_document"),
    )
    first_captures = get_first_captures(steps.filter_pdf_only(rows))
    added_counts = first_captures.groupBy(*group_by).agg(F.expr("count(*) AS added"))
    return (
        listed_counts.join(candidate_counts, group_by, "left")
        .join(added_counts, group_by, "left")
        .fillna(0)
    )


def stop_rule_gaps(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find new reports that the daily load skips because they are only listed after a loaded one.

    `staged` indicates whether the backfill can still recover them.
    """
    workspace = Workspace(spark, source, settings)
    rows = materialize(
        eligible(steps.parse_and_validate_pages(workspace)).select(
            *steps.OBSERVATION_COLUMNS
        )
    )
    loaded = steps.read_pruned_reports(workspace, rows)
    skipped = (
        flag_before_stop(rows, present_in(rows, loaded, REPORT_KEY))
        .groupBy(*REPORT_KEY)
        .agg(
            F.expr("count(*) AS sightings"),
            F.expr("min(captured_at) AS first_seen_at"),
            F.expr("bool_or(before_stop) AS reached"),
        )
        .filter("NOT reached")
        .drop("reached")
    )
    staged_keys = distinct_keys(workspace.read("research_staging"), REPORT_KEY)
    return (
        skipped.join(distinct_keys(loaded, REPORT_KEY), REPORT_KEY, "left_anti")
        .join(staged_keys.withColumn("staged", F.lit(True)), REPORT_KEY, "left")
        .fillna(False)
    )
