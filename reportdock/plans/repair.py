"""Repair broken archive paths and missing documents for loaded reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportdock.functions.links import build_document_url
from reportdock.functions.names import archive_path, pdf_name
from reportdock.functions.text import first_match
from reportdock.operators.documents import ARRIVAL_ORDER, fetch_documents
from reportdock.operators.joins import (
    flag_key_exists,
    join_lookup,
    present_in,
    fetch_files_by_id,
)
from reportdock.plans import steps
from reportdock.schemas import LINEAGE_SCHEMA, RECORD_SCHEMA, REPORT_KEY
from reportdock.settings import DEFAULT_SETTINGS, Settings
from reportdock.sources.folders import materialize
from reportdock.tasks import run_concurrently
from reportdock.workspace import Workspace


def archive_repair(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fix incorrect paths and find a replacement for each missing or empty document.

    Returns each archive path that has `wrong_rows` or no document, with the first applicable
    `action` and its `source`:

    - 'relink': the document exists at the expected path; the rows' paths are updated.
    - 'copy': it is stored under another company; it is listed in `objects_to_copy`.
    - 'restore': it is re-archived from its latest download, then the rows' paths are updated.
    - 'refetch': staging has a link to it; the link is written to `refetch_queue`.
    - 'lost': no source is available; it is listed in `lost_reports`.

    No rows are added or removed, and no documents are overwritten.
    """
    workspace = Workspace(spark, source, settings)
    broken_paths = materialize(_find_broken_paths(workspace))
    downloads = workspace.read("downloaded_files")
    unarchived = broken_paths.filter("NOT in_place AND misfiled IS NULL")
    download_keys = materialize(
        present_in(downloads, unarchived, ["file_name"]).select(*ARRIVAL_ORDER)
    )
    files = materialize(
        fetch_files_by_id(downloads, download_keys, "file_id", "arrived_at")
    )
    latest_downloads = (
        files.filter("length(content) > 0")
        .groupBy("file_name")
        .agg(F.max(F.struct(*ARRIVAL_ORDER)).alias("pdf"))
    )
    repair_plan = materialize(
        join_lookup(broken_paths, latest_downloads, ["file_name"]).selectExpr(
            "*",
            """CASE WHEN in_place THEN 'relink' WHEN misfiled IS NOT NULL THEN 'copy'
                    WHEN pdf IS NOT NULL THEN 'restore' WHEN link IS NOT NULL THEN 'refetch'
                    ELSE 'lost' END AS action""",
            """CASE action WHEN 'copy' THEN misfiled WHEN 'restore' THEN file_name
                           WHEN 'refetch' THEN link END AS source""",
            "IF(action = 'restore', pdf.file_id, NULL) AS file_id",
        )
    )

    def filter_by_action(*actions: str) -> DataFrame:
        return repair_plan.filter(F.col("action").isin(*actions))

    url = build_document_url(settings.portal_url, "source").alias("url")
    run_concurrently(
        spark,
        lambda: steps.store_documents(
            workspace, fetch_documents(filter_by_action("restore"), files)
        ),
        lambda: workspace.publish(
            "objects_to_copy", filter_by_action("copy").select("source", "object_key")
        ),
        lambda: workspace.publish(
            "refetch_queue", filter_by_action("refetch").select("object_key", url)
        ),
        lambda: workspace.publish(
            "lost_reports", filter_by_action("lost").select(*REPORT_KEY, "object_key")
        ),
    )
    _update_report_paths(
        workspace, filter_by_action("relink", "restore").filter("wrong_rows > 0")
    )
    return repair_plan.select("object_key", "wrong_rows", "action", "source", "file_id")


def _find_broken_paths(workspace: Workspace) -> DataFrame:
    """Return the paths to repair, with their latest `misfiled` object and minimum staged `link`."""
    objects = workspace.read("archive_objects").filter("size_bytes > 0")
    broken_paths = (
        workspace.read("broker_research")
        .filter("snowflake_companyid IS NOT NULL")
        .groupBy(archive_path().alias("object_key"), *REPORT_KEY)
        .agg(
            F.count_if(~archive_path().eqNullSafe(F.col("path_to_s3"))).alias(
                "wrong_rows"
            )
        )
        .join(
            objects.selectExpr("object_key", "true AS in_place"), "object_key", "left"
        )
        .fillna(False)
        .filter("wrong_rows > 0 OR NOT in_place")
        .withColumn("file_name", pdf_name(F.col("versionid")))
    )
    latest_objects = objects.groupBy(
        first_match("object_key", r"(?s)\A(.*)/[^/]*/[^/]*\z").alias("country"),
        F.substring_index("object_key", "/", -1).alias("file_name"),
    ).agg(F.expr("max(struct(last_modified, object_key)).object_key AS misfiled"))
    staging = workspace.read("research_staging")
    links = staging.groupBy(*REPORT_KEY).agg(F.min("path_to_s3").alias("link"))
    return join_lookup(
        join_lookup(broken_paths, latest_objects, ["country", "file_name"]),
        links,
        REPORT_KEY,
    )


def _update_report_paths(workspace: Workspace, paths: DataFrame) -> None:
    """Correct `path_to_s3` on the report rows that belong to the given archive paths.

    An upsert replaces all rows for a key, so other companies' rows are written back unchanged.
    """
    rows = present_in(workspace.reports.read(), paths, REPORT_KEY)
    rows = flag_key_exists(
        rows.withColumn("object_key", archive_path()), paths, ["object_key"], "due"
    )
    corrected = rows.withColumn("path_to_s3", F.expr("IF(due, object_key, path_to_s3)"))
    workspace.reports.upsert(corrected.select(*RECORD_SCHEMA, *LINEAGE_SCHEMA))
