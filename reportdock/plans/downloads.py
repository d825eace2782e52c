"""Jobs that queue download requests and validate downloaded files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportdock.functions.links import build_document_url, extract_query_param
from reportdock.functions.names import file_title, pdf_name
from reportdock.operators.documents import (
    summarize_downloads,
    inspect_files,
    download_outcome,
    select_report_files,
)
from reportdock.operators.joins import absent_from, distinct_keys, join_lookup
from reportdock.settings import DEFAULT_SETTINGS, Settings
from reportdock.sources.folders import materialize
from reportdock.workspace import Workspace


def download_requests(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the URLs of staged reports that have no downloaded file to `request_queue`.

    `id_matches` is false when the version id in the link differs from the row's `versionid`.
    """
    workspace = Workspace(spark, source, settings)
    links = (
        workspace.read("research_staging").select("versionid", "path_to_s3").dropna()
    )
    pending_links = absent_from(
        links, select_report_files(workspace.read("downloaded_files")), ["versionid"]
    )
    requests = pending_links.distinct().select(
        "versionid",
        build_document_url(settings.portal_url, "path_to_s3").alias("url"),
        extract_query_param("path_to_s3", "versionId").alias("link_version"),
        extract_query_param("path_to_s3", "formatType").alias("link_format"),
        F.expr("link_version <=> string(versionid) AS id_matches"),
    )
    return workspace.publish("request_queue", requests)


def document_outcomes(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each staged report's download outcome: PDF, HTML, Office file or missing.

    Like all jobs, this scans a download directory if one is configured in `settings.folders`.
    """
    workspace = Workspace(spark, source, settings)
    staged_ids = distinct_keys(workspace.read("research_staging"), ["versionid"])
    return staged_ids.join(
        summarize_downloads(workspace.read("downloaded_files")), "versionid", "left"
    ).select(
        "versionid",
        download_outcome().alias("outcome"),
        F.zeroifnull("files").alias("files"),
        "first_arrived_at",
    )


def download_integrity(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Validate each downloaded file's name and content, and quarantine files that are not 'ok'."""
    workspace = Workspace(spark, source, settings)
    files = inspect_files(workspace.read("downloaded_files"))
    # Materialize so that content is read once, and retain it only for quarantined files.
    files = materialize(
        files.withColumn("content", F.expr("IF(verdict = 'ok', NULL, content)"))
    )
    workspace.publish("quarantine/bad_downloads", files.filter("verdict <> 'ok'"))
    return files.select("file_id", "extension", "size_bytes", "kind", "verdict")


def rename_titled_downloads(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Map each PDF named after a headline to its report's file name, if exactly one report matches."""
    workspace = Workspace(spark, source, settings)
    title_lookup = (
        workspace.read("research_staging")
        .select(pdf_name(file_title("headline")).alias("file_name"), "versionid")
        .groupBy("file_name")
        .agg(
            F.countDistinct("versionid").alias("candidates"),
            F.min("versionid").alias("least"),
        )
    )
    named_files = workspace.read("downloaded_files").filter("file_name <> '.pdf'")
    new_name = F.when(F.col("candidates") == 1, pdf_name(F.col("least")))
    matched_files = join_lookup(named_files, title_lookup, ["file_name"], "inner")
    return matched_files.select(
        "file_id", "file_name", "candidates", new_name.alias("new_name")
    )
