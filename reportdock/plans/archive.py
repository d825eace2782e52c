"""Jobs that populate the document archive and reconcile it with the report table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportdock.functions.text import first_match
from reportdock.operators.bundles import unpack_pdfs
from reportdock.operators.documents import (
    to_archive_rows,
    fetch_documents,
    summarize_downloads,
)
from reportdock.operators.joins import join_to_files, join_lookup
from reportdock.operators.ordering import last_per_key
from reportdock.plans import steps
from reportdock.schemas import TABLE_SCHEMAS
from reportdock.settings import DEFAULT_SETTINGS, Settings
from reportdock.sources.folders import materialize
from reportdock.tasks import run_concurrently
from reportdock.workspace import Workspace


def archive_documents(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Archive the latest PDF of every loaded report and write a manifest to `archive_manifest`."""
    workspace = Workspace(spark, source, settings)
    archived = workspace.archive.written_by(
        steps.archive_latest_pdfs(workspace, workspace.read("broker_research"))
    )
    manifest = archived.selectExpr(
        "object_key", "source_id AS file_id", "size_bytes", "sha256"
    )
    return workspace.publish("archive_manifest", manifest)


def export_report_objects(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Archive the loaded reports' PDFs as individual files, for consumers that open them by path.

    Files are written to `settings.object_store`, defaulting to `objects` in the workspace. Returns
    the number of objects and bytes written per country.
    """
    folder = Workspace(spark, source, settings).folder
    object_store = settings.object_store or f"{folder}/objects"
    manifest = archive_documents(
        spark, source, replace(settings, workspace=folder, object_store=object_store)
    )
    country = F.regexp_replace("object_key", r"/[^/]*/[^/]*\z", "").alias("country")
    return manifest.groupBy(country).agg(
        F.count("*").alias("objects"), F.sum("size_bytes").alias("total_bytes")
    )


def archive_if_absent(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Archive the earliest PDF of each staged report, without overwriting existing objects.

    Returns the updated archive listing, with new objects flagged as `added`.
    """
    workspace = Workspace(spark, source, settings)
    downloads = workspace.read("downloaded_files")
    targets = steps.get_archive_targets(workspace.read("research_staging"))
    oldest_pdfs = (
        summarize_downloads(downloads)
        .selectExpr("versionid", "oldest_pdf AS pdf")
        .dropna()
    )
    candidates = join_lookup(targets, oldest_pdfs, ["versionid"], "inner")
    unarchived = materialize(
        candidates.join(workspace.read("archive_objects"), "object_key", "left_anti")
    )
    documents = fetch_documents(unarchived, downloads)
    added_expr = f"edition = {steps.store_documents(workspace, documents, overwrite=False).number} AS added"
    return workspace.archive.read().selectExpr(
        *TABLE_SCHEMAS["archive_objects"], added_expr
    )


def bundle_archive(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extract the ZIP downloads and archive each PDF under its bundle's country and company.

    For duplicate object keys, the last member of the latest bundle is kept. Corrupt bundles are
    quarantined. `replaces` flags documents that overwrote an existing object.
    """
    workspace = Workspace(spark, source, settings)
    existing_objects = workspace.read("archive_objects").selectExpr(
        "object_key", "true AS replaces"
    )
    members = materialize(unpack_pdfs(workspace.read("zip_bundles")))
    member_key = ["bundle_id", "member_no"]
    candidates = members.select("object_key", "downloaded_at", *member_key).dropna()
    latest_members = last_per_key(
        candidates, ["object_key"], ["downloaded_at", *member_key]
    )
    corrupt = (
        members.filter("NOT readable")
        .select(*TABLE_SCHEMAS["zip_bundles"])
        .drop("content")
    )

    def archive_members() -> DataFrame:
        selected = join_to_files(
            members, latest_members.select(*member_key), member_key
        )
        documents = to_archive_rows(selected, "bundle_id", "downloaded_at")
        return workspace.archive.written_by(steps.store_documents(workspace, documents))

    archived, _ = run_concurrently(
        spark,
        archive_members,
        lambda: workspace.publish("quarantine/bad_bundles", corrupt),
    )
    manifest = archived.selectExpr(
        "object_key", "source_id AS bundle_id", "size_bytes", "sha256"
    )
    return manifest.join(existing_objects, "object_key", "left").fillna(False)


def archive_reconciliation(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find missing or empty report documents, and orphan objects that no report references."""
    workspace = Workspace(spark, source, settings)
    reference_counts = (
        workspace.read("broker_research")
        .filter("path_to_s3 IS NOT NULL")
        .groupBy(F.col("path_to_s3").alias("object_key"))
        .count()
    )
    problem_expr = (
        "CASE WHEN count IS NULL THEN 'orphan_object' WHEN size_bytes IS NULL THEN 'missing_object'"
        " WHEN size_bytes = 0 THEN 'empty_object' END AS problem"
    )
    return (
        reference_counts.join(workspace.read("archive_objects"), "object_key", "full")
        .selectExpr(
            "object_key",
            problem_expr,
            "coalesce(count, 0) AS report_rows",
            "size_bytes",
        )
        .filter("problem IS NOT NULL")
    )


def archive_storage_rollup(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Roll up the archive's object count and size per company, per country and overall.

    Objects whose key is not a valid archive path are grouped under 'irregular'.
    """
    workspace = Workspace(spark, source, settings)
    company_id = first_match(
        "object_key", r"\A[^/]+/(-1|[0-9]{1,18})/[^/]+\.pdf\z"
    ).cast("bigint")
    aggregates = [
        F.sum("objects").alias("objects"),
        F.sum("total_bytes").alias("total_bytes"),
        F.max("last_modified").alias("last_modified"),
    ]
    company_totals = (
        workspace.read("archive_objects")
        .withColumns(
            {
                "company": company_id,
                "objects": F.lit(1),
                "total_bytes": F.col("size_bytes"),
            }
        )
        .withColumn(
            "country",
            F.expr("nvl2(company, substring_index(object_key, '/', 1), NULL)"),
        )
        .groupBy("country", "company")
        .agg(*aggregates)
    )
    levels_expr = """stack(3,
        nvl2(company, 'company', NULL), country, company,
        nvl2(company, 'country', 'irregular'), country, NULL,
        'all', NULL, NULL
    ) AS (level, level_country, snowflake_companyid)"""
    return (
        company_totals.selectExpr("*", levels_expr)
        .filter("level IS NOT NULL")
        .groupBy(
            "level", F.col("level_country").alias("country"), "snowflake_companyid"
        )
        .agg(*aggregates)
    )
