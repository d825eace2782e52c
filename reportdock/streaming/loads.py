"""Streaming jobs that load reports, queue missing reports and archive documents."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportdock.functions.names import archive_path
from reportdock.operators.backlog import get_backlog_rows
from reportdock.operators.documents import (
    ARRIVAL_ORDER,
    fetch_documents,
    select_report_files,
    with_outcome,
)
from reportdock.operators.joins import (
    flag_key_exists,
    in_range_of,
    join_lookup,
    present_in,
)
from reportdock.operators.ordering import last_per_key
from reportdock.operators.records import get_first_captures
from reportdock.plans import steps
from reportdock.plans.batches import load_batch_files
from reportdock.schemas import COMPANY_KEY, RECORD_SCHEMA, REPORT_KEY
from reportdock.settings import DEFAULT_SETTINGS, Settings
from reportdock.sources.folders import materialize
from reportdock.streaming.runner import process_available_batches
from reportdock.tasks import run_concurrently
from reportdock.workspace import Workspace

_LISTING_STREAM_NAME = "listing_stream"
_QUEUE_SCHEMA = {
    "country": "string",
    "snowflake_companyid": "bigint",
    "versionid": "bigint",
    "object_key": "string",
}
_MANIFEST_SCHEMA = {
    "object_key": "string",
    "versionid": "bigint",
    "arrived_at": "timestamp",
    "file_id": "bigint",
    "size_bytes": "bigint",
    "sha256": "string",
    "copies": "bigint",
}


def stream_listing_ingest(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Archive and load new reports as their listing pages arrive.

    Pages can arrive out of order, so listings are never truncated. Each report keeps its earliest
    capture: a late-arriving page only replaces rows that this stream loaded from a later capture.
    Returns the rows added by the stream, with their page IDs.
    """
    workspace = Workspace(spark, source, settings)
    stream_capture_expr = (
        f"IF(origin = '{_LISTING_STREAM_NAME}', struct(source_at, source_id), NULL)"
    )

    def load_reports(captures_df: DataFrame, label: str) -> None:
        records_df = steps.extract_eligible_records(captures_df)
        existing_df = (
            present_in(
                steps.read_pruned_reports(workspace, records_df), records_df, REPORT_KEY
            )
            .groupBy(*REPORT_KEY)
            .agg(F.expr(f"max({stream_capture_expr}) AS streamed"))
            .withColumn("held", F.lit(True))
        )
        incoming_df = with_outcome(
            get_first_captures(records_df),
            workspace.read("downloaded_files"),
            records_df,
        )
        candidates_df = join_lookup(
            steps.filter_pdf_only(incoming_df), existing_df, REPORT_KEY
        )
        upserts_df = materialize(
            candidates_df.filter("held IS NULL OR (captured_at, page_id) < streamed")
        )
        steps.archive_pdfs(workspace, upserts_df)
        workspace.reports.upsert(
            steps.listing_to_report_rows(upserts_df, _LISTING_STREAM_NAME), label
        )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        captures_df = materialize(steps.parse_and_validate_pages(workspace, batch_df))
        quarantine_actions = steps.build_quarantine_actions(
            workspace, captures_df, label
        )
        run_concurrently(
            spark, lambda: load_reports(captures_df, label), *quarantine_actions
        )

    pages_stream = workspace.stream("listing_pages")
    process_available_batches(
        workspace,
        "listing_ingest",
        pages_stream,
        process_batch,
        [workspace.reports, workspace.archive],
    )
    added_df = workspace.reports.read().filter(F.col("origin") == _LISTING_STREAM_NAME)
    return added_df.selectExpr(*RECORD_SCHEMA, "source_id AS page_id")


def stream_batch_upsert(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert batch files as they arrive; a late-arriving older file never overwrites a newer one.

    Returns the report rows loaded from batch files. `replaced` flags keys that already existed in
    the source report table.
    """
    workspace = Workspace(spark, source, settings)
    process_batch = partial(load_batch_files, workspace)
    process_available_batches(
        workspace,
        "batch_upsert",
        workspace.stream("batch_files"),
        process_batch,
        [workspace.reports],
    )
    loaded_df = workspace.reports.read().filter("origin = 'batch_file'")
    records_df = loaded_df.selectExpr(*RECORD_SCHEMA, "source_id AS batch_id")
    return flag_key_exists(records_df, workspace.reports.seed(), REPORT_KEY, "replaced")


def stream_backlog(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add newly staged, missing reports to `backlog_queue` without duplicates; return the queue."""
    workspace = Workspace(spark, source, settings)
    queue = workspace.table("backlog_queue", _QUEUE_SCHEMA)
    key_columns = [*COMPANY_KEY, "versionid"]

    def process_batch(staged_df: DataFrame, label: str) -> None:
        range_filter = in_range_of(staged_df, "versionid")
        loaded_df = workspace.read("broker_research").filter(range_filter)
        missing_df = get_backlog_rows(
            staged_df, loaded_df, steps.read_company_universe(workspace), settings
        ).select(*key_columns)
        new_df = missing_df.distinct().join(
            queue.read().filter(range_filter), key_columns, "left_anti"
        )
        queue.upsert(new_df.withColumn("object_key", archive_path()), label)

    staging_stream = workspace.stream("research_staging").select(
        *key_columns, "contributor", "date_published"
    )
    process_available_batches(
        workspace, "backlog", staging_stream, process_batch, [queue]
    )
    return queue.read().select(*_QUEUE_SCHEMA)


def stream_archive_documents(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Archive the PDFs of staged reports as they are downloaded, keeping the latest copy of each.

    Returns the stream's manifest, with each object's source file and the number of copies received.
    """
    workspace = Workspace(spark, source, settings)
    manifest = workspace.table(
        "stream_manifest", _MANIFEST_SCHEMA, ["object_key", "versionid"]
    )

    def process_batch(files_df: DataFrame, label: str) -> None:
        pdfs_df = (
            select_report_files(files_df)
            .filter("extension = 'pdf'")
            .select("versionid", *ARRIVAL_ORDER)
        )
        latest_pdfs_df = last_per_key(
            pdfs_df, ["versionid"], ARRIVAL_ORDER, F.count("*").alias("copies")
        )
        range_filter = in_range_of(pdfs_df, "versionid")
        targets_df = steps.get_archive_targets(
            workspace.read("research_staging").filter(range_filter)
        )
        incoming_df = join_lookup(targets_df, latest_pdfs_df, ["versionid"], "inner")
        existing_df = present_in(
            manifest.read().filter(range_filter), pdfs_df, ["versionid"]
        ).drop("edition")

        candidates_df = incoming_df.unionByName(existing_df, allowMissingColumns=True)
        total_copies = F.sum("copies").alias("total")
        latest_df = last_per_key(
            candidates_df, ["object_key"], ARRIVAL_ORDER, total_copies
        )
        latest_df = materialize(
            latest_df.drop("copies").withColumnRenamed("total", "copies")
        )
        # Only entries already in the manifest have a checksum.
        new_df = latest_df.filter("sha256 IS NULL").drop("size_bytes", "sha256")
        documents_df = fetch_documents(
            new_df.withColumn("pdf", F.struct(*ARRIVAL_ORDER)), files_df
        )
        archived_df = workspace.archive.written_by(
            steps.store_documents(workspace, documents_df)
        )
        new_entries_df = new_df.join(archived_df, "object_key").select(
            *_MANIFEST_SCHEMA
        )
        manifest.upsert(
            new_entries_df.unionByName(latest_df.filter("sha256 IS NOT NULL")), label
        )

    downloads_stream = workspace.stream("downloaded_files")
    process_available_batches(
        workspace,
        "archive_documents",
        downloads_stream,
        process_batch,
        [manifest, workspace.archive],
    )
    return manifest.read().select(
        "object_key", "file_id", "size_bytes", "sha256", "copies"
    )
