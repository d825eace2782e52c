"""Pipeline steps shared by batch and streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportdock.functions.names import archive_path
from reportdock.operators.backlog import get_backlog_rows
from reportdock.operators.documents import fetch_documents, with_outcome
from reportdock.operators.grid import parse_captures, to_records
from reportdock.operators.joins import absent_from, in_range_of
from reportdock.operators.records import get_first_captures
from reportdock.operators.screening import (
    eligible,
    add_rejection_reason,
    truncate_at_first_known,
)
from reportdock.operators.universe import get_listed_companies
from reportdock.schemas import RECORD_SCHEMA, REPORT_KEY
from reportdock.sources.editions import Edition
from reportdock.sources.folders import materialize
from reportdock.sources.objects import put_objects
from reportdock.sources.page_html import CELL_COLUMNS
from reportdock.sources.stored_table import StoredTable
from reportdock.workspace import Workspace

# A row's report key, listing position and capture time: all that listing truncation needs.
OBSERVATION_COLUMNS = [
    "run_id",
    "country",
    "page_no",
    "page_id",
    "pos",
    "captured_at",
    "versionid",
]
PAGE_COLUMNS = ["page_id", "run_id", "country", "page_no", "captured_at"]


def read_company_universe(workspace: Workspace) -> DataFrame:
    """Read the companies and their listing countries."""
    return get_listed_companies(
        workspace.read("company_mapping"), workspace.read("companyinfo")
    )


def get_abandoned_reports_table(workspace: Workspace) -> StoredTable:
    """Return the table of reports the backfill no longer retries. Delete a key to retry it."""
    schema = {"country": "string", "versionid": "bigint", "outcome": "string"}
    return workspace.table("backfill_exclusions", schema, REPORT_KEY)


def get_backlog(workspace: Workspace) -> DataFrame:
    """Return the staged rows that are missing from the report table."""
    staging = workspace.read("research_staging")
    loaded = workspace.read("broker_research")
    return get_backlog_rows(
        staging, loaded, read_company_universe(workspace), workspace.settings
    )


def get_retryable_backlog(workspace: Workspace) -> DataFrame:
    """Return the backlog, excluding abandoned reports."""
    exclusions = get_abandoned_reports_table(workspace)
    if not exclusions.editions.complete():
        return get_backlog(workspace)
    return absent_from(get_backlog(workspace), exclusions.read(), REPORT_KEY)


def parse_and_validate_pages(
    workspace: Workspace, pages: DataFrame | None = None
) -> DataFrame:
    """Parse `pages` (all listing pages by default) and add each row's `rejection` reason."""
    captures = parse_captures(
        workspace.read("listing_pages") if pages is None else pages
    )
    rows = captures.drop("state", "row_count", "last_linked_page")
    return add_rejection_reason(
        rows, read_company_universe(workspace), workspace.settings.excluded_contributor
    )


def extract_eligible_records(captures: DataFrame) -> DataFrame:
    """Convert eligible rows to records, keeping the `OBSERVATION_COLUMNS`."""
    return to_records(
        eligible(captures),
        *(name for name in OBSERVATION_COLUMNS if name not in RECORD_SCHEMA),
    )


def read_pruned_reports(workspace: Workspace, rows: DataFrame) -> DataFrame:
    """Read the report table, pruned to the `versionid` range of the materialized `rows`."""
    return workspace.reports.read().filter(in_range_of(rows, "versionid"))


def find_new_reports(
    workspace: Workspace, rows: DataFrame, pending: DataFrame | None = None
) -> DataFrame:
    """Return the first capture of each report not yet loaded, with its download `outcome`.

    `rows` must be materialized eligible rows. Each listing is truncated at its first known report,
    ignoring reports added by the daily load; otherwise earlier pages would cause a late-arriving
    page to be skipped. `pending` rows, which passed an earlier truncation, are re-evaluated.
    """

    def union_pending(df: DataFrame) -> DataFrame:
        return df if pending is None else df.unionByName(pending)

    loaded = read_pruned_reports(workspace, union_pending(rows))
    from_daily_load = F.expr("(origin IN ('listing', 'backfill')) IS TRUE")
    candidates = truncate_at_first_known(rows, loaded.filter(~from_daily_load))
    new_reports = absent_from(
        get_first_captures(union_pending(candidates)), loaded, REPORT_KEY
    )
    return with_outcome(
        new_reports, workspace.read("downloaded_files"), union_pending(rows)
    )


def filter_pdf_only(rows: DataFrame) -> DataFrame:
    """Keep the listing rows that can be loaded: those with a PDF download and no HTML download."""
    return rows.filter("outcome = 'pdf'")


def count_reports_by_run(
    workspace: Workspace, to_load: DataFrame | None = None
) -> DataFrame:
    """Count the `reports` from each run's listings, whether already loaded or in `to_load`."""
    if to_load is None:
        rows = materialize(
            eligible(parse_and_validate_pages(workspace)).select(*OBSERVATION_COLUMNS)
        )
        to_load = filter_pdf_only(find_new_reports(workspace, rows))
    loaded = workspace.reports.read().filter("origin = 'listing'")
    run_ids = to_load.select("run_id").union(loaded.select("run_id"))
    return run_ids.groupBy("run_id").agg(F.expr("count(*) AS reports"))


def listing_to_report_rows(records: DataFrame, origin: str = "listing") -> DataFrame:
    """Map listing records to the report table schema."""
    lineage = ["run_id", "page_id AS source_id", "captured_at AS source_at"]
    return records.selectExpr(*RECORD_SCHEMA, f"'{origin}' AS origin", *lineage)


def batch_to_report_rows(records: DataFrame) -> DataFrame:
    """Map batch file records to the report table schema."""
    lineage = ["run_id", "batch_id AS source_id", "written_at AS source_at"]
    return records.selectExpr(*RECORD_SCHEMA, "'batch_file' AS origin", *lineage)


def backlog_to_report_rows(records: DataFrame) -> DataFrame:
    """Map staged records to the report table schema, setting `path_to_s3` to the archive path."""
    archived = records.withColumn("path_to_s3", archive_path())
    return archived.selectExpr(*RECORD_SCHEMA, "'backfill' AS origin")


def get_archive_targets(records: DataFrame) -> DataFrame:
    """Return the records' distinct archive paths as `object_key`, each with its `versionid`."""
    with_company_id = records.filter("snowflake_companyid IS NOT NULL")
    return with_company_id.select(
        archive_path().alias("object_key"), "versionid"
    ).distinct()


def archive_pdfs(workspace: Workspace, records: DataFrame) -> Edition:
    """Store the PDF referenced by each materialized record's `pdf` column at its archive path."""
    targets = records.withColumn("object_key", archive_path())
    return store_documents(
        workspace, fetch_documents(targets, workspace.read("downloaded_files"))
    )


def archive_latest_pdfs(workspace: Workspace, records: DataFrame) -> Edition:
    """Look up each record's latest PDF and, if found, store it at the record's archive path."""
    downloads = workspace.read("downloaded_files")
    targets = materialize(
        with_outcome(get_archive_targets(records), downloads).filter("has_pdf")
    )
    return store_documents(workspace, fetch_documents(targets, downloads))


def store_documents(
    workspace: Workspace, documents: DataFrame, overwrite: bool = True
) -> Edition:
    """Write documents to the object store, if configured, then upsert into the archive table."""
    if workspace.settings.object_store:
        documents = materialize(documents)
        put_objects(documents, workspace.settings.object_store, overwrite)
    return workspace.archive.upsert(documents)


def quarantine_pages(
    workspace: Workspace, pages: DataFrame, label: str = ""
) -> DataFrame:
    """Quarantine pages whose country does not match the search filter."""
    misfiltered = pages.filter("misfiltered").select(
        *PAGE_COLUMNS, "header_label", "header_value"
    )
    return workspace.publish("quarantine/misfiltered_pages", misfiltered, label)


def quarantine_rows(
    workspace: Workspace, rows: DataFrame, label: str = ""
) -> DataFrame:
    """Quarantine result rows that are missing a cell or an ID."""
    incomplete = rows.filter("pos IS NOT NULL AND NOT complete").select(
        *PAGE_COLUMNS, "pos", *CELL_COLUMNS
    )
    return workspace.publish("quarantine/incomplete_rows", incomplete, label)


def build_quarantine_actions(
    workspace: Workspace, captures: DataFrame, label: str = ""
) -> list[Callable]:
    """Return callables that quarantine invalid pages and rows from materialized captures.

    Pass them to `run_concurrently` alongside the main task.
    """
    return [
        lambda: quarantine_pages(workspace, captures.filter("opens_page"), label),
        lambda: quarantine_rows(workspace, captures, label),
    ]
