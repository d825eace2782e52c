"""Daily load: ingest newly listed reports, then backfill missing ones with the remaining quota."""

import html
import json
import time
from collections import Counter
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportdock.operators.backlog import (
    BACKLOG_KEY,
    get_queue_head,
    compute_unused_quota,
)
from reportdock.operators.documents import with_outcome
from reportdock.operators.joins import absent_from, present_in, fetch_files_by_id
from reportdock.plans import steps
from reportdock.plans.runs import COMPLETED_SUBJECT, ERROR_SUBJECT, subject_tags
from reportdock.schemas import LISTING_KEY, RECORD_SCHEMA, REPORT_KEY
from reportdock.settings import DEFAULT_SETTINGS, Settings
from reportdock.sources.folders import materialize
from reportdock.sources.ledger import ClaimLog
from reportdock.sources.stored_table import StoredTable
from reportdock.tasks import run_concurrently
from reportdock.workspace import Workspace

_SKIPPED_SCHEMA = RECORD_SCHEMA | {
    "run_id": "bigint",
    "page_no": "int",
    "page_id": "bigint",
    "pos": "int",
    "captured_at": "timestamp",
    "outcome": "string",
}


def daily_run(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load newly listed reports, backfill missing ones with unused quota, and send a notification.

    Each call claims all unprocessed pages and finished runs, including late-arriving ones, so every
    quota is consumed exactly once. Documents are archived first, then the rows from both phases are
    committed atomically. If the job fails before the commit, a retry starts over with the same
    result; if it fails after the commit, a retry only needs to send the notification.

    Returns the full report table, with `origin` set to 'listing', 'backfill' or 'kept'.
    """
    workspace = Workspace(spark, source, settings)
    start_time = time.monotonic()
    try:
        ledger = _ledger(workspace)
        _report_outcome(workspace, ledger, start_time)
        pages = workspace.read("listing_pages").selectExpr(
            "'page' AS kind", "page_id AS id"
        )
        finished_runs = workspace.read("scrape_runs").filter("finished_at IS NOT NULL")
        pending = materialize(
            ledger.pending(pages.union(finished_runs.selectExpr("'run'", "run_id")))
        )
        if not ledger.last or not pending.isEmpty():
            _load_both_phases(workspace, ledger, pending)
            ledger = _ledger(workspace)
            _report_outcome(workspace, ledger, start_time)
    except Exception as error:
        _send_notification(workspace, ERROR_SUBJECT, f"The daily load failed: {error}")
        raise
    origin_expr = f"IF(edition = {ledger.last.number}, origin, 'kept') AS origin"
    return workspace.reports.read().selectExpr(*RECORD_SCHEMA, origin_expr)


def daily_listing_ingest(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the reports that precede the first already loaded report in each captured listing.

    Only eligible rows with a downloaded PDF are loaded. Incorrectly filtered pages and incomplete
    rows are quarantined. Reports without a usable document remain in `skipped_reports` until they
    are loaded. Returns the new records with the `run_id` that found each.
    """
    workspace = Workspace(spark, source, settings)
    new_records = _extract_new_records(workspace, workspace.read("listing_pages"))
    listed = steps.filter_pdf_only(new_records)
    _commit(workspace, new_records, listed, steps.listing_to_report_rows(listed))
    return listed.select(*RECORD_SCHEMA, "run_id")


def skipped_reports(workspace: Workspace) -> StoredTable:
    """Return the table of listed reports with no PDF and their `outcome`. Every load retries them."""
    return workspace.table("skipped_reports", _SKIPPED_SCHEMA, REPORT_KEY)


def _ledger(workspace: Workspace) -> ClaimLog:
    return workspace.ledger(
        "daily_load", {"kind": "string", "id": "bigint"}, workspace.reports.editions
    )


def _extract_new_records(workspace: Workspace, pages: DataFrame) -> DataFrame:
    """Return new records with their download outcome, and quarantine invalid pages and rows."""
    captures = materialize(steps.parse_and_validate_pages(workspace, pages))
    to_retry = skipped_reports(workspace).read().drop("outcome", "edition")
    new_records, *_ = run_concurrently(
        workspace.spark,
        lambda: materialize(
            steps.find_new_reports(
                workspace, steps.extract_eligible_records(captures), to_retry
            )
        ),
        *steps.build_quarantine_actions(workspace, captures),
    )
    return new_records


def _select_pages_to_read(workspace: Workspace, pending: DataFrame) -> DataFrame:
    """Return all pages of listings with a pending page, as any may hold the first loaded report."""
    pages = workspace.read("listing_pages")
    pending_pages = pages.join(
        _get_claimed_ids(pending, "page"), "page_id", "left_semi"
    )
    page_keys = materialize(
        present_in(pages, pending_pages, LISTING_KEY).select("page_id", "captured_at")
    )
    return fetch_files_by_id(pages, page_keys, "page_id", "captured_at")


def _load_both_phases(
    workspace: Workspace, ledger: ClaimLog, pending: DataFrame
) -> None:
    new_records, backlog, label = run_concurrently(
        workspace.spark,
        lambda: _extract_new_records(
            workspace, _select_pages_to_read(workspace, pending)
        ),
        lambda: materialize(steps.get_retryable_backlog(workspace)),
        partial(ledger.claim, pending),
    )
    listed = steps.filter_pdf_only(new_records)
    used_quota = steps.count_reports_by_run(workspace, listed)
    unused_quota = compute_unused_quota(
        _read_claimed_runs(workspace, pending),
        used_quota,
        workspace.settings.quota_jitter,
    )
    backfill_quota = unused_quota.agg(F.sum("remainder")).first()[0] or 0
    attempts = get_queue_head(absent_from(backlog, listed, BACKLOG_KEY), backfill_quota)
    attempts = with_outcome(attempts, workspace.read("downloaded_files"), attempts)
    backfilled = materialize(attempts.filter("has_pdf"))

    listing_only = steps.listing_to_report_rows(listed).join(
        backfilled, REPORT_KEY, "left_anti"
    )
    rows = listing_only.unionByName(
        steps.backlog_to_report_rows(backfilled), allowMissingColumns=True
    )
    _commit(
        workspace,
        new_records,
        listed.unionByName(backfilled, allowMissingColumns=True),
        rows,
        label,
    )


def _commit(
    workspace: Workspace,
    new_records: DataFrame,
    pdf_records: DataFrame,
    rows: DataFrame,
    label: str = "",
) -> None:
    """Archive the PDFs in one pass and record skipped reports before upserting the rows."""
    skipped_table = skipped_reports(workspace)
    prior_skipped = skipped_table.read() if skipped_table.editions.complete() else None
    still_skipped = new_records.filter("outcome <> 'pdf'").join(
        rows, REPORT_KEY, "left_anti"
    )
    run_concurrently(
        workspace.spark,
        lambda: steps.archive_pdfs(workspace, pdf_records),
        lambda: skipped_table.upsert(still_skipped.select(*_SKIPPED_SCHEMA)),
    )
    workspace.reports.upsert(rows, label)
    if prior_skipped is not None:
        skipped_table.delete(
            present_in(
                prior_skipped,
                steps.read_pruned_reports(workspace, prior_skipped),
                REPORT_KEY,
            )
        )
    for table in (skipped_table, workspace.archive, workspace.reports):
        table.merge_changes()


def _get_claimed_ids(claims: DataFrame, kind: str) -> DataFrame:
    return claims.filter(F.col("kind") == kind).selectExpr(f"id AS {kind}_id")


def _read_claimed_runs(workspace: Workspace, claims: DataFrame) -> DataFrame:
    return workspace.read("scrape_runs").join(
        _get_claimed_ids(claims, "run"), "run_id", "left_semi"
    )


def _report_outcome(workspace: Workspace, ledger: ClaimLog, start_time: float) -> None:
    """Publish the counts and notification for the last load, unless already published."""
    last_load = ledger.last
    if not last_load or workspace.output("outbox").labelled(last_load.label):
        return
    runs = _read_claimed_runs(
        workspace, ledger.claims.read().filter(F.col("pass_no") == ledger.passes)
    )
    country_counts, tags = run_concurrently(
        workspace.spark,
        workspace.reports.written_by(last_load)
        .groupBy("origin", "country")
        .count()
        .collect,
        partial(subject_tags, runs),
    )
    counts = {"listing": Counter(), "backfill": Counter()}
    for origin, country, report_count in sorted(country_counts):
        counts[origin][country] = report_count
    listed = counts["listing"].total()
    backfilled = counts["backfill"].total()
    summary = {
        "countries": counts["listing"],
        "backfill": backfilled,
        "total": listed + backfilled,
    }
    workspace.output("daily_counts").publish_text(
        "counts.json", json.dumps(summary), last_load.label
    )

    minutes, seconds = divmod(round(time.monotonic() - start_time), 60)
    message = (
        f"Loaded {listed + backfilled} reports: {listed} newly listed, {backfilled} missing. "
        f"It took {minutes} minutes and {seconds} seconds."
    )
    _send_notification(workspace, COMPLETED_SUBJECT + tags, message, last_load.label)


def _send_notification(
    workspace: Workspace, subject: str, message: str, label: str = ""
) -> None:
    body = f"<html><body><p>{html.escape(message)}</p></body></html>"
    payload = json.dumps(
        {"to": workspace.settings.notify, "subject": subject, "body": body}
    )
    workspace.output("outbox").publish_text("notice.json", payload, label)
