"""Jobs that backfill missing reports, newest first, within a quota."""

from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportdock.functions.dates import utc_day
from reportdock.operators.backlog import (
    BACKLOG_ENTRY_COLUMNS,
    backlog_queue,
    daily_quota,
    get_queue_head,
    queue_order,
    allocate_queue_to_runs,
    compute_unused_quota,
    fetch_full_rows,
    within_quota_cutoff,
)
from reportdock.operators.documents import with_outcome
from reportdock.operators.ordering import add_running_totals
from reportdock.operators.records import deduplicate_records
from reportdock.plans import steps
from reportdock.schemas import RECORD_SCHEMA, REPORT_KEY
from reportdock.settings import MAX_ATTEMPTS, DEFAULT_SETTINGS, Settings
from reportdock.sources.csv_files import batch_file_writer
from reportdock.sources.folders import materialize
from reportdock.sources.objects import put_objects
from reportdock.tasks import run_concurrently
from reportdock.workspace import Workspace

# A backfill's commit label consists of this prefix, the day and that day's cumulative attempt count.
_LABEL_PREFIX = "backfill-"
# When draining, the batch size per pass is the initial queue length divided by this.
_DRAIN_PARTS = 3
# Longer work lists are split across multiple files.
_SLOTS_PER_FILE = 10_000


def missing_report_backfill(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load missing reports up to the total quota of the latest day's runs.

    Attempts without a PDF also consume quota and are written to `failed_attempts`. The loaded
    records are also written as a batch file to `backfill_batches`, and returned. A rerun on the
    same day uses only the remaining quota.
    """
    workspace = Workspace(spark, source, settings)
    day, quota = _get_latest_daily_quota(workspace)
    prefix = f"{_LABEL_PREFIX}{day}-"
    labels = [edition.label for edition in workspace.reports.editions.complete()]
    used_quota = max(
        [0, *(int(x.removeprefix(prefix)) for x in labels if x.startswith(prefix))]
    )
    attempts = materialize(_get_attempts(workspace, max(quota - used_quota, 0)))
    loaded = steps.backlog_to_report_rows(attempts.filter("has_pdf"))
    failed = attempts.filter("NOT has_pdf").select(*RECORD_SCHEMA, "outcome")
    attempt_count = attempts.count()
    if used_quota and not attempt_count:
        return loaded.select(*RECORD_SCHEMA)
    run_concurrently(
        spark,
        lambda: steps.archive_pdfs(workspace, attempts.filter("has_pdf")),
        lambda: workspace.publish("failed_attempts", failed),
        lambda: workspace.output("backfill_batches").publish(batch_file_writer(loaded)),
    )
    workspace.reports.upsert(loaded, f"{prefix}{used_quota + attempt_count}")
    return loaded.select(*RECORD_SCHEMA)


def _get_attempts(workspace: Workspace, quota: int) -> DataFrame:
    """Return the first `quota` missing reports, each with its download `outcome`.

    The backlog is computed without text columns, which are read only for days within the cutoff.
    """
    entries = materialize(
        steps.get_retryable_backlog(workspace).select(*BACKLOG_ENTRY_COLUMNS)
    )
    within_cutoff = within_quota_cutoff(entries, quota)
    candidates = materialize(entries.filter(within_cutoff))
    rows = fetch_full_rows(
        candidates,
        workspace.read("research_staging").filter(within_cutoff),
        workspace.settings,
    )
    return with_outcome(
        get_queue_head(rows, quota), workspace.read("downloaded_files"), candidates
    )


def _get_latest_daily_quota(workspace: Workspace) -> tuple[date | None, int]:
    quota = F.greatest(daily_quota(workspace.settings.quota_jitter), F.lit(0))
    runs_by_day = workspace.read("scrape_runs").groupBy(
        utc_day("started_at").alias("day")
    )
    return runs_by_day.agg(F.sum(quota)).orderBy(F.desc("day")).first() or (None, 0)


def backfill_quota_by_run(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Allocate missing reports to finished runs based on the quota their listings left unused.

    Each report is assigned to at most one run. Each run's work list is written as JSON Lines to
    its own partition of `work_lists`.
    """
    workspace = Workspace(spark, source, settings)
    backlog = steps.get_retryable_backlog(workspace).select(
        *REPORT_KEY, "date_published"
    )
    queue, used_quota = run_concurrently(
        spark,
        lambda: materialize(backlog_queue(backlog)),
        lambda: materialize(steps.count_reports_by_run(workspace)),
    )
    assignments = allocate_queue_to_runs(
        queue,
        compute_unused_quota(
            workspace.read("scrape_runs"), used_quota, settings.quota_jitter
        ),
    )
    assignments = materialize(assignments.select(*REPORT_KEY, "run_id", "slot"))
    file_name = f"format_string('run_id=%s/%06d.json', run_id, (slot - 1) DIV {_SLOTS_PER_FILE})"
    lines = "listagg(to_json(struct(slot, country, versionid)), '\\n') WITHIN GROUP (ORDER BY slot)"
    files = assignments.groupBy(F.expr(f"{file_name} AS object_key")).agg(
        F.expr(f"{lines} AS content")
    )
    workspace.output("work_lists").publish_files(partial(put_objects, files))
    return assignments


def backfill_until_drained(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Drain the backlog in passes of a third of its initial size and return each report's result.

    Reports without a PDF keep their queue position and are abandoned after four attempts; they are
    added to `backfill_exclusions` and consume no further quota. The rest are archived and loaded.
    """
    workspace = Workspace(spark, source, settings)
    reports = deduplicate_records(
        steps.get_retryable_backlog(workspace).select(*RECORD_SCHEMA)
    )
    reports = with_outcome(reports, workspace.read("downloaded_files"))
    amounts = {"place": F.lit(1), "successes": F.col("has_pdf").cast("int")}
    queue = materialize(add_running_totals(reports, [], queue_order(), amounts))

    succeeded = queue.filter("has_pdf")
    failed = queue.filter("NOT has_pdf").select(*REPORT_KEY, "outcome")
    cutoffs, *_ = run_concurrently(
        spark,
        lambda: _compute_pass_cutoffs(queue),
        lambda: steps.archive_pdfs(workspace, succeeded),
        lambda: steps.get_abandoned_reports_table(workspace).upsert(failed),
    )
    workspace.reports.upsert(steps.backlog_to_report_rows(succeeded))

    first_round = sum(
        ((F.col("place") > cutoff).cast("int") for cutoff in cutoffs), F.lit(1)
    )
    return queue.withColumn("first_round", first_round).selectExpr(
        *REPORT_KEY,
        "first_round",
        f"first_round + IF(has_pdf, 0, {MAX_ATTEMPTS - 1}) AS last_round",
        "has_pdf AS loaded",
    )


def _compute_pass_cutoffs(queue: DataFrame) -> list[int]:
    """Return the last queue position covered by each pass.

    A cutoff is the quota plus the number of dequeued reports: all successes so far, and failures
    first attempted at least four passes ago. Both follow from the running success count, so each
    pass needs only a single-row lookup. At most nine passes are needed to reach the end.
    """
    queue_length = queue.count()
    quota = -(-queue_length // _DRAIN_PARTS)

    @cache
    def get_success_count(position: int) -> int:
        return queue.filter(F.col("place") == position).first().successes

    cutoffs = [quota]
    while cutoffs[-1] < queue_length:
        dequeued = get_success_count(cutoffs[-1])
        if len(cutoffs) >= MAX_ATTEMPTS:
            dequeued += cutoffs[-MAX_ATTEMPTS] - get_success_count(
                cutoffs[-MAX_ATTEMPTS]
            )
        cutoffs.append(dequeued + quota)
    return cutoffs
