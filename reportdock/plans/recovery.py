"""Ad hoc loads: stopped-run recovery, day-by-day replay and company history ingestion."""

from collections import Counter
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportdock.functions.dates import utc_day
from reportdock.functions.names import archive_path
from reportdock.operators.batches import WRITE_ORDER, parse_batches, sound, unsound
from reportdock.operators.documents import with_outcome
from reportdock.operators.grid import parse_rows, to_records
from reportdock.operators.joins import absent_from, join_lookup, fetch_files_by_id
from reportdock.operators.ordering import last_per_key
from reportdock.operators.records import get_first_captures
from reportdock.operators.screening import truncate_at_first_known
from reportdock.plans import steps
from reportdock.schemas import (
    CAPTURE_ORDER,
    COMPANY_KEY,
    LISTING_KEY,
    RECORD_SCHEMA,
    REPORT_KEY,
)
from reportdock.settings import DEFAULT_SETTINGS, Settings
from reportdock.sources.editions import Edition
from reportdock.sources.folders import materialize
from reportdock.tasks import run_concurrently
from reportdock.workspace import Workspace

# A replay commit's label is this prefix, the date and, after the day's first commit, a part number.
_REPLAY_LABEL_PREFIX = "replay-"


def resume_stopped_runs(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recover stopped runs by loading their batch files, then the remaining reports on their pages.

    Listings are read in full, because the daily load would truncate them at a report the run had
    already loaded and skip the ones it missed. A run is recorded in `recovered_runs` only after its
    rows are committed, and is skipped from then on. Returns the loaded records with their origin
    and run ID.
    """
    workspace = Workspace(spark, source, settings)
    recovered_runs = workspace.table("recovered_runs", {"run_id": "bigint"})
    stopped_runs = (
        workspace.read("scrape_runs").filter("finished_at IS NULL").select("run_id")
    )
    stopped_runs = materialize(
        stopped_runs.join(recovered_runs.read(), "run_id", "left_anti")
    )

    def read_stopped_run_files(
        table: str, id_column: str, time_column: str
    ) -> DataFrame:
        file_keys = (
            workspace.read(table)
            .join(stopped_runs, "run_id", "left_semi")
            .select(id_column, time_column)
        )
        return fetch_files_by_id(
            workspace.read(table), materialize(file_keys), id_column, time_column
        )

    batch_files = read_stopped_run_files("batch_files", "batch_id", "written_at")
    pages = read_stopped_run_files("listing_pages", "page_id", "captured_at")
    batch_records, listing_records = run_concurrently(
        spark,
        lambda: materialize(parse_batches(batch_files)),
        lambda: materialize(
            get_first_captures(
                steps.extract_eligible_records(
                    steps.parse_and_validate_pages(workspace, pages)
                )
            )
        ),
    )
    latest_batch_records = last_per_key(
        sound(batch_records), REPORT_KEY, [*WRITE_ORDER, "record_no"]
    )
    existing_keys = steps.read_pruned_reports(workspace, listing_records).select(
        *REPORT_KEY
    )
    missing = absent_from(
        listing_records,
        existing_keys.union(sound(batch_records).select(*REPORT_KEY)),
        REPORT_KEY,
    )
    missing = with_outcome(missing, workspace.read("downloaded_files"), listing_records)
    missing = materialize(steps.filter_pdf_only(missing))

    run_concurrently(
        spark,
        lambda: steps.archive_pdfs(workspace, missing),
        lambda: workspace.publish("quarantine/unsound_records", unsound(batch_records)),
    )
    rows = steps.batch_to_report_rows(latest_batch_records).unionByName(
        steps.listing_to_report_rows(missing)
    )
    commit = workspace.reports.upsert(rows)
    recovered_runs.upsert(stopped_runs)
    return workspace.reports.written_by(commit).select(
        *RECORD_SCHEMA, "origin", "run_id"
    )


def replay_days_in_order(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Replay the daily load for each capture date in chronological order.

    Each day's listings are truncated at reports loaded on earlier days. Pages are parsed and
    truncated at pre-existing reports only once, so each day processes few rows. The PDFs for all
    days are archived in one pass, then each day is committed separately. A rerun commits only what
    is missing: the days after an interruption, or a late-arriving listing as an additional part of
    its day. Returns the records added by all replays so far.
    """
    workspace = Workspace(spark, source, settings)
    captures = materialize(steps.parse_and_validate_pages(workspace))
    load_days = captures.groupBy(*LISTING_KEY).agg(
        utc_day(F.min("captured_at")).alias("load_day")
    )
    rows = steps.extract_eligible_records(captures)
    replayed = _read_replayed_records(workspace)
    preexisting = absent_from(
        steps.read_pruned_reports(workspace, rows), replayed, REPORT_KEY
    )
    candidates = join_lookup(
        truncate_at_first_known(rows, preexisting), load_days, LISTING_KEY
    )
    rows = with_outcome(candidates, workspace.read("downloaded_files"), rows)
    rows = materialize(
        rows.hint("rebalance", "load_day").sortWithinPartitions("load_day")
    )

    new_records = rows.limit(0)
    for day in _collect_load_days(rows):
        day_rows = truncate_at_first_known(
            rows.filter(F.col("load_day") == day), new_records
        )
        new_records = new_records.union(
            materialize(get_first_captures(steps.filter_pdf_only(day_rows)))
        )

    uncommitted = materialize(
        absent_from(new_records, replayed, REPORT_KEY).sortWithinPartitions("load_day")
    )
    steps.archive_pdfs(workspace, uncommitted)
    commits_per_day = Counter(map(_parse_load_day, _list_replay_commits(workspace)))
    for day in _collect_load_days(uncommitted):
        part_suffix = (
            f"-{commits_per_day[str(day)] + 1}" if commits_per_day[str(day)] else ""
        )
        records = steps.listing_to_report_rows(
            uncommitted.filter(F.col("load_day") == day)
        )
        workspace.reports.upsert(records, f"{_REPLAY_LABEL_PREFIX}{day}{part_suffix}")
    return _read_replayed_records(workspace)


def _collect_load_days(rows: DataFrame) -> list[date]:
    return sorted(day for (day,) in rows.select("load_day").distinct().collect())


def _list_replay_commits(workspace: Workspace) -> list[Edition]:
    editions = workspace.reports.editions.complete()
    return [
        edition
        for edition in editions
        if edition.label.startswith(_REPLAY_LABEL_PREFIX)
    ]


def _parse_load_day(commit: Edition) -> str:
    return commit.label.removeprefix(_REPLAY_LABEL_PREFIX)[: len("yyyy-MM-dd")]


def _read_replayed_records(workspace: Workspace) -> DataFrame:
    commits = _list_replay_commits(workspace)
    commit_day_pairs = ",".join(
        f"{commit.number}:{_parse_load_day(commit)}" for commit in commits
    )
    load_day = F.str_to_map(F.lit(commit_day_pairs))[
        F.col("edition").cast("string")
    ].cast("date")
    return workspace.reports.written_by(*commits).select(
        *RECORD_SCHEMA, load_day.alias("load_day")
    )


def company_history_ingest(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Ingest the listed reports of each tracked company, using its ID from the tracking table.

    Rows are joined on company name and only require a PDF and an allowed broker. A company is
    deleted from the tracking table once its documents are archived and its records are in
    `company_history`. It remains if its country has no captured page or any of its PDFs is still
    pending, so a rerun processes only the unfinished companies. Returns the ingested records.
    """
    workspace = Workspace(spark, source, settings)
    history_key = [*COMPANY_KEY, "versionid"]
    tracked = workspace.read("company_track").selectExpr(
        *COMPANY_KEY, "company_name AS company"
    )
    tracked = tracked.dropna().distinct()

    rows = parse_rows(workspace.read("listing_pages"))
    rows = rows.filter(
        F.col("complete") & (F.col("contributor") != settings.excluded_contributor)
    )
    records = to_records(rows, "company", *CAPTURE_ORDER).drop(
        "snowflake_companyid", "path_to_s3"
    )
    records = get_first_captures(records, [*REPORT_KEY, "company"])
    matched = get_first_captures(
        join_lookup(records, tracked, ["company", "country"], "inner"), history_key
    )
    matched = with_outcome(matched, workspace.read("downloaded_files"))
    matched = materialize(matched.withColumn("path_to_s3", archive_path()))
    downloaded = steps.filter_pdf_only(matched)
    unscraped = absent_from(tracked, workspace.read("listing_pages"), ["country"])
    pending = matched.filter("outcome IN ('missing', 'office')")
    join_key = ["snowflake_companyid"]
    unfinished = unscraped.select(*join_key).union(pending.select(*join_key))

    steps.archive_pdfs(workspace, downloaded)
    workspace.table("company_history", RECORD_SCHEMA, history_key).upsert(
        downloaded.select(*RECORD_SCHEMA)
    )
    workspace.tracking.delete(absent_from(tracked, unfinished, join_key))
    return downloaded.select(*RECORD_SCHEMA)
