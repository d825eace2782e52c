"""Tests for the daily load: ingestion rules, persisted outputs and restart recovery."""

import json
import re
from datetime import date
from pathlib import Path

import pytest

from reportdock.plans.backfill import missing_report_backfill
from reportdock.plans.daily import daily_listing_ingest, daily_run, skipped_reports
from reportdock.plans.runs import COMPLETED_SUBJECT, ERROR_SUBJECT, run_alert_messages
from tests.samples import (
    COUNTRY,
    UNIVERSE,
    at,
    make_download,
    make_page,
    path_of,
    make_pdf,
    make_pdf_downloads,
    record,
    make_row_html,
    make_scrape_run,
    staged,
)
from tests.tables import append_to_source, run, values, write_source


def read_latest_json(work, output_name):
    output_dir = Path(work.output(output_name).latest().path.removeprefix("file:"))
    (json_file,) = output_dir.glob("*.json")
    return json.loads(json_file.read_text())


def test_listing_ingest_loads_archives_and_quarantines(workspace, tmp_path):
    first_page_rows = [
        make_row_html(1, date="Yesterday 11:10 PM"),
        make_row_html(90, contributor="Citigroup Inc"),
        make_row_html(2, company="&nbsp;"),
        make_row_html(3, pages="0"),
        make_row_html(4, company='<a href="/c?companyId=5">Unlisted</a>'),
        make_row_html(5, docimg='<a href="/get?versionId=5&amp;formatType=4">x</a>'),
        make_row_html(6, analyst=None),
    ]
    work = workspace(
        {"object_store": str(tmp_path / "objects")},
        listing_pages=[
            make_page(
                3,
                first_page_rows,
                "Watch Lists: Veldrany Investible",
                captured_at=at(days=1),
            ),
            make_page(2, [7, 8, 9, 10, 91, 11], page_no=2),
            make_page(1, [12, 91], "Geographies: Oskarind"),
        ],
        broker_research=[record(90), record(91), record(10, country="Oskarind")],
        downloaded_files=[
            *make_pdf_downloads(1, 2, 3, 4, 5, 6, 7, 10, 11, 12),
            make_download(20, "7.htm"),
            make_download(21, "8.docx"),
            make_download(22, "10.pdf", arrived_at=at(1)),
        ],
        **UNIVERSE,
    )
    assert values(
        run(daily_listing_ingest, work), "versionid", "date_published", "path_to_s3"
    ) == [
        (1, date(2024, 3, 2), path_of(1)),
        (2, date(2024, 3, 1), path_of(2, company=-1)),
        (10, date(2024, 3, 1), path_of(10)),
    ]
    assert values(work.published("quarantine/misfiltered_pages"), "page_id") == [1]
    assert values(work.published("quarantine/incomplete_rows"), "page_id", "pos") == [
        (3, 8)
    ]
    skipped_rows = values(skipped_reports(work).read(), "versionid", "outcome")
    assert skipped_rows == [(7, "html"), (8, "office"), (9, "missing")]

    assert run(daily_listing_ingest, work).isEmpty()
    assert values(work.reports.read(), "versionid") == [1, 2, 10, 10, 90, 91]
    expected_objects = [
        (path_of(2, company=-1), make_pdf(2)),
        (path_of(1), make_pdf(1)),
        (path_of(10), make_pdf(22)),
    ]
    assert values(work.archive.read(), "object_key", "content") == expected_objects
    assert all(
        (tmp_path / "objects" / key).read_bytes() == content
        for key, content in expected_objects
    )


@pytest.fixture
def day(workspace):
    """Build a workspace with two new listed reports and a download quota of five.

    Report 2 is also staged with an unknown company ID (-1).
    """
    return workspace(
        scrape_runs=[
            make_scrape_run(1, download_count=5),
            make_scrape_run(2, download_count=9, finished_at=None),
        ],
        listing_pages=[make_page(1, [1, 2, 90])],
        broker_research=[record(90), record(90)],
        research_staging=[
            *map(staged, [1, 10, 11, 12, 13]),
            staged(2, snowflake_companyid=-1, date_published=date(2024, 3, 2)),
        ],
        downloaded_files=make_pdf_downloads(1, 2, 10, 11, 12),
        **UNIVERSE,
    )


EXPECTED_LOADED_ROWS = [
    (1, "listing"),
    (2, "backfill"),
    (12, "backfill"),
    (90, "kept"),
    (90, "kept"),
]
EXPECTED_ARCHIVE_PATHS = [path_of(2, company=-1), path_of(1), path_of(12), path_of(2)]


@pytest.mark.parametrize("step", ["archive_objects", "broker_research", "daily_counts"])
def test_interrupted_daily_run_alerts_and_recovers_on_restart(
    day, stopped_before, step
):
    with stopped_before(step):
        run(daily_run, day)
    assert read_latest_json(day, "outbox")["subject"] == ERROR_SUBJECT
    added_paths = values(day.reports.read().filter("edition > 0"), "path_to_s3")
    assert set(added_paths) <= set(values(day.archive.read(), "object_key"))

    assert values(run(daily_run, day), "versionid", "origin") == EXPECTED_LOADED_ROWS
    assert values(day.archive.read(), "object_key") == EXPECTED_ARCHIVE_PATHS
    notification = read_latest_json(day, "outbox")
    assert notification["subject"] == f"{COMPLETED_SUBJECT}: {COUNTRY} (List A)"
    assert re.search(
        r"Loaded 3 reports.*took \d+ minutes and \d+ seconds", notification["body"]
    )
    counts = read_latest_json(day, "daily_counts")
    assert counts == {"countries": {COUNTRY: 1}, "backfill": 2, "total": 3}


def test_next_day_uses_only_its_own_quota(day):
    run(daily_run, day)
    next_run = make_scrape_run(
        3, started_at=at(days=1), finished_at=at(9, days=1), download_count=2
    )
    append_to_source(day.source, "scrape_runs", [next_run])
    added_df = run(daily_run, day).filter("origin <> 'kept'")
    assert values(added_df, "versionid", "origin") == [(11, "backfill")]


def test_run_alert_counts_include_already_loaded_reports(day):
    run(daily_listing_ingest, day)
    assert values(run(run_alert_messages, day), "run_id", "reports") == [(1, 2), (2, 0)]


def run_daily_and_collect_ids(work) -> list[int]:
    return values(run(daily_run, work), "versionid")


def test_late_arriving_pages_load_without_new_scrape_run(workspace):
    work = workspace(
        scrape_runs=[make_scrape_run(1)],
        listing_pages=[make_page(1, [5]), make_page(3, [2, 90], page_no=3)],
        broker_research=[record(90)],
        downloaded_files=make_pdf_downloads(1, 2, 3, 5),
        **UNIVERSE,
    )
    assert run_daily_and_collect_ids(work) == [2, 5, 90]
    append_to_source(
        work.source,
        "listing_pages",
        [make_page(2, [3], page_no=2), make_page(4, [1], page_no=4)],
    )
    assert (
        run_daily_and_collect_ids(work)
        == run_daily_and_collect_ids(work)
        == [2, 3, 5, 90]
    )
    assert (
        len(work.reports.editions.complete())
        == len(work.output("outbox").complete())
        == 2
    )


def test_late_arriving_and_late_finishing_runs_use_quota_once(workspace, tmp_path):
    tables = {
        "research_staging": [*map(staged, range(9))],
        "downloaded_files": make_pdf_downloads(*range(9)),
    }
    latest_run = make_scrape_run(1, started_at=at(days=2), download_count=1)
    slow_run = make_scrape_run(2, download_count=2)
    late_run = make_scrape_run(3, download_count=3)
    work = workspace(
        scrape_runs=[latest_run, slow_run | {"finished_at": None}], **tables, **UNIVERSE
    )
    assert run_daily_and_collect_ids(work) == [8]
    append_to_source(work.source, "scrape_runs", [late_run])
    assert run_daily_and_collect_ids(work) == [5, 6, 7, 8]
    runs = [latest_run, slow_run, late_run]
    work.source = write_source(
        tmp_path / "later", scrape_runs=runs, **tables, **UNIVERSE
    )
    assert (
        run_daily_and_collect_ids(work)
        == run_daily_and_collect_ids(work)
        == [3, 4, 5, 6, 7, 8]
    )


def test_backfill_rerun_uses_only_remaining_daily_quota(workspace):
    work = workspace(
        scrape_runs=[make_scrape_run(1, download_count=2)],
        research_staging=[*map(staged, range(9))],
        downloaded_files=make_pdf_downloads(*range(9)),
        **UNIVERSE,
    )
    assert values(run(missing_report_backfill, work), "versionid") == [7, 8]
    assert run(missing_report_backfill, work).isEmpty()
    append_to_source(work.source, "scrape_runs", [make_scrape_run(2, download_count=1)])
    assert values(run(missing_report_backfill, work), "versionid") == [6]
    append_to_source(
        work.source,
        "scrape_runs",
        [make_scrape_run(3, download_count=2, started_at=at(days=1))],
    )
    assert values(run(missing_report_backfill, work), "versionid") == [4, 5]


def test_skipped_report_is_tracked_until_pdf_arrives(workspace):
    work = workspace(
        listing_pages=[make_page(1, [2, 1])],
        downloaded_files=make_pdf_downloads(2),
        **UNIVERSE,
    )
    assert run_daily_and_collect_ids(work) == [2]
    run(daily_listing_ingest, work)
    assert values(skipped_reports(work).read(), "versionid", "outcome") == [
        (1, "missing")
    ]
    append_to_source(work.source, "downloaded_files", make_pdf_downloads(1))
    append_to_source(work.source, "scrape_runs", [make_scrape_run(2)])
    assert run_daily_and_collect_ids(work) == [1, 2]
    assert skipped_reports(work).read().isEmpty()


def test_alert_is_written_once_per_run_outcome(workspace, stopped_before, tmp_path):
    work = workspace(
        scrape_runs=[make_scrape_run(1), make_scrape_run(2, finished_at=None)]
    )
    with stopped_before("outbox"):
        run(run_alert_messages, work)
    run(run_alert_messages, work)
    work.source = write_source(
        tmp_path / "later", scrape_runs=[make_scrape_run(1), make_scrape_run(2)]
    )
    for _ in range(2):
        assert run(run_alert_messages, work).count() == 2
    alert_names = sorted(
        file.stem for file in Path(work.folder).glob("outbox/*/*.json")
    )
    assert alert_names == ["run-1-completed", "run-2-completed", "run-2-error"]
