"""Test recovery of interrupted runs, daily replay and company history ingestion."""

from collections import Counter
from datetime import date
from itertools import groupby, takewhile
from operator import itemgetter

from reportdock.plans.recovery import (
    company_history_ingest,
    replay_days_in_order,
    resume_stopped_runs,
)
from reportdock.schemas import (
    CAPTURE_ORDER,
    LISTING_KEY,
    LISTING_ORDER,
    RECORD_SCHEMA,
    REPORT_KEY,
)
from tests.extremes import generate_edge_case_tables
from tests.samples import (
    COUNTRY,
    UNIVERSE,
    at,
    make_batch_file,
    make_download,
    make_page,
    path_of,
    make_pdf_downloads,
    record,
    make_scrape_run,
)
from tests.tables import (
    to_multiset,
    append_to_source,
    read_source,
    run,
    run_reference_sql,
    values,
    write_source,
)


def test_resume_recovers_from_interruption_and_is_idempotent(workspace, stopped_before):
    ws = workspace(
        scrape_runs=[make_scrape_run(1, finished_at=None), make_scrape_run(2)],
        batch_files=[
            make_batch_file(
                1,
                [
                    record(2),
                    record(2, headline="From the file"),
                    record(4, pages="n/a"),
                ],
            ),
            make_batch_file(2, [record(5)], run_id=2),
        ],
        listing_pages=[make_page(1, [1, 2, 3]), make_page(2, [6], run_id=2)],
        broker_research=[record(1)],
        downloaded_files=make_pdf_downloads(1, 2, 3, 6),
        **UNIVERSE,
    )
    with stopped_before("recovered_runs"):
        run(resume_stopped_runs, ws)
    run(resume_stopped_runs, ws)
    quarantined_df = ws.published("quarantine/unsound_records")
    assert values(quarantined_df, "record_no", "problem") == [(3, "bad_value")]

    assert run(resume_stopped_runs, ws).isEmpty()
    reports = values(ws.reports.read(), "versionid", "headline")
    assert reports == [(1, "Results"), (2, "From the file"), (3, "Results")]
    assert values(ws.archive.read(), "object_key") == [path_of(3)]


def simulate_daily_loads(source) -> Counter:
    get_listing_key = itemgetter(*LISTING_KEY)
    get_report_key = itemgetter(*REPORT_KEY)
    day_by_listing = {}
    for page in sorted(
        read_source(source, "listing_pages"), key=itemgetter("captured_at")
    ):
        day_by_listing.setdefault(get_listing_key(page), page["captured_at"].date())
    rows = run_reference_sql(source, "screened_rows").to_pylist()
    rows = [row for row in rows if row["verdict"] in ("new", "known")]
    rows.sort(key=itemgetter(*LISTING_KEY, *LISTING_ORDER))

    known_keys, inserted = (
        set(map(get_report_key, read_source(source, "broker_research"))),
        {},
    )
    downloaded_ids = set(
        run_reference_sql(source, "pdf_only_reports")["versionid"].to_pylist()
    )
    for day in sorted(set(day_by_listing.values())):
        candidates = []
        for listing, listing_rows in groupby(rows, get_listing_key):
            if day_by_listing[listing] == day:
                candidates += takewhile(
                    lambda row: get_report_key(row) not in known_keys, listing_rows
                )
        for row in sorted(candidates, key=itemgetter(*CAPTURE_ORDER)):
            if row["versionid"] in downloaded_ids:
                inserted.setdefault(
                    get_report_key(row), (*itemgetter(*RECORD_SCHEMA)(row), day)
                )
        known_keys |= inserted.keys()
    return Counter(inserted.values())


def test_replay_matches_simulated_daily_loads(spark, data_root, tmp_path):
    for source in [
        str(data_root / "sf0.01"),
        write_source(tmp_path, **generate_edge_case_tables(seed=2)),
    ]:
        assert (
            to_multiset(replay_days_in_order(spark, source))
            == simulate_daily_loads(source)
            != {}
        )


def test_replay_resumes_from_first_uncommitted_day(workspace, stopped_before):
    ws = workspace(
        listing_pages=[
            make_page(1, [2, 1]),
            make_page(2, [3, 2, 9], run_id=2, captured_at=at(days=1)),
        ],
        downloaded_files=make_pdf_downloads(1, 2, 3, 9),
        **UNIVERSE,
    )
    with stopped_before("replay-2024-03-02"):
        run(replay_days_in_order, ws)
    assert values(ws.reports.read(), "versionid") == [1, 2]
    assert {path_of(1), path_of(2)} <= set(values(ws.archive.read(), "object_key"))

    replayed = values(run(replay_days_in_order, ws), "versionid", "load_day")
    assert replayed == [
        (1, date(2024, 3, 1)),
        (2, date(2024, 3, 1)),
        (3, date(2024, 3, 2)),
    ]
    assert len(ws.reports.editions.complete()) == 2
    assert values(ws.archive.read(), "object_key") == [
        path_of(1),
        path_of(2),
        path_of(3),
    ]


def test_late_listing_creates_additional_commit_for_its_day(workspace):
    ws = workspace(
        listing_pages=[make_page(1, [2, 1])],
        downloaded_files=make_pdf_downloads(1, 2, 3),
        **UNIVERSE,
    )
    run(replay_days_in_order, ws)
    append_to_source(
        ws.source, "listing_pages", [make_page(2, [2, 3], run_id=2, captured_at=at(60))]
    )
    for _ in range(2):
        replayed = values(run(replay_days_in_order, ws), "versionid", "load_day")
        assert replayed == [(n, date(2024, 3, 1)) for n in (1, 2, 3)]
    labels = [commit.label for commit in ws.reports.editions.complete()]
    assert labels == ["replay-2024-03-01", "replay-2024-03-01-2"]


def test_company_without_pages_or_with_pending_pdf_stays_tracked(workspace):
    ws = workspace(
        company_track=[
            {"snowflake_companyid": 5, "company_name": "Acme", "country": COUNTRY},
            {"snowflake_companyid": 6, "company_name": "Acme", "country": "Oskarind"},
            {
                "snowflake_companyid": 7,
                "company_name": "Never listed",
                "country": COUNTRY,
            },
        ],
        listing_pages=[make_page(1, [1, 2])],
        downloaded_files=make_pdf_downloads(1),
    )
    assert values(run(company_history_ingest, ws), "versionid") == [1]
    assert values(ws.tracking.read(), "snowflake_companyid") == [5, 6]
    append_to_source(ws.source, "downloaded_files", make_pdf_downloads(2))
    assert values(run(company_history_ingest, ws), "versionid") == [1, 2]
    assert values(ws.tracking.read(), "snowflake_companyid") == [6]


def test_companies_stay_tracked_until_their_history_is_stored(
    workspace, stopped_before
):
    company = {"company_name": "Acme", "country": COUNTRY}
    ws = workspace(
        company_track=[
            company | {"snowflake_companyid": company_id} for company_id in (5, 6, None)
        ],
        listing_pages=[make_page(1, [1, 2])],
        downloaded_files=[*make_pdf_downloads(1), make_download(2, "2.html")],
    )
    with stopped_before("company_history"):
        run(company_history_ingest, ws)
    assert ws.tracking.read().count() == 3

    paths = [path_of(1, company=5), path_of(1, company=6)]
    assert values(run(company_history_ingest, ws), "path_to_s3") == paths
    assert values(ws.tracking.read(), "snowflake_companyid") == [None]
    assert run(company_history_ingest, ws).isEmpty()
    assert (
        values(ws.table("company_history", RECORD_SCHEMA).read(), "path_to_s3") == paths
    )
    assert values(ws.archive.read(), "object_key") == paths
