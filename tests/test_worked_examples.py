"""Small inputs with hand-computed expected results, to catch bugs shared by a job and its SQL."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from reportdock.jobs import JOBS
from tests.samples import (
    COMPANY_ID,
    COUNTRY,
    UNIVERSE,
    at,
    make_batch_file,
    make_download,
    make_download_link,
    make_page,
    path_of,
    make_pdf_downloads,
    record,
    make_row_html,
    make_scrape_run,
    staged,
)
from tests.tables import values, write_source

OTHER_COUNTRY = "Oskarind"
BROKER = "Alder Securities"
TEXT_WITH_MARKUP = " A  &amp;lt;<!--x-->\n<b>B</b>"
EXAMPLES = {}


def example(job: str, columns: str, expected: list, **tables: list[dict]) -> None:
    EXAMPLES[job] = (columns.split(), expected, tables)


def march_date(day: int) -> date:
    """Return the given day of March 2024. Out-of-range days roll over, so 0 is February 29."""
    return date(2024, 3, 1) + timedelta(day - 1)


def make_company_mapping(*pairs: tuple) -> list[dict]:
    return [
        {"snowflake_companyid": portal_id, "companyid": company_id}
        for portal_id, company_id in pairs
    ]


def make_object_rows(*entries: tuple[str, int]) -> list[dict]:
    return [
        {"object_key": key, "size_bytes": size, "last_modified": at(size)}
        for key, size in entries
    ]


# Report 9 is already loaded and triggers the stop condition on page 2 of the first listing.
# Its earlier row has a page count of zero, so it does not trigger the stop.
LISTING_TABLES = {
    "listing_pages": [
        make_page(2, [1, make_row_html(9, pages="0"), 2, 1]),
        make_page(1, [3, 9, 4, 5, 5, 6], page_no=2),
        make_page(3, [4, 1], run_id=2, captured_at=at(days=1)),
    ],
    "broker_research": [record(9), record(9), record(2, country=OTHER_COUNTRY)],
    "research_staging": [staged(6)],
    "downloaded_files": [*make_pdf_downloads(1, 3, 4, 5), make_download(30, "3.htm")],
    **UNIVERSE,
}
example(
    "stop_at_known",
    "run_id place page_id pos versionid",
    [(1, 1, 2, 2, 1), (1, 2, 2, 4, 2), (1, 3, 2, 5, 1), (1, 4, 1, 2, 3)]
    + [(2, 1, 3, 2, 4), (2, 2, 3, 3, 1)],
    **LISTING_TABLES,
)
example(
    "ingest_funnel",
    "capture_day listed eligible before_stop with_document added",
    [(march_date(1), 10, 9, 4, 2, 1), (march_date(2), 2, 2, 2, 2, 1)],
    **LISTING_TABLES,
)
example(
    "stop_rule_gaps",
    "versionid sightings first_seen_at staged",
    [(5, 2, at(), False), (6, 1, at(), True)],
    **LISTING_TABLES,
)
example(
    "listing_row_verdicts",
    "versionid verdict",
    [(None, "incomplete"), (1, "misfiltered"), (2, "excluded_contributor"), (3, "new")]
    + [
        (4, "outside_universe"),
        (5, "wrong_format"),
        (6, "bad_pages"),
        (7, "known"),
        (8, "new"),
    ],
    listing_pages=[
        make_page(1, [1], f"Geographies: {OTHER_COUNTRY}"),
        make_page(
            2,
            [
                make_row_html("x"),
                make_row_html(2, contributor="Citigroup Inc", pages="0"),
            ],
        ),
        make_page(3, [make_row_html(3, contributor="CITIGROUP INC")]),
        make_page(6, [make_row_html(4, company='<a href="?companyId=5">B</a>')]),
        make_page(
            4,
            [make_row_html(5, docimg='<a href="?versionId=5&amp;formatType=4">x</a>')],
        ),
        make_page(5, [make_row_html(6, pages=""), 7, make_row_html(8, company="")]),
    ],
    broker_research=[record(6), record(7), record(7)],
    **UNIVERSE,
)
example(
    "research_records",
    "versionid date_published date_defaulted pages path_to_s3",
    [
        (1, date(2024, 1, 5), False, 7, path_of(1)),
        (2, march_date(3), True, 0, path_of(2)),
        (3, march_date(3), True, None, path_of(3)),
        (4, march_date(3), True, None, path_of(4, company=-1)),
    ],
    listing_pages=[
        make_page(
            1,
            [
                make_row_html(1, date="jan 5, 2024 9:3 pm", pages="007"),
                make_row_html(2, date="Feb 30, 2024 1:00 AM", pages="0"),
                make_row_html(3, date="Jan 5, 24 9:30 AM", pages="1.0"),
                make_row_html(
                    4,
                    date="Jan 5, 2024 9:30AM",
                    pages="٣",
                    company='<a href="?companyId=5"></a>',
                ),
                make_row_html(5, headline=None),
            ],
            captured_at=at(days=2),
        )
    ],
)
example(
    "grid_rows",
    "pos analyst headline doctype company_link document_link",
    [(2, None, "A  &lt;\nB", "", None, make_download_link(1))],
    listing_pages=[
        make_page(
            1,
            [
                make_row_html(
                    1, analyst=None, headline=TEXT_WITH_MARKUP, doctype="", company=""
                )
            ],
        ),
        make_page(2, [], html=None),
    ],
)
example(
    "non_company_row_selection",
    "pos versionid",
    [(3, 2), (4, None)],
    listing_pages=[
        make_page(
            1,
            [
                1,
                make_row_html(2, company="&nbsp;"),
                make_row_html("x", company='<a href="?companyId=5"> </a>'),
            ],
        ),
        make_page(
            2,
            [
                make_row_html(4, company=None),
                make_row_html(5, company="", contributor="Citigroup Inc"),
            ],
        ),
        make_page(3, [make_row_html(6, company="", contributor=None)]),
    ],
)
example(
    "company_name_search",
    "country company_name found reports latest_date",
    [(OTHER_COUNTRY, "Acme", False, 0, None), (COUNTRY, "ACME", False, 0, None)]
    + [(COUNTRY, "Acme", True, 2, march_date(4))],
    company_track=[
        {"country": country, "company_name": name}
        for country, name in [
            (COUNTRY, "Acme"),
            (COUNTRY, "ACME"),
            (OTHER_COUNTRY, "Acme"),
            (None, "A"),
        ]
        for _ in range(2)
    ],
    listing_pages=[
        make_page(
            1,
            [
                1,
                1,
                make_row_html(2, date="Yesterday"),
                make_row_html("x", date="Mar 4, 2024 1:00 AM"),
            ],
        )
    ],
)
example(
    "listing_revisions",
    "revision_no headline sightings valid_from valid_to",
    [(1, "Results", 2, at(1), at(2)), (2, "Fixed", 1, at(2), at(4))]
    + [(3, "Results", 1, at(4), None)],
    listing_pages=[
        make_page(4, [1], captured_at=at(1)),
        make_page(3, [1, make_row_html(1, headline="Fixed")], captured_at=at(2)),
        make_page(
            2,
            [make_row_html(1, headline="Other")],
            f"Geographies: {OTHER_COUNTRY}",
            captured_at=at(3),
        ),
        make_page(1, [1], captured_at=at(4)),
    ],
)
example(
    "search_window_check",
    "run_id window_from window_to rows_inside rows_before rows_after rows_undated",
    [
        (1, march_date(2), march_date(4), 2, 1, 1, 1),
        (2, march_date(-1), march_date(1), 0, 0, 0, 0),
    ],
    listing_pages=[
        make_page(
            1,
            [make_row_html(1, date=f"Mar {day}, 2024 1:00 AM") for day in (1, 2, 4, 5)],
        )
        | {"captured_at": at(days=9)},
        make_page(2, [make_row_html(2, date="Yesterday")], captured_at=at(days=3)),
        make_page(3, [], run_id=2),
    ],
)
example(
    "not_yet_loaded",
    "versionid",
    [2, 2],
    research_staging=[staged(1, snowflake_companyid=5), staged(2), staged(2)],
    broker_research=[record(1), record(1), record(2, country=OTHER_COUNTRY)],
)
example(
    "date_window",
    "versionid",
    [4, 5, 6],
    research_staging=[
        staged(n, date_published=march_date(n) if n else None) for n in range(8)
    ],
)
example(
    "backlog_aging",
    "age_band reports total_pages ready oldest_date",
    [("month", 2, 24, 1, march_date(-24)), ("older", 1, 0, 0, march_date(-360))]
    + [("week", 2, 24, 0, march_date(-1)), ("year", 2, 24, 0, march_date(-359))],
    research_staging=[
        *(
            staged(age, date_published=march_date(6 - age))
            for age in (-1, 0, 7, 8, 30, 31, 365)
        ),
        staged(366, date_published=march_date(-360), pages=None),
        staged(7, date_published=march_date(-500)),
    ],
    broker_research=[record(0, country=OTHER_COUNTRY)],
    downloaded_files=make_pdf_downloads(8),
    **UNIVERSE,
)
example(
    "download_requests",
    "versionid url link_version link_format id_matches",
    [
        (2, f"https://portal.example{make_download_link(2)}#", "2", "4", True),
        (
            3,
            "https://portal.example/?versionId=&versionId=%303#formatType=4#",
            "03",
            None,
            False,
        ),
    ],
    research_staging=[
        *map(staged, [1, 2, 2]),
        staged(3, path_to_s3="/?versionId=&versionId=%303#formatType=4"),
        staged(4, path_to_s3=None),
    ],
    downloaded_files=[make_download(1, "1.xlsx"), make_download(2, "2.PDF")],
)
example(
    "rename_titled_downloads",
    "file_id candidates new_name",
    [(1, 1, "1.pdf"), (2, 2, None)],
    research_staging=[
        staged(n, headline=headline)
        for n, headline in [
            (1, "Q1: up?"),
            (1, "Q1/up"),
            (2, "A B"),
            (3, "AB"),
            (4, "?"),
        ]
    ],
    downloaded_files=[
        make_download(n, f"{title}.pdf")
        for n, title in enumerate(["", "Q1up", "AB", "ab"])
    ],
)
example(
    "archive_reconciliation",
    "object_key problem report_rows size_bytes",
    [(path_of(2), "empty_object", 1, 0), (path_of(3), "missing_object", 2, None)]
    + [("tmp/", "orphan_object", 0, 0)],
    broker_research=[*map(record, [1, 2, 3, 3]), record(4, path_to_s3=None)],
    archive_objects=make_object_rows((path_of(1), 5), (path_of(2), 0), ("tmp/", 0)),
)
example(
    "archive_storage_rollup",
    "level country snowflake_companyid objects total_bytes last_modified",
    [
        ("all", None, None, 5, 31, at(16)),
        ("company", "A", -1, 1, 4, at(4)),
        ("company", "A", 7, 2, 3, at(2)),
        ("country", "A", None, 3, 7, at(4)),
        ("irregular", None, None, 2, 24, at(16)),
    ],
    archive_objects=make_object_rows(
        ("A/7/1.pdf", 1),
        ("A/07/x.pdf", 2),
        ("A/-1/3.pdf", 4),
        ("A/7.0/4.pdf", 8),
        ("A/7/.pdf", 16),
    ),
)

COMPANY_TABLES = {
    "company_mapping": make_company_mapping(
        (1, 7), (2, 8), (2, 8), (2, 9), (3, 9), (3, None), (None, 7)
    ),
    "companyinfo": [
        {"companyid": 7, "listingcountry": COUNTRY},
        {"companyid": 8, "listingcountry": OTHER_COUNTRY},
        {"companyid": 8, "listingcountry": COUNTRY.upper()},
    ],
    "research_staging": [
        staged(1, snowflake_companyid=n) for n in (None, -1, 1, 2, 2, 3, 4)
    ],
}
example(
    "universe_lookup",
    "snowflake_companyid reports status accepted",
    [
        (-1, 1, "no_company", True),
        (1, 1, "listed", True),
        (2, 2, "other_country", False),
    ]
    + [(3, 1, "no_info", False), (4, 1, "unmapped", False)],
    **COMPANY_TABLES,
)
example(
    "mapping_audit",
    "snowflake_companyid mapping_rows companies dangling countries staged_rows",
    [(2, 3, 2, 1, 2, 2), (3, 2, 1, 1, 0, 1)],
    **COMPANY_TABLES,
)
example(
    "company_identity_groups",
    "snowflake_companyid group_id group_size group_reports",
    [
        (1, 1, 3, 2),
        (2, 1, 3, 2),
        (3, 1, 3, 2),
        (4, 4, 1, 0),
        (5, 5, 1, 0),
        (6, 6, 1, 0),
    ],
    company_mapping=make_company_mapping(
        (1, 7), (2, 7), (2, 8), (3, 9), (4, 1), (5, 2), (6, None)
    ),
    companyinfo=[
        {"companyid": n, "isincode": "X" if n > 7 else ""} for n in (1, 2, 8, 9)
    ],
    broker_research=[
        record(n, snowflake_companyid=portal_id)
        for n, portal_id in [(1, 1), (1, 3), (2, 3)]
    ],
)
example(
    "run_settings_parse",
    "setting item_no item",
    [("cc_email", 0, ""), ("country_list", 0, "B"), ("country_list", 1, "A's")]
    + [("main_email", 0, "a,b"), ("main_email", 1, "c")]
    + [("missing_broker", 0, "D'B"), ("missing_broker", 1, "D'B")],
    scrape_runs=[
        make_scrape_run(
            1,
            country_list="""{'B': '1', 'Missing': '', "A's": '2', 'B': '3'}""",
            missing_broker="('D''B', 'D''B')",
            main_email="[a,b, c]",
            cc_email="[]",
        ),
        make_scrape_run(2, country_list=None),
    ],
)
example(
    "run_search_plan",
    "search_no country portal_code date_from from_text to_text",
    [(1, "B", "003", march_date(-1), "02/28/2024", "03/01/2024")]
    + [(2, "A's", "", march_date(-1), "02/28/2024", "03/01/2024")],
    scrape_runs=[
        make_scrape_run(
            1, country_list="""{'B': '1', 'Missing': 'B', "A's": '', 'B': '003'}"""
        ),
        make_scrape_run(2, country_list="B"),
    ],
)
example(
    "overlapping_runs",
    "run_a run_b overlap_from overlap_to shared_reports",
    [(1, 2, at(600), at(600), 2), (1, 3, at(800), at(900), 0)],
    scrape_runs=[
        make_scrape_run(1, started_at=at(600), finished_at=None),
        make_scrape_run(2),
        make_scrape_run(3, started_at=at(800), finished_at=at(999)),
        make_scrape_run(4, broker_list="List B"),
    ],
    listing_pages=[
        make_page(1, [1, 1, 2, 10**9], captured_at=at(900)),
        make_page(2, [1, 3, 10**9], run_id=2),
        make_page(3, [2], run_id=3, country=OTHER_COUNTRY),
    ],
)
example(
    "staging_target_diff",
    "versionid status changed_columns",
    [
        (2, "differs", "analyst,pages"),
        (3, "only_staged", None),
        (4, "only_loaded", None),
    ],
    research_staging=[
        staged(1),
        staged(1, pages=3),
        staged(2, analyst="", pages=1),
        staged(3),
    ],
    broker_research=[record(1), record(2, analyst=None), record(4)],
)
example(
    "broker_completeness",
    "contributor month expected loaded loaded_share missing_to_date",
    [(BROKER, date(2024, 2, 1), 1, 0, 0.0, 1), (BROKER, march_date(1), 2, 1, 0.5, 2)],
    research_staging=[*map(staged, [1, 1, 2]), staged(3, date_published=march_date(0))]
    + [staged(4, contributor=None)],
    broker_research=[record(1, contributor="Other"), record(2, country=OTHER_COUNTRY)],
)
example(
    "silent_brokers",
    "contributor gap_from gap_to gap_days is_open staged_reports",
    [
        (BROKER, march_date(30), march_date(57), 28, False, 1),
        (BROKER, march_date(59), march_date(86), 28, True, 0),
    ],
    broker_research=[
        *(record(1, date_published=march_date(day)) for day in (1, 29, 58)),
        record(2, contributor=None, date_published=march_date(86)),
    ],
    research_staging=[
        staged(n, date_published=march_date(day))
        for n, day in [(1, 30), (1, 57), (2, 58)]
    ],
)
example(
    "universe_coverage",
    "snowflake_companyid reports brokers last_date top_contributor",
    [(5, 0, 0, None, None), (COMPANY_ID, 3, 2, march_date(6), "B")],
    company_mapping=make_company_mapping((COMPANY_ID, 7), (5, 7), (6, 8)),
    companyinfo=[
        {"companyid": n, "ciqticker": ticker}
        | {"listingcountry": COUNTRY, "price_active": True, "companytype": "nonfin"}
        for n, ticker in [(7, "DCIQ1"), (8, "DXCIQ1")]
    ],
    broker_research=[
        *[record(1, contributor="a")] * 2,
        record(2, contributor="B", date_published=date(2023, 3, 7)),
        record(3, contributor=None, date_published=march_date(6)),
        record(4, contributor="a", date_published=date(2023, 3, 6)),
        record(5, contributor="a", date_published=march_date(7)),
    ],
)
example(
    "run_window_coverage",
    "country expected loaded searched",
    [(OTHER_COUNTRY, 0, 0, False), (COUNTRY, 2, 1, True)],
    scrape_runs=[
        make_scrape_run(
            1, country_list=str({COUNTRY: "1", OTHER_COUNTRY: "2", "Missing": ""})
        )
    ],
    research_staging=[
        staged(n, date_published=march_date(day))
        for n, day in [(1, 1), (1, 0), (2, -1), (3, -2), (4, 2)]
    ],
    broker_research=[record(1), record(3)],
    listing_pages=[make_page(1, [])],
)


@pytest.fixture(scope="module")
def answers(spark, tmp_path_factory, request):
    """Yield a result future per selected job. Small jobs mostly wait, so run them concurrently."""
    base_dir = tmp_path_factory.mktemp("examples")

    def run_job(job):
        columns, _, tables = EXAMPLES[job]
        return values(
            JOBS[job](spark, write_source(base_dir / job, **tables)), *columns
        )

    selected_tests = [
        test for test in request.session.items if "answers" in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        jobs = [test.callspec.params["job"] for test in selected_tests]
        yield {job: pool.submit(run_job, job) for job in jobs}


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_returns_expected_rows(answers, job):
    assert answers[job].result() == EXAMPLES[job][1]
