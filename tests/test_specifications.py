"""Test every job that has a SQL specification against its reference query."""

import random
from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from reportdock import specifications
from reportdock.jobs import JOBS
from reportdock.schemas import TABLE_SCHEMAS
from tests.extremes import generate_edge_case_tables
from tests.tables import assert_same_rows, read_source, run_reference_sql, write_source

JOBS_WITH_SQL_SPEC = sorted(JOBS.keys() & specifications.names())

NULLABLE_COLUMNS = {
    "listing_pages": ["html"],
    "scrape_runs": list(TABLE_SCHEMAS["scrape_runs"])[2:],
    "broker_research": sorted(
        TABLE_SCHEMAS["broker_research"].keys() - {"country", "versionid"}
    ),
    "research_staging": sorted(
        TABLE_SCHEMAS["research_staging"].keys() - {"country", "versionid"}
    ),
    "companyinfo": list(TABLE_SCHEMAS["companyinfo"])[1:],
    "company_mapping": list(TABLE_SCHEMAS["company_mapping"]),
    "company_track": list(TABLE_SCHEMAS["company_track"]),
}
# Columns that look like a key but are not unique.
NON_UNIQUE_COLUMNS = {
    "listing_pages": ["run_id", "country"],
    "scrape_runs": ["broker_list", "started_at"],
    "broker_research": ["country", "versionid"],
    "research_staging": ["country", "versionid"],
    "companyinfo": ["companyid"],
    "company_mapping": ["snowflake_companyid"],
    "company_track": ["snowflake_companyid"],
    "downloaded_files": ["file_name", "arrived_at"],
    "batch_files": ["written_at"],
}


def inject_edge_cases(table_name: str, rows: list[dict]) -> list[dict]:
    """Inject nulls, duplicate keys, ties and a hot key in place, and return the rows."""
    rng = random.Random(table_name)
    for row in rows:
        row |= {
            column: None
            for column in NULLABLE_COLUMNS.get(table_name, [])
            if rng.random() < 0.03
        }
        if rng.random() < 0.2:
            source_row = rng.choice([rows[0], rng.choice(rows)])
            row |= {
                column: source_row[column]
                for column in NON_UNIQUE_COLUMNS.get(table_name, [])
            }
    return rows


@pytest.fixture(scope="module")
def sources(data_root, tmp_path_factory):
    tables = {
        name: inject_edge_cases(name, read_source(data_root / "sf0.01", name))
        for name in TABLE_SCHEMAS
    }
    return {
        "rough": write_source(tmp_path_factory.mktemp("rough"), **tables),
        "extreme": write_source(
            tmp_path_factory.mktemp("extreme"), **generate_edge_case_tables(seed=1)
        ),
        "empty": write_source(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(spark, sources, request):
    """Yield a future per selected (job, source). Small jobs are mostly idle, so run them concurrently."""

    def run_job(name, source):
        return JOBS[name](spark, sources[source]).toArrow()

    selected_tests = [
        test for test in request.session.items if "results" in test.fixturenames
    ]
    cases = [
        (test.callspec.params["name"], test.callspec.params["source"])
        for test in selected_tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name, source", list(product(JOBS_WITH_SQL_SPEC, ["rough", "extreme"]))
)
def test_job_matches_reference_sql(results, sources, name, source):
    expected = run_reference_sql(sources[source], name)
    assert expected.num_rows > 0
    assert_same_rows(results[name, source].result(), expected)


@pytest.mark.parametrize("name, source", [(name, "empty") for name in JOBS])
def test_empty_input_returns_empty_result(results, name, source):
    assert results[name, source].result().num_rows == 0
