"""Tests for table maintenance jobs: persisted outputs and idempotency."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reportdock.plans import companies, listings, maintenance
from reportdock.schemas import RECORD_SCHEMA
from reportdock.sources.stored_table import SchemaMismatchError
from tests.samples import (
    COMPANY_ID,
    UNIVERSE,
    at,
    make_download_link,
    make_page,
    path_of,
    record,
    make_row_html,
    staged,
)
from tests.tables import assert_same_rows, run, values


def test_upsert_staging_is_idempotent(workspace):
    work = workspace(
        broker_research=[record(1), record(1), record(2)],
        research_staging=[
            staged(1, headline=None),
            staged(3),
            staged(3, snowflake_companyid=None),
        ],
    )
    first_run_df = run(maintenance.upsert_staging, work)
    assert values(first_run_df, "versionid", "path_to_s3", "origin") == [
        (1, path_of(1), "updated"),
        (2, path_of(2), "kept"),
        (3, None, "inserted"),
        (3, path_of(3), "inserted"),
    ]
    assert_same_rows(
        run(maintenance.upsert_staging, work).select(*RECORD_SCHEMA),
        first_run_df.select(*RECORD_SCHEMA),
    )


def test_upsert_rejects_staging_files_with_missing_column(workspace):
    work = workspace(broker_research=[record(1)], research_staging=[staged(1)])
    (staging_file,) = Path(work.source_path("research_staging")).iterdir()
    pq.write_table(pq.read_table(staging_file).drop_columns("headline"), staging_file)
    with pytest.raises(SchemaMismatchError, match="headline is absent"):
        run(maintenance.upsert_staging, work)
    assert values(work.reports.read(), "headline") == ["Results"]


def test_compaction_saves_dropped_duplicates(workspace, stopped_before):
    rows = [record(1)] * 3 + [record(1, date_published=None, pages=99), record(2)]
    work = workspace(broker_research=rows)
    with stopped_before("broker_research"):
        run(maintenance.target_compaction, work)
    assert work.reports.read().count() == 5

    compacted_df = run(maintenance.target_compaction, work)
    assert values(compacted_df, "versionid", "pages", "copies") == [
        (1, 12, 4),
        (2, 12, 1),
    ]
    assert values(work.published("dropped_repeats"), "pages", "copies") == [
        (12, 2),
        (99, 1),
    ]
    assert_same_rows(work.read("broker_research"), compacted_df.drop("copies"))
    assert values(run(maintenance.target_compaction, work), "copies") == [1, 1]


def test_validation_writes_rule_violations_and_counts(workspace):
    rows = [
        record(1),
        record(2, pages=0),
        record(2),
        record(3, snowflake_companyid=None),
    ]
    work = workspace(broker_research=rows, **UNIVERSE)
    run(maintenance.target_validation, work)
    assert sorted(row.rules for row in work.published("rule_violations").collect()) == [
        ["outside_universe", "wrong_path"],
        ["repeated_key"],
        ["repeated_key", "bad_pages"],
    ]
    expected_counts = {
        "bad_pages": 1,
        "outside_universe": 1,
        "repeated_key": 2,
        "wrong_path": 1,
    }
    assert dict(values(work.published("rule_counts"))) == expected_counts


def test_date_repair_changes_only_dates(workspace):
    correct_date = date(2024, 3, 1)
    wrong_date = date(2024, 3, 5)
    work = workspace(
        broker_research=[
            record(1, date_published=wrong_date, pages=1),
            record(1),
            record(2),
        ],
        listing_pages=[
            make_page(1, [1]),
            make_page(2, [make_row_html(1, date="Yesterday")], captured_at=at(days=4)),
        ],
    )
    repaired_df = run(maintenance.loaded_date_repair, work)
    assert values(repaired_df, "versionid", "old_date", "new_date") == [
        (1, wrong_date, correct_date)
    ]
    assert run(maintenance.loaded_date_repair, work).isEmpty()
    stored_rows = values(work.reports.read(), "versionid", "pages", "date_published")
    assert stored_rows == [
        (1, 1, correct_date),
        (1, 12, correct_date),
        (2, 12, correct_date),
    ]


def test_purge_preserves_in_universe_rows_with_same_key_and_their_objects(workspace):
    out_of_universe_rows = [record(n, snowflake_companyid=5) for n in (1, 2, 2, 3)]
    objects = [
        {"object_key": path_of(n), "size_bytes": 1, "last_modified": at()}
        for n in (1, 2)
    ]
    rows = [*out_of_universe_rows, record(1), record(4, snowflake_companyid=None)]
    work = workspace(broker_research=rows, archive_objects=objects, **UNIVERSE)
    purged_rows = values(
        run(maintenance.out_of_universe_purge, work), "versionid", "frees_object"
    )
    assert purged_rows == [(1, False), (2, True), (2, True), (3, False)]
    assert values(work.published("purged_reports"), "versionid") == [1, 2, 2, 3]
    assert values(work.published("objects_to_remove")) == [path_of(2)]
    remaining_rows = values(work.reports.read(), "versionid", "snowflake_companyid")
    assert remaining_rows == [(1, COMPANY_ID), (4, None)]


def test_staging_refresh_is_idempotent(workspace):
    work = workspace(
        research_staging=[staged(1, path_to_s3=None)],
        listing_pages=[make_page(1, [1, 2, 2])],
    )
    assert values(run(listings.staging_refresh, work), "versionid") == [2]
    assert run(listings.staging_refresh, work).isEmpty()
    assert values(work.staging.read(), "versionid", "path_to_s3") == [
        (1, None),
        (2, make_download_link(2)),
    ]


def test_delete_tracked_companies_can_remove_all_rows(workspace):
    work = workspace(
        company_track=[{"snowflake_companyid": COMPANY_ID}] * 2,
        broker_research=[record(1)],
    )
    for _ in range(2):
        assert run(companies.delete_tracked_companies, work).isEmpty()
        assert work.tracking.read().isEmpty()
