"""Test archive repair and SQL queries over stored tables."""

import pytest
from pyspark.errors import ParseException

from reportdock import Workspace
from reportdock.plans.repair import archive_repair
from tests.samples import (
    at,
    make_download,
    make_download_link,
    path_of,
    make_pdf,
    make_pdf_downloads,
    record,
    staged,
)
from tests.tables import run, values


def stored(key: str, size: int = 9) -> dict:
    return {"object_key": key, "size_bytes": size, "last_modified": at()}


def test_repair_uses_first_applicable_action_and_recovers_from_interruption(
    workspace, stopped_before
):
    ws = workspace(
        broker_research=[
            *(record(n, path_to_s3="wrong") for n in (1, 1, 2, 3, 4)),
            record(1, snowflake_companyid=None, path_to_s3="wrong"),
            *map(record, (5, 6)),
        ],
        archive_objects=[
            *map(stored, [path_of(1), path_of(2, company=8), path_of(6)]),
            stored(path_of(3), size=0),
        ],
        downloaded_files=[
            *make_pdf_downloads(1, 2, 3),
            make_download(9, "3.pdf", content=b"", arrived_at=at(9)),
        ],
        research_staging=[staged(3), staged(4)],
    )
    assert values(archive_repair(ws.spark, ws.source)) == [
        (path_of(1), 2, "relink", None, None),
        (path_of(2), 1, "copy", path_of(2, 8), None),
        (path_of(3), 1, "restore", "3.pdf", 3),
        (path_of(4), 1, "refetch", make_download_link(4), None),
        (path_of(5), 0, "lost", None, None),
    ]
    with stopped_before("broker_research"):
        run(archive_repair, ws)
    run(archive_repair, ws)
    paths = values(ws.reports.read(), "path_to_s3")
    assert paths == [*map(path_of, (1, 1, 3, 5, 6)), "wrong", "wrong", "wrong"]
    restored_df = ws.archive.read().dropna(subset="content")
    assert values(restored_df, "object_key", "content") == [(path_of(3), make_pdf(3))]
    assert values(ws.published("objects_to_copy")) == [(path_of(2, 8), path_of(2))]
    assert values(ws.published("refetch_queue"), "object_key") == [path_of(4)]
    assert values(ws.published("lost_reports"), "versionid") == [5]


def test_sql_reads_current_rows_of_all_tables_in_new_session(spark, workspace):
    ws = workspace(broker_research=[record(1), record(2)])
    notes = ws.table("notes", {"versionid": "bigint", "note": "string"}, ["versionid"])
    for note in ("old", "{new}"):
        notes.upsert(
            spark.range(1, 3).selectExpr("id AS versionid", f"'{note}' AS note")
        )
    ws.reports.delete(ws.reports.read().filter("versionid = 1"))

    reopened_ws = Workspace(spark.newSession(), ws.source, ws.settings)
    statement = """WITH long AS (SELECT * FROM Broker_Research WHERE pages > :least)
        SELECT versionid, note = '{new}' FROM long JOIN notes USING (versionid);"""
    assert [tuple(row) for row in reopened_ws.sql(statement, least=3).collect()] == [
        (2, True)
    ]
    assert reopened_ws.sql("TABLE notes").columns == ["versionid", "note"]
    with pytest.raises(ParseException):
        reopened_ws.sql("DELETE FROM broker_research")
