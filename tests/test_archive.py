"""Tests for archiving documents from downloads and ZIP bundles."""

import hashlib
import io
import zipfile
from operator import itemgetter
from pathlib import Path

from reportdock.plans import archive
from tests.samples import (
    COUNTRY,
    at,
    make_download,
    path_of,
    make_pdf,
    make_pdf_downloads,
    record,
    staged,
    make_zip,
)
from tests.tables import read_source, run, values

DOWNLOADS = [
    make_download(1, "1.pdf", arrived_at=at(5)),
    make_download(2, "1.pdf"),
    make_download(3, "2.pdf"),
]
EXISTING_OBJECTS = [{"object_key": path_of(2), "size_bytes": 0, "last_modified": at()}]


def test_archive_documents_upserts_latest_download(workspace):
    reports = [record(1), record(1), record(1, snowflake_companyid=-1), record(2)]
    work = workspace(
        broker_research=reports,
        downloaded_files=DOWNLOADS,
        archive_objects=EXISTING_OBJECTS,
    )
    run(archive.archive_documents, work)
    expected = [
        (path_of(1, company=-1), make_pdf(1)),
        (path_of(1), make_pdf(1)),
        (path_of(2), make_pdf(3)),
    ]
    assert values(work.archive.read(), "object_key", "content") == expected
    manifest = values(work.published("archive_manifest"), "object_key", "sha256")
    assert manifest == [
        (key, hashlib.sha256(content).hexdigest()) for key, content in expected
    ]


def test_archive_if_absent_inserts_earliest_download_for_new_keys_only(workspace):
    staging_rows = [staged(1), staged(2)]
    work = workspace(
        research_staging=staging_rows,
        downloaded_files=DOWNLOADS,
        archive_objects=EXISTING_OBJECTS,
    )
    assert values(run(archive.archive_if_absent, work), "added") == [False, True]
    assert values(run(archive.archive_if_absent, work), "added") == [False, False]
    archived_objects = values(work.archive.read(), "object_key", "content")
    assert archived_objects == [(path_of(1), make_pdf(2)), (path_of(2), None)]


def test_export_writes_objects_to_report_paths(workspace):
    work = workspace(
        broker_research=[record(1), record(2)], downloaded_files=make_pdf_downloads(1)
    )
    assert values(run(archive.export_report_objects, work)) == [
        (COUNTRY, 1, len(make_pdf(1)))
    ]
    assert Path(work.folder, "objects", path_of(1)).read_bytes() == make_pdf(1)


def test_bundle_archive_matches_sequential_extraction(spark, data_root):
    source_dir = data_root / "sf0.01"
    existing_keys = {
        row["object_key"] for row in read_source(source_dir, "archive_objects")
    }
    bundles = read_source(source_dir, "zip_bundles")
    bundles.sort(key=itemgetter("downloaded_at", "bundle_id"))
    expected = {}
    for bundle in bundles:
        if not zipfile.is_zipfile(io.BytesIO(bundle["content"])):
            continue
        zip_file = zipfile.ZipFile(io.BytesIO(bundle["content"]))
        prefix = f"{bundle['country']}/{bundle['snowflake_companyid'] or -1}"
        for member in zip_file.infolist():
            if member.filename.endswith(".pdf"):
                key = f"{prefix}/{member.filename.split('/')[-1]}"
                data = zip_file.read(member)
                checksum = hashlib.sha256(data).hexdigest()
                expected[key] = (
                    key,
                    bundle["bundle_id"],
                    len(data),
                    checksum,
                    key in existing_keys,
                )
    assert values(archive.bundle_archive(spark, str(source_dir))) == sorted(
        expected.values()
    )


def test_corrupt_member_quarantines_entire_bundle(workspace):
    # The second bundle is corrupted on purpose, in a member that is not a PDF.
    contents = [
        make_zip(
            {"a/1.pdf": b"first", "b/c/1.pdf": b"last", "2.PDF": b"", "3.pdf/": b""}
        ),
        make_zip({"4.pdf": b"fine", "notes.txt": b"intact"}).replace(
            b"intact", b"broken"
        ),
        b"",
        make_zip({}),
    ]
    base_row = {"country": COUNTRY, "downloaded_at": at()}
    bundles = [
        base_row | {"bundle_id": n, "content": content}
        for n, content in enumerate(contents)
    ]
    work = workspace(zip_bundles=bundles)
    for replaces in (False, True):
        assert values(run(archive.bundle_archive, work), "replaces") == [replaces]
        archived_objects = values(work.archive.read(), "object_key", "content")
        assert archived_objects == [(path_of(1, company=-1), b"last")]
    assert values(work.published("quarantine/bad_bundles"), "bundle_id") == [1, 2]
