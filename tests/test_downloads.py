"""Tests for download validation. The corrupt files are synthetic test data."""

from reportdock.plans import downloads
from tests.samples import make_download, make_pdf, staged
from tests.tables import assert_same_rows, run, values


def test_directory_source_matches_equivalent_table_source(spark, workspace, tmp_path):
    files = dict.fromkeys(
        ["1.pdf", "2.pdf", "4.pdf.crdownload", "4 (1).pdf", "4.PDF"], make_pdf()
    )
    files |= {
        "3.xlsx": b"PK",
        "download": b"x",
        "5.pdf": b"",
        "run_id=7/late/2.html": b"",
    }
    for name, content in (files | {"_SUCCESS": b"", ".trash/6.pdf": b""}).items():
        (tmp_path / "the folder" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "the folder" / name).write_bytes(content)
    work = workspace(
        {"folders": {"downloaded_files": str(tmp_path / "the folder")}},
        research_staging=[*map(staged, range(1, 7))],
        downloaded_files=[
            make_download(n, name.rpartition("/")[2], content=content)
            for n, (name, content) in enumerate(files.items())
        ],
    )
    outcomes_df = run(downloads.document_outcomes, work).drop("first_arrived_at")
    assert values(outcomes_df) == [
        (1, "pdf", 1),
        (2, "html", 2),
        (3, "office", 1),
        (4, "missing", 0),
        (5, "pdf", 1),
        (6, "missing", 0),
    ]
    assert_same_rows(
        outcomes_df,
        downloads.document_outcomes(spark, work.source).drop("first_arrived_at"),
    )
    integrity_df = run(downloads.download_integrity, work).drop("file_id")
    assert_same_rows(
        integrity_df, downloads.download_integrity(spark, work.source).drop("file_id")
    )
    assert values(work.read("downloaded_files").filter("run_id = 7"), "file_name") == [
        "2.html"
    ]


def test_invalid_downloads_are_quarantined_with_content(workspace):
    cases = [
        ("1.PDF", b"%PDF-%%EOF" + b"\xff" * 1019, "ok"),
        ("2.pdf", b"%PDF-%%EOF" + b"\xff" * 1020, "truncated"),
        ("3.pdf", b"<p>Sign in</p>", "wrong_kind"),
        ("4.pdf.crdownload", make_pdf(), "unfinished"),
        ("5.crdownload", b"", "empty"),
        ("download", make_pdf(), "unknown_extension"),
        ("7.", make_pdf(), "unknown_extension"),
        ("8.xlsx", b"PK", "ok"),
        ("9.pdf", b"%PDF-\xf0%%EOF", "ok"),
    ]
    files = [
        make_download(n, name, content=content)
        for n, (name, content, _) in enumerate(cases)
    ]
    work = workspace(downloaded_files=files)
    verdicts = values(run(downloads.download_integrity, work), "file_id", "verdict")
    assert verdicts == [(n, case[2]) for n, case in enumerate(cases)]
    quarantined_df = work.published("quarantine/bad_downloads")
    invalid_cases = sorted(case for case in cases if case[2] != "ok")
    assert values(quarantined_df, "file_name", "content", "verdict") == invalid_cases
