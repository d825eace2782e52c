"""Tests for source tables backed by directories of raw files."""

import pytest

from reportdock.plans.archive import bundle_archive
from reportdock.plans.daily import daily_listing_ingest
from reportdock.streaming.monitors import stream_listing_progress
from tests.samples import (
    UNIVERSE,
    make_batch_file,
    make_page_html,
    path_of,
    make_pdf,
    record,
    make_row_html,
)
from tests.tables import run, values

FILE_TABLES = ["listing_pages", "downloaded_files", "batch_files", "zip_bundles"]


@pytest.fixture
def crawled(workspace, tmp_path):
    """Return a factory for workspaces that read all four file-backed tables from one directory."""

    def make_workspace(files: dict[str, bytes]):
        for relative_path, content in files.items():
            path = tmp_path / "crawl" / relative_path
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(content)
        table_dirs = dict.fromkeys(FILE_TABLES, str(tmp_path / "crawl"))
        return workspace(
            {"folders": table_dirs}, broker_research=[record(9)], **UNIVERSE
        )

    return make_workspace


def test_page_without_run_id_partition_raises(crawled):
    work = crawled(
        {"country=Veldrany/page_no=1/page.html": make_page_html([1]).encode()}
    )
    with pytest.raises(Exception, match="no run_id= folder above"):
        work.read("listing_pages").collect()
