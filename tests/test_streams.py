"""Test that streaming results are independent of input order, batch boundaries and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from reportdock.streaming import loads, monitors, runner
from tests.samples import (
    UNIVERSE,
    at,
    make_download,
    make_page,
    path_of,
    make_pdf,
    make_scrape_run,
    staged,
)
from tests.tables import append_to_source, run, values

# Each stream's input tables and the last table it writes in a micro-batch.
STREAMS = {
    "stream_listing_ingest": (["listing_pages"], "broker_research"),
    "stream_batch_upsert": (["batch_files"], "unsound_records"),
    "stream_backlog": (["research_staging"], "backlog_queue"),
    "stream_archive_documents": (["downloaded_files"], "stream_manifest"),
    "stream_document_match": (
        ["listing_pages", "downloaded_files"],
        "document_matches",
    ),
    "stream_country_counts": (["listing_pages"], "hourly_counts"),
    "stream_listing_progress": (["listing_pages"], "listing_progress"),
    "stream_quota_overrun": (["downloaded_files"], "quota_alerts"),
}


def test_batch_retry_after_completed_writes_is_idempotent(workspace, monkeypatch):
    def inject_failure(*_, **__):
        raise RuntimeError("stopped by the test")

    latest_download = make_download(1, "1.pdf", arrived_at=at(9))
    ws = workspace(research_staging=[staged(1)], downloaded_files=[latest_download])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(runner.StoredTable, "merge_changes", inject_failure)
        run(loads.stream_archive_documents, ws)
    append_to_source(ws.source, "downloaded_files", [make_download(2, "1.pdf")])
    assert values(run(loads.stream_archive_documents, ws), "file_id", "copies") == [
        (1, 2)
    ]
    assert values(ws.archive.read(), "object_key", "content") == [
        (path_of(1), make_pdf(1))
    ]


def test_late_file_replaces_timeout_and_match_window_is_inclusive(workspace):
    ws = workspace(listing_pages=[make_page(1, [1, 2], captured_at=at(119.5))])
    assert values(run(monitors.stream_document_match, ws), "file_id") == [None, None]
    delays = [-0.001, 0, 120, 120.001]
    files = [
        make_download(n, "1.pdf", arrived_at=at(119.5 + delay))
        for n, delay in enumerate(delays)
    ]
    append_to_source(
        ws.source,
        "downloaded_files",
        [*files, files[1] | {"file_id": 9, "run_id": None}],
    )
    matches = values(
        run(monitors.stream_document_match, ws), "versionid", "file_id", "wait_ms"
    )
    assert matches == [(1, 1, 0), (1, 2, 120_000), (2, None, None)]


def test_alerts_once_per_run_when_late_files_change_overrun_time(workspace):
    ws = workspace(
        {"files_per_batch": 1}, scrape_runs=[make_scrape_run(1, download_count=None)]
    )
    files = [make_download(n, f"{n}.pdf", arrived_at=at(n)) for n in range(7)]
    append_to_source(ws.source, "downloaded_files", files[1:])
    assert values(run(monitors.stream_quota_overrun, ws)) == [(1, 6, 5, at(6))]
    append_to_source(ws.source, "downloaded_files", files[:1])
    assert values(run(monitors.stream_quota_overrun, ws)) == [(1, 7, 5, at(5))]
    assert values(ws.table("quota_alerts", {"run_id": "bigint"}).read(), "run_id") == [
        1
    ]


def test_stream_retains_quarantine_cleans_temp_files_and_skips_writes_when_idle(
    workspace,
):
    ws = workspace(listing_pages=[make_page(1, [1], "Geographies: Oskarind")])
    checkpoint_dir = Path(ws.spark.conf.get("spark.checkpoint.dir"))
    initial_temp_paths = set(checkpoint_dir.iterdir())
    run(loads.stream_listing_ingest, ws)
    append_to_source(
        ws.source, "listing_pages", [make_page(2, [1], "Geographies: Oskarind")]
    )
    run(loads.stream_listing_ingest, ws)
    assert values(ws.ever_published("quarantine/misfiltered_pages"), "page_id") == [
        1,
        2,
    ]
    assert set(checkpoint_dir.iterdir()) == initial_temp_paths

    output_paths = set(Path(ws.folder).rglob("*"))
    run(loads.stream_listing_ingest, ws)
    assert set(Path(ws.folder).rglob("*")) == output_paths


def test_streams_documents_from_download_directory(workspace, tmp_path):
    download_dir = tmp_path / "downloads"
    download_dir.mkdir()
    settings = {"folders": {"downloaded_files": str(download_dir)}}
    ws = workspace(settings, research_staging=[staged(1), staged(2)])
    for versionid in (1, 2):
        (download_dir / f"{versionid}.pdf").write_bytes(make_pdf(versionid))
        run(loads.stream_archive_documents, ws)
    assert values(ws.archive.read(), "content") == [make_pdf(1), make_pdf(2)]


def test_polling_stream_runs_until_stopped(spark, workspace):
    ws = workspace({"poll_seconds": 1}, **UNIVERSE)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(run, loads.stream_backlog, ws)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            append_to_source(ws.source, "research_staging", [staged(1)])
            # Call twice: the first call may return after a poll that started before the append.
            for _ in range(2):
                query.processAllAvailable()
        finally:
            query.stop()
    assert values(future.result(), "object_key") == [path_of(1)]
