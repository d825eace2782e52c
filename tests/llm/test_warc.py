"""Tests for WARC archives. The pages and deliberately corrupted files are synthetic."""

import base64
import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest

from reportdock.llm import queries
from reportdock.llm.warc import (
    list_archives,
    read_archives,
    restore_payloads,
    write_archives,
)
from reportdock.llm.warc_records import (
    CorruptArchiveError,
    encode_record,
    read_records_in_range,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    make_df,
    prose,
    collect_sorted_rows,
    write_corpus,
)

HTML_SAMPLES = [
    *EDGE_CASE_TEXTS,
    "a\r\n\r\nWARC/1.1\r\n\r\n",
    prose(1, 100_000),
    *[prose(2)] * 3,
]
PAGES = [
    {"page_id": 100 - n, "url": f"https://example.org/{n}", "html": html}
    for n, html in enumerate(HTML_SAMPLES)
]


def make_gzip_member(record_id: int, block: bytes, level: int = 6) -> bytes:
    return encode_record(
        {"WARC-Type": "resource", "WARC-Record-ID": record_id}, block, level
    )


def read_in_splits(archive: bytes, split_bytes: int) -> list[bytes]:
    return [
        record.block
        for start in range(0, len(archive), split_bytes)
        for record in read_records_in_range(
            io.BytesIO(archive), len(archive), start, start + split_bytes
        )
    ]


@pytest.mark.parametrize("split", [1, 2, 3, 97, 8192, 10**9])
def test_each_record_is_read_by_exactly_one_split(split):
    blocks = [random.Random(n).randbytes(n * n * 20) for n in range(12)]
    archive = b"".join(make_gzip_member(n, block) for n, block in enumerate(blocks))
    assert read_in_splits(archive, split) == blocks


@pytest.mark.parametrize("inner_records", [1, 150])
def test_magic_bytes_and_nested_archives_in_payload_are_not_parsed_as_records(
    inner_records,
):
    nested_archive = b"".join(
        make_gzip_member(n, random.Random(n).randbytes(1000))
        for n in range(inner_records)
    )
    blocks = [
        b"first",
        b"\x1f\x8b\x08" * 50 + gzip.compress(b"no record"),
        nested_archive,
        b"last",
    ]
    archive = b"".join(
        make_gzip_member(n, block, level=0) for n, block in enumerate(blocks)
    )
    assert nested_archive[:500] in archive
    assert read_in_splits(archive, len(archive) // 20) == blocks


@pytest.mark.parametrize("split", [50, 1000, 10**9])
@pytest.mark.parametrize("place", [0, 30, 5000, -1])
def test_corrupt_archive_raises_regardless_of_split_size(split, place):
    archive = bytearray(
        b"".join(
            make_gzip_member(n, random.Random(n).randbytes(700)) for n in range(12)
        )
    )
    with pytest.raises(CorruptArchiveError):
        read_in_splits(bytes(archive[:-9]), split)
    archive[place] ^= 0xFF
    with pytest.raises(CorruptArchiveError):
        read_in_splits(bytes(archive), split)


def test_round_trip_returns_every_page_with_digest(spark, tmp_path):
    expected, first_id_by_payload = [], {}
    for page in sorted(PAGES, key=lambda page: page["page_id"]):
        payload = (page["html"] or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page["page_id"])
        expected.append(
            {
                "page_id": page["page_id"],
                "payload_bytes": len(payload),
                "payload_digest": base64.b32encode(
                    hashlib.sha1(payload).digest()
                ).decode(),
                "record_type": (
                    "response" if original_id == page["page_id"] else "revisit"
                ),
                "refers_to": None if original_id == page["page_id"] else original_id,
            }
        )
    assert (
        collect_sorted_rows(
            queries.warc_round_trip(spark, write_corpus(tmp_path, pages=PAGES))
        )
        == expected
    )


def test_archives_are_valid_gzip_and_round_trip_with_small_splits(spark, tmp_path):
    output_dir = tmp_path / "a crawl of 100%"
    write_archives(make_df(spark, "pages", PAGES).repartition(3), str(output_dir))
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(output_dir).iterdir()
    )
    assert decompressed.count(b"WARC/1.1\r\nWARC-Type: re") == len(PAGES)

    records = read_archives(
        list_archives(spark, str(output_dir)), split_bytes=5000
    ).collect()
    payloads = {record.record_id: record.payload for record in records}
    restored = {
        r.url: payloads[r.headers.get("warc-refers-to", r.record_id)] for r in records
    }
    assert restored == {page["url"]: (page["html"] or "").encode() for page in PAGES}


def test_restores_revisit_payloads_unless_original_is_missing(spark, tmp_path):
    duplicates = [
        {"page_id": n, "url": f"http://a.test/{n}", "html": "hot"}
        for n in range(200, 500)
    ]
    pages = [*PAGES, duplicates[0], *duplicates]
    records = read_archives(
        write_archives(make_df(spark, "pages", pages), str(tmp_path))
    )
    restored = restore_payloads(records).select("url", "payload").collect()
    assert sorted(restored) == sorted(
        (row["url"], (row["html"] or "").encode()) for row in pages
    )
    unmatched_df = restore_payloads(records.filter("record_type = 'revisit'"))
    assert set(column(unmatched_df, "payload")) == {None}


def test_partition_count_scales_with_archive_size(spark):
    # The read is planned but never executed, so the file does not need to exist.
    files = spark.sql(f"SELECT 'file:///crawl.warc.gz' AS path, {1 << 36} AS length")
    assert read_archives(files).rdd.getNumPartitions() == 512


def test_handles_small_payloads_and_edge_case_urls_and_ids(spark, tmp_path):
    pages = [
        {"page_id": 1, "url": None, "html": "tiny"},
        {
            "page_id": 2,
            "url": "http://é.example/a b\r\nWARC-Type: forged",
            "html": "tiny",
        },
        *[{"page_id": 3, "url": "http://z.example/3", "html": "long enough"}] * 2,
        {"page_id": None, "url": "http://z.example/4", "html": "long enough"},
    ]
    files = write_archives(
        make_df(spark, "pages", pages), str(tmp_path), min_revisit_bytes=5
    )
    records = read_archives(files.union(files)).select("url", "record_type")
    default_url, *_, escaped_url = column(records, "url")
    assert (default_url, escaped_url) == (
        "about:blank",
        "http://é.example/a%20b%0D%0AWARC-Type:%20forged",
    )
    assert column(records, "record_type") == ["response"] * 3 + ["revisit", "response"]
