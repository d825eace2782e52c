"""Test stored tables, the commit log, CSV I/O, object storage and the shared directory."""

import codecs
import csv
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reportdock.sources import stored_table
from reportdock.sources.csv_files import csv_writer, read_csv
from reportdock.sources.editions import CommitLog
from reportdock.sources.folders import materialize, new_shared_path
from reportdock.sources.objects import put_objects
from reportdock.sources.stored_table import SchemaMismatchError, StoredTable
from tests.tables import values

SCHEMA = {"key": "int", "text": "string"}
SEED_ROWS = [(None, "keyless"), (1, "a"), (1, "a"), (2, "b")]


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "key int, text string")


@pytest.fixture
def table(spark, tmp_path, frame):
    table_dir = str(tmp_path / "a table")
    return StoredTable(
        spark, table_dir, SCHEMA, ["key"], seed=lambda: frame(*SEED_ROWS)
    )


def read_table_rows(table):
    return values(table.read(), *SCHEMA)


def test_upsert_replaces_all_rows_per_key_and_is_idempotent(table, frame):
    for _ in range(2):
        table.upsert(frame((1, None), (3, "c"), (3, "c")))
        assert read_table_rows(table) == [
            (None, "keyless"),
            (1, None),
            (2, "b"),
            (3, "c"),
            (3, "c"),
        ]


def test_random_upserts_and_deletes_match_in_memory_model(table, frame):
    rng, expected = random.Random(5), list(SEED_ROWS)
    for step in range(8):
        batch = [(rng.randrange(6), str(step)) for _ in range(3)]
        expected = [row for row in expected if row[0] not in dict(batch)]
        if step % 3 == 1:
            table.delete(frame(*batch, (None, "ignored")))
        else:
            table.upsert(frame(*batch))
            expected += batch
        table.compact(after=5)
        assert sorted(read_table_rows(table), key=repr) == sorted(expected, key=repr)
    assert [commit.number for commit in table.superseded()] == [1, 2, 3, 4, 5]


def test_merge_changes_preserves_rows_and_base_and_limits_directory_count(
    table, frame, monkeypatch
):
    monkeypatch.setattr(stored_table, "MERGE_AFTER", 3)
    table.delete(frame((1, None)))
    for step in range(9):
        for _ in range(2):
            table.upsert(frame((3 + step % 2, str(step))), f"batch-{step}")
            table.merge_changes()
    assert read_table_rows(table) == [(None, "keyless"), (2, "b"), (3, "8"), (4, "7")]
    commit_labels = {Path(file).parent.name[9:] for file in table.read().inputFiles()}
    assert commit_labels == {"merged-2-1", "batch-8"}
    assert len(table.editions.complete()) - len(table.superseded()) == 2


def test_compaction_range_partitions_by_key(table, frame, many_slices):
    table.upsert(frame(*((n * 37 % 200, "x") for n in range(200))))
    table.compact()
    by_file = table.read().dropna().groupBy(F.input_file_name())
    key_ranges = values(by_file.agg(F.min("key"), F.max("key")), "min(key)", "max(key)")
    bounds = [bound for key_range in key_ranges for bound in key_range]
    assert len(key_ranges) > 3 and bounds == sorted(bounds)


def test_delete_can_remove_all_rows(spark, tmp_path, frame):
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(frame((1, "a")))
    table.delete(frame((1, "")))
    assert read_table_rows(table) == []


def test_failed_write_leaves_table_unchanged(table, frame):
    snapshot_df = table.read()
    with pytest.raises(Exception, match="null key"):
        table.upsert(frame((1, "lost"), (None, "bad")))
    with pytest.raises(Exception, match="made to fail"):
        table.replace(
            frame((1, "x")).selectExpr(
                "key", "string(raise_error('made to fail')) text"
            )
        )
    assert read_table_rows(table) == SEED_ROWS
    table.upsert(frame((1, "new")))
    assert (1, "new") in read_table_rows(table)
    assert values(snapshot_df, *SCHEMA) == SEED_ROWS


@pytest.mark.parametrize(
    "columns", [["key"], ["string(key) AS key", "text"], ["*", "1 AS other"]]
)
def test_upsert_rejects_schema_mismatch(table, frame, columns):
    with pytest.raises(SchemaMismatchError):
        table.upsert(frame((1, "x")).selectExpr(*columns))
    assert table.editions.complete() == []


def test_labelled_append_is_idempotent_after_compaction(spark, tmp_path, frame):
    log = StoredTable(spark, str(tmp_path), SCHEMA)
    for label in ["day-1", "day-1", "day-2", "day-2"]:
        log.upsert(frame((1, label)), label)
        log.compact(after=2)
    assert read_table_rows(log) == [(1, "day-1"), (1, "day-2")]
    assert [commit.label for commit in log.superseded()] == ["day-1"]


def test_incomplete_commit_is_ignored(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        commit_log.latest()
    commit_log.publish_text("note.txt", "first")
    (tmp_path / "00000002").mkdir()
    assert commit_log.latest().number == 1
    assert commit_log.publish_text("note.txt", "São") == commit_log.latest()
    assert (tmp_path / "00000003" / "note.txt").read_text() == "São"


@pytest.mark.parametrize("encoding", ["UTF-16", "UTF-8"])
def test_csv_round_trips_arbitrary_text(spark, tmp_path, encoding):
    rng = random.Random(6)
    fragments = [
        *'a ,"\\\n\r\t#\0日😀\x85',
        "\r\n",
        "NA",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 5))) for _ in range(3000)]
    rows = [(text, n, text) for n, text in enumerate([*texts, "long" * 20_000, None])]
    schema = {"first": "string", "n": "int", "last": "string"}
    csv_dir = tmp_path / "csv"
    input_df = spark.createDataFrame(rows, "first string, n int, last string").coalesce(
        1
    )
    csv_writer(input_df, encoding).save(str(csv_dir))

    actual = values(
        read_csv(spark, str(csv_dir), schema, encoding), "n", "first", "last"
    )
    assert actual == [(n, text or None, text or None) for text, n, _ in rows]
    (file,) = csv_dir.glob("*.csv")
    assert file.read_bytes().startswith(codecs.BOM_UTF16_BE) == (encoding == "UTF-16")
    with file.open(encoding=encoding, newline="") as lines:
        assert [line["first"] for line in csv.DictReader(lines)] == [
            row[0] or "" for row in rows
        ]


def test_put_objects_prevents_path_traversal(spark, tmp_path):
    def write_objects(overwrite, *rows):
        documents_df = spark.createDataFrame(
            list(rows), "object_key string, content binary"
        )
        put_objects(documents_df, str(tmp_path / "the store"), overwrite)

    write_objects(
        True,
        ("São Torvão/1/a.pdf", b"old"),
        ("X/1/b.pdf", b"old"),
        ("../../c.pdf", b""),
    )
    write_objects(True, ("São Torvão/1/a.pdf", b"new"))
    write_objects(False, ("X/1/b.pdf", b"new"))
    files = [path for path in tmp_path.rglob("*") if path.is_file()]
    assert {
        str(path.relative_to(tmp_path / "the store")): path.read_bytes()
        for path in files
    } == {
        "São Torvão/1/a.pdf": b"new",
        "X/1/b.pdf": b"old",
        "%2E%2E/%2E%2E/c.pdf": b"",
    }


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(file.startswith(checkpoint_uri) for file in files)


def test_shared_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_shared_path(SimpleNamespace(sparkContext=context, conf={}), "scratch")
