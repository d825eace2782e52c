import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from reportdock import Settings, Workspace, build_session
from reportdock.sources.editions import CommitLog
from tests.tables import write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session options for the duration of one test."""
    original_values = {}

    def set_options(options):
        for name, value in options.items():
            original_values.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_options
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def workspace(spark, tmp_path):
    """Build a persistent workspace from lists of source rows; omitted tables are empty."""

    def make_workspace(settings=None, **tables) -> Workspace:
        source = write_source(tmp_path / "source", **tables)
        return Workspace(
            spark, source, Settings(str(tmp_path / "work"), **(settings or {}))
        )

    return make_workspace


@pytest.fixture
def many_slices(configure):
    """Spread even small inputs over many partitions, so that groups span partition boundaries."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )


@pytest.fixture
def stopped_before(monkeypatch):
    """Return a context manager that fails a job before a write matching a folder suffix or label."""

    @contextmanager
    def inject_failure(suffix_or_label: str):
        original_next = CommitLog._next

        def next_or_fail(commit_log, label):
            if commit_log.folder.endswith(suffix_or_label) or label == suffix_or_label:
                raise RuntimeError("stopped by the test")
            return original_next(commit_log, label)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(CommitLog, "_next", next_or_fail)
            yield

    return inject_failure
