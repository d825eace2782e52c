"""Atomic, append-only commits for job outputs.

Overwriting a folder deletes its contents first, so a failed write loses the existing data. Instead,
each write goes to a new numbered subfolder and is committed once its `_SUCCESS` marker exists.
Nothing is ever overwritten, moved or deleted. Assumes a single writer at a time.
"""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrameWriter, SparkSession

from reportdock.sources.folders import glob_paths, write_text

_SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@dataclass(frozen=True)
class Edition:
    """A single commit, stored in the subfolder `<number>` or `<number>-<label>`."""

    path: str = field(compare=False)
    number: int
    label: str

    @classmethod
    def at(cls, path: str) -> "Edition":
        """Parse the commit number and label from a subfolder path."""
        number, _, label = path.rpartition("/")[2].partition("-")
        return cls(path, int(number), label)


class CommitLog:
    """A log of sequentially numbered commits in one folder.

    A commit may have a label, such as a date or a micro-batch ID. A write whose label is already
    committed is skipped, which makes retries idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def complete(self) -> list[Edition]:
        """Return the completed commits, oldest first."""
        markers = glob_paths(self.spark, f"{self.folder}/[0-9]*/{_SUCCESS_MARKER}")
        commits = (Edition.at(marker.rpartition("/")[0]) for marker in markers)
        return sorted(commits, key=lambda commit: commit.number)

    def latest(self) -> Edition:
        """Return the latest completed commit, which supersedes the earlier ones."""
        commits = self.complete()
        if not commits:
            raise FileNotFoundError(f"nothing has been published in {self.folder}")
        return commits[-1]

    def labelled(self, label: str) -> Edition | None:
        """Return the completed commit with this label, if any."""
        if not label:
            return None
        return next(
            (commit for commit in self.complete() if commit.label == label), None
        )

    def publish(self, writer: DataFrameWriter, label: str = "") -> Edition:
        """Save a configured writer's output as the next commit."""
        return self.publish_numbered(lambda _: writer, label)

    def publish_numbered(
        self, writer_factory: Callable[[int], DataFrameWriter], label: str = ""
    ) -> Edition:
        """Like `publish`, but build the writer from the new commit's number."""
        commit = self.labelled(label)
        if commit is None:
            commit = self._next(label)
            writer_factory(commit.number).option(_SUCCESS_MARKER_OPTION, True).save(
                commit.path
            )
        return commit

    def publish_files(
        self, write_files: Callable[[str], None], label: str = ""
    ) -> Edition:
        """Call `write_files` with the next commit's folder, then mark the commit complete."""
        commit = self.labelled(label)
        if commit is None:
            commit = self._next(label)
            write_files(commit.path)
            write_text(self.spark, f"{commit.path}/{_SUCCESS_MARKER}", "")
        return commit

    def publish_text(self, file_name: str, text: str, label: str = "") -> Edition:
        """Commit one small text file. This works even when Spark jobs are failing."""
        return self.publish_files(
            lambda path: write_text(self.spark, f"{path}/{file_name}", text), label
        )

    def _next(self, label: str) -> Edition:
        existing_paths = glob_paths(self.spark, f"{self.folder}/[0-9]*")
        number = 1 + max(
            (Edition.at(path).number for path in existing_paths), default=0
        )
        return Edition.at(
            f"{self.folder}/{number:08d}" + (f"-{label}" if label else "")
        )
