"""Track which items a job has processed, atomically with the commit of their output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportdock.sources.editions import Edition, CommitLog
from reportdock.sources.stored_table import StoredTable


class ClaimLog:
    """A log of the items claimed by a job's numbered passes, each ending in a single commit.

    A pass claims its items before processing them, but the claim takes effect only once the pass
    commits to `commit_log`. This gives exactly-once processing, even if items arrive late or a pass
    fails partway through.
    """

    def __init__(self, claims: StoredTable, commit_log: CommitLog, name: str):
        self.claims = claims
        self.name = name
        job_commits = [
            commit
            for commit in commit_log.complete()
            if commit.label.startswith(f"{name}-")
        ]
        self.last: Edition | None = job_commits[-1] if job_commits else None
        self.passes = int(self.last.label.removeprefix(f"{name}-")) if self.last else 0

    def pending(self, items_df: DataFrame) -> DataFrame:
        """Return the items not claimed by any committed pass."""
        if not self.last:
            return items_df
        processed_df = self.claims.read().filter(F.col("pass_no") <= self.passes)
        return items_df.join(processed_df, self._keys(), "left_anti")

    def claim(self, items_df: DataFrame) -> str:
        """Claim items for the next pass and return the label that its commit must use."""
        pass_no = F.lit(self.passes + 1).cast("bigint").alias("pass_no")
        self.claims.upsert(items_df.select(*self._keys(), pass_no))
        self.claims.merge_changes()
        return f"{self.name}-{self.passes + 1}"

    def _keys(self) -> list[str]:
        return [name for name in self.claims.schema if name != "pass_no"]
