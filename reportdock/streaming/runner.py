"""Helpers for streaming incoming files into stored tables.

Pages and files can arrive days late and must not be dropped. A watermark would drop them, and
without one Spark's state store would grow without bound. The streams therefore keep their state in
stored tables, and each micro-batch reads only the key range it affects.

Every write is tagged with the micro-batch's label. When Spark replays a batch after a restart,
committed writes are skipped, which gives exactly-once semantics.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from reportdock.operators.joins import in_range_of, present_in
from reportdock.sources.folders import scratch_scope
from reportdock.sources.stored_table import StoredTable
from reportdock.workspace import Workspace


def process_available_batches(
    workspace: Workspace,
    stream_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    output_tables: Sequence[StoredTable],
) -> None:
    """Call `process_batch(batch_df, label)` for each micro-batch since the last checkpoint.

    Changes to `output_tables` are compacted between batches to keep reads cheap.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(workspace.spark):
            process_batch(batch_df, f"{stream_name}-{batch_id}")
        for table in output_tables:
            table.merge_changes()

    poll_seconds = workspace.settings.poll_seconds
    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(run_batch).trigger(**trigger)
    writer.start(
        checkpointLocation=f"{workspace.folder}/progress/{stream_name}"
    ).awaitTermination()


def append_and_read_groups(
    fact_log: StoredTable, facts: DataFrame, label: str, group_keys: Sequence[str]
) -> DataFrame:
    """Append a batch's facts to the log and return all logged facts for the affected groups.

    The log scan is pruned on the first group key, which should increase over time.
    """
    commit = fact_log.upsert(facts, label)
    appended = fact_log.written_by(commit)
    if fact_log.editions.complete() == [commit]:
        return appended
    return present_in(
        fact_log.read().filter(in_range_of(appended, group_keys[0])),
        appended,
        group_keys,
    )
