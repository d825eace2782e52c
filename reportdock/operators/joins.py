"""Skew-resistant join helpers.

The lookup side is deduplicated by join key before the shuffle. Skew on the other side is handled by
adaptive query execution (AQE), which splits hot keys across tasks, or avoids the shuffle if the
lookup side turns out to be small. When both sides are already unique per key, a plain `join` is
cheaper and just as safe. As in SQL, null keys never match.
"""

from collections.abc import Sequence
from itertools import pairwise
from math import sqrt
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Broadcast threshold. This many narrow rows take tens of megabytes on each executor.
BROADCAST_ROWS = 500_000
_TIME_RANGES = 16
# Number of hash buckets used to detect hot keys, regardless of table size.
_BUCKETS = 1024


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to `lookup_df`, which has one or a few rows per key, adding its non-key columns."""
    key_aliases = {key: f"_key_{key}" for key in keys}
    # AQE only splits a skewed join if its shuffle is not shared with an adjacent aggregation.
    # `greatest(k, k)` equals `k` but counts as a different partitioning, which prevents sharing.
    first_pair, *other_pairs = key_aliases.items()
    conditions = ["greatest({0}, {0}) = greatest({1}, {1})".format(*first_pair)]
    conditions += [f"{key} = {alias}" for key, alias in other_pairs]
    joined = rows.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined.drop(*key_aliases.values())


def present_in(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `other` (left semi join)."""
    return join_lookup(rows, distinct_keys(other, keys), keys, "left_semi")


def absent_from(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], few_repeats: bool = False
) -> DataFrame:
    """Return the rows whose key does not exist in `other` (left anti join).

    Set `few_repeats` if `other` is large and has few duplicate keys. This uses
    `deduplicate_hot_keys`, which saves one of the two shuffles of `other`.
    """
    other_keys = (
        deduplicate_hot_keys(other, keys) if few_repeats else distinct_keys(other, keys)
    )
    return join_lookup(rows, other_keys, keys, "left_anti")


def flag_key_exists(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key exists in `other`."""
    flagged = join_lookup(
        rows, distinct_keys(other, keys).selectExpr("*", f"true AS {flag_col}"), keys
    )
    return flagged.withColumn(flag_col, F.expr(f"{flag_col} IS NOT NULL"))


def distinct_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys. Map-side deduplication keeps hot keys from skewing the shuffle."""
    return rows.selectExpr(*keys).distinct()


def deduplicate_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return every key at least once and hot keys exactly once, which suffices for an anti join.

    Eagerly scans the keys once to count rows per hash bucket. A hot key skews its bucket, and only
    skewed buckets are shuffled for deduplication.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_BUCKETS))
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    median_size = median(
        bucket_sizes.get(bucket_id, 0) for bucket_id in range(_BUCKETS)
    )
    # Without skew, the standard deviation of a bucket's size is about the square root of that size.
    threshold = median_size + 8 * sqrt(median_size + 1)
    is_skewed = bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold]
    )
    return (
        rows.filter(~is_skewed)
        .selectExpr(*keys)
        .union(distinct_keys(rows.filter(is_skewed), keys))
    )


def join_to_files(
    files: DataFrame, file_refs: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join rows holding file contents with the narrow rows that reference them.

    `file_refs` should be materialized.
    """
    return files.join(apply_join_hint(file_refs), list(keys))


def apply_join_hint(narrow_df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a join hint to the narrow side based on its row count, which is computed if not given.

    A small input is broadcast, so the wide side is not shuffled. Otherwise a shuffle hash join
    shuffles the wide side once, without sorting it or holding it in memory.
    """
    can_broadcast = (
        narrow_df.count() if row_count is None else row_count
    ) <= BROADCAST_ROWS
    return narrow_df.hint("broadcast" if can_broadcast else "shuffle_hash")


def in_range_of(batch: DataFrame, column: str) -> Column:
    """Build a predicate that `column` is between its minimum and maximum in `batch`.

    Rows outside that range cannot match the batch. Ids and timestamps increase, so for a recent
    batch Parquet predicate pushdown skips most of the history. Eagerly scans `batch` once.
    """
    is_timestamp = dict(batch.dtypes)[column] == "timestamp"
    # Collect timestamps as epoch microseconds, since Python's local time is ambiguous when DST ends.
    value = f"unix_micros({column})" if is_timestamp else column
    bounds = [
        F.lit(bound)
        for bound in batch.selectExpr(f"min({value})", f"max({value})").first()
    ]
    return F.col(column).between(
        *(map(F.timestamp_micros, bounds) if is_timestamp else bounds)
    )


def fetch_files_by_id(
    files: DataFrame, file_refs: DataFrame, file_id: str, time_col: str
) -> DataFrame:
    """Join file contents to the narrow, materialized `file_refs` on file id and arrival time.

    Files are stored in arrival order, so pushing the times down lets the scan skip other files.
    The times are grouped into at most `_TIME_RANGES` ranges, split at the largest gaps, so one old
    file does not force a scan of all later history. Nothing is read if `file_refs` is empty.
    """
    timestamps = file_refs.select(F.unix_micros(time_col).alias("at"))
    by_day = timestamps.groupBy(F.expr("at DIV 86400000000"))
    days = sorted(
        row[1:] for row in by_day.agg(F.min("at"), F.max("at"), F.count("*")).collect()
    )
    indices_by_gap = sorted(
        range(1, len(days)), key=lambda i: days[i - 1][1] - days[i][0]
    )
    split_points = sorted({0, *indices_by_gap[: _TIME_RANGES - 1], len(days)})
    in_ranges = F.lit(False)
    for start, stop in pairwise(split_points):
        bounds = (
            F.timestamp_micros(F.lit(bound))
            for bound in (days[start][0], days[stop - 1][1])
        )
        in_ranges |= F.col(time_col).between(*bounds)
    hinted_refs = apply_join_hint(file_refs, sum(count for _, _, count in days))
    return files.filter(in_ranges).join(hinted_refs, [file_id, time_col])
