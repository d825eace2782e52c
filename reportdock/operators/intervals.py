"""Find overlapping time intervals without comparing all pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportdock.operators.ordering import add_running_totals

# An interval's matches are split into blocks of this size to spread long lists across tasks.
_BLOCK = 4096


def find_overlapping_pairs(intervals: DataFrame) -> DataFrame:
    """Return each overlapping pair (`id`, `other_id`) within a `scope`, with the overlap period.

    `intervals` has `scope`, a unique `id`, and inclusive `start` and `end` bounds. Sorted by start,
    the later intervals that overlap an interval are exactly those that start at or before its end.
    A sweep-line count of start events gives that range, so only overlapping pairs are generated,
    however large a scope is.
    """
    events = intervals.selectExpr(
        "*", "stack(2, start, 1, end, 0) AS (moment, is_start)"
    )
    event_order = ["scope", "moment", F.desc("is_start"), "id"]
    ranked = (
        add_running_totals(events, [], event_order, {"starts": F.col("is_start")})
        .groupBy("id", "start", "end")
        .agg(F.min("starts").alias("rank"), F.max("starts").alias("reach"))
    )
    overlapping_ranks = (
        ranked.filter("reach > rank")
        .withColumn("first", F.expr(f"explode(sequence(rank + 1, reach, {_BLOCK}))"))
        .hint("rebalance")
        .withColumn(
            "rank",
            F.expr(f"explode(sequence(first, least(reach, first + {_BLOCK} - 1)))"),
        )
        .select("id", "end", "rank")
    )
    other_intervals = ranked.selectExpr(
        "rank", "id AS other_id", "start", "end AS other_end"
    )
    return overlapping_ranks.join(other_intervals, "rank").selectExpr(
        "id", "other_id", "start AS overlap_from", "least(end, other_end) AS overlap_to"
    )
