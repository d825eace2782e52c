"""Skew-resistant first/last row selection, row numbering and running totals.

A window partitioned by a key sends all rows of that key to one task. Row selection therefore uses
aggregations, which reduce each group before the shuffle. Numbering range-partitions the rows, works
within each partition and exchanges only one summary row per partition and group.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportdock.sources.folders import materialize

Order = Sequence[Column | str]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the first row per key by `order_by`, then the other columns; nulls sort first."""
    return _pick_per_key(F.min, df, keys, order_by, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last row per key by `order_by`, then the other columns; nulls sort first."""
    return _pick_per_key(F.max, df, keys, order_by, aggregates)


def first_rows(df: DataFrame, order_by: Order, limit: int) -> DataFrame:
    """Like `orderBy(...).limit(limit)`, but for a limit that is too large for one task.

    Leading range partitions are kept in full, and only the one containing the cutoff is sorted.
    """
    partitioned = _range_partition(df, order_by)
    for partition_id, size in sorted(partitioned.groupBy("_slice").count().collect()):
        if size >= limit:
            tail = (
                partitioned.filter(F.col("_slice") == partition_id)
                .orderBy(*order_by)
                .limit(limit)
            )
            return (
                partitioned.filter(F.col("_slice") < partition_id)
                .union(tail)
                .drop("_slice")
            )
        limit -= size
    return partitioned.drop("_slice")


def add_row_numbers(
    df: DataFrame, group_by: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, or across all rows if `group_by` is empty."""
    return add_running_totals(df, group_by, order_by, {output_col: F.lit(1)})


def add_running_totals(
    df: DataFrame, group_by: Sequence[str], order_by: Order, amounts: dict[str, Column]
) -> DataFrame:
    """Add a per-group running total of each integer amount, including the current row.

    Group columns and amounts must not be null, and `order_by` should have no ties.
    """
    partitioned = _range_partition(df, [*group_by, *order_by])
    partition_keys = ["_slice", *group_by]
    start = Window.unboundedPreceding
    offset_window = (
        Window.partitionBy(*group_by).orderBy("_slice").rowsBetween(start, -1)
    )
    local_window = (
        Window.partitionBy(*partition_keys).orderBy(*order_by).rowsBetween(start, 0)
    )

    subtotals = partitioned.groupBy(*partition_keys).agg(
        *(F.sum(x).alias(name) for name, x in amounts.items())
    )
    offsets = F.struct(
        *(F.zeroifnull(F.sum(name).over(offset_window)).alias(name) for name in amounts)
    )
    totals = {
        name: F.col(f"_carried.{name}") + F.sum(amount).over(local_window)
        for name, amount in amounts.items()
    }
    with_offsets = partitioned.join(
        subtotals.select(*partition_keys, offsets.alias("_carried")), partition_keys
    )
    return with_offsets.withColumns(totals).drop("_slice", "_carried")


def collapse_consecutive_rows(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Collapse consecutive rows with equal `value_cols` into one row (gaps and islands).

    Returns the group columns, a 1-based `stretch_no`, the value columns, `length`, and `start`, a
    struct of the order columns of the island's first row. Values are compared null-safely; group
    columns must not be null.
    """
    packed = df.select(*group_by, *order_by, F.struct(*value_cols).alias("value"))
    partitioned = _range_partition(packed, [*group_by, *order_by])
    partition_keys = ["_slice", *group_by]
    local_window = Window.partitionBy(*partition_keys).orderBy(*order_by)
    starts_island = ~F.col("value").eqNullSafe(F.lag("value").over(local_window))
    local_islands = (
        partitioned.withColumn("opens", starts_island.cast("int"))
        .withColumn("piece_no", F.sum("opens").over(local_window))
        .groupBy(*partition_keys, "piece_no", "value")
        .agg(F.count("*").alias("length"), F.min(F.struct(*order_by)).alias("start"))
    )

    # A partition's first island continues the previous partition's last one if their values match.
    boundaries = local_islands.groupBy(*partition_keys).agg(
        F.min_by("value", "piece_no").alias("first_value"),
        F.max_by("value", "piece_no").alias("last_value"),
        F.max("piece_no").alias("pieces"),
    )
    offset_window = Window.partitionBy(*group_by).orderBy("_slice")
    continues_island = F.col("first_value").eqNullSafe(
        F.lag("last_value").over(offset_window)
    )
    offsets = boundaries.withColumn(
        "opened", F.col("pieces") - continues_island.cast("int")
    ).select(
        *partition_keys,
        (F.sum("opened").over(offset_window) - F.col("pieces")).alias("carried"),
    )
    return (
        local_islands.join(offsets, partition_keys)
        .groupBy(*group_by, F.expr("carried + piece_no AS stretch_no"), "value")
        .agg(F.sum("length").alias("length"), F.min("start").alias("start"))
        .select(*group_by, "stretch_no", "value.*", "length", "start")
    )


def _pick_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    columns = df.columns
    sort_cols = [
        *order_by,
        *(name for name in columns if name not in (*keys, *order_by)),
    ]
    row_struct = F.expr(f"struct({', '.join(sort_cols)})")
    aggregated = df.groupBy(*keys).agg(agg_func(row_struct).alias("_row"), *aggregates)
    select_exprs = [name if name in keys else f"_row.{name}" for name in columns]
    return aggregated.selectExpr(*select_exprs, *aggregated.columns[len(keys) + 1 :])


def _range_partition(df: DataFrame, order_by: Order) -> DataFrame:
    """Add the range partition id as `_slice`. Materialized because the range bounds are sampled."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn("_slice", F.spark_partition_id())
    )
