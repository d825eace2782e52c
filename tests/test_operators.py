"""Test the generic operators against brute-force results on skewed data."""

import random
from collections import Counter
from functools import partial
from itertools import accumulate, combinations, groupby

import pytest
from pyspark.sql import functions as F

from reportdock.operators import joins, ordering
from reportdock.operators.components import (
    connected_components,
    build_edges_by_shared_value,
)
from reportdock.operators.intervals import find_overlapping_pairs
from tests.samples import at
from tests.tables import to_multiset, values


def generate_skewed_keys(count: int) -> list[int]:
    rng = random.Random(count)
    return [rng.choice([0, rng.randrange(20)]) for _ in range(count)]


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_first_and_last_per_key_return_whole_rows_with_nulls_first(spark):
    rows = [(1, None, "z"), (1, 2, None), (1, 2, "é"), (1, 2, "z"), (2, None, None)]
    df = spark.createDataFrame(rows, "key int, rank int, text string")
    assert values(ordering.first_per_key(df, ["key"], ["rank"])) == [rows[0], rows[4]]
    counted_df = ordering.last_per_key(df, ["key"], ["rank"], F.count("*").alias("n"))
    assert values(counted_df) == [(1, 2, "é", 4), (2, None, None, 1)]


def test_running_totals_across_partitions(spark, many_slices):
    rows = [(key, n, n % 5) for n, key in enumerate(generate_skewed_keys(500))]
    df = spark.createDataFrame(rows, "key int, n int, amount int")
    expected = []
    for _, group in groupby(sorted(rows, reverse=True), key=lambda row: row[0]):
        group = list(group)
        expected += [
            (*r, total) for r, total in zip(group, accumulate(r[2] for r in group))
        ]
    totals_df = ordering.add_running_totals(
        df, ["key"], [F.desc("n")], {"total": F.col("amount")}
    )
    assert to_multiset(totals_df) == Counter(expected)
    assert values(ordering.add_row_numbers(df, [], ["n"], "place"), "n", "place") == [
        (n, n + 1) for n in range(500)
    ]


@pytest.mark.parametrize("count", [0, 3, 4, 57, 100, 2**40])
def test_first_rows_across_partitions(spark, many_slices, count):
    top_df = ordering.first_rows(spark.range(100), [F.desc("id")], count)
    assert values(top_df) == list(range(max(100 - count, 0), 100))


def test_collapses_consecutive_rows_across_partitions(spark, many_slices):
    rng = random.Random(2)
    rows = [
        (key, n, rng.choice([None] * 6 + ["a"]))
        for n, key in enumerate(generate_skewed_keys(400))
    ]
    rows += [(99, n, "same") for n in range(300)]
    expected = []
    for key, group in groupby(sorted(rows), key=lambda row: row[0]):
        for number, (value, run_rows) in enumerate(
            groupby(group, key=lambda row: row[2]), 1
        ):
            run_rows = list(run_rows)
            expected.append((key, number, value, len(run_rows), run_rows[0][1]))
    df = spark.createDataFrame(rows, "key int, n int, text string")
    actual_df = ordering.collapse_consecutive_rows(df, ["key"], ["n"], ["text"])
    assert to_multiset(actual_df.withColumn("start", F.col("start.n"))) == Counter(
        expected
    )


def test_duplicate_keys_do_not_fan_out_and_null_keys_do_not_match(spark):
    left_df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "key int")
    right_df = spark.createDataFrame([(1,), (1,), (3,), (None,)], "key int")
    assert values(joins.present_in(left_df, right_df, ["key"])) == [1, 1]
    assert values(joins.absent_from(left_df, right_df, ["key"])) == [None, 2]
    flagged_df = joins.flag_key_exists(left_df, right_df, ["key"], "there")
    assert values(flagged_df) == [(None, False), (1, True), (1, True), (2, False)]


def test_deduplicates_hot_keys_and_preserves_all_distinct_keys(spark):
    keys = [*range(5000), 1, *[2, None] * 500]
    df = spark.createDataFrame([(key,) for key in keys], "key int")
    key_counts = Counter(values(joins.deduplicate_hot_keys(df, ["key"])))
    assert key_counts.keys() == set(keys)
    assert key_counts[2] == key_counts[None] == 1


@pytest.mark.parametrize("copies", [0, 1, 2, 500])
def test_anti_join_with_few_repeats_hint_handles_any_duplicate_count(spark, copies):
    left_df = spark.createDataFrame([(1,), (1,), (2,), (2,), (None,)], "key int")
    right_df = spark.createDataFrame([(1,), (3,), (None,)] * copies, "key int")
    unmatched_df = joins.absent_from(left_df, right_df, ["key"], few_repeats=True)
    assert values(unmatched_df) == ([None, 2, 2] if copies else [None, 1, 1, 2, 2])


@pytest.mark.parametrize(
    "join",
    [joins.present_in, joins.absent_from, partial(joins.absent_from, few_repeats=True)],
)
def test_skew_join_splits_hot_key_between_aggregations(spark, configure, join):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    left_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "hash(id) AS x"
    )
    right_df = spark.range(1000).toDF("key")
    assert "skew=true" in get_final_plan(
        join(left_df, right_df, ["key"]).groupBy("key").sum("x")
    )


def test_join_to_files_shuffles_only_above_broadcast_threshold(spark, monkeypatch):
    files_df = spark.range(5).selectExpr("id", "binary('x') AS content")
    assert "BroadcastHashJoin" in get_final_plan(
        joins.join_to_files(files_df, spark.range(3), ["id"])
    )
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 2)
    joined_df = joins.join_to_files(files_df, spark.range(3), ["id"])
    assert "Broadcast" not in get_final_plan(joined_df)
    assert values(joined_df, "id") == [0, 1, 2]


def test_range_filter_is_inclusive_and_matches_nothing_for_empty_batch(spark):
    df = spark.createDataFrame(
        [(n, at(n)) for n in range(6)], "id bigint, moment timestamp"
    )
    for column in df.columns:
        in_range = joins.in_range_of(df.filter("id IN (1, 3)"), column)
        assert values(df.filter(in_range), "id") == [1, 2, 3]
        assert df.filter(joins.in_range_of(df.limit(0), column)).isEmpty()


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = (
        list(zip(chain, chain[1:]))
        + [(2000, leaf) for leaf in range(1000, 1200)]
        + [(5, 5)]
    )
    edges += [
        (rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(120)
    ]
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    expected = {
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    }
    actual_df = connected_components(
        spark.createDataFrame(edges, "node bigint, other bigint")
    )
    assert to_multiset(actual_df) == Counter(expected)


def test_shared_value_builds_star_edges_instead_of_all_pairs(spark):
    df = spark.range(100).selectExpr("id", "IF(id < 90, 'hub', NULL) AS code")
    assert values(build_edges_by_shared_value(df, "id", "code")) == [
        (n, 0) for n in range(90)
    ]


def test_overlaps_include_touching_and_zero_length_intervals(
    spark, many_slices, monkeypatch
):
    monkeypatch.setattr("reportdock.operators.intervals._BLOCK", 3)
    rng = random.Random(4)
    intervals = []
    for n, scope in enumerate(generate_skewed_keys(200)):
        start = rng.randrange(100)
        intervals.append((scope, n, start, start + rng.choice([0, 0, 1, 5, 90])))
    expected = [
        (a[1], b[1], max(a[2], b[2]), min(a[3], b[3]))
        for a, b in combinations(intervals, 2)
        if a[0] == b[0] and max(a[2], b[2]) <= min(a[3], b[3])
    ]
    pairs_df = find_overlapping_pairs(
        spark.createDataFrame(intervals, "scope int, id int, start int, end int")
    )
    assert (
        sorted((*sorted(pair[:2]), *pair[2:]) for pair in values(pairs_df)) == expected
    )
