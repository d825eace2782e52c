"""Tests for joining selected keys back to the full document rows."""

import pytest
from pyspark.sql import functions as F

from reportdock.llm.rows import document_key, select_one_row_per_key
from reportdock.operators import joins
from tests.llm.corpus import make_documents_df, make_df, collect_sorted_rows


def deduplicate_excluding_id_2(docs):
    keys_df = docs.select(document_key("text")).filter("NOT key.doc_id <=> 2")
    key_counts_df = keys_df.groupBy("key").agg(
        F.count("*").alias("rows"), F.count("*").alias("seen")
    )
    return select_one_row_per_key(docs, document_key("text"), key_counts_df)


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_deduplicates_skewed_key_and_preserves_input_columns(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    input_rows = [{"doc_id": 1, "text": "a"}] * 500 + [{}] * 2
    input_rows += [{"doc_id": 1, "text": "b"}, {"doc_id": 2, "text": "a"}]
    docs = make_df(spark, "documents", input_rows).selectExpr(
        "*", "'own' AS rows", "'own' AS key"
    )
    result = collect_sorted_rows(
        deduplicate_excluding_id_2(docs.repartition(3)), "doc_id", "text"
    )
    actual = [(row["doc_id"], row["text"], row["seen"]) for row in result]
    assert actual == [(1, "a", 500), (1, "b", 1), (None, None, 2)]
    assert {(row["rows"], row["key"]) for row in result} == {("own", "own")}


def test_plan_skips_sort_and_aggregate_for_unique_keys(spark, capsys):
    deduplicate_excluding_id_2(make_documents_df(spark, ["a", "a", "b"])).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Sort" not in plan and "Aggregate" not in plan
