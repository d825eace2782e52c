"""Tests for benchmark decontamination. The items and their perturbed copies are synthetic."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from reportdock.llm.alignment import align
from reportdock.llm.decontamination import drop_contaminated, find_contamination
from reportdock.operators import joins
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    make_documents_df,
    make_df,
    prose,
    collect_sorted_rows,
)

BENCHMARK_ITEMS = [prose(1000 + n, 40) for n in range(5)]


def reference_smith_waterman(item: list, passage: list) -> int:
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            diagonal = prev_row[j] + (2 if item_word == passage_word else -1)
            row.append(max(0, diagonal, prev_row[j + 1] - 1, row[-1] - 1))
        best_score, prev_row = max(best_score, *row), row
    return best_score


def perturb_text(text: str, share: float, seed: int) -> str:
    rng, words = random.Random(seed), []
    for word in text.split():
        edits = [["replaced"], [], [word, "inserted"]]
        words += rng.choice(edits) if rng.random() < share else [word]
    return " ".join(words)


def make_benchmark_df(spark, texts=BENCHMARK_ITEMS):
    return make_df(
        spark,
        "benchmark",
        [{"item_id": n, "text": text} for n, text in enumerate(texts)],
    )


def collect_leaks(leaks, *columns: str) -> list[tuple]:
    names = ["doc_id", "item_id", *columns]
    return [
        tuple(row[name] for name in names)
        for row in collect_sorted_rows(leaks, "doc_id", "item_id")
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 3), max_size=20)
)
def test_alignment_matches_reference_smith_waterman(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert score == reference_smith_waterman(item, passage)
    assert score == reference_smith_waterman(item, passage[start:end])


def test_seeded_search_matches_all_pairs_alignment(spark):
    texts = [
        f"{prose(n, 60)} {perturb_text(BENCHMARK_ITEMS[n % 5], share=n / 80, seed=n)} {prose(100 + n, 60)}"
        for n in range(60)
    ]
    scores = [
        (doc_id, item_id, reference_smith_waterman(item.split(), text.split()))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(BENCHMARK_ITEMS)
    ]
    expected = [entry for entry in scores if entry[2] >= 40]
    assert 30 < len(expected) < 60
    leaks = find_contamination(
        make_documents_df(spark, texts), make_benchmark_df(spark)
    )
    assert collect_leaks(leaks, "alignment_score") == expected


def test_locates_copies_regardless_of_case_punctuation_and_position(spark):
    texts = [
        BENCHMARK_ITEMS[0].upper().replace(" ", ",\n"),
        f"{prose(1, 300_000)} «{BENCHMARK_ITEMS[1]}»",
        f"{BENCHMARK_ITEMS[2]} {prose(2, 500)} {BENCHMARK_ITEMS[3]} {prose(3, 500)} {BENCHMARK_ITEMS[2]}",
        " ".join(reversed(BENCHMARK_ITEMS[4].split())),
        " ".join(BENCHMARK_ITEMS[4].split()[:12]),
        *EDGE_CASE_TEXTS,
    ]
    leaks = find_contamination(
        make_documents_df(spark, texts), make_benchmark_df(spark)
    )
    assert collect_leaks(leaks, "similarity", "start_word", "end_word") == [
        (0, 0, 1.0, 0, 40),
        (1, 1, 1.0, 300_000, 300_040),
        (2, 2, 1.0, 0, 40),
        (2, 3, 1.0, 540, 580),
    ]


def test_handles_short_long_duplicate_and_empty_items(spark):
    long_item = prose(7, 1000)
    items = [
        None,
        "",
        "the of",
        "who wrote hamlet",
        "who wrote hamlet",
        long_item,
        "谁写了哈姆雷特",
    ]
    texts = [
        "Ask: who wrote Hamlet?",
        "who wrote the of",
        " ".join(long_item.split()[500:560]),
    ]
    docs = make_documents_df(spark, [*texts, "请问，谁写了哈姆雷特？"])
    assert collect_leaks(find_contamination(docs, make_benchmark_df(spark, items))) == [
        (0, 3),
        (0, 4),
        (2, 5),
        (3, 6),
    ]


def test_instruction_shared_by_many_items_is_not_flagged(spark):
    instruction = "read this question with care and choose one right answer"
    items = [f"{instruction} {prose(2000 + n, 10)}" for n in range(12)]
    docs = make_documents_df(spark, [f"{instruction} {prose(1)}", items[3]])
    assert collect_leaks(find_contamination(docs, make_benchmark_df(spark, items))) == [
        (1, 3)
    ]


def test_filters_mostly_contaminated_corpus_with_broadcast_disabled(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    contaminated = [
        {"doc_id": n, "text": f"{BENCHMARK_ITEMS[0]} {n}"} for n in [None, *range(200)]
    ]
    clean = [{"doc_id": n, "text": prose(5)} for n in (1, 1, None)]
    docs = make_df(spark, "documents", contaminated + clean)
    assert column(
        drop_contaminated(docs, find_contamination(docs, make_benchmark_df(spark))),
        "doc_id",
    ) == [1, 1, None]
