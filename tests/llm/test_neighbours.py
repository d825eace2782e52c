"""Tests for nearest-neighbour voting. The low-quality texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from reportdock.llm import queries
from reportdock.llm.neighbours import embed, score_by_neighbours, train_neighbour_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    make_documents_df,
    compute_holdout_recalls,
    labels,
    prose,
)


def junk(seed: int) -> str:
    words = prose(seed).split()
    repetitive_text = " ".join(word for word in words[:20] for _ in range(6))
    return ["!! ".join(words).upper(), " | ".join(words), repetitive_text][seed % 3]


@pytest.fixture(scope="module")
def model(spark):
    texts = [*map(prose, range(90)), *map(junk, range(90, 135))]
    return train_neighbour_model(
        make_documents_df(spark, texts), labels(spark, [1] * 90 + [0] * 45)
    )


def compute_scores(spark, model, texts: list, neighbours: int = 9) -> list[float]:
    return column(
        score_by_neighbours(make_documents_df(spark, texts), model, neighbours), "score"
    )


def test_unseen_junk_scores_low_and_prose_scores_high(spark, model):
    scores = compute_scores(
        spark, model, [*map(junk, range(200, 206)), prose(206), prose(207, 200_000)]
    )
    assert max(scores[:6]) < 0.3 and min(scores[6:]) > 0.9


def test_scores_match_brute_force_knn(spark, model):
    texts = [f"{prose(n, 20 * (n % 7 + 1))} {junk(n)}" for n in range(300, 330)]
    expected = []
    for vector in embed(pa.array(texts), model):
        similarities = [max(float(vector @ example), 0) for example in model.vectors]
        nearest = sorted(zip(similarities, model.labels), reverse=True)[:25]
        expected.append(
            sum(sim * label for sim, label in nearest) / sum(sim for sim, _ in nearest)
        )
    assert 0.1 < np.median(expected) < 0.9
    assert compute_scores(spark, model, texts, neighbours=25) == pytest.approx(expected)


def test_vote_includes_all_ties_for_kth_neighbour(spark):
    docs = make_documents_df(
        spark, ["same words", "same  words", "same words ", junk(1)]
    )
    model = train_neighbour_model(docs, labels(spark, [1, 0, 1, 0]))
    assert compute_scores(spark, model, ["same words"], neighbours=1) == pytest.approx(
        [2 / 3]
    )


def test_texts_without_words_fall_back_to_mean_label(spark, model):
    scores = compute_scores(spark, model, EDGE_CASE_TEXTS)
    assert scores[:3] == pytest.approx([2 / 3] * 3)
    assert all(0 <= score <= 1 for score in scores)


def test_scores_default_to_half_without_training_examples(spark):
    model = train_neighbour_model(
        make_documents_df(spark, [prose(1)]), labels(spark, [None])
    )
    assert compute_scores(spark, model, [prose(1), None]) == [0.5, 0.5]


def test_holdout_recall(spark, data_root):
    source = data_root / "sf0.01"
    assert (
        min(
            compute_holdout_recalls(
                queries.quality_scores(spark, str(source)), source, "quality"
            )
        )
        > 0.9
    )
