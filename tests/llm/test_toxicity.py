"""Tests for the toxicity models. All abusive texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from reportdock.llm import queries
from reportdock.llm.examples import sample_labelled_examples
from reportdock.llm.texts import hash_strings, window_hashes
from reportdock.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    abusive,
    column,
    make_documents_df,
    get_cv_fold,
    compute_holdout_recalls,
    labels,
    make_document_rows,
    prose,
    collect_sorted_rows,
    write_corpus,
)

# Non-toxic texts use both words of "shut up" as often as toxic ones do, but never as a bigram.
NON_TOXIC_TEXTS = [abusive(n, insults=["shut it", "stand up"]) for n in range(80)]
NON_TOXIC_TEXTS += map(prose, range(80, 300))
TOXIC_TEXTS = [*map(abusive, range(300, 380))]
TOXIC_TEXTS += [abusive(n, insults=["shut up"]) for n in range(380, 410)]
# Variants of one insult that share a stem; each appears in only one text.
INSULT_VARIANTS = [f"blockhead{a}{b}" for a in "aeiou" for b in "dlmnrs"]
TOXIC_TEXTS += [
    abusive(410 + n, insults=[variant]) for n, variant in enumerate(INSULT_VARIANTS)
]
# Near-duplicates of one toxic text, whose benign words must not become toxicity signals.
NEAR_DUPLICATE_TEXTS = [f"{prose(500)} dolt oaf twerp nitwit {n}" for n in range(40)]
LABELS = [0] * len(NON_TOXIC_TEXTS) + [1] * len(TOXIC_TEXTS + NEAR_DUPLICATE_TEXTS)


@pytest.fixture(scope="module")
def model(spark):
    return train_toxicity(
        make_documents_df(spark, NON_TOXIC_TEXTS + TOXIC_TEXTS + NEAR_DUPLICATE_TEXTS),
        labels(spark, LABELS),
    )


def predict_toxic(spark, model, texts: list) -> list[bool]:
    return [
        score >= 0.5
        for score in column(
            score_toxicity(make_documents_df(spark, texts), model), "score"
        )
    ]


def test_detects_insults_regardless_of_text_length_case_and_punctuation(spark, model):
    toxic_texts = [
        abusive(900, 30),
        abusive(901),
        abusive(902, 50_000),
        "You “DOLT”, you—oaf!",
    ]
    assert all(predict_toxic(spark, model, toxic_texts))
    assert not any(
        predict_toxic(spark, model, [*map(prose, range(900, 950)), prose(950, 50_000)])
    )


def test_detects_toxic_bigram_of_benign_words(spark, model):
    texts = [
        abusive(903, insults=["shut up"]),
        abusive(903, insults=["shut it", "stand up"]),
    ]
    assert predict_toxic(spark, model, texts) == [True, False]


def test_detects_rare_insult_variants_by_shared_stem(spark, model):
    words = [INSULT_VARIANTS[0], "blockheadedness", "blossom"]
    assert predict_toxic(spark, model, [abusive(904, insults=[w]) for w in words]) == [
        True,
        True,
        False,
    ]


def test_toxic_near_duplicates_do_not_cause_false_positives(spark, model):
    assert predict_toxic(spark, model, [prose(500)]) == [False]


def test_probabilities_sum_to_one_per_context_for_both_models(model):
    assert len(model.backoffs.keys) > 0
    for context in [
        *model.backoffs.keys,
        *hash_strings(pa.array(["unheard"])).view(np.int64),
    ]:
        words = model.words.keys
        sequence = (
            np.column_stack([np.full(len(words), context), words])
            .ravel()
            .view(np.uint64)
        )
        bigrams = window_hashes(sequence, np.resize([0, 1], len(sequence)), 2)[
            1::2
        ].view(np.int64)
        backoff_mass = model.backoffs.at(np.array([context]))[
            0
        ] * model.words.values.sum(axis=0)
        assert model.pairs.at(bigrams).sum(axis=0) + backoff_mass == pytest.approx(
            [1, 1]
        )


def test_edge_case_texts_have_finite_likelihoods_and_low_scores(spark, model):
    scored_rows = collect_sorted_rows(
        score_toxicity(make_documents_df(spark, EDGE_CASE_TEXTS), model)
    )
    assert all(
        0 <= row["score"] < 0.5 and -30 < row["toxic_log_p"] < 0 for row in scored_rows
    )
    assert scored_rows[0]["score"] == scored_rows[1]["score"] == scored_rows[2]["score"]


@pytest.mark.parametrize(
    "marks, toxic", [([None, 7], False), ([0, 0], False), ([1, 1], True)]
)
def test_predictions_are_constant_when_a_class_is_missing(spark, marks, toxic):
    texts = [prose(1), abusive(2)]
    model = train_toxicity(make_documents_df(spark, texts), labels(spark, marks))
    assert predict_toxic(spark, model, texts) == [toxic, toxic]


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    docs = make_documents_df(
        spark, [f"{n:010d}" if n % 2 else f"{n:030d}" for n in range(60)]
    )
    labels_df = labels(spark, [n % 2 for n in range(200)])
    sample = collect_sorted_rows(
        sample_labelled_examples(docs, labels_df, rows_per_label=8, bytes_per_label=100)
    )
    assert sorted(row["label"] for row in sample) == [0] * 3 + [1] * 8
    assert (
        collect_sorted_rows(
            sample_labelled_examples(
                docs.repartition(5), labels_df.repartition(3), 8, 100
            )
        )
        == sample
    )


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path):
    texts = NON_TOXIC_TEXTS + TOXIC_TEXTS
    label_rows = [
        {"doc_id": n, "toxic": LABELS[n]}
        for n in range(len(texts))
        if get_cv_fold(n) == 0
    ]
    source = write_corpus(
        tmp_path, documents=make_document_rows(texts), labels=label_rows
    )
    assert len(set(column(queries.toxicity_scores(spark, source), "score"))) == 1


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_holdout_recall(spark, data_root, scale):
    source = data_root / scale
    non_toxic_recall, toxic_recall = compute_holdout_recalls(
        queries.toxicity_scores(spark, str(source)), source, "toxic"
    )
    assert non_toxic_recall > 0.99 and toxic_recall > 0.9
