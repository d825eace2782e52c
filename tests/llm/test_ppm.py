"""Tests for PPM scores against a byte-by-byte reference coder with escapes and exclusion."""

import math
from collections import Counter, defaultdict

import pytest

from reportdock.llm import queries
from reportdock.llm.ppm import score_texts, train_language_model
from reportdock.llm.ppm_trie import compute_log_probabilities
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    column,
    make_documents_df,
    get_cv_fold,
    make_document_rows,
    prose,
    collect_sorted_rows,
    split_words,
    write_corpus,
)

TRAINING_TEXTS = [*EDGE_CASE_TEXTS, *map(prose, range(30))]


def get_context_symbol_pairs(text: str | None, order: int) -> list[tuple[bytes, int]]:
    stream = b"\n" * order + " ".join(split_words(ascii_lower(text))).encode() + b"\n"
    return [(stream[i - order : i], stream[i]) for i in range(order, len(stream))]


def reference_ppm_scores(training_texts: list, texts: list, order: int) -> list[float]:
    counts_by_context = defaultdict(Counter)
    for text in training_texts:
        for context, byte in get_context_symbol_pairs(text, order):
            for start in range(order + 1):
                counts_by_context[context[start:]][byte] += 1

    def probability(context: bytes, byte: int) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(order + 1):
            if counts := counts_by_context.get(context[start:]):
                denominator = sum(
                    n for symbol, n in counts.items() if symbol not in excluded
                ) + len(counts)
                if byte in counts:
                    return escape_prob * counts[byte] / denominator
                escape_prob *= len(counts) / denominator
                excluded |= set(counts)
        return escape_prob / (256 - len(excluded))

    return [
        sum(
            math.log10(probability(*pair))
            for pair in get_context_symbol_pairs(text, order)
        )
        for text in texts
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(make_documents_df(spark, TRAINING_TEXTS), order=3)


@pytest.mark.parametrize("broadcast_entries", [0, 300, 10**6])
def test_scores_are_independent_of_broadcast_size(spark, model, broadcast_entries):
    texts = [None, prose(1), prose(99), prose(99), "Zzyzx ☃ qqq", "ha ho"]
    scored_rows = collect_sorted_rows(
        score_texts(make_documents_df(spark, texts), model, broadcast_entries)
    )
    assert [row["score"] for row in scored_rows] == pytest.approx(
        reference_ppm_scores(TRAINING_TEXTS, texts, 3)
    )
    vocabulary = {
        word for text in TRAINING_TEXTS for word in split_words(ascii_lower(text))
    }
    counts = [
        1 + sum(word in vocabulary for word in split_words(ascii_lower(text)))
        for text in texts
    ]
    assert [row["n_known"] for row in scored_rows] == counts


def test_next_byte_probabilities_sum_to_one_in_seen_and_unseen_contexts(spark, model):
    contexts = [
        int.from_bytes(context) for context in (b"the", b"\n\n\n", b"?an", b"???")
    ]
    ngrams_df = spark.range(256).selectExpr(
        "id", f"explode(array{tuple(contexts)}) AS context"
    )
    log_probs_df = compute_log_probabilities(
        ngrams_df.selectExpr("context * 256L + id AS gram"), model.trie
    )
    by_context = log_probs_df.selectExpr(
        "gram DIV 256 AS context", "pow(10, log_p) AS p"
    ).groupBy("context")
    assert column(by_context.sum("p"), "sum(p)") == pytest.approx([1] * len(contexts))


def test_unseen_prose_compresses_better_than_reversed_text(spark, model):
    scored_df = score_texts(
        make_documents_df(spark, [prose(77), prose(77)[::-1]]), model
    )
    forward_bpb, reversed_bpb = column(scored_df, "bits_per_byte")
    assert forward_bpb < 3 < 6 < reversed_bpb


def test_untrained_model_scores_eight_bits_per_byte(spark):
    untrained_model = train_language_model(make_documents_df(spark, []))
    scored_df = score_texts(make_documents_df(spark, ["a b", None]), untrained_model)
    assert [
        (row["bits_per_byte"], row["n_known"]) for row in collect_sorted_rows(scored_df)
    ] == [(pytest.approx(8), 0)] * 2


def test_query_excludes_holdout_fold_from_training(spark, tmp_path):
    texts = [*TRAINING_TEXTS, prose(40, 30_000)]
    training_texts = [
        text for doc_id, text in enumerate(texts) if get_cv_fold(doc_id) != 1
    ]
    counts = Counter(
        token
        for text in training_texts
        for token in [*split_words(ascii_lower(text)), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    source = write_corpus(tmp_path, documents=make_document_rows(texts))
    result = collect_sorted_rows(queries.language_model_scores(spark, source))

    assert [row["score"] for row in result] == pytest.approx(
        reference_ppm_scores(training_texts, texts, 4)
    )
    for text, row in zip(texts, result, strict=True):
        frequencies = [
            counts[token] for token in [*split_words(ascii_lower(text)), None]
        ]
        assert row["held_out"] == (get_cv_fold(row["doc_id"]) == 1)
        assert (row["n_tokens"], row["n_known"]) == (
            len(frequencies),
            sum(n > 0 for n in frequencies),
        )
        assert row["train_tokens"] == counts.total()
        assert row["base_score"] == pytest.approx(
            sum(math.log10((n + 0.5) / smoothed_total) for n in frequencies)
        )
