"""A k-nearest-neighbours quality classifier in a latent semantic space.

A text's terms are its words and word shapes: the pattern of letters, digits and punctuation, and
whether a word repeats the previous one. Terms are hashed, TF-IDF weighted and projected onto the
leading singular vectors of the labelled examples. The example vectors are broadcast, and each task
multiplies blocks of documents by all of them, so the search is exact and needs no shuffle.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reportdock.llm.examples import sample_labelled_examples
from reportdock.llm.measures import add_text_metrics
from reportdock.llm.texts import (
    as_bytes,
    hash_strings,
    positions_in_groups,
    split_words,
)

_WORD_TERMS, _FORM_TERMS = 768, 256
_TERMS = _WORD_TERMS + _FORM_TERMS
# Word shapes use `a` for lowercase and non-ASCII characters, `A` for uppercase and `0` for digits.
_TO_FORM = bytes.maketrans(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)
# Cosine similarities within this tolerance are tied, to allow for floating-point rounding.
_TIE_TOLERANCE = 1e-9
# Number of similarity matrix cells a task holds in memory at a time.
_BLOCK_CELLS = 1 << 20


class NeighbourModel(NamedTuple):
    """The fitted latent space, with the embeddings and labels of the training examples."""

    idf: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def train_neighbour_model(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 3000,
    bytes_per_label: int = 32 << 20,
    dimensions: int = 48,
) -> NeighbourModel:
    """Fit the latent space on a bounded sample of the documents labelled 1 or 0 in `labels`.

    The sample limits (see `sample_labelled_examples`) also bound the model size.
    """

    def compute_term_counts(texts: pa.Array) -> dict:
        return {
            "terms": pa.FixedSizeListArray.from_arrays(
                _count_terms(texts).ravel(), _TERMS
            )
        }

    examples = sample_labelled_examples(docs, labels, rows_per_label, bytes_per_label)
    table = (
        add_text_metrics(examples, "terms array<int>", compute_term_counts)
        .drop("text")
        .toArrow()
    )
    table = table.sort_by("example")
    counts = table["terms"].combine_chunks().flatten().to_numpy().reshape(-1, _TERMS)
    idf = 1 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))
    tfidf = _apply_tfidf(counts, idf)
    # The right singular vectors of a matrix are the eigenvectors of its Gram matrix.
    basis = np.linalg.eigh(tfidf.T @ tfidf).eigenvectors[:, ::-1][:, :dimensions].copy()
    return NeighbourModel(
        idf, basis, _l2_normalise(tfidf @ basis), table["label"].to_numpy()
    )


def score_by_neighbours(
    docs: DataFrame, model: NeighbourModel, n_neighbours: int = 9
) -> DataFrame:
    """Add `score`: the fraction of nearest examples labelled 1, weighted by cosine similarity.

    All examples tied with the k-th neighbour vote, and negative similarities get zero weight. Text
    with no similar example, such as null or empty text, gets the mean training label, or 0.5 if
    there are no examples. Only the text column is read, and duplicate rows get the same score.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(texts: pa.Array) -> dict:
        local_model = NeighbourModel(*broadcast_model.value)
        vectors = embed(texts, local_model)
        chunks = np.array_split(
            vectors, len(vectors) * len(local_model.labels) // _BLOCK_CELLS + 1
        )
        return {
            "score": np.concatenate(
                [_vote(chunk, local_model, n_neighbours) for chunk in chunks]
            )
        }

    return add_text_metrics(docs, "score double", score_batch)


def embed(texts: pa.Array, model: NeighbourModel) -> np.ndarray:
    """Embed texts as unit vectors in the latent space. Texts with no words get a zero vector."""
    return _l2_normalise(_apply_tfidf(_count_terms(texts), model.idf) @ model.basis)


def _vote(vectors: np.ndarray, model: NeighbourModel, n_neighbours: int) -> np.ndarray:
    if not len(model.labels):
        return np.full(len(vectors), 0.5)
    similarities = vectors @ model.vectors.T
    kth = max(len(model.labels) - n_neighbours, 0)
    threshold = np.maximum(
        np.partition(similarities, kth, axis=1)[:, [kth]] - _TIE_TOLERANCE,
        _TIE_TOLERANCE,
    )
    similarities *= similarities >= threshold
    total_weight = similarities.sum(axis=1)
    prior = np.full(len(vectors), model.labels.mean())
    return np.divide(
        similarities @ model.labels, total_weight, out=prior, where=total_weight > 0
    ).round(9)


def _count_terms(texts: pa.Array) -> np.ndarray:
    words = split_words(texts)
    is_repeat = (np.diff(words.ids, prepend=-1) == 0) & (
        positions_in_groups(words.counts) > 0
    )
    word_buckets = (hash_strings(words.vocabulary) % _WORD_TERMS).astype(np.int64)[
        words.ids
    ]
    shape_buckets = (
        hash_strings(_word_shapes(words.vocabulary)) % (_FORM_TERMS - 1)
    ).astype(np.int64)
    shape_buckets = (
        np.where(is_repeat, _FORM_TERMS - 1, shape_buckets[words.ids]) + _WORD_TERMS
    )
    flat_indices = np.concatenate([word_buckets, shape_buckets]) + np.tile(
        words.rows * _TERMS, 2
    )
    return np.bincount(flat_indices, minlength=len(texts) * _TERMS).reshape(-1, _TERMS)


def _word_shapes(vocabulary: pa.Array) -> pa.Array:
    """Return each word's shape, collapsing runs of a character class: `Hello,` becomes `Aa,`."""
    char_classes = np.frombuffer(
        b" ".join([*as_bytes(vocabulary), b""]).translate(_TO_FORM), np.uint8
    )
    collapsed = char_classes[np.diff(char_classes, prepend=np.uint8(32)) != 0]
    return pa.array(collapsed.tobytes().split(b" ")[:-1], pa.binary())


def _apply_tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Apply TF-IDF, normalising word and shape features separately to weight them equally."""
    tfidf = np.sqrt(counts) * idf
    return np.hstack(
        [_l2_normalise(tfidf[:, :_WORD_TERMS]), _l2_normalise(tfidf[:, _WORD_TERMS:])]
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
