"""Toxicity as the length-normalised likelihood ratio of two class-conditional Kneser-Ney models.

Each class has an interpolated bigram model with absolute discounting. Bigrams back off to the
class's unigram continuation counts, then to its stem counts, and finally to counts shared by both
classes. A feature (bigram, word or stem) retains class-specific counts only if it is discriminative
in the training examples. All other counts are passed in full to the backoff level, as in revised
Kneser pruning (Siivola, Hirsimaki and Virpioja, 2007). Rare features therefore get their
probability from the shared counts and cancel out in the ratio; otherwise their noise would mask the
signal from a few toxic terms.

A stem is a fixed-length word prefix, so no language-specific rules are needed. It pools the
inflections and compounds of a toxic term that are too rare to learn individually.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportdock.llm.examples import sample_labelled_examples
from reportdock.llm.measures import add_text_metrics
from reportdock.llm.texts import (
    hash_strings,
    collect_lists_by_row,
    split_normalised_words,
    positions_in_groups,
    salt_hashes,
    to_struct_array,
    sum_by_row,
    window_hashes,
)
from reportdock.sources.folders import materialize
from reportdock.tasks import run_concurrently

_CLASSES = ("ordinary", "toxic")
_END_HASH = np.uint64(1)
# Passages of this many words are deduplicated within each class, so copied text counts only once.
_PASSAGE_WORDS = 5
_STEM_CHARS = 5


class LookupTable(NamedTuple):
    """Value rows indexed by sorted hash keys. The last row is the default for missing keys."""

    keys: np.ndarray
    values: np.ndarray

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Return the row index for each hash."""
        encoded = pa.array(hashes).dictionary_encode()
        keys = encoded.dictionary.to_numpy()
        indices = np.searchsorted(self.keys, keys)
        indices[np.append(self.keys, 0)[indices] != keys] = len(self.keys)
        return indices[encoded.indices.to_numpy()]

    def at(
        self, hashes: np.ndarray, fallback_hashes: np.ndarray | None = None
    ) -> np.ndarray:
        """Look up the row for each hash, trying its fallback hash if it is missing."""
        indices = self.places(hashes)
        if fallback_hashes is not None:
            is_missing = indices == len(self.keys)
            indices[is_missing] = self.places(fallback_hashes[is_missing])
        return self.values.take(indices, axis=0)


class ToxicityModel(NamedTuple):
    """Model tables with one column per class, and a linear map from log ratio to log-odds."""

    pairs: LookupTable  # discounted probability of a word given its context
    backoffs: LookupTable  # unigram backoff weight of each context
    words: LookupTable  # probability of a unigram, or of an unseen word with a discriminative stem
    slope: float = 0.0
    intercept: float = 0.0


class _Pruning(NamedTuple):
    """Rules for splitting each level's counts between retained features and the backoff level."""

    discount: float
    min_evidence: float
    min_ratio: float

    def mark(self, counts: DataFrame) -> DataFrame:
        """Add `own`, flagging features whose class split differs sharply from the overall split."""
        counts = materialize(counts)
        doc_freqs = [F.col(f"texts_{name}") for name in _CLASSES]
        totals = counts.agg(*map(F.sum, doc_freqs)).first()
        if not all(totals):
            return counts.withColumn("own", F.lit(False))
        rates = [count / total for count, total in zip(doc_freqs, totals)]
        pooled_rate = sum(doc_freqs) / sum(totals)
        g_statistic = 2 * sum(
            F.zeroifnull(n * F.log(rate / pooled_rate))
            for n, rate in zip(doc_freqs, rates)
        )
        meets_min_ratio = F.greatest(*rates) >= self.min_ratio * F.least(*rates)
        return counts.withColumn(
            "own", (g_statistic >= self.min_evidence) & meets_min_ratio
        )

    def kept(self, class_name: str) -> Column:
        """Return a feature's discounted count in a class, or 0 if it is pruned or unseen."""
        return F.when(
            F.col("own") & (F.col(class_name) > 0), F.col(class_name) - self.discount
        ).otherwise(0.0)

    @staticmethod
    def handed_down(class_name: str) -> Column:
        """Return a feature's backoff count: at most one continuation, or its full count if pruned."""
        return F.when(F.col("own"), F.least(class_name, F.lit(1))).otherwise(
            F.col(class_name)
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 4000,
    bytes_per_label: int = 32 << 20,
    discount: float = 0.75,
    min_evidence: float = 14.0,
    min_ratio: float = 8.0,
) -> ToxicityModel:
    """Fit both class models on a bounded sample of documents labelled 1 (toxic) or 0.

    The sample limits (see `sample_labelled_examples`) also bound the model size. A feature is
    discriminative if it is at least `min_ratio` times as frequent in one class and the G statistic
    of its document frequencies is at least `min_evidence`. If either class has no examples, every
    text gets the same score, which is below 0.5 unless all examples are toxic.
    """
    examples = sample_labelled_examples(docs, labels, rows_per_label, bytes_per_label)
    pruning = _Pruning(discount, min_evidence, min_ratio)
    bigrams = pruning.mark(_count_bigrams(examples))
    bigram_tables, unigram_table = run_concurrently(
        docs.sparkSession,
        lambda: _build_bigram_tables(bigrams, pruning),
        lambda: _build_unigram_table(bigrams, pruning),
    )
    model = ToxicityModel(*bigram_tables, unigram_table)
    scored = (
        score_toxicity(examples, model)
        .select("example", "log_ratio", "label")
        .toArrow()
    )
    _, log_ratios, example_labels = (
        column.to_numpy() for column in scored.sort_by("example").columns
    )
    return ToxicityModel(*model[:3], *_calibrate(log_ratios, example_labels))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add mean per-token `ordinary_log_p` and `toxic_log_p`, `log_ratio`, and `score` in [0, 1].

    Tokens are a text's words plus an end marker, so a null or empty text is scored as just the end
    marker. Scores depend only on the text, so duplicate rows get identical scores.
    """
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(
        [tuple(table) for table in model[:3]]
    )

    def compute_class_log_probs(texts: pa.Array) -> dict:
        bigrams, backoffs, unigrams = (
            LookupTable(*table) for table in broadcast_tables.value
        )
        tokens, row_indices, counts = _tokens(texts)
        backoff_probs = backoffs.at(tokens["context"]) * unigrams.at(
            tokens["word"], tokens["stem"]
        )
        log_p = np.log(bigrams.at(tokens["pair"]) + backoff_probs)
        return {
            f"{name}_log_p": sum_by_row(row_indices, log_p[:, class_index], len(counts))
            / counts
            for class_index, name in enumerate(_CLASSES)
        }

    scored = add_text_metrics(
        docs, "ordinary_log_p double, toxic_log_p double", compute_class_log_probs
    )
    log_ratio = F.col("toxic_log_p") - F.col("ordinary_log_p")
    score = 1 / (1 + F.exp(-(log_ratio * model.slope + model.intercept)))
    return scored.withColumns({"log_ratio": log_ratio, "score": score})


def _tokens(texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Return token hashes (word, stem, context, bigram), their row indices and counts per text."""
    words = split_normalised_words(texts)
    end_offsets = np.cumsum(words.counts)
    hashes = np.insert(words.hashes(), end_offsets, _END_HASH)
    # Invert the bits so that a stem doesn't collide with a word of the same spelling.
    stem_hashes = ~hash_strings(
        pc.utf8_slice_codeunits(words.vocabulary, 0, _STEM_CHARS)
    )
    counts = words.counts + 1
    columns = {
        "word": hashes,
        "stem": np.insert(stem_hashes[words.ids], end_offsets, ~_END_HASH),
        "context": np.roll(hashes, 1),
        "pair": window_hashes(hashes, positions_in_groups(counts), 2),
    }
    row_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        {name: column.view(np.int64) for name, column in columns.items()},
        row_indices,
        counts,
    )


def _count_bigrams(examples: DataFrame) -> DataFrame:
    """Compute each bigram's count and document frequency (`texts_*`) per class.

    `word_texts_*` counts the texts where the word first occurs in this bigram, so summing it by
    word gives the word's document frequency.
    """

    def extract_token_features(texts: pa.Array) -> dict:
        tokens, row_indices, counts = _tokens(texts)
        passage_hashes = window_hashes(
            tokens["word"].view(np.uint64), positions_in_groups(counts), _PASSAGE_WORDS
        )
        for name in ("pair", "word"):
            first_indices = np.unique(
                salt_hashes(tokens[name].view(np.uint64), row_indices),
                return_index=True,
            )[1]
            tokens[f"first_{name}"] = (
                np.bincount(first_indices, minlength=len(row_indices)) > 0
            )
        token_structs = to_struct_array(**tokens, passage=passage_hashes.view(np.int64))
        return {"tokens": collect_lists_by_row(row_indices, token_structs, len(counts))}

    schema = """tokens array<struct<word: long, stem: long, context: long, pair: long,
        first_pair: boolean, first_word: boolean, passage: long>>"""
    key_cols = ["pair", "context", "word", "stem"]
    aggregations = [
        F.count_if((F.col("label") == label) & condition).alias(f"{prefix}{name}")
        for label, name in enumerate(_CLASSES)
        for prefix, condition in [
            ("", F.lit(True)),
            ("texts_", F.col("first_pair")),
            ("word_texts_", F.col("first_word")),
        ]
    ]
    return (
        add_text_metrics(examples, schema, extract_token_features)
        .select("label", F.inline("tokens"))
        .groupBy(*key_cols, "label", "passage")
        .agg(
            F.max("first_pair").alias("first_pair"),
            F.max("first_word").alias("first_word"),
        )
        .groupBy(*key_cols)
        .agg(*aggregations)
    )


def _build_bigram_tables(
    bigrams: DataFrame, pruning: _Pruning
) -> tuple[LookupTable, LookupTable]:
    """Build lookup tables of retained bigram probabilities and their contexts' backoff weights."""
    contexts = materialize(
        bigrams.groupBy("context")
        .agg(
            F.max("own").alias("has_own"),
            *(
                F.greatest(F.sum(name), F.lit(1)).alias(f"all_{name}")
                for name in _CLASSES
            ),
            *(F.sum(pruning.kept(name)).alias(f"kept_{name}") for name in _CLASSES),
        )
        .filter("has_own")
    )
    retained_bigrams = bigrams.filter("own").join(contexts, "context")
    bigram_probs = [pruning.kept(name) / F.col(f"all_{name}") for name in _CLASSES]
    backoffs = [1 - F.col(f"kept_{name}") / F.col(f"all_{name}") for name in _CLASSES]
    return (
        LookupTable(*_collect_sorted(retained_bigrams, ["pair"], bigram_probs)),
        LookupTable(*_collect_sorted(contexts, ["context"], backoffs, unlisted=1)),
    )


def _build_unigram_table(bigrams: DataFrame, pruning: _Pruning) -> LookupTable:
    """Interpolate each class's retained word and stem counts with the shared counts.

    A stem's probability is distributed over its words, including one unseen-word placeholder, in
    proportion to their shared probabilities.
    """

    def build_backoff_level(
        counts: DataFrame, key_cols: list[str], doc_freq_prefix: str
    ) -> DataFrame:
        backoff_level = counts.groupBy(*key_cols).agg(
            *(F.sum(pruning.handed_down(name)).alias(name) for name in _CLASSES),
            *(
                F.sum(f"{doc_freq_prefix}_{name}").alias(f"texts_{name}")
                for name in _CLASSES
            ),
        )
        return pruning.mark(backoff_level)

    unigrams = build_backoff_level(bigrams, ["word", "stem"], "word_texts")
    retained_stems = build_backoff_level(unigrams, ["stem"], "texts").filter("own")
    unseen_words = retained_stems.selectExpr("stem AS word", "stem", "false AS own")
    entries = unigrams.unionByName(unseen_words, allowMissingColumns=True).fillna(0)

    discounted_cols = [*map(pruning.kept, _CLASSES)]
    stems = LookupTable(*_collect_sorted(retained_stems, ["stem"], discounted_cols))
    columns = [
        *map(F.col, _CLASSES),
        *discounted_cols,
        *map(pruning.handed_down, _CLASSES),
    ]
    word_keys, stem_keys, counts = _collect_sorted(entries, ["word", "stem"], columns)
    totals, word_counts, backoff_counts = np.hsplit(counts, 3)

    shared_probs = _shared_probabilities(backoff_counts.sum(axis=1), pruning.discount)
    stem_indices = np.append(stems.places(stem_keys), len(stems.keys))
    word_given_stem = (
        shared_probs / np.bincount(stem_indices, shared_probs)[stem_indices]
    )
    stem_probs = stems.values / np.maximum(backoff_counts.sum(axis=0), 1)
    backoff_probs = stem_probs[stem_indices] * word_given_stem[:, None] + np.outer(
        shared_probs, 1 - stem_probs.sum(axis=0)
    )
    word_probs = word_counts / np.maximum(totals.sum(axis=0), 1)
    return LookupTable(
        word_keys, word_probs + (1 - word_probs.sum(axis=0)) * backoff_probs
    )


def _shared_probabilities(counts: np.ndarray, discount: float) -> np.ndarray:
    """Apply absolute discounting and redistribute the freed probability mass uniformly."""
    discounted = np.maximum(counts - discount, 0) / max(counts.sum(), 1)
    return discounted + (1 - discounted.sum()) / len(discounted)


def _collect_sorted(
    df: DataFrame, key_cols: list[str], value_cols: list[Column], unlisted: float = 0
) -> list[np.ndarray]:
    """Collect key arrays and a value matrix sorted by the first key; append an `unlisted` row."""
    aliased_cols = [
        value.cast("double").alias(f"value_{i}") for i, value in enumerate(value_cols)
    ]
    columns = df.select(*key_cols, *aliased_cols).toArrow().sort_by(key_cols[0]).columns
    matrix = np.column_stack(
        [np.append(column, unlisted) for column in columns[len(key_cols) :]]
    )
    return [*(column.to_numpy() for column in columns[: len(key_cols)]), matrix]


def _calibrate(log_ratios: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the slope and intercept that map the minimum-error threshold to a score of 0.5.

    Both classes' error rates are weighted equally. The median example predicted toxic gets
    log-odds of 5.
    """
    toxic = np.sort(log_ratios[labels == 1])
    ordinary = np.sort(log_ratios[labels == 0])
    unique_ratios = np.unique(log_ratios)
    if not len(toxic) or not len(ordinary) or len(unique_ratios) < 2:
        return 0.0, 1.0 if len(toxic) and not len(ordinary) else -1.0
    thresholds = (unique_ratios[1:] + unique_ratios[:-1]) / 2
    false_negative_rate, true_negative_rate = (
        np.searchsorted(group, thresholds) / len(group) for group in (toxic, ordinary)
    )
    threshold = thresholds[np.argmin(false_negative_rate - true_negative_rate)]
    slope = 5 / (np.median(log_ratios[log_ratios > threshold]) - threshold)
    return float(slope), float(-slope * threshold)
