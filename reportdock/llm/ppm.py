"""Score documents by code length under a pretrained PPM model, alongside a unigram baseline.

Both models are trained on the full training set and stored as DataFrames, so they can be any size.
A bounded number of their most frequent entries is broadcast and scored map-side; the remaining
words and n-grams are scored by joining against the model tables. This keeps hot keys and nearly all
of the text out of the shuffle. Scores do not depend on how many entries are broadcast.
"""

import math
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportdock.llm.measures import add_text_metrics
from reportdock.llm.ppm_trie import Trie, build_trie, compute_log_probabilities
from reportdock.llm.rows import sanitise_text
from reportdock.llm.texts import (
    Words,
    as_bytes,
    blocks,
    collect_lists_by_row,
    split_words,
    squeezed,
)
from reportdock.operators.joins import join_lookup
from reportdock.sources.folders import materialize
from reportdock.tasks import limit_arrow_batch_size

# Whitespace is normalised to spaces, so a newline can safely mark the start and end of a text.
_END_MARKER = b"\n"
_MAX_ORDER = 6
# Number of blocks each task pre-aggregates before the shuffle.
_BLOCKS_PER_MERGE = 12


class LanguageModel(NamedTuple):
    """A PPM trie plus the unigram baseline's count table (`word`, `n`) and totals."""

    trie: Trie
    words: DataFrame
    texts: int
    tokens: int
    kinds: int


def train_language_model(docs: DataFrame, order: int = 4) -> LanguageModel:
    """Train on the full texts by counting words and byte n-grams with `order` bytes of context.

    Each text is ASCII-lowercased, whitespace-normalised and terminated with an end marker, which
    counts as a token. A null text contributes only the end marker. Rows are not deduplicated.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {_MAX_ORDER}")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_blocks = (block for batch in batches for block in blocks(batch.column(0)))
        while block_group := list(islice(text_blocks, _BLOCKS_PER_MERGE)):
            yield from _count_words_and_ngrams(block_group, order)

    limit_arrow_batch_size(docs.sparkSession)
    partial_counts = docs.select(sanitise_text()).mapInArrow(
        count_partition, "word string, gram long, n long"
    )
    counts = materialize(
        partial_counts.groupBy("word", "gram").agg(F.sum("n").alias("n"))
    )
    word_counts = counts.filter("word IS NOT NULL").select("word", "n")
    totals = word_counts.selectExpr(
        "sum(n) FILTER (WHERE word = '')", "sum(n)", "count(*)"
    ).first()
    trie = build_trie(counts.filter("gram IS NOT NULL").select("gram", "n"), order)
    return LanguageModel(trie, word_counts, *(total or 0 for total in totals))


def score_texts(
    docs: DataFrame, model: LanguageModel, max_broadcast_entries: int = 500_000
) -> DataFrame:
    """Return `doc_id`, `score`, `bits_per_byte`, `n_tokens`, `n_known` and `base_score` per row.

    `score` is the PPM log10 probability of the text, including its end marker. `base_score` is the
    log10 probability of its tokens under the unigram model with add-0.5 smoothing, and `n_known`
    counts the tokens seen in training. A null or empty text is scored as just the end marker.
    Duplicate rows and ids are scored independently. A model trained on empty input gives a uniform
    distribution over bytes.
    """
    log_total = math.log10(model.tokens + 0.5 * (model.kinds + 1))

    def unigram_log_prob(count: Column) -> Column:
        return F.log10(F.zeroifnull(count) + 0.5) - log_total

    order = model.trie.order
    max_order_edges = model.trie.edges.filter(F.col("depth") == order)
    word_log_probs = model.words.withColumn("log_p", unigram_log_prob(F.col("n")))
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(
        (
            _collect_most_frequent(word_log_probs, "word", max_broadcast_entries),
            _collect_most_frequent(max_order_edges, "suffix", max_broadcast_entries),
        )
    )

    def compute_partial_scores(texts: pa.Array) -> dict:
        texts = squeezed(texts)
        tokens = split_words(texts)
        ngrams = _pack_byte_ngrams(texts, order)
        word_sum, rare_words = _lookup_log_probs(tokens, broadcast_tables.value[0])
        ngram_sum, rare_ngrams = _lookup_log_probs(ngrams, broadcast_tables.value[1])
        word_metrics = {
            "n_words": tokens.counts,
            "word_sum": word_sum,
            "rare_words": rare_words,
        }
        return word_metrics | {
            "n_bytes": ngrams.counts,
            "gram_sum": ngram_sum,
            "rare_grams": rare_ngrams,
        }

    schema = """n_words long, word_sum double, rare_words array<string>,
        n_bytes long, gram_sum double, rare_grams array<long>"""
    metrics = add_text_metrics(
        docs.select("doc_id", "text"), schema, compute_partial_scores
    ).drop("text")
    partial_scores = materialize(
        metrics.withColumn("row", F.monotonically_increasing_id())
    )

    rare_words = partial_scores.select("row", F.explode("rare_words").alias("word"))
    rare_word_scores = (
        join_lookup(rare_words, model.words, ["word"])
        .groupBy("row")
        .agg(
            F.sum(unigram_log_prob(F.col("n"))).alias("word_rest"),
            F.count_if(F.isnull("n")).alias("new"),
        )
    )
    rare_ngrams = partial_scores.select("row", F.explode("rare_grams").alias("gram"))
    rare_ngram_scores = (
        join_lookup(
            rare_ngrams, compute_log_probabilities(rare_ngrams, model.trie), ["gram"]
        )
        .groupBy("row")
        .agg(F.sum("log_p").alias("gram_rest"))
    )
    score = F.col("gram_sum") + F.zeroifnull("gram_rest")
    base_score = (
        F.col("word_sum")
        + F.zeroifnull("word_rest")
        + unigram_log_prob(F.lit(model.texts))
    )
    return (
        partial_scores.join(rare_word_scores, "row", "left")
        .join(rare_ngram_scores, "row", "left")
        .select(
            "doc_id",
            score.alias("score"),
            (-score * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"),
            (F.col("n_words") + 1).alias("n_tokens"),
            (F.col("n_words") - F.zeroifnull("new") + int(model.texts > 0)).alias(
                "n_known"
            ),
            base_score.alias("base_score"),
        )
    )


def _collect_most_frequent(df: DataFrame, key_col: str, limit: int) -> pa.Table:
    """Collect the key and `log_p` of up to `limit` top entries, using a count histogram cutoff."""
    count_bucket = F.floor(F.log2("n") * 4)
    min_bucket, remaining = math.inf, limit
    for bucket, n_entries in sorted(
        df.groupBy(count_bucket).count().collect(), reverse=True
    ):
        if n_entries > remaining:
            break
        min_bucket = bucket
        remaining = remaining - n_entries
    return (
        df.filter(count_bucket >= min_bucket)
        .select(key_col, "log_p")
        .toArrow()
        .combine_chunks()
    )


def _pack_byte_ngrams(texts: pa.Array, order: int) -> Words:
    """Pack each byte, including the end marker, with its `order` preceding bytes into an int64."""
    padded = [
        b"".join([_END_MARKER * order, text, _END_MARKER]) for text in as_bytes(texts)
    ]
    counts = np.array([len(text) - order for text in padded])
    buffer = b"".join([*padded, bytes(7)])
    # View the buffer as overlapping big-endian integers, each with one n-gram in its high bytes.
    windows = np.ndarray(len(buffer) - 7, ">u8", buffer, strides=1)
    run_lengths = np.column_stack([counts, np.full(len(counts), order)]).ravel()
    within_text = np.repeat(np.resize([True, False], len(run_lengths)), run_lengths)
    ngrams = (windows >> np.uint64(8 * (7 - order))).view(np.int64)[within_text]
    encoded = pa.array(ngrams).dictionary_encode()
    row_indices = np.repeat(np.arange(len(counts)), counts)
    return Words(encoded.dictionary, encoded.indices.to_numpy(), row_indices, counts)


def _count_words_and_ngrams(
    text_blocks: list[pa.Array], order: int
) -> Iterator[pa.RecordBatch]:
    """Yield the count `n` of each `word` or `gram`. End markers are counted as the empty word."""

    def count_tokens(tokens: Words) -> pa.Table:
        return pa.table({"key": tokens.vocabulary, "n": np.bincount(tokens.ids)})

    def merge_counts(count_tables: list[pa.Table]) -> list[pa.ChunkedArray]:
        groups = pa.concat_tables(count_tables).group_by("key", use_threads=False)
        return groups.aggregate([("n", "sum")]).select(["key", "n_sum"]).columns

    word_counts = [
        pa.table(
            {
                "key": pa.array([""], text_blocks[0].type),
                "n": [sum(map(len, text_blocks))],
            }
        )
    ]
    ngram_counts = []
    for texts in map(squeezed, text_blocks):
        word_counts.append(count_tokens(split_words(texts)))
        ngram_counts.append(count_tokens(_pack_byte_ngrams(texts, order)))
    keys, n = merge_counts(word_counts)
    yield from pa.table(
        {"word": keys, "gram": pa.nulls(len(n), pa.int64()), "n": n}
    ).to_batches()
    keys, n = merge_counts(ngram_counts)
    yield from pa.table(
        {"word": pa.nulls(len(n), text_blocks[0].type), "gram": keys, "n": n}
    ).to_batches()


def _lookup_log_probs(tokens: Words, table: pa.Table) -> tuple[np.ndarray, pa.Array]:
    """Return each text's `log_p` sum over tokens found in `table`, and its unmatched tokens."""
    vocab_indices = pc.index_in(table.column(0), tokens.vocabulary)
    log_probs = np.full(len(tokens.vocabulary), np.nan)
    log_probs[vocab_indices.drop_null().to_numpy()] = (
        table["log_p"].filter(vocab_indices.is_valid()).to_numpy()
    )
    token_log_probs = log_probs[tokens.ids]
    missing = np.flatnonzero(np.isnan(token_log_probs))
    token_log_probs[missing] = 0
    unmatched_tokens = tokens.vocabulary.take(tokens.ids[missing])
    return tokens.total(token_log_probs), collect_lists_by_row(
        tokens.rows[missing], unmatched_tokens, len(tokens.counts)
    )
