"""Detect benchmark contamination in training texts using rare n-gram seeds and local alignment.

1. Select each item's rare n-grams as seeds. Frequency is measured within the benchmark, so an item
   that is heavily duplicated in the corpus is still detected.
2. Test each corpus n-gram against a fixed-size Bloom filter of the seeds, then join the candidates
   that pass to the seeds.
3. Group nearby hits for the same item into a passage and align it to the item with Smith-Waterman,
   which tolerates word substitutions, insertions and deletions.

Matching ignores case and punctuation.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportdock.llm.alignment import MATCH, Alignment, align
from reportdock.llm.measures import add_text_metrics
from reportdock.llm.rows import document_key, join_by_key, sanitise_text
from reportdock.llm.texts import (
    blocks,
    collect_lists_by_row,
    split_normalised_words,
    positions_in_groups,
    to_struct_array,
    window_hashes,
)
from reportdock.operators.joins import join_lookup, apply_join_hint
from reportdock.sources.folders import materialize

# The blocked Bloom filter has 2 ** 21 64-bit slots (16 MB). Each seed sets three bits in one slot.
_BITMAP_BITS = 21


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 3,
    min_similarity: float = 0.5,
    min_words: int = 8,
    max_required_words: int = 40,
    max_item_frequency: int = 4,
) -> DataFrame:
    """Return one row per document and benchmark item (`item_id`, `text`) found in it.

    A match must reach `min_similarity` of the item's maximum alignment score. This threshold has a
    floor of `min_words` matching words (or the whole item, if shorter) and is capped at
    `max_required_words`. N-grams found in more than `max_item_frequency` distinct items are not
    used as seeds, except that every item keeps the rarer half of its n-grams.

    Returns `key`, `doc_id`, `item_id`, `alignment_score`, `similarity`, and the best match's span
    in the document, from `start_word` (inclusive) to `end_word` (exclusive). Null texts and items
    shorter than a seed never match. Duplicate rows in either input produce a single output row.
    """
    item_ids = benchmark.select(
        "item_id", F.xxhash64(sanitise_text()).alias("item")
    ).distinct()
    items = materialize(_tokenise_items(benchmark, ngram_size))
    seeds = materialize(_select_rare_seeds(items, max_item_frequency))
    keyed_docs = docs.select(document_key("text"), sanitise_text().alias("text"))

    hits = join_lookup(
        _find_candidate_hits(keyed_docs, seeds, ngram_size), seeds, ["seed"], "inner"
    )
    spans = materialize(_build_candidate_spans(hits))
    spans_by_doc = spans.groupBy("key").agg(
        F.expr("collect_list(struct(item, start, end)) AS spans")
    )
    passages = _extract_passages(
        keyed_docs.join(apply_join_hint(spans_by_doc, spans.count()), "key")
    )
    alignments = join_lookup(
        passages, items.select("item", "words"), ["item"], "inner"
    ).select(
        "key",
        "item",
        F.size("words").alias("length"),
        F.inline(F.array(_align_passage("words", "passage", "start"))),
    )

    item_length = F.col("length")
    required_words = F.greatest(
        item_length * min_similarity, F.least(item_length, F.lit(min_words))
    )
    best_alignment = F.min(
        F.struct((-F.col("score")).alias("rank"), "start", "end", "score")
    )
    matches = (
        alignments.filter(
            F.col("score") >= MATCH * F.least(required_words, F.lit(max_required_words))
        )
        .groupBy("key", "item", "length")
        .agg(best_alignment.alias("best"))
    )
    return join_lookup(matches, item_ids, ["item"], "inner").selectExpr(
        "key",
        "key.doc_id",
        "item_id",
        "best.score AS alignment_score",
        f"best.score / ({MATCH} * length) AS similarity",
        "best.start AS start_word",
        "best.end AS end_word",
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop documents flagged by `find_contamination`, preserving duplicates among the rest."""
    contaminated_keys = materialize(matches.select("key").distinct())
    return join_by_key(
        docs, document_key("text"), apply_join_hint(contaminated_keys), "left_anti"
    )


def _tokenise_items(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return each distinct text's hash (`item`), word hashes (`words`) and n-grams (`grams`)."""

    def tokenise_batch(texts: pa.Array) -> dict:
        words = split_normalised_words(texts)
        word_hashes = words.hashes().view(np.int64)
        row_indices, _, ngrams = _hash_ngrams(texts, ngram_size)
        return {
            "words": collect_lists_by_row(words.rows, word_hashes, len(texts)),
            "grams": collect_lists_by_row(
                row_indices, ngrams.view(np.int64), len(texts)
            ),
        }

    distinct_texts = benchmark.select(sanitise_text().alias("text")).distinct()
    tokenised = add_text_metrics(
        distinct_texts, "words array<long>, grams array<long>", tokenise_batch
    )
    return tokenised.select(F.xxhash64("text").alias("item"), "words", "grams")


def _select_rare_seeds(items: DataFrame, max_item_frequency: int) -> DataFrame:
    """Return each rare n-gram as `seed`, with its `item`, item `length` and count of `seeds`."""
    ngrams = items.select(
        "item",
        F.size("words").alias("length"),
        F.explode(F.array_distinct("grams")).alias("seed"),
    )
    frequencies = ngrams.groupBy("seed").agg(F.count("*").alias("items"))
    item_window = Window.partitionBy("item")
    in_rarer_half = F.ntile(2).over(item_window.orderBy("items", "seed")) == 1
    return (
        join_lookup(ngrams, frequencies, ["seed"], "inner")
        .withColumn("rare", (F.col("items") <= max_item_frequency) | in_rarer_half)
        .filter("rare")
        .select("seed", "item", "length", F.count("*").over(item_window).alias("seeds"))
    )


def _find_candidate_hits(
    docs: DataFrame, seeds: DataFrame, ngram_size: int
) -> DataFrame:
    """Return `key`, `position` and `seed` for document n-grams that pass the Bloom filter."""
    mask_sql = " | ".join(f"1L << int(seed >>> {shift} & 63)" for shift in (0, 6, 12))
    slot = F.shiftrightunsigned("seed", 64 - _BITMAP_BITS)
    slots, masks = seeds.groupBy(slot).agg(F.bit_or(F.expr(mask_sql))).toArrow().columns
    bitmap = np.zeros(1 << _BITMAP_BITS, np.int64)
    bitmap[slots.to_numpy()] = masks.to_numpy()
    broadcast_bitmap = docs.sparkSession.sparkContext.broadcast(bitmap.view(np.uint64))

    def probe_bloom_filter(texts: pa.Array) -> dict:
        row_indices, positions, ngrams = _hash_ngrams(texts, ngram_size)
        slot_values = broadcast_bitmap.value[
            (ngrams >> 64 - _BITMAP_BITS).view(np.int64)
        ]
        probes = [slot_values >> (ngrams >> shift & 63) for shift in (0, 6, 12)]
        hit_indices = np.flatnonzero(probes[0] & probes[1] & probes[2] & 1)
        hits = to_struct_array(
            position=positions[hit_indices], seed=ngrams[hit_indices].view(np.int64)
        )
        return {
            "hits": collect_lists_by_row(row_indices[hit_indices], hits, len(texts))
        }

    docs_with_hits = add_text_metrics(
        docs, "hits array<struct<position: long, seed: long>>", probe_bloom_filter
    )
    return docs_with_hits.select("key", F.inline("hits"))


def _build_candidate_spans(hits: DataFrame) -> DataFrame:
    """Return `key`, `item`, `start` and `end` for each candidate passage to align.

    Hits at most one item length apart are grouped into a run. Isolated hits are dropped as noise,
    unless the item has so few seeds that one edit could break all the others. Each span is padded
    by 1.5 times the item length on both sides to allow for insertions.
    """
    position_window = Window.partitionBy("key", "item").orderBy("position")
    starts_new_run = F.col("position") - F.lag("position").over(
        position_window
    ) > F.col("length")
    return (
        hits.drop("seed")
        .distinct()
        .withColumn("run", F.count_if(starts_new_run).over(position_window))
        .groupBy("key", "item", "length", "seeds", "run")
        .agg(F.min("position").alias("first"), F.max("position").alias("last"))
        .filter("first < last OR seeds <= 8")
        .selectExpr(
            "key",
            "item",
            "greatest(first - length * 3 DIV 2, 0) AS start",
            "last + length * 3 DIV 2 AS end",
        )
    )


def _extract_passages(docs: DataFrame) -> DataFrame:
    """Explode `spans` into one row per span, with its word hashes from `text` as `passage`."""

    @F.arrow_udf("array<array<long>>")
    def slice_passages(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch_texts, batch_spans in batches:
            for texts in blocks(batch_texts):
                spans, batch_spans = (
                    batch_spans[: len(texts)],
                    batch_spans[len(texts) :],
                )
                words = split_normalised_words(texts)
                row_indices = pc.list_parent_indices(spans).to_numpy()
                start, end = (
                    spans.flatten().field(name).to_numpy() for name in ("start", "end")
                )
                sizes = np.minimum(end, words.counts[row_indices]) - start
                offsets = (np.cumsum(words.counts) - words.counts)[row_indices] + start
                hashes = words.hashes().view(np.int64)[
                    np.repeat(offsets, sizes) + positions_in_groups(sizes)
                ]
                passages = collect_lists_by_row(
                    np.repeat(np.arange(len(row_indices)), sizes),
                    hashes,
                    len(row_indices),
                )
                yield collect_lists_by_row(row_indices, passages, len(texts))

    span_passages = F.arrays_zip(
        F.col("spans").alias("span"), slice_passages("text", "spans").alias("passage")
    )
    return docs.select("key", F.inline(span_passages)).select(
        "key", "span.item", "span.start", "passage"
    )


def _align_passage(item_col: str, passage_col: str, offset_col: str) -> Column:
    """Return the best alignment's `score`, with `start` and `end` as document word offsets."""

    @F.arrow_udf("score long, start long, end long")
    def align_batch(items: pa.Array, passages: pa.Array, offsets: pa.Array) -> pa.Array:
        alignments = [
            align(a.values.to_numpy(), b.values.to_numpy())
            for a, b in zip(items, passages)
        ]
        score, start, end = (
            np.array(alignments, np.int64).reshape(-1, len(Alignment._fields)).T
        )
        return to_struct_array(
            score=score, start=start + offsets.to_numpy(), end=end + offsets.to_numpy()
        )

    return align_batch(item_col, passage_col, offset_col)


def _hash_ngrams(
    texts: pa.Array, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start position and hash of every word n-gram."""
    words = split_normalised_words(texts)
    positions = positions_in_groups(words.counts)
    is_complete = positions >= ngram_size - 1
    ngrams = window_hashes(words.hashes(), positions, ngram_size)
    return (
        words.rows[is_complete],
        positions[is_complete] - (ngram_size - 1),
        ngrams[is_complete],
    )
