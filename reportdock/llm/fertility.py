"""Quality filters based on token fertility, measured with public tokenisers.

Normal prose has a stable number of characters per token, few byte-fallback tokens and high token
entropy. Noise, all-caps text, menus, mojibake and repetition fall outside these ranges. The normal
ranges vary by script and language, so each has its own thresholds.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportdock.llm.measures import add_text_metrics
from reportdock.llm.text_statistics import STATISTICS_SCHEMA, compute_text_statistics
from reportdock.llm.texts import Words, positions_in_groups, split_words, sum_by_row
from reportdock.llm.vocabularies import Vocabulary, load_vocabulary, read_vocabulary


class FertilityThresholds(NamedTuple):
    """Accepted bounds for the fertility metrics, which are averaged over the vocabularies."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_fallback_share: float
    min_token_entropy: float


VOCABULARIES = ("byte_bpe_multi_50k.tiktoken", "piece_bpe_32k.model")

# Thresholds for `VOCABULARIES` by (script, language). `None` matches any other language.
FERTILITY_THRESHOLDS: Mapping[tuple[str, str | None], FertilityThresholds] = {
    ("latin", "en"): FertilityThresholds(1.9, 8.0, 0.10, 0.82),
    ("latin", "de"): FertilityThresholds(1.9, 8.0, 0.10, 0.82),
    ("latin", "fr"): FertilityThresholds(1.8, 8.0, 0.10, 0.82),
    ("latin", "es"): FertilityThresholds(1.8, 8.0, 0.10, 0.82),
    ("latin", None): FertilityThresholds(1.5, 8.0, 0.20, 0.80),
    ("cyrillic", None): FertilityThresholds(1.4, 7.0, 0.20, 0.80),
    ("greek", None): FertilityThresholds(0.9, 5.0, 0.30, 0.70),
    ("hebrew", None): FertilityThresholds(0.9, 5.0, 0.30, 0.65),
    ("arabic", None): FertilityThresholds(0.9, 5.0, 0.30, 0.65),
    ("devanagari", None): FertilityThresholds(0.6, 4.0, 0.60, 0.65),
    ("thai", None): FertilityThresholds(0.6, 4.0, 0.60, 0.70),
    ("hangul", None): FertilityThresholds(0.6, 4.0, 0.70, 0.70),
    ("cjk", None): FertilityThresholds(0.5, 4.0, 0.75, 0.75),
    ("other", None): FertilityThresholds(0.3, 8.0, 1.00, 0.45),
}

# Unicode ranges for each script's letters. Letters outside them are classified as "other".
_SCRIPT_BLOCKS = {
    "latin": [(0x0041, 0x024F), (0x1E00, 0x1EFF)],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F)],
    "hebrew": [(0x0590, 0x05FF)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "devanagari": [(0x0900, 0x097F)],
    "thai": [(0x0E00, 0x0E7F)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "cjk": [(0x3040, 0x30FF), (0x3400, 0x9FFF), (0x20000, 0x323AF)],
}
_SCRIPTS = ["none", *_SCRIPT_BLOCKS, "other"]
_METRICS = ("chars_per_token", "fallback_share", "token_entropy")


def measure_fertility(
    docs: DataFrame,
    vocabularies: Sequence[str] = VOCABULARIES,
    vocab_dir: str | None = None,
    entropy_window_size: int = 64,
    repeat_words: int = 8,
) -> DataFrame:
    """Add text statistics, the dominant `script`, and three metrics averaged over the vocabularies.

    The metrics are `chars_per_token`, `fallback_share` and `token_entropy`. Consecutive whitespace
    counts as one space, so layout has no effect. Entropy is computed over non-overlapping windows
    of about `entropy_window_size` tokens and normalised to [0, 1], so it is independent of text
    length. Texts with no words score 0 on all three, and texts with no letters have script "none".
    """
    spark = docs.sparkSession
    broadcast_files = spark.sparkContext.broadcast(
        {name: read_vocabulary(spark, name, vocab_dir) for name in vocabularies}
    )
    cache = {}

    def compute_metrics(texts: pa.Array) -> dict:
        if not cache:
            cache["vocabularies"] = [
                load_vocabulary(*file) for file in broadcast_files.value.items()
            ]
            cache["scripts"] = _build_script_table()
        words = split_words(texts)
        stats = compute_text_statistics(texts, words, repeat_words)
        char_counts = stats["word_chars"] + stats["n_words"]
        vocab_metrics = [
            _compute_fertility(vocab, words, char_counts, entropy_window_size)
            for vocab in cache["vocabularies"]
        ]
        scripts = [
            _detect_dominant_script(text, cache["scripts"])
            for text in texts.to_pylist()
        ]
        return stats | dict(
            zip(_METRICS, np.mean(vocab_metrics, axis=0)), script=scripts
        )

    schema = ", ".join(
        [STATISTICS_SCHEMA, "script string", *(f"{name} double" for name in _METRICS)]
    )
    return add_text_metrics(docs, schema, compute_metrics)


def apply_quality_rules(
    docs: DataFrame,
    thresholds: Mapping[
        tuple[str, str | None], FertilityThresholds
    ] = FERTILITY_THRESHOLDS,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add `base_failed`, `rejected_by` and `kept` to the output of `measure_fertility`.

    The base rules reject short and repetitive texts, including null and empty ones. Other texts
    must meet the inclusive thresholds for their script and `lang`; a null, unknown or missing
    `lang` falls back to the script's defaults. `rejected_by` names the first rule a row fails.
    """
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None)
    limits = _lookup_thresholds(thresholds, lang)
    is_too_short = F.col("n_words") < min_words
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    token_length_in_range = F.col("chars_per_token").between(
        limits["min_chars_per_token"], limits["max_chars_per_token"]
    )
    rules = {
        "n_words": is_too_short,
        "n_repeat_words": is_repetitive,
        "script": limits.isNull(),
        "chars_per_token": ~token_length_in_range,
        "fallback_share": F.col("fallback_share") > limits["max_fallback_share"],
        "token_entropy": F.col("token_entropy") < limits["min_token_entropy"],
    }
    first_failed_rule = F.coalesce(
        *(F.when(condition, name) for name, condition in rules.items())
    )
    flagged_docs = docs.withColumns(
        {"base_failed": is_too_short | is_repetitive, "rejected_by": first_failed_rule}
    )
    return flagged_docs.withColumn("kept", F.isnull("rejected_by"))


def _lookup_thresholds(
    thresholds: Mapping[tuple[str, str | None], FertilityThresholds], lang: Column
) -> Column:
    cases = []
    for script, language in sorted(thresholds, key=lambda key: key[1] is None):
        condition = (F.col("script") == script) & (
            lang == language if language else F.lit(True)
        )
        limits = thresholds[script, language]._asdict()
        cases.append(
            F.when(
                condition,
                F.struct(*(F.lit(value).alias(name) for name, value in limits.items())),
            )
        )
    return F.coalesce(*cases)


def _compute_fertility(
    vocab: Vocabulary, words: Words, char_counts: np.ndarray, window_size: int
) -> np.ndarray:
    tokens, token_counts = vocab.tokens(words)
    end_offsets = np.cumsum(token_counts)
    fallback_rows = np.searchsorted(
        end_offsets, np.flatnonzero(vocab.is_fallback[tokens]), "right"
    )
    fallback_counts = np.bincount(fallback_rows, minlength=len(token_counts))
    divisor = np.maximum(token_counts, 1)
    return np.array(
        [
            char_counts / divisor,
            fallback_counts / divisor,
            _compute_entropy(tokens, token_counts, window_size),
        ]
    )


def _compute_entropy(
    tokens: np.ndarray, token_counts: np.ndarray, window_size: int
) -> np.ndarray:
    """Return each text's normalised token entropy, averaged over evenly sized windows."""
    window_counts = np.maximum(np.round(token_counts / window_size).astype(np.int64), 1)
    row_indices = np.repeat(np.arange(len(token_counts)), window_counts)
    sizes = (
        token_counts[row_indices] + positions_in_groups(window_counts)
    ) // window_counts[row_indices]
    keys = np.sort(np.repeat(np.arange(len(sizes)) << 32, sizes) | tokens)
    run_ends = np.flatnonzero(np.diff(keys, append=-1))
    run_lengths = np.diff(run_ends, prepend=-1)
    run_ends = run_ends[run_lengths > 1]
    run_lengths = run_lengths[run_lengths > 1]
    entropy_deficit = sum_by_row(
        keys[run_ends] >> 32, run_lengths * np.log(run_lengths), len(sizes)
    )
    max_total_entropy = np.maximum(sizes, 2) * np.log(np.maximum(sizes, 2))
    return (
        sum_by_row(
            row_indices,
            (sizes > 1) * (1 - entropy_deficit / max_total_entropy),
            len(token_counts),
        )
        / window_counts
    )


def _build_script_table() -> np.ndarray:
    """Build a lookup table from code point to `_SCRIPTS` index, up to the last Unicode letter."""
    is_letter = np.strings.isalpha(np.arange(0x32400, dtype=np.uint32).view("U1"))
    script_table = np.full(len(is_letter), _SCRIPTS.index("other"), np.uint8)
    for script, ranges in _SCRIPT_BLOCKS.items():
        for first, last in ranges:
            script_table[first : last + 1] = _SCRIPTS.index(script)
    return script_table * is_letter


def _detect_dominant_script(text: str, script_table: np.ndarray) -> str:
    if text.isascii():
        return "latin" if any(map(str.isalpha, text)) else "none"
    script_counts = np.bincount(
        script_table.take(np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip")
    )
    script_counts[0] = 0
    return _SCRIPTS[script_counts.argmax()]
