"""Word, symbol and repetition counts used by the heuristic quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reportdock.llm.texts import (
    Words,
    as_bytes,
    positions_in_groups,
    salt_hashes,
    window_hashes,
)

STATISTICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_SYMBOLS = b"#*$%&|<>"


def compute_text_statistics(
    texts: pa.Array, words: Words, window_size: int
) -> dict[str, np.ndarray]:
    """Compute the `STATISTICS_SCHEMA` columns for a block of texts.

    A duplicate line is a non-blank line identical to an earlier one. A word counts as repeated if
    it is in a window of `window_size` words that occurs more than once in the same text, including
    the first occurrence.
    """
    encoded = as_bytes(texts)
    columns = {
        "n_words": words.counts,
        "word_chars": words.total(
            pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
        ),
        "n_symbols": [
            len(text) - len(text.translate(None, _SYMBOLS)) for text in encoded
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in encoded],
        "n_repeat_words": words.total(_repeated_window_mask(words, window_size)),
    }
    return {name: np.asarray(values, np.int64) for name, values in columns.items()}


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _repeated_window_mask(words: Words, window_size: int) -> np.ndarray:
    positions = positions_in_groups(words.counts)
    window_ends = np.flatnonzero(positions >= window_size - 1)
    hashes = salt_hashes(
        window_hashes(words.hashes(), positions, window_size), words.rows
    )[window_ends]
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    repeated_ends = window_ends[
        pc.is_in(hashes, duplicate_hashes).to_numpy(zero_copy_only=False)
    ]
    mask = np.zeros(len(positions), bool)
    for offset in range(window_size):
        mask[repeated_ends - offset] = True
    return mask
