"""Array helpers for tokenising and hashing blocks of texts within a task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A task's working memory is a small multiple of this or of its longest text, whichever is larger.
BLOCK_BYTES = 2 << 20
# Per-row overhead added to the text size, so that blocks of very short texts also stay small.
_ROW_BYTES = 256
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_ASCII_NON_ALNUM = bytes(code for code in range(128) if not chr(code).isalnum())
_NON_ALNUM_TO_SPACES = bytes.maketrans(_ASCII_NON_ALNUM, b" " * len(_ASCII_NON_ALNUM))
# Matches a character from a script written without spaces, or a non-ASCII symbol or separator.
_UNSPACED_OR_SYMBOL = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\x00-\x7f\pL\pM\pN]"
)


class Words(NamedTuple):
    """The dictionary-encoded words of a block of texts, in order."""

    vocabulary: pa.Array  # distinct words
    ids: np.ndarray  # vocabulary index of each word
    rows: np.ndarray  # row index of the text containing each word
    counts: np.ndarray  # word count of each text

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across blocks."""
        return hash_strings(self.vocabulary)[self.ids]

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return sum_by_row(self.rows, word_values, len(self.counts))


def blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive, similarly sized slices of whole texts, up to about `BLOCK_BYTES` each."""
    sizes = byte_lengths(texts) + _ROW_BYTES
    target_size = sizes.sum() // (sizes.sum() // BLOCK_BYTES + 1) + 1
    boundaries = (np.flatnonzero(np.diff(np.cumsum(sizes) // target_size)) + 1).tolist()
    for start, stop in zip([0, *boundaries], [*boundaries, len(texts)]):
        yield texts[start:stop]


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = byte_lengths(tokens.flatten()) > 0
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    row_indices = pc.list_parent_indices(tokens).to_numpy()[is_word]
    counts = np.bincount(row_indices, minlength=len(texts))
    return Words(encoded.dictionary, encoded.indices.to_numpy(), row_indices, counts)


def split_normalised_words(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words, or single characters for unspaced scripts."""
    spaced = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNSPACED_OR_SYMBOL, r" \1 "
    )
    cleaned = [text.translate(_NON_ALNUM_TO_SPACES) for text in as_bytes(spaced)]
    return split_words(pa.array(cleaned, pa.binary()).view(pa.string()))


def squeezed(texts: pa.Array) -> pa.Array:
    """ASCII-lowercase and trim each text, collapsing whitespace to single spaces."""
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    return pc.binary_join(words, pa.scalar(" ", texts.type))


def as_bytes(strings: pa.Array) -> np.ndarray:
    """Convert strings to an array of UTF-8 `bytes` objects."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def byte_lengths(strings: pa.Array) -> np.ndarray:
    """Return the length of each string in UTF-8 bytes."""
    return pc.binary_length(strings).to_numpy().astype(np.int64)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    )


def positions_in_groups(group_sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position in its group, given consecutive group sizes."""
    return np.arange(group_sizes.sum()) - np.repeat(
        np.cumsum(group_sizes) - group_sizes, group_sizes
    )


def window_hashes(
    hashes: np.ndarray, positions: np.ndarray, window_size: int
) -> np.ndarray:
    """Hash the `window_size` words ending at each word, truncating at the start of its text."""
    rolling_hashes = hashes.copy()
    for offset in range(1, window_size):
        rolling_hashes *= _ODD_MULTIPLIER
        rolling_hashes[offset:] += hashes[:-offset] * (positions[offset:] >= offset)
    return rolling_hashes


def salt_hashes(hashes: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Salt hashes with their row index so that they match only within the same text."""
    return hashes + row_indices.astype(np.uint64) * _ODD_MULTIPLIER


def sum_by_row(row_indices: np.ndarray, values: np.ndarray, n_rows: int) -> np.ndarray:
    """Sum values by row index, returning `n_rows` totals."""
    return np.bincount(row_indices, values, n_rows).astype(np.float64)


def collect_lists_by_row(
    row_indices: np.ndarray, values: np.ndarray | pa.Array, n_rows: int
) -> pa.Array:
    """Group values into `n_rows` lists. The values must already be sorted by row index."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_struct_array(**fields: np.ndarray | pa.Array | list) -> pa.Array:
    """Build a struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
