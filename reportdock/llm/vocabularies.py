"""Public subword vocabularies that tokenise each distinct word in a batch of texts only once."""

import base64
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import SparkSession

from reportdock.llm.texts import Words, collect_lists_by_row

# Pre-tokenisation pattern for byte-level BPE. No piece spans two space-separated words.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+| ?[^\S ]+"""
)
# Maximum number of words cached per task. Frequent words appear early, so nothing is evicted.
_WORD_CACHE_SIZE = 400_000

# Returns the token ids of each word, encoded with a leading space.
Encoder = Callable[[list[str]], pa.Array]
_TOKEN_LIST_TYPE = pa.list_(pa.uint32())


class Vocabulary:
    """A caching word tokeniser. `is_fallback` flags the ids that represent partial characters."""

    def __init__(self, encode: Encoder, is_fallback: np.ndarray):
        self.is_fallback = is_fallback
        self._encode = encode
        self._words = pa.array([], pa.string())
        self._tokens = pa.array([], _TOKEN_LIST_TYPE)

    def tokens(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of a batch and the token count of each text."""
        distinct_words = words.vocabulary.cast(pa.string())
        indices = (
            pc.index_in(distinct_words, self._words).fill_null(-1).to_numpy().copy()
        )
        uncached_words = distinct_words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(uncached_words))
        encoded = self._encode(uncached_words.to_numpy(zero_copy_only=False).tolist())
        token_lookup = pa.concat_arrays([self._tokens, encoded])
        self._words = pa.concat_arrays([self._words, uncached_words])[:_WORD_CACHE_SIZE]
        self._tokens = token_lookup[:_WORD_CACHE_SIZE]

        word_tokens = token_lookup.take(indices[words.ids])
        token_counts = words.total(word_tokens.value_lengths().to_numpy()).astype(
            np.int64
        )
        return word_tokens.flatten().to_numpy(), token_counts


def read_vocabulary(spark: SparkSession, name: str, folder: str | None = None) -> bytes:
    """Read a vocabulary file from `folder`, a path or URI that defaults to `TOKENIZER_DIR`."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "name the folder of the vocabulary files, or set TOKENIZER_DIR"
        )
    path = f"{folder.rstrip('/')}/{name}"
    if "://" in folder:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    with open(path, "rb") as file:
        return file.read()


def load_vocabulary(name: str, content: bytes) -> Vocabulary:
    """Load a SentencePiece `.model` or a `.tiktoken` file of byte-level BPE ranks."""
    if name.endswith(".model"):
        return _load_sentencepiece(content)
    if name.endswith(".tiktoken"):
        return _load_byte_bpe(name, content)
    raise ValueError(f"{name} is neither a .model nor a .tiktoken file")


def _load_sentencepiece(content: bytes) -> Vocabulary:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)

    def encode(words: list[str]) -> pa.Array:
        return pa.array(model.encode(words, num_threads=1), _TOKEN_LIST_TYPE)

    is_fallback = [
        model.is_byte(token) or model.is_unknown(token) for token in range(len(model))
    ]
    return Vocabulary(encode, np.array(is_fallback))


def _load_byte_bpe(name: str, content: bytes) -> Vocabulary:
    entries = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    encoding = tiktoken.Encoding(
        name, pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    is_fallback, is_word_start = np.zeros((2, encoding.n_vocab), bool)
    for token, rank in ranks.items():
        is_fallback[rank] = token.decode(errors="ignore").encode() != token
        is_word_start[rank] = token.startswith(b" ")

    def encode(words: list[str]) -> pa.Array:
        token_ids = encoding.encode_to_numpy(
            " ".join(["", *words]), disallowed_special=()
        )
        return collect_lists_by_row(
            np.cumsum(is_word_start[token_ids]) - 1, token_ids, len(words)
        )

    return Vocabulary(encode, is_fallback)
