"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002).

Documents are aggregated by fingerprint before searching for edges, so a group of exact duplicates
costs the same as one document. Only fingerprints and ids are shuffled to find the groups.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportdock.llm.hamming_trie import find_hamming_edges
from reportdock.llm.measures import add_text_metrics
from reportdock.llm.rows import document_key, select_one_row_per_key
from reportdock.llm.texts import as_bytes
from reportdock.operators.components import connected_components
from reportdock.operators.joins import join_lookup
from reportdock.sources.folders import materialize

_SEED = 42


def add_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add `fingerprint`: the bits set in over half the XXH64 hashes of the text's word shingles.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than `shingle_words`
    words forms a single shingle. Null or blank texts have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> dict:
        packed = b"".join(
            _compute_simhash(text, shingle_words) for text in as_bytes(texts)
        )
        return {"fingerprint": np.frombuffer(packed, np.int64)}

    return add_text_metrics(docs, "fingerprint long", compute_fingerprints)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, distance: int = 2
) -> DataFrame:
    """Return `key`, `doc_id`, `fingerprint`, `component_id` and `is_first` for each row.

    Fingerprints are connected if their Hamming distance is at most `distance`. `component_id` is
    the minimum id in the connected component, and `is_first` flags that document's rows. Null ids
    sort last, so `component_id` is null only if every id in the group is null. All null or blank
    texts fall into one group.
    """
    keyed_docs = add_fingerprints(
        docs.select(document_key("text"), "text"), shingle_words
    )
    fingerprints = materialize(keyed_docs.drop("text"))
    sort_key = F.struct(F.isnull("key.doc_id").alias("no_id"), "key")
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first")
    )

    components = connected_components(find_hamming_edges(fingerprints, distance))
    assignments = materialize(
        distinct_fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
    ).withColumn("component", F.coalesce("component", "fingerprint"))
    representatives = assignments.groupBy("component").agg(
        F.min("first")["key"].alias("first")
    )
    groups = join_lookup(
        assignments.drop("first"), representatives, ["component"], "inner"
    )
    return join_lookup(fingerprints, groups, ["fingerprint"], "inner").selectExpr(
        "key",
        "key.doc_id",
        "fingerprint",
        "first.doc_id AS component_id",
        "key = first AS is_first",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, distance: int = 2
) -> DataFrame:
    """Keep exactly one row per group: the one with the minimum id, even if it is duplicated."""
    representatives = find_near_duplicate_groups(docs, shingle_words, distance).filter(
        "is_first"
    )
    selected_keys = representatives.groupBy("key").agg(F.count("*").alias("rows"))
    return select_one_row_per_key(docs, document_key("text"), selected_keys)


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hash_fn = xxhash.xxh64_intdigest
    hashes = np.array(
        [hash_fn(b" ".join(shingle), _SEED) for shingle in shingles], np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()
