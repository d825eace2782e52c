"""Tests for SimHash grouping against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from reportdock.llm import queries
from reportdock.llm.hamming_trie import (
    find_close_leaf_pairs,
    compute_error_budgets,
    find_hamming_edges,
)
from reportdock.llm.simhash import drop_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_df,
    make_document_rows,
    prose,
    collect_sorted_rows,
    split_words,
    write_corpus,
)


def plain_fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42)
        for i in shingle_starts
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def brute_force_hamming_pairs(
    values: list[int], max_distance: int
) -> set[tuple[int, int]]:
    pairs = combinations(sorted(set(values)), 2)
    return {(a, b) for a, b in pairs if (a ^ b).bit_count() <= max_distance}


def reference_connected_components(
    nodes: list[int], edges: set[tuple[int, int]]
) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def generate_clustered_hashes(seed: int, count: int) -> list[int]:
    """Generate clustered 64-bit hashes by flipping one to four bits of earlier values."""
    rng = random.Random(seed)
    values = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(10))]
    while len(values) < count:
        bits_to_flip = rng.sample(range(64), rng.randint(1, 4))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in bits_to_flip))
    return values


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 5])
def test_rotated_trie_search_matches_brute_force(distance):
    values = sorted(set(generate_clustered_hashes(distance, 600)))
    actual_pairs = set()
    for rotation, budget in compute_error_budgets(distance).items():
        rotated_to_original = {
            (v << rotation | v >> 64 - rotation) % 2**64: v for v in values
        }
        rotated = np.array(sorted(rotated_to_original), np.uint64)
        for index_pairs in find_close_leaf_pairs(
            rotated, (0, len(rotated), 0, len(rotated)), budget, step=64
        ):
            actual_pairs |= {
                tuple(sorted(map(rotated_to_original.get, pair)))
                for pair in rotated[index_pairs].tolist()
            }
    assert actual_pairs == brute_force_hamming_pairs(values, distance)


@pytest.mark.parametrize("distance, task_rows", [(2, 2), (3, 12), (2, 10_000)])
def test_connected_components_are_independent_of_task_size(spark, distance, task_rows):
    values = generate_clustered_hashes(7, 400)
    signed_hashes = pa.table(
        {"fingerprint": np.array(values, np.uint64).view(np.int64)}
    )
    edges = find_hamming_edges(
        spark.createDataFrame(signed_hashes), distance, task_rows
    ).collect()
    unsigned_edges = {tuple(sorted(node % 2**64 for node in edge)) for edge in edges}
    assert reference_connected_components(
        values, unsigned_edges
    ) == reference_connected_components(
        values, brute_force_hamming_pairs(values, distance)
    )


def test_query_matches_brute_force(spark, tmp_path):
    words = prose(1, 900).split()
    overlapping_texts = [
        " ".join(words[start : start + 800]) for start in range(0, 100, 2)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *overlapping_texts[::-1],
        prose(2),
        prose(2).upper(),
        prose(3, 70_000),
        "a b c d",
    ]
    fingerprints = [*map(plain_fingerprint, texts)]
    components = reference_connected_components(
        fingerprints, brute_force_hamming_pairs(fingerprints, 2)
    )
    assert max(map(len, components.values())) > 3

    result = queries.simhash_groups(
        spark, write_corpus(tmp_path, documents=make_document_rows(texts))
    )
    assert collect_sorted_rows(result) == [
        {
            "doc_id": doc_id,
            "fingerprint": f"{value:016x}",
            "component_id": min(map(fingerprints.index, components[value])),
        }
        for doc_id, value in enumerate(fingerprints)
    ]


def test_keeps_one_row_per_component_with_duplicate_and_null_ids(spark):
    entries = [(5, prose(1))] * 3 + [(n, prose(1)) for n in [None, *range(6, 300)]]
    entries += [
        (5, prose(2)),
        (None, prose(3)),
        (None, prose(3)),
        (400, None),
        (401, " "),
    ]
    docs = make_df(
        spark, "documents", [{"doc_id": n, "text": text} for n, text in entries]
    )
    deduplicated = [
        (row.doc_id, row.text) for row in drop_near_duplicates(docs).collect()
    ]
    assert len(deduplicated) == 4
    assert set(deduplicated) == {
        (5, prose(1)),
        (5, prose(2)),
        (None, prose(3)),
        (400, None),
    }
