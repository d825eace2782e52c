"""Hamming-distance self-join of 64-bit fingerprints, using pairwise traversal of a binary trie.

Each node is a bit prefix. Node pairs are traversed top-down, accumulating mismatched bits, and are
pruned once they exceed the error budget. Spark traverses the upper levels one byte at a time until
a pair's fingerprints fit in a single task, which traverses the rest locally. Skewed prefixes are
therefore split further, never truncated.

Allowing the full budget at the root would pair every node of a dense level with hundreds of others.
Instead, the budget grows with depth: for distance k, the bits are split into k + 1 blocks, and the
first j blocks may contain j - 1 errors. By the cycle lemma, any k errors satisfy this constraint in
at least one rotation of the blocks, so traversing the k + 1 rotated tries finds every match.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportdock.operators.joins import join_lookup, present_in
from reportdock.sources.folders import materialize

_BITS = 64
_STRIDE = 8
_NODE_KEY = ["node", "rotation"]
_PAIR_KEY = ["rotation", "low", "high"]


def find_hamming_edges(
    fingerprints: DataFrame, distance: int, task_rows: int = 500_000
) -> DataFrame:
    """Return edges (`node`, `other`) connecting all `fingerprint` values within `distance` bits.

    Each task processes at most `task_rows` fingerprints and links each one to its component's root.
    This preserves the connected components of the full match graph without listing every pair.
    """
    if not 0 <= distance < _BITS or task_rows < 2:
        raise ValueError(
            "distance must lie between 0 and 63, and task_rows be at least 2"
        )
    budgets = compute_error_budgets(distance)
    members = materialize(
        fingerprints.select("fingerprint")
        .distinct()
        .select("fingerprint", F.explode(F.lit(list(budgets))).alias("rotation"))
    ).withColumn(
        "bits", F.expr("fingerprint << rotation | fingerprint >>> (64 - rotation)")
    )
    pairs = fingerprints.sparkSession.range(1).select(
        F.explode(F.lit(list(budgets))).alias("rotation"),
        *(F.col("id").alias(name) for name in ("low", "high", "errors")),
    )

    task_inputs = []
    for depth in range(_STRIDE, _BITS + 1, _STRIDE):
        members = members.withColumn(
            "node", F.shiftrightunsigned("bits", _BITS - depth)
        )
        nodes = members.groupBy(*_NODE_KEY).agg(F.count("*").alias("size"))
        pairs = materialize(
            _descend(pairs, nodes, distance, _budget_at(budgets, depth))
        )
        small_pair_nodes = _explode_pair_nodes(
            pairs.filter(F.col("size").between(2, task_rows))
        )
        task_inputs.append(
            join_lookup(members, small_pair_nodes, _NODE_KEY, "inner").withColumn(
                "depth", F.lit(depth)
            )
        )
        pairs = pairs.filter(F.col("size") > task_rows)
        if pairs.isEmpty():
            break
        members = materialize(
            present_in(members, _explode_pair_nodes(pairs), _NODE_KEY)
        )

    def traverse_pair(pair: pa.Table) -> pa.Table:
        return _build_spanning_edges(pair, budgets[pair["rotation"][0].as_py()])

    grouped_by_pair = reduce(DataFrame.unionByName, task_inputs).groupBy(
        "depth", *_PAIR_KEY
    )
    return grouped_by_pair.applyInArrow(traverse_pair, "node long, other long")


def compute_error_budgets(distance: int) -> dict[int, np.ndarray]:
    """Map each left rotation, in bits, to the errors allowed at prefix lengths 0 to 64."""
    block_starts = np.arange(distance + 1) * _BITS // (distance + 1)
    depths = np.arange(_BITS + 1)
    return {
        int(rotation): np.searchsorted(
            np.sort((block_starts - rotation) % _BITS)[1:], depths
        )
        for rotation in block_starts
    }


def find_close_leaf_pairs(
    bits: np.ndarray,
    start_pair: tuple[int, int, int, int],
    budget: np.ndarray,
    step: int = 1 << 16,
) -> Iterator[np.ndarray]:
    """Yield batches of leaf index pairs under `start_pair` that stay within the error budget.

    `bits` must be sorted and distinct, so a node is an index range and a pair is two ranges. Levels
    at which neither node branches are skipped. At most `step` pairs are expanded at a time.
    """
    stack = [np.array([start_pair])]
    while stack:
        pairs = stack.pop()
        if len(pairs) > step:
            stack += np.array_split(pairs, 2)
            continue
        depths = _common_prefix_length(
            bits[pairs[:, [0, 2]]], bits[pairs[:, [1, 3]] - 1]
        )
        # Put the node that branches earlier first, since the first node is the one that is split.
        pairs = np.where(
            (depths[:, 0] > depths[:, 1])[:, None], pairs[:, [2, 3, 0, 1]], pairs
        )
        depth = depths.min(axis=1)
        suffix_length = (_BITS - depth).astype(np.uint64)
        errors = np.bitwise_count(
            (bits[pairs[:, 0]] ^ bits[pairs[:, 2]]) >> suffix_length
        )
        within_budget = errors <= budget[depth]
        yield pairs[within_budget & (suffix_length == 0) & (errors > 0)][:, [0, 2]]

        should_expand = within_budget & (suffix_length > 0)
        if should_expand.any():
            stack.append(
                _split_node_pairs(
                    bits,
                    pairs[should_expand],
                    suffix_length[should_expand] - np.uint64(1),
                )
            )


def _split_node_pairs(
    bits: np.ndarray, pairs: np.ndarray, branch_bit: np.ndarray
) -> np.ndarray:
    """Split each pair's first node, producing three child pairs for a self-pair, otherwise two."""
    start, stop, other_start, other_stop = pairs.T
    split_idx = np.searchsorted(bits, bits[stop - 1] >> branch_bit << branch_bit)
    is_self_pair = start == other_start
    zero_pairs = np.column_stack(
        [start, split_idx, other_start, np.where(is_self_pair, split_idx, other_stop)]
    )
    one_pairs = np.column_stack(
        [split_idx, stop, np.where(is_self_pair, split_idx, other_start), other_stop]
    )
    cross_pairs = np.column_stack([start, split_idx, split_idx, stop])[is_self_pair]
    return np.concatenate([zero_pairs, one_pairs, cross_pairs])


def _common_prefix_length(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Return the element-wise common prefix length, in bits."""
    diff_mask = first ^ last
    for shift in (1, 2, 4, 8, 16, 32):
        diff_mask |= diff_mask >> np.uint64(shift)
    return _BITS - np.bitwise_count(diff_mask).astype(np.int64)


def _build_spanning_edges(pair: pa.Table, budget: np.ndarray) -> pa.Table:
    """Traverse one node pair and link each matched fingerprint to its union-find root."""
    bits = pair["bits"].to_numpy().view(np.uint64)
    order = np.argsort(bits)
    nodes = pair["node"].to_numpy()[order]
    size = len(bits)
    split_idx = int((nodes == nodes[0]).sum())
    start_pair = (
        (0, size, 0, size) if split_idx == size else (0, split_idx, split_idx, size)
    )

    roots = np.arange(size)
    for edges in find_close_leaf_pairs(bits[order], start_pair, budget):
        while len(edges := edges[roots[edges[:, 0]] != roots[edges[:, 1]]]):
            edge_roots = roots[edges]
            np.minimum.at(roots, edge_roots.max(axis=1), edge_roots.min(axis=1))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
    fingerprints = pair["fingerprint"].to_numpy()[order]
    is_non_root = roots != np.arange(size)
    return pa.table(
        {"node": fingerprints[is_non_root], "other": fingerprints[roots[is_non_root]]}
    )


def _descend(
    pairs: DataFrame, nodes: DataFrame, distance: int, budget: Column
) -> DataFrame:
    """Return the child pairs one stride deeper, with their fingerprint count as `size`.

    Candidates are generated by flipping bits within the remaining budget, then joined to `nodes`.
    """
    flip_masks = [mask for mask in range(1 << _STRIDE) if mask.bit_count() <= distance]
    children = nodes.selectExpr(
        "rotation", f"node >>> {_STRIDE} AS low", "node", "size AS own"
    )
    partner_sql = f"high << {_STRIDE} | (node & {(1 << _STRIDE) - 1}) ^ flip"
    candidate_pairs = (
        pairs.drop("size")
        .join(children, ["rotation", "low"])
        .select("*", F.explode(F.lit(flip_masks)).alias("flip"))
        .withColumns(
            {
                "partner": F.expr(partner_sql),
                "errors": F.expr("errors + bit_count(flip)"),
            }
        )
        .filter((F.col("errors") <= budget) & F.expr("low <> high OR node <= partner"))
        .selectExpr("rotation", "node AS low", "partner AS high", "errors", "own")
    )
    matched_pairs = candidate_pairs.join(
        nodes.withColumnRenamed("node", "high"), ["rotation", "high"]
    )
    return matched_pairs.selectExpr(
        *_PAIR_KEY, "errors", "IF(low = high, own, own + size) AS size"
    )


def _explode_pair_nodes(pairs: DataFrame) -> DataFrame:
    """Explode each pair into one row per distinct `node`."""
    return pairs.selectExpr(
        *_PAIR_KEY, "explode(array_distinct(array(low, high))) AS node"
    )


def _budget_at(budgets: dict[int, np.ndarray], depth: int) -> Column:
    max_errors = [int(budget[depth]) for budget in budgets.values()]
    return F.map_from_arrays(F.lit(list(budgets)), F.lit(max_errors))[F.col("rotation")]
