"""PPM context trie (Cleary and Witten, 1984; escape method C), stored as Spark DataFrames.

For a context seen n times with d distinct successor bytes, a byte seen c times has probability
c / (n + d), and the probability of escaping to the next shorter context is d / (n + d). Bytes seen
in the longer context are excluded from the shorter one, which rescales the rest by a factor that
depends only on the longer context. That factor is folded into its escape weight. Escaping from the
empty context falls back to a uniform distribution over the bytes not yet excluded.

A `gram` is a byte and its preceding context, packed into an integer with the last byte least
significant. Each node has at most 256 children, so the joins that build the trie have no hot keys.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reportdock.operators.joins import join_lookup
from reportdock.sources.folders import materialize

_ALPHABET_SIZE = 256


class Trie(NamedTuple):
    """Trie edges (`suffix`, `n`, `log_p`) and nodes (`context`, `log_escape`) at each `depth`."""

    order: int
    edges: DataFrame
    nodes: DataFrame


def build_trie(ngram_counts: DataFrame, order: int) -> Trie:
    """Build the trie from n-gram counts (`gram`, `n`) with `order` bytes of context."""
    context_window = Window.partitionBy("depth", "context")
    edges = materialize(
        _explode_suffixes(ngram_counts, order)
        .groupBy("depth", "context", "suffix")
        .agg(F.sum("n").alias("n"))
        .withColumn("mass", F.sum(F.col("n") + 1).over(context_window))
    )
    lower_order_edges = edges.selectExpr(
        "depth + 1 AS depth", "suffix AS tail", "n AS n_below", "mass AS mass_below"
    )
    nodes = (
        edges.withColumn("tail", F.expr("suffix & ((1L << 8 * depth) - 1)"))
        .join(lower_order_edges, ["depth", "tail"], "left")
        .fillna({"n_below": 1, "mass_below": _ALPHABET_SIZE})
        .groupBy("depth", "context", "mass", "mass_below")
        .agg(F.count("*").alias("kinds"), F.sum("n_below").alias("excluded"))
        .selectExpr(
            "depth",
            "context",
            "log10(kinds / mass * mass_below / (mass_below - excluded)) AS log_escape",
        )
    )
    return Trie(
        order,
        edges.selectExpr("depth", "suffix", "n", "log10(n / mass) AS log_p"),
        nodes,
    )


def compute_log_probabilities(ngrams: DataFrame, trie: Trie) -> DataFrame:
    """Return each distinct `gram` with `log_p`, the log10 probability of its last byte.

    Only bytes unseen in their longest context back off to shorter ones. A byte seen in one context
    is also seen in every shorter one, so escapes apply to exactly those known contexts in which the
    byte is unseen.
    """
    max_order_edges = trie.edges.filter(F.col("depth") == trie.order).selectExpr(
        "suffix AS gram", "log_p"
    )
    direct_log_probs = materialize(
        ngrams.select("gram").distinct().join(max_order_edges, "gram", "left")
    )
    backoff_steps = _explode_suffixes(
        direct_log_probs.filter("log_p IS NULL").select("gram"), trie.order
    )
    backoff_steps = join_lookup(
        join_lookup(backoff_steps, trie.edges, ["suffix", "depth"]),
        trie.nodes,
        ["context", "depth"],
    )
    is_seen = F.col("log_p").isNotNull()
    uniform_log_p = F.lit(-math.log10(_ALPHABET_SIZE))
    byte_log_p = F.coalesce(
        F.max_by("log_p", F.when(is_seen, F.col("depth"))), uniform_log_p
    )
    log_escape_sum = F.zeroifnull(F.sum(F.when(~is_seen, F.col("log_escape"))))
    return direct_log_probs.dropna().union(
        backoff_steps.groupBy("gram").agg(byte_log_p + log_escape_sum)
    )


def _explode_suffixes(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode each n-gram to one row per `depth`, with `suffix` keeping `depth` `context` bytes."""
    return (
        ngrams.withColumn("depth", F.explode(F.lit(list(range(order + 1)))))
        .withColumn("suffix", F.expr("gram & ((1L << 8 * (depth + 1)) - 1)"))
        .withColumn("context", F.shiftright("suffix", 8))
    )
