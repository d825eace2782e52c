"""Mix sources to target weights by systematic sampling, using only DataFrame operations.

Within each source, a running total of expected copy counts assigns every document an interval, and
all intervals are shifted by the same random offset. A document is emitted once per integer in its
interval. Documents are sorted by size, so a source deviates from its target by less than the size
of its largest document.

All prefix sums are computed over range partitions, so no source has to fit in a single task and the
list of sources is never collected to the driver.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportdock.llm.rows import document_key, select_one_row_per_key, sanitise_text
from reportdock.operators.joins import join_lookup
from reportdock.operators.ordering import add_row_numbers, add_running_totals
from reportdock.sources.folders import materialize

# Takes one row per `source`, including its `source_size`, and adds a `weight` column.
WeightFunction = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Expected copy counts are fixed-point (units of 2 ** -24), so their sums are exact in any order.
_FRACTION_BITS = 24


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. The `None` key matches the null source."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(name), w) for name, w in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(default_weight)))

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources sorted by name, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered_sources = add_row_numbers(
            sources, [], [F.asc_nulls_last("source")], "place"
        )
        weight_idx = ((F.col("place") - 1) % len(weights)).cast("int")
        return numbered_sources.withColumn(
            "weight", F.lit(list(weights))[weight_idx]
        ).drop("place")

    return add_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute each row's copy count for a mix of `volume` times the corpus word count.

    The word budget is split across sources by weight. Each source is capped at `max_epochs` times
    its size and any shortfall is redistributed to the others. If all are capped, the mix is smaller
    than requested.

    Returns `key`, `doc_id`, `source`, `size` in words, `source_size`, the source's `target` and
    `copies` for every row. Null is treated as a regular source, and null text has size 0. Sources
    with no words or no weight contribute nothing. Duplicate rows are sampled as separate documents.
    Ties in size are broken by a seeded hash, so the result is independent of partitioning.
    """
    size = (
        F.regexp_count(sanitise_text(), F.lit(_WORD_PATTERN)).cast("long").alias("size")
    )
    # Wrap the source in a struct to get a null-safe join and grouping key.
    source_key = F.struct(F.col("source").cast("string").alias("source")).alias(
        "origin"
    )
    doc_sizes = materialize(
        docs.select(document_key("text", "source"), source_key, size)
    )
    sources = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    targets = _compute_source_targets(
        weight_fn(sources.select("*", "origin.source")), volume, max_epochs
    )

    scale = 1 << _FRACTION_BITS
    expected_copies = F.round(
        F.zeroifnull(F.try_divide("target", "source_size")) * scale
    ).cast("long")
    offset = F.pmod(F.xxhash64(F.lit(seed), "origin"), F.lit(scale))
    sampling_rates = materialize(
        targets.withColumns({"expected": expected_copies, "offset": offset})
    )
    sort_keys = ["size", F.xxhash64(F.lit(seed), "key"), "key"]
    running_totals = add_running_totals(
        join_lookup(doc_sizes, sampling_rates, ["origin"], "inner"),
        ["origin"],
        sort_keys,
        {"end": F.col("expected")},
    )
    end = F.col("end") + F.col("offset")
    start = end - F.col("expected")
    copies = F.shiftright(end, _FRACTION_BITS) - F.shiftright(start, _FRACTION_BITS)
    output_columns = [
        "key",
        "key.doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
    ]
    return running_totals.select(*output_columns, copies.alias("copies"))


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document by its planned copy count, adding a one-based `copy_no`.

    Rows with the same id, text and source count as one document and share a `copy_no` sequence.
    """
    copy_counts = plan.groupBy("key").agg(
        F.sum("copies").alias("copy_no"), F.count("*").alias("rows")
    )
    sampled_docs = select_one_row_per_key(
        docs, document_key("text", "source"), copy_counts.filter("copy_no > 0")
    )
    return sampled_docs.withColumn(
        "copy_no", F.explode(F.sequence(F.lit(1), "copy_no"))
    )


def _compute_source_targets(
    sources: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Allocate targets by water-filling: `level` words per unit of weight, up to each source's cap.

    Sources reach their caps in order of cap-to-weight ratio. Assuming that exactly the sources
    before a given one are capped yields a lower bound on the level, so the true level is the
    maximum of those bounds.
    """
    sources = materialize(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    size = F.col("source_size")
    weight = F.col("weight")
    running_totals = add_running_totals(
        sources.filter(weight > 0),
        [],
        [size / weight, "origin"],
        {"sizes": size, "weights": weight},
    )
    remaining_words = F.lit(total_words) * float(volume) - (
        F.col("sizes") - size
    ) * float(max_epochs)
    remaining_weight = F.lit(total_weight) - (F.col("weights") - weight)
    level = (
        running_totals.agg(
            F.max(F.try_divide(remaining_words, remaining_weight))
        ).first()[0]
        or 0.0
    )
    target = F.least(size * float(max_epochs), weight * level)
    return sources.select("origin", "source_size", target.alias("target"))
