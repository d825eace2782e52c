"""Tests for source mixing against a reference that iteratively redistributes excess quota."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from reportdock.llm import queries
from reportdock.llm.mixing import apply_mix_plan, named_weights, plan_mix
from tests.llm.corpus import make_df, collect_sorted_rows, split_words, write_corpus


def make_corpus(counts: dict[str | None, int]) -> list[dict]:
    rng = random.Random(1)
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        {"doc_id": n, "source": source, "text": "w w\t" * int(rng.lognormvariate(3, 1))}
        for n, source in enumerate(sources)
    ]


def reference_mixing_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if shares[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_each_source_is_within_one_document_of_target_size(
    spark, tmp_path, many_slices
):
    counts = {
        "hot": 900,
        "B": 5,
        "a": 200,
        "": 150,
        None: 300,
        "￿": 90,
        "😀": 260,
        "é": 1,
    }
    rows = [*make_corpus(counts), {"doc_id": 9000, "source": "blank", "text": None}]
    result = collect_sorted_rows(
        queries.source_mix(spark, write_corpus(tmp_path, documents=rows))
    )
    assert [row["size"] for row in result] == [
        len(split_words(row["text"])) for row in rows
    ]

    by_source = defaultdict(list)
    for input_row, row in zip(rows, result):
        by_source[input_row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in reference_mixing_targets(sizes).items():
        source_rows, rate = by_source[source], target / max(sizes[source], 1)
        assert {row["source_size"] for row in source_rows} == {sizes[source]}
        assert [row["target"] for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert {row["copies"] for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert (
            abs(sum(row["copies"] for row in source_rows) - rate * len(source_rows)) < 1
        )
        assert abs(sum(row["taken"] for row in source_rows) - target) <= max(
            row["size"] for row in source_rows
        )


def test_sampling_depends_on_seed_but_not_partitioning(spark, configure):
    docs = make_df(spark, "documents", make_corpus({"a": 150, "b": 100}))

    def get_copy_counts(df, seed):
        plan = plan_mix(df, named_weights({"a": 0.3, "b": 0.7}), volume=0.5, seed=seed)
        return collect_sorted_rows(plan.select("doc_id", "copies"))

    baseline = get_copy_counts(docs, seed=1)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert (
        get_copy_counts(docs.repartition(5), seed=1)
        == baseline
        != get_copy_counts(docs, seed=2)
    )


def test_emits_one_row_per_copy_up_to_max_epochs(spark):
    rows = [{"doc_id": 1, "source": "a", "text": "x y"}] * 2
    rows += [{"text": "z"}, {"doc_id": 2, "source": "b", "text": "z"}]
    docs = make_df(spark, "documents", rows)
    plan = plan_mix(docs, named_weights({"a": 1, None: 1}), volume=10, max_epochs=3)
    emitted = Counter(
        (row.doc_id, row.text, row.copy_no)
        for row in apply_mix_plan(docs, plan).collect()
    )
    assert emitted == Counter(
        [(1, "x y", n) for n in range(1, 7)] + [(None, "z", n) for n in range(1, 4)]
    )


def test_plan_partitions_window_by_slice_and_has_no_python_udfs(
    spark, data_root, capsys
):
    queries.source_mix(spark, str(data_root / "sf0.001")).explain()
    plan = capsys.readouterr().out
    assert re.search(r"sum\(expected#\d+L\) windowspecdefinition\(_slice", plan)
    assert not re.search("Python|Arrow|Pandas|ExistingRDD|NestedLoop|Cartesian", plan)
