"""Tests for the pipeline on known cases, and each query and stage on edge cases. All texts are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from reportdock.llm import queries
from reportdock.sources.folders import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    abusive,
    column,
    make_document_rows,
    prose,
    write_corpus,
)

BENCHMARK_ITEM = prose(5000, 40)
# Names that collide with output or intermediate columns (including case variants), or need quoting.
CONFLICTING_COLUMNS = tuple(
    "score Kept key row size copies copy_no fingerprint label n_words licenses text source_size "
    "script tokens hits seed item digest payload refers_to held_out origin target a.b `".split()
)
DOCUMENT_QUERIES = [
    queries.fertility_verdicts,
    queries.language_model_scores,
    queries.license_findings,
    queries.toxicity_scores,
    queries.simhash_groups,
    queries.quality_scores,
    queries.source_mix,
]
PAGE_QUERIES = [queries.warc_round_trip, queries.page_main_texts]
ALL_QUERIES = [*DOCUMENT_QUERIES, *PAGE_QUERIES, queries.benchmark_leaks]

TEXTS = [
    *EDGE_CASE_TEXTS,
    *map(prose, range(20)),
    *map(abusive, range(20, 40)),
    prose(40, 60_000),
    BENCHMARK_ITEM,
]
DUPLICATE_ROW = {"doc_id": 99, "text": prose(99), "lang": "en", "source": "b"}
EDGE_CASE_ROWS = [
    *make_document_rows(TEXTS, source="a"),
    DUPLICATE_ROW,
    DUPLICATE_ROW,
    {},
    {},
    {"text": prose(98)},
]


@pytest.fixture(scope="module")
def odd_source(tmp_path_factory):
    label_rows = [
        {"doc_id": n, "toxic": int(30 <= n < 50), "quality": n % 2} for n in range(60)
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        CONFLICTING_COLUMNS,
        documents=EDGE_CASE_ROWS,
        labels=[
            *label_rows,
            *label_rows[:5],
            {},
            {"doc_id": 99},
            {"toxic": 1, "quality": 1},
        ],
        benchmark=[{}, {"item_id": 1}, *[{"item_id": 2, "text": BENCHMARK_ITEM}] * 2],
        pages=[
            {"page_id": row.get("doc_id"), "html": row.get("text")}
            for row in EDGE_CASE_ROWS
        ],
    )


@pytest.fixture(scope="module")
def empty_source(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_queries_handle_all_edge_case_rows(spark, odd_source, query):
    result = query(spark, odd_source).toArrow()
    contaminated_rows = [
        row for row in EDGE_CASE_ROWS if row.get("text") == BENCHMARK_ITEM
    ]
    expected = contaminated_rows if query is queries.benchmark_leaks else EDGE_CASE_ROWS
    assert Counter(result.column(0).to_pylist()) == Counter(
        row.get("doc_id") for row in expected
    )
    nullable_columns = set(
        "first_word last_word rejected_by refers_to component_id source url".split()
    )
    assert {
        name for name in result.column_names[1:] if result[name].null_count
    } <= nullable_columns
    assert not any("extra" in row.values() for row in result.to_pylist())


@pytest.mark.parametrize("query", [*ALL_QUERIES, corpus_pipeline.run])
def test_empty_tables_produce_empty_results(spark, empty_source, query):
    assert query(spark, empty_source).collect() == []


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_filter_stages_preserve_schema_and_edge_case_values(
    spark, odd_source, name, stage
):
    docs = queries.read_table(spark, odd_source, "documents")
    filtered_df = stage(spark, docs, odd_source)
    assert filtered_df.dtypes == docs.dtypes
    rows = filtered_df.collect()
    assert Counter(rows) < Counter(docs.collect())
    assert [row.doc_id for row in rows].count(99) == (
        1 if name == "simhash_near_dedup" else 2
    )
    assert (None, prose(98)) in [(row.doc_id, row.text) for row in rows]


def test_mixing_preserves_edge_case_rows(spark, odd_source):
    docs = queries.read_table(spark, odd_source, "documents")
    mixed_rows = (
        corpus_pipeline.mix_sources(spark, docs, odd_source).drop("copy_no").collect()
    )
    assert set(mixed_rows) == set(docs.drop("copy_no").collect())
    assert [row.doc_id for row in mixed_rows].count(99) == 4


def test_each_stage_removes_exactly_the_expected_documents(spark, tmp_path):
    texts_by_category = {
        "clean": [*map(prose, range(100)), prose(100, 5000)],
        "toxicity": [*map(abusive, range(200, 240))],
        "quality_rules": [
            None,
            "too short",
            " | ".join(prose(300).split()),
            prose(301, 30) * 5,
        ],
        "simhash_near_dedup": [prose(1), prose(2).upper(), f"{prose(100, 5000)} more"],
        "benchmark_decontamination": [f"{prose(400)} {BENCHMARK_ITEM} {prose(401)}"],
    }
    categories = [
        category for category, texts in texts_by_category.items() for _ in texts
    ]
    rows = make_document_rows(
        [text for texts in texts_by_category.values() for text in texts], lang="en"
    )
    source = write_corpus(
        tmp_path,
        documents=[row | {"source": "ab"[row["doc_id"] % 2]} for row in rows],
        labels=[
            {"doc_id": n, "toxic": int(category == "toxicity")}
            for n, category in enumerate(categories)
        ],
        benchmark=[{"item_id": 1, "text": BENCHMARK_ITEM}],
    )
    docs, expected_ids = queries.read_table(spark, source, "documents"), range(
        len(categories)
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, source))
        expected_ids = [doc_id for doc_id in expected_ids if categories[doc_id] != name]
        assert column(docs, "doc_id") == expected_ids, name

    planned_copies = Counter(
        dict(queries.plan_standard_mix(docs).select("doc_id", "copies").collect())
    )
    assert (
        Counter(column(corpus_pipeline.run(spark, source), "doc_id")) == planned_copies
    )
