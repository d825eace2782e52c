"""Tests for license detection. The files and the edits to their notices are synthetic."""

import random
import re

import pytest

from reportdock.llm import queries
from reportdock.llm.license_templates import TEMPLATES, Template
from reportdock.llm.licenses import build_index, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    column,
    make_documents_df,
    make_document_rows,
    prose,
    collect_sorted_rows,
    write_corpus,
)

LICENSE_PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}


def reference_license_search(text: str | None) -> dict:
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", ascii_lower(text))
    matches = [
        (start, label)
        for start in range(len(words))
        for label, phrase in LICENSE_PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    return {
        "n_words": len(words),
        "n_base": len(matches),
        "first_word": matches[0][0] if matches else None,
        "last_word": matches[-1][0] if matches else None,
        "base_labels": ",".join(sorted({label for _, label in matches})),
    }


def test_indexed_search_matches_brute_force_search(spark, tmp_path):
    fragments = "under the|MIT|License,|apache license|version 2.0|CC|cc by|by-NC|_nc|é|\n".split(
        "|"
    )
    random_texts = [
        " ".join(random.Random(n).choices(fragments, k=150)) for n in range(20)
    ]
    near_misses = [
        "under the MIT licenses",
        "cc by ncé",
        "under the MİT license",
        "mit license",
    ]
    long_texts = [f"{prose(1, 50_000)} CC BY-NC", "cc by nc " * 5000]
    texts = [
        *EDGE_CASE_TEXTS,
        *LICENSE_PHRASES.values(),
        *random_texts,
        *near_misses,
        *long_texts,
    ]
    findings = queries.license_findings(
        spark, write_corpus(tmp_path, documents=make_document_rows(texts))
    )
    for text, row in zip(texts, collect_sorted_rows(findings), strict=True):
        expected = reference_license_search(text)
        assert {name: row[name] for name in expected} == expected
        assert (row["labels"], row["score"]) == (
            row["base_labels"],
            float(row["n_base"] > 0),
        )


def test_detects_each_embedded_template_with_only_its_own_label(spark):
    texts = [
        f"{prose(1, 30)}. {template.wording}. {prose(2, 30)}" for template in TEMPLATES
    ]
    matches_per_doc = column(scan_licenses(make_documents_df(spark, texts)), "licenses")
    for template_id, (template, matches) in enumerate(
        zip(TEMPLATES, matches_per_doc, strict=True)
    ):
        assert {
            "start": 30,
            "template": template_id,
            "label": template.label,
            "score": 1.0,
        } in matches
        assert {match["label"] for match in matches} == {template.label}


def test_spdx_identifiers_allow_any_suffix_but_require_spdx_tag(spark):
    spdx_ids = ["GPL-2.0-or-later", "LGPL-2.1-only", "BSD-3-Clause", "GPL-1.0"]
    texts = [
        *(f"// SPDX-License-Identifier: {spdx_id}\nint a;" for spdx_id in spdx_ids),
        "import zlib",
    ]
    matches_per_doc = column(scan_licenses(make_documents_df(spark, texts)), "licenses")
    labels = [[match["label"] for match in matches] for matches in matches_per_doc]
    assert labels == [["gpl-2"], ["lgpl-2.1"], ["bsd"], [], []]


def test_edits_lower_score_and_key_phrases_are_required(spark):
    template = Template(
        "z", "you may freely share this {Zed Open Licence} work if {credit is given}"
    )
    texts = [
        "You may share this Zed Open Licence work, but only if credit is given.",
        "Zed Open Licence work if credit is given",
        "You may freely share this Zed Open Licence work if credit is not given.",
        "You may freely share this Open Zed Licence work if credit is given.",
        f"You may freely share this Zed Open Licence work {prose(1, 20)} if credit is given.",
        "Zed Open Licence: credit is given",
    ]
    matches_per_doc = column(
        scan_licenses(make_documents_df(spark, texts), [template]), "licenses"
    )
    scores = [[match["score"] for match in matches] for matches in matches_per_doc]
    assert scores == [[round(12 / 13, 6)], [round(8 / 13, 6)], [], [], [], []]


def test_indexes_templates_by_rarest_required_word():
    templates = [
        Template("a", "odd {common licence one}"),
        Template("b", "{common licence two}"),
    ]
    index = build_index(templates, rare_words=2)
    assert list(index) == ["one", "two"]
    postings = index["one"][0]["postings"]
    assert postings == [{"word": "one", "offset": 3}, {"word": "licence", "offset": 2}]
    with pytest.raises(ValueError, match="key phrases"):
        build_index([Template("c", "no braces")], rare_words=2)


def test_scan_tokenizes_once_without_python_udfs_or_shuffle(spark, data_root, capsys):
    queries.license_findings(spark, str(data_root / "sf0.001")).where(
        "score > 0"
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("regexp_extract_all") == 1
    assert not re.search("Exchange|Python|Arrow|Pandas", plan)
