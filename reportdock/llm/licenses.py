"""Licence detection with a positional index of rare words, using only Spark SQL expressions.

Each template is indexed by the rarest words of one key phrase and their offsets, with rarity
measured as inverse document frequency (IDF) across templates. Indexed words in a document select
candidate templates. The positions of each candidate's rare words are shifted by their offsets and
intersected, and every remaining start position is verified. The rare words come from a required
phrase, so the index produces no false negatives.

The index is embedded in the query plan as a literal and each document is matched within its own
row, so there is no shuffle and no word can become a hot key.
"""

import json
import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportdock.llm.license_templates import TEMPLATES, Template
from reportdock.llm.rows import add_struct_fields, sanitise_text

# A word is a run of a-z, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_INDEX_TYPE = """map<string, array<struct<
    template: int, label: string, length: int, phrases: array<string>,
    postings: array<struct<word: string, offset: int>>,
    weights: array<struct<word: string, weight: double>>>>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    rare_words: int = 3,
    slack: int = 5,
    min_score: float = 0.5,
) -> DataFrame:
    """Add `n_words` and `licenses`, an array of all template matches in `text`.

    Each match has `start` (the zero-based word position where the template would begin), `template`
    (its index in `templates`), `label` and `score` (the IDF-weighted fraction of template words
    found). A match must score at least `min_score` and contain every key phrase within `slack`
    words of the template's span. Matches are sorted by start, then template, and may overlap. Null
    or empty text has no words and no matches. Duplicate rows are preserved.
    """
    index_json = json.dumps(build_index(templates, rare_words))
    index = F.from_json(F.lit(index_json), _INDEX_TYPE)
    lowercase_text = F.translate(
        sanitise_text(), string.ascii_uppercase, string.ascii_lowercase
    )

    def scan_words(words: Column) -> Column:
        def find_matches(entry: Column) -> Column:
            starts = _find_aligned_starts(words, entry["postings"])
            scored_matches = F.transform(
                starts, lambda start: _verify_match(words, entry, start, slack)
            )
            return F.filter(scored_matches, lambda match: match["score"] >= min_score)

        indexed_words = F.array_intersect(words, F.map_keys(index))
        candidates = F.flatten(F.transform(indexed_words, lambda word: index[word]))
        matches = F.sort_array(F.flatten(F.transform(candidates, find_matches)))
        return F.struct(
            F.size(words).cast("long").alias("n_words"), matches.alias("licenses")
        )

    scan_result = _let(
        F.regexp_extract_all(lowercase_text, F.lit(_WORD_PATTERN), 0), scan_words
    )
    return add_struct_fields(docs, scan_result, ["n_words", "licenses"])


def build_index(
    templates: Sequence[Template], rare_words: int
) -> dict[str, list[dict]]:
    """Index each template by its highest-IDF key phrase word, preferring longer words on ties."""
    tokenised_templates = [_words(template.wording) for template in templates]
    doc_frequency = Counter(
        word for words in tokenised_templates for word in set(words)
    )
    idf = {
        word: math.log(1 + len(templates) / count)
        for word, count in doc_frequency.items()
    }

    def rarity_key(posting: dict) -> tuple[float, int]:
        return idf[posting["word"]], len(posting["word"])

    index = defaultdict(list)
    for template_idx, (template, words) in enumerate(
        zip(templates, tokenised_templates)
    ):
        phrases = _extract_key_phrases(template)
        rarest_phrase = max(phrases, key=lambda phrase: max(map(rarity_key, phrase)))
        postings = sorted(rarest_phrase, key=rarity_key, reverse=True)[:rare_words]
        distinct_words = sorted(set(words))
        total_idf = sum(idf[word] for word in distinct_words)
        index[postings[0]["word"]].append(
            {
                "template": template_idx,
                "label": template.label,
                "length": len(words),
                "phrases": [
                    " ".join(posting["word"] for posting in phrase)
                    for phrase in phrases
                ],
                "postings": postings,
                "weights": [
                    {"word": word, "weight": idf[word] / total_idf}
                    for word in distinct_words
                ],
            }
        )
    return index


def _find_aligned_starts(words: Column, postings: Column) -> Column:
    """Return the start positions where every posting's word occurs at its expected offset."""

    def find_starts(posting: Column) -> Column:
        return F.array_compact(
            F.transform(
                words,
                lambda word, i: F.when(word == posting["word"], i - posting["offset"]),
            )
        )

    def intersect_starts(acc: Column, posting: Column) -> Column:
        return F.array_intersect(acc, find_starts(posting))

    return F.aggregate(
        F.slice(postings, 2, F.size(postings)),
        find_starts(postings[0]),
        intersect_starts,
    )


def _verify_match(words: Column, entry: Column, start: Column, slack: int) -> Column:
    """Build a template's match struct at `start`. The score is null if a key phrase is missing."""

    def score_window(window: Column) -> Column:
        window_text = _pad_with_spaces(F.array_join(window, " "))
        has_all_phrases = F.forall(
            entry["phrases"],
            lambda phrase: window_text.contains(_pad_with_spaces(phrase)),
        )
        matched_terms = F.filter(
            entry["weights"], lambda term: F.array_contains(window, term["word"])
        )
        score = F.aggregate(
            matched_terms, F.lit(0.0), lambda acc, term: acc + term["weight"]
        )
        return F.when(has_all_phrases, F.round(score, 6))

    window_start = F.greatest(start - slack, F.lit(0))
    window = F.slice(
        words, window_start + 1, start + entry["length"] + slack - window_start
    )
    return F.struct(
        F.greatest(start, F.lit(0)).cast("long").alias("start"),
        entry["template"].alias("template"),
        entry["label"].alias("label"),
        _let(window, score_window).alias("score"),
    )


def _let(value: Column, body) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return F.transform(F.array(value), body)[0]


def _pad_with_spaces(text: Column) -> Column:
    return F.concat(F.lit(" "), text, F.lit(" "))


def _extract_key_phrases(template: Template) -> list[list[dict]]:
    """Return each key phrase as a list of words with their offsets in the template."""
    phrases = []
    for match in re.finditer(r"\{([^{}]*)\}", template.wording):
        phrase_offset = len(_words(template.wording[: match.start()]))
        words_with_offsets = enumerate(_words(match[1]), phrase_offset)
        phrases.append(
            [{"word": word, "offset": offset} for offset, word in words_with_offsets]
        )
    if not phrases or not all(phrases):
        raise ValueError(
            f"a template needs key phrases of words in braces: {template.wording!r}"
        )
    return phrases


def _words(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())
