"""Licence detection with a positional inverted index of rare words, using only Spark SQL expressions.

Each template is indexed by its few words with the highest inverse document frequency (IDF) in the corpus, along
with their positions. Each occurrence of an indexed word in a text votes for a template and a start position.
When two postings agree, the template's required key phrases are verified and its IDF-weighted coverage is scored.
The index is as small as the templates and is embedded in the query plan as a literal, so no text is shuffled.
"""

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.functions.evaluation import evaluate_once, let
from tripwright.llm.corpus import read_corpus_table, whole_text
from tripwright.llm.license_templates import BASE_NAMES, NOTICES, WORD_PATTERN, Template

MIN_COVERAGE = 0.5

_INDEXED_WORDS = 6
# Maximum distance in words of a notice's key phrase from its expected position, to allow for insertions before it.
_MAX_DRIFT = 8
_TEMPLATES_TYPE = """array<struct<
    label: string, is_base: boolean, drift: int, weight: double,
    words: array<struct<word: string, position: int, idf: double>>,
    key_phrases: array<struct<position: int, words: array<string>>>>>"""


def scan_licenses(
    docs: DataFrame,
    base: Sequence[Template] = BASE_NAMES,
    notices: Sequence[Template] = NOTICES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Scan `docs` for licences and return one row per input row, with `doc_id`, `n_words` and:

    - `n_base`, `first_word`, `last_word`: the number of `base` template matches, and the zero-based word positions
      at which the first and last of them start (null if there are none);
    - `base_labels` and `labels`: the distinct labels of base matches and of all matches, sorted and comma-separated;
    - `score`: the highest coverage of any match, or 0;
    - `matches`: each match's `label`, `start` and `coverage`, the IDF-weighted fraction of template words found at
      their expected positions.

    A null or empty text has no words and no matches. Duplicate rows are each scanned, and empty input returns no
    rows. Every template must have at least two words.
    """
    templates = [*base, *notices]
    if any(len(template.words) < 2 for template in templates):
        raise ValueError("a template needs two words at least")
    lowered = F.translate(whole_text(), ascii_uppercase, ascii_lowercase)
    tokenized = docs.select(
        "doc_id",
        evaluate_once(F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0)).alias(
            "words"
        ),
    )
    idf = _inverse_document_frequencies(
        tokenized, sorted({word for template in templates for word in template.words})
    )
    template_dicts = [
        _template_to_dict(template, i < len(base), idf)
        for i, template in enumerate(templates)
    ]
    candidates = _find_candidate_matches(
        F.col("words"), _build_postings(templates, idf)
    )
    matches = _verify_matches(
        F.col("words"),
        candidates,
        _typed_literal(template_dicts, _TEMPLATES_TYPE),
        min_coverage,
    )
    return (
        tokenized.select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            evaluate_once(matches).alias("matches"),
        )
        .withColumn("base", F.filter("matches", lambda match: match["is_base"]))
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(base)) AS n_base",
            "bigint(array_min(base.start)) AS first_word",
            "bigint(array_max(base.start)) AS last_word",
            "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
            "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
            "coalesce(array_max(matches.coverage), 0) AS score",
            "matches",
        )
    )


def _inverse_document_frequencies(
    docs: DataFrame, vocabulary: list[str]
) -> dict[str, float]:
    """Compute the smoothed IDF of each template word over all tokenized documents."""
    terms = F.array_distinct(F.filter("words", lambda word: word.isin(vocabulary)))
    # Words are never empty, so an empty-string sentinel counts the documents in the same pass.
    counts = dict(
        docs.select(F.explode(F.array_append(terms, "")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((1 + counts.get("", 0)) / (1 + counts.get(word, 0)))
        for word in vocabulary
    }


def _build_postings(
    templates: Sequence[Template], idf: Mapping[str, float]
) -> dict[str, list[dict]]:
    """Map each indexed word to its templates and positions. A licence name needs only its two rarest words."""
    postings = defaultdict(list)
    for template_id, template in enumerate(templates):
        rarest_first = sorted(
            enumerate(template.words),
            key=lambda entry: (-idf[entry[1]], -len(entry[1])),
        )
        for position, word in rarest_first[: 2 if template.is_name else _INDEXED_WORDS]:
            postings[word].append({"template": template_id, "position": position})
    return postings


def _template_to_dict(
    template: Template, is_base: bool, idf: Mapping[str, float]
) -> dict:
    return {
        "label": template.label,
        "is_base": is_base,
        "drift": 0 if template.is_name else _MAX_DRIFT,
        "weight": sum(idf[word] for word in template.words),
        "words": [
            {"word": word, "position": pos, "idf": idf[word]}
            for pos, word in enumerate(template.words)
        ],
        "key_phrases": [
            {"position": pos, "words": words} for pos, words in template.key_phrases
        ],
    }


def _typed_literal(value: object, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _find_candidate_matches(
    words: Column, postings: Mapping[str, list[dict]]
) -> Column:
    """Return the (`start`, `template`) pairs with votes from at least two postings, in text order."""
    index = _typed_literal(
        postings, "map<string, array<struct<template: int, position: int>>>"
    )

    def get_votes(word: Column, pos: Column) -> Column:
        def to_vote(posting: Column) -> Column:
            return F.struct(
                (pos - posting["position"]).alias("start"),
                posting["template"].alias("template"),
            )

        return F.when(word.isin(list(postings)), F.transform(index[word], to_vote))

    def find_repeated_votes(votes: Column) -> Column:
        def is_second_occurrence(vote: Column, pos: Column) -> Column:
            return vote.eqNullSafe(F.get(votes, pos - 1)) & ~vote.eqNullSafe(
                F.get(votes, pos - 2)
            )

        return F.filter(votes, is_second_occurrence)

    return let(
        F.sort_array(F.flatten(F.array_compact(F.transform(words, get_votes)))),
        find_repeated_votes,
    )


def _verify_matches(
    words: Column, candidates: Column, templates: Column, min_coverage: float
) -> Column:
    """Return scored matches for the `candidates` that contain all key phrases and reach `min_coverage`."""

    def has_key_phrases(candidate: Column) -> Column:
        template = templates[candidate["template"]]

        def has_phrase(phrase: Column) -> Column:
            def starts_at(start: Column) -> Column:
                return F.when(
                    start >= 0,
                    F.slice(words, start + 1, F.size(phrase["words"]))
                    == phrase["words"],
                )

            expected_pos = candidate["start"] + phrase["position"]
            return F.exists(
                F.sequence(
                    expected_pos - template["drift"], expected_pos + template["drift"]
                ),
                starts_at,
            )

        return F.forall(template["key_phrases"], has_phrase)

    def score_candidate(candidate: Column) -> Column:
        template = templates[candidate["template"]]

        def add_missing_idf(acc: Column, entry: Column) -> Column:
            is_match = (
                F.get(words, candidate["start"] + entry["position"]) == entry["word"]
            )
            return F.when(is_match, acc).otherwise(acc + entry["idf"])

        coverage = (
            1
            - F.aggregate(template["words"], F.lit(0.0), add_missing_idf)
            / template["weight"]
        )
        return F.struct(
            template["label"].alias("label"),
            F.greatest(candidate["start"], F.lit(0)).alias("start"),
            coverage.alias("coverage"),
            template["is_base"].alias("is_base"),
        )

    scored_matches = F.transform(F.filter(candidates, has_key_phrases), score_candidate)
    return F.filter(scored_matches, lambda match: match["coverage"] >= min_coverage)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document in `data_dir` for licence names and notices."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).drop(
        "matches"
    )
