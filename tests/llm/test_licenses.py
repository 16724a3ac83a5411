"""Test license scanning against a brute-force search and on reworded notices."""

import pytest

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    in_order,
    generate_text,
    to_sorted_tuples,
    with_conflicting_columns,
    words_of,
)
from tripwright.llm.license_templates import NOTICES, Template
from tripwright.llm.licenses import license_scan, scan_licenses

LICENSE_LABELS = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
BASE_COLUMNS = "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"


def brute_force_license_matches(rows) -> list[tuple]:
    results = []
    for doc_id, text in rows:
        words = words_of(text)
        phrases = {
            (start, " ".join(words[start : start + size]))
            for start in range(len(words))
            for size in (2, 4)
        }
        matches = [
            (start, LICENSE_LABELS[phrase])
            for start, phrase in phrases
            if phrase in LICENSE_LABELS
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        results.append(
            (
                doc_id,
                len(words),
                len(matches),
                min(starts, default=None),
                max(starts, default=None),
                labels,
            )
        )
    return in_order(results)


def test_scans_sample_data_without_python_udfs_or_shuffle(
    spark, data_dirs, sample_texts
):
    result_df = license_scan(spark, data_dirs["medium"])
    assert to_sorted_tuples(result_df, *BASE_COLUMNS) == brute_force_license_matches(
        sample_texts.items()
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    assert plan.count("regexp_extract_all") == 1


def test_license_name_matching_handles_edge_cases_and_empty_input(spark, no_docs):
    texts = [
        "MIT License",
        "license mit",
        "cc cc by by CC-BY cc",
        "public license gnu general public",
        "gnu general private license; apache licensed; submit license",
        "MİT LİCENSE, émit license, mit\xa0license",
        f"{generate_text(3_000, seed=1)} GNU\nGeneral_Public  LICENSE apache/license mit license mit license",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]
    assert to_sorted_tuples(
        scan_licenses(with_conflicting_columns(make_documents_df(spark, rows))),
        *BASE_COLUMNS,
    ) == brute_force_license_matches(rows)
    assert to_sorted_tuples(scan_licenses(no_docs)) == []


def test_detects_every_notice_embedded_in_text(spark):
    rows = [
        (i, f"{generate_text(20, i)}\n{notice.text}\n{generate_text(9, 1)}")
        for i, notice in enumerate(NOTICES)
    ]
    for doc_id, score, matches in to_sorted_tuples(
        scan_licenses(make_documents_df(spark, rows)), "doc_id", "score", "matches"
    ):
        assert {
            "label": NOTICES[doc_id].label,
            "start": 20,
            "coverage": 1,
            "is_base": False,
        } in matches
        assert score == 1


def test_reworded_notice_matches_only_if_key_phrases_are_intact(spark):
    notice = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"
    )
    texts = [
        notice.replace("conditions", "terms"),
        notice.replace("modification,", "modification, by anyone,"),
        notice.replace("are permitted", "are forbidden"),
        " ".join(reversed(notice.split())),
    ]
    rows = to_sorted_tuples(
        scan_licenses(make_documents_df(spark, enumerate(texts))),
        "doc_id",
        "labels",
        "score",
    )
    assert [labels for _, labels, _ in rows] == ["bsd", "bsd", "", ""]
    assert 1 > rows[0][2] > rows[1][2] > rows[2][2] == 0


def test_rejects_single_word_template(no_docs):
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(no_docs, notices=[Template("gpl", "GPL")])
