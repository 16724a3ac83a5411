"""Tests for the corpus pipeline, using a small corpus with a targeted test case for each stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    abusive,
    make_documents_df,
    apply_random_edits,
    generate_text,
    to_sorted_tuples,
    with_conflicting_columns,
)

PASSAGE = generate_text(30, seed=9_000)
CLEAN_DOC_LANGUAGES = {
    doc_id: list(SYLLABLES)[doc_id % 3] for doc_id in range(100, 220)
}
TOXIC_DOC_IDS = range(300, 360)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    rows = [
        (doc_id, generate_text(80, doc_id, lang), lang)
        for doc_id, lang in CLEAN_DOC_LANGUAGES.items()
    ]
    rows += [
        (
            doc_id,
            abusive(generate_text(80, doc_id, CLEAN_DOC_LANGUAGES[doc_id - 200])),
            CLEAN_DOC_LANGUAGES[doc_id - 200],
        )
        for doc_id in TOXIC_DOC_IDS
    ]
    rows += [
        (400, "12 34 56", None),
        (401, None, "north"),
        (500, *rows[0][1:]),
        rows[1],
    ]
    rows += [
        (501, apply_random_edits(rows[2][1], 3, seed=1), rows[2][2]),
        (600, f"{generate_text(70, 600)}\n{PASSAGE}", "north"),
    ]
    tables = {
        "documents": make_documents_df(spark, rows, lang="string").withColumn(
            "n_chars", F.length("text").cast("long")
        ),
        "labels": spark.createDataFrame(
            [
                (n, int(n in TOXIC_DOC_IDS))
                for n in (*CLEAN_DOC_LANGUAGES, *TOXIC_DOC_IDS)
            ],
            "doc_id long, toxic int",
        ),
        "benchmark": make_documents_df(spark, [(1, PASSAGE)], "item_id"),
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_expected_content(
    spark, data_dir, tmp_path, monkeypatch
):
    encoded_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    tables = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    tables += [
        spark.read.parquet(f"{tmp_path}/{name}") for name, _ in corpus_pipeline.STAGES
    ]
    doc_ids = [{row.doc_id for row in df.select("doc_id").collect()} for df in tables]
    assert [before - after for before, after in zip(doc_ids, doc_ids[1:])] == [
        set(TOXIC_DOC_IDS),
        {400, 401},
        {500, 501},
        set(),
        set(),
    ]
    assert all(df.dtypes == tables[0].dtypes for df in tables[:-1])
    assert to_sorted_tuples(
        tables[-2].where("doc_id = 600"), "text", "n_chars = length(text)"
    ) == [(f"{generate_text(70, 600)}\n", True)]
    assert to_sorted_tuples(encoded_df, "doc_id", "round_trips") == [
        (doc_id, True) for doc_id in (*CLEAN_DOC_LANGUAGES, 600)
    ]

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert to_sorted_tuples(
        corpus_pipeline.run(spark, data_dir, str(tmp_path))
    ) == to_sorted_tuples(encoded_df)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases_and_empty_input(spark, data_dir, name, rows):
    docs = with_conflicting_columns(
        make_documents_df(spark, rows, lang="string", source="string", n_chars="int64")
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    if name == "byte_bpe":
        assert to_sorted_tuples(result_df, "round_trips") == [(True,)] * len(rows)
    else:
        output_rows = set(to_sorted_tuples(result_df))
        assert result_df.dtypes == docs.dtypes
        assert output_rows <= set(to_sorted_tuples(docs))
        assert bool(output_rows) == bool(rows)
