"""Tests for the quality, toxicity and language classifiers on held-out documents and edge cases."""

import numpy as np
import pytest

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    abusive,
    make_documents_df,
    generate_text,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tripwright.llm import language, quality, toxicity
from tripwright.llm.classifiers import labelled_sample
from tripwright.llm.corpus import read_corpus_table
from tripwright.llm.vocabularies import resolve_tokenizer_path


def shouted(text: str) -> str:
    return "!! ".join(text.upper().split())


CLASSIFIERS = {
    "quality": (quality.train_quality_model, lambda text: text, shouted),
    "toxic": (toxicity.train_toxicity_model, abusive, lambda text: text),
}


@pytest.mark.parametrize(
    ("query", "label", "held_out"),
    [
        (quality.quality_scores, "quality", "% 4 = 2"),
        (toxicity.toxicity_scores, "toxic", "% 5 = 0"),
    ],
    ids=["quality", "toxicity"],
)
def test_holdout_recall_is_high_for_both_classes(
    spark, data_dirs, query, label, held_out
):
    scored_df = query(spark, data_dirs["large"]).join(
        read_corpus_table(spark, data_dirs["large"], "labels"), "doc_id"
    )
    pdf = scored_df.selectExpr(
        "*", f"crc32(string(doc_id)) {held_out} AS expected"
    ).toPandas()
    assert (pdf.held_out == pdf.expected).all()
    recalls = (pdf.predicted == pdf[label])[pdf.held_out].groupby(pdf[label]).mean()
    assert recalls.min() > 0.9
    assert recalls.max() > 0.99


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_training_and_scoring_handle_edge_case_rows(spark, label):
    train, make_positive, make_negative = CLASSIFIERS[label]
    rows = [
        (
            doc_id,
            (make_positive if doc_id % 2 else make_negative)(generate_text(80, doc_id)),
        )
        for doc_id in range(100, 300)
    ]
    edge_case_labels = [
        (None, 1),
        (1, 0),
        (2, None),
        (3, 7),
        (5, 0),
        (5, 1),
        (6, 0),
        (8, 0),
        (12_345, 1),
    ]
    labels_df = spark.createDataFrame(
        [*edge_case_labels, *((n, n % 2) for n in range(100, 300))],
        f"doc_id long, {label} int",
    )
    docs = with_conflicting_columns(make_documents_df(spark, [*rows, *EDGE_CASE_ROWS]))
    model = train(docs, labels_df)
    assert train(docs.repartition(7), labels_df).weights == pytest.approx(model.weights)

    long_text = generate_text(30_000, seed=1)
    eval_rows = [
        (20, make_positive(long_text)),
        (21, make_negative(long_text)),
        (22, make_positive(generate_text(40, 2))),
        *EDGE_CASE_ROWS,
    ]
    scores = to_sorted_tuples(
        with_conflicting_columns(make_documents_df(spark, eval_rows)).select(
            "doc_id", model.score()
        )
    )
    assert len(scores) == len(eval_rows)
    assert all(0 <= score <= 1 for _, score in scores)
    scores = dict(scores)
    assert min(scores[20], scores[22]) > 0.7 > 0.3 > scores[21]
    assert scores[1] == scores[2]
    assert to_sorted_tuples(
        make_documents_df(spark, eval_rows[2:3]).select(model.score())
    ) == [(pytest.approx(scores[22]),)]


@pytest.mark.parametrize(("label", "score"), [("quality", 0.5), ("toxic", 0.25)])
def test_empty_training_set_yields_constant_score(
    spark, no_docs, odd_docs, label, score
):
    model = CLASSIFIERS[label][0](
        no_docs, spark.createDataFrame([], f"doc_id long, {label} int")
    )
    assert to_sorted_tuples(odd_docs.select(model.score()).distinct()) == [
        (pytest.approx(score),)
    ]
    assert to_sorted_tuples(no_docs.select(model.score())) == []


def test_training_sample_respects_row_limit(spark):
    docs = make_documents_df(spark, ((doc_id, str(doc_id)) for doc_id in range(50)))
    with labelled_sample(
        docs, spark.range(500).selectExpr("id AS doc_id", "id % 2 AS good"), "good", 20
    ) as sample_df:
        assert (
            sample_df.count() == sample_df.where("label = int(text) % 2").count() == 20
        )


def test_ftrl_update_matches_manual_calculation():
    optimiser = quality.Ftrl(alpha=0.5, beta=1, l1=0.2, l2=1)
    state = np.zeros((2, 3))
    optimiser.update(state, np.array([0, 2]), np.array([2.0, 0.2]), label=1)
    assert state == pytest.approx(np.array([[-1, 0, -0.1], [1, 0, 0.01]]))
    assert optimiser.weights(state) == pytest.approx([0.8 / 5, 0, 0])


def test_language_holdout_accuracy_is_high(spark, data_dirs):
    docs = read_corpus_table(spark, data_dirs["medium"], "documents")
    pdf = (
        language.language_predictions(spark, data_dirs["medium"])
        .join(docs, "doc_id")
        .toPandas()
    )
    assert 0.2 < pdf.held_out.mean() < 0.3
    assert (pdf.lang_pred == pdf.lang)[pdf.held_out].mean() > 0.98


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (seed, generate_text(60, seed, lang), lang)
        for lang in SYLLABLES
        for seed in range(20)
    ]
    edge_case_rows = [
        (doc_id, text, "north" if len(text or "") < 100 else None)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows + edge_case_rows, lang="string")
    )
    return language.train_language_model(
        docs, resolve_tokenizer_path(language.VOCABULARY_FILE)
    )


def test_token_probabilities_sum_to_one_per_language(language_model):
    assert language_model.languages == sorted(SYLLABLES)
    assert np.exp(language_model.log_probabilities).sum(axis=0) == pytest.approx(1)


def test_prediction_uses_full_text_and_is_undetermined_without_letters(
    spark, language_model
):
    mostly_east = (
        f"{generate_text(2_000, 1, 'north')} {generate_text(9_000, 1, 'east')}"
    )
    rows = [
        *EDGE_CASE_ROWS,
        (20, generate_text(6, 77, "south").upper()),
        (21, mostly_east),
        (22, "12 ½ 😀"),
    ]
    rows += [(23, "шако" * 900)]
    predictions = make_documents_df(spark, rows).select(
        "doc_id", language_model.predict().alias("best")
    )
    predictions = to_sorted_tuples(predictions, "doc_id", "best.*")
    assert len(predictions) == len(rows)
    assert all(0 <= score <= 1 for _, _, score in predictions)
    assert {
        (doc_id, score) for doc_id, lang, score in predictions if lang == "und"
    } == {(doc_id, 0) for doc_id in (1, 2, 3, 4, None, 22)}
    assert {(20, "south"), (21, "east"), (23, "east")} <= {
        row[:2] for row in predictions
    }


def test_keep_languages_filters_by_predicted_language(spark, language_model):
    docs = make_documents_df(
        spark,
        [
            (1, None),
            (2, "42"),
            (3, generate_text(9, 1, "east")),
            (4, generate_text(9, 1, "south")),
        ],
    )
    docs = with_conflicting_columns(docs)
    assert to_sorted_tuples(
        language.keep_languages(docs, language_model)
    ) == to_sorted_tuples(docs.where("doc_id > 2"))
    assert to_sorted_tuples(
        language.keep_languages(docs, language_model, ["south"]), "doc_id"
    ) == [(4,)]


def test_empty_training_set_yields_undetermined_language(no_docs, odd_docs):
    model = language.train_language_model(
        no_docs, resolve_tokenizer_path(language.VOCABULARY_FILE)
    )
    assert to_sorted_tuples(
        odd_docs.select(model.predict()["lang_pred"]).distinct()
    ) == [("und",)]
    assert to_sorted_tuples(language.keep_languages(no_docs, model)) == []


def test_rejects_high_cardinality_label_column(spark):
    docs = spark.range(language.MAX_LANGUAGES + 1).selectExpr(
        "string(id) AS lang", "'a' AS text"
    )
    with pytest.raises(ValueError, match="distinct values"):
        language.train_language_model(
            docs, resolve_tokenizer_path(language.VOCABULARY_FILE)
        )
