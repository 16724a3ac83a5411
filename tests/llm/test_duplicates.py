"""Test near-duplicate clustering and fingerprints against brute-force pairwise comparison."""

import random
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    edit_distance,
    apply_random_edits,
    in_order,
    generate_text,
    to_sorted_tuples,
    words_of,
)
from tripwright.llm.fingerprints import (
    MinHash,
    fingerprint_documents,
    cluster_similar_documents,
)
from tripwright.llm.kernels.words import Words
from tripwright.llm.linking import drop_duplicates, duplicate_classes
from tripwright.llm.order_minhash import OrderMinHash, near_duplicate_classes


def get_shingles(text: str) -> set[tuple]:
    words = words_of(text)
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def jaccard(a: str, b: str) -> float:
    return len(get_shingles(a) & get_shingles(b)) / len(
        get_shingles(a) | get_shingles(b)
    )


def edit_similarity(a: str, b: str) -> float:
    return 1 - edit_distance(words_of(a), words_of(b)) / max(
        len(words_of(a)), len(words_of(b))
    )


def brute_force_clusters(texts: list[str], similarity_fn) -> list[tuple[int, int]]:
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if labels[a] != labels[b] and similarity_fn(texts[a], texts[b]) >= 0.8:
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return in_order(enumerate(labels))


def compute_bucket_keys(method, texts: list[str]) -> np.ndarray:
    return method.bucket_keys(Words(pa.array(texts)).hashes())


@pytest.fixture(scope="module")
def corpus() -> list[str]:
    """Build a corpus of unrelated texts, exact duplicates (a third of all rows) and near duplicates.

    Also includes a chain of overlapping texts, texts with swapped halves and texts that share a passage.
    """
    passage = generate_text(55, seed=1)
    words = generate_text(120, seed=2).split()
    texts = [generate_text(60, seed) for seed in range(100, 120)]
    texts += [generate_text(30, seed=3)] * 45
    texts += [
        apply_random_edits(generate_text(80, seed=4), edits, seed)
        for edits in (0, 1, 2, 3, 40)
        for seed in range(4)
    ]
    texts += [" ".join(words[start : start + 70]) for start in range(0, 50, 5)]
    texts += [
        f"{generate_text(50, 5)} {generate_text(50, 6)}",
        f"{generate_text(50, 6)} {generate_text(50, 5)}",
        "Few words",
        "few, WORDS!",
        "few",
    ]
    texts += [
        f"{generate_text(15, seed)} {passage} {generate_text(15, -seed - 999)}"
        for seed in range(200, 230)
    ]
    random.Random(0).shuffle(texts)
    return texts


def test_order_minhash_clusters_match_brute_force(spark, corpus):
    clusters_df = duplicate_classes(
        make_documents_df(spark, enumerate(corpus)), OrderMinHash()
    )
    assert to_sorted_tuples(clusters_df, "doc_id", "class_id") == brute_force_clusters(
        corpus, edit_similarity
    )


def test_drop_duplicates_keeps_one_document_per_cluster_without_broadcast(
    spark, corpus, tiny_tasks
):
    deduplicated_df = drop_duplicates(
        make_documents_df(spark, enumerate(corpus)), OrderMinHash()
    )
    representative_ids = {
        label for _, label in brute_force_clusters(corpus, edit_similarity)
    }
    assert to_sorted_tuples(deduplicated_df) == in_order(
        (doc_id, corpus[doc_id]) for doc_id in representative_ids
    )


def test_copies_similar_only_to_original_form_one_cluster(spark):
    # Synthetic data: copies with 12 to 15% of their words edited, plus a few below the similarity threshold.
    original = generate_text(100, seed=7)
    similar_texts = [
        original,
        *(apply_random_edits(original, 12 + seed % 4, seed) for seed in range(300)),
    ]
    dissimilar_texts = [
        apply_random_edits(original, 35, seed) for seed in range(300, 303)
    ]
    expected = brute_force_clusters(similar_texts + dissimilar_texts, edit_similarity)
    assert {label for _, label in expected} == {0, 301, 302, 303}
    clusters_df = duplicate_classes(
        make_documents_df(spark, enumerate(similar_texts + dissimilar_texts)),
        OrderMinHash(),
    )
    assert to_sorted_tuples(clusters_df, "doc_id", "class_id") == expected


def test_links_bucket_members_at_threshold_without_pivot(spark):
    @dataclass(frozen=True)
    class SingleBucketOrderMinHash(OrderMinHash):
        def bucket_keys(self, texts):
            return np.zeros((len(texts), 1), np.uint64)

    # Synthetic data: replacing or deleting every fifth word gives a similarity of 0.8 with no shared k-mer.
    texts = []
    for length in (4, 5, 9, 10, 24, 25, 60):
        for seed, replacement in enumerate(("changed", "")):
            words = generate_text(length, 2 * length + seed).split()
            texts += [
                " ".join(words),
                " ".join(
                    word if i % 5 else replacement for i, word in enumerate(words)
                ),
            ]
    clusters_df = duplicate_classes(
        make_documents_df(spark, enumerate(texts)), SingleBucketOrderMinHash()
    )
    assert to_sorted_tuples(clusters_df, "doc_id", "class_id") == brute_force_clusters(
        texts, edit_similarity
    )


def test_minhash_clusters_match_brute_force(spark, corpus):
    clusters_df = cluster_similar_documents(make_documents_df(spark, enumerate(corpus)))
    assert to_sorted_tuples(clusters_df, "doc_id", "class_id") == brute_force_clusters(
        corpus, jaccard
    )


def test_minhash_clusters_match_brute_force_with_single_bucket(spark, corpus):
    @dataclass(frozen=True)
    class SingleBucketMinHash(MinHash):
        def bucket_keys(self, texts):
            return np.zeros((len(texts), 1), np.uint64)

    clusters_df = cluster_similar_documents(
        make_documents_df(spark, enumerate(corpus)), SingleBucketMinHash()
    )
    assert to_sorted_tuples(clusters_df, "doc_id", "class_id") == brute_force_clusters(
        corpus, jaccard
    )


def test_clusters_duplicates_and_separates_unrelated_texts_in_sample_data(
    spark, data_dirs, sample_texts
):
    cluster_by_doc = dict(
        to_sorted_tuples(
            near_duplicate_classes(spark, data_dirs["medium"]), "doc_id", "class_id"
        )
    )
    shingles = {
        doc_id: set(map(hash, get_shingles(text)))
        for doc_id, text in sample_texts.items()
    }
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap >= 0.8 * (len(shingles[a]) + len(shingles[b]) - overlap):
            assert cluster_by_doc[a] == cluster_by_doc[b]
        elif not overlap:
            assert cluster_by_doc[a] != cluster_by_doc[b]


@pytest.mark.parametrize("method", [OrderMinHash(), MinHash()], ids=["order", "plain"])
def test_clustering_handles_edge_case_rows(odd_docs, method):
    singletons = [(doc_id, doc_id, 1) for doc_id in (3, 4, None, 6, 6, -7, 2**62, 8)]
    expected = [(1, 1, 3), (2, 1, 3), (None, 1, 3), (5, 5, 2), (5, 5, 2), *singletons]
    assert to_sorted_tuples(duplicate_classes(odd_docs, method)) == in_order(expected)


def test_drop_duplicates_preserves_all_columns_of_edge_case_rows(odd_docs):
    deduplicated_df = drop_duplicates(odd_docs, OrderMinHash())
    assert deduplicated_df.columns == odd_docs.columns
    assert to_sorted_tuples(deduplicated_df) == in_order(
        (*row, *["mine"] * len(CONFLICTING_COLUMNS))
        for row in {*EDGE_CASE_ROWS} - {(2, ""), (None, None)}
    )


def test_empty_input_returns_no_clusters_or_fingerprints(no_docs):
    assert (
        to_sorted_tuples(duplicate_classes(no_docs, OrderMinHash()))
        == to_sorted_tuples(fingerprint_documents(no_docs))
        == []
    )


def test_similarity_threshold_is_inclusive():
    words = np.arange(100)
    assert OrderMinHash().are_duplicates(words, words[:80])
    assert not OrderMinHash().are_duplicates(words, words[:79])
    assert MinHash().are_duplicates(words[:54], words[:44])
    assert not MinHash().are_duplicates(words[:54], words[:43])


def test_only_order_minhash_is_sensitive_to_order_and_repetition():
    parts = [generate_text(300, seed) for seed in range(8)]
    for pair in (
        [" ".join(parts), " ".join(reversed(parts))],
        [" ".join(parts[:1] * 2), " ".join(parts[:1] * 8)],
    ):
        assert np.equal(*compute_bucket_keys(OrderMinHash(), pair)).mean() < 0.35
        assert np.equal(*compute_bucket_keys(MinHash(), pair)).mean() > 0.8


@pytest.mark.parametrize(("edits", "recall"), [(20, 1.0), (40, 0.9)])
def test_order_minhash_recall_with_random_edits(edits, recall):
    originals = [generate_text(200, seed) for seed in range(400)]
    copies = [
        apply_random_edits(text, edits, seed) for seed, text in enumerate(originals)
    ]
    assert (
        compute_bucket_keys(OrderMinHash(), originals)
        == compute_bucket_keys(OrderMinHash(), copies)
    ).any(axis=1).mean() >= recall


def test_fingerprints_estimate_jaccard_similarity(spark):
    method = MinHash()
    original = generate_text(400, seed=1)
    rows = [
        (edits, original, apply_random_edits(original, edits, seed=edits))
        for edits in (0, 2, 5, 10, 20, 40, 80, 400)
    ]
    pairs_df = make_documents_df(spark, rows, other="string")
    estimates = dict(
        to_sorted_tuples(
            pairs_df.select(
                "doc_id",
                method.likeness(method.fingerprint(), method.fingerprint("other")),
            )
        )
    )
    assert estimates == pytest.approx(
        {edits: jaccard(a, b) for edits, a, b in rows}, abs=0.12
    )
    assert estimates[0] == 1


def test_edge_case_fingerprints_depend_only_on_document_words(odd_docs):
    def compute_expected_fingerprint(text):
        return (
            MinHash()
            .signatures(Words(pa.array([" ".join(words_of(text))])).hashes())
            .tobytes()
        )

    assert to_sorted_tuples(fingerprint_documents(odd_docs)) == in_order(
        (doc_id, compute_expected_fingerprint(text)) for doc_id, text in EDGE_CASE_ROWS
    )
    null_fingerprint_df = odd_docs.selectExpr("binary(NULL) AS nothing", "text").limit(
        1
    )
    assert to_sorted_tuples(
        null_fingerprint_df.select(
            MinHash().likeness("nothing", MinHash().fingerprint())
        )
    ) == [(None,)]
