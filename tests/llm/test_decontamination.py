"""Tests for benchmark decontamination against SQL and brute-force reference implementations."""

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    in_order,
    generate_text,
    to_sorted_tuples,
    words_of,
)
from tripwright.llm.decontamination import (
    benchmark_contamination,
    find_contamination,
    remove_contamination,
)
from tripwright.sources.tables import table_path
from tripwright.statements import load_statement

BENCHMARK_ITEM = "one two three four five six seven eight nine ten eleven twelve"
MATCHED_POSITIONS_SQL = (
    "flatten(transform(spans, span -> sequence(span.start, span.end - 1)))"
)


def brute_force_contamination(rows, items, ngram_size: int = 10) -> list[tuple]:
    results = []
    for doc_id, text in rows:
        words = words_of(text)
        matched_positions = set()
        matched_item_ids = set()
        for item_id, item in items:
            item = words_of(item)
            size = min(ngram_size, len(item))
            ngrams = {
                tuple(item[start : start + size])
                for start in range(len(item) - size + 1)
                if item
            }
            for start in range(len(words)):
                if tuple(words[start : start + size]) in ngrams:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids.add(item_id)
        results.append(
            (
                doc_id,
                len(words),
                sorted(matched_positions),
                sorted(map(str, matched_item_ids - {None})),
            )
        )
    return in_order(results)


def test_sample_contamination_matches_reference_sql(spark, data_dirs):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(table_path(data_dirs["medium"], name)).create_view(name)
        expected = conn.sql(load_statement("benchmark_contamination")).fetchall()
    assert any(row[-1] for row in expected)
    assert to_sorted_tuples(
        benchmark_contamination(spark, data_dirs["medium"])
    ) == in_order(expected)


@pytest.mark.parametrize(
    "block_bytes", [10_000, 60], ids=["one block", "several blocks"]
)
def test_overlapping_ngrams_match_brute_force(spark, block_bytes):
    rng = random.Random(5)
    rows = [
        (doc_id, " ".join(rng.choices("aAbcd", k=rng.randrange(30))))
        for doc_id in range(200)
    ]
    items = [
        (item_id, " ".join(rng.choices("abc", k=rng.randrange(3, 9))))
        for item_id in range(12)
    ]
    contamination_df = find_contamination(
        make_documents_df(spark, rows),
        make_documents_df(spark, items, "item_id"),
        4,
        block_bytes,
    )
    assert to_sorted_tuples(
        contamination_df, "doc_id", "n_words", MATCHED_POSITIONS_SQL, "items"
    ) == brute_force_contamination(rows, items, 4)


def test_handles_edge_case_rows_in_documents_and_benchmark(spark, odd_docs):
    contamination_df = find_contamination(
        odd_docs, make_documents_df(spark, EDGE_CASE_ROWS, "item_id")
    )
    assert to_sorted_tuples(
        contamination_df, "doc_id", "n_words", MATCHED_POSITIONS_SQL, "items"
    ) == brute_force_contamination(EDGE_CASE_ROWS, EDGE_CASE_ROWS)


def test_handles_empty_tables(spark, odd_docs, no_docs):
    assert to_sorted_tuples(
        remove_contamination(odd_docs, make_documents_df(spark, [], "item_id"))
    ) == to_sorted_tuples(odd_docs)
    assert (
        to_sorted_tuples(
            find_contamination(
                no_docs, make_documents_df(spark, [(1, BENCHMARK_ITEM)], "item_id")
            )
        )
        == []
    )


def test_ngrams_do_not_cross_document_boundaries(spark):
    split_item_df = (
        make_documents_df(spark, [(1, BENCHMARK_ITEM[:23]), (2, BENCHMARK_ITEM[23:])])
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    assert to_sorted_tuples(
        find_contamination(
            split_item_df, make_documents_df(spark, [(1, BENCHMARK_ITEM)], "item_id")
        ),
        "spans",
    ) == [([],), ([],)]


@pytest.mark.parametrize(
    "block_bytes", [10_000, 1], ids=["one block", "several blocks"]
)
def test_removes_contaminated_spans_and_preserves_other_text(spark, block_bytes):
    clean_text = generate_text(40, seed=1)
    nine_words = " ".join(BENCHMARK_ITEM.split()[:9])
    rows = [
        (1, clean_text),
        (2, f"Héllo: {BENCHMARK_ITEM.upper()}, {BENCHMARK_ITEM}! Bye {BENCHMARK_ITEM}"),
        (3, f" {BENCHMARK_ITEM}."),
        (4, f"{BENCHMARK_ITEM[:23]} {BENCHMARK_ITEM} {BENCHMARK_ITEM[23:]}"),
        (5, nine_words),
        (6, None),
    ]
    docs = make_documents_df(spark, rows).withColumn("n_chars", F.lit(-1).cast("long"))
    benchmark_df = make_documents_df(
        spark, [(1, BENCHMARK_ITEM), (2, "never said"), (3, "never written")], "item_id"
    )
    cleaned_df = remove_contamination(docs, benchmark_df, block_bytes=block_bytes)
    assert cleaned_df.dtypes == docs.dtypes
    assert to_sorted_tuples(cleaned_df) == [
        (1, clean_text, -1),
        (2, "Héllo: ! Bye ", 13),
        (5, nine_words, -1),
        (6, None, -1),
    ]
