"""Small corpora and helpers for testing the text operators. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "north": ["sk", "ald", "vin", "gr", "ø", "hem", "st", "ul"],
    "south": ["ma", "ri", "ño", "la", "que", "so", "bi", "to"],
    "east": ["ша", "ко", "ри", "ть", "зо", "на", "лу", "де"],
}

# Nulls, blanks, duplicate rows, a duplicate ID, unusual characters and very long texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "?!"),
    (None, "a row without an id"),
    (None, None),
    (5, "the same row twice"),
    (5, "the same row twice"),
    (6, "one id with two texts"),
    (6, "Two texts under one id"),
    (-7, "İstanbul ÄRGER K 中文 😀 nul\x00byte\xa0it's <|endoftext|>  \n\n 12,5"),
    (2**62, "x" * 70_000),
    (8, " ".join(f"w{i % 9_973}" for i in range(120_000))),
]

# Names of the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score words n_words size count bucket text_id component class_id row place label ids tie range found best "
    "leads first_id token_ids n_tokens matches _found_0 _language_0 a.b"
).split()


def generate_text(num_words: int, seed: int, language: str = "north") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Apply `num_edits` random single-word substitutions, insertions or deletions to `text`."""
    rng, words = random.Random(seed), text.split()
    for i, position in enumerate(
        sorted(rng.sample(range(len(words)), num_edits), reverse=True)
    ):
        new_word = f"new{seed}x{i}"
        words[position : position + 1] = rng.choice(
            [[new_word], [words[position], new_word], []]
        )
    return " ".join(words)


def abusive(text: str) -> str:
    """Insert a made-up insult after every twentieth word of `text`."""
    return " ".join(
        word + " zorblax" * (i % 20 == 7) for i, word in enumerate(text.split())
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def edit_distance(a: Sequence, b: Sequence) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[-1] + 1))
    return row[-1]


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    id_col: str = "doc_id",
    **extra_columns: str,
) -> DataFrame:
    """Build a multi-partition DataFrame with ID and text columns plus `extra_columns` (name to Arrow type)."""
    schema = pa.schema({id_col: "int64", "text": "string", **extra_columns})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return in_order(
        tuple(row.values())
        for row in df.selectExpr(*columns or "*").toArrow().to_pylist()
    )


def in_order(rows: Iterable[Sequence]) -> list:
    return sorted(rows, key=repr)
