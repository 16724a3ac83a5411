"""Test token counts, token files and byte-level BPE against the reference tokenizer libraries."""

import base64
import hashlib
import random
import zlib
from collections import Counter
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    in_order,
    to_sorted_tuples,
)
from tripwright.llm import byte_bpe, token_counts, token_files
from tripwright.llm.vocabularies import TextEncoder, read_ranks, resolve_tokenizer_path
from tripwright.session import temporary_settings

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
FRAGMENTS = [
    *"   \n\t\r'ast1.é中😀\x00\x1c\x7f\x85\xa0 　́▁",
    "ll",
    "re",
    "<|endoftext|>",
    "<unk>",
]


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(3)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(count)]


def reference_token_ids(texts, name: str = TOKENIZER_FILE) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def load_tiktoken_encoding(name: str = RANKS_FILE):
    ranks = read_ranks(resolve_tokenizer_path(name))
    return tiktoken.Encoding(
        name, pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    texts = generate_edge_case_texts(5_000)
    encoder = TextEncoder(Tokenizer.from_file(resolve_tokenizer_path(name)).to_str())
    assert [
        ids.tolist() for ids in encoder.encode(pa.array(texts))
    ] == reference_token_ids(texts, name)


def expected_histogram(texts) -> list[tuple]:
    lengths = np.array([len(ids) for ids in reference_token_ids(texts)])

    def build_row(limit):
        tail_lengths = lengths[lengths >= limit]
        counts = (
            limit,
            (lengths == limit).sum(),
            len(tail_lengths),
            tail_lengths.sum(),
            len(lengths),
            lengths.sum(),
        )
        return (
            *map(int, counts),
            float((lengths <= limit).mean()),
            int(np.minimum(lengths, limit).sum()),
        )

    return in_order(map(build_row, set(lengths)))


def test_histogram_matches_reference_on_sample_data(spark, data_dirs, sample_texts):
    histogram_df = token_counts.token_length_histogram(spark, data_dirs["medium"])
    assert to_sorted_tuples(histogram_df) == expected_histogram(sample_texts.values())


def test_histogram_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    path = resolve_tokenizer_path(TOKENIZER_FILE)
    assert to_sorted_tuples(
        token_counts.length_histogram(odd_docs, path)
    ) == expected_histogram(text for _, text in EDGE_CASE_ROWS)
    assert to_sorted_tuples(token_counts.length_histogram(no_docs, path)) == []


def test_histogram_supports_arbitrary_context_limits_and_quantiles(spark):
    docs_df = make_documents_df(
        spark, enumerate(" a" * length for length in (0, 2, 2, 5, 11))
    )
    histogram_df = token_counts.length_histogram(
        docs_df, resolve_tokenizer_path(TOKENIZER_FILE)
    )
    report_df = token_counts.truncation_report(histogram_df, [0, 2, 4, 4, 11, 99])
    assert sorted(to_sorted_tuples(report_df)) == [
        (0, 4, 20, 0),
        (2, 2, 12, 8),
        (4, 2, 8, 12),
        (11, 0, 0, 20),
        (99, 0, 0, 20),
    ]
    quantiles_df = token_counts.length_quantiles(histogram_df, [0, 0.2, 0.6, 0.61, 1])
    assert sorted(to_sorted_tuples(quantiles_df)) == [
        (0, 0),
        (0.2, 0),
        (0.6, 2),
        (0.61, 5),
        (1, 11),
    ]


def test_token_files_preserve_sample_order_across_files(spark, data_dirs, sample_texts):
    ids = [
        [*ids, 2]
        for ids in reference_token_ids(text for _, text in sorted(sample_texts.items()))
    ]
    checksums = (zlib.crc32(np.array(row, "<u4").tobytes()) for row in ids)
    expected = zip(
        sorted(sample_texts),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        checksums,
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert to_sorted_tuples(
            token_files.token_file_round_trip(spark, data_dirs["medium"])
        ) == in_order(expected)


def test_token_files_round_trip_edge_case_rows(spark, odd_docs, tmp_path):
    output_dir = tmp_path / "token files"
    token_files.write_token_files(
        odd_docs, str(output_dir), resolve_tokenizer_path(TOKENIZER_FILE), end_id=70_000
    )
    (output_dir / "tokens-00000000-left-by-a-lost-task.svb").write_bytes(b"SVB1")
    stored_rows = sorted(
        token_files.read_token_files(spark, str(output_dir)).collect(),
        key=lambda row: row.start,
    )

    ids = [
        [*ids, 70_000]
        for ids in reference_token_ids(text for _, text in EDGE_CASE_ROWS)
    ]
    actual = [
        (row.doc_id, np.frombuffer(row.token_bytes, "<u4").tolist())
        for row in stored_rows
    ]
    assert in_order(actual) == in_order(
        zip((doc_id for doc_id, _ in EDGE_CASE_ROWS), ids)
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        -7,
        1,
        2,
        3,
        4,
        5,
        5,
        6,
        6,
        8,
        2**62,
    ]
    assert [row.start for row in stored_rows] == list(
        accumulate((row.n_tokens for row in stored_rows[:-1]), initial=0)
    )
    frequencies = Counter(token for row in ids for token in row)
    frequencies_by_rank = [
        frequencies[token]
        for token in np.fromfile(output_dir / "ids-by-rank.bin", "<u4")
    ]
    assert frequencies_by_rank == sorted(frequencies_by_rank, reverse=True)
    assert (
        sum(file.stat().st_size for file in output_dir.glob("*.svb"))
        < 2 * frequencies.total()
    )


def test_write_token_files_accepts_empty_input_and_rejects_existing_output(
    spark, no_docs, tmp_path
):
    token_files.write_token_files(
        no_docs, f"{tmp_path}/tokens", resolve_tokenizer_path(TOKENIZER_FILE)
    )
    assert token_files.read_token_files(spark, f"{tmp_path}/tokens").isEmpty()
    with pytest.raises(FileExistsError):
        token_files.write_token_files(
            no_docs, f"{tmp_path}/tokens", resolve_tokenizer_path(TOKENIZER_FILE)
        )


def test_byte_bpe_matches_tiktoken_on_sample_data(spark, data_dirs, sample_texts):
    encode = load_tiktoken_encoding().encode_ordinary

    def build_expected_row(doc_id, text):
        ids = encode(text)
        digests = (
            hashlib.sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests

    expected = in_order(map(build_expected_row, sample_texts, sample_texts.values()))
    assert (
        to_sorted_tuples(byte_bpe.byte_bpe_round_trip(spark, data_dirs["medium"]))
        == expected
    )


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_byte_bpe_matches_tiktoken_on_edge_case_texts(spark, name):
    texts = generate_edge_case_texts(5_000)
    encode = load_tiktoken_encoding(name).encode_ordinary
    bpe = byte_bpe.ByteBpe(spark, resolve_tokenizer_path(name))
    encoded_df = byte_bpe.encode_and_verify(
        make_documents_df(spark, enumerate(texts)), bpe
    )
    expected = in_order(
        (doc_id, encode(text), True) for doc_id, text in enumerate(texts)
    )
    assert (
        to_sorted_tuples(encoded_df, "doc_id", "token_ids", "round_trips") == expected
    )


def test_byte_bpe_classifies_letters_and_numbers_across_unicode_planes(spark):
    # "'s" is a separate token after a letter or number; otherwise its apostrophe joins the preceding character.
    code_points = [
        code_point for code_point in range(0x34000) if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"{chr(code_point)}'s" for code_point in batch)
        for batch in batched(code_points, 256)
    ]
    bpe = byte_bpe.ByteBpe(spark, resolve_tokenizer_path(RANKS_FILE))
    encode = load_tiktoken_encoding().encode_ordinary
    encoded_rows = to_sorted_tuples(
        byte_bpe.encode_documents(make_documents_df(spark, enumerate(texts)), bpe),
        "doc_id",
        "token_ids",
    )
    assert len(encoded_rows) == len(texts)
    assert [
        doc_id for doc_id, ids in encoded_rows if ids != encode(texts[doc_id])
    ] == []


def test_byte_bpe_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    bpe = byte_bpe.ByteBpe(spark, resolve_tokenizer_path(RANKS_FILE))
    encode = load_tiktoken_encoding().encode_ordinary
    expected = in_order(
        (doc_id, ids := encode(text or ""), len(ids), True)
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert to_sorted_tuples(byte_bpe.encode_and_verify(odd_docs, bpe)) == expected
    assert to_sorted_tuples(byte_bpe.encode_documents(no_docs, bpe)) == []


def test_byte_bpe_handles_rank_gaps_and_token_unreachable_by_merges(spark, tmp_path):
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 300,
        b"ab": 301,
        b"xyz": 400,
    }
    (tmp_path / "ranks").write_text(
        "".join(
            f"{base64.b64encode(token).decode()} {ranks[token]}\n" for token in ranks
        )
    )
    bpe = byte_bpe.ByteBpe(spark, str(tmp_path / "ranks"))
    assert to_sorted_tuples(
        make_documents_df(spark, [(1, "abc.xyz")]).select(bpe.encode())
    ) == [([97, 300, 46, 400],)]
    token_ids_df = spark.createDataFrame([([400, 255],), (None,)], "ids array<int>")
    assert to_sorted_tuples(token_ids_df.select(bpe.decode("ids"))) == [
        (b"",),
        (b"xyz\xff",),
    ]
    with pytest.raises(PythonException, match="not in the vocabulary"):
        spark.sql("SELECT array(299) AS ids").select(bpe.decode("ids")).collect()
    assert (
        SentencePieceProcessor(
            model_proto=byte_bpe.build_sentencepiece_model(ranks)
        ).get_score(257)
        == -301
    )
