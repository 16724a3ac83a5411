"""Test the NumPy kernels against pure Python reference implementations."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import edit_distance, words_of
from tripwright.llm.kernels import stream_vbyte
from tripwright.llm.kernels.alignment import banded_distance, is_within_edit_distance
from tripwright.llm.kernels.chunks import ChunkCache
from tripwright.llm.kernels.fm_index import FmIndex, suffix_array
from tripwright.llm.kernels.lattice import Lattice, PieceTrie
from tripwright.llm.kernels.ragged import Ragged
from tripwright.llm.kernels.words import Words, occurrence_numbers, hash_shingles
from tripwright.llm.workers import iter_slices

no_deadline = settings(deadline=None, database=None)
symbol_lists = st.lists(st.integers(1, 3), max_size=150)


def make_ragged(rows, dtype=np.uint64) -> Ragged:
    return Ragged.of_lengths(
        np.array(sum(rows, []), dtype), np.array(list(map(len, rows)), np.int64)
    )


@no_deadline
@given(st.lists(st.none() | st.text("aZ9 _@[`{\x00\x7féİ中", max_size=40)))
def test_words_match_regex_and_hash_consistently(texts):
    words = Words(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = list(map(words_of, texts))
    decoded = [bytes(word).decode() for word in words.spellings()]
    assert decoded == sum(expected, [])
    assert words.hashes().lengths.tolist() == list(map(len, expected))
    assert (
        len(set(zip(decoded, words.hashes().values)))
        == len(set(decoded))
        == len(set(words.hashes().values))
    )


@no_deadline
@given(st.lists(st.lists(st.integers(1, 2), max_size=12)))
def test_shingle_hashes_and_occurrence_numbers_match_reference(rows):
    hashes = hash_shingles(make_ragged(rows), 3)
    shingles = [
        [tuple(row[start : start + 3]) for start in range(max(len(row) - 2, bool(row)))]
        for row in rows
    ]
    assert hashes.lengths.tolist() == list(map(len, shingles))
    assert (
        len(set(zip(sum(shingles, []), hashes.values)))
        == len(set(sum(shingles, [])))
        == len(set(hashes.values))
    )
    assert occurrence_numbers(hashes).tolist() == [
        row[:i].count(row[i]) for row in shingles for i in range(len(row))
    ]


@no_deadline
@given(symbol_lists, symbol_lists)
def test_banded_alignment_matches_full_edit_distance(a, b):
    distance, (shorter, longer) = edit_distance(a, b), sorted(
        (np.array(a, int), np.array(b, int)), key=len
    )
    assert (
        banded_distance(shorter, longer, len(longer))
        == distance
        <= banded_distance(shorter, longer, 0)
    )
    assert is_within_edit_distance(longer, shorter, distance)
    assert not is_within_edit_distance(shorter, longer, distance - 1)


def test_alignment_band_widens_for_large_shift():
    assert is_within_edit_distance(np.arange(1_000), np.arange(100, 1_100), 200)
    assert not is_within_edit_distance(np.arange(1_000), np.arange(100, 1_100), 199)


@no_deadline
@given(
    symbol_lists,
    st.lists(st.lists(st.integers(1, 4), min_size=1, max_size=6), min_size=1),
)
def test_fm_index_locates_all_occurrences(text, phrases):
    index = FmIndex(np.array(text, int), 5)
    queries = make_ragged(phrases, int)
    for phrase, first, count in zip(
        phrases, *index.search(queries.values, queries.offsets[:-1], queries.lengths)
    ):
        expected = [
            start
            for start in range(len(text))
            if text[start : start + len(phrase)] == phrase
        ]
        assert sorted(index.locate(np.arange(first, first + count))) == expected


def test_suffix_array_handles_repetitive_text():
    text = [1, 2] * 300 + [1] * 200 + [0]
    assert suffix_array(np.array(text), 2).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@no_deadline
@given(
    st.lists(
        st.sampled_from([0, 255, 256, 65_535, 65_536, 2**24 - 1, 2**24])
        | st.integers(0, 2**32 - 1)
    )
)
def test_stream_vbyte_round_trip(values):
    assert (
        stream_vbyte.decode(
            *stream_vbyte.encode(np.array(values, np.uint32)), len(values)
        ).tolist()
        == values
    )


def test_stream_vbyte_separates_control_and_data_bytes():
    control, data = stream_vbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807, 11]))
    assert (control.tolist(), data.tolist()) == (
        [0b11100100, 0],
        [*range(1, 12), 0, 0, 0],
    )


def test_lattice_sums_over_all_segmentations():
    pieces = [bytes([byte]) for byte in range(256)] + [
        b"ab",
        b"ba",
        b"aba",
        b"abab",
        b"cccc",
    ]
    piece_probs = dict(
        zip(pieces, np.random.default_rng(1).dirichlet(np.ones(len(pieces))))
    )

    def get_segmentations(word):
        prefixes = [piece for piece in pieces if word.startswith(piece)]
        return (
            [
                [prefix, *rest]
                for prefix in prefixes
                for rest in get_segmentations(word[len(prefix) :])
            ]
            if word
            else [[]]
        )

    words = [b"a", b"ababab", b"ccc", b"cccccab"]
    lattice = Lattice(Ragged.from_binary(pa.array(words)), PieceTrie(pieces))
    weights = np.log(list(piece_probs.values()))[lattice.pieces]
    likelihoods, expected_counts = [], Counter()
    for word in words:
        paths = [
            (path, math.prod(map(piece_probs.get, path)))
            for path in get_segmentations(word)
        ]
        likelihoods.append(sum(prob for _, prob in paths))
        for piece, prob in ((piece, prob) for path, prob in paths for piece in path):
            expected_counts[piece] += prob / likelihoods[-1]
    assert lattice.log_likelihoods(weights) == pytest.approx(np.log(likelihoods))
    assert np.bincount(lattice.pieces, lattice.edge_shares(weights)) == pytest.approx(
        [expected_counts[piece] for piece in pieces]
    )


def test_chunk_that_fits_in_cache_is_computed_once():
    computed_chunks = []
    long_row = b"x" * 13
    long_chunk = b"y" * 32

    def compute(chunks):
        computed_chunks.extend(chunks.to_pylist())
        return Ragged.from_binary(chunks)

    cache = ChunkCache(compute, np.int32, width=12)
    for chunks in (
        [b"ab", b"", b"ab", long_row, long_chunk],
        [b"ab\0", b"ab", long_row, long_chunk, b""],
    ):
        cache.rows_for(Ragged.from_binary(pa.array(chunks)))
    assert computed_chunks == [
        b"ab",
        b"",
        long_row,
        long_chunk,
        b"ab\0",
        long_row,
        long_chunk,
    ]


@no_deadline
@given(
    st.lists(
        st.lists(
            st.tuples(st.sampled_from([0, 29, 30, 300]), st.text("a\0", max_size=3))
        )
    )
)
def test_chunk_cache_returns_correct_rows_despite_evictions(batches):
    cache = ChunkCache(Ragged.from_binary, np.int32, width=400, capacity=5_000)
    for batch in batches:
        chunks = [b"a" * padding + suffix.encode() for padding, suffix in batch]
        rows = cache.rows_for(Ragged.from_binary(pa.array(chunks, pa.binary())))
        assert [row.tolist() for row in rows] == list(map(list, chunks))


def test_slices_cover_all_rows_without_splitting_any():
    rows = pa.array(["abc", None, "", "x" * 50, "de", "f"])
    assert [rows[row_slice].to_pylist() for row_slice in iter_slices(rows, 5)] == [
        ["abc", None, ""],
        ["x" * 50],
        ["de", "f"],
    ]
