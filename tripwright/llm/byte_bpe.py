"""Byte-level BPE encoding and decoding, using a SentencePiece model built directly from a rank file.

Byte-level BPE repeatedly merges the adjacent pair whose concatenated bytes have the lowest rank. SentencePiece's BPE
merges the pair whose concatenated piece has the highest score. With each byte mapped to one character, the negated
rank as the score and no normalisation, the two algorithms are equivalent.
"""

import struct
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tripwright.llm.corpus import read_corpus_table, whole_text
from tripwright.llm.kernels.chunks import ChunkCache, encode_by_chunks
from tripwright.llm.kernels.ragged import Ragged
from tripwright.llm.vocabularies import read_ranks, resolve_tokenizer_path
from tripwright.llm.workers import LARGE_SLICE, kernel_udf, cache_per_worker

# The pre-tokenisation pattern that the public byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte b maps to the character U+0100 + b, so no piece contains a character that SentencePiece treats specially.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_CHAR.items()}

# Decoding uses about 12 bytes per token, so slices are smaller than those of other word caches.
_SLICE_SIZE = LARGE_SLICE // 4

# Field numbers and enum values from SentencePiece's protobuf model schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT = 1
_PIECE_SCORE = 2
_PIECE_TYPE = 3
_UNKNOWN_PIECE = 2
_MODEL_TYPE, _BPE = 3, 2
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5


class ByteBpe:
    """Column functions for byte-level BPE encoding and decoding with the rank file at `ranks_path`."""

    def __init__(self, spark: SparkSession, ranks_path: str):
        ranks = read_ranks(ranks_path)
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                f"{ranks_path} is not byte-level: it lacks some single bytes"
            )
        self._codec = cache_per_worker(
            spark,
            _Codec,
            build_sentencepiece_model(ranks),
            np.array(list(ranks.values())),
        )

    def encode(self, text: Column | str = "text") -> Column:
        """Encode text as token ids, without special tokens. Null or empty text gives an empty array."""
        codec = self._codec

        def encode_text(texts: pa.Array) -> pa.Array:
            return codec().encode(texts).to_lists()

        return kernel_udf(encode_text, "array<int>", _SLICE_SIZE)(whole_text(text))

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to bytes. A null array gives empty bytes; an out-of-vocabulary id fails the job."""
        codec = self._codec

        def decode_ids(ids: pa.Array) -> pa.Array:
            return codec().decode(Ragged.from_lists(ids)).to_binary()

        return kernel_udf(decode_ids, "binary")(token_ids)

    def round_trip(self, text: Column | str = "text") -> Column:
        """Encode and decode text in a single Python worker, returning a struct of `token_ids` and `decoded` bytes."""
        codec = self._codec

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = codec().encode(texts)
            columns = ids.to_lists(), codec().decode(ids).to_binary().cast(pa.binary())
            return pa.StructArray.from_arrays(columns, ["token_ids", "decoded"])

        return kernel_udf(
            encode_and_decode, "token_ids array<int>, decoded binary", _SLICE_SIZE
        )(whole_text(text))


class _Codec:
    def __init__(self, model: bytes, rank_of_piece: np.ndarray):
        self._model = SentencePieceProcessor(model_proto=model)
        self._rank_of_piece = rank_of_piece
        # Which characters count as letters depends on the regex engine's Unicode version; this one matches tiktoken's.
        self._split = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
        self._cache = ChunkCache(
            self._encode_chunks, np.min_scalar_type(rank_of_piece.max())
        )
        pieces = self._model.id_to_piece(list(range(len(rank_of_piece))))
        self._whole = {piece: [piece_id] for piece_id, piece in enumerate(pieces)}
        tokens = np.full(rank_of_piece.max() + 1, None)
        tokens[rank_of_piece] = np.array(
            [piece.translate(_CHAR_TO_BYTE).encode("latin-1") for piece in pieces],
            object,
        )
        self._tokens = pa.array(tokens, pa.large_binary())

    def encode(self, texts: pa.Array) -> Ragged:
        ids = encode_by_chunks(Ragged.from_binary(texts), self._cache)
        return Ragged(ids.values.astype(np.int32), ids.offsets)

    def decode(self, ids: Ragged) -> Ragged:
        tokens = self._tokens.take(ids.values)
        if tokens.null_count:
            raise IndexError("a token id is not in the vocabulary")
        return Ragged.from_binary(tokens).regroup(ids.offsets)

    def _encode_chunks(self, chunks: pa.Array) -> Ragged:
        split_chunks = list(
            map(
                self._split,
                chunks.cast(pa.large_string()).to_numpy(zero_copy_only=False),
            )
        )
        pre_tokens = [
            _bytes_to_chars(pre_token.encode())
            for parts in split_chunks
            for pre_token, _ in parts
        ]
        # A pre-token found in the vocabulary is encoded as that single token, even if no merge sequence produces it.
        piece_ids = map(
            self._whole.get, pre_tokens, self._model.encode(pre_tokens, num_threads=1)
        )
        pieces = Ragged.from_lists(pa.array(list(piece_ids), pa.list_(pa.int32())))
        return Ragged(self._rank_of_piece[pieces.values], pieces.offsets).regroup(
            np.cumsum([0, *map(len, split_chunks)])
        )


def build_sentencepiece_model(ranks: Mapping[bytes, int]) -> bytes:
    """Build a serialised BPE model whose pieces are the tokens in the given order, followed by the unknown piece."""
    pieces = [
        _encode_protobuf_field(_PIECE_TEXT, _bytes_to_chars(token).encode())
        + _encode_protobuf_field(_PIECE_SCORE, -float(rank))
        for token, rank in ranks.items()
    ]
    pieces.append(
        _encode_protobuf_field(_PIECE_TEXT, b"<unk>")
        + _encode_protobuf_field(_PIECE_TYPE, _UNKNOWN_PIECE)
    )
    disabled_options = (
        _encode_protobuf_field(option, 0)
        for option in (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES)
    )
    return (
        b"".join(_encode_protobuf_field(_PIECES, piece) for piece in pieces)
        + _encode_protobuf_field(_TRAINER, _encode_protobuf_field(_MODEL_TYPE, _BPE))
        + _encode_protobuf_field(
            _NORMALIZER,
            _encode_protobuf_field(_NORMALIZER_NAME, b"identity")
            + b"".join(disabled_options),
        )
    )


def _bytes_to_chars(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the Protocol Buffers wire format."""
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def encode_documents(docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Return `doc_id`, `token_ids` and `n_tokens` for each document, without a shuffle."""
    return docs.select("doc_id", bpe.encode().alias("token_ids")).selectExpr(
        "*", "bigint(size(token_ids)) AS n_tokens"
    )


def encode_and_verify(docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Return the `encode_documents` columns plus `round_trips`, which is true if the ids decode to the original bytes."""
    return docs.select("doc_id", "text", bpe.round_trip().alias("coded")).select(
        "doc_id",
        "coded.token_ids",
        F.size("coded.token_ids").cast("long").alias("n_tokens"),
        (F.col("coded.decoded") == whole_text().cast("binary")).alias("round_trips"),
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and report its token count and the digests of its ids and decoded bytes."""
    bpe = ByteBpe(spark, resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    round_tripped = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", bpe.round_trip().alias("coded")
    )
    return round_tripped.selectExpr(
        "doc_id",
        "bigint(size(coded.token_ids)) AS n_tokens",
        "sha2(concat_ws(' ', coded.token_ids::array<string>), 256) AS ids_sha256",
        "sha2(coded.decoded, 256) AS decoded_sha256",
    )
