"""Locate and load public tokenizer files, and encode texts with the tokenizers library."""

import base64
import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tripwright.llm.kernels.chunks import ChunkCache, encode_by_chunks, merge_chunks
from tripwright.llm.kernels.ragged import Ragged
from tripwright.llm.workers import cache_per_worker

_PARTS_PER_CALL = 32


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable.

    Only the machine that submits the job needs the file; its content is broadcast.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file (one base64 token and its rank per line) into a token-to-rank mapping, ordered by rank."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {
        base64.b64decode(token): int(rank)
        for token, rank in sorted(filter(None, lines), key=lambda f: int(f[1]))
    }


def read_vocabulary_size(path: str) -> int:
    """Return the highest token id in a tokenizer JSON file, plus one."""
    return max(Tokenizer.from_file(path).get_vocab().values()) + 1


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], "TextEncoder"]:
    """Broadcast a tokenizer JSON file and return a getter for each Python worker's cached encoder."""
    return cache_per_worker(spark, TextEncoder, Path(path).read_text(encoding="utf-8"))


class TextEncoder:
    """Encodes texts without truncation, padding or extra tokens. Special token strings are treated as plain text."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        id_dtype = np.min_scalar_type(len(self._token_lengths) - 1)
        self._cache = (
            ChunkCache(self._encode_chunks, id_dtype)
            if _is_standard_byte_level(json.loads(tokenizer_json))
            else None
        )

    def encode(self, texts: pa.Array) -> Ragged:
        if self._cache:
            return encode_by_chunks(Ragged.from_binary(texts), self._cache)
        return Ragged.from_lists(
            pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.int32()))
        )

    def _encode_chunks(self, chunks: pa.Array) -> Ragged:
        """Encode chunks in batches, then map the tokens back to their chunks by byte offset."""
        chunks = Ragged.from_binary(chunks)
        parts = merge_chunks(chunks).to_binary().cast(pa.large_string()).to_pylist()
        batches = (
            parts[start : start + _PARTS_PER_CALL]
            for start in range(0, len(parts), _PARTS_PER_CALL)
        )
        ids = np.concatenate(
            [self._ids(batch, is_pretokenized=True) for batch in batches]
        )
        return Ragged(
            ids,
            np.searchsorted(
                np.cumsum(self._token_lengths[ids]), chunks.offsets, "right"
            ),
        )

    def _ids(self, text: str | list[str], is_pretokenized: bool = False) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text], is_pretokenized, add_special_tokens=False
        )[0].ids


def _is_standard_byte_level(config: dict) -> bool:
    """Return whether the byte-level regex split is the only preprocessing and the vocabulary covers every byte."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and config["normalizer"] is None
        and all(token["special"] for token in config["added_tokens"])
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(char in model["vocab"] for char in ByteLevel.alphabet())
    )
