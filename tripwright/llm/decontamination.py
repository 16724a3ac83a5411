"""Benchmark decontamination: detect and remove test passages in training text.

Each task builds an FM-index over one shard of its documents at a time, searches it for every benchmark window
(word n-gram), locates the matches and merges them into spans. The documents are never shuffled. The benchmark is
broadcast in size-limited blocks, with one pass over the documents per block. Words are compared directly rather
than by hash, so the result is exact.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.functions.evaluation import evaluate_once
from tripwright.llm.corpus import read_corpus_table, unique_column_name, whole_text
from tripwright.llm.kernels.fm_index import FmIndex
from tripwright.llm.kernels.ragged import Ragged, concat_ranges
from tripwright.llm.kernels.words import Words, runs
from tripwright.llm.workers import LARGE_SLICE, kernel_udf, cache_per_worker
from tripwright.storage import materialize

WINDOW_WORDS = 10
BLOCK_BYTES = 8 << 20

# `is_usable` is true if the remainder has at least one word and matches no window of the last block searched.
_FINDINGS_TYPE = """struct<
    n_words: bigint, spans: array<struct<start: bigint, end: bigint>>, items: array<string>,
    remainder: string, is_usable: boolean>"""
# Number of hash buckets for benchmark items. Bucket sizes are collected to pack the buckets into blocks.
_SLOTS = 1 << 16
# Symbol for document separators and out-of-vocabulary words. Symbol 0 is reserved as the index's terminator.
_GAP = 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find matches of `window_size` consecutive words from a benchmark item. Shorter items must match in full.

    `benchmark` has `item_id` and `text`. The result has one row per row of `docs`, with:

    - `doc_id` and `n_words`, which is 0 for a null or empty text;
    - `spans`: the merged ranges of matched words, as zero-based, half-open intervals [`start`, `end`);
    - `items`: the distinct ids of the matched items, as sorted strings;
    - `remainder`: the text with the spans removed, or null if there are no spans.

    Items without words never match. Items with a null id produce spans but are omitted from `items`. Duplicate
    items count once, and an empty benchmark produces no matches.
    """
    scanned_df = _scan_blocks(
        docs.select("doc_id", "text"),
        whole_text(),
        "found",
        _broadcast_benchmark_blocks(benchmark, window_size, block_bytes),
    )
    return scanned_df.select("doc_id", "found.*").drop("is_usable")


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove the spans that `find_contamination` reports from `text`, and update `n_chars` if present.

    Uncontaminated rows are unchanged. A contaminated document is dropped if no words remain, or if removing its
    spans creates a new benchmark match.
    """
    findings_col = unique_column_name(docs, "found")
    rescan_col = unique_column_name(docs, "refound")
    remainder = F.col(findings_col)["remainder"]
    blocks = list(_broadcast_benchmark_blocks(benchmark, window_size, block_bytes))
    usable_df = _scan_blocks(docs, whole_text(), findings_col, blocks).where(
        remainder.isNull() | F.col(findings_col)["is_usable"]
    )
    if len(blocks) > 1:
        usable_df = _scan_blocks(
            materialize(usable_df), remainder, rescan_col, blocks[:-1]
        ).where(F.size(F.col(rescan_col)["spans"]) == 0)
    column_updates = {"text": F.coalesce(remainder, "text")}
    if "n_chars" in docs.columns:
        column_updates["n_chars"] = F.coalesce(
            F.length(remainder).cast(docs.schema["n_chars"].dataType), "n_chars"
        )
    return usable_df.withColumns(column_updates).drop(findings_col, rescan_col)


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, window_size: int, block_bytes: int
) -> Iterator[Callable[[], "_BenchmarkBlock"]]:
    """Broadcast the benchmark in blocks of at most `block_bytes` plus one bucket. Always yields at least one."""
    items = benchmark.select(
        F.col("item_id").cast("string"), whole_text().alias("text")
    ).distinct()
    bucket = F.pmod(F.xxhash64("item_id", "text"), F.lit(_SLOTS))
    bucket_sizes = sorted(
        items.groupBy(bucket)
        .agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text"))))
        .collect()
    )
    block_ids = np.cumsum([size for _, size in bucket_sizes]) // block_bytes
    boundaries = [bucket_sizes[i + 1][0] for i in np.flatnonzero(np.diff(block_ids))]
    for start, end in pairwise([0, *boundaries, _SLOTS]):
        block = items.where(bucket.between(start, end - 1)).toArrow()
        yield cache_per_worker(
            benchmark.sparkSession, _BenchmarkBlock, block, window_size
        )


def _scan_blocks(
    df: DataFrame,
    text: Column,
    output_col: str,
    blocks: Iterable[Callable[[], "_BenchmarkBlock"]],
) -> DataFrame:
    """Add all blocks' findings as `output_col`, materializing between blocks so a task holds only one block."""
    df = df.withColumn(output_col, F.lit(None).cast(_FINDINGS_TYPE))
    for block_index, get_block in enumerate(blocks):

        def search_shard(
            texts: pa.Array, spans: pa.Array, items: pa.Array, get_block=get_block
        ) -> pa.Array:
            return get_block().search(texts, spans, items)

        search_udf = kernel_udf(search_shard, _FINDINGS_TYPE, LARGE_SLICE)
        findings = search_udf(
            text, F.col(output_col)["spans"], F.col(output_col)["items"]
        )
        df = (materialize(df) if block_index else df).withColumn(
            output_col, evaluate_once(findings)
        )
    return df


class _BenchmarkBlock:
    """The distinct windows in a block of benchmark items, with words dictionary-encoded as integer symbols."""

    def __init__(self, items: pa.Table, window_size: int):
        self._item_ids = items["item_id"].to_numpy()
        words = Words(items["text"].combine_chunks())
        encoded = words.spellings().to_binary().dictionary_encode()
        self._vocabulary = encoded.dictionary
        symbols = Ragged(encoded.indices.to_numpy() + _GAP + 1, words.offsets)

        window_counts = np.where(
            symbols.lengths > 0, np.maximum(symbols.lengths - window_size + 1, 1), 0
        )
        lengths = np.repeat(np.minimum(symbols.lengths, window_size), window_counts)
        window_symbols = symbols.values[
            concat_ranges(concat_ranges(symbols.offsets[:-1], window_counts), lengths)
        ]
        windows = (
            Ragged.of_lengths(window_symbols, lengths).to_binary().dictionary_encode()
        )
        self._windows = Ragged.from_binary(windows.dictionary, window_symbols.dtype)
        window_ids = windows.indices.to_numpy()
        item_indices = np.repeat(np.arange(len(symbols)), window_counts)
        self._items_of_window, _ = Ragged.of_lengths(
            item_indices[np.argsort(window_ids)], np.bincount(window_ids)
        ).tally()

    def search(
        self, texts: pa.Array, previous_spans: pa.Array, previous_items: pa.Array
    ) -> pa.Array:
        """Search one shard and merge the findings with those from previous blocks."""
        words = Words(texts)
        window_ids, starts = self._occurrences(words)
        previous_flat = previous_spans.flatten()
        previous_base_offsets = np.repeat(
            words.offsets[:-1], previous_spans.value_lengths().fill_null(0)
        )
        span_starts, span_ends = _merge_spans(
            np.concatenate(
                [
                    starts,
                    previous_flat.field("start").to_numpy() + previous_base_offsets,
                ]
            ),
            np.concatenate(
                [
                    starts + self._windows.lengths[window_ids],
                    previous_flat.field("end").to_numpy() + previous_base_offsets,
                ]
            ),
            words.offsets,
        )
        span_offsets = np.searchsorted(span_starts, words.offsets)
        base_offsets = np.repeat(words.offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [span_starts - base_offsets, span_ends - base_offsets], ["start", "end"]
        )
        remainders = _remove_spans(
            words, Ragged(np.stack([span_starts, span_ends], axis=1), span_offsets)
        )
        columns = {
            "n_words": np.diff(words.offsets),
            "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "items": self._items(
                Ragged(window_ids, np.searchsorted(starts, words.offsets)),
                previous_items,
            ),
            "remainder": remainders,
            "is_usable": self._are_usable(Words(remainders)),
        }
        return pa.StructArray.from_arrays(columns.values(), columns.keys())

    def _are_usable(self, words: Words) -> np.ndarray:
        _, starts = self._occurrences(words)
        return (np.diff(words.offsets) > 0) & (
            np.diff(np.searchsorted(starts, words.offsets)) == 0
        )

    def _occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the window id and starting word index of every match, in text order."""
        word_ids = (
            pc.index_in(words.spellings().to_binary(), self._vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        symbols = np.insert(word_ids + _GAP + 1, words.offsets[:-1], _GAP)
        word_indices = np.insert(np.arange(len(word_ids)), words.offsets[:-1], -1)
        # Windows never contain a gap, so consecutive gaps can be collapsed into one.
        indexed_positions = np.flatnonzero(
            (symbols != _GAP) | (np.roll(symbols, 1) != _GAP)
        )
        index = FmIndex(symbols[indexed_positions], len(self._vocabulary) + _GAP + 1)
        first_rows, counts = index.search(
            self._windows.values, self._windows.offsets[:-1], self._windows.lengths
        )
        starts = word_indices[
            indexed_positions[index.locate(concat_ranges(first_rows, counts))]
        ]
        sort_order = np.argsort(starts)
        return np.repeat(np.arange(len(counts)), counts)[sort_order], starts[sort_order]

    def _items(self, matched_windows: Ragged, previous_items: pa.Array) -> pa.Array:
        """Return the sorted union of each text's previous item ids and those of its matched windows."""
        items = [set(ids or ()) for ids in previous_items.to_pylist()]
        for ids, window_ids in zip(items, matched_windows):
            if len(window_ids):
                ids.update(
                    self._item_ids[
                        np.unique(
                            self._items_of_window.take(np.unique(window_ids)).values
                        )
                    ]
                )
        return pa.array([sorted(ids - {None}) for ids in items], pa.list_(pa.string()))


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each text."""
    size = offsets[-1] + 1
    coverage = np.cumsum(
        np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
    )
    return runs(coverage[:-1] > 0, offsets)


def _remove_spans(words: Words, spans: Ragged) -> pa.Array:
    """Remove the bytes from each span's first word through its last. Return null for texts without spans."""
    remainders = [None] * len(spans)
    for text_index in np.flatnonzero(spans.lengths):
        starts, ends = spans.values[
            spans.offsets[text_index] : spans.offsets[text_index + 1]
        ].T
        segment_starts = [words.texts.offsets[text_index], *words.ends[ends - 1]]
        segment_ends = [*words.starts[starts], words.texts.offsets[text_index + 1]]
        remainders[text_index] = b"".join(
            words.texts.values[start:end]
            for start, end in zip(segment_starts, segment_ends)
        )
    return pa.array(remainders, pa.string())


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document are covered by ten-word benchmark windows, and which items matched."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "aggregate(spans, 0L, (hit, span) -> hit + span.end - span.start) AS n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "size(spans) > 0 AS contaminated",
    )
