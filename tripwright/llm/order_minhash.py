"""Near-duplicate removal with Order MinHash (Marçais et al., 2019), verified by banded alignment.

A k-mer is a five-word shingle, labelled with its occurrence number within the text. A sketch lists the labelled
k-mers with the lowest hashes in text order. Two sketches match only if the texts share those k-mers with the same
occurrence numbers and in the same order, so unlike plain MinHash, the collision rate tracks edit similarity.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm.corpus import read_corpus_table
from tripwright.llm.kernels.alignment import is_within_edit_distance
from tripwright.llm.kernels.ragged import Ragged
from tripwright.llm.kernels.words import (
    GOLDEN_GAMMA,
    mix,
    occurrence_numbers,
    random_numbers,
    hash_shingles,
)
from tripwright.llm.linking import (
    FLOAT_TOLERANCE,
    OverlapFilter,
    Similarity,
    duplicate_classes,
)

_HIGH_32_BITS_MASK = np.uint64(0xFFFFFFFF << 32)
# Shingles of this size rarely match by chance, yet 40% of them remain intact when 20% of the words are edited.
_RUN_WORDS = 3


@dataclass(frozen=True)
class OrderMinHash(Similarity):
    """Treats texts as near duplicates if 1 - (word edit distance) / (longer word count) is at least `threshold`.

    Texts whose k-mers have Jaccard similarity J and appear in the same order share a sketch with probability
    1 - (1 - J ** minima) ** sketches. With the defaults, this exceeds 0.9999 for J >= 0.4, which corresponds to
    scattered edits to 10% of the words, and is about 0.9 for scattered edits to 20% of them.
    """

    minima: int = 2
    sketches: int = 64

    def bucket_keys(self, texts: Ragged) -> np.ndarray:
        kmers = hash_shingles(texts, self.shingle_words)
        # Pack the hash into the high 32 bits and the position into the low 32, so the minimum also gives the argmin.
        hashes = _hash_kmer_occurrences(kmers).values & _HIGH_32_BITS_MASK
        positions = np.arange(len(kmers.values), dtype=np.uint64)
        multipliers = random_numbers(self.sketches, seed=1) | 1
        selected_positions = np.empty(
            (len(kmers), self.sketches, self.minima), np.int64
        )
        for sketch_idx, multiplier in enumerate(multipliers):
            packed_hashes = hashes * multiplier
            packed_hashes |= positions
            for rank in range(self.minima):
                min_positions = (
                    np.minimum.reduceat(packed_hashes, kmers.offsets[:-1])
                    & ~_HIGH_32_BITS_MASK
                )
                selected_positions[:, sketch_idx, rank] = min_positions
                packed_hashes[min_positions] |= _HIGH_32_BITS_MASK
        keys = multipliers
        for kmer_positions in np.moveaxis(np.sort(selected_positions), 2, 0):
            keys = mix(keys + kmers.values[kmer_positions])
        return keys

    def are_duplicates(self, a: np.ndarray, b: np.ndarray) -> bool:
        return is_within_edit_distance(
            a, b, int((1 - self.threshold) * max(len(a), len(b)) + FLOAT_TOLERANCE)
        )

    def elements(self, texts: Ragged) -> Ragged:
        """Return occurrence-labelled word hashes. Each edit leaves at most one word of the longer text unmatched."""
        return _hash_kmer_occurrences(hash_shingles(texts, 1))

    def least_overlap(self, smaller: Column, larger: Column) -> Column:
        return self.threshold * larger

    def sieve(self) -> OverlapFilter:
        """Return a q-gram count filter: one edit changes at most q word q-grams (Ukkonen, 1992).

        The minimum overlap grows with the longer text of a pair, so a text's own length gives a bound for all pairs.
        """
        min_overlap_ratio = 1 - _RUN_WORDS * (1 - self.threshold)
        return OverlapFilter(
            elements=lambda texts: _hash_kmer_occurrences(
                hash_shingles(texts, _RUN_WORDS)
            ),
            needed=lambda word_count: F.floor(min_overlap_ratio * word_count)
            - (_RUN_WORDS - 1),
        )


def _hash_kmer_occurrences(kmers: Ragged) -> Ragged:
    """Hash each k-mer together with its occurrence number."""
    return Ragged(
        mix(kmers.values + occurrence_numbers(kmers) * GOLDEN_GAMMA), kmers.offsets
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, at an edit similarity threshold of 0.8."""
    return duplicate_classes(
        read_corpus_table(spark, data_dir, "documents"), OrderMinHash()
    )
