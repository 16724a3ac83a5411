"""Document fingerprints: MinHash signatures (Broder, 1997) over five-word shingles.

The fraction of matching positions in two fingerprints estimates the Jaccard similarity of their texts.
`cluster_similar_documents` uses locality-sensitive hashing (LSH) to avoid comparing all pairs: it joins texts on
their signature bands, then verifies the exact Jaccard similarity of the candidates.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tripwright.llm.corpus import whole_text
from tripwright.llm.kernels.ragged import Ragged
from tripwright.llm.kernels.words import (
    Words,
    mix,
    occurrence_numbers,
    random_numbers,
    hash_shingles,
)
from tripwright.llm.linking import FLOAT_TOLERANCE, Similarity, duplicate_classes
from tripwright.llm.workers import kernel_udf


@dataclass(frozen=True)
class MinHash(Similarity):
    """Treats texts as near duplicates if the Jaccard similarity of their shingles is at least `threshold`.

    With the default bands, the probability of missing a pair with similarity 0.8 is below one in ten million.
    """

    bands: int = 32
    band_size: int = 4

    @property
    def permutations(self) -> int:
        return self.bands * self.band_size

    def fingerprint(self, text: Column | str = "text") -> Column:
        """Return the MinHash signature as a binary column, with four bytes per permutation.

        The signature depends only on the words. A text shorter than a shingle is treated as one shingle. All texts
        without words, including null and empty ones, have the same fingerprint.
        """

        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            return _pack_signatures(self.signatures(Words(texts).hashes()))

        return kernel_udf(compute_fingerprints, "binary")(whole_text(text))

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Return the fraction (0 to 1) of matching positions in two fingerprints, or null if either is null."""

        def estimate_similarity(a: pa.Array, b: pa.Array) -> pa.Array:
            null_placeholder = bytes(4 * self.permutations)
            matches = np.equal(
                *(
                    Ragged.from_binary(column.fill_null(null_placeholder), "<u4").values
                    for column in (a, b)
                )
            )
            similarities = matches.reshape(-1, self.permutations).mean(axis=1)
            return pa.array(similarities, mask=np.logical_or(a.is_null(), b.is_null()))

        return kernel_udf(estimate_similarity, "double")(left, right)

    def compare(self, text_col: str, *other_cols: str) -> Column:
        """Return a struct with each text column's `fingerprint` and its similarity (`likeness`) to `text_col`.

        Uses a single Python UDF pass. Duplicate texts within a batch share one signature computation.
        """
        column_names = [text_col, *other_cols]

        def fingerprint_and_compare(*columns: pa.Array) -> pa.Array:
            texts = pa.concat_arrays(columns).dictionary_encode()
            column_signatures = np.split(
                self.signatures(Words(texts.dictionary).hashes())[texts.indices],
                len(columns),
            )
            fields = (
                [
                    _pack_signatures(signatures),
                    (signatures == column_signatures[0]).mean(axis=1),
                ]
                for signatures in column_signatures
            )
            structs = [
                pa.StructArray.from_arrays(field, ["fingerprint", "likeness"])
                for field in fields
            ]
            return pa.StructArray.from_arrays(structs, column_names)

        result_type = ", ".join(
            f"`{name}` struct<fingerprint: binary, likeness: double>"
            for name in column_names
        )
        return kernel_udf(fingerprint_and_compare, result_type)(
            *map(whole_text, column_names)
        )

    def signatures(self, texts: Ragged) -> np.ndarray:
        """Compute each text's minimum shingle hash for each hash function (a * x + b) mod 2^64 div 2^32.

        For 32-bit x and random 64-bit a and b, this hash family is strongly universal (Dietzfelbinger, 1996).
        """
        shingles = hash_shingles(texts, self.shingle_words)
        keys = shingles.values >> 32
        non_empty = shingles.lengths > 0
        starts = shingles.offsets[:-1][non_empty]
        permuted = np.empty_like(keys)
        min_hashes = np.empty((self.permutations, len(starts)), np.uint64)
        for min_hash_row, (a, b) in zip(
            min_hashes, random_numbers(2 * self.permutations, seed=2).reshape(-1, 2)
        ):
            np.multiply(keys, a, out=permuted)
            permuted += b
            np.minimum.reduceat(permuted, starts, out=min_hash_row)
        signatures = np.full((len(shingles), self.permutations), 0xFFFFFFFF, "<u4")
        signatures[non_empty] = min_hashes.T >> 32
        return signatures

    def bucket_keys(self, texts: Ragged) -> np.ndarray:
        keys = random_numbers(self.bands, seed=3)
        for row in np.moveaxis(
            self.signatures(texts).reshape(-1, self.bands, self.band_size), 2, 0
        ):
            keys = mix(keys + row)
        return keys

    def are_duplicates(self, a: np.ndarray, b: np.ndarray) -> bool:
        pair = Ragged.of_lengths(np.concatenate([a, b]), np.array([len(a), len(b)]))
        shingles_a, shingles_b = map(np.unique, hash_shingles(pair, self.shingle_words))
        overlap = len(np.intersect1d(shingles_a, shingles_b, assume_unique=True))
        return overlap + FLOAT_TOLERANCE >= self.threshold * (
            len(shingles_a) + len(shingles_b) - overlap
        )

    def elements(self, texts: Ragged) -> Ragged:
        shingles = hash_shingles(texts, self.shingle_words)
        first_occurrences = np.flatnonzero(occurrence_numbers(shingles) == 0)
        return Ragged(
            shingles.values[first_occurrences],
            np.searchsorted(first_occurrences, shingles.offsets),
        )

    def least_overlap(self, smaller_size: Column, larger_size: Column) -> Column:
        return self.threshold / (1 + self.threshold) * (smaller_size + larger_size)


def _pack_signatures(signatures: np.ndarray) -> pa.Array:
    return Ragged(
        signatures.ravel(), np.arange(len(signatures) + 1) * signatures.shape[1]
    ).to_binary()


def fingerprint_documents(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Return `doc_id` and `fingerprint` for each row, without a shuffle."""
    return docs.select("doc_id", method.fingerprint().alias("fingerprint"))


def cluster_similar_documents(
    docs: DataFrame, method: MinHash = MinHash()
) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity. See `duplicate_classes`."""
    return duplicate_classes(docs, method)
