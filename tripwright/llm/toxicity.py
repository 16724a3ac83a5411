"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

The ratio (Wang and Manning, 2012) measures how much more likely an n-gram is in toxic documents than in others.
Scaling by it reduces the effective regularization of discriminative n-grams. N-grams whose ratio is not
statistically significant are dropped, so the thousands of neutral n-grams in a long text add no noise.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripwright.llm.classifiers import (
    MAX_TRAINING_ROWS,
    labelled_sample,
    build_prediction_report,
    sigmoid,
)
from tripwright.llm.corpus import in_fold, read_corpus_table, whole_text
from tripwright.llm.kernels.ragged import Ragged
from tripwright.llm.workers import (
    SMALL_SLICE,
    kernel_udf,
    cache_per_worker,
    slice_batches,
)

TOXICITY_THRESHOLD = 0.5
NGRAM_SIZES = range(3, 7)

_BUCKET_BITS = 21
_BUCKETS = 1 << _BUCKET_BITS
# An odd number near 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Feature selection: the maximum number of n-grams and the minimum likelihood-ratio statistic (p = 0.001).
_MAX_FEATURES = 30_000
_MIN_CHI_SQUARE = 10.83
# Counts are normalized to a standard text length, with the prior added to the actual length for smoothing.
_STANDARD_CHARACTERS = 2_000
_PRIOR_CHARACTERS = 500


@dataclass(frozen=True)
class ToxicityModel:
    """The hash `buckets` of the selected n-grams, their `weights` (premultiplied by the ratios), and the `bias`."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the text is toxic. Null or empty texts use only the bias."""
        get_featurizer = cache_per_worker(
            SparkSession.active(), _Featurizer, self.buckets, self.weights
        )
        bias = self.bias

        def score_toxicity(texts: pa.Array) -> pa.Array:
            _, weighted_values = get_featurizer().features(texts)
            return pa.array(sigmoid(weighted_values.sums() + bias))

        return kernel_udf(score_toxicity, "double")(whole_text(text))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    penalty: float = 3.0,
) -> ToxicityModel:
    """Train a model to predict `labels.toxic` on a `labelled_sample` of at most `max_rows` whole documents.

    `penalty` scales the L2 term (half the squared weights) relative to the summed loss. If no n-gram is selected,
    as with a single class or no rows, every score is the fraction of toxic rows, smoothed towards 0.25.
    """
    with labelled_sample(docs, labels, "toxic", max_rows) as sample:
        class_counts = np.array(
            sample.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
        )
        buckets, ratios = _select_ngram_features(
            _document_frequencies(sample), class_counts
        )
        if not len(buckets):
            return ToxicityModel(
                buckets,
                ratios,
                math.log((class_counts[1] + 0.25) / (class_counts[0] + 0.75)),
            )
        estimator = LogisticRegression(
            regParam=penalty / class_counts.sum(),
            standardization=False,
            maxIter=60,
            tol=1e-4,
        )
        model = estimator.fit(_build_training_examples(sample, buckets, ratios))
    return ToxicityModel(
        buckets, model.coefficients.toArray() * ratios, model.intercept
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Filter `docs` to rows that score below `threshold`, preserving all columns."""
    return docs.where(model.score() < threshold)


def _normalize_characters(texts: pa.Array) -> Ragged:
    """Return lowercased code points per text, with a space at each end and in place of non-alphanumeric ASCII."""
    lowered = pc.utf8_lower(texts)
    data = Ragged.from_binary(lowered).values
    normalized = np.where(
        (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80), data, ord(" ")
    )
    code_points = np.frombuffer(
        normalized.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    unpadded = Ragged.of_lengths(code_points, pc.utf8_length(lowered).to_numpy())
    return Ragged.of_lengths(
        np.insert(code_points, np.repeat(unpadded.offsets, 2)[1:-1], ord(" ")),
        unpadded.lengths + 2,
    )


def _ngram_buckets(characters: Ragged) -> Iterator[np.ndarray]:
    """For each n-gram size, yield the hash bucket at each position, or 0 if the n-gram crosses a text boundary."""
    hashes = np.zeros(len(characters.values), np.uint32)
    for size in range(1, NGRAM_SIZES.stop):
        next_chars = characters.values[size - 1 :]
        hashes[: len(next_chars)] += next_chars
        hashes *= _HASH_MULTIPLIER
        if size in NGRAM_SIZES:
            buckets = hashes >> 32 - _BUCKET_BITS
            buckets[
                np.maximum(characters.offsets[1:, None] - np.arange(1, size), 0)
            ] = 0
            yield buckets


def _distinct_buckets(texts: pa.Array) -> Ragged:
    """Return each text's distinct buckets, deduplicating one n-gram size at a time to save memory on long texts."""
    characters = _normalize_characters(texts)
    buckets_by_size = [
        Ragged(buckets, characters.offsets).tally()[0]
        for buckets in _ngram_buckets(characters)
    ]
    values = np.concatenate(
        [part for text_buckets in zip(*buckets_by_size) for part in text_buckets]
    )
    return Ragged(
        values, sum(size_buckets.offsets for size_buckets in buckets_by_size)
    ).tally()[0]


def _document_frequencies(sample: DataFrame) -> np.ndarray:
    """Compute document frequencies by label and bucket. At most one row per bucket is collected to the driver."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, _BUCKETS), np.int64)
        for batch in slice_batches(batches, "text", SMALL_SLICE):
            distinct = _distinct_buckets(batch["text"])
            np.add.at(
                counts.ravel(),
                np.repeat(batch["label"], distinct.lengths) * _BUCKETS
                + distinct.values,
                1,
            )
        seen_buckets = np.flatnonzero(counts[:, 1:].any(axis=0)) + 1
        yield pa.record_batch(
            {
                "bucket": seen_buckets,
                "clean": counts[0, seen_buckets],
                "toxic": counts[1, seen_buckets],
            }
        )

    partial_counts = sample.mapInArrow(
        count_partition, "bucket bigint, clean bigint, toxic bigint"
    )
    buckets, *totals = (
        partial_counts.groupBy("bucket").sum("clean", "toxic").toArrow().columns
    )
    frequencies = np.zeros((2, _BUCKETS))
    frequencies[:, buckets] = totals
    return frequencies


def _select_ngram_features(
    frequencies: np.ndarray, class_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets most significantly associated with the label (G-test) and their log-count ratios."""
    seen_buckets = np.flatnonzero(frequencies.any(axis=0))
    doc_counts = frequencies[:, seen_buckets]

    def log_likelihood(successes: np.ndarray, trials: int) -> np.ndarray:
        return sum(
            count * np.log(np.maximum(count, 1) / max(trials, 1))
            for count in (successes, trials - successes)
        )

    g_stats = 2 * (
        sum(map(log_likelihood, doc_counts, class_counts))
        - log_likelihood(doc_counts.sum(axis=0), class_counts.sum())
    )
    top_indices = np.argsort(-g_stats, kind="stable")[:_MAX_FEATURES]
    top_indices = top_indices[g_stats[top_indices] >= _MIN_CHI_SQUARE]
    clean_rates, toxic_rates = (doc_counts[:, top_indices] + 1) / (
        class_counts[:, None] + 2
    )
    return seen_buckets[top_indices], np.log(toxic_rates / clean_rates)


def _build_training_examples(
    sample: DataFrame, buckets: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    """Convert each row to a `label` and a sparse `features` vector."""
    get_featurizer = cache_per_worker(sample.sparkSession, _Featurizer, buckets, ratios)
    n_features = len(buckets)

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", SMALL_SLICE):
            indices, values = get_featurizer().features(batch["text"])
            fields = (
                np.zeros(len(batch), np.int8),
                np.full(len(batch), n_features, np.int32),
                indices.to_lists(),
            )
            vectors = pa.StructArray.from_arrays(
                [*fields, values.to_lists()], ["type", "size", "indices", "values"]
            )
            yield pa.record_batch({"label": batch["label"], "features": vectors})

    return sample.mapInArrow(
        vectorize, StructType().add("label", "integer").add("features", VectorUDT())
    )


class _Featurizer:
    def __init__(self, buckets: np.ndarray, scales: np.ndarray):
        self._feature_of = np.full(_BUCKETS, -1, np.int16)
        self._scales = scales
        self._feature_of[buckets] = np.arange(len(buckets))

    def features(self, texts: pa.Array) -> tuple[Ragged, Ragged]:
        """Return each text's feature indices and values, where a value is sqrt(n-gram rate) times its scale."""
        characters = _normalize_characters(texts)
        matches = []
        for buckets in _ngram_buckets(characters):
            features = self._feature_of.take(buckets)
            positions = np.flatnonzero(features >= 0)
            matches.append(positions << 16 | features[positions])
        matches = np.sort(np.concatenate(matches))
        distinct, counts = Ragged(
            matches & 0xFFFF, np.searchsorted(matches >> 16, characters.offsets)
        ).tally()
        rates = counts * np.repeat(
            _STANDARD_CHARACTERS / (characters.lengths + _PRIOR_CHARACTERS),
            distinct.lengths,
        )
        values = np.sqrt(rates) * self._scales[distinct.values]
        return Ragged(distinct.values.astype(np.int32), distinct.offsets), Ragged(
            values, distinct.offsets
        )


def held_out_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the corpus in `data_dir`, excluding the labels of the 20% holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~in_fold(0, 5))
    return train_toxicity_model(read_corpus_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained without the labels of the 20% holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return build_prediction_report(
        docs, in_fold(0, 5), held_out_model(spark, data_dir).score(), TOXICITY_THRESHOLD
    )
