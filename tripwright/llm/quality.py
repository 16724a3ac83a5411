"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal (McMahan et al., 2013).

Texts are tokenized into words and runs of punctuation. The features are the relative frequencies of token
unigrams, token bigrams and token-shape bigrams. The shape features generalize to words not seen in training.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm.classifiers import (
    MAX_TRAINING_ROWS,
    labelled_sample,
    build_prediction_report,
    sigmoid,
)
from tripwright.llm.corpus import in_fold, read_corpus_table, whole_text
from tripwright.llm.kernels.ragged import Ragged
from tripwright.llm.kernels.words import GOLDEN_GAMMA, Words, hash_spans, runs
from tripwright.llm.workers import SMALL_SLICE, kernel_udf, slice_batches

QUALITY_THRESHOLD = 0.7

_FEATURE_BITS = 18
# The bias is stored after the hashed feature weights.
_BIAS_INDEX = 1 << _FEATURE_BITS
# Smoothing term added to each text's token count, so that very short texts give only a weak signal.
_PRIOR_TOKENS = 5


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal update rule. The two state rows hold per-feature sums of adjusted and squared gradients."""

    alpha: float = 1.0
    beta: float = 0.02
    l1: float = 0.002
    l2: float = 0.001

    def weights(self, state: np.ndarray) -> np.ndarray:
        grad_sums, sq_sums = state
        return (np.clip(grad_sums, -self.l1, self.l1) - grad_sums) / (
            (self.beta + np.sqrt(sq_sums)) / self.alpha + self.l2
        )

    def update(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update `state` in place from one example. The indices in `features` must be distinct."""
        grad_sums, sq_sums = active_state = state[:, features]
        weights = self.weights(active_state)
        gradient = (sigmoid(weights @ values) - label) * values
        new_sq_sums = sq_sums + gradient**2
        state[:, features] = (
            grad_sums
            + gradient
            - (np.sqrt(new_sq_sums) - np.sqrt(sq_sums)) / self.alpha * weights,
            new_sq_sums,
        )


@dataclass(frozen=True)
class QualityModel:
    """One weight per hashed feature, plus the bias. With no training rows, all weights are 0 and all scores 0.5."""

    weights: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1 from a sparse dot product. Null or empty texts use only the bias."""
        broadcast_weights = SparkSession.active().sparkContext.broadcast(
            self.weights.astype(np.float32)
        )

        def score_quality(texts: pa.Array) -> pa.Array:
            features, scales = _extract_features(texts)
            dot_products = (
                Ragged(
                    broadcast_weights.value.take(features.values), features.offsets
                ).sums()
                * scales
            )
            return pa.array(
                sigmoid(dot_products + broadcast_weights.value[_BIAS_INDEX])
            )

        return kernel_udf(score_quality, "double")(whole_text(text))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    epochs: int = 4,
    rule: Ftrl = Ftrl(),
) -> QualityModel:
    """Train a model to predict `labels.quality` on a `labelled_sample` of at most `max_rows` whole documents.

    In each epoch, every shard of the sample trains independently from the global state, row by row in a fixed
    order, and the shard states are averaged. The model does not depend on how the input is partitioned.
    """
    state = np.zeros((2, _BIAS_INDEX + 1))
    with labelled_sample(docs, labels, "quality", max_rows) as sample:
        for _ in range(epochs):
            state = state + _compute_epoch_update(sample, state, rule)
    return QualityModel(rule.weights(state))


def _compute_epoch_update(
    sample: DataFrame, state: np.ndarray, rule: Ftrl
) -> np.ndarray:
    """Return the state delta for one epoch. At most one row per feature is collected to the driver."""
    broadcast_state = sample.sparkSession.sparkContext.broadcast(state)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_state = broadcast_state.value.copy()
        for batch in slice_batches(batches, "text", SMALL_SLICE):
            features, scales = _extract_features(batch["text"])
            distinct, counts = features.tally()
            examples = zip(
                distinct,
                Ragged(counts, distinct.offsets),
                scales,
                batch["label"].to_numpy(),
            )
            for indices, feature_counts, scale, label in examples:
                rule.update(
                    local_state,
                    np.append(indices, _BIAS_INDEX),
                    np.append(feature_counts * scale, 1),
                    label,
                )
        delta = local_state - broadcast_state.value
        changed = np.flatnonzero(delta.any(axis=0))
        yield pa.record_batch(
            [changed, *np.ascontiguousarray(delta[:, changed])],
            ["feature", "sums", "squares"],
        )

    shard_deltas = sample.mapInArrow(
        train_shard, "feature bigint, sums double, squares double"
    )
    totals = (
        shard_deltas.groupBy("feature")
        .agg(F.count("*"), F.sum("sums"), F.sum("squares"))
        .toArrow()
    )
    features, shard_counts, *delta_sums = (
        column.to_numpy() for column in totals.columns
    )
    delta = np.zeros_like(state)
    delta[:, features] = np.array(delta_sums) / shard_counts.max(initial=1)
    return delta


def _extract_features(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return each text's hashed features (one entry per occurrence) and its length normalization factor."""
    words = Words(texts)
    data = words.texts.values
    punct_starts, punct_ends = runs(
        ~words.in_word & (data > ord(" ")), words.texts.offsets
    )
    starts = np.sort(np.append(words.starts, punct_starts))
    ends = np.sort(np.append(words.ends, punct_ends))
    offsets = np.searchsorted(starts, words.texts.offsets)

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.append(np.uint64(0), values)
        shifted[offsets] = 0
        return shifted[:-1]

    tokens = hash_spans(words.lowered, starts, ends)
    is_repeat = tokens == lag(tokens)
    shapes = (
        _CHAR_CLASS_BY_BYTE[data[starts]] << 2
        | _CHAR_CLASS_BY_BYTE[data[ends - 1]]
        | is_repeat << 4
    )
    shapes = (shapes | np.minimum(ends - starts, 7) << 5).astype(np.uint64)
    ngrams = np.stack(
        [tokens, lag(tokens) * GOLDEN_GAMMA + tokens + 1, lag(shapes) << 8 | shapes],
        axis=1,
    )
    features = (ngrams * GOLDEN_GAMMA >> 64 - _FEATURE_BITS).view(np.int64)
    return Ragged(features.ravel(), offsets * ngrams.shape[1]), 1 / (
        np.diff(offsets) + _PRIOR_TOKENS
    )


def _classify_character(character: str) -> int:
    """Return the character class: 0 for lowercase or non-ASCII, 1 for uppercase, 2 for a digit, otherwise 3."""
    return [
        character.islower() or not character.isascii(),
        character.isupper(),
        character.isdigit(),
        True,
    ].index(True)


_CHAR_CLASS_BY_BYTE = np.array(
    [_classify_character(chr(byte)) for byte in range(256)], np.uint8
)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained without the labels of the 25% holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_holdout = in_fold(2, 4)
    model = train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~is_holdout)
    )
    return build_prediction_report(docs, is_holdout, model.score(), QUALITY_THRESHOLD)
