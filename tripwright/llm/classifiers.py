"""Shared helpers for the linear text classifiers: training data sampling and prediction reports."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.llm.corpus import whole_text

MAX_TRAINING_ROWS = 20_000

_ROWS_PER_SHARD = 2_500


@contextmanager
def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int
) -> Iterator[DataFrame]:
    """Yield `text` and `label` for at most `max_rows` documents, cached for the duration of the `with` block.

    Sampling, partitioning and row order are determined by a hash of the id. Rows with a null id or a label other
    than 0 or 1 are dropped. Duplicate ids resolve to the highest label and the first text in sort order. The row
    limit also bounds the size of the label broadcast.
    """
    sampled_labels_df = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    sample_df = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min(whole_text()).alias("text"))
        .repartition(
            max(1, math.ceil(min(max_rows, labels.count()) / _ROWS_PER_SHARD)), "doc_id"
        )
        .sortWithinPartitions(F.xxhash64("doc_id"))
        .select("text", "label")
        .persist()
    )
    try:
        yield sample_df
    finally:
        sample_df.unpersist()


def build_prediction_report(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    """Return `held_out`, `score` and `predicted` (1 if `score >= threshold`, else 0) for each document."""
    scored_df = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
