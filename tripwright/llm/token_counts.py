"""Token counts: an exact histogram of document lengths, with suffix sums to measure truncation at any context limit."""

from collections.abc import Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm.corpus import read_corpus_table, whole_text
from tripwright.llm.keyed import with_running_totals
from tripwright.llm.vocabularies import broadcast_encoder, resolve_tokenizer_path
from tripwright.llm.workers import LARGE_SLICE, kernel_udf
from tripwright.storage import materialize

# A text has fewer than 2^31 tokens, so this bounds both the rows in a block and the number of blocks.
_LENGTHS_PER_BLOCK = 1 << 14


def length_histogram(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return one row per distinct document length in tokens, with these columns:

    - `n_tokens` and `n_docs`: the length and the number of documents of that length;
    - `docs_at_least` and `tokens_at_least`: document and token counts for documents of at least this length;
    - `total_docs` and `total_tokens`: corpus totals;
    - `quantile`: the fraction of documents of at most this length;
    - `truncated_tokens`: the tokens remaining if every document is truncated to this length.

    Null or empty texts have length 0, duplicate rows are all counted, and empty input returns no rows. Only
    `text` is read. Partial aggregation limits the shuffle to one row per task and length.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(get_encoder().encode(texts).lengths)

    lengths = docs.select(
        kernel_udf(count_tokens, "bigint", LARGE_SLICE)(whole_text()).alias("n_tokens")
    )
    counts = materialize(lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs")))
    length = F.col("n_tokens")
    tokens_at_length = F.col("n_tokens") * F.col("n_docs")
    totals = counts.agg(F.sum("n_docs"), F.sum(tokens_at_length)).first()
    total_docs, total_tokens = (F.lit(total).cast("long") for total in totals)
    suffix_sums = {
        "docs_at_least": F.col("n_docs"),
        "tokens_at_least": tokens_at_length,
    }
    return with_running_totals(
        counts, F.floor(-length / _LENGTHS_PER_BLOCK), -length, suffix_sums
    ).withColumns(
        {
            "total_docs": total_docs,
            "total_tokens": total_tokens,
            "quantile": (total_docs - F.col("docs_at_least") + F.col("n_docs"))
            / total_docs,
            "truncated_tokens": total_tokens
            - F.col("tokens_at_least")
            + length * F.col("docs_at_least"),
        }
    )


def truncation_report(histogram: DataFrame, context_limits: Sequence[int]) -> DataFrame:
    """Return `docs_cut`, `tokens_lost` and `tokens_kept` per distinct `context_limit`; no rows for an empty corpus."""
    limit = F.col("context_limit")

    def total_above_limit(suffix_sum_col: str) -> Column:
        return F.max(
            F.when(F.col("n_tokens") > limit, F.col(suffix_sum_col)).otherwise(0)
        )

    tokens_lost = total_above_limit("tokens_at_least") - limit * total_above_limit(
        "docs_at_least"
    )
    return (
        histogram.withColumn(
            "context_limit",
            F.explode(F.lit(sorted(set(context_limits))).cast("array<bigint>")),
        )
        .groupBy(limit)
        .agg(
            total_above_limit("docs_at_least").alias("docs_cut"),
            tokens_lost.alias("tokens_lost"),
            (F.max("total_tokens") - tokens_lost).alias("tokens_kept"),
        )
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability (`share`), return the smallest `n_tokens` covering at least that fraction of documents."""
    exact_probabilities = F.lit([Decimal(str(p)) for p in probabilities]).cast(
        "array<decimal(13, 12)>"
    )
    return (
        histogram.withColumn("share", F.explode(exact_probabilities))
        .where("total_docs - docs_at_least + n_docs >= share * total_docs")
        .groupBy(F.col("share").cast("double").alias("share"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document length histogram using the byte-level BPE tokenizer."""
    return length_histogram(
        read_corpus_table(spark, data_dir, "documents"),
        resolve_tokenizer_path("byte_bpe_50k.json"),
    )
