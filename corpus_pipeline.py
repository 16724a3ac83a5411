"""Pipeline that prepares a training corpus, from raw documents to token IDs.

Each stage takes a Spark session, the previous stage's output, and the data directory. The directory's `documents`
and `labels` tables are used to train the two filters, and its `benchmark` table holds the passages to remove.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession

from tripwright.llm import byte_bpe, decontamination, language, toxicity
from tripwright.llm.corpus import read_corpus_table
from tripwright.llm.linking import drop_duplicates
from tripwright.llm.order_minhash import OrderMinHash
from tripwright.llm.vocabularies import resolve_tokenizer_path
from tripwright.session import build_session
from tripwright.storage import exists, move, scratch_path, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as more likely toxic than not."""
    return toxicity.drop_toxic(docs, toxicity.held_out_model(spark, sf_dir))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters (including null text) or no confidently identified language."""
    return language.keep_languages(docs, language.train_holdout_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated rows, exact duplicates and near duplicates, keeping the lowest ID in each group."""
    return drop_duplicates(docs, OrderMinHash())


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages from each text and drop documents with no remaining content."""
    return decontamination.remove_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids`, `n_tokens` and `round_trips` (whether decoding restores the text)."""
    return byte_bpe.encode_and_verify(
        docs, byte_bpe.ByteBpe(spark, resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    Each stage's output is written as Parquet under `output_dir` (default: a new directory in the shared scratch
    space) and read back as the next stage's input. Rerunning with the same `output_dir` skips completed stages.
    """
    output_dir = output_dir or scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = f"{output_dir}/{name}"
        if not exists(spark, output_path):
            temp_path = f"{output_path}-unfinished-{uuid.uuid4().hex}"
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(temp_path)
            move(spark, temp_path, output_path)
        docs = spark.read.parquet(output_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and encode a corpus."
    )
    parser.add_argument(
        "data_dir", help="holds documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="gets one table per stage")
    arguments = parser.parse_args()
    print(
        run(build_session(), arguments.data_dir, arguments.output_dir).count(),
        "documents encoded",
    )
