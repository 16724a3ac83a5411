"""Run one text operator over the documents of a data folder."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripwright.llm import (
    byte_bpe,
    fingerprints,
    language,
    licenses,
    order_minhash,
    quality,
    token_counts,
    toxicity,
)
from tripwright.llm.corpus import read_corpus_table
from tripwright.llm.decontamination import find_contamination
from tripwright.llm.token_files import write_token_files
from tripwright.llm.vocabularies import resolve_tokenizer_path
from tripwright.storage import scratch_scope

_TOKEN_FILES = "token-files"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _compute_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's MinHash fingerprint."""
    return fingerprints.fingerprint_documents(_read_documents(spark, data_dir))


def _find_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's near-duplicate cluster, at a Jaccard similarity threshold of 0.8."""
    return fingerprints.cluster_similar_documents(_read_documents(spark, data_dir))


def _build_contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items and spans in each document, and its text without them."""
    return find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def _tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's token ids under byte-level BPE."""
    bpe = byte_bpe.ByteBpe(spark, resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    return byte_bpe.encode_documents(_read_documents(spark, data_dir), bpe)


_TABLE_BUILDERS = {
    "near-duplicates": order_minhash.near_duplicate_classes,
    "fingerprints": _compute_fingerprints,
    "similar": _find_similar_documents,
    "contamination": _build_contamination_report,
    "toxicity": toxicity.toxicity_scores,
    "quality": quality.quality_scores,
    "language": language.language_predictions,
    "licenses": licenses.license_scan,
    "token-counts": token_counts.token_length_histogram,
    "token-ids": _tokenize_documents,
}


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the command-line arguments."""
    descriptions = {
        name: builder.__doc__ for name, builder in _TABLE_BUILDERS.items()
    } | {_TOKEN_FILES: "Binary training shards."}
    parser = argparse.ArgumentParser(
        prog="python -m tripwright.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:17}{description}" for name, description in descriptions.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "operator",
        choices=descriptions,
        metavar="operator",
        help="one of those listed below",
    )
    parser.add_argument(
        "data_dir",
        help="holds documents.parquet and, if needed, labels.parquet or benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the result")
    return parser.parse_args(argv)


def run(args: argparse.Namespace, spark: SparkSession) -> None:
    """Run the selected operator, write its output and clean up its scratch tables."""
    with scratch_scope(spark):
        if args.operator == _TOKEN_FILES:
            write_token_files(
                _read_documents(spark, args.data_dir),
                args.output,
                resolve_tokenizer_path("byte_bpe_50k.json"),
            )
        else:
            _TABLE_BUILDERS[args.operator](spark, args.data_dir).write.parquet(
                args.output
            )
