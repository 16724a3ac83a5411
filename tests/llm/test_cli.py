"""Tests for the text operator CLI."""

import pytest

from tripwright.llm import cli


@pytest.mark.parametrize(
    ("operator", "table", "documents"),
    [
        ("fingerprints", "", "count(fingerprint)"),
        ("contamination", "", "count(spans)"),
        ("token-ids", "", "count(token_ids)"),
        ("token-files", "blocks", "sum(n_docs)"),
    ],
)
def test_operators_write_a_result_for_every_document(
    spark, data_dirs, tmp_path, operator, table, documents
):
    cli.run(
        cli.parse_arguments([operator, data_dirs["small"], f"{tmp_path}/out"]), spark
    )
    expected = spark.read.parquet(f"{data_dirs['small']}/documents.parquet").count()
    assert (
        spark.read.parquet(f"{tmp_path}/out/{table}").selectExpr(documents).first()[0]
        == expected
    )
