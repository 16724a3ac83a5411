"""Test joins with hot keys and blockwise running totals."""

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import to_sorted_tuples
from tripwright.llm.keyed import (
    KeyTable,
    find_shared_key_rows,
    size,
    with_running_totals,
)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_key_table_too_large_to_broadcast_matches_plain_join(spark, tiny_tasks, how):
    df = spark.range(300).selectExpr("id", "if(id % 3 = 0, 0, id div 2) AS key")
    counts_df = df.groupBy("key").agg(size()).where("key % 5 != 1")
    assert to_sorted_tuples(
        KeyTable(counts_df, "key").attach(df, how)
    ) == to_sorted_tuples(df.join(counts_df, "key", how))


def test_running_totals_carry_across_blocks(spark):
    totals_df = with_running_totals(
        spark.range(10), F.expr("id div 3"), F.col("id"), {"total": F.col("id")}
    )
    assert to_sorted_tuples(totals_df) == [(n, n * (n + 1) // 2) for n in range(10)]


def test_hot_key_counts_are_exact_and_full_rows_are_exploded_once(spark):
    sets_df = spark.range(300).selectExpr(
        "id", "id % 2 AS party", "array(-1, -2 - id % 2, id div 2, id + 900) AS keys"
    )
    result_df = find_shared_key_rows(
        sets_df.selectExpr("id", "party", "explode(keys) AS key"), "key", "party"
    )
    expected = [
        (n, n % 2, key, count, 0)
        for n in range(300)
        for key, count in ((-1, 300), (n // 2, 2))
    ]
    assert sorted(to_sorted_tuples(result_df)) == expected
    plan = result_df._jdf.queryExecution().sparkPlan().toString()
    assert sum("Generate" in line and "[id#" in line for line in plan.splitlines()) == 1
