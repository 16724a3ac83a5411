"""Helpers for comparing Spark results with DuckDB query results or expected rows computed in Python."""

import json
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tripwright.statements import expand_includes


def query_arrow_table(data_dir: str, sql: str):
    """Run `sql` in DuckDB against the tables in `data_dir`, expanding any included library statements."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(expand_includes(sql)).to_arrow_table()


def query_rows(data_dir: str, sql: str) -> list[dict]:
    return query_arrow_table(data_dir, sql).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that the columns and rows match the result of `sql`, and return the row count."""
    expected = query_arrow_table(data_dir, sql)
    assert df.columns == expected.column_names
    assert_same_rows(collect_rows(df), expected.to_pylist())
    return expected.num_rows


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, comparing floats within a tolerance and JSON documents by content."""
    actual, expected = (
        sorted(map(_with_parsed_document, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert got.keys() == wanted.keys()
        mismatches = {
            name: (got[name], wanted[name])
            for name in wanted
            if not _values_match(got[name], wanted[name])
        }
        assert (
            not mismatches
        ), f"(got, wanted) = {mismatches!s:.1500} in row {wanted!s:.500}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _with_parsed_document(row: dict) -> dict:
    return (
        {**row, "document": json.loads(row["document"])}
        if row.get("document") is not None
        else row
    )


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    exact_values = [
        str(value) for value in values if not isinstance(value, float | list | dict)
    ]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in values if isinstance(value, float)
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(wanted, float) and isinstance(got, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-6) or (
            math.isnan(got) and math.isnan(wanted)
        )
    if isinstance(wanted, dict) and isinstance(got, dict):
        return list(got) == list(wanted) and all(
            map(_values_match, got.values(), wanted.values())
        )
    if isinstance(wanted, list) and isinstance(got, list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    return type(got) is type(wanted) and got == wanted
