"""Readers for the fleet's stored tables, using fixed schemas."""

from pyspark.sql import DataFrame, SparkSession

from tripwright.schema import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` in `data_dir`, which may be a single Parquet file or a folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from `data_dir`."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_pings(spark: SparkSession, path: str) -> DataFrame:
    """Read unvalidated pings from a Parquet file or folder."""
    return spark.read.schema(TABLES["pings"]).parquet(path)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read raw queue messages from a Parquet file or folder."""
    return spark.read.schema(TABLES["ping_messages"]).parquet(path)
