"""Corpus table reader and helpers shared by all text operators."""

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.session import shuffle_partitions
from tripwright.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from `data_dir`, including any extra columns.

    `documents` has `doc_id`, `text` and `lang`; `labels` has `doc_id`, `quality` and `toxic`; `benchmark` has
    `item_id` and `text`.
    """
    return spark.read.parquet(table_path(data_dir, table_name))


def whole_text(text: Column | str = "text") -> Column:
    """Sanitize a text column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}_{suffix}") not in existing_names
    )


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition `df` round-robin across the shuffle partitions, for small rows that are expensive to process."""
    return df.repartition(shuffle_partitions(df.sparkSession))
