"""Skew-resistant joins and running totals for data in which one key holds a large share of the rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwright.algorithms.slicing import get_rows_per_task
from tripwright.session import shuffle_partitions
from tripwright.storage import replace_table, scratch_path

# A key is hot if it accounts for at least a tenth of the rows sampled per shuffle partition.
_SAMPLES_PER_PARTITION, _HOT_SAMPLES = 200, 20


class KeyTable:
    """A materialized lookup table with one narrow row per `key` and that key's row count in the `size` column.

    Joins with it never shuffle a hot key. At most N keys are broadcast, where N comes from `get_rows_per_task`:
    all keys if they fit, and otherwise those with more than 1/N of the rows, while the rest use a shuffle join.
    """

    def __init__(self, rows: DataFrame, key: str, path: str | None = None):
        self.rows = replace_table(rows, path or scratch_path(rows.sparkSession, "keys"))
        self._key = key
        max_broadcast_keys = get_rows_per_task(rows.sparkSession)
        num_keys, total_rows = self.rows.agg(F.count("*"), F.sum("size")).first()
        self._is_hot = (
            None
            if num_keys <= max_broadcast_keys
            else F.col("size") > total_rows / max_broadcast_keys
        )

    def attach(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join `rows` with this table. Supports inner and left joins."""
        if self._is_hot is None:
            return rows.join(F.broadcast(self.rows), self._key, how)
        hot_keys = F.broadcast(self.rows.where(self._is_hot))
        shuffle_joined = rows.join(hot_keys, self._key, "anti").join(
            self.rows.where(~self._is_hot), self._key, how
        )
        return rows.join(hot_keys, self._key).unionByName(shuffle_joined)


def size() -> Column:
    """Return the `size` row count aggregate that `KeyTable` requires."""
    return F.count("*").alias("size")


def find_shared_key_rows(rows: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the rows whose integer `key` has more than one distinct value of `value_col`.

    Adds `size`, the key's row count, and `least`, its minimum `value_col`.

    All rows are shuffled once for a single window pass. Hot keys, at most ten per partition, are salted, and
    their aggregates are precomputed and broadcast. Sampling only detects hot keys and does not affect the result.
    """
    fraction = (
        _SAMPLES_PER_PARTITION
        * shuffle_partitions(rows.sparkSession)
        / max(rows.count(), 1)
    )
    sample_counts = (
        rows.select(key).sample(min(fraction, 1.0), seed=0).groupBy(key).count()
    )
    hot_keys = [
        row[key]
        for row in sample_counts.where(F.col("count") >= _HOT_SAMPLES).collect()
    ]
    aggregates = {
        "size": F.count("*"),
        "least": F.min(value_col),
        "most": F.max(value_col),
    }
    is_hot = F.col(key).isin(hot_keys)
    salted_window = Window.partitionBy(
        key, *([F.when(is_hot, F.xxhash64(*rows.columns))] if hot_keys else [])
    )
    with_stats = rows.withColumns(
        {name: agg.over(salted_window) for name, agg in aggregates.items()}
    )
    if hot_keys:
        stats_struct = F.struct(*(agg.alias(name) for name, agg in aggregates.items()))
        hot_key_stats = F.broadcast(
            rows.where(is_hot).groupBy(key).agg(stats_struct).toDF("hot_key", "overall")
        )
        with_stats = (
            with_stats.join(hot_key_stats, F.col(key) == F.col("hot_key"), "left")
            .withColumns(
                {name: F.coalesce(f"overall.{name}", name) for name in aggregates}
            )
            .drop("hot_key", "overall")
        )
    return with_stats.where("least != most").drop("most")


def with_running_totals(
    rows: DataFrame, block: Column, order: Column, totals: Mapping[str, Column]
) -> DataFrame:
    """Add a cumulative sum column, including the current row, for each named expression in `totals`.

    Rows are ordered by `block`, then `order`. Each block is summed independently, and only one row per block
    goes through a single-partition window, so the caller must bound both the number of blocks and their size.
    """
    rows = rows.withColumn("_block", block)
    prior_blocks = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    running_window = (
        Window.partitionBy("_block")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    block_offsets = (
        rows.groupBy("_block")
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            "_block",
            *(
                F.coalesce(F.sum(name).over(prior_blocks), F.lit(0)).alias(name)
                for name in totals
            ),
        )
    )
    running_totals = {
        name: F.col(name) + F.sum(value).over(running_window)
        for name, value in totals.items()
    }
    return rows.join(block_offsets, "_block").withColumns(running_totals).drop("_block")
