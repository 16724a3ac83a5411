"""Detect hot (skewed) groups, and salt them for joins or range-partition them into slices of roughly equal size.

As in a sample sort, slice boundaries are sampled from each group's sort keys, so slices stay small whether
the group's rows span years, share one timestamp or are all duplicates of one row.
"""

import json
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.functions.evaluation import let
from tripwright.session import shuffle_partitions
from tripwright.storage import cache_in_scope, materialize

SLICE_COLUMN = "_slice"

# Row count above which a group is hot. If unset, the threshold scales with the data.
HOT_GROUP_ROWS_CONF = "spark.tripwright.hotGroupRows"
# Up to this many rows, sorting in a single task is faster than slicing.
_DEFAULT_ROWS_PER_TASK = 200_000
# Split each hot group into several slices so the load balances when they are hash-partitioned.
_MIN_SLICES_PER_GROUP = 8
# The target slice size is at least 1 / _MAX_SLICES of all rows. This bounds the number of hot keys and
# boundaries embedded in the query plan, regardless of data size.
_MAX_SLICES = 40_000
_SAMPLES_PER_SLICE = 10
# Gap between slice IDs, which reserves IDs below each boundary for slices of its duplicate rows.
_SLICE_SPACING = 2 * _MAX_SLICES


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the number of rows that can always be assigned to a single task."""
    return int(spark.conf.get(HOT_GROUP_ROWS_CONF, None) or _DEFAULT_ROWS_PER_TASK)


class HotGroups(NamedTuple):
    """A predicate matching rows in hot groups, the largest group's row count, and the target slice size."""

    is_hot: Column
    largest: int
    rows_per_slice: int


def find_hot_groups(df: DataFrame, keys: Sequence[str]) -> HotGroups | None:
    """Find groups larger than half an average shuffle partition. Counting reads only the key columns."""
    spark, total_rows = df.sparkSession, df.count()
    min_slice_rows = total_rows // _MAX_SLICES + 1
    threshold = max(get_rows_per_task(spark), min_slice_rows)
    if spark.conf.get(HOT_GROUP_ROWS_CONF, None) is None:
        threshold = max(threshold, total_rows // (2 * shuffle_partitions(spark)))
    if total_rows <= threshold:
        return None

    hash_expr = f"xxhash64({', '.join(keys)})"
    sizes = dict(
        df.groupBy(F.expr(hash_expr))
        .count()
        .where(F.col("count") > threshold)
        .collect()
    )
    if not sizes:
        return None
    is_hot = F.expr(
        f"{hash_expr} IN ({', '.join(f'{key_hash}L' for key_hash in sizes)})"
    )
    return HotGroups(
        is_hot,
        max(sizes.values()),
        max(threshold // _MIN_SLICES_PER_GROUP, min_slice_rows),
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes_from: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left join, salting the hot keys of `left` and replicating the matching rows of `right`.

    `sizes_from` is a DataFrame with roughly the same key distribution as `left` that is cheaper to count.
    """
    hot_groups = find_hot_groups(left if sizes_from is None else sizes_from, keys)
    if hot_groups is None:
        return left.join(right, list(keys), how)
    num_salts = (
        F.when(hot_groups.is_hot, hot_groups.largest // hot_groups.rows_per_slice + 1)
        .otherwise(1)
        .cast("long")
    )
    salted = left.withColumn("_salt", F.pmod(F.xxhash64(*left.columns), num_salts))
    replicated = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def split_off_hot_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sizes_from: DataFrame,
    keep_duplicates: bool,
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into ordinary groups and groups that are hot in `sizes_from`, adding `SLICE_COLUMN` to the latter.

    Hot rows are materialized and then shuffled once, so later passes over them need neither a rescan of
    the full input nor another shuffle.
    """
    hot = find_hot_groups(sizes_from, keys)
    if hot is None:
        return df, None
    sliced = _with_slice(
        materialize(df.where(hot.is_hot)),
        keys,
        order,
        hot.rows_per_slice,
        keep_duplicates,
    )
    return df.where(~hot.is_hot), cache_in_scope(
        sliced.repartition(*keys, SLICE_COLUMN).sortWithinPartitions(
            *keys, SLICE_COLUMN, *order
        )
    )


def _with_slice(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    rows_per_slice: int,
    keep_duplicates: bool,
) -> DataFrame:
    """Add `SLICE_COLUMN`, a slice ID that is non-decreasing in each group's sort order.

    The ID depends only on the row's values, so a recomputed task assigns every row to the same slice.
    A row with enough duplicates to fill whole slices is spread over several if `keep_duplicates`
    is set, and is otherwise deduplicated before the shuffle.
    """
    sort_key = _sort_key(df, keys, order)
    sort_keys_df = df.select(sort_key.alias("position"))
    sort_key_type = sort_keys_df.schema["position"].dataType.simpleString()

    def to_array(values: list[dict]) -> Column:
        return F.from_json(F.lit(json.dumps(values)), f"array<{sort_key_type}>")

    bounds = _sample_boundaries(sort_keys_df, rows_per_slice)
    slice_index = count_at_or_below(to_array(bounds), len(bounds), sort_key)
    sliced = df.withColumn(SLICE_COLUMN, slice_index.cast("long") * _SLICE_SPACING)

    repeated_bounds = [
        bound for bound, next_bound in pairwise(bounds) if bound == next_bound
    ]
    if not repeated_bounds:
        return sliced
    repeated = to_array(repeated_bounds)
    is_skewed = F.get(
        repeated, count_at_or_below(repeated, len(repeated_bounds), sort_key) - 1
    ).eqNullSafe(sort_key)
    skewed = sliced.where(is_skewed)
    rebalanced = (
        _distribute_duplicates(skewed, rows_per_slice)
        if keep_duplicates
        else materialize(skewed.distinct())
    )
    return sliced.where(~is_skewed).unionByName(rebalanced)


def _sort_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Column:
    """Build a struct that preserves row order within a group and round-trips through JSON."""
    dtypes = dict(df.dtypes)
    fields = (
        F.unix_micros(name).alias(name) if dtypes[name] == "timestamp" else name
        for name in order
    )
    return F.struct(F.xxhash64(*keys).alias("_group"), *fields)


def _sample_boundaries(sort_keys_df: DataFrame, rows_per_slice: int) -> list[dict]:
    """Return sorted slice boundaries, sampled about `rows_per_slice` rows apart."""
    stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
    sample = sort_keys_df.sample(stride / rows_per_slice, seed=0)
    bounds = F.filter(
        F.sort_array(F.collect_list("position")),
        lambda _, index: index % stride == stride - 1,
    )
    return json.loads(sample.agg(F.to_json(bounds)).first()[0])


def count_at_or_below(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements of `sorted_array` that are at most `value`, using binary search."""
    steps = F.lit([1 << bit for bit in reversed(range(max(1, length.bit_length())))])

    def search(target: Column) -> Column:
        def advance(count: Column, step: Column) -> Column:
            return F.when(
                F.get(sorted_array, count + step - 1) <= target, count + step
            ).otherwise(count)

        return F.aggregate(steps, F.lit(0), advance)

    return let(value, search)


def _distribute_duplicates(duplicates: DataFrame, rows_per_slice: int) -> DataFrame:
    """Collapse duplicates to counts map-side, then expand them into dedicated slices just below their boundary."""
    chunks = (
        materialize(
            duplicates.groupBy(*duplicates.columns).agg(F.count("*").alias("_copies"))
        )
        .withColumn(
            "_part",
            F.explode(F.expr(f"sequence(0, (_copies - 1) div {rows_per_slice})")),
        )
        .withColumn(
            "_copies",
            F.expr(f"least({rows_per_slice}, _copies - _part * {rows_per_slice})"),
        )
        .withColumn(SLICE_COLUMN, F.col(SLICE_COLUMN) - 1 - F.col("_part"))
    )
    # An explicit partition count stops Spark from coalescing these few rows into one task before the explode.
    # Explode in two steps to avoid building an array as long as a slice.
    return (
        chunks.repartition(shuffle_partitions(duplicates.sparkSession), SLICE_COLUMN)
        .withColumn("_restored", F.explode(F.expr("sequence(0L, _copies - 1, 4096L)")))
        .withColumn(
            "_copy", F.explode(F.expr("sequence(1L, least(4096, _copies - _restored))"))
        )
        .select(*duplicates.columns)
    )
