"""Exact Jaccard similarity joins by prefix filtering (Bayardo et al. 2007; Xiao et al. 2008).

When each set's items are sorted by ascending frequency, two similar sets must share an item in their
prefixes. Only the prefixes are joined, which avoids generating candidate pairs from very common items.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.algorithms.components import connected_components
from tripwright.algorithms.slicing import salted_join
from tripwright.storage import materialize

# Avoid an all-pairs comparison once this many sets share a prefix item.
HOT_ITEM_THRESHOLD = 500


def collect_sets(df: DataFrame, *keys: str) -> DataFrame:
    """Each owner's distinct values of `item` as the array `items`, with a `set_id` that equal sets share."""
    distinct_items = df.select(*keys, "item").distinct()
    sets = distinct_items.groupBy(*keys).agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    return sets.withColumn("set_id", F.sha2(F.to_json("items"), 256))


def similar_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs (`a`, `b`) of distinct set IDs that meet `threshold`, with `shared` and `similarity`."""
    sets = _deduplicate_sets(sets)
    return _verify_candidates(
        _find_candidate_pairs(_explode_prefixes(sets, threshold), threshold),
        sets,
        threshold,
    )


def similarity_groups(
    sets: DataFrame, threshold: Fraction, crowded: int = HOT_ITEM_THRESHOLD
) -> DataFrame:
    """Return each `set_id` with its `group`, the connected component it belongs to in the graph of similar pairs.

    When many sets are similar, most of their pairs are redundant. If at least `crowded` sets share a prefix item,
    each set is first compared with one pivot set per prefix item, and the exact join then only pairs sets that
    are still in different groups.
    """
    sets = _deduplicate_sets(sets)
    prefixes = _explode_prefixes(sets, threshold)
    groups = sets.selectExpr("set_id", "set_id AS group")
    if prefixes.groupBy("item").count().where(F.col("count") >= crowded).isEmpty():
        return _merged(
            groups,
            _verify_candidates(
                _find_candidate_pairs(prefixes, threshold), sets, threshold
            ),
        )

    pivots = materialize(
        prefixes.groupBy("item").agg(
            F.min_by("set_id", F.xxhash64("set_id", "item")).alias("b")
        )
    )
    groups = materialize(
        _merged(
            groups,
            _verify_candidates(
                _rename_for_join_side(prefixes, "a").join(pivots, "item"),
                sets,
                threshold,
            ),
        )
    )

    labeled_prefixes = materialize(prefixes.join(groups, "set_id"))
    item_groups = labeled_prefixes.selectExpr("item", "group AS group_b").distinct()
    candidates = (
        _rename_for_join_side(labeled_prefixes, "a")
        .join(item_groups, "item")
        .where("group_a != group_b")
        .join(_rename_for_join_side(labeled_prefixes, "b"), ["item", "group_b"])
        .where(_positional_filter_sql(threshold))
    )
    edges = _verify_candidates(candidates, sets, threshold, "group_a", "group_b")
    return _merged(groups, edges.selectExpr("group_a AS a", "group_b AS b").distinct())


def _deduplicate_sets(sets: DataFrame) -> DataFrame:
    return materialize(sets.select("set_id", "items").dropDuplicates(["set_id"]))


def _explode_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per set and prefix `item`, with the set's `size` and the item's zero-based position `place`."""
    set_items = sets.select("set_id", F.explode("items").alias("item"))
    items_by_frequency = F.sort_array(F.collect_list(F.struct("count", "item")))["item"]
    item_counts = materialize(set_items.groupBy("item").count())
    sorted_sets = (
        set_items.join(item_counts, "item")
        .groupBy("set_id")
        .agg(items_by_frequency.alias("items"))
    )
    max_unshared = f"size(items) * {threshold.denominator - threshold.numerator}L div {threshold.denominator}"
    prefix_expr = (
        f"posexplode(slice(items, 1, int({max_unshared}) + 1)) AS (place, item)"
    )
    return materialize(
        sorted_sets.selectExpr("set_id", "bigint(size(items)) AS size", prefix_expr)
    )


def _find_candidate_pairs(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    return salted_join(
        _rename_for_join_side(prefixes, "a"),
        _rename_for_join_side(prefixes, "b"),
        ["item"],
    ).where(_positional_filter_sql(threshold))


def _rename_for_join_side(prefixes: DataFrame, side: str) -> DataFrame:
    column_mapping = {name: f"{name}_{side}" for name in ("size", "place", "group")}
    return prefixes.withColumnsRenamed({"set_id": side, **column_mapping})


def _positional_filter_sql(threshold: Fraction) -> str:
    """Return a predicate for pairs with `a < b` that can still meet `threshold` if this is their first shared item."""
    numerator, denominator = threshold.as_integer_ratio()
    return f"a < b AND least(size_a - place_a, size_b - place_b) * {numerator + denominator} >= (size_a + size_b) * {numerator}"


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction, *extra_columns: str
) -> DataFrame:
    numerator, denominator = threshold.as_integer_ratio()
    return (
        candidates.select("a", "b", *extra_columns)
        .distinct()
        .join(sets.toDF("a", "items_a"), "a")
        .join(sets.toDF("b", "items_b"), "b")
        .withColumn("shared", F.expr("bigint(size(array_intersect(items_a, items_b)))"))
        .where(
            f"shared * {numerator + denominator} >= (size(items_a) + size(items_b)) * {numerator}L"
        )
        .selectExpr(
            "a",
            "b",
            *extra_columns,
            "shared",
            "shared / (size(items_a) + size(items_b) - shared) AS similarity",
        )
    )


def _merged(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the groups connected by the edges (`a`, `b`)."""
    components = connected_components(edges).withColumnRenamed("node", "group")
    return groups.join(components, "group", "left").selectExpr(
        "set_id", "coalesce(component, group) AS group"
    )
