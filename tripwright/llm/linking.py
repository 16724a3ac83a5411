"""Near-duplicate clustering with locality-sensitive hashing (LSH), without enumerating all pairs in a bucket.

1. Exact duplicates are collapsed into one text.
2. Texts are bucketed by their sketches, and each is first verified against its bucket's pivot. This is linear in
   the bucket size and resolves every bucket whose members all belong to one duplicate class.
3. Other buckets, typically caused by a passage that unrelated texts share, may still contain undetected pairs.
   Their texts go through a prefix-filter join on their rarest elements (Xiao et al., 2008). It prunes only by
   bounds that all near duplicates satisfy, and every remaining candidate pair is verified.
4. The classes are the connected components of the verified pairs, so near duplicates that share a bucket always
   end up in the same class, regardless of bucket size or pivot.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwright.algorithms.components import connected_components
from tripwright.algorithms.slicing import salted_join
from tripwright.llm.corpus import whole_text
from tripwright.llm.kernels.ragged import Ragged
from tripwright.llm.kernels.words import Words
from tripwright.llm.keyed import KeyTable, find_shared_key_rows, size
from tripwright.llm.workers import kernel_udf
from tripwright.storage import materialize, scratch_path, scratch_scope

# A text's word hashes are replicated once per this many pairs, to spread a high-degree pivot across tasks.
_PAIRS_PER_COPY = 32
# Skip a pair for an element if it shares one of this many preceding elements. Other repeats are deduplicated later.
_LOOK_BACK = 32
# Prevents rounding errors from rejecting a similarity exactly at the threshold.
FLOAT_TOLERANCE = 1e-9


class OverlapFilter(NamedTuple):
    """An overlap bound: a text of `n` words shares at least `needed(n)` of its `elements` with each near duplicate."""

    elements: Callable[[Ragged], Ragged]
    needed: Callable[[Column], Column]


@dataclass(frozen=True)
class Similarity(ABC):
    """A similarity measure for near-duplicate detection. Its methods take texts as rows of word hashes."""

    threshold: float = 0.8
    shingle_words: int = 5

    @abstractmethod
    def bucket_keys(self, texts: Ragged) -> np.ndarray:
        """Return one row of 64-bit LSH keys per text. Texts must have words. Near duplicates likely share a key."""

    @abstractmethod
    def are_duplicates(self, a: np.ndarray, b: np.ndarray) -> bool:
        """Return whether two texts are near duplicates under the exact measure."""

    @abstractmethod
    def elements(self, texts: Ragged) -> Ragged:
        """Convert each text to a set of 64-bit values."""

    @abstractmethod
    def least_overlap(self, smaller: Column, larger: Column) -> Column:
        """Return the minimum overlap for sets of these sizes, which is at least `threshold` times the larger size.

        The bound must hold for every pair that `are_duplicates` accepts, or duplicates will be missed.
        """

    def sieve(self) -> OverlapFilter | None:
        """Return an optional extra overlap filter, for measures whose `elements` are often shared by chance."""
        return None


def duplicate_classes(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's `doc_id`, `class_id` (the lowest id in its class) and `class_size` (the class's row count).

    A text without words is grouped only with its exact duplicates, and null text is treated as empty. Null ids
    count toward the size but are never chosen as the class id: `class_id` is null only if no member has an id.
    """
    return (
        _build_class_table(docs, similarity)
        .attach(docs.select("doc_id", _text_id()), "left")
        .select(
            "doc_id",
            F.coalesce("class_id", "doc_id").alias("class_id"),
            F.coalesce("class_size", F.lit(1)).alias("class_size"),
        )
    )


def drop_duplicates(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Deduplicate `docs` to exactly one row per class of `duplicate_classes`, preserving all columns.

    The row with the lowest id is kept, with ties broken by row content.
    """
    joined = _build_class_table(docs, similarity).attach(
        docs.select(_text_id(), "doc_id", F.struct("*").alias("row")), "left"
    )
    is_singleton = F.isnull("leads")
    is_canonical = F.expr("leads AND doc_id <=> class_id")
    if docs.select("doc_id").groupBy("doc_id").count().where("count > 1").isEmpty():
        return joined.where(is_singleton | is_canonical).select("row.*")
    row_number = F.row_number().over(
        Window.partitionBy("text_id").orderBy(F.to_json("row"))
    )
    canonical_rows = (
        joined.where(is_canonical).withColumn("place", row_number).where("place = 1")
    )
    return (
        joined.where(is_singleton).select("row.*").union(canonical_rows.select("row.*"))
    )


def _text_id() -> Column:
    """Return the first 128 bits of the text's SHA-256 hash."""
    return F.unhex(F.substring(F.sha2(whole_text(), 256), 1, 32)).alias("text_id")


def _build_class_table(docs: DataFrame, similarity: Similarity) -> KeyTable:
    """Build the class lookup table for texts that have duplicates. All other scratch tables are deleted on exit."""
    path = scratch_path(docs.sparkSession, "classes")
    with scratch_scope(docs.sparkSession):
        aggregates = (
            F.min("doc_id").alias("first_id"),
            size(),
            F.any_value("buckets").alias("buckets"),
        )
        texts = materialize(
            _compute_sketches(docs, similarity).groupBy("text_id").agg(*aggregates)
        )
        return KeyTable(
            _assign_class_ids(texts, _find_text_components(docs, texts, similarity)),
            "text_id",
            path,
        )


def _compute_sketches(docs: DataFrame, similarity: Similarity) -> DataFrame:
    def sketch(texts: pa.Array) -> pa.Array:
        words = Words(texts).hashes()
        keys = similarity.bucket_keys(Ragged(words.values, np.unique(words.offsets)))
        return Ragged.of_lengths(
            keys.ravel().view(np.int64), (words.lengths > 0) * keys.shape[1]
        ).to_lists()

    return docs.select(
        "doc_id",
        _text_id(),
        kernel_udf(sketch, "array<bigint>")(whole_text()).alias("buckets"),
    )


def _find_text_components(
    docs: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the `text_id` and connected `component` of every text with a verified near duplicate."""
    members = materialize(
        find_shared_key_rows(
            texts.selectExpr("text_id", "explode(buckets) AS bucket"),
            "bucket",
            "text_id",
        )
    )
    pivot_pairs = _pair_with_pivots(members)
    words = _load_word_hashes(
        docs, texts.join(members.select("text_id").distinct(), "text_id")
    )

    def find_components(edges: DataFrame) -> DataFrame:
        return materialize(
            connected_components(edges).withColumnRenamed("node", "text_id")
        )

    components = find_components(
        _verify_pairs(
            pivot_pairs.selectExpr("text_id AS a", "pivot AS b"), words, similarity
        )
    )

    def with_component(df: DataFrame) -> DataFrame:
        return df.join(components, "text_id", "left").withColumn(
            "component", F.coalesce("component", "text_id")
        )

    unresolved = (
        find_shared_key_rows(
            materialize(with_component(pivot_pairs.drop("pivot"))),
            "bucket",
            "component",
        )
        .select("text_id")
        .distinct()
    )
    # A copy may share buckets only with other copies and never the original, so include all their buckets' pivots.
    endpoints = pivot_pairs.join(unresolved, "text_id").selectExpr(
        "explode(array(text_id, pivot)) AS text_id"
    )
    candidate_texts = with_component(endpoints.distinct())
    filtered_texts = _filter_by_overlap(
        candidate_texts.join(words, "text_id"), similarity.sieve()
    )
    new_edges = _verify_pairs(
        _find_candidate_pairs(filtered_texts, similarity), words, similarity
    )
    return (
        components
        if new_edges.isEmpty()
        else find_components(new_edges.union(components))
    )


def _pair_with_pivots(members: DataFrame) -> DataFrame:
    """Return `bucket`, `text_id` and the bucket's `pivot` for every non-pivot member.

    The pivot is the member with the largest total bucket size. Among edited copies this tends to be the original,
    which connects them all in one pass even if they are not similar enough to each other.
    """
    rank = F.struct(
        (-F.sum("size").over(Window.partitionBy("text_id"))).alias("company"), "text_id"
    )
    ranked = find_shared_key_rows(
        materialize(members.select("bucket", rank.alias("rank"))), "bucket", "rank"
    )
    non_pivots = ranked.where("rank != least")
    return materialize(
        non_pivots.selectExpr(
            "bucket", "rank.text_id AS text_id", "least.text_id AS pivot"
        )
    )


def _load_word_hashes(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the `text_id` and packed word hashes of each of `texts`, read from its lowest-id document."""

    def hash_words(contents: pa.Array) -> pa.Array:
        return Words(contents).hashes().to_binary()

    text_lookup = KeyTable(texts.select("text_id", "first_id", "size"), "text_id")
    first_docs = text_lookup.attach(docs.select("doc_id", _text_id(), "text")).where(
        "doc_id <=> first_id"
    )
    hashed = first_docs.select(
        "text_id", kernel_udf(hash_words, "binary")(whole_text()).alias("words")
    )
    return materialize(hashed.distinct())


def _verify_pairs(
    pairs: DataFrame, words: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the distinct pairs (`a`, `b`) that pass the exact similarity check."""
    pairs = joined = materialize(pairs.distinct())
    if pairs.isEmpty():
        return pairs
    for side, other in ("ab", "ba"):
        hot_keys = KeyTable(
            pairs.groupBy(side).agg(size()).where(F.col("size") > _PAIRS_PER_COPY), side
        )
        num_salts = F.ceil(F.coalesce("size", F.lit(1)) / _PAIRS_PER_COPY)
        replicated = hot_keys.attach(words.toDF(side, f"{side}_words"), "left")
        replicated = replicated.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), num_salts - 1))
        ).drop("size")
        salted = (
            hot_keys.attach(joined, "left")
            .withColumn("copy", F.pmod(F.xxhash64(other), num_salts))
            .drop("size")
        )
        joined = salted.join(replicated, [side, "copy"]).drop("copy")

    def verify(a: pa.Array, b: pa.Array) -> pa.Array:
        results = map(
            similarity.are_duplicates,
            Ragged.from_binary(a, np.uint32),
            Ragged.from_binary(b, np.uint32),
        )
        return pa.array(results, pa.bool_())

    return materialize(
        joined.where(kernel_udf(verify, "boolean")("a_words", "b_words")).select(
            "a", "b"
        )
    )


def _filter_by_overlap(
    texts: DataFrame, overlap_filter: OverlapFilter | None
) -> DataFrame:
    """Drop texts whose overlap with all other components combined is too small for any to contain a duplicate."""
    if overlap_filter is None:
        return texts
    texts = materialize(texts)
    overlaps = (
        _find_shared_elements(texts, overlap_filter.elements).groupBy("text_id").count()
    )
    min_overlap = overlap_filter.needed(
        F.length("words") / np.dtype(np.uint32).itemsize
    )
    return (
        texts.join(overlaps, "text_id", "left")
        .where(F.coalesce("count", F.lit(0)) >= min_overlap)
        .drop("count")
    )


def _find_candidate_pairs(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return cross-component candidate pairs, including all that share at least `least_overlap` elements.

    With all sets in the same global order, both sets must have enough elements remaining at their first common one.
    Texts in an element's largest component need no pairs among themselves, so they join only with other components.
    A pair that shares an earlier element was already emitted for that one, where both sets have more remaining.
    """
    prefixes = materialize(_select_prefixes(texts, similarity))
    by_component = prefixes.groupBy("element", "component").count()
    largest = F.max(F.struct("count", "component"))["component"].alias("largest")
    elements = by_component.groupBy("element").agg(
        F.sum("count").alias("size"), F.count("*").alias("parties"), largest
    )
    probes = KeyTable(elements.where("parties > 1"), "element").attach(prefixes)
    not_largest = F.col("component") != F.col("largest")
    indexed = probes.where(
        F.col("left") + FLOAT_TOLERANCE
        >= similarity.least_overlap(F.col("n"), F.col("n"))
    )

    def join_prefixes(smaller: DataFrame, larger: DataFrame) -> DataFrame:
        posting = F.struct("n", "text_id", "component", "left", "earlier")
        sides = larger.select("element", posting.alias("l")), smaller.select(
            "element", posting.alias("s")
        )
        return (
            salted_join(*sides, ["element"], sizes_from=prefixes)
            .where("s.component != l.component AND s < l")
            .where(
                F.least("s.left", "l.left") + FLOAT_TOLERANCE
                >= similarity.least_overlap(F.col("s.n"), F.col("l.n"))
            )
            .where("NOT arrays_overlap(s.earlier, l.earlier)")
            .selectExpr("s.text_id AS a", "l.text_id AS b")
        )

    return join_prefixes(indexed.where(not_largest), probes).union(
        join_prefixes(indexed.where(~not_largest), probes.where(not_largest))
    )


def _select_prefixes(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Select each text's rarest elements shared with another component; `left` counts elements from that one on."""
    slack = F.floor(
        F.size("shared") - similarity.threshold * F.col("n") + FLOAT_TOLERANCE
    )
    lookback_expr = f"slice(prefix, greatest(pos - {_LOOK_BACK}, 0) + 1, least(pos, {_LOOK_BACK})) AS earlier"
    return (
        _find_shared_elements(texts, similarity.elements)
        .groupBy("text_id", "component", "n")
        .agg(F.collect_list(F.struct("size", "element")).alias("shared"))
        .where(slack >= 0)
        .withColumn(
            "prefix",
            F.slice(F.sort_array("shared")["element"], 1, (slack + 1).cast("int")),
        )
        .withColumn("shared", F.size("shared"))
        .select("*", F.posexplode("prefix"))
        .selectExpr(
            "col AS element",
            "text_id",
            "component",
            "n",
            "shared - pos AS left",
            lookback_expr,
        )
    )


def _find_shared_elements(
    texts: DataFrame, extract_elements: Callable[[Ragged], Ragged]
) -> DataFrame:
    """Return a row for each `element` of a text that also occurs in another component.

    `n` is the text's element count, and `size` is the number of texts that contain the element.
    """

    def list_elements(words: pa.Array) -> pa.Array:
        sets = extract_elements(Ragged.from_binary(words, np.uint32))
        return Ragged(sets.values.view(np.int64), sets.offsets).to_lists()

    elements_col = kernel_udf(list_elements, "array<bigint>")("words").alias("elements")
    sets = materialize(texts.select("text_id", "component", elements_col)).withColumn(
        "n", F.size("elements")
    )
    entries = sets.selectExpr(
        "text_id", "component", "n", "explode(elements) AS element"
    )
    return find_shared_key_rows(entries, "element", "component")


def _assign_class_ids(texts: DataFrame, components: DataFrame) -> DataFrame:
    """Assign `class_id` and `class_size` to each text in a multi-row class; `leads` flags the canonical text."""
    members = materialize(
        texts.join(components, "text_id", "left")
        .where("size > 1 OR component IS NOT NULL")
        .selectExpr(
            "text_id",
            "first_id",
            "size AS copies",
            "coalesce(component, text_id) AS component",
        )
    )
    canonical = F.min(
        F.struct(F.isnull("first_id").alias("lacks_id"), "first_id", "text_id")
    ).alias("leader")
    classes = members.groupBy("component").agg(
        size(), F.sum("copies").alias("class_size"), canonical
    )
    return (
        KeyTable(classes, "component")
        .attach(members)
        .selectExpr(
            "text_id",
            "copies AS size",
            "leader.first_id AS class_id",
            "class_size",
            "leader.text_id = text_id AS leads",
        )
    )
