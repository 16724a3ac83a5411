"""Semi joins, anti joins and deduplication that use a Bloom filter to minimize shuffling.

The filter is broadcast as a table of bounded size and rules out most non-matching rows map-side. The remaining
candidates go through the exact join, so a saturated filter affects performance but never correctness.
All inputs are scanned several times and should be cheap to re-read.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.algorithms.slicing import get_rows_per_task
from tripwright.storage import materialize

# Each row of the Bloom filter is a block of 64-bit words. A key sets three bits in one word.
_WORDS_PER_BLOCK, _KEYS_PER_BLOCK = 16, 64
_WORD_INDEX_SQL = f"int(shiftrightunsigned(_hash, 18) % {_WORDS_PER_BLOCK})"
_BIT_MASK_SQL = f"({' | '.join(f'shiftleft(1L, int(shiftrightunsigned(_hash, {shift}) & 63))' for shift in (0, 6, 12))})"


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join keys occur in `other`. Key types must match on both sides."""
    candidates, _ = _split(df, keys, _hash_keys(other, keys))
    return candidates.join(other.select(*keys), list(keys), "semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join keys do not occur in `other`. Key types must match on both sides."""
    candidates, unmatched = _split(df, keys, _hash_keys(other, keys))
    return unmatched.unionByName(
        candidates.join(other.select(*keys), list(keys), "anti")
    )


def first_per_key(
    df: DataFrame, key: str, order_by: str, columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by `key`, returning `columns` of the row with the lowest `order_by`, which must be non-null."""
    duplicate_hashes = materialize(
        _hash_keys(df, [key])
        .groupBy("_hash")
        .count()
        .where("count > 1")
        .select("_hash")
    )
    candidates, unique_rows = _split(df, [key], duplicate_hashes)
    first_rows = candidates.groupBy(key).agg(
        F.min_by(F.struct(*columns), order_by).alias("_first")
    )
    return unique_rows.select(*columns).union(first_rows.select("_first.*"))


def _hash_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(F.xxhash64(*keys).alias("_hash"))


def _split(
    df: DataFrame, keys: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches using a Bloom filter built from `hashes`."""
    num_blocks = min(
        hashes.count() // _KEYS_PER_BLOCK + 1, get_rows_per_task(df.sparkSession)
    )
    block_index = F.expr(f"shiftrightunsigned(_hash, 32) % {num_blocks}")
    words = (
        F.expr(f"bit_or(if({_WORD_INDEX_SQL} = {i}, {_BIT_MASK_SQL}, 0L))")
        for i in range(_WORDS_PER_BLOCK)
    )
    bloom_filter = materialize(
        hashes.groupBy(block_index.alias("_block")).agg(F.array(*words).alias("_words"))
    )

    hashed = df.withColumn("_hash", F.xxhash64(*keys)).withColumn("_block", block_index)
    probed = hashed.join(F.broadcast(bloom_filter), "_block", "left")
    is_candidate = F.expr(
        f"(_words[{_WORD_INDEX_SQL}] & {_BIT_MASK_SQL}) <=> {_BIT_MASK_SQL}"
    )
    return probed.where(is_candidate).select(*df.columns), probed.where(
        ~is_candidate
    ).select(*df.columns)
