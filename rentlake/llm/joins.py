"""Join a corpus to a smaller materialized table while shuffling as few corpus rows as possible."""

from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from rentlake.operators.sizing import MAX_BROADCAST_BYTES, fits_broadcast, get_limit
from rentlake.scratch import materialize

_FIELD_BYTES = 8
_HASH_ENTRY_BYTES = 16
_BITS_PER_KEY = 3
# With more keys per 64-bit word, the Bloom filter's false positive rate would reach about 50%.
_MAX_KEYS_PER_WORD = 32


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it fits within `spark.rentlake.maxBroadcastBytes`.

    A broadcast join avoids shuffling the document texts. Larger tables fall back to a shuffle join.
    """
    return F.broadcast(df) if _is_broadcastable(df) else df


def bloom_filter_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: Literal["inner", "left", "left_semi", "left_anti"] = "inner",
) -> DataFrame:
    """Join `df` on an integer `key` to a materialized `lookup` table that matches only some of its rows.

    A small table is broadcast. For a larger one, a Bloom filter is broadcast within the same size limit, and only
    rows that pass it are shuffled. 'left' and 'left_anti' then scan `df` again for the rejected rows. A table with
    too many keys for the filter falls back to a full shuffle join. All strategies return the same exact result.
    """

    def join(left: DataFrame, right: DataFrame) -> DataFrame:
        # Semi and anti joins should only filter rows, but joining by name would move the key column to the front.
        return left.join(
            right,
            left[key] == right[key] if how in ("left_semi", "left_anti") else key,
            how,
        )

    if _is_broadcastable(lookup):
        return join(df, F.broadcast(lookup))
    n_words = get_limit(lookup, MAX_BROADCAST_BYTES) // _entry_bytes(2)
    if not 0 < lookup.count() <= n_words * _MAX_KEYS_PER_WORD:
        return join(df, lookup)

    word_index, mask = _bloom_word_and_mask(lookup[key], n_words)
    bloom_filter = F.broadcast(
        materialize(
            lookup.groupBy(word_index.alias("word")).agg(F.bit_or(mask).alias("bits"))
        )
    )
    word_index, mask = _bloom_word_and_mask(df[key], n_words)
    might_contain = (bloom_filter["word"] == word_index) & (
        bloom_filter["bits"].bitwiseAND(mask) == mask
    )
    joined = join(df.join(bloom_filter, might_contain, "left_semi"), lookup)
    if how in ("inner", "left_semi"):
        return joined
    rejected = df.join(bloom_filter, might_contain, "left_anti")
    return (
        joined.union(rejected)
        if how == "left_anti"
        else joined.unionByName(rejected, allowMissingColumns=True)
    )


def _is_broadcastable(df: DataFrame) -> bool:
    """Check whether a table fits the broadcast limit. An all-numeric table needs only a row count."""
    if not all(isinstance(field.dataType, NumericType) for field in df.schema):
        return fits_broadcast(df)
    return df.count() * _entry_bytes(len(df.columns)) <= get_limit(
        df, MAX_BROADCAST_BYTES
    )


def _entry_bytes(n_fields: int) -> int:
    return _HASH_ENTRY_BYTES + _FIELD_BYTES * n_fields


def _bloom_word_and_mask(key: Column, n_words: int) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and bit mask. All its bits share one word, so probing is a hash join."""
    long_key = key.cast("bigint")
    one = F.lit(1).cast("bigint")
    positions = (
        F.pmod(F.xxhash64(long_key, F.lit(seed)), F.lit(64)).cast("int")
        for seed in range(_BITS_PER_KEY)
    )
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (F.call_function("shiftleft", one, pos) for pos in positions),
    )
    return F.pmod(F.xxhash64(long_key), F.lit(n_words)), mask
