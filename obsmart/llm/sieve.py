"""Join wide rows to a set of keys without shuffling the rows that cannot match.

The join keys are hashed into a fixed-size Bloom filter, which is broadcast as a table of 64-bit words. Only rows that
pass the filter take part in the exact join. Beyond a few tens of millions of keys the false positive rate grows until
the join degrades to a plain shuffle; the result is the same at any size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum number of rows in the broadcast table.
FILTER_WORDS = 2**20
_BIT_SHIFTS = (40, 46, 52)


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match one of the keys and rows that definitely do not."""
    key_hash = xxhash64(*on)
    word_index = pmod(key_hash, FILTER_WORDS)
    one = lit(1).cast("bigint")
    bit_positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in _BIT_SHIFTS
    ]
    mask = reduce(
        lambda acc, pos: acc.bitwiseOR(call_function("shiftleft", one, pos)),
        bit_positions,
        lit(0),
    )
    bloom_filter = broadcast(
        keys.groupBy(word_index.alias("sieve_word")).agg(
            bit_or(mask).alias("sieve_bits")
        )
    )
    might_match = (word_index == col("sieve_word")) & (
        mask.bitwiseAND(col("sieve_bits")) == mask
    )
    return df.join(bloom_filter, might_match, "left_semi"), df.join(
        bloom_filter, might_match, "left_anti"
    )


def bloom_filtered_join(
    df: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an ``inner``, ``left_semi``, ``left`` or ``left_anti`` join to a materialized table with matching key types."""
    candidates, unmatched = split_by_bloom_filter(df, other, on)
    joined = candidates.join(other, list(on), how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )
