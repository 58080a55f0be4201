"""Exact distinct counts of ids using bitmaps of 64-bit words.

Group by ``bitmap_word_index(id)``, aggregate with ``count_distinct_in_word(id)``, then sum the per-word counts.
Unlike ``count_distinct``, this shuffles a run of adjacent ids as a single row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    lit,
    shiftright,
    zeroifnull,
)


def bitmap_word_index(id_col: Column) -> Column:
    """Return the index of the 64-bit word that holds the id's bit."""
    return shiftright(id_col, 6)


def count_distinct_in_word(id_col: Column) -> Column:
    """Return an aggregate that counts distinct non-null ids among rows with the same word index."""
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), id_col.bitwiseAND(63).cast("int")
    )
    return zeroifnull(bit_count(bit_or(bit_mask)))
