"""Column expressions shared by the corpus operators, including word tokenization and row-level join keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    isnull,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_KEY = ["id_key", "text_key"]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD so that Python can decode it."""
    return make_valid_utf8(text_or_empty())


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def row_key() -> list[Column]:
    """Return two non-null key columns that identify a row by its id and text."""
    return [
        zeroifnull("doc_id").cast("bigint").alias("id_key"),
        xxhash64(isnull("doc_id"), text_or_empty()).alias("text_key"),
    ]


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random value in the open interval (0, 1), stable across runs and retries."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / 2**52
