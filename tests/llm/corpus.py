"""Helpers for building small test corpora. All text, addresses and noise are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)
SYLLABLES = {
    "aa": ["ta", "ri", "mo", "len", "sa", "tor", "ne", "li", "ran", "os", "em", "di"],
    "bb": [
        "schü",
        "pf",
        "keit",
        "zu",
        "äch",
        "bö",
        "gw",
        "uck",
        "hu",
        "ße",
        "wik",
        "chu",
    ],
    "cc": ["да", "ко", "ми", "ру", "не", "ста", "ло", "вы", "же", "по", "ть", "ся"],
}
# Column names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id_key text_key content copies size draw rank bin label node digest row file rest document words lines kept score "
    "host path rule verdict ids leaf spans count step stratum fields prediction gram is_good target _metadata"
).split()


def prose(seed: int, length: int, language: str = "aa") -> str:
    """Generate ``length`` random words in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(length)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})


def to_arrow_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from ``(doc_id, text, lang, source)`` tuples. Missing trailing fields are null."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame with extra columns whose names conflict with those the operators use."""
    return add_conflicting_columns(spark.createDataFrame(to_arrow_table(rows)))


def create_labels_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return add_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id long, quality int")
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and blank text, duplicate rows and ids, and very long text."""
    duplicate_row = (9004, prose(9004, 70), "aa", "web")
    return [
        (9001, None, None, None),
        (9002, "", "aa", "web"),
        (9003, " \t\r\n\x0b\x0c ", None, "web"),
        duplicate_row,
        duplicate_row,
        (9004, prose(9005, 70), "aa", None),
        (None, prose(9006, 70), "aa", "web"),
        (None, prose(9007, 70), None, "books"),
        (-9008, "ünï\u00a0cödé \U0001f600 \x00 end", "aa", "books"),
        (9009, prose(9009, 40_000), "aa", "books"),
    ]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last, matching ``tests.rows.collect_sorted``."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
