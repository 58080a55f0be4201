"""Trimming and line splitting that handle all Unicode whitespace. Spark's ``trim`` only removes spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    nullif,
    regexp_replace,
    substring,
    trim,
    when,
)

# The code points with the Unicode White_Space property.
_WHITE_SPACE_POINTS = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_POINTS))
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Java regex fragments.
SPACE = r"\p{IsWhite_Space}"
# Vertical whitespace (LF, VT, FF, CR, NEL, U+2028, U+2029), or a file, group or record separator. CRLF is one break.
_LINE_END = r"[\v\x1c-\x1e]"
LINE_BREAK = rf"{_LINE_END}(?:(?<=\r)\n)?"
IN_LINE = r"[^\v\x1c-\x1e]"
# Zero or more lines that are empty after ``clean_line``, including their line breaks.
BLANK_LINES = (
    rf"(?:{BYTE_ORDER_MARK}*+[{SPACE}&&\V]*+{BYTE_ORDER_MARK}*+(?:{_LINE_END}|\z))*+"
)


def _has_visible_ascii_ends(text: Column) -> Column:
    """Check whether the first and last bytes are visible ASCII. Much cheaper than trimming by a character set."""
    return text.between("!", "~") & substring(text.cast("binary"), -1, 1).between(
        b"!", b"~"
    )


def strip_to_null(text: Column) -> Column:
    """Strip leading and trailing whitespace, returning null if the result is empty."""
    stripped = nullif(btrim(text, lit(WHITE_SPACE)), lit(""))
    return when(_has_visible_ascii_ends(text), text).otherwise(stripped)


def squeeze(text: Column) -> Column:
    """Collapse each run of whitespace into a single space."""
    return regexp_replace(text, f"{SPACE}+", " ")


def label(text: Column) -> Column:
    """Normalise a catalogue label for grouping by trimming spaces and lowercasing it."""
    return lower(trim(text))


def clean_line(line: Column) -> Column:
    """Strip byte order marks from both ends of a line, then strip trailing whitespace."""
    cleaned = regexp_replace(
        btrim(line, lit(BYTE_ORDER_MARK)), rf"(?<!{SPACE}){SPACE}++\z", ""
    )
    return when(_has_visible_ascii_ends(line), line).otherwise(cleaned)
