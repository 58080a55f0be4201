"""Locate the table in a raw response and validate that the response is usable.

All operations work on a single payload row, so no shuffle is needed. The header regex stops at the first match,
so a payload can be validated without splitting its table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    lit,
    regexp_extract,
    split,
    transform,
    when,
    zeroifnull,
)

from obsmart.functions.delimited import split_fields
from obsmart.functions.evaluation import computed_once
from obsmart.functions.responses import block_reason, preview
from obsmart.functions.text import BLANK_LINES, IN_LINE, LINE_BREAK, clean_line

# The source's column names, in the order assumed when a header uses different names.
COLUMN_NAMES = ("DATE", "SERIES", "VALUE")
# Maximum number of non-blank lines to search for a header.
HEADER_SEARCH_LINES = 200
ACCEPTED = "accepted"


def _name_lookahead(name: str) -> str:
    """Build a lookahead that matches ``name`` anywhere in the line, ignoring case and spaces between letters."""
    latin_chars = [chr(code_point) for code_point in range(0x180)]
    case_variants = [
        "".join(char for char in latin_chars if char.upper() == letter)
        for letter in name
    ]
    name_pattern = " *+".join(f"[{variants}]" for variants in case_variants)
    return f"(?={IN_LINE}*?{name_pattern})"


def _preamble_pattern(header: str) -> str:
    """Build a regex for the notes and blank lines before the first searched line whose start matches ``header``."""
    note_pattern = f"(?!{header}){IN_LINE}++{BLANK_LINES}"
    return (
        f"{BLANK_LINES}(?:{note_pattern}){{0,{HEADER_SEARCH_LINES - 1}}}+(?={header})"
    )


_UP_TO_COMMA = f"[{IN_LINE}&&[^,]]*+,"
# Header detection rules, in priority order.
_HEADER_RULES = {
    "names": f"(?={_UP_TO_COMMA})" + "".join(map(_name_lookahead, COLUMN_NAMES)),
    "commas": _UP_TO_COMMA * 2,
    "first_line": IN_LINE,
}
_PREAMBLE_AND_HEADER_PATTERN = (
    rf"\A(?:{'|'.join(map(_preamble_pattern, _HEADER_RULES.values()))}){IN_LINE}++"
)


def with_header_and_lines(payloads: DataFrame, text: Column) -> DataFrame:
    """Add ``header``, ``header_line_no``, ``header_fields`` and ``raw_lines`` columns extracted from ``text``.

    The header is the first line within ``HEADER_SEARCH_LINES`` that contains a comma and all three column names,
    falling back to the first with two commas, then to the first non-blank line. It is null if all lines are blank.
    Line numbers are 1-based and count blank lines. ``raw_lines`` holds the uncleaned lines after the header.
    """
    header = element_at("opening", -1)
    header_line_no = array_size("opening")
    return (
        payloads.withColumns(
            {
                "opening": split(
                    regexp_extract(text, _PREAMBLE_AND_HEADER_PATTERN, 0), LINE_BREAK
                ),
                "raw_lines": split(text, LINE_BREAK),
            }
        )
        .withColumns(
            {
                "header": when(header != "", clean_line(header)),
                "header_line_no": when(header != "", header_line_no),
                "raw_lines": F.slice(
                    "raw_lines", header_line_no + 1, array_size("raw_lines")
                ),
            }
        )
        .withColumn("header_fields", split_fields(col("header")))
        .drop("opening")
    )


def with_default_header(payloads: DataFrame) -> DataFrame:
    """Prepend the default header to each body that lacks the column names, for sources that send headerless data.

    Without this, the first record would be mistaken for a header with different column names and dropped.
    """
    body = col("body")
    is_headerless = blocked_by().isNull() & ~body.rlike(
        rf"\A{_preamble_pattern(_HEADER_RULES['names'])}"
    )
    body_with_header = concat(lit(",".join(COLUMN_NAMES) + "\n"), body)
    return payloads.withColumn(
        "body", when(is_headerless, body_with_header).otherwise(body)
    )


def extract_tables(payloads: DataFrame) -> DataFrame:
    """Extract each payload's table without notes or blank lines, and report how and where its header was found."""
    header = col("header")
    matched_rules = [
        when(header.rlike(rf"\A{rule}"), name) for name, rule in _HEADER_RULES.items()
    ]
    return (
        with_header_and_lines(payloads, col("body"))
        .withColumn("lines", array_remove(transform("raw_lines", clean_line), ""))
        .select(
            "payload_id",
            coalesce(*matched_rules, lit("empty")).alias("found_by"),
            "header_line_no",
            "header",
            zeroifnull(array_size("lines")).cast("bigint").alias("data_lines"),
            when(header.isNotNull(), concat_ws("\n", header, "lines")).alias(
                "table_text"
            ),
        )
    )


def blocked_by() -> Column:
    """Return the reason the payload was blocked, or null if it was not."""
    return block_reason(col("http_status"), col("body"))


def has_too_few_columns() -> Column:
    """Check whether the header from ``with_header_and_lines`` has too few fields for a date, a code and a value."""
    return array_size("header_fields") < len(COLUMN_NAMES)


def build_attempt_log(payloads: DataFrame) -> DataFrame:
    """Replace each payload's body with its ``outcome``, plus a ``preview`` for HTML responses.

    The outcome is ``no_response``, ``http_error``, ``html``, ``bad_shape`` or ``accepted``. An empty body is
    accepted because it is a valid "no data" response from the source.
    """
    reason, body = col("blocked_by"), col("body")
    classified = with_header_and_lines(
        payloads.withColumn("blocked_by", blocked_by()), when(reason.isNull(), body)
    ).select(
        *[name for name in payloads.columns if name != "body"],
        coalesce(reason, when(has_too_few_columns(), "bad_shape"), lit(ACCEPTED)).alias(
            "outcome"
        ),
        when(reason == "html", preview(body)).alias("preview"),
    )
    return computed_once(classified, "outcome")
