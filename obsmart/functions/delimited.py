"""Parsing of CSV lines with any number of fields. ``from_csv`` needs a fixed schema and drops extra fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

# Possessive quantifiers prevent backtracking and stack overflows on long fields.
_QUOTED_CONTENT = '[^"]*+(?:""[^"]*+)*+'
_FIELD_AND_COMMA = f'("{_QUOTED_CONTENT}"[^,]*+|[^,]*+),'


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Commas inside double-quoted fields are not delimiters."""
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_FIELD_AND_COMMA), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. An unclosed quote is kept as text."""
    unquoted = regexp_replace(field, f'^"({_QUOTED_CONTENT})"', "$1")
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)
