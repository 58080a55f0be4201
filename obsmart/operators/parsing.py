"""Parse accepted payloads into typed observations, in a single stage with no shuffle.

Payload-level properties (column positions and date format) are inferred while each payload is still one row.
Its lines are then exploded, split and typed. Columns other than the HTTP status and body are passed through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    get,
    lit,
    posexplode_outer,
    size,
    transform,
    upper,
    when,
)

from obsmart.functions.dates import (
    DEFAULT_DATE_FORMAT,
    format_of,
    may_contain_date,
    parse_date_as,
)
from obsmart.functions.delimited import split_fields, unquote
from obsmart.functions.evaluation import chain, computed_once
from obsmart.functions.numbers import MISSING_MARKERS, fits_value, parse_number
from obsmart.functions.text import clean_line, squeeze, strip_to_null
from obsmart.operators.payloads import (
    COLUMN_NAMES,
    blocked_by,
    has_too_few_columns,
    with_header_and_lines,
)

TEXT_COLUMNS = ("date_text", "series_text", "value_text")


def _passthrough_columns(payloads: DataFrame) -> list[str]:
    return [name for name in payloads.columns if name not in ("http_status", "body")]


def _column_indexes(header_fields: Column) -> Column:
    """Return the date, code and value column indexes: by name if the header has all three, else the first three."""
    normalized_names = transform(
        transform(header_fields, unquote), lambda name: upper(strip_to_null(name))
    )
    return chain(
        normalized_names,
        lambda names: array(
            *[array_position(names, name).cast("int") - 1 for name in COLUMN_NAMES]
        ),
        lambda indexes: when(array_min(indexes) >= 0, indexes).otherwise(
            lit([0, 1, 2])
        ),
    )


def _infer_date_format() -> Column:
    """Return the default date format if any record matches it, else the format of the first parseable date.

    Only lines that could still change the result are split, which in most payloads is just the first line.
    """

    def get_date_field(fields: Column) -> Column:
        return when(size(fields) <= col("width"), get(fields, col("places")[0]))

    def update_format(acc: Column, line: Column) -> Column:
        should_parse = acc.isNull() | (
            (acc != DEFAULT_DATE_FORMAT) & may_contain_date(line, DEFAULT_DATE_FORMAT)
        )
        line_format = chain(
            clean_line(line),
            split_fields,
            get_date_field,
            unquote,
            strip_to_null,
            squeeze,
            format_of,
        )
        new_format = chain(
            line_format,
            lambda fmt: when(acc.isNull() | (fmt == DEFAULT_DATE_FORMAT), fmt),
        )
        return coalesce(when(should_parse, new_format), acc)

    return aggregate("raw_lines", lit(None).cast("string"), update_format)


def _explode_data_lines(payloads: DataFrame) -> DataFrame:
    """Explode accepted payloads to one row per data line, with the payload's ``width``, ``places`` and ``date_format``."""
    return (
        with_header_and_lines(payloads.filter(blocked_by().isNull()), col("body"))
        .withColumns(
            {
                "width": size("header_fields"),
                "places": _column_indexes(col("header_fields")),
            }
        )
        .withColumn("raw_lines", when(~has_too_few_columns(), col("raw_lines")))
        .withColumn("date_format", _infer_date_format())
        # Use an outer explode: otherwise Spark infers a filter on the lines and repeats header detection to apply it.
        .select("*", posexplode_outer("raw_lines").alias("offset", "line"))
        .withColumns(
            {
                "line_no": col("header_line_no") + col("offset") + 1,
                "line": clean_line(col("line")),
            }
        )
        .filter(col("line") != "")
    )


def _parse_lines(payloads: DataFrame) -> DataFrame:
    """Parse data lines into text and typed columns. Catalyst prunes any that are unused."""
    text_fields = {
        name: get("fields", col("places")[index])
        for index, name in enumerate(TEXT_COLUMNS)
    }
    return (
        _explode_data_lines(payloads)
        .withColumn("fields", split_fields(col("line")))
        .withColumns({"is_record": size("fields") <= col("width"), **text_fields})
        .withColumns({name: unquote(col(name)) for name in TEXT_COLUMNS})
        .withColumns({name: strip_to_null(col(name)) for name in TEXT_COLUMNS})
        .withColumns(
            {
                "date_id": parse_date_as(col("date_text"), col("date_format")),
                "value": parse_number(col("value_text")),
            }
        )
    )


def _select_records(payloads: DataFrame, *columns: str) -> DataFrame:
    lines = _parse_lines(payloads).select(
        *_passthrough_columns(payloads), "line_no", "is_record", *columns
    )
    return (
        computed_once(lines, "is_record", *columns)
        .filter("is_record")
        .drop("is_record")
    )


def parse_text_records(payloads: DataFrame) -> DataFrame:
    """Return the date, code and value of each record as text.

    Lines with more fields than the header are skipped; those with fewer are padded with nulls.
    """
    return _select_records(payloads, *TEXT_COLUMNS)


def extract_observations(payloads: DataFrame) -> DataFrame:
    """Return the records that have a series code, a valid date and a numeric value.

    Codes remain strings. ``release_date`` is null because payloads do not include it.
    """
    typed = _select_records(
        payloads, "series_text", "date_id", "value"
    ).withColumnRenamed("series_text", "series_id")
    complete = typed.dropna(subset=["series_id", "date_id", "value"])
    return complete.withColumn("release_date", lit(None).cast("date"))


def extract_storable_observations(payloads: DataFrame) -> DataFrame:
    """Return the observations whose value fits the warehouse's numeric type."""
    return extract_observations(payloads).filter(fits_value(col("value")))


def detect_date_formats(payloads: DataFrame) -> DataFrame:
    """Report the inferred date format and the number of dates it parsed, for each payload with records."""
    return (
        _select_records(payloads, "date_format", "date_id")
        .groupBy("payload_id", "date_format")
        .agg(
            count("*").alias("records"),
            count("date_id").alias("dated"),
            F.min("date_id").alias("first_date"),
            F.max("date_id").alias("last_date"),
        )
    )


def get_rejected_lines(payloads: DataFrame) -> DataFrame:
    """Return the data lines of accepted payloads that yield no observation, with the first applicable reason."""
    value_text = col("value_text")
    reason = (
        when(~col("is_record"), "too_many_fields")
        .when(col("series_text").isNull(), "no_code")
        .when(col("date_id").isNull(), "bad_date")
        .when(value_text.isNull() | value_text.isin(*MISSING_MARKERS), "missing_value")
        .when(col("value").isNull(), "bad_value")
    )
    lines = _parse_lines(payloads).select(
        "payload_id", "line_no", reason.alias("reason"), "line"
    )
    return computed_once(lines, "reason", "line").filter(col("reason").isNotNull())
