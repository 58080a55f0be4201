"""Expressions that distinguish blocked HTTP responses from those that may contain data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, replace, substring, when

from obsmart.functions.text import SPACE

# Only tags within this many leading characters indicate HTML; later ones are treated as text inside a table.
HTML_TAG_SEARCH_LENGTH = 2000
PREVIEW_LENGTH = 200


def is_html(body: Column) -> Column:
    """Check whether the body is an HTML page, which sources return with status 200 when they block a client."""
    max_tag_offset = HTML_TAG_SEARCH_LENGTH - len("<html")
    has_html_tag = body.rlike(
        rf"(?is)\A{SPACE}*+(?:<!doctype|.{{0,{max_tag_offset}}}?<(?:html|head))"
    )
    return coalesce(body.contains("<") & has_html_tag, lit(False))


def block_reason(status: Column, body: Column) -> Column:
    """Classify a blocked attempt as ``no_response``, ``http_error`` or ``html``. Return null if not blocked."""
    return (
        when(status.isNull(), "no_response")
        .when(status.between(400, 599), "http_error")
        .when(is_html(body), "html")
    )


def preview(body: Column) -> Column:
    """Return a truncated, single-line preview of a response body for logging."""
    return replace(substring(body, 1, PREVIEW_LENGTH), lit("\n"), lit(" "))
