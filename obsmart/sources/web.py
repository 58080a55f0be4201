"""Fetch series from a publisher's web service, sending the requests from the executors."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, date_format, lit, replace, url_encode

from obsmart.functions.dates import REQUEST_FORMAT
from obsmart.operators.requests import HISTORY_START, OPEN_END

# Takes a URL and returns (status, body), or (None, None) if no response was received.
Transport = Callable[[str], tuple[int | None, str | None]]

TIMEOUT_SECONDS = 60


def web_transport(
    headers: Mapping[str, str] | None = None, timeout_seconds: float = TIMEOUT_SECONDS
) -> Transport:
    """Build an HTTP GET transport that follows redirects and returns failures as results instead of raising."""
    request_headers = {"Accept": "text/csv", **(headers or {})}

    def get(url: str) -> tuple[int | None, str | None]:
        try:
            try:
                response = urlopen(
                    Request(url, headers=request_headers), timeout=timeout_seconds
                )
            except HTTPError as http_error:
                response = http_error
            with response:
                charset = response.headers.get_content_charset() or "utf-8"
                return response.status or 200, response.read().decode(
                    charset, errors="replace"
                )
        except (OSError, LookupError, HTTPException):
            return None, None

    return get


def request_url(endpoint: str) -> Column:
    """Build the request URL from a template with ``{codes}``, ``{date_from}`` and ``{date_to}`` placeholders."""
    substitutions = {
        "{codes}": coalesce("series_codes", lit("")),
        "{date_from}": coalesce(
            "date_from", date_format(lit(HISTORY_START), REQUEST_FORMAT)
        ),
        "{date_to}": coalesce("date_to", lit(OPEN_END)),
    }
    url = lit(endpoint)
    for placeholder, value in substitutions.items():
        url = replace(url, lit(placeholder), url_encode(value))
    return url


def ask(
    requests: DataFrame,
    endpoint: str,
    transport: Transport,
    delay_seconds: float,
    connections: int,
) -> DataFrame:
    """Fetch one response per request: ``request_id``, ``received_at``, ``http_status`` and ``body``.

    At most ``connections`` tasks run concurrently, each sleeping before every request. Every evaluation resends
    the requests, so materialize the result before using it.
    """

    def fetch_responses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for request_id, url in batch.itertuples(index=False):
                time.sleep(delay_seconds)
                status, body = transport(url)
                yield pd.DataFrame(
                    [(request_id, pd.Timestamp.now("UTC"), status, body)]
                )

    urls_df = requests.select(
        "request_id", request_url(endpoint).alias("url")
    ).repartition(connections, "request_id")
    return urls_df.mapInPandas(
        fetch_responses,
        "request_id bigint, received_at timestamp, http_status int, body string",
    )
