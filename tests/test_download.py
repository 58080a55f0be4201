"""Test request planning and downloads using a fake publisher and synthetic responses."""

from email.message import Message
from io import BytesIO
from urllib.error import HTTPError

import pytest

from obsmart.jobs.download import Publisher, download, record_outstanding
from obsmart.operators.payloads import build_attempt_log
from obsmart.operators.requests import plan_requests, get_lookback_starts
from obsmart.schemas import DIM_SERIES, FACTS, PAYLOADS, REQUESTS, WATCHLIST
from obsmart.sources import web
from obsmart.sources.tables import read_table
from tests.rows import parse_date, create_df, append_table_file, collect_sorted


def create_dim_series_df(spark, *series_ids):
    return create_df(
        spark, DIM_SERIES, [(series_id, "Name", "Office") for series_id in series_ids]
    )


def test_series_with_same_lookback_start_are_batched_together(spark):
    watchlist_df = create_df(
        spark,
        WATCHLIST,
        [("A",), (" A",), ("B",), ("B",), ("NEW",), ("OLD\t",), ("",), (None,), ("a",)],
    )
    fact_rows = [
        ("A", "2024-12-31"),
        ("B", "2023-06-30"),
        ("B", "2204-06-30"),
        ("OLD", "2001-01-31"),
        ("X", "2024-12-31"),
    ]
    starts_df = get_lookback_starts(
        create_df(spark, FACTS, fact_rows), 2, as_of=parse_date("2025-01-28")
    )
    dim_series_df = create_dim_series_df(spark, "A", "B", "NEW", "OLD", "X")
    assert collect_sorted(
        plan_requests(
            watchlist_df,
            dim_series_df,
            starts=starts_df,
            first_id=7,
            codes_per_request=2,
        )
    ) == [
        (7, "NEW,OLD", "01/Jan/1990", "now"),
        (8, "A,B", "01/Jan/2021", "now"),
        (11, "a", "01/Jan/1990", "now"),
    ]


def test_requests_cover_full_history_unless_date_range_is_given(spark):
    dim_series_df = create_dim_series_df(spark, "A")
    assert collect_sorted(plan_requests(dim_series_df, dim_series_df)) == [
        (1, "A", "01/Jan/1990", "now")
    ]
    date_range = parse_date("1985-03-05"), parse_date("2021-03-05")
    assert collect_sorted(plan_requests(dim_series_df, dim_series_df, *date_range)) == [
        (1, "A", "05/Mar/1985", "05/Mar/2021")
    ]
    with pytest.raises(ValueError, match="reversed"):
        plan_requests(dim_series_df, dim_series_df, *reversed(date_range))


def test_request_batches_span_range_partitions(spark):
    series_ids = [f"S{i:04d}" for i in range(1020)]
    dim_series_df = create_dim_series_df(spark, *reversed(series_ids))
    expected = [(i + 1, ",".join(series_ids[50 * i : 50 * i + 50])) for i in range(21)]
    assert (
        collect_sorted(
            plan_requests(dim_series_df, dim_series_df), "request_id", "series_codes"
        )
        == expected
    )


def test_outstanding_date_ranges_are_merged_split_and_recorded_as_new_requests(
    spark, tmp_path
):
    requests = [
        (1, "2025-01-02", "A, B", "01/Jan/2020", "31/Jan/2020"),
        (2, "2025-01-02", "A,B,A", "01/Feb/2020", "29/Feb/2020"),
        (3, "2025-01-02", "A,B", "10/Feb/2020", "10/Feb/2020"),
        (4, "2025-01-02 23:59:59", "C"),
        (5, "2025-01-02", "D", "02/Jan/2020", "01/Jan/2020"),
    ]
    append_table_file(tmp_path, REQUESTS, requests)
    append_table_file(
        tmp_path,
        PAYLOADS,
        [
            (1, 1, 1, 1, "2025-01-02", 503),
            (2, 3, 1, 1, "2025-01-02", 200, "DATE,SERIES,VALUE"),
        ],
    )
    record_outstanding(spark, str(tmp_path), str(tmp_path))
    new_requests_df = read_table(spark, str(tmp_path), REQUESTS).filter(
        "request_id > 5"
    )
    assert collect_sorted(new_requests_df, "series_codes", "date_from", "date_to") == [
        ("A,B", "01/Jan/2020", "09/Feb/2020"),
        ("A,B", "11/Feb/2020", "29/Feb/2020"),
        ("C", "01/Jan/1990", "02/Jan/2025"),
    ]


def test_urls_are_encoded_and_default_to_full_history(spark):
    requests_df = create_df(spark, REQUESTS, [(1, "2025-01-02", "A,B&C")])
    url = web.request_url(
        "https://data.example.invalid/csv?codes={codes}&from={date_from}&to={date_to}"
    )
    assert collect_sorted(requests_df.select(url)) == [
        (
            "https://data.example.invalid/csv?codes=A%2CB%26C&from=01%2FJan%2F1990&to=now",
        )
    ]


def test_download_retries_until_accepted_without_repeating_attempts(spark, tmp_path):
    csv_body = "DATE,SERIES,VALUE\n"
    responses = {
        "main/A": (200, csv_body),
        "main/B": (200, "<html>"),
        "spare/B": (200, csv_body),
        "main/C": (503, csv_body),
    }
    requests_df = create_df(
        spark,
        REQUESTS,
        [(n, "2025-01-02", series_id) for n, series_id in enumerate("ABC", 1)],
    )

    def run_download(*endpoints):
        publisher = Publisher(
            endpoints, 2, 0, 2, transport=lambda url: responses.get(url, (None, None))
        )
        return download(requests_df, publisher, str(tmp_path))

    assert run_download("main/{codes}") == 2
    assert run_download("main/{codes}", "spare/{codes}") == 1
    assert collect_sorted(
        build_attempt_log(read_table(spark, str(tmp_path), PAYLOADS)),
        "payload_id",
        "outcome",
    ) == [
        (111, "accepted"),
        (211, "html"),
        (212, "html"),
        (221, "accepted"),
        (311, "http_error"),
        (312, "http_error"),
        (321, "no_response"),
        (322, "no_response"),
    ]


def test_publisher_requires_an_endpoint():
    with pytest.raises(ValueError, match="endpoints"):
        Publisher([])


def test_transport_decodes_responses_and_reports_failures(tmp_path, monkeypatch):
    fetch = web.web_transport()
    assert fetch("data:text/csv;charset=latin-1,caf%E9") == (200, "caf\xe9")
    assert fetch((tmp_path / "absent").as_uri()) == (None, None)

    def raise_rate_limit_error(request, timeout):
        raise HTTPError(
            request.full_url, 429, "Too Many Requests", Message(), BytesIO(b"slow down")
        )

    monkeypatch.setattr(web, "urlopen", raise_rate_limit_error)
    assert fetch("https://data.example.invalid/csv") == (429, "slow down")
