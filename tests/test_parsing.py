"""Test parsing raw responses into observations. All responses, including malformed ones, are synthetic."""

from obsmart.operators import attempts, parsing, payloads
from obsmart.schemas import PAYLOADS
from tests.rows import create_fetch_log_df, parse_date, create_df, collect_sorted

CSV_HEADER = "DATE,SERIES,VALUE\n"


def collect_observations(payloads_df):
    return collect_sorted(
        parsing.extract_observations(payloads_df),
        "payload_id",
        "series_id",
        "date_id",
        "value",
    )


def test_header_detection_tries_column_names_then_commas_then_first_line(spark):
    bodies = [
        "Checked, signed, sent\r\n\r\n\N{BYTE ORDER MARK}Date, Series, Value \r\n1,2,3\r\n",
        "Note\nPeriod,Code,Reading\n\n1,2,3\n4,5,6",
        "Try later\nSorry",
        " \n\N{BYTE ORDER MARK}\n",
    ]
    assert collect_sorted(
        payloads.extract_tables(create_fetch_log_df(spark, *bodies))
    ) == [
        (1, "names", 3, "Date, Series, Value", 1, "Date, Series, Value\n1,2,3"),
        (2, "commas", 2, "Period,Code,Reading", 2, "Period,Code,Reading\n1,2,3\n4,5,6"),
        (3, "first_line", 1, "Try later", 1, "Try later\nSorry"),
        (4, "empty", None, None, 0, None),
    ]


def test_header_detection_scans_first_200_non_blank_lines(spark):
    bodies = [
        "Note\n\n" * 199 + CSV_HEADER,
        "Note\n" * 200 + CSV_HEADER,
        "\n" * 300_000 + CSV_HEADER,
        "x " * 300_000,
    ]
    result = collect_sorted(
        payloads.extract_tables(create_fetch_log_df(spark, *bodies)),
        "payload_id",
        "found_by",
        "header_line_no",
    )
    assert result == [
        (1, "names", 399),
        (2, "first_line", 1),
        (3, "names", 300_001),
        (4, "first_line", 1),
    ]


def test_columns_resolve_by_exact_name_with_positional_fallback(spark):
    payloads_df = create_fetch_log_df(
        spark,
        "value,Series,DATE,VALUE\n1,0012,2 Jan 2024,9",
        "UPDATED,SERIES,VALUES\n3 Jan 2024,NA,2",
    )
    assert collect_observations(payloads_df) == [
        (1, "0012", parse_date("2024-01-02"), 1.0),
        (2, "NA", parse_date("2024-01-03"), 2.0),
    ]


def test_headerless_payload_loses_first_record_without_default_header(spark):
    payloads_df = create_fetch_log_df(
        spark, "1 Jan 2024,A,1\n2 Jan 2024,A,2", "VALUE,SERIES,DATE\n3,B,3 Jan 2024"
    )
    assert [value for *_, value in collect_observations(payloads_df)] == [2.0, 3.0]
    assert [
        value
        for *_, value in collect_observations(payloads.with_default_header(payloads_df))
    ] == [1.0, 2.0, 3.0]


def test_date_format_detection_prefers_default_format_then_first_parseable_date(spark):
    bodies = [
        CSV_HEADER + "1/2/2024,A,1\n" * 3 + "1 May 2024,,",
        CSV_HEADER
        + "soon,A,1\n31/2/2024,A,1\n2024-02-01,A,1\n1/2/2024,A,1\n1 May 2024,A,1,too long",
        CSV_HEADER + "soon,A,1",
        CSV_HEADER + "1  June\t2024,A,1\n1 JULY 2024,A,1",
    ]
    formats = collect_sorted(
        parsing.detect_date_formats(create_fetch_log_df(spark, *bodies)),
        "payload_id",
        "date_format",
        "records",
        "dated",
    )
    assert formats == [
        (1, "d MMM yyyy", 4, 1),
        (2, "yyyy-MM-dd", 4, 1),
        (3, None, 1, 0),
        (4, "d MMMM yyyy", 2, 2),
    ]


def test_every_data_line_is_parsed_or_rejected_with_reason(spark):
    expected_rejections = {
        "1 Jan 2024,A,1,": "too_many_fields",
        "never, ,x": "no_code",
        "never,A,x": "bad_date",
        "1 Jan 2024,A": "missing_value",
        "1 Jan 2024,A,..": "missing_value",
        '1 Jan 2024,A,"1,204.5"': "bad_value",
    }
    payloads_df = create_fetch_log_df(
        spark, CSV_HEADER + "\n".join([*expected_rejections, "1 Jan 2024, A ,5."])
    )
    assert (
        dict(collect_sorted(parsing.get_rejected_lines(payloads_df), "line", "reason"))
        == expected_rejections
    )
    assert collect_observations(payloads_df) == [
        (1, "A", parse_date("2024-01-01"), 5.0)
    ]


def test_first_accepted_attempt_is_selected_even_if_empty_or_late_arriving(spark):
    csv_body = CSV_HEADER + "1 Jan 2024,A,1"
    payloads_df = create_df(
        spark,
        PAYLOADS,
        [
            (1, 1, 2, 1, "2025-01-01", 200, csv_body),
            (2, 1, 1, 3, "2025-01-09", 200, ""),
            (3, 1, 1, 2, "2025-01-02", 200, "a,b"),
            (4, 1, 1, 1, "2025-01-03", 500, csv_body),
            (5, 2, 1, 1, "2025-01-03", None, None),
            (6, 2, 1, 2, "2025-01-01", 200, "<html>\n" + csv_body),
            (7, 3, 1, 1, "2025-01-01", 200, csv_body),
        ],
    )
    assert collect_sorted(
        attempts.resolve_requests(payloads_df, attempts_per_task=2)
    ) == [
        (1, 2, 1, 3, 2, "bad_shape", 1),
        (2, None, None, None, 2, "html", 0),
        (3, 7, 1, 1, 0, None, 0),
    ]
    assert collect_observations(
        attempts.drop_superseded_payloads(
            payloads_df, payloads.build_attempt_log(payloads_df)
        )
    ) == [(7, "A", parse_date("2024-01-01"), 1.0)]
