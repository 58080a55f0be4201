"""Check report schemas and rows against hand-calculated results, including boundary cases. All input is synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.types import StructType

from obsmart.plans.index import PLANS
from obsmart.schemas import Table
from tests.comparison import assert_same_rows
from tests.rows import create_arrow_table, write_data_folder

VALUE, CHANGE = "decimal(18,6)", "decimal(19,6)"
KEY_SCHEMA = "series_id string, date_id date"
BASE_SERIES_ID = "RTM0BASE"
CSV_HEADER = "DATE,SERIES,VALUE\n"
TABLES = {
    "series": "dim_series",
    "dates": "dim_date",
    "facts": "fact_observation",
    "entries": "series_metadata",
    "watchlist": "watchlist",
    "requests": "fetch_requests",
    "payloads": "fetch_payloads",
    "staged": "staged_observations",
}


@pytest.fixture
def expect(spark, tmp_path_factory):
    """Return a function that runs a report on the given tables and checks its schema and rows."""

    def assert_report(
        report_name: str,
        schema_ddl: str,
        expected_rows: list[tuple],
        **tables: list[tuple],
    ) -> None:
        data_dir = write_data_folder(
            tmp_path_factory.mktemp("example"),
            {TABLES[alias]: tables[alias] for alias in tables},
        )
        result_df = PLANS[report_name](spark, data_dir)
        schema = StructType.fromDDL(schema_ddl)
        assert result_df.dtypes == [
            (field.name, field.dataType.simpleString()) for field in schema
        ]
        assert_same_rows(
            result_df.toArrow(),
            create_arrow_table(Table(report_name, schema), expected_rows),
        )

    return assert_report


def make_series_row(
    series_id: str,
    frequency: str | None = "monthly",
    source: str = "Bank",
    unit: str = "percent",
) -> tuple:
    return series_id, "Name", source, unit, frequency


def make_fact_rows(series_id: str, values_by_date: dict[str, object]) -> list[tuple]:
    return [(series_id, date_id, value) for date_id, value in values_by_date.items()]


def test_rollups_average_observations_not_period_means(expect):
    facts = make_fact_rows(
        "A", {"2024-01-10": 6, "2024-01-20": 0, "2024-04-01": 9, "2024-04-02": None}
    )
    expect(
        "calendar_rollup",
        "series_id string, grain string, period_start date, observations bigint, mean_value double, "
        f"min_value {VALUE}, max_value {VALUE}, last_value {VALUE}",
        [
            *(
                ("A", grain, "2024-01-01", 2, 3.0, 0, 6, 0)
                for grain in ("month", "quarter")
            ),
            *(
                ("A", grain, "2024-04-01", 1, 9.0, 9, 9, 9)
                for grain in ("month", "quarter")
            ),
            ("A", "year", "2024-01-01", 3, 5.0, 0, 9, 9),
            ("A", "all", None, 3, 5.0, 0, 9, 9),
        ],
        facts=facts,
    )
    months_ddl = ", ".join(f"m{month:02d} {VALUE}" for month in range(1, 13))
    expect(
        "yearly_wide_export",
        f"series_id string, year int, series_name string, unit string, {months_ddl}",
        [("A", 2024, "Name", "percent", 0, None, None, 9)],
        series=[make_series_row("A")],
        facts=[*facts, ("UNLISTED", "2024-01-10", 1)],
    )


def test_forward_filled_value_becomes_stale_on_day_121(expect):
    expect(
        "month_end_snapshots",
        f"series_id string, month_end date, observed_on date, value {VALUE}, is_stale boolean",
        [
            (
                series_id,
                f"2024-{month_end}",
                observed_on,
                1,
                (series_id, month_end) == ("A", "12-31"),
            )
            for series_id, observed_on in (("A", "2024-09-01"), ("B", "2024-09-02"))
            for month_end in ("09-30", "10-31", "11-30", "12-31")
        ],
        facts=[
            ("A", "2024-09-01", 1),
            ("A", "2024-10-01", None),
            ("B", "2024-09-02", 1),
            ("B", "2025-01-01", 2),
        ],
    )


def test_change_pct_uses_signed_denominator_and_is_null_for_zero_denominator(expect):
    facts = make_fact_rows(
        "A",
        {
            "2020-03-31": -4,
            "2021-03-31": 0,
            "2022-03-31": 5,
            "2023-03-31": None,
            "2024-03-31": 6,
        },
    )
    expect(
        "year_on_year_change",
        f"series_id string, month_start date, value {VALUE}, year_ago_value {VALUE}, "
        f"change_abs {CHANGE}, change_pct double",
        [
            ("A", "2020-03-01", -4),
            ("A", "2021-03-01", 0, -4, 4, -1.0),
            ("A", "2022-03-01", 5, 0, 5),
            ("A", "2024-03-01", 6),
        ],
        facts=facts,
    )
    expect(
        "change_history",
        f"{KEY_SCHEMA}, value {VALUE}, rn int, prev_date date, prev_value {VALUE}, change_abs {CHANGE}, change_pct double",
        [
            ("A", "2020-03-31", -4, 5),
            ("A", "2021-03-31", 0, 4, "2020-03-31", -4, 4, -1.0),
            ("A", "2022-03-31", 5, 3, "2021-03-31", 0, 5),
            ("A", "2023-03-31", None, 2, "2022-03-31", 5),
            ("A", "2024-03-31", 6, 1, "2023-03-31"),
        ],
        facts=facts,
    )


def test_rolling_year_window_looks_back_exactly_364_days(expect):
    expect(
        "rolling_year_stats",
        f"{KEY_SCHEMA}, observations bigint, mean_value double, min_value {VALUE}, max_value {VALUE}",
        [
            ("A", "2022-01-01", 1, 1.0, 1, 1),
            ("A", "2022-12-31", 2, 1.5, 1, 2),
            ("A", "2023-01-01", 2, 3.0, 2, 4),
            ("A", "2024-01-01", 0),
        ],
        facts=make_fact_rows(
            "A", {"2022-01-01": 1, "2022-12-31": 2, "2023-01-01": 4, "2024-01-01": None}
        ),
    )


def test_spreads_use_as_of_base_rate_and_rate_spells_skip_nulls(expect):
    series = [make_series_row("A"), make_series_row("INDEX", unit="index")]
    facts = [
        *make_fact_rows(BASE_SERIES_ID, {"2024-02-01": 2, "2024-03-01": None}),
        *make_fact_rows(
            "A",
            {
                "2024-01-31": 5,
                "2024-02-01": 5,
                "2024-02-02": None,
                "2024-03-01": 5,
                "2024-04-01": 1,
            },
        ),
        ("INDEX", "2024-02-01", 100),
    ]
    expect(
        "spread_to_base_rate",
        f"{KEY_SCHEMA}, value {VALUE}, base_date date, base_value {VALUE}, spread {CHANGE}",
        [
            ("A", "2024-01-31", 5),
            ("A", "2024-02-01", 5, "2024-02-01", 2, 3),
            ("A", "2024-03-01", 5, "2024-02-01", 2, 3),
            ("A", "2024-04-01", 1, "2024-02-01", 2, -1),
        ],
        series=series,
        facts=facts,
    )
    expect(
        "rate_spells",
        f"series_id string, first_date date, last_date date, observations bigint, value {VALUE}, step {CHANGE}",
        [
            ("A", "2024-01-31", "2024-03-01", 3, 5),
            ("A", "2024-04-01", "2024-04-01", 1, 1, -4),
        ],
        series=series,
        facts=facts,
    )


def test_base_rate_pass_through_is_50_percent_at_one_month_lag(expect):
    def make_monthly_rows(series_id, first_month, *values):
        return [
            (series_id, f"2024-{month:02d}-28", value)
            for month, value in enumerate(values, first_month)
        ]

    expect(
        "base_rate_pass_through",
        "series_id string, lag_months int, pairs bigint, slope double, correlation double",
        [("A", 1, 3, 0.5, 1.0), ("FLAT", 0, 3, 0.0)],
        series=[
            make_series_row(series_id) for series_id in (BASE_SERIES_ID, "A", "FLAT")
        ],
        facts=[
            *make_monthly_rows(BASE_SERIES_ID, 1, 0, 2, 2, 6),
            *make_monthly_rows("A", 2, 5, 6, 6, 8),
            *make_monthly_rows("FLAT", 1, 0.1, 0.2, 0.3, 0.4),
        ],
    )


def test_gaps_count_whole_periods(expect):
    dates_by_series = {
        "daily": ("2024-01-05", "2024-01-08", "2024-01-16"),
        " Weekly": ("2024-01-01", "2024-01-14", "2024-01-22"),
        "monthly": ("2024-01-01", "2024-02-29", "2024-05-01"),
        "quarterly": ("2024-01-01", "2024-06-30", "2024-10-01"),
        "annual": ("2020-01-01", "2021-12-31", "2025-01-01"),
        "irregular": ("2020-01-01", "2021-12-31", "2025-01-01"),
    }
    expect(
        "series_gaps",
        "series_id string, gap_after date, gap_before date, missing_periods int",
        [
            (series_id, *dates_by_series[series_id][1:], missing)
            for series_id, missing in zip(dates_by_series, (5, 1, 2, 1, 3))
        ],
        series=[make_series_row(frequency, frequency) for frequency in dates_by_series],
        facts=[
            *(
                (series_id, date_id, 1)
                for series_id in dates_by_series
                for date_id in dates_by_series[series_id]
            ),
            ("monthly", "2024-03-31", None),
        ],
    )


def test_median_lag_with_even_count_and_120_day_staleness_boundary(expect):
    series = [
        make_series_row("A"),
        make_series_row("B", " MONTHLY"),
        make_series_row("C", None),
        make_series_row("EMPTY"),
    ]
    facts = [
        ("A", "2024-09-01", 1, "2024-08-30", "2024-12-01"),
        ("A", "2024-09-30", None, "2024-10-03"),
        ("B", "2024-09-01", 1, "2024-09-05"),
        ("B", "2024-09-29", 1, "2024-10-29", "2024-11-01"),
        ("C", "2024-12-31", 1),
    ]
    expect(
        "release_lag_by_source",
        "source string, frequency string, observations bigint, released bigint, "
        "min_lag int, median_lag double, max_lag int",
        [("Bank", "monthly", 4, 4, -2, 3.5, 30), ("Bank", None, 1, 0)],
        series=series,
        facts=facts,
    )
    expect(
        "stale_series_by_source",
        "source string, frequency string, series bigint, ok bigint, too_old bigint, no_data bigint, "
        "oldest_latest_date date, last_fetched_at timestamp",
        [
            ("Bank", "monthly", 3, 1, 1, 1, "2024-09-29", "2024-12-01"),
            ("Bank", None, 1, 1, 0, 0, "2024-12-31"),
        ],
        series=series,
        facts=facts,
    )


def test_top_movers_returns_top_ten_by_change_magnitude_then_series_id(expect):
    value_pairs = {
        "FALL": (-1, 2),
        "ZERO": (0, 9),
        **{f"S{i}": (1, 2) for i in range(10)},
    }
    facts = [
        (series_id, *row)
        for series_id, pair in value_pairs.items()
        for row in zip(["2024-08-31", "2024-09-30"], pair)
    ]
    expect(
        "top_movers",
        "source string, place int, series_id string, series_name string, latest_date date, "
        f"latest_value {VALUE}, prev_value {VALUE}, change_pct double",
        [
            ("Bank", 1, "FALL", "Name", "2024-09-30", 2, -1, -3.0),
            *(
                ("Bank", i + 2, f"S{i}", "Name", "2024-09-30", 2, 1, 1.0)
                for i in range(9)
            ),
        ],
        series=[make_series_row(series_id) for series_id in (*value_pairs, "OLD")],
        facts=[*facts, *make_fact_rows("OLD", {"2024-08-31": 1, "2024-09-29": 99})],
    )


def test_watchlist_series_ids_match_exactly_and_requested_series_ids_are_trimmed(
    expect,
):
    facts = make_fact_rows("A", {"1989-12-31": 1, "1990-01-01": 2, "2030-01-01": None})
    expect(
        "latest_for_watchlist",
        f"team string, series_id string, found boolean, latest_date date, latest_value {VALUE}",
        [
            ("rates", "A", True, "2030-01-01"),
            (None, "A", True, "2030-01-01"),
            ("rates", " A", False),
        ],
        watchlist=[
            ("A", "rates"),
            ("A", "rates"),
            ("A", None),
            (" A", "rates"),
            (None, "rates"),
        ],
        series=[make_series_row("A")],
        facts=facts,
    )
    expect(
        "request_window_extract",
        f"request_id bigint, {KEY_SCHEMA}, value {VALUE}",
        [(1, *facts[1]), (1, *facts[2]), (2, *facts[0]), (2, *facts[1])],
        requests=[
            (1, "2025-01-02", " A,,A,a"),
            (2, "2025-01-02", "A", " 31/DEC/1989", "01/Jan/1990"),
            (3, "2025-01-02", "A", "30/Feb/1980", "now"),
            (4, "2025-01-02", "A", "01/Jan/1990", "31/Dec/1989"),
        ],
        facts=facts,
    )


def test_request_reports_cover_every_request(expect):
    requests = [(request_id, "2025-01-02", "A") for request_id in range(1, 6)]
    payloads = [
        (1, 1, 1, 1, "2025-01-02", 500),
        (
            2,
            1,
            1,
            2,
            "2025-01-02",
            200,
            CSV_HEADER + "31 Jan 2024,A,1\n31 Jan 2024,A,2\n29 Feb 2024,A,1e13",
        ),
        (3, 2, 1, 1, "2025-01-02", 200, CSV_HEADER + "31 Jan 2024,Z,1"),
        (4, 3, 1, 1, "2025-01-02", 200, CSV_HEADER),
        (5, 4, 1, 1, "2025-01-02", 200, "<html>"),
        (6, 9, 1, 1, "2025-01-02", 200, CSV_HEADER + "31 Jan 2024,A,1"),
    ]
    expect(
        "request_coverage",
        "request_id bigint, series_id string, status string, observations bigint, first_date date, last_date date",
        [
            (1, "A", "delivered", 3, "2024-01-31", "2024-02-29"),
            (2, "Z", "unasked", 1, "2024-01-31", "2024-01-31"),
            *((request_id, "A", "missing", 0) for request_id in range(2, 6)),
        ],
        requests=requests,
        payloads=payloads,
    )
    expect(
        "refresh_run_report",
        "request_id bigint, attempts bigint, payload_id bigint, status string, upserted bigint",
        [
            (1, 2, 2, "loaded", 2),
            (2, 1, 3, "rejected", 0),
            (3, 1, 4, "empty", 0),
            (4, 1, None, "fetch_failed", 0),
            (5, 0, None, "not_landed", 0),
        ],
        entries=[(1, 1, "nothing", *make_series_row("A"))],
        requests=requests,
        payloads=payloads,
    )
    expect(
        "retry_effectiveness",
        "endpoint_rank int, attempt int, attempts bigint, accepted bigint, requests_won bigint",
        [(1, 1, 5, 3, 3), (1, 2, 2, 2, 1)],
        payloads=[*payloads, (7, 3, 1, 2, "2025-01-02", 200, CSV_HEADER)],
    )


def test_reconciliation_is_limited_to_delivered_date_range(expect):
    body = CSV_HEADER + "2 Jan 2024,A,1\n4 Jan 2024,A,5\n5 Jan 2024,A,1\n6 Jan 2024,A,1"
    expect(
        "source_reconciliation",
        "series_id string, first_date date, last_date date, matching bigint, differing bigint, "
        f"not_stored bigint, not_delivered bigint, max_abs_diff {CHANGE}",
        [("A", "2024-01-02", "2024-01-06", 1, 2, 1, 1, 4)],
        payloads=[
            (1, 1, 1, 1, "2025-01-03", 200, body),
            (2, 2, 1, 1, "2025-01-02", 200, CSV_HEADER + "2 Jan 2024,A,9"),
        ],
        facts=[
            *(("A", f"2024-01-0{day}", 1) for day in (1, 2, 3, 4, 7)),
            ("A", "2024-01-05"),
            ("B", "2024-01-03", 1),
        ],
    )


def test_outage_requires_three_consecutive_failures(expect):
    responses = [(500,), (None,), (399, "é"), (400,), (200, " <HTML>"), (599,)]
    payloads = [
        (n, n // 2, 1, 1, f"2025-01-02 23:5{n}", *response)
        for n, response in enumerate(responses)
    ]
    payloads.append((6, 3, 1, 1, "2025-01-03 00:00", 200))
    expect(
        "source_outages",
        "endpoint_rank int, first_payload_id bigint, started_at timestamp, ended_at timestamp, "
        "attempts bigint, requests bigint, recovered_at timestamp",
        [(1, 3, "2025-01-02 23:53", "2025-01-02 23:55", 3, 2, "2025-01-03")],
        payloads=payloads,
    )
    expect(
        "endpoint_daily_health",
        "day date, endpoint_rank int, attempts bigint, requests bigint, no_response bigint, http_errors bigint, "
        "html_pages bigint, blocked_share double, body_bytes bigint",
        [
            ("2025-01-02", 1, 6, 3, 1, 3, 1, 5 / 6, 9),
            ("2025-01-03", 1, 1, 1, 0, 0, 0, 0.0, 0),
        ],
        payloads=payloads,
    )


INITIAL_TABLE_ROWS = {
    "series": [make_series_row("A"), make_series_row("UNUSED", source="Office")],
    "facts": [
        ("A", "2020-12-31", 1),
        ("A", "2022-12-31", 4),
        ("A", "2023-12-31", 2),
        ("A", "2024-12-31", None),
    ],
    "staged": [
        *[(1, 1, "2025-01-31 23:59:59", "A", "2022-12-31", 5.0)] * 2,
        (2, 1, "2025-01-31 23:59:59", " A", "2022-12-31", 4.0000004),
        (3, 1, "2025-01-31 23:59:59", "A", "2020-12-31", 1.0, "2021-01-15"),
        (4, 2, "2025-02-01", "A", "2024-12-31", 7.0),
        (5, 2, "2025-02-01", "A", "2025-01-31", 8.0),
        (6, 3, "2025-03-05", "A", "2025-01-31", 4.0),
        *[(7, 3, "2025-03-05", "a", "2025-01-31", 9.0)] * 2,
        *[(8, 4, "2025-03-06", "\t", None, float("nan"))] * 2,
        (9, 4, "2025-03-06", "Z", "2025-01-31", float("inf")),
    ],
}


def test_integrity_audit_counts_violations_per_rule(expect):
    violation_counts = {
        "duplicate_key": 2,
        "unknown_series": 1,
        "unknown_date": 1,
        "null_value": 1,
        "null_fetched_at": 1,
    }
    expect(
        "warehouse_integrity_audit",
        "rule string, checked bigint, violations bigint",
        [
            *((rule, 4, count) for rule, count in violation_counts.items()),
            ("released_early", 4, 1),
            ("no_observations", 2, 1),
            ("placeholder_name", 2, 1),
            ("unused_date", 2, 1),
        ],
        series=[make_series_row("A"), ("B", "(pending)", "Bank")],
        dates=[("2024-01-31",), ("2024-03-31",)],
        facts=[
            *[("A", "2024-01-31", 1, "2024-01-31", "2024-12-31")] * 3,
            ("a", "2024-02-29", None, "2024-02-28"),
        ],
    )
