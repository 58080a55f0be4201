"""End-to-end CLI tests, from warehouse initialisation through validation and export."""

from pathlib import Path

import pytest

from obsmart.cli import STREAMS, main
from obsmart.jobs.catch_up import finished_runs
from obsmart.schemas import PAYLOADS, REQUESTS, STAGED
from obsmart.sources.snapshots import open_snapshot
from obsmart.warehouse import open_warehouse, read_facts
from tests.rows import append_table_file, collect_sorted

EXAMPLES = Path(__file__).parent.parent / "examples"
# Synthetic response body.
SAMPLE_CSV = "DATE,SERIES,VALUE\n31 Jan 2025,A,3"


def run(*args) -> int:
    return main([str(arg) for arg in args])


def test_example_pipeline_runs_from_download_to_export(spark, tmp_path, caplog):
    warehouse_args = ["--warehouse", tmp_path / "mart"]
    input_args = ["--input", tmp_path / "inbox"]
    series_args = ["--series", "BASE_RATE", "PRICES"]
    endpoint_args = [
        f"--endpoint={(EXAMPLES / name).as_uri()}"
        for name in ("blocked.html", "answer.csv")
    ]

    assert run("init", *warehouse_args) == 0
    assert (
        run("catalogue", *warehouse_args, "--entries", EXAMPLES / "catalogue.csv") == 0
    )
    assert (
        run(
            "download",
            *warehouse_args,
            *input_args,
            *series_args,
            *endpoint_args,
            "--attempts",
            1,
            "--pause",
            0,
        )
        == 0
    )
    assert (
        run(
            "refresh",
            *warehouse_args,
            *input_args,
            *series_args,
            "--validate",
            "--as-of",
            "2025-06-30",
        )
        == 1
    )
    assert "'PRICES' too_old" in caplog.text
    assert run("validate", *warehouse_args, *series_args, "--as-of", "2025-04-30") == 0
    assert (
        run(
            "export",
            *warehouse_args,
            "--output",
            tmp_path / "export",
            "--database",
            "example",
        )
        == 0
    )

    latest_df = spark.table("example.vw_latest_value_per_series")
    assert collect_sorted(latest_df, "series_id", "latest_value") == [
        ("BASE_RATE", 4.25),
        ("PRICES", 131.5),
    ]


@pytest.mark.parametrize(
    ("series", "as_of", "reason"),
    [
        ("A", "2025-04-30", None),
        ("A", "2025-05-01", "1 too_old"),
        ("a", "2025-04-30", "1 no_data"),
    ],
)
def test_validate_returns_exit_code_and_logs_failure_reason(
    warehouse, caplog, series, as_of, reason
):
    assert run(
        "validate",
        "--warehouse",
        warehouse.location,
        "--series",
        series,
        "--as-of",
        as_of,
    ) == bool(reason)
    assert reason is None or reason in caplog.text


def test_validate_defaults_to_watchlist_in_data_folder(spark, awkward_dir, caplog):
    assert run("validate", "--warehouse", awkward_dir, "--as-of", "2025-01-28") == 1
    assert "no_data" in caplog.text


def test_missing_warehouse_or_input_is_reported(warehouse, tmp_path, caplog):
    assert run("maintain", "--warehouse", tmp_path) == 1
    assert "no warehouse" in caplog.text
    assert run("refresh", "--warehouse", warehouse.location, "--input", tmp_path) == 1
    assert "no table fetch_payloads" in caplog.text


def test_refresh_keeps_first_record_of_headerless_source(spark, warehouse, tmp_path):
    append_table_file(
        tmp_path,
        PAYLOADS,
        [(1, 1, 1, 1, "2025-03-02", 200, "31 Jan 2025,A,3\n28 Feb 2025,A,4")],
    )
    assert (
        run(
            "refresh",
            "--warehouse",
            warehouse.location,
            "--input",
            tmp_path,
            "--bare-records",
        )
        == 0
    )
    assert collect_sorted(
        read_facts(open_warehouse(spark, warehouse.location), ["A"]), "value"
    ) == [(1,), (2,), (3,), (4,)]


def test_loads_accumulate_and_maintenance_populates_date_dimension(
    spark, warehouse, tmp_path, capsys
):
    warehouse_args = ["--warehouse", warehouse.location]
    append_table_file(
        tmp_path, STAGED, [(1, 1, "2025-01-02", "BASE_RATE", "2025-02-28", 4.5)]
    )
    append_table_file(tmp_path, PAYLOADS, [(1, 1, 1, 1, "2025-01-02", 200, SAMPLE_CSV)])

    assert run("load", *warehouse_args, "--input", tmp_path, "--register-unknown") == 0
    assert run("backfill", *warehouse_args, "--uploads", EXAMPLES / "history.csv") == 0
    assert run("catch-up", *warehouse_args, "--input", tmp_path) == 0
    assert run("maintain", *warehouse_args, "--keep-versions", 1) == 0

    latest_snapshot = open_warehouse(spark, warehouse.location)
    assert collect_sorted(finished_runs(latest_snapshot), "fact_rows") == [(7,)]
    assert latest_snapshot.read("dim_date").dropna().count() == 7
    unreferenced = capsys.readouterr().out.split()
    assert (
        open_warehouse(spark, warehouse.location, latest_snapshot.version - 1).folders(
            "dim_date"
        )[0]
        in unreferenced
    )
    assert all(folder.startswith(warehouse.location) for folder in unreferenced)
    assert latest_snapshot.folders("dim_date")[0] not in unreferenced


@pytest.mark.parametrize("stream", STREAMS)
def test_each_stream_processes_available_input(spark, warehouse, tmp_path, stream):
    if stream == "landing":
        (tmp_path / "1.csv").write_text(SAMPLE_CSV)
    else:
        append_table_file(
            tmp_path, STAGED, [(1, 1, "2025-01-02", "A", "2025-01-31", 3.0)]
        )
        append_table_file(
            tmp_path, PAYLOADS, [(1, 1, 1, 1, "2025-01-02", 200, SAMPLE_CSV)]
        )
        append_table_file(tmp_path, REQUESTS, [(1, "2025-01-02")])

    assert (
        run("follow", stream, "--warehouse", warehouse.location, "--input", tmp_path)
        == 0
    )
    if stream in ("payloads", "landing", "staged"):
        assert read_facts(open_warehouse(spark, warehouse.location)).count() == 4
    else:
        marks = open_snapshot(spark, f"{warehouse.location}/streams/{stream}").marks
        assert [batch_id for name, batch_id in marks.items() if name != "layout"] == [0]


def test_query_accepts_only_supported_options(spark, warehouse, tmp_path, capsys):
    query_args = ["query", "month_end_snapshots", "--data", warehouse.location]
    assert run(*query_args, "--as-of", "2000-02-29", "--output", tmp_path / "grid") == 0
    assert spark.read.parquet(str(tmp_path / "grid")).count() == 3
    assert run(*query_args, "--as-of", "2000-01-31") == 0
    assert "2000-01-31" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="series_id"):
        run(*query_args, "--series-id", "A")
