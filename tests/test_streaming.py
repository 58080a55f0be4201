"""Streaming tests for late-arriving rows, redelivery, restarts and crash recovery. All payloads are synthetic."""

import pytest
from pyspark.errors import StreamingQueryException

from obsmart import warehouse as storage
from obsmart.jobs import load, setup
from obsmart.schemas import PAYLOADS, REQUESTS, STAGED
from obsmart.sources.snapshots import Transaction, Snapshot, open_snapshot
from obsmart.sources.tables import stream_table
from obsmart.streaming import feed, increments, loads, monitors, views
from obsmart.streaming.increments import publish_micro_batches
from obsmart.warehouse import read_changes_between, open_warehouse, read_facts
from tests.rows import at, parse_date, create_df, append_table_file, collect_sorted


@pytest.fixture(autouse=True)
def merge_early(monkeypatch):
    """Merge summaries after only two micro-batches so that short streams exercise the merge."""
    monkeypatch.setattr(increments, "MAX_SUMMARIES", 1)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to a table's input directory and opens a new stream over it."""
    return lambda table, *rows: stream_table(
        spark, append_table_file(tmp_path / "inbox", table, rows), table
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def reopen_warehouse(warehouse):
    return open_warehouse(warehouse.spark, warehouse.location)


def values(warehouse):
    return [
        value
        for _, _, value, *_ in collect_sorted(read_facts(reopen_warehouse(warehouse)))
    ]


def test_late_row_overwrites_batch_row_but_not_newer_streamed_row(warehouse, deliver):
    def ingest_and_get_values(row_id, received_at, value):
        staged_df = deliver(STAGED, (row_id, 1, received_at, "A", "2024-12-31", value))
        loads.start_staged_ingestion(warehouse, staged_df).awaitTermination()
        return values(warehouse)

    assert ingest_and_get_values(1, "2020-01-09", 20.0) == [1, 20, 7]
    assert ingest_and_get_values(2, "2020-01-08", 30.0) == [1, 20, 7]
    setup.compact(reopen_warehouse(warehouse))
    assert ingest_and_get_values(3, "2020-01-07", 40.0) == [1, 20, 7]
    batch_df = create_df(
        warehouse.spark, STAGED, [(4, 2, "2020-01-06", "A", "2024-12-31", 50.0)]
    )
    load.load_staged(reopen_warehouse(warehouse), batch_df)
    assert values(warehouse) == [1, 50, 7]
    assert ingest_and_get_values(5, "2020-01-05", 60.0) == [1, 60, 7]


def test_late_and_redelivered_rows_do_not_rewrite_partitions(warehouse, deliver):
    def ingest_and_get_folders(*rows):
        loads.start_staged_ingestion(
            warehouse, deliver(STAGED, *rows)
        ).awaitTermination()
        return set(reopen_warehouse(warehouse).folders("fact_observation"))

    initial_row = (2, 1, "2025-01-09", "A", "2024-12-31", 20.0)
    late_row = (1, 1, "2025-01-08", "A", "2024-12-31", 30.0)
    before = ingest_and_get_folders(initial_row)
    after = ingest_and_get_folders(
        initial_row, late_row, (3, 2, "2025-01-10", "B", "1999-12-31", 8.0)
    )
    assert ["period=1990" in folder for folder in after - before] == [True]
    assert values(warehouse) == [1, 20, 8]


def test_large_upserts_preserve_write_order_and_skip_late_row_partitions(
    warehouse, deliver, monkeypatch
):
    def ingest_and_get_folders(*rows):
        loads.start_staged_ingestion(
            warehouse, deliver(STAGED, *rows)
        ).awaitTermination()
        return set(reopen_warehouse(warehouse).folders("fact_observation"))

    monkeypatch.setattr(storage, "FEW_WINNERS", 0)
    initial_rows = [
        (8, 1, "2025-01-09", "A", "2024-12-31", 20.0),
        (9, 1, "2025-01-09", "B", "1999-12-31", 8.0),
    ]
    late_row = (1, 2, "2025-01-08", "A", "2024-12-31", 30.0)
    on_time_row = (2, 2, "2025-01-08", "A", "2024-11-30", 10.0)
    before = ingest_and_get_folders(*initial_rows)
    after = ingest_and_get_folders(*initial_rows, late_row, on_time_row)
    assert ["period=2020" in folder for folder in after - before] == [True]
    assert values(warehouse) == [10, 20, 8]
    ingest_and_get_folders(
        *initial_rows, late_row, (10, 3, "2025-01-10", "A", "2025-01-31", 40.0)
    )
    assert values(warehouse) == [10, 20, 40, 8]
    _, counts = load.load_staged(
        reopen_warehouse(warehouse), create_df(warehouse.spark, STAGED, [late_row])
    )
    assert (values(warehouse), counts) == (
        [10, 30, 40, 8],
        storage.UpsertCounts(given=1, updated=1),
    )


def test_micro_batch_rewrites_only_affected_partitions_and_reads_need_no_shuffle(
    warehouse, deliver
):
    rows = [(n, 1, "2025-01-02", "B", f"1999-01-0{n}", 10.0 + n) for n in range(1, 4)]
    loads.start_staged_ingestion(warehouse, deliver(STAGED, *rows)).awaitTermination()
    before, after = (
        set(snapshot.folders("fact_observation"))
        for snapshot in (warehouse, reopen_warehouse(warehouse))
    )
    assert (len(before - after), len(before & after)) == (1, 1)
    assert reopen_warehouse(warehouse).read("dim_date").count() == 6
    assert collect_sorted(
        read_changes_between(warehouse, reopen_warehouse(warehouse)), "new_value"
    ) == [(11,), (12,), (13,)]
    assert values(warehouse) == [1, 2, 11, 12, 13, 7]
    plan = (
        read_facts(reopen_warehouse(warehouse))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (len(after), 0)


def test_concurrent_streams_do_not_lose_writes(warehouse, deliver):
    staged_df = deliver(STAGED, (1, 1, "2025-01-02", "A", "2025-01-31", 3.0))
    payloads_df = deliver(
        PAYLOADS, (1, 1, 1, 1, "2025-01-02", 200, "DATE,SERIES,VALUE\n28 Feb 2025,A,4")
    )
    for query in [
        loads.start_staged_ingestion(warehouse, staged_df),
        loads.start_payload_ingestion(warehouse, payloads_df),
    ]:
        query.awaitTermination()
    assert values(warehouse) == [1, 2, 3, 4, 7]


def test_landing_files_without_id_are_logged_as_skipped(warehouse, tmp_path):
    for filename in ("1.csv", "answer.csv", "2025-01-02.csv"):
        (tmp_path / filename).write_text("DATE,SERIES,VALUE\n31 Jan 2025,A,3")
    loads.start_landing_ingestion(warehouse, str(tmp_path)).awaitTermination()
    skipped_files = collect_sorted(
        reopen_warehouse(warehouse).read(loads.SKIPPED_FILES), "path"
    )
    assert [path.rpartition("/")[2] for (path,) in skipped_files] == [
        "2025-01-02.csv",
        "answer.csv",
    ]
    assert values(warehouse) == [1, 2, 3, 7]


def test_feed_and_deadline_monitor_prune_partitions_per_micro_batch(
    warehouse, deliver, output, monkeypatch
):
    def run_streams(request_id, date_id):
        staged_df = deliver(STAGED, (1, 1, "2025-01-02", "A", date_id, 5.0))
        feed.start_new_values_stream(
            staged_df, warehouse, f"{output}/feed"
        ).awaitTermination()
        early_payloads_df = deliver(
            PAYLOADS, (1, request_id + 1, 1, 1, "2025-01-02", 200)
        )
        monitors.start_deadline_monitor(
            deliver(REQUESTS, (request_id, "2025-01-02")), early_payloads_df, output
        ).awaitTermination()

    def spy_read(snapshot, name, partitions=None):
        scanned_folders.extend(snapshot.folders(name, partitions))
        return original_read(snapshot, name, partitions)

    run_streams(1, "1999-06-30")
    original_read, scanned_folders = Snapshot.read, []
    monkeypatch.setattr(Snapshot, "read", spy_read)
    run_streams(monitors.STRETCH_IDS, "2024-06-30")
    assert [folder.partition("/period=")[2] for folder in scanned_folders] == [
        "2020/bucket=0"
    ]


def test_running_stream_ingests_new_files_in_size_limited_micro_batches(
    spark, warehouse, tmp_path
):
    rows = [(n, 1, f"2025-01-0{n}", "A", "2024-12-31", 10.0 * n) for n in (2, 3, 1)]
    staged_df = stream_table(
        spark, append_table_file(tmp_path, STAGED, rows[:1]), STAGED, max_bytes=1
    )
    append_table_file(tmp_path, STAGED, rows[1:2])
    query = loads.start_staged_ingestion(warehouse, staged_df, every="100 milliseconds")
    try:
        query.processAllAvailable()
        append_table_file(tmp_path, STAGED, rows[2:])
        query.processAllAvailable()
    finally:
        query.stop()
    assert reopen_warehouse(warehouse).version == warehouse.version + 3
    assert values(warehouse) == [1, 30, 7]


def test_unknown_series_row_is_quarantined_once_and_valid_rows_load(warehouse, deliver):
    known_row = (1, 1, "2025-01-02", "B", "2000-01-31", 8.0)
    unknown_row = (2, 1, "2025-01-02", "Z", "2000-01-31", 9.0)
    for rows in ([known_row, unknown_row, unknown_row], [unknown_row]):
        loads.start_staged_ingestion(
            warehouse, deliver(STAGED, *rows)
        ).awaitTermination()
    assert values(warehouse) == [1, 2, 7, 8]
    assert collect_sorted(
        reopen_warehouse(warehouse).read(loads.QUARANTINED_ROWS), "row_id"
    ) == [(2,)]


def test_accepted_payloads_load_unless_they_contain_unknown_series(warehouse, deliver):
    header = "DATE,SERIES,VALUE\n"
    first_batch = [
        (2, 1, 1, 2, "2025-01-03", 200, header + "31 Dec 2024,A,20"),
        (3, 2, 1, 1, "2025-01-04", 500, None),
    ]
    second_batch = [
        (1, 1, 1, 1, "2025-01-02", 200, header + "31 Dec 2024,A,30\n30 Nov 2024,A,10"),
        (4, 3, 1, 1, "2025-01-05", 200, header + "31 Dec 2024,A,40\n31 Dec 2024,Z,1"),
    ]
    for rows in (first_batch, second_batch):
        loads.start_payload_ingestion(
            warehouse, deliver(PAYLOADS, *rows)
        ).awaitTermination()
    assert values(warehouse) == [10, 20, 7]
    assert collect_sorted(
        reopen_warehouse(warehouse).read("rejected_payloads"), "payload_id"
    ) == [(4,)]
    assert (3, "http_error") in collect_sorted(
        reopen_warehouse(warehouse).read("fetch_attempts"), "payload_id", "outcome"
    )


def test_change_view_reflects_new_dates_and_revisions(
    spark, warehouse, deliver, output
):
    def stream_and_get_changes(*rows):
        views.start_changes_stream(
            deliver(STAGED, *rows), read_facts(warehouse), output
        ).awaitTermination()
        return collect_sorted(
            views.read_changes(spark, output), "series_id", "latest_value", "prev_value"
        )

    assert stream_and_get_changes((1, 1, "2025-02-02", "A", "2025-01-31", 3.0)) == [
        ("A", 3, 2),
        ("B", 7, None),
    ]
    assert stream_and_get_changes((2, 2, "2025-02-01", "A", "2025-01-31", 9.0))[0] == (
        "A",
        3,
        2,
    )
    revisions = [
        (3, 3, "2025-02-03", "A", "2024-12-31", 2.5),
        (4, 3, "2025-02-03", "A", "2001-01-31", 9.0),
    ]
    assert stream_and_get_changes(*revisions)[0] == ("A", 3, 2.5)


def test_freshness_does_not_regress_on_late_rows(spark, warehouse, deliver, output):
    for row in [
        (1, 1, "2025-03-02", "B", "2025-02-28", 1.0),
        (2, 2, "2025-03-01", "B", "2025-01-31", 1.0),
    ]:
        views.start_freshness_stream(
            deliver(STAGED, row), read_facts(warehouse), output
        ).awaitTermination()
        assert collect_sorted(
            views.read_freshness(spark, output, as_of=parse_date("2025-05-01"))
        ) == [
            ("A", at("2024-12-31"), parse_date("2024-12-31"), "too_old"),
            ("B", at("2025-03-02"), parse_date("2025-02-28"), "ok"),
        ]


def test_feed_emits_each_value_once(spark, warehouse, deliver, output):
    def stream_and_get_new_values(last_seen_version, *observations):
        rows = [
            (1, 1, "2025-01-02", "A", date_id, value) for date_id, value in observations
        ]
        feed.start_new_values_stream(
            deliver(STAGED, *rows), warehouse, output
        ).awaitTermination()
        return collect_sorted(
            feed.read_new_values(spark, output, last_seen_version),
            "value",
            "kind",
            "stored_value",
            "version",
        )

    assert stream_and_get_new_values(
        0, ("2024-12-31", 2.0000001), ("2024-12-31", 3.0), ("2024-12-31", 3.0)
    ) == [(3, "revised", 2, 2)]
    assert stream_and_get_new_values(
        2, ("2024-12-31", 3.0000001), ("2025-01-31", 3.0)
    ) == [(3, "new", None, 3)]


def test_responses_match_requests_regardless_of_arrival_order(spark, deliver, output):
    def stream_and_get_deadlines(requests, payloads):
        monitors.start_deadline_monitor(
            deliver(REQUESTS, *requests), deliver(PAYLOADS, *payloads), output
        ).awaitTermination()
        return collect_sorted(monitors.read_deadlines(spark, output))

    early_payloads = [
        (1, 1, 1, 1, "2025-01-02 10:00:00", 503),
        (2, 1, 1, 2, "2025-01-02 10:06:00", 200),
    ]
    late_payloads = [
        (3, 2, 1, 1, "2025-01-02 10:06:00.000001", 200),
        (4, 2, 1, 2, "2025-01-02 10:01:00", 200, "<html>"),
    ]
    assert stream_and_get_deadlines([(2, "2025-01-02 10:00:00")], early_payloads) == [
        (2, 0, None, True)
    ]
    assert stream_and_get_deadlines([(1, "2025-01-02 10:00:00")], late_payloads) == [
        (1, 2, at("2025-01-02 10:06:00"), False),
        (2, 1, None, True),
    ]


@pytest.mark.parametrize("is_committed", [False, True])
def test_crash_before_or_after_commit_does_not_double_count(
    spark, deliver, output, monkeypatch, is_committed
):
    original_commit = Transaction.commit

    def simulate_crash(transaction):
        if is_committed:
            original_commit(transaction)
        raise ConnectionError("cluster lost")

    def run_monitor(payload_id, status):
        payload = (payload_id, 1, 1, 1, "2025-01-02 10:59:59", status)
        monitors.start_failure_monitor(
            deliver(PAYLOADS, payload), output
        ).awaitTermination()

    run_monitor(1, 503)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Transaction, "commit", simulate_crash)
        run_monitor(2, 503)
    run_monitor(3, 200)
    assert collect_sorted(monitors.read_failures(spark, output)) == [
        (1, at("2025-01-02 10:00:00"), 3, 2, False)
    ]
    assert open_snapshot(spark, output).version == 4


def test_micro_batch_is_retried_on_commit_conflict(spark, deliver, output):
    def stage_with_conflict(transaction, batch_df):
        if "other" not in transaction.tables:
            open_snapshot(spark, output).publish("other", spark.range(1))
        transaction.append("requests", batch_df)

    publish_micro_batches(
        deliver(REQUESTS, (1, "2025-01-02")), output, "requests", stage_with_conflict
    ).awaitTermination()
    snapshot = open_snapshot(spark, output)
    assert (snapshot.read("other").count(), snapshot.read("requests").count()) == (1, 1)
