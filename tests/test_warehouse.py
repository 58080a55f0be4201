"""Warehouse load tests covering writes, audit logs and snapshot isolation."""

import gzip
from decimal import Decimal
from random import Random

import pytest

from obsmart import warehouse as storage
from obsmart.jobs import (
    catalog_views,
    catch_up,
    dimensions,
    load,
    rebuild,
    refresh,
    reporting,
    setup,
)
from obsmart.operators.staging import WRITE_ORDER
from obsmart.schemas import (
    ENTRIES,
    OBSERVATION_FIELDS,
    PAYLOADS,
    STAGED,
    MissingColumnsError,
)
from obsmart.sources.snapshots import Transaction
from obsmart.sources.tables import read_delivery
from obsmart.warehouse import (
    PartitionLayout,
    UpsertCounts,
    read_changes_between,
    open_warehouse,
    read_facts,
)
from tests.rows import create_fetch_log_df, at, parse_date, create_df, collect_sorted

CSV_HEADER = "DATE,SERIES,VALUE\n"


def values(warehouse):
    rows = collect_sorted(read_facts(warehouse))
    values_by_key = {
        (series_id, str(date_id)): value for series_id, date_id, value, *_ in rows
    }
    assert len(values_by_key) == len(rows)
    return values_by_key


def test_initialise_is_idempotent(spark, warehouse, awkward_dir):
    assert setup.initialise(spark, warehouse.location, awkward_dir) == warehouse


def test_opening_missing_warehouse_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_warehouse(spark, str(tmp_path))


def test_load_is_atomic_per_batch_and_last_write_wins(spark, warehouse):
    staged_df = create_df(
        spark,
        STAGED,
        [
            (1, 1, "2025-01-02", " A", "2025-01-31", 3.0, "2025-02-01"),
            *[(2, 2, "2025-01-01", "A", "2025-01-31", 4.0)] * 3,
            (3, 2, "2020-01-01", "A", "2024-12-31", 2.0),
            (4, 2, "2025-01-01", "UNKNOWN", "2025-01-31", float("nan")),
            (5, 3, "2025-01-03", "B", "2025-02-28", 5.0),
            (6, 3, "2025-01-03", "a", "2025-02-28", 6.0),
        ],
    )
    loaded, counts = load.load_staged(warehouse, staged_df)

    assert counts == UpsertCounts(given=3, inserted=1, updated=1)
    assert collect_sorted(read_facts(loaded).filter("date_id >= '2024-12-31'")) == [
        ("A", parse_date("2024-12-31"), 2, None, at("2020-01-01")),
        ("A", parse_date("2025-01-31"), 3, parse_date("2025-02-01"), at("2025-01-02")),
    ]
    assert collect_sorted(loaded.read("rejected_batches"), "batch_id", "series_id") == [
        (3, "a")
    ]
    assert collect_sorted(loaded.read("dim_date").filter("date_id > '2024-12-31'")) == [
        (parse_date("2025-01-31"), None, None, None)
    ]
    assert collect_sorted(
        read_facts(load.load_staged(loaded, staged_df).warehouse)
    ) == collect_sorted(read_facts(loaded))
    assert values(open_warehouse(spark, loaded.location, warehouse.version)) == values(
        warehouse
    )


def test_empty_input_is_noop_regardless_of_schema(spark, warehouse):
    for staged_df in (None, spark.range(0)):
        assert load.load_staged(warehouse, staged_df) == (warehouse, UpsertCounts())
    assert open_warehouse(spark, warehouse.location) == warehouse


def test_error_lists_columns_missing_from_input_files(spark, warehouse, tmp_path):
    incomplete_df = create_df(spark, STAGED, [(1, 1, "2025-01-02", "A")]).drop(
        "value", "release_date"
    )
    incomplete_df.write.parquet(str(tmp_path / "staged_observations.parquet"))
    with pytest.raises(MissingColumnsError, match="release_date, value"):
        load.load_staged(warehouse, read_delivery(spark, str(tmp_path), STAGED))


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    loaded, _ = load.load_staged(
        warehouse,
        create_df(spark, STAGED, [(1, 1, "2025-01-02", "B", "1999-12-31", 8.0)]),
    )
    before, after = (
        set(snapshot.folders("fact_observation")) for snapshot in (warehouse, loaded)
    )
    assert (len(before - after), len(before & after)) == (1, 1)
    assert collect_sorted(read_changes_between(warehouse, loaded)) == [
        ("B", parse_date("1999-12-31"), "revised", 7, 8)
    ]


def test_growing_table_is_repartitioned_only_by_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(storage, "ROWS_PER_PARTITION", 1)
    rows = [
        (year, 1, "2025-01-02", "B", f"{year}-06-30", 1.0) for year in range(1980, 2020)
    ]
    loaded, first_counts = load.load_staged(warehouse, create_df(spark, STAGED, rows))
    reloaded, second_counts = load.load_staged(
        setup.compact(loaded), create_df(spark, STAGED, rows[:1])
    )
    assert (PartitionLayout.of(loaded), PartitionLayout.of(reloaded)) == (
        PartitionLayout.of(warehouse),
        PartitionLayout(years=1, buckets=4),
    )
    assert (first_counts, second_counts) == (
        UpsertCounts(given=40, inserted=40),
        UpsertCounts(given=1, updated=1),
    )
    assert values(reloaded) == {
        **values(warehouse),
        **{("B", row[4]): 1 for row in rows},
    }


def test_interleaved_batches_micro_batches_and_compaction_match_reference_model(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "ROWS_PER_PARTITION", 20)
    monkeypatch.setattr(storage, "TYPICAL_YEARS", 2)
    rng = Random(1)
    warehouse = setup.initialise(spark, str(tmp_path))
    expected = {}
    stream_order_by_key = {}
    layouts = set()
    actions = "stream batch stream compact batch stream stream stream compact stream batch".split()
    for step, action in enumerate(actions):
        keys = [
            (rng.choice("ABCDEFGH"), f"{rng.randint(2008, 2015)}-12-31")
            for _ in range(12)
        ]
        rows = [
            (n, 1, f"2025-01-0{rng.randint(1, 9)}", *key, float(n))
            for n, key in enumerate(keys, step * 100)
        ]
        transaction = warehouse.draft()
        if action == "compact":
            storage.replace_facts(transaction, storage.read_stored_rows(transaction))
        else:
            upsert = (
                storage.upsert_observations
                if action == "batch"
                else storage.upsert_increment
            )
            upsert(
                transaction,
                create_df(spark, STAGED, rows),
                WRITE_ORDER if action == "batch" else "row_id",
            )
            for order, key in sorted(((row[2], row[0]), row[3:5]) for row in rows):
                if action == "batch" or order > stream_order_by_key.get(key, ()):
                    expected[key], stream_order_by_key[key] = order[1], (
                        order if action == "stream" else ()
                    )
        warehouse = transaction.commit()
        layouts.add(PartitionLayout(**warehouse.marks["layout"]))
        actual = collect_sorted(read_facts(warehouse), "series_id", "date_id", "value")
        assert actual == [
            (series_id, parse_date(date_id), value)
            for (series_id, date_id), value in sorted(expected.items())
        ]
    assert len(layouts) >= 3
    assert collect_sorted(warehouse.read("dim_date"), "date_id") == sorted(
        {(parse_date(date_id),) for _, date_id in expected}
    )


def test_partition_layout_scales_with_table_size():
    assert PartitionLayout.for_size(0) == PartitionLayout(years=10, buckets=1)
    assert PartitionLayout.for_size(10**13) == PartitionLayout(years=1, buckets=16_384)


def create_observations_df(spark, *rows):
    return create_df(spark, STAGED, [(0, 0, None, *row) for row in rows]).select(
        OBSERVATION_FIELDS
    )


def test_load_batch_uses_single_fetch_timestamp_and_keeps_last_row_per_key(
    spark, warehouse
):
    batch_df = create_observations_df(
        spark,
        ("A", "2024-12-31", 9.0, "2025-01-01"),
        ("A\u00a0", "2024-12-31", 2.0000005),
        ("A", "2024-12-31", float("nan")),
        ("B", "2000-12-31", 8.0, "2001-01-15"),
        ("UNKNOWN", "2000-12-31", 1e12),
        (" ", "2000-12-31", 1.0),
    )
    loaded, counts = load.load_batch(warehouse, batch_df, at("2020-01-01"))
    assert counts == UpsertCounts(given=3, inserted=1, updated=1)
    assert collect_sorted(read_facts(loaded).filter("year(fetched_at) = 2020")) == [
        ("A", parse_date("2024-12-31"), Decimal("2.000001"), None, at("2020-01-01")),
        ("B", parse_date("2000-12-31"), 8, parse_date("2001-01-15"), at("2020-01-01")),
    ]
    assert loaded.read("dim_date").count() == 4
    recently_fetched_df = read_facts(
        load.load_staged(loaded, batch_df).warehouse
    ).filter("year(fetched_at) > 2024")
    assert collect_sorted(
        recently_fetched_df.groupBy("fetched_at").count(), "count"
    ) == [(2,)]


def test_load_batch_converts_timestamps_to_utc_dates(spark, warehouse):
    batch_df = spark.sql(
        "SELECT 'A' series_id, TIMESTAMP '2025-01-31 23:59:59Z' date_id, 3 value, "
        "TIMESTAMP '2025-02-15 00:30:00+01:00' release_date"
    )
    loaded, _ = load.load_batch(warehouse, batch_df, at("2025-04-01"))
    assert collect_sorted(read_facts(loaded, date_from=parse_date("2025-01-01"))) == [
        ("A", parse_date("2025-01-31"), 3, parse_date("2025-02-14"), at("2025-04-01"))
    ]


def test_load_batch_fails_atomically_on_unknown_series_or_missing_columns(
    spark, warehouse
):
    batch_df = create_observations_df(
        spark, ("A", "2025-01-31", 3.0), ("a", "2025-01-31", 3.0)
    )
    with pytest.raises(load.UnknownSeriesError, match="'a'"):
        load.load_batch(warehouse, batch_df)
    with pytest.raises(MissingColumnsError, match="date_id, release_date"):
        load.load_batch(warehouse, batch_df.select("series_id", "value"))
    assert open_warehouse(spark, warehouse.location) == warehouse


def test_rejected_batches_are_replayed_once_without_overwriting_newer_rows(
    spark, warehouse
):
    staged_df = create_df(
        spark,
        STAGED,
        [
            (1, 1, "2024-12-31", "C", "2025-01-31", 1.0),
            (2, 1, "2024-12-31", "A", "2024-12-31", 20.0),
            (3, 1, "2024-12-31", "B", "1999-12-31", 70.0),
            (4, 2, "2025-01-02", "C", "2025-02-28", 2.0),
            (5, 2, "2025-01-02", "D", "2025-02-28", 2.0),
            (6, 3, "2025-01-02", "C", "2025-03-31", 3.0),
        ],
    )
    entries_df = create_df(spark, ENTRIES, [(1, 1, "nothing", "C", "New", "Office")])
    updated = dimensions.update_catalogue(
        load.load_staged(warehouse, staged_df).warehouse, entries_df
    )
    replayed, counts = load.replay_rejected(updated, staged_df.filter("batch_id < 3"))

    assert counts == UpsertCounts(given=3, inserted=1, updated=1)
    assert values(replayed) == {
        **values(warehouse),
        ("B", "1999-12-31"): 70,
        ("C", "2025-01-31"): 1,
    }
    assert collect_sorted(replayed.read(load.REPLAYED_BATCHES), "batch_id") == [(1,)]
    assert collect_sorted(
        replayed.read(load.REJECTED_BATCHES), "batch_id", "series_id"
    ) == [(2, "D"), (3, "C")]
    assert load.replay_rejected(replayed, staged_df.filter("batch_id < 3")) == (
        replayed,
        UpsertCounts(),
    )


def test_rebuild_is_idempotent_for_facts_and_logs(spark, awkward_dir, tmp_path):
    first, second = (
        rebuild.rebuild(spark, awkward_dir, str(tmp_path)) for _ in range(2)
    )
    assert collect_sorted(read_facts(second)) == [
        row[:5] for row in collect_sorted(first.read(rebuild.LINEAGE))
    ]
    assert (
        read_facts(second)
        .join(second.read("dim_date"), "date_id", "left_anti")
        .isEmpty()
    )
    for log_table in ("rejected_payloads", "rejected_batches", "quarantined_uploads"):
        assert second.read(log_table).count() == first.read(log_table).count() > 0


def test_catalogue_update_applies_entries_in_order_and_rejects_invalid_scripts(
    spark, warehouse
):
    entries = [
        (1, 1, "update", "A", "Renamed", "Bank"),
        (2, 1, "nothing", "A", "Ignored", "Bank", "index"),
        (3, 1, "nothing", "C", "First", "Office"),
        (4, 1, "nothing", "C", "Second", "Office"),
        (5, 1, "nothing", "B", "Ignored", "Office"),
        (6, 2, "update", "B", "Lost with its script", "Office"),
        (7, 2, "update", "D", None, "Office"),
    ]
    updated = dimensions.update_catalogue(warehouse, create_df(spark, ENTRIES, entries))
    series_rows = collect_sorted(
        updated.read("dim_series"), "series_id", "series_name", "unit"
    )
    assert series_rows == [
        ("A", "Renamed", None),
        ("B", "Prices", "index"),
        ("C", "First", None),
    ]
    assert collect_sorted(
        updated.read("rejected_scripts"), "script_id", "entry_id", "missing_columns"
    ) == [(2, 7, ["series_name"])]


def test_invalid_upload_rows_are_quarantined_individually(warehouse, tmp_path):
    # The malformed records in this file are synthetic.
    lines = [
        "value,series_id,date_id,release_date,comment,row_id,upload_id,received_at",
        '" 1.0000005",A ,1980-01-31T10:00:00,soon,"two\nlines",1,1,2025-01-02T00:00:00Z',
        "2,,1980-02-29,,,2,1,2025-01-02T00:00:00Z",
        "3,A,1980-02-30,,,3,1,2025-01-02T00:00:00Z",
        "n/a,A,1980-03-31,,,4,1,2025-01-02T00:00:00Z",
        "5,Z,1980-04-30,,,5,1,2025-01-02T00:00:00Z",
        "6,A,1980-05-31,,,6,1,yesterday",
    ]
    (tmp_path / "upload.csv").write_text("\n".join(lines))
    loaded, _ = load.load_uploads(warehouse, str(tmp_path), multi_line=True)
    assert values(loaded) == {
        **values(warehouse),
        ("A", "1980-01-31"): Decimal("1.000001"),
    }
    assert collect_sorted(
        loaded.read("quarantined_uploads"), "row_id", "reason", "value"
    ) == [
        (2, "no_code", "2"),
        (3, "bad_date", "3"),
        (4, "bad_value", "n/a"),
        (5, "unknown_series", "5"),
        (6, "malformed_record", "6"),
    ]


def test_unclosed_quote_quarantines_only_affected_row(warehouse, tmp_path):
    # The unclosed quote in the third row is synthetic.
    lines = [f"A,{1900 + i}-12-31,{i}," for i in range(100)]
    lines[2] = 'A,"1902-12-31,2,'
    (tmp_path / "upload.csv").write_text(
        "\n".join([",".join(OBSERVATION_FIELDS), *lines])
    )
    loaded, counts = load.load_uploads(warehouse, str(tmp_path))
    assert counts == UpsertCounts(given=99, inserted=99)
    assert collect_sorted(loaded.read("quarantined_uploads"), "malformed_record") == [
        (lines[2],)
    ]


def test_uploads_with_different_schemas_load_in_file_and_line_order(
    warehouse, tmp_path
):
    (tmp_path / "a [old].csv").write_text(
        "series_id,date_id,value,release_date\n" + "B,1980-12-31,1,\n" * 50
    )
    (tmp_path / "b.csv").write_text(
        "\nrelease_date, value,date_id,series_id\n,3,1980-12-31,B\n,2,1980-12-31,B"
    )
    timestamped_csv = "value,series_id,date_id,release_date,received_at,row_id\n4,B,1981-12-31,,2025-01-02T00:00:00Z,1"
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(timestamped_csv.encode()))
    (tmp_path / "empty.csv").touch()
    loaded, _ = load.load_uploads(warehouse, str(tmp_path), at("2025-04-01"))
    actual = collect_sorted(
        read_facts(loaded, date_to=parse_date("1990-01-01")), "value", "fetched_at"
    )
    assert actual == [(2, at("2025-04-01")), (4, at("2025-01-02"))]


def test_upload_without_required_columns_raises(warehouse, tmp_path):
    (tmp_path / "upload.csv").write_text(
        "row_id,upload_id,received_at,series_id,value\n"
    )
    with pytest.raises(MissingColumnsError, match="date_id, release_date"):
        load.load_uploads(warehouse, str(tmp_path))


def test_refresh_logs_failures_and_loads_valid_payloads(spark, warehouse):
    entries_df = create_df(spark, ENTRIES, [(1, 1, "nothing", "C", "New", "Office")])
    # These responses are synthetic.
    payloads = [
        (1, 1, 1, 1, "2025-01-02", 200, "<html>\n" + "x" * 300),
        (
            2,
            2,
            1,
            1,
            "2025-01-02",
            200,
            CSV_HEADER + "31 Jan 2025,A,9\n31 Jan 2025,Z,9",
        ),
        (
            3,
            3,
            1,
            1,
            "2025-01-02",
            200,
            CSV_HEADER + "31 Jan 2025,C,1\n31 Jan 2025,C,2\n31 Jan 2025,Z,9e14",
        ),
    ]
    refreshed, counts, latest = refresh.refresh(
        warehouse, entries_df, create_df(spark, PAYLOADS, payloads), "C"
    )

    assert counts == UpsertCounts(given=2, inserted=1)
    assert values(refreshed) == {**values(warehouse), ("C", "2025-01-31"): 2}
    assert (latest.series_name, latest.latest_value) == ("New", 2)
    assert collect_sorted(
        refreshed.read("failed_requests"), "request_id", "last_error"
    ) == [(1, "html")]
    assert collect_sorted(
        refreshed.read("rejected_payloads"), "payload_id", "series_id"
    ) == [(2, "Z")]
    assert collect_sorted(refreshed.read("fetch_attempts"), "preview")[0] == (
        "<html> " + "x" * 193,
    )


def test_refresh_publishes_existing_data_when_all_fetches_fail(spark, warehouse):
    failed_payloads_df = create_df(spark, PAYLOADS, [(1, 1, 1, 1, "2025-01-02", 503)])
    _, counts, latest = refresh.refresh(warehouse, None, failed_payloads_df, "A")
    assert (counts, latest.latest_value) == (UpsertCounts(), 2)


def test_refresh_publishes_nothing_when_catalogue_update_fails(spark, warehouse):
    with pytest.raises(MissingColumnsError, match="entry_id"):
        refresh.refresh(
            warehouse,
            spark.range(1),
            create_fetch_log_df(spark, CSV_HEADER + "31 Jan 2025,A,3"),
        )
    assert open_warehouse(spark, warehouse.location) == warehouse


def test_run_interrupted_mid_write_commits_nothing_and_recovers_on_retry(
    spark, warehouse, monkeypatch
):
    payloads_df = create_df(
        spark,
        PAYLOADS,
        [
            (1, 1, 1, 1, "2025-01-31 23:59:59", 200, CSV_HEADER + "31 Jan 2025,A,3"),
            (
                2,
                2,
                1,
                1,
                "2025-02-01 00:00:00",
                200,
                CSV_HEADER + "31 Jan 2025,A,4\n28 Feb 2025,A,5",
            ),
        ],
    )
    january_snapshot = catch_up.catch_up(
        warehouse, None, payloads_df.filter("payload_id = 1")
    )
    original_replace_partitions = Transaction.replace_partitions

    def write_then_fail(*args):
        original_replace_partitions(*args)
        raise ConnectionError("cluster lost")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Transaction, "replace_partitions", write_then_fail)
        catch_up.catch_up(january_snapshot, None, payloads_df)
    assert open_warehouse(spark, warehouse.location) == january_snapshot

    resumed = catch_up.catch_up(january_snapshot, None, payloads_df)
    assert collect_sorted(catch_up.finished_runs(resumed)) == [
        (parse_date("2025-01-01"), 1, 1, 0, 4, 4, 13),
        (parse_date("2025-02-01"), 1, 1, 1, 5, 5, 19),
    ]
    assert catch_up.catch_up(resumed, None, payloads_df) == resumed


def test_republishing_replaces_views_and_exports(spark, warehouse, tmp_path):
    loaded, _ = load.load_staged(
        warehouse,
        create_df(spark, STAGED, [(1, 1, "2025-01-02", "A", "2025-01-31", 3.0)]),
    )
    for snapshot, expected_change, expected_count in (
        (warehouse, 1.0, 2),
        (loaded, 0.5, 3),
    ):
        reporting.publish_views(snapshot)
        catalog_views.register_export(
            reporting.export(snapshot, str(tmp_path)), "dashboards"
        )
        for view_df in (
            reporting.dashboard(spark),
            spark.table("dashboards.vw_change_vs_prev_period"),
        ):
            assert collect_sorted(view_df, "series_id", "change_pct") == [
                ("A", expected_change),
                ("B", None),
            ]
        assert spark.table("dashboards.yearly_wide").count() == expected_count


def test_views_are_visible_to_other_sessions_after_refresh_and_later_jobs(
    spark, tmp_path
):
    def read_dashboard_in_new_session():
        return collect_sorted(reporting.dashboard(spark.newSession()))

    entries_df = create_df(spark, ENTRIES, [(1, 1, "nothing", "A", "Rate", "Bank")])
    empty_warehouse = setup.initialise(spark, str(tmp_path / "a mart"))
    without_facts = refresh.refresh(
        empty_warehouse, entries_df, create_fetch_log_df(spark)
    ).warehouse
    assert read_dashboard_in_new_session() == []
    refreshed = refresh.refresh(
        without_facts,
        None,
        create_fetch_log_df(spark, CSV_HEADER + "31 Jan 2015,A,2\n31 Jan 2025,A,3"),
    )
    assert (
        read_dashboard_in_new_session()
        == collect_sorted(reporting.dashboard(spark))
        != []
    )
    reporting.publish_views(
        load.load_batch(
            refreshed.warehouse, create_observations_df(spark, ("A", "2025-02-28", 6.0))
        ).warehouse
    )
    assert (
        read_dashboard_in_new_session()
        == collect_sorted(reporting.dashboard(spark).filter("latest_value = 6"))
        != []
    )
