"""Test versioned tables, scratch storage and landing folder ingestion."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from obsmart.session import changed_settings
from obsmart.sources import files
from obsmart.sources.landing import scan_landing
from obsmart.sources.scratch import SHARED_FOLDER_SETTING, Scratch, get_shared_folder
from obsmart.sources.snapshots import (
    ConcurrentWriteError,
    open_snapshot,
    find_unreferenced_folders,
)
from tests.rows import collect_sorted


def test_draft_commits_all_tables_atomically(spark, tmp_path):
    draft = open_snapshot(spark, str(tmp_path)).draft()
    draft.replace("first", spark.range(1))
    draft.replace("second", spark.range(2))
    assert open_snapshot(spark, str(tmp_path)).tables == {}
    draft.commit()
    assert set(open_snapshot(spark, str(tmp_path)).tables) == {"first", "second"}


def test_publish_from_stale_snapshot_raises_concurrent_write_error(spark, tmp_path):
    base_snapshot = open_snapshot(spark, str(tmp_path))
    base_snapshot.publish("numbers", spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        base_snapshot.publish("numbers", spark.range(5))
    assert open_snapshot(spark, str(tmp_path)).read("numbers").count() == 1


def test_exactly_one_concurrent_writer_commits(spark, tmp_path):
    barrier = Barrier(4)

    def try_commit(draft):
        draft.marks["writer"] = id(draft)
        barrier.wait()
        with suppress(ConcurrentWriteError):
            return draft.commit()

    with ThreadPoolExecutor(4) as pool:
        for version in range(1, 41):
            drafts = [open_snapshot(spark, str(tmp_path)).draft() for _ in range(4)]
            assert list(filter(None, pool.map(try_commit, drafts))) == [
                open_snapshot(spark, str(tmp_path), version)
            ]
    assert len(list((tmp_path / "versions").iterdir())) == 40


def test_filesystem_without_exclusive_rename_requires_single_writer_setting(spark):
    files.require_exclusive_rename(spark, "hdfs")
    with changed_settings(spark, {files.SINGLE_WRITER_SETTING: "true"}):
        files.require_exclusive_rename(spark, "s3a")
    with pytest.raises(RuntimeError, match=files.SINGLE_WRITER_SETTING):
        files.require_exclusive_rename(spark, "s3a")


def test_unreferenced_folders_exclude_retained_versions_and_in_progress_writes(
    spark, tmp_path
):
    first_draft = (
        open_snapshot(spark, str(tmp_path)).publish("small", spark.range(1)).draft()
    )
    first_draft.replace(
        "large", spark.range(2).selectExpr("id", "id AS part"), ["part"]
    )
    second_draft = first_draft.commit().draft()
    second_draft.replace("small", spark.range(2))
    second_draft.replace_partitions(
        "large", spark.range(1).selectExpr("id", "id AS part"), ["part"], [(0,)]
    )
    latest_snapshot = second_draft.commit()
    latest_snapshot.draft().replace("small", spark.range(3))

    assert find_unreferenced_folders(latest_snapshot, keep_versions=2) == []
    assert find_unreferenced_folders(latest_snapshot, keep_versions=1) == [
        *first_draft.folders("large", [(0,)]),
        *first_draft.folders("small"),
    ]


def test_scratch_cleanup_removes_only_its_own_folder(spark):
    retained_df = Scratch(spark).table(spark.range(3))
    with Scratch(spark) as scratch:
        scratch.table(spark.range(1))
        root = Path(urlparse(scratch.root).path)
        assert root.parent == Path(spark.conf.get(SHARED_FOLDER_SETTING))
    assert not root.exists()
    assert retained_df.count() == 3


def test_only_table_deletes_tables_from_previous_iterations(spark):
    with Scratch(spark) as scratch:
        df = spark.range(1)
        for _ in range(3):
            df = scratch.only_table(df.union(df))
        assert (df.count(), len(list(Path(urlparse(scratch.root).path).iterdir()))) == (
            8,
            1,
        )


def test_shared_folder_must_be_configured_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=fake_context))


def test_scan_landing_preserves_file_contents(spark, tmp_path):
    # The file contents, including the invalid UTF-8 byte, are synthetic.
    body = "\N{BYTE ORDER MARK} a\r\nb\r\x85\xe9\n"
    (tmp_path / "day-2").mkdir()
    contents = {
        "1.txt": body.encode(),
        "day-2/2": b"a\xffb",
        "3.txt": b"",
        "readme.txt": b"ignored",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    result = collect_sorted(
        scan_landing(spark, str(tmp_path)), "payload_id", "body", "size_bytes"
    )
    assert result == [
        (1, body, 14),
        (2, "a\N{REPLACEMENT CHARACTER}b", 3),
        (None, None, 7),
    ]
