"""Tests for bronze ingestion from a real landing folder. Files are synthetic, and some are deliberately malformed."""

import json
import os
import threading
from functools import partial

import pytest

from platewise.errors import PlatewiseError
from platewise.plans.replay import interrupt_and_resume
from platewise.session import session_settings
from platewise.sources import files
from platewise.sources.lakehouse import Lakehouse
from platewise.sources.tables import AppendTable
from platewise.streaming.bronze import import_records, ingest_to_bronze
from tests.builders import BRONZE_EXPORT, day, record, table, values


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing zone"
    folder.mkdir()
    return folder


def read_payloads(lake):
    return [json.loads(text) for (text,) in values(lake.bronze.read(), "to_json(data)")]


def test_parses_each_file_with_its_own_header(lake, landing):
    (landing / "a.csv").write_bytes(b"Id,Tilt\n001,8:15\n001,8:15\n")
    (landing / "b.csv").write_bytes(
        b'\xef\xbb\xbf\r\n  \r\nNotes,Id\r\n"low, ""away""",002,surplus\r\n\r\n,003'
    )
    (landing / "header.csv").write_bytes(b"Id\n")
    (landing / "empty.csv").write_bytes(b"")
    assert ingest_to_bronze(lake, str(landing)).bronze_rows == 4
    assert read_payloads(lake) == [
        {"Id": "001", "Tilt": "8:15"},
        {"Id": "001", "Tilt": "8:15"},
        {"Id": "002", "Notes": 'low, "away"'},
        {"Id": "003", "Notes": None},
    ]


def test_ingests_only_visible_top_level_csv_files_and_records_lineage(
    spark, lake, landing
):
    (landing / "folder.csv").mkdir()
    for name in (
        "a b+c%41 [1].csv",
        ".hidden.csv",
        "_hidden.csv",
        "a.CSV",
        "a.csv.tmp",
        "folder.csv/a.csv",
    ):
        (landing / name).write_text("Id\n1\n")
        os.utime(landing / name, (0, day(0).timestamp()))
    report = ingest_to_bronze(lake, str(landing))
    lineage = (
        "data:Id::int",
        "file_path",
        "file_name",
        "file_size",
        "unix_seconds(file_modification_time)",
    )
    assert values(spark.table(report.bronze_table), *lineage) == [
        (
            1,
            f"file:{landing}/a b+c%41 [1].csv",
            "a b+c%41 [1].csv",
            5,
            day(0).timestamp(),
        )
    ]


def test_non_ascii_file_name_raises_in_ascii_locale(lake, landing, monkeypatch):
    monkeypatch.setattr(files, "_file_name_encoding", lambda _: "US-ASCII")
    (landing / "plain.csv").write_text("Id\n1\n")
    assert ingest_to_bronze(lake, str(landing)).bronze_rows == 1
    (landing / "caf\N{LATIN SMALL LETTER E WITH ACUTE}.csv").write_text("Id\n2\n")
    with pytest.raises(PlatewiseError, match="LC_ALL"):
        ingest_to_bronze(lake, str(landing))


def test_incremental_run_ingests_late_files_and_skips_overwritten_files(lake, tmp_path):
    landing = tmp_path / "not there yet"
    assert ingest_to_bronze(lake, str(landing)).bronze_rows == 0
    (landing / "a.csv").write_text("Id\n1\n")
    ingest_to_bronze(lake, str(landing))
    (landing / "a.csv").write_text("Id\n2\n")
    (landing / "late.csv").write_text("Id\n3\n")
    os.utime(landing / "late.csv", (0, day(-400).timestamp()))
    ingest_to_bronze(lake, str(landing))
    assert read_payloads(lake) == [{"Id": "1"}, {"Id": "3"}]


def test_interrupted_run_resumes_with_same_file_batch_time(spark, landing):
    lake = Lakehouse.scratch(spark, max_files_per_batch=1)
    for number in range(3):
        (landing / f"{number}.csv").write_text(f"Id\n{number}\n")
    assert (
        interrupt_and_resume(partial(ingest_to_bronze, lake, str(landing))).bronze_rows
        == 3
    )
    timestamp_counts = (
        "count(DISTINCT file_batch_time)",
        "count(DISTINCT last_update_time)",
    )
    assert values(lake.bronze.read(), *timestamp_counts) == [(1, 3)]
    (landing / "later.csv").write_text("Id\n3\n")
    ingest_to_bronze(lake, str(landing))
    assert values(lake.bronze.read(), *timestamp_counts) == [(2, 4)]


def test_checkpoint_loss_does_not_duplicate_records(lake, landing):
    (landing / "a.csv").write_text("Id\n1\n")
    ingest_to_bronze(lake, str(landing))
    lake.reset_progress(lake.bronze_table)
    (landing / "b.csv").write_text("Id\n2\n")
    assert ingest_to_bronze(lake, str(landing)).bronze_rows == 2


def test_new_batch_does_not_rescan_existing_records(spark, lake, landing, monkeypatch):
    import_records(lake, table(spark, [record(1)], BRONZE_EXPORT), "export")
    original_read = AppendTable.read
    scanned_partitions = []

    def spy_read(self, partitions=None):
        if (
            self is lake.bronze
            and threading.current_thread() is not threading.main_thread()
        ):
            scanned_partitions.append(partitions)
        return original_read(self, partitions)

    monkeypatch.setattr(AppendTable, "read", spy_read)
    for number in range(2):
        (landing / f"{number}.csv").write_text(f"Id\n{number}\n")
        ingest_to_bronze(lake, str(landing))
    assert scanned_partitions == [["export"]]


@pytest.mark.parametrize("max_header_bytes", [0, 2**20])
def test_large_file_is_split_across_tasks_without_data_loss(
    spark, lake, landing, monkeypatch, max_header_bytes
):
    monkeypatch.setattr(
        "platewise.sources.landing.MAX_BROADCAST_HEADER_BYTES", max_header_bytes
    )
    monkeypatch.setattr("platewise.sources.landing._PART_BYTES", 20_000)
    (landing / "large.csv").write_text(
        "\n" * 30_000 + "Id,Twice\n" + "".join(f"{n},{2 * n}\n" for n in range(20_000))
    )
    cluster_like_settings = {
        "spark.sql.files.maxPartitionBytes": "20k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, cluster_like_settings):
        ingest_to_bronze(lake, str(landing))
    bronze_df = lake.bronze.read()
    assert len(bronze_df.inputFiles()) > 5
    checks = (
        "count(*)",
        "count(DISTINCT data:Id::int)",
        "every(data:Twice::int = 2 * data:Id::int)",
    )
    assert values(bronze_df, *checks) == [(20_000, 20_000, True)]


def test_schema_evolution_adds_metadata_column_without_rewriting_files(
    spark, lake, landing
):
    import_records(
        lake, table(spark, [record(1, file="old.csv")], BRONZE_EXPORT), "export"
    )
    old_files = set(lake.bronze.read().inputFiles())
    (landing / "new.csv").write_text("Id\n1\n")
    manifest_df = spark.sql("SELECT 'new.csv' AS stored_name, 'north field' AS sender")
    ingest_to_bronze(lake, str(landing), manifest_df)
    senders = dict(values(spark.table(lake.bronze.name), "file_name", "sender"))
    assert senders == {"new.csv": "north field", "old.csv": None}
    assert old_files < set(lake.bronze.read().inputFiles())
