"""Tests for the Parquet tables: which files a write modifies, and recovery from interrupted writes."""

import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from platewise.errors import PlatewiseError
from platewise.operators.merging import DELETE, INSERT, UPDATE
from platewise.plans.replay import InjectedFailure
from platewise.schema import BRONZE, GOLD, SILVER, SILVER_CHANGES
from platewise.sources import files
from platewise.sources.lakehouse import Lakehouse
from platewise.sources.tables import PARTITION_GRAINS, MergeTable
from tests.builders import pitch, rows_read_from, stopped_in, table, values

APRIL = date(2025, 4, 15)
ID_COLUMNS = {"id": "bigint"}


def test_set_up_creates_empty_tables_with_declared_schemas(spark, lake, tmp_path):
    names = lake.set_up(str(tmp_path / "landing"))
    assert replace(lake).set_up(str(tmp_path / "landing")) == names
    assert (tmp_path / "landing").is_dir()
    assert (len(BRONZE), len(SILVER), len(GOLD)) == (7, 62, 35)
    for layer, schema in (
        (lake.bronze, BRONZE),
        (lake.silver, SILVER),
        (lake.gold, GOLD),
    ):
        assert spark.table(layer.name).drop(layer.partition).dtypes == list(
            schema.items()
        )
        assert spark.table(layer.name).isEmpty()


def test_append_is_idempotent_per_load_id(spark, lake):
    log = lake.append_table("log", ID_COLUMNS)
    log.append(spark.range(2), "first")
    log.append(spark.range(50), "first")
    log.append(spark.range(1), "second")
    assert values(spark.table(log.name)) == [(0, "first"), (0, "second"), (1, "first")]
    assert values(log.read(["second", "absent"])) == [(0,)]


def test_interrupted_append_is_not_visible_and_can_be_retried(spark, lake):
    log = lake.append_table("log", ID_COLUMNS)
    with stopped_in(files, "move"):
        log.append(spark.range(1), "first")
    assert log.read().isEmpty() and not log.holds("first")
    log.append(spark.range(2), "first")
    assert values(log.read()) == [(0,), (1,)]


@pytest.mark.parametrize("grain", PARTITION_GRAINS)
def test_merge_rewrites_only_partitions_with_updates(spark, grain):
    silver = Lakehouse.scratch(spark, partition_grain=grain).silver
    silver.overwrite(
        table(
            spark,
            [
                pitch(1),
                pitch(2, game_date=None, outs=1),
                pitch(3, game_date=None, outs=1),
            ],
        )
    )
    unchanged_files = {path for path in silver.read().inputFiles() if "=2025" in path}
    source_rows = [
        pitch(2, game_date=None),
        pitch(4),
        pitch(5, game_date=APRIL),
        pitch(6, game_date=None),
    ]
    silver.merge(table(spark, source_rows))
    assert unchanged_files and unchanged_files < set(silver.read().inputFiles())
    assert values(
        silver.read_with_bookkeeping(), "pitch_of_pa", "outs", "merge_action"
    ) == [
        (1, None, None),
        (2, None, "updated"),
        (3, 1, None),
        *((number, None, "inserted") for number in (4, 5, 6)),
    ]
    assert values(spark.table(silver.name), *SILVER) == values(silver.read())
    assert not any(Path(f"{silver.path}.staging").iterdir())


def test_small_merge_reads_affected_partitions_once(spark, lake):
    silver = lake.silver
    null_key_row = pitch(None, game_date=None, outs=0)
    silver.overwrite(
        table(
            spark,
            [
                null_key_row,
                null_key_row,
                *(pitch(number, outs=0) for number in (1, 1, 2, 2)),
            ],
        )
    )
    changes = [
        pitch(None, game_date=None, change_type=UPDATE),
        pitch(2, change_type=DELETE),
    ]
    with rows_read_from(silver) as read_count:
        silver.apply(table(spark, [], SILVER_CHANGES))
        silver.apply(
            table(spark, [*changes, pitch(3, change_type=INSERT)], SILVER_CHANGES)
        )
    assert values(
        silver.read_with_bookkeeping(), "pitch_of_pa", "outs", "merge_action"
    ) == [
        *[(None, None, "updated")] * 2,
        *[(1, 0, None)] * 2,
        (3, None, "inserted"),
    ]
    assert read_count.value == 6


def test_small_merges_do_not_accumulate_files_or_leak_settings(spark, lake):
    lake.silver.overwrite(table(spark, [pitch(0)]))
    for number in (1, 2, 3):
        lake.silver.merge(table(spark, [pitch(0, outs=number), pitch(number)]))
    assert values(lake.silver.read(), "pitch_of_pa", "outs") == [
        (0, 3),
        (1, None),
        (2, None),
        (3, None),
    ]
    assert len(lake.silver.read().inputFiles()) <= 2
    assert spark.conf.get("spark.sql.files.minPartitionNum") is None


def test_small_merge_upserts_into_many_date_partitions(spark, lake):
    days = [date(2025, 3, number) for number in range(1, 25)]
    lake.silver.overwrite(
        table(spark, [pitch(n, game_date=day, outs=0) for day in days for n in (1, 2)])
    )
    lake.silver.merge(
        table(
            spark, [pitch(n, game_date=day, outs=1) for n in (2, 3, 4) for day in days]
        )
    )
    expected = [(day, day, n, int(n > 1)) for day in days for n in (1, 2, 3, 4)]
    assert (
        values(
            spark.table(lake.silver.name),
            "game_day",
            "game_date",
            "pitch_of_pa",
            "outs",
        )
        == expected
    )


def test_updated_partition_is_written_once_and_old_files_are_retained(spark, lake):
    silver = lake.silver
    silver.overwrite(table(spark, [pitch(1, outs=0), pitch(2, outs=0)]))

    def list_parquet_files(directory):
        return {path.name for path in Path(directory).rglob("*.parquet")}

    old_files = list_parquet_files(silver.path)
    with stopped_in(MergeTable, "_replace"):
        silver.merge(table(spark, [pitch(1, outs=1)]))
    staged_files = list_parquet_files(f"{silver.path}.staging")
    silver.recover()
    assert (
        list_parquet_files(silver.path),
        list_parquet_files(f"{silver.path}.replaced"),
    ) == (staged_files, old_files)


def test_delete_drops_empty_partitions_from_catalog(spark, lake):
    silver = lake.silver
    silver.overwrite(
        table(
            spark,
            [
                pitch(1),
                pitch(1),
                pitch(2),
                pitch(3, game_date=None),
                pitch(4, game_date=APRIL),
            ],
        )
    )
    silver.delete(
        table(
            spark,
            [pitch(1), pitch(3, game_date=None), pitch(4, game_date=APRIL), pitch(9)],
        )
    )
    assert values(spark.table(silver.name), "pitch_of_pa") == [(2,)]
    assert values(spark.sql(f"SHOW PARTITIONS {silver.name}")) == [
        ("game_day=2025-03-01",)
    ]


def test_unchanged_rows_are_recovered_after_failed_partition_replacement(
    spark, lake, monkeypatch
):
    silver = lake.silver
    silver.overwrite(table(spark, [pitch(1, outs=0), pitch(2, outs=0)]))
    source_df = table(spark, [pitch(2, outs=1), pitch(3, outs=1, game_date=APRIL)])

    def delete_partition_and_fail(*_):
        shutil.rmtree(f"{silver.path}/game_day=2025-03-01")
        raise InjectedFailure

    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(MergeTable, "_replace", delete_partition_and_fail)
        silver.merge(source_df)
    assert (1,) not in values(silver.read(), "pitch_of_pa")

    silver.merge(source_df)
    assert values(silver.read(), "pitch_of_pa", "outs") == [(1, 0), (2, 1), (3, 1)]


def test_recovered_merge_does_not_overwrite_later_merges(spark, lake):
    silver = lake.silver
    silver.overwrite(table(spark, [pitch(1, outs=0)]))
    with stopped_in(MergeTable, "_replace"):
        silver.merge(table(spark, [pitch(1, outs=1)]))
    silver.merge(table(spark, [pitch(1, outs=2)]))
    assert values(lake.pitches(), "outs") == [(2,)]


def test_orphaned_task_output_is_not_committed_by_next_job(spark, lake):
    df = table(spark, [pitch(1)])
    df.write.parquet(
        f"{lake.silver.path}/_temporary/0/task_202501010000_0001_m_000000/game_day=2025-03-01"
    )
    lake.silver.merge(df)
    assert lake.silver.read().count() == 1


def test_existing_data_is_readable_from_another_namespace(spark, tmp_path):
    first_lake = Lakehouse(spark, str(tmp_path / "a lake"), "first_catalog")
    first_lake.silver.overwrite(table(spark, [pitch(1), pitch(2, game_date=None)]))
    assert replace(first_lake).silver.read().count() == 2
    assert (
        spark.table(replace(first_lake, namespace="second_catalog").silver.name).count()
        == 2
    )


def test_rejects_mismatched_partitioning_location_or_schema(spark, lake, tmp_path):
    lake.silver.overwrite(table(spark, [pitch(1)]))
    with pytest.raises(PlatewiseError, match="partitioned by"):
        replace(lake, partition_grain="month").pitches()
    with pytest.raises(PlatewiseError, match="is stored at"):
        replace(lake, root=str(tmp_path)).pitches()
    with pytest.raises(PlatewiseError, match="lack the columns.*outs"):
        lake.silver.merge(table(spark, [pitch(1)]).drop("outs"))


def test_rejects_path_traversal_in_table_names_and_load_ids(spark, lake):
    with pytest.raises(ValueError, match="letter"):
        replace(lake, gold_table="../gold")
    with pytest.raises(ValueError, match="load id"):
        lake.append_table("log", ID_COLUMNS).append(spark.range(1), "x/..")
