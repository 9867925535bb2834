"""Tests for shared storage, size limits, and recovery from task failures and cache loss."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter

from platewise.errors import PlatewiseError, SizeLimitError
from platewise.operators.splits import stratified_split
from platewise.session import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    collect_bounded,
    materialize,
    session_settings,
    get_shared_dir,
)
from platewise.sources import files
from tests.builders import day, pitch, table, values


def fail_first_attempt(df):
    """Return the rows unchanged, but fail each task's first attempt after it has emitted its output."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("A made-up loss of an executor.")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def test_materialize_checkpoints_to_configured_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(5))
    assert set(checkpoint_dir.glob("*/rdd-*")) - before
    assert materialized_df.count() == 5


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(PlatewiseError, match=r"spark\.checkpoint\.dir"):
        get_shared_dir(cluster_session)


def test_managed_folder_rejects_existing_dir(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.ManagedFolder(spark, str(tmp_path))


def test_oversized_df_is_neither_broadcast_nor_truncated(spark):
    df = spark.range(3)
    assert broadcast_if_small(df, MAX_BROADCAST_ROWS + 1) is df
    assert len(collect_bounded(df, 3, "rows")) == 3
    with pytest.raises(SizeLimitError):
        collect_bounded(df, 2, "rows")


def test_settings_are_restored_after_a_failure(spark):
    with pytest.raises(KeyError), session_settings(
        spark, {"spark.sql.shuffle.partitions": "3"}
    ):
        raise KeyError
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_split_is_deterministic_across_task_retries(spark):
    examples_df = spark.range(0, 500, numPartitions=2).selectExpr(
        "id", "int(id % 3 = 0) AS is_strike"
    )
    assert values(stratified_split(fail_first_attempt(examples_df)).rows) == values(
        stratified_split(examples_df).rows
    )


def test_merge_tolerates_task_retries_and_cache_loss(spark, lake, monkeypatch):
    lake.silver.overwrite(table(spark, [pitch(1, outs=0), pitch(2, outs=0)]))
    original_write = DataFrameWriter.parquet

    def clear_cache_and_write(*args):
        spark.catalog.clearCache()
        original_write(*args)

    monkeypatch.setattr(DataFrameWriter, "parquet", clear_cache_and_write)
    source_df = table(
        spark,
        [pitch(2, outs=1), pitch(3, outs=1), pitch(4, outs=1, game_date=day(9).date())],
    )
    lake.silver.merge(fail_first_attempt(source_df.coalesce(1)))
    assert values(lake.silver.read(), "pitch_of_pa", "outs") == [
        (1, 0),
        (2, 1),
        (3, 1),
        (4, 1),
    ]
