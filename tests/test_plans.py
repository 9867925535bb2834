"""Tests for the physical plan properties that determine scalability."""

import re

import pytest

from platewise.operators.attribution import tree_attributions
from platewise.operators.merging import apply_changes, newest
from platewise.operators.metrics import roc_auc
from platewise.operators.projection import accepted_records
from platewise.operators.scoring import predict_proba
from platewise.queries import features, gold, trials
from platewise.schema import FEATURES, PITCH_KEY
from platewise.session import session_settings
from platewise.sources.landing import extract_file_headers
from platewise.sources.snapshot import Snapshot
from tests.builders import build_model, values

# Scale down size thresholds so a few hundred thousand rows behave like a table that is too large to broadcast.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def snapshot(spark, small_snapshot):
    return Snapshot(spark, small_snapshot)


def make_skewed_df(spark):
    return spark.range(0, 300_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS key", "hash(id) AS value"
    )


@pytest.mark.parametrize(
    ("query", "columns", "pushed"),
    [
        (features.training_set, {*PITCH_KEY, *FEATURES, "pitch_call"}, "In(pitch_call"),
        (
            gold.gold_accuracy_report,
            {"pitch_call", "strike_probability"},
            "In(pitch_call",
        ),
        (
            trials.threshold_sweep,
            {"trial_id", "is_strike", "strike_probability"},
            "LessThanOrEqual(strike_probability",
        ),
    ],
)
def test_scans_push_down_filters_and_prune_columns(
    spark, small_snapshot, plan_of, query, columns, pushed
):
    plan = plan_of(query(spark, small_snapshot), "formatted")
    ((filters, schema),) = re.findall(
        r"PushedFilters: (.*)\nReadSchema: struct<(.*)>", plan
    )
    assert pushed in filters
    assert set(re.findall(r"(\w+):", schema)) == columns


def test_headers_are_extracted_across_file_splits_without_sorting(
    spark, tmp_path, plan_of
):
    (tmp_path / "long.csv").write_text(" \n" * 100 + "Outs,Balls\n" + "0,1\n" * 200)
    (tmp_path / "short.csv").write_text("Strikes\n2\n")
    lines_df = spark.read.text(str(tmp_path)).selectExpr(
        "_metadata AS file", "value AS line"
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "128"}):
        headers = values(
            extract_file_headers(lines_df), "file_name", "header_line", "file_size"
        )
    assert headers == [("long.csv", "Outs,Balls", 1_011), ("short.csv", "Strikes", 10)]
    assert "Sort" not in plan_of(extract_file_headers(lines_df))


def test_payload_is_parsed_once_without_python_udfs(snapshot, plan_of):
    plan = plan_of(accepted_records(snapshot.table("bronze_records")).where("outs > 0"))
    assert plan.count("from_json") == 1
    assert "Python" not in plan and "Exchange" not in plan


@pytest.mark.parametrize("apply_model", [predict_proba, tree_attributions])
def test_models_are_applied_in_one_arrow_pass_without_a_shuffle(
    snapshot, plan_of, apply_model
):
    plan = plan_of(apply_model(snapshot.table("silver_pitches"), build_model((0, 1))))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_deduplication_uses_partial_aggregation_before_shuffle(snapshot, plan_of):
    _, before_shuffle = plan_of(newest(snapshot.table("silver_pitches"))).split(
        "Exchange"
    )
    assert "partial_max" in before_shuffle


def test_top_five_per_pitcher_limit_is_applied_before_shuffle(
    spark, small_snapshot, plan_of
):
    _, before_shuffle = plan_of(gold.surprising_calls(spark, small_snapshot)).split(
        "Exchange"
    )
    assert re.search(r"WindowGroupLimit.* 5, Partial", before_shuffle)


def test_roc_auc_uses_one_scan_and_three_shuffles(snapshot, plan_of):
    plan = plan_of(roc_auc(snapshot.table("trial_scores"), ["trial_id"]))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Window ")) == (
        1,
        3,
        2,
    )


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_merge_distributes_skewed_key_across_tasks(spark, adaptive):
    changes_df = spark.range(0, 300_000, 10).selectExpr(
        "nullif(id, 0) AS key", "0 AS value", "'update' AS change_type"
    )
    with session_settings(
        spark, {**CLUSTER_LIKE_SETTINGS, "spark.sql.adaptive.enabled": adaptive}
    ):
        merged_df = apply_changes(
            make_skewed_df(spark), changes_df, ["key"]
        ).selectExpr("*", "spark_partition_id() AS task")
        merged_pdf = merged_df.toPandas()
    assert merged_pdf.merge_action.value_counts().to_dict() == {
        "kept": 180_000,
        "updated": 120_000,
    }
    assert merged_pdf.task.value_counts().max() < 15_000


def test_small_merge_scans_target_once_without_a_shuffle(snapshot, plan_of):
    changes_df = snapshot.table("silver_updates").selectExpr(
        "*", "IF(outs = 0, 'insert', 'update') AS change_type"
    )
    plan = plan_of(
        apply_changes(snapshot.table("silver_pitches"), changes_df, edit_count=10),
        "formatted",
    )
    assert plan.count("silver_pitches.parquet") == 1 and "hashpartitioning" not in plan


@pytest.mark.parametrize(
    ("adaptive", "value", "least_files"),
    [("false", "value", 4), ("false", "0", 4), ("true", "value", 16)],
)
def test_skewed_date_partition_is_written_by_multiple_tasks(
    spark, lake, adaptive, value, least_files
):
    days_table = lake.merge_table("days", {"game_date": "date", "value": "int"})
    df = make_skewed_df(spark).selectExpr(
        "DATE '2025-03-01' + int(key % 20) AS game_date", f"{value} AS value"
    )
    with session_settings(
        spark, {**CLUSTER_LIKE_SETTINGS, "spark.sql.adaptive.enabled": adaptive}
    ):
        days_table.overwrite(df)
    assert (
        sum("=2025" not in path for path in days_table.read().inputFiles())
        >= least_files
    )
