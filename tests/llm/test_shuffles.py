"""Tests for lookup joins, global positions and connected components."""

import random

import pytest

from platewise.llm import shuffles
from platewise.llm.components import connected_components
from platewise.llm.shuffles import LookupTable, with_global_position
from platewise.session import session_settings, create_literal_df
from tests.builders import values

NO_AQE_OR_BROADCAST_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "20",
}


def test_shuffle_lookup_spreads_skewed_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(shuffles, "MAX_BROADCAST_BYTES", 0)
    df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, NULL, id) AS key")
    with session_settings(spark, NO_AQE_OR_BROADCAST_SETTINGS):
        joined_df = LookupTable(df.groupBy("key").count(), ["key"], "count").join(
            df, "id"
        )
        actual = joined_df.selectExpr(
            "count AS copies", "spark_partition_id() AS task"
        ).toPandas()
    assert actual.copies.value_counts().to_dict() == {1: 20_000, 10_000: 10_000}
    assert actual.task.value_counts().max() < 2_000


@pytest.mark.parametrize("size", [0, 1_000])
def test_global_positions_follow_sort_order_across_partitions(spark, size):
    df = spark.range(size).selectExpr("hash(id) % 300 AS value")
    with session_settings(spark, NO_AQE_OR_BROADCAST_SETTINGS):
        actual = values(with_global_position(df, ["value"]), "position", "value")
    assert (
        actual == list(enumerate(sorted(value for _, value in actual)))
        and len(actual) == size
    )


def test_connected_components_of_long_chain_star_and_self_loops(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((150, leaf) for leaf in range(100, 200)),
        (7, 7),
        (500, 500),
    ]
    components_df = connected_components(
        create_literal_df(spark, edges, {"a": "bigint", "b": "bigint"})
    )
    assert values(components_df) == [
        *((node, 0) for node in range(1, 60)),
        *((node, 100) for node in range(101, 200)),
    ]
