"""Tests for exact order statistics, using sorted values as the reference."""

import math
import random

import pytest
from pyspark.sql import functions as F

from platewise.functions.readings import COARSE_BUCKETS, FINE_BUCKETS, log_bucket
from platewise.operators.quantiles import MAX_SORTED_ROWS, medians, values_at_ranks
from platewise.session import create_literal_df
from tests.builders import values

COLUMNS = {"name": "string", "reading": "double"}

_rng = random.Random(1)
GROUPS = {
    "ordinary": [_rng.gauss(0, 1) for _ in range(501)],
    "tied": [_rng.choice([0.5, 0.5, 0.5, 0.75]) for _ in range(400)],
    "crowded": [1 + _rng.randrange(10**6) * 2**-40 for _ in range(300)],
    "extreme": [
        -math.inf,
        -1.7e308,
        -5e-324,
        0.0,
        5e-324,
        1e-300,
        1.0,
        math.nextafter(1, 2),
        1.7e308,
        math.inf,
    ]
    * 3,
    None: [7.0],
}


@pytest.fixture(scope="module")
def readings(spark):
    return create_literal_df(
        spark,
        [(name, value) for name, group in GROUPS.items() for value in group],
        COLUMNS,
    )


@pytest.mark.parametrize("max_sorted_rows", [MAX_SORTED_ROWS, 1])
def test_values_at_ranks_match_sorted_group(readings, max_sorted_rows):
    ranks = [F.expr(f"{k} * (n - 1) div 10") for k in range(11)]
    rows = values_at_ranks(
        readings, ["name"], "reading", ranks, max_sorted_rows
    ).collect()
    assert {row.name: row.picks for row in rows} == {
        name: [sorted(group)[k * (len(group) - 1) // 10] for k in range(11)]
        for name, group in GROUPS.items()
    }


@pytest.mark.parametrize("resolution", [COARSE_BUCKETS, FINE_BUCKETS])
def test_log_bucket_is_non_decreasing(readings, resolution):
    buckets = [
        bucket
        for _, bucket in values(readings, "reading", log_bucket("reading", resolution))
    ]
    assert buckets == sorted(buckets)


def test_median_of_even_sized_group_averages_middle_values(spark):
    rows = [("even", value) for value in (9.0, 1.0, 2.0, -math.inf)] + [
        ("odd", value) for value in (1.0, 9.0, 2.0)
    ]
    assert values(
        medians(create_literal_df(spark, rows, COLUMNS), ["name"], "reading")
    ) == [("even", 4, 1.5), ("odd", 3, 2)]
