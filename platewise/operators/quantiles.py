"""Exact medians and quantile edges for groups of any size.

Spark's exact `percentile` holds a group's distinct values in one task, and a ranking window sorts the whole group in
one task. This module uses a histogram to find the few narrow buckets containing the target ranks and sorts only those.
The input is read twice, or three times if a bucket is oversized, so cache it if it is costly to compute.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.readings import COARSE_BUCKETS, FINE_BUCKETS, log_bucket
from platewise.operators.merging import join_null_safe
from platewise.session import broadcast_if_small, materialize

DECILES = 10

# A bucket with more rows than this is subdivided once more before a single task sorts its distinct values.
MAX_SORTED_ROWS = 2_000_000


def _histogram(values: DataFrame, groups: Sequence[str], bucket: Column) -> DataFrame:
    """Compute the group size `n` and rank range for each group and `bucket`, which must be order-preserving.

    Ranks run from `below` (inclusive) to `through` (exclusive). Values already filtered to buckets by an earlier pass
    carry their group's `n` and their bucket's rank offset `below`.
    """
    is_prefiltered = "below" in values.columns
    partition_cols = [*groups, "n", "below"] if is_prefiltered else list(groups)
    window = Window.partitionBy(*partition_cols)
    cumulative_count = F.sum("members").over(
        window.orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    )
    group_size, rank_end = (
        (F.col("n"), cumulative_count + F.col("below"))
        if is_prefiltered
        else (F.sum("members").over(window), cumulative_count)
    )
    return (
        values.groupBy(*partition_cols, bucket.alias("step"))
        .agg(F.count("*").alias("members"))
        .withColumns({"n": group_size, "through": rank_end})
        .withColumn("below", F.col("through") - F.col("members"))
    )


def values_at_ranks(
    rows: DataFrame,
    groups: Sequence[str],
    value: str,
    ranks: Sequence[Column],
    max_sorted_rows: int = MAX_SORTED_ROWS,
) -> DataFrame:
    """Return each group's size `n` and an array `picks` of the values at the given zero-based ranks.

    Each rank may refer to `n` and the group columns. `value` must be neither null nor NaN.
    """
    rank_start = F.col("below")
    rank_end = F.col("through")
    rank_conditions = [(rank >= rank_start) & (rank < rank_end) for rank in ranks]
    candidates = values = rows.select(*groups, F.col(value).alias("value"))
    for resolution in (COARSE_BUCKETS, FINE_BUCKETS):
        bucket = log_bucket("value", resolution)
        target_buckets = materialize(
            _histogram(candidates, groups, bucket).filter(reduce(or_, rank_conditions))
        )
        bucket_count, max_bucket_size = target_buckets.select(
            F.count("*"), F.zeroifnull(F.max("members"))
        ).first()
        bucket_lookup = broadcast_if_small(
            target_buckets.drop("members", "through"), bucket_count
        )
        candidates = join_null_safe(
            values.withColumn("step", bucket), bucket_lookup, [*groups, "step"]
        ).drop("step")
        if max_bucket_size <= max_sorted_rows:
            break
    exact_histogram = _histogram(candidates, groups, F.col("value"))
    rank_values = F.array(
        *(
            F.max(F.when(condition, exact_histogram["step"]))
            for condition in rank_conditions
        )
    )
    return exact_histogram.groupBy(*groups, "n").agg(rank_values.alias("picks"))


def medians(rows: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Compute `n_values` and the exact `median_value` per group, averaging the two middle values for even counts."""
    group_size = F.col("n")
    lower = F.get("picks", 0)
    upper = F.get("picks", 1)
    median = F.when(group_size % 2 == 1, lower).otherwise((lower + upper) / 2)
    middle_values = values_at_ranks(
        rows, groups, value, [F.floor((group_size - 1) / 2), F.floor(group_size / 2)]
    )
    return middle_values.select(
        *groups, group_size.alias("n_values"), median.alias("median_value")
    )


def quantile_edges(
    rows: DataFrame, groups: Sequence[str], value: str, bins: int = DECILES
) -> DataFrame:
    """Compute the inner `edges` of equal-frequency bins per group.

    Each edge is the observed value at or just below the interpolated quantile. No value lies between the two, so this
    gives the same bins without rounding error.
    """
    last_rank = F.col("n") - 1
    ranks = [F.floor(k * last_rank / bins) for k in range(1, bins)]
    return (
        values_at_ranks(rows, groups, value, ranks)
        .drop("n")
        .withColumnRenamed("picks", "edges")
    )


def approx_quantile_edges(
    rows: DataFrame,
    groups: Sequence[str],
    value: str,
    bins: int = DECILES,
    rank_error: float = 1e-4,
) -> DataFrame:
    """Approximate `quantile_edges` in a single pass using a mergeable sketch."""
    probabilities = [k / bins for k in range(1, bins)]
    return rows.groupBy(*groups).agg(
        F.percentile_approx(value, probabilities, round(1 / rank_error)).alias("edges")
    )
