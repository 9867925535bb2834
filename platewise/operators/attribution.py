"""SHAP feature attribution: each feature's contribution to a pitch's predicted log-odds."""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.columns import explode_arrays
from platewise.models.ensemble import TreeEnsemble, feature_matrix
from platewise.models.shapley import shapley_values
from platewise.operators.features import with_decile_bins
from platewise.operators.splits import DEFAULT_SEED, with_random_draws
from platewise.schema import FEATURES
from platewise.session import materialize, ensure_min_partitions

# A sample is large enough once this many standard errors fit within the error tolerance for every feature.
_STANDARD_ERRORS = 5
_SAMPLE_GROWTH = 4

# Leaf lookup tables are rebuilt for each batch, so batches are concatenated up to roughly this many rows.
_EXPLAINED_AT_ONCE = 60_000

# Above this node count, building the lookup tables takes seconds, which justifies the memory cost of larger batches.
_LARGE_MODEL_NODES = 10_000
_EXPLAINED_AT_ONCE_IF_LARGE = 200_000


def _concat_small_batches(
    batches: Iterable[Sequence[pa.Array]], batch_size: int
) -> Iterator[np.ndarray]:
    """Yield a task's Arrow batches as feature matrices, in order, concatenating small ones to reach `batch_size`."""
    buffer, buffered_rows = [], 0
    for columns in batches:
        buffer.append(feature_matrix(columns))
        buffered_rows += len(columns[0])
        if buffered_rows >= batch_size:
            yield np.hstack(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield np.hstack(buffer)


def coalesce_for_attribution(pitches: DataFrame, size: int) -> DataFrame:
    """Coalesce `size` stored pitches to about one batch per task, without a shuffle.

    The target partition count is a multiple of the default parallelism, so each wave of tasks uses every core.
    """
    cores = pitches.sparkSession.sparkContext.defaultParallelism
    return pitches.coalesce(
        cores * max(1, math.ceil(size / (cores * _EXPLAINED_AT_ONCE_IF_LARGE)))
    )


def tree_attributions(
    pitches: DataFrame, model: TreeEnsemble, carry: Sequence[str] = ()
) -> DataFrame:
    """Compute exact SHAP values, one row per pitch and feature, without a shuffle.

    Returns the `carry` columns plus `feature`, `feature_value`, `shap_value` and `base_value`.
    A pitch's SHAP values and the base value sum to its margin.
    """
    batch_size = (
        _EXPLAINED_AT_ONCE_IF_LARGE
        if len(model.node_no) > _LARGE_MODEL_NODES
        else _EXPLAINED_AT_ONCE
    )

    @F.arrow_udf("array<double>")
    def tree_shap(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for features in _concat_small_batches(batches, batch_size):
            values = shapley_values(model, features)
            yield pa.ListArray.from_arrays(
                np.arange(0, values.size + 1, len(features)), values.T.ravel()
            )

    per_feature = explode_arrays(
        feature=F.lit(list(FEATURES)),
        feature_value=F.array(*FEATURES),
        shap_value=F.col("shap"),
    )
    base_value = F.lit(model.expected_margin()).alias("base_value")
    return pitches.withColumn("shap", tree_shap(*FEATURES)).select(
        *carry, per_feature, base_value
    )


def mean_abs_attribution(attributions: DataFrame) -> DataFrame:
    """Aggregate by feature into `pitches`, `mean_abs_shap`, its `standard_error` and the signed `mean_shap`."""
    abs_shap = F.abs("shap_value")
    pitch_count = F.count("*")
    return attributions.groupBy("feature").agg(
        pitch_count.alias("pitches"),
        F.avg(abs_shap).alias("mean_abs_shap"),
        (F.stddev_samp(abs_shap) / F.sqrt(pitch_count)).alias("standard_error"),
        F.avg("shap_value").alias("mean_shap"),
    )


def importance_ranking(attributions: DataFrame) -> DataFrame:
    """Return `mean_abs_attribution` with a 1-based `importance_rank`.

    The unpartitioned window is safe because its input has only one row per feature.
    """
    rank = F.row_number().over(Window.orderBy(F.desc("mean_abs_shap"), "feature"))
    return mean_abs_attribution(attributions).withColumn("importance_rank", rank)


def sampled_importance(
    pitches: DataFrame,
    model: TreeEnsemble,
    first_sample: int = 10_000,
    relative_error: float = 0.05,
    absolute_error: float = 0.002,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute `importance_ranking` on a uniform sample, adding the total row count as `population`.

    The sample grows until each feature's mean is safely within the error tolerance, so the attribution cost depends
    on the model rather than the table size. Sampling depends on the seed and the rows, not on their partitioning.
    """
    total_rows = pitches.count()
    draws = (
        materialize(with_random_draws(pitches.select(*FEATURES), seed))
        if total_rows > first_sample
        else None
    )
    converged = (
        _STANDARD_ERRORS * F.col("standard_error")
        <= relative_error * F.col("mean_abs_shap") + absolute_error
    )
    sample_size = first_sample
    while True:
        sample = (
            pitches
            if sample_size >= total_rows
            else draws.filter(F.pmod("draw", F.lit(total_rows)) < sample_size)
        )
        ranking = materialize(
            importance_ranking(tree_attributions(ensure_min_partitions(sample), model))
        )
        if sample_size >= total_rows or ranking.filter(converged).count() == len(
            FEATURES
        ):
            return ranking.withColumn("population", F.lit(total_rows).cast("bigint"))
        sample_size *= _SAMPLE_GROWTH


def attribution_by_feature_value(pitches: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Compute the count, mean and range of SHAP values per feature and value decile, like a binned beeswarm plot."""
    return (
        with_decile_bins(
            tree_attributions(ensure_min_partitions(pitches), model), pitches
        )
        .groupBy("feature", "value_bin")
        .agg(
            F.count("*").alias("pitches"),
            F.avg("shap_value").alias("mean_shap"),
            F.min("shap_value").alias("min_shap"),
            F.max("shap_value").alias("max_shap"),
        )
    )
