"""Calibration (reliability) curves that compare predicted probabilities with observed strike rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.calls import STRIKE, count_called
from platewise.functions.readings import bin_index
from platewise.operators.merging import join_null_safe
from platewise.operators.quantiles import DECILES, approx_quantile_edges, quantile_edges
from platewise.session import materialize_lookup


def calibration_curve(
    scores: DataFrame,
    group_cols: Sequence[str],
    num_bins: int = DECILES,
    approximate: bool = False,
) -> DataFrame:
    """Compute a calibration curve with one row per group and quantile `bin`.

    Each row has `upper_edge`, `examples`, `called_strikes`, `mean_predicted` and `observed_rate`.
    A probability on an edge falls in the lower bin, so ties share a bin. Empty bins are omitted.
    With `approximate`, the edges come from a single-pass sketch; the per-bin statistics are still exact.
    """
    compute_edges = approx_quantile_edges if approximate else quantile_edges
    edges = materialize_lookup(
        compute_edges(scores, group_cols, "strike_probability", num_bins)
    )
    return (
        join_null_safe(scores, edges, group_cols)
        .withColumn(
            "bin", bin_index(F.col("strike_probability"), F.col("edges"), num_bins - 1)
        )
        .groupBy(*group_cols, "bin")
        .agg(
            F.max(F.coalesce(F.get("edges", "bin"), F.lit(1.0))).alias("upper_edge"),
            F.count("*").alias("examples"),
            count_called(STRIKE).alias("called_strikes"),
            F.avg("strike_probability").alias("mean_predicted"),
            F.avg("is_strike").alias("observed_rate"),
        )
    )
