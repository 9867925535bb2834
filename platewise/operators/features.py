"""Training set construction, feature profiling and drift detection."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.calls import (
    BALL,
    CALL_LABELS,
    STRIKE,
    actual_label,
    count_called,
    is_taken,
)
from platewise.functions.readings import bin_index, is_finite, is_missing
from platewise.operators.quantiles import DECILES, medians, quantile_edges
from platewise.schema import FEATURES, PITCH_KEY
from platewise.session import create_literal_df

MISSING_BIN = -1

# Additive smoothing applied to every bin count, so that the PSI stays finite when a bin is empty.
_DRIFT_SMOOTHING = 0.5


def taken_pitches(pitches: DataFrame) -> DataFrame:
    """Filter to pitches called by the umpire and add the call as the `is_strike` label."""
    return pitches.filter(is_taken()).withColumn("is_strike", actual_label())


def training_set(silver: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Select the pitch key, features and label of every taken pitch. Rows with missing values are kept unchanged."""
    return taken_pitches(silver).select(*PITCH_KEY, *features, "is_strike")


def label_balance(examples: DataFrame) -> DataFrame:
    """Summarize the training set in one row: row count, class balance and number of rows with a missing feature."""
    return examples.agg(
        F.count("*").alias("n_rows"),
        count_called(STRIKE).alias("called_strikes"),
        count_called(BALL).alias("called_balls"),
        F.avg("is_strike").alias("strike_rate"),
        F.count_if(reduce(or_, map(is_missing, FEATURES))).alias("incomplete_rows"),
    )


def pitch_call_labels(silver: DataFrame) -> DataFrame:
    """Return each distinct `pitch_call` with its label and share; `near_miss` flags taken pitches lost to a typo."""
    normalized_call = F.lower(F.regexp_replace("pitch_call", "[^A-Za-z]", ""))
    matches_taken_call = normalized_call.isin([call.lower() for call in CALL_LABELS])
    return (
        silver.groupBy("pitch_call")
        .agg(F.count("*").alias("pitches"))
        .select(
            "pitch_call",
            actual_label().alias("actual_is_strike"),
            (F.isnotnull("pitch_call") & matches_taken_call & ~is_taken()).alias(
                "near_miss"
            ),
            "pitches",
            (F.col("pitches") / silver.select(F.count("*")).scalar()).alias("share"),
        )
    )


def feature_values(
    df: DataFrame, carry: Sequence[str] = (), features: Sequence[str] = FEATURES
) -> DataFrame:
    """Unpivot to one row per pitch and feature, with `feature`, `feature_value` and the `carry` columns."""
    return df.unpivot(list(carry), list(features), "feature", "feature_value")


def non_missing_feature_values(
    df: DataFrame, carry: Sequence[str] = (), features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return `feature_values` with missing values filtered out."""
    return feature_values(df, carry, features).filter(~is_missing("feature_value"))


def _include_all_features(feature_stats: DataFrame) -> DataFrame:
    """Add a row with nulls and `n_values` 0 for each absent feature. Expects at most one input row per feature."""
    names = create_literal_df(
        feature_stats.sparkSession,
        [(feature,) for feature in FEATURES],
        {"feature": "string"},
    )
    return names.join(F.broadcast(feature_stats), "feature", "left").fillna(
        {"n_values": 0}
    )


def feature_medians(df: DataFrame) -> DataFrame:
    """Compute each feature's exact median and value count, excluding missing values but including infinities."""
    return _include_all_features(
        medians(non_missing_feature_values(df), ["feature"], "feature_value")
    )


def approx_feature_medians(df: DataFrame, rank_error: float = 2e-4) -> DataFrame:
    """Estimate each feature's median in one pass with a mergeable sketch. Value counts are exact."""
    median = F.percentile_approx("feature_value", 0.5, round(1 / rank_error))
    feature_stats = (
        non_missing_feature_values(df)
        .groupBy("feature")
        .agg(F.count("*").alias("n_values"), median.alias("approx_median"))
    )
    return _include_all_features(feature_stats)


def feature_profile(examples: DataFrame) -> DataFrame:
    """Count null, NaN, infinite and finite values per feature and label, with summary statistics of the finite ones."""
    value = F.col("feature_value")
    finite_value = F.when(is_finite(value), value)
    return (
        feature_values(examples, ["is_strike"])
        .groupBy("feature", "is_strike")
        .agg(
            F.count_if(F.isnull(value)).alias("null_values"),
            F.count_if(F.isnan(value)).alias("nan_values"),
            F.count_if(F.abs(value) == math.inf).alias("infinite_values"),
            F.count(finite_value).alias("finite_values"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            F.avg(finite_value).alias("mean_value"),
            F.stddev_samp(finite_value).alias("stddev_value"),
        )
    )


def with_decile_bins(values: DataFrame, baseline: DataFrame) -> DataFrame:
    """Add `value_bin` to `feature_values` output: the value's decile in `baseline`, or `MISSING_BIN` if missing."""
    feature_edges = quantile_edges(
        non_missing_feature_values(baseline), ["feature"], "feature_value"
    )
    decile = bin_index(F.col("feature_value"), F.col("edges"), DECILES - 1)
    return (
        values.join(F.broadcast(feature_edges), "feature", "left")
        .withColumn(
            "value_bin",
            F.when(is_missing("feature_value"), MISSING_BIN).otherwise(decile),
        )
        .drop("edges")
    )


def _bin_counts(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Count baseline (`old`) and current (`new`) pitches per feature and bin, including empty bins."""
    combined = baseline.select(
        *FEATURES, F.lit(1).alias("old"), F.lit(0).alias("new")
    ).unionByName(
        current.select(*FEATURES, F.lit(0).alias("old"), F.lit(1).alias("new"))
    )
    empty_bins = create_literal_df(
        baseline.sparkSession,
        [
            (feature, value_bin, 0, 0)
            for feature in FEATURES
            for value_bin in (MISSING_BIN, *range(DECILES))
        ],
        {"feature": "string", "value_bin": "int", "old": "int", "new": "int"},
    )
    return (
        with_decile_bins(feature_values(combined, ["old", "new"]), baseline)
        .drop("feature_value")
        .unionByName(empty_bins)
        .groupBy("feature", "value_bin")
        .agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    )


def feature_drift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Compute each feature's population stability index (PSI) and its missing rate in both datasets.

    `current` is compared against the deciles of `baseline`. Missing values get their own bin, since a sensor that
    stops reporting also counts as drift.
    """

    def smoothed_share(count_col: str) -> Column:
        smoothed = F.col(count_col) + _DRIFT_SMOOTHING
        return smoothed / F.sum(smoothed).over(Window.partitionBy("feature"))

    def missing_rate(count_col: str) -> Column:
        return F.try_divide(
            F.sum(F.when(F.col("value_bin") == MISSING_BIN, F.col(count_col))),
            F.sum(count_col),
        )

    baseline_share = F.col("old_share")
    current_share = F.col("new_share")
    return (
        _bin_counts(baseline, current)
        .withColumns(
            {"old_share": smoothed_share("old"), "new_share": smoothed_share("new")}
        )
        .groupBy("feature")
        .agg(
            F.sum(
                (current_share - baseline_share) * F.ln(current_share / baseline_share)
            ).alias("psi"),
            missing_rate("old").alias("old_missing_rate"),
            missing_rate("new").alias("new_missing_rate"),
        )
    )
