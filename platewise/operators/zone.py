"""Compute the strike zone as predicted by a model and as called by umpires."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.calls import (
    STRIKE,
    agrees,
    count_called,
    sigmoid,
    threshold_predict,
)
from platewise.functions.readings import is_finite, is_missing
from platewise.functions.zone import (
    GRID_HEIGHT,
    GRID_POINTS,
    GRID_SIDE,
    in_nominal_zone,
)
from platewise.models.ensemble import TreeEnsemble
from platewise.operators.features import non_missing_feature_values, taken_pitches
from platewise.operators.merging import join_null_safe
from platewise.operators.quantiles import medians
from platewise.operators.scoring import margin, predict_proba, predict_with_all_models
from platewise.schema import FEATURES
from platewise.session import materialize

_SIDE = "plate_loc_side"
_HEIGHT = "plate_loc_height"
_GRID_POINT = ("side_no", "height_no", _SIDE, _HEIGHT)
_FIXED_FEATURES = [feature for feature in FEATURES if feature not in (_SIDE, _HEIGHT)]


def typical_pitch(pitches: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the exact median of each non-location feature, as one wide row per group with any non-missing value.

    Without `group_cols` the result always has one row. A feature whose values are all missing is null.
    """
    return (
        medians(
            non_missing_feature_values(pitches, group_cols, _FIXED_FEATURES),
            [*group_cols, "feature"],
            "feature_value",
        )
        .groupBy(*group_cols)
        .pivot("feature", _FIXED_FEATURES)
        .agg(F.max("median_value"))
    )


def expand_to_zone_grid(typical: DataFrame, points: int = GRID_POINTS) -> DataFrame:
    """Explode each typical pitch into one row per grid point, with its location set to that point."""
    grid_indices = F.sequence(F.lit(0), F.lit(points - 1))
    return (
        typical.withColumn("side_no", F.explode(grid_indices))
        .withColumn("height_no", F.explode(grid_indices))
        .withColumns(
            {
                _SIDE: GRID_SIDE.point("side_no", points),
                _HEIGHT: GRID_HEIGHT.point("height_no", points),
            }
        )
        .withColumn("in_nominal_zone", in_nominal_zone())
    )


def zone_surface(
    typical: DataFrame, model: TreeEnsemble, points: int = GRID_POINTS
) -> DataFrame:
    """Return the model's strike probability at every grid point for a `typical_pitch`."""
    scored_df = predict_proba(expand_to_zone_grid(typical, points), model)
    return scored_df.select(*_GRID_POINT, "strike_probability", "in_nominal_zone")


def zone_shift(
    typical: DataFrame, prod: TreeEnsemble, challenger: TreeEnsemble
) -> DataFrame:
    """Compare the `zone_surface` of the prod and challenger models.

    `call_change` is 1 where the challenger changes a ball to a strike, and -1 for the reverse.
    """
    scored_df = expand_to_zone_grid(typical).select(
        *_GRID_POINT,
        "in_nominal_zone",
        sigmoid(margin(prod)).alias("prod_probability"),
        sigmoid(margin(challenger)).alias("challenger_probability"),
    )
    call_change = threshold_predict("challenger_probability") - threshold_predict(
        "prod_probability"
    )
    return scored_df.withColumn("call_change", call_change)


def zone_sizes(
    examples: DataFrame,
    model_batches: Iterable[Mapping[str, TreeEnsemble]],
    group_col: str,
) -> DataFrame:
    """Count the grid points predicted as strikes per `model_version` and `group_col`, using each group's typical pitch.

    Each of `model_batches` is fully scored before the next is fetched, so the models need not all fit in memory.
    """
    counts_df = examples.groupBy(group_col).agg(F.count("*").alias("taken_pitches"))
    typical = materialize(
        join_null_safe(
            counts_df, typical_pitch(examples, [group_col]), [group_col], "left"
        )
    )
    # Each of these few rows explodes into a full grid per model, so partition by row count rather than data size.
    grid_df = expand_to_zone_grid(
        typical.repartition(examples.sparkSession.sparkContext.defaultParallelism)
    )
    is_predicted_strike = threshold_predict() == STRIKE

    def compute_zone_sizes(models: Mapping[str, TreeEnsemble]) -> DataFrame:
        return (
            predict_with_all_models(
                grid_df,
                models,
                "model_version",
                [*counts_df.columns, "in_nominal_zone"],
            )
            .groupBy("model_version", *counts_df.columns)
            .agg(
                F.count_if(is_predicted_strike).alias("strike_points"),
                F.count_if(is_predicted_strike & F.col("in_nominal_zone")).alias(
                    "strike_points_in_zone"
                ),
                F.avg("strike_probability").alias("mean_probability"),
            )
        )

    return reduce(
        DataFrame.unionByName,
        (materialize(compute_zone_sizes(models)) for models in model_batches),
    )


def observed_strike_zone(gold: DataFrame, points: int = GRID_POINTS) -> DataFrame:
    """Bin taken pitches by nearest grid point and compute the called strike rate and mean stored probability."""
    side_no = GRID_SIDE.nearest_point(_SIDE, points)
    height_no = GRID_HEIGHT.nearest_point(_HEIGHT, points)
    return (
        taken_pitches(gold)
        .filter(is_finite(_SIDE) & is_finite(_HEIGHT))
        .filter(side_no.between(0, points - 1) & height_no.between(0, points - 1))
        .groupBy(
            side_no.cast("int").alias("side_no"),
            height_no.cast("int").alias("height_no"),
        )
        .agg(
            F.count("*").alias("pitches"),
            count_called(STRIKE).alias("called_strikes"),
            F.avg("is_strike").alias("observed_rate"),
            F.avg("strike_probability").alias("mean_probability"),
        )
    )


def nominal_zone_agreement(
    examples: DataFrame, model: TreeEnsemble | None, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the per-group accuracy of the nominal zone and of the model, if given, on pitches with a location."""
    probability = sigmoid(margin(model)) if model else F.lit(None).cast("double")
    is_strike = F.col("is_strike") == STRIKE
    in_zone = in_nominal_zone()
    return (
        examples.filter(~is_missing(_SIDE) & ~is_missing(_HEIGHT))
        .withColumn("strike_probability", probability)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("taken_pitches"),
            F.count_if(is_strike & ~in_zone).alias("strikes_outside"),
            F.count_if(~is_strike & in_zone).alias("balls_inside"),
            F.avg((is_strike == in_zone).cast("int")).alias("zone_accuracy"),
            F.avg(agrees()).alias("model_accuracy"),
        )
    )
