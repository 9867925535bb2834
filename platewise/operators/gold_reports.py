"""Reports on model, umpire and player performance, built from the scores in the gold table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.calls import agrees, threshold_predict
from platewise.operators.features import taken_pitches
from platewise.operators.merging import version_order_columns, union_and_group_by_key
from platewise.operators.metrics import evaluate
from platewise.schema import PITCH_KEY


def umpire_agreement(gold: DataFrame) -> DataFrame:
    """Summarize all taken pitches in one row: count, strike rate, model accuracy and mean predicted probability.

    Rates are rounded to three decimal places. Training rows are included, so these are not holdout metrics.
    """
    return taken_pitches(gold).agg(
        F.count("*").alias("taken_pitches"),
        F.round(F.avg("is_strike"), 3).alias("strike_rate"),
        F.round(F.avg(agrees()), 3).alias("accuracy"),
        F.round(F.avg("strike_probability"), 3).alias("avg_pred_prob"),
    )


def accuracy_by_slice(gold: DataFrame) -> DataFrame:
    """Compute each model version's accuracy and errors by week, pitching team, pitch type and overall, in one scan."""
    slices = ["week", "pitcher_team", "tagged_pitch_type", "all"]
    predicted = threshold_predict()
    actual = F.col("is_strike")
    return (
        taken_pitches(gold)
        .withColumns(
            {"week": F.trunc("game_date", "week").cast("string"), "all": F.lit("all")}
        )
        .unpivot(
            ["model_version", "is_strike", "strike_probability"],
            slices,
            "slice_name",
            "slice_value",
        )
        .groupBy("model_version", "slice_name", "slice_value")
        .agg(
            F.count("*").alias("taken_pitches"),
            F.count_if(predicted > actual).alias("false_strikes"),
            F.count_if(predicted < actual).alias("false_balls"),
            F.avg(agrees()).alias("accuracy"),
            F.avg(actual).alias("strike_rate"),
            F.avg("strike_probability").alias("avg_pred_prob"),
        )
    )


def metrics_by_month(gold: DataFrame) -> DataFrame:
    """Compute the four training metrics on production scores, per model version and game month."""
    scores = taken_pitches(gold).withColumn("game_month", F.trunc("game_date", "month"))
    return evaluate(scores, ["model_version", "game_month"]).select(
        "model_version",
        "game_month",
        F.col("examples").alias("taken_pitches"),
        F.col("positives").alias("called_strikes"),
        "auc",
        "log_loss",
        "brier",
        "accuracy",
    )


def daily_accuracy(gold: DataFrame) -> DataFrame:
    """Report total and taken pitch counts per game date, with the model's accuracy on the taken pitches."""
    is_correct = F.col("predicted_is_strike") == F.col("actual_is_strike")
    return gold.groupBy("game_date").agg(
        F.count("*").alias("pitches"),
        F.count("actual_is_strike").alias("taken_pitches"),
        F.count_if(is_correct).alias("agreed"),
        F.avg(is_correct.cast("int")).alias("accuracy"),
        F.avg(
            F.when(F.isnotnull("actual_is_strike"), F.col("strike_probability"))
        ).alias("avg_pred_prob"),
    )


def compare_by_game_date(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two gold tables on row count, predicted strikes and mean probability, for each game date in either."""
    before_scores = before.select(
        "game_date", F.col("strike_probability").alias("before")
    )
    after_scores = after.select(
        "game_date", F.col("strike_probability").alias("after"), "model_version"
    )
    sides = ("before", "after")
    return (
        before_scores.unionByName(after_scores, allowMissingColumns=True)
        .groupBy("game_date")
        .agg(
            *(F.count(side).alias(f"rows_{side}") for side in sides),
            *(
                F.zeroifnull(F.sum(threshold_predict(side))).alias(f"strikes_{side}")
                for side in sides
            ),
            *(F.avg(side).alias(f"mean_probability_{side}") for side in sides),
            F.max(F.col("model_version").cast("int"))
            .cast("string")
            .alias("model_version"),
        )
    )


def catcher_extra_strikes(gold: DataFrame, silver: DataFrame) -> DataFrame:
    """Measure each catcher's pitch framing value as called strikes minus the model's expected strikes.

    Gold has no `catcher_id`, so it is taken from the latest silver record for each pitch.
    """
    sources = {
        "taken": (taken_pitches(gold), ["is_strike", "strike_probability"]),
        "edition": (silver, version_order_columns(silver.columns, keep=["catcher_id"])),
    }
    per_pitch = union_and_group_by_key(sources).agg(
        F.max("edition")["catcher_id"].alias("catcher_id"),
        F.count("taken").alias("taken_pitches"),
        F.sum("taken.is_strike").alias("called_strikes"),
        F.sum("taken.strike_probability").alias("expected_strikes"),
    )
    return (
        per_pitch.filter(F.col("taken_pitches") > 0)
        .groupBy("catcher_id")
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("taken_pitches", "called_strikes", "expected_strikes")
            )
        )
        .withColumn(
            "extra_strikes", F.col("called_strikes") - F.col("expected_strikes")
        )
        .withColumn(
            "extra_per_100", 100 * F.col("extra_strikes") / F.col("taken_pitches")
        )
    )


def surprising_calls(gold: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each pitcher's `top_n` calls where the model and umpire disagree, ranked by absolute prediction error.

    Spark applies the limit within each task before the shuffle, so high-volume pitchers do not cause skew.
    """
    tie_breakers = [
        column
        for column in (*PITCH_KEY, "strike_probability")
        if column != "pitcher_id"
    ]
    rank_window = Window.partitionBy("pitcher_id").orderBy(
        F.desc("surprise"), *tie_breakers
    )
    return (
        taken_pitches(gold)
        .filter(agrees() == 0)
        .withColumn("surprise", F.abs(F.col("is_strike") - F.col("strike_probability")))
        .withColumn("call_rank", F.row_number().over(rank_window))
        .filter(F.col("call_rank") <= top_n)
        .select(
            *PITCH_KEY,
            "call_rank",
            F.col("is_strike").alias("actual_is_strike"),
            "strike_probability",
            "surprise",
        )
    )
