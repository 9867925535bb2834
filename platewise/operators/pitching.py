"""Plate appearance audits and pitcher statistics from deduplicated silver data (one row per pitch)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.calls import actual_label
from platewise.functions.readings import is_finite
from platewise.operators.features import feature_values
from platewise.operators.merging import join_null_safe
from platewise.operators.quantiles import medians
from platewise.schema import PITCH_KEY

# The outcomes and calls that end a plate appearance, and the calls that count as swings.
_FINAL_OUTCOMES = ("Strikeout", "Walk")
_FINAL_CALLS = ("InPlay", "HitByPitch")
_SWINGS = ("StrikeSwinging", "FoulBall", "InPlay")

SEQUENCE_INPUTS = ("pitch_call", "kor_bb", "balls", "strikes", "file_path")
ARSENAL_READINGS = (
    "rel_speed",
    "spin_rate",
    "induced_vert_break",
    "horz_break",
    "exit_speed",
)
ARSENAL_INPUTS = ("tagged_pitch_type", "pitch_call", *ARSENAL_READINGS)


def sequence_audit(pitches: DataFrame) -> DataFrame:
    """Validate pitch sequences, returning one row per pitch and `finding`. Pitches with an incomplete key are skipped.

    - `gap_before`: the pitch number does not follow the previous one, or is not 1 for the first pitch.
    - `call_contradicted`: the count on the next consecutive pitch is inconsistent with the umpire's call.
    - `after_end`: an earlier pitch already ended the plate appearance.

    The window is partitioned by pitcher, batter and plate appearance, so high-volume pitchers do not cause skew.
    """
    pa_window = Window.partitionBy(*PITCH_KEY[:-1]).orderBy("pitch_of_pa")
    pitch_number, balls, strikes = (
        F.col(name).cast("bigint") for name in ("pitch_of_pa", "balls", "strikes")
    )
    pitch_delta, ball_delta, strike_delta = (
        F.lead(value).over(pa_window) - value
        for value in (pitch_number, balls, strikes)
    )
    is_final = F.col("kor_bb").isin(*_FINAL_OUTCOMES) | F.col("pitch_call").isin(
        *_FINAL_CALLS
    )
    count_error = F.abs(strike_delta - actual_label()) + F.abs(
        ball_delta - (1 - actual_label())
    )
    findings = {
        "gap_before": pitch_number
        != F.lag(pitch_number, default=0).over(pa_window) + 1,
        "call_contradicted": (pitch_delta == 1) & (count_error > 0),
        "after_end": F.bool_or(is_final).over(
            pa_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    }
    return (
        pitches.dropna(subset=list(PITCH_KEY))
        .withColumns(findings)
        .unpivot(
            [*PITCH_KEY, "pitch_call", "file_path"],
            list(findings),
            "finding",
            "applies",
        )
        .filter("applies")
        .select(*PITCH_KEY, "finding", "pitch_call", "file_path")
    )


def arsenals(pitches: DataFrame) -> DataFrame:
    """Compute usage, exact medians of finite readings and outcome rates per pitcher and tagged pitch type.

    Exit speeds count only for balls in play. `pitches` is read several times, so persist it if it is costly to compute.
    """
    groups = ["pitcher_id", "tagged_pitch_type"]
    call = F.col("pitch_call")
    masked_df = pitches.withColumn(
        "exit_speed", F.when(call == "InPlay", F.col("exit_speed"))
    )
    finite_readings = feature_values(masked_df, groups, ARSENAL_READINGS).filter(
        is_finite("feature_value")
    )
    reading_medians = medians(finite_readings, [*groups, "feature"], "feature_value")
    pivoted_medians = (
        reading_medians.groupBy(*groups)
        .pivot("feature", list(ARSENAL_READINGS))
        .max("median_value")
    )
    swings = F.count_if(call.isin(*_SWINGS))
    outcomes = pitches.groupBy(*groups).agg(
        F.count("*").alias("pitches"),
        F.avg(actual_label()).alias("called_strike_rate"),
        swings.alias("swings"),
        F.try_divide(F.count_if(call == "StrikeSwinging"), swings).alias("whiff_rate"),
    )
    return join_null_safe(outcomes, pivoted_medians, groups, "left").select(
        *groups,
        "pitches",
        (
            F.col("pitches") / F.sum("pitches").over(Window.partitionBy("pitcher_id"))
        ).alias("usage"),
        *(F.col(reading).alias(f"median_{reading}") for reading in ARSENAL_READINGS),
        "called_strike_rate",
        "swings",
        "whiff_rate",
    )
