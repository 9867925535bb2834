"""Quality of predictions. Every input has `is_strike` and `strike_probability`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.calls import (
    BALL,
    STRIKE,
    agrees,
    count_called,
    is_valid_probability,
    log_loss,
    log_odds,
    squared_error,
)
from platewise.operators.merging import join_null_safe
from platewise.session import broadcast_if_small, materialize

_PER_ROW_METRICS = {"log_loss": log_loss, "brier": squared_error, "accuracy": agrees}

# Bins per unit of log-odds for the exact and approximate AUC, and the log-odds used for a probability of 1.
_EXACT_AUC_BINS = 1024
_APPROX_AUC_BINS = 64
_MAX_LOG_ODDS = 750.0


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Return the rows whose score is a valid probability."""
    return scores.filter(is_valid_probability())


def compute_loss_metrics(scores: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute `examples` and the unweighted `log_loss`, `brier` score and `accuracy` per group in one aggregation."""
    means = (F.avg(metric()).alias(name) for name, metric in _PER_ROW_METRICS.items())
    return scores.groupBy(*groups).agg(F.count("*").alias("examples"), *means)


def _class_counts() -> list[Column]:
    return [
        count_called(STRIKE).alias("positives"),
        count_called(BALL).alias("negatives"),
    ]


def score_counts(scores: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Count `positives` and `negatives` per group and distinct probability, collapsing tied scores into one row."""
    return scores.groupBy(*groups, "strike_probability").agg(*_class_counts())


def _count_pairs(negatives: Column) -> Column:
    """Count a row's positive-negative pairs. Uses decimals, as counts can overflow 64 bits and ties must stay exact."""
    return F.col("positives").cast("decimal(18)") * negatives


def _merge_score_ranges(
    ranges: DataFrame,
    partition_cols: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge adjacent score ranges into one row per combination of `partition_cols`.

    `half_wins` counts 2 for each concordant pair (a positive scored above a negative) and 1 for each tie. The total
    covers the pairs within each range, plus its positives paired with the negatives of all lower ranges.
    """
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lower_negatives = F.zeroifnull(F.sum("negatives").over(preceding_window))
    return (
        ranges.withColumn(
            "half_wins", F.col("half_wins") + _count_pairs(2 * lower_negatives)
        )
        .groupBy(*partition_cols)
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("half_wins", "positives", "negatives", *sum_cols)
            )
        )
    )


def _normalize_pair_count(doubled_pair_count: Column) -> Column:
    return F.try_divide(
        doubled_pair_count.cast("double"), 2.0 * F.col("positives") * F.col("negatives")
    )


def _log_odds_bin(bins_per_unit: int) -> Column:
    """Bin the probability by its log-odds. Bins narrow towards 0 and 1, where a good model's scores concentrate."""
    probability = F.col("strike_probability")
    logit = (
        F.when(probability == 0, -_MAX_LOG_ODDS)
        .when(probability == 1, _MAX_LOG_ODDS)
        .otherwise(log_odds(probability))
    )
    return F.floor(logit * bins_per_unit).alias("bin")


def _aggregate_auc(
    counts: DataFrame, groups: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate `score_counts` to one row per group with the class counts, the totals of `sum_cols` and the `auc`.

    Scores are ranked within narrow bins in parallel, then the bins are ranked within each group. A group has fewer
    than a million bins regardless of the number of scores.
    """
    ranges = counts.select(
        "*",
        _log_odds_bin(_EXACT_AUC_BINS),
        _count_pairs(F.col("negatives")).alias("half_wins"),
    )
    ranges = _merge_score_ranges(
        _merge_score_ranges(ranges, [*groups, "bin"], "strike_probability", sum_cols),
        groups,
        "bin",
        sum_cols,
    )
    return ranges.withColumn("auc", _normalize_pair_count(F.col("half_wins"))).drop(
        "half_wins"
    )


def roc_auc(scores: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute the exact `auc` per group, with counts of `positives`, `negatives` and `skipped` invalid probabilities.

    AUC is the fraction of correctly ordered positive-negative pairs, with ties counting as one half. It is null if
    either class is empty.
    """
    masked_cols = {
        name: F.when(is_valid_probability(), F.col(name))
        for name in ("is_strike", "strike_probability")
    }
    masked_df = scores.withColumns(masked_cols)
    skipped = F.count_if(F.isnull("strike_probability")).alias("skipped")
    return _aggregate_auc(
        masked_df.groupBy(*groups, "strike_probability").agg(*_class_counts(), skipped),
        groups,
        ["skipped"],
    )


def evaluate(scores: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute the `roc_auc` and `compute_loss_metrics` metrics in one pass, as scores may be expensive to recompute."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    totals = {
        name: positives * metric(F.lit(STRIKE)) + negatives * metric(F.lit(BALL))
        for name, metric in _PER_ROW_METRICS.items()
    }
    summary = _aggregate_auc(
        score_counts(scores, groups).withColumns(totals), groups, list(totals)
    )
    examples = positives + negatives
    return summary.withColumns(
        {"examples": examples, **{name: F.col(name) / examples for name in totals}}
    )


def _auc_from_histogram(scores: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Estimate and bound the AUC from a log-odds histogram. Only pairs within a bin of unequal scores are uncertain."""
    probability = F.col("strike_probability")
    doubled_concordant_pairs = F.col("half_wins")
    unresolved_pairs = F.col("open_pairs")
    bins = (
        scores.groupBy(*groups, _log_odds_bin(_APPROX_AUC_BINS))
        .agg(*_class_counts(), (F.min(probability) < F.max(probability)).alias("mixed"))
        .withColumn("half_wins", _count_pairs(F.col("negatives")))
        .withColumn(
            "open_pairs", F.when(F.col("mixed"), doubled_concordant_pairs).otherwise(0)
        )
    )
    return _merge_score_ranges(bins, groups, "bin", ["open_pairs"]).select(
        *groups,
        "positives",
        "negatives",
        _normalize_pair_count(doubled_concordant_pairs).alias("approx_auc"),
        _normalize_pair_count(doubled_concordant_pairs - unresolved_pairs).alias(
            "auc_low"
        ),
        _normalize_pair_count(doubled_concordant_pairs + unresolved_pairs).alias(
            "auc_high"
        ),
    )


def approx_roc_auc(
    scores: DataFrame, groups: Sequence[str], max_width: float = 0.005
) -> DataFrame:
    """Compute `approx_auc` per group, with guaranteed bounds `auc_low` and `auc_high` at most `max_width` apart.

    Only the counts of one histogram are shuffled. Groups whose scores are too concentrated to meet `max_width` fall
    back to the exact AUC.
    """
    estimates = materialize(_auc_from_histogram(scores, groups))
    exceeds_max_width = F.zeroifnull(F.col("auc_high") - F.col("auc_low")) > max_width
    fallback_groups = estimates.filter(exceeds_max_width).select(*groups)
    fallback_count = fallback_groups.count()
    if not fallback_count:
        return estimates
    exact_auc = roc_auc(
        join_null_safe(
            scores,
            broadcast_if_small(fallback_groups, fallback_count),
            groups,
            "left_semi",
        ),
        groups,
    )
    exact_with_bounds = exact_auc.withColumns(
        dict.fromkeys(("approx_auc", "auc_low", "auc_high"), F.col("auc"))
    )
    return estimates.filter(~exceeds_max_width).union(
        exact_with_bounds.select(estimates.columns)
    )


def threshold_sweep(
    scores: DataFrame, groups: Sequence[str], step_percent: int = 5
) -> DataFrame:
    """Compute the confusion matrix and accuracy per group at each strike threshold `cut_percent` from 0 to 100.

    Rows are pre-aggregated by the highest whole-percent threshold they meet, so only the counts are exploded per
    threshold. Multiplying by 100 can introduce floating-point error, so the nearest percent is checked with the same
    division that defines a threshold.
    """
    probability = F.col("strike_probability")
    examples = F.col("examples")
    nearest_percent = F.rint(probability * 100)
    floor_percent = F.when(
        probability >= nearest_percent / 100, nearest_percent
    ).otherwise(nearest_percent - 1)
    predicted_strike = F.col("reached") >= F.col("cut_percent")
    is_strike = F.col("is_strike") == STRIKE

    def count_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, examples)))

    return (
        scores.groupBy(*groups, "is_strike", floor_percent.alias("reached"))
        .agg(F.count("*").alias("examples"))
        .withColumn(
            "cut_percent",
            F.explode(F.sequence(F.lit(0), F.lit(100), F.lit(step_percent))),
        )
        .groupBy(*groups, "cut_percent")
        .agg(
            count_where(predicted_strike & is_strike).alias("true_strikes"),
            count_where(predicted_strike & ~is_strike).alias("false_strikes"),
            count_where(~predicted_strike & ~is_strike).alias("true_balls"),
            count_where(~predicted_strike & is_strike).alias("false_balls"),
            (count_where(predicted_strike == is_strike) / F.sum(examples)).alias(
                "accuracy"
            ),
        )
    )


def best_trial(trials: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the trial with the highest AUC per `study_id`, along with `best_test_auc` and `trials_compared`.

    Ties are broken by the lowest `trial_no`. Trials without an AUC are excluded.
    """
    details = F.struct(*(column for column in trials.columns if column != "study_id"))
    return (
        trials.join(
            roc_auc(scores, ["trial_id"]).filter(F.isnotnull("auc")), "trial_id"
        )
        .groupBy("study_id")
        .agg(
            F.min_by(
                details, F.struct(F.negative("auc"), "trial_no", "trial_id")
            ).alias("winner"),
            F.max("auc").alias("best_test_auc"),
            F.count("*").alias("trials_compared"),
        )
        .select("study_id", "winner.*", "best_test_auc", "trials_compared")
    )
