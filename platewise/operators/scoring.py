"""Score pitches with trained models.

Scoring is a narrow transformation with no shuffle, so it also works on streaming DataFrames. Only the 19 features are
sent to Python, in Arrow batches. Models are serialized in the task closure; their size is checked at load time.
"""

from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.calls import (
    LOG_LOSS_CLIP,
    STRIKE_THRESHOLD,
    actual_label,
    sigmoid,
    threshold_predict,
)
from platewise.functions.columns import explode_arrays
from platewise.models.ensemble import TreeEnsemble, feature_matrix
from platewise.schema import FEATURES, GOLD, SILVER_ONLY_COLUMNS


def margin(model: TreeEnsemble) -> Column:
    """Return the model's log-odds of a called strike, computed from the feature columns."""

    @F.arrow_udf("double")
    def tree_margin(*features: pa.Array) -> pa.Array:
        return pa.array(model.margins(feature_matrix(features)))

    return tree_margin(*FEATURES)


def _with_probability(df: DataFrame) -> DataFrame:
    return df.withColumn("strike_probability", sigmoid("margin"))


def predict_proba(pitches: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add the model's `margin` and `strike_probability` to every pitch, missing features or not."""
    return _with_probability(pitches.withColumn("margin", margin(model)))


def predict_with_all_models(
    pitches: DataFrame,
    models: Mapping[str, TreeEnsemble],
    key_col: str,
    carry: Sequence[str],
) -> DataFrame:
    """One row per pitch and model, in one pass: `carry`, the model's key as `name`, `margin`, `strike_probability`."""
    if not models:
        return predict_with_all_models(
            pitches, {"": TreeEnsemble.constant()}, key_col, carry
        ).limit(0)
    margin_cols = {
        model: f"margin_{index}" for index, model in enumerate(models.values())
    }
    scored_df = pitches.withColumns(
        {column: margin(model) for model, column in margin_cols.items()}
    )
    exploded_margins = explode_arrays(
        **{
            key_col: F.lit(list(models)),
            "margin": F.array([margin_cols[model] for model in models.values()]),
        }
    )
    return _with_probability(scored_df.select(*carry, exploded_margins))


def predict_with_selected_model(
    pitches: DataFrame, models: Mapping[int, TreeEnsemble], key_col: str
) -> DataFrame:
    """Score each pitch like `predict_proba`, using the model selected by `key_col`. Unmatched keys get null scores."""

    @F.arrow_udf("double")
    def selected_model_margin(*columns: pa.Array) -> pa.Array:
        model_keys = columns[0].to_numpy(zero_copy_only=False)
        features = feature_matrix(columns[1:])
        margins = np.full(len(model_keys), np.nan)
        for key, model in models.items():
            row_mask = model_keys == key
            if row_mask.any():
                margins[row_mask] = model.margins(features.compress(row_mask, axis=1))
        return pa.array(margins, mask=np.isnan(margins))

    return _with_probability(
        pitches.withColumn("margin", selected_model_margin(key_col, *FEATURES))
    )


def with_calls(scored_df: DataFrame) -> DataFrame:
    """Add the model's call (`predicted_is_strike`) and the umpire's call (`actual_is_strike`, null for swings)."""
    return scored_df.withColumns(
        {"predicted_is_strike": threshold_predict(), "actual_is_strike": actual_label()}
    )


def gold_projection(
    scored_df: DataFrame, model_version: Column, scored_at: datetime
) -> DataFrame:
    """Project scored silver rows to the gold schema, keeping `change_type` if present.

    `scored_from` holds the remaining silver columns, so a later correction can be distinguished from a redelivery.
    """
    change_type_cols = ["change_type"] if "change_type" in scored_df.columns else []
    return (
        with_calls(scored_df)
        .withColumns(
            {
                "model_version": model_version.cast("string"),
                "scored_at": F.lit(scored_at),
            }
        )
        .select(
            *GOLD,
            F.struct(*SILVER_ONLY_COLUMNS).alias("scored_from"),
            *change_type_cols,
        )
    )


def boosting_curve(examples: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Compute `log_loss` and `accuracy` at each boosting stage, from zero `trees` to the full ensemble.

    Each batch traverses the trees once and emits one row of partial sums per stage.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_strike = batch.column(0).to_numpy() == 1
            sums = []
            for n_trees, margins in enumerate(
                model.staged_margins(feature_matrix(batch.columns[1:]))
            ):
                with np.errstate(over="ignore"):
                    probability = np.clip(
                        1 / (1 + np.exp(-margins)), LOG_LOSS_CLIP, 1 - LOG_LOSS_CLIP
                    )
                loss = -np.log(np.where(is_strike, probability, 1 - probability)).sum()
                n_correct = np.count_nonzero(
                    (probability >= STRIKE_THRESHOLD) == is_strike
                )
                sums.append(
                    {
                        "trees": n_trees,
                        "pitches": len(is_strike),
                        "loss": float(loss),
                        "agreed": int(n_correct),
                    }
                )
            yield pa.RecordBatch.from_pylist(sums)

    return (
        examples.select("is_strike", *FEATURES)
        .mapInArrow(
            compute_partial_sums,
            "trees bigint, pitches bigint, loss double, agreed bigint",
        )
        .groupBy(F.col("trees").cast("int").alias("trees"))
        .agg(
            (F.sum("loss") / F.sum("pitches")).alias("log_loss"),
            (F.sum("agreed") / F.sum("pitches")).alias("accuracy"),
        )
    )


def promotion_impact(
    pitches: DataFrame, prod: TreeEnsemble, challenger: TreeEnsemble
) -> DataFrame:
    """Count pitches by prod, challenger and umpire call, with the mean and max absolute change in probability."""
    abs_change = F.abs(F.col("after") - F.col("before"))
    return (
        pitches.withColumns(
            {"before": sigmoid(margin(prod)), "after": sigmoid(margin(challenger))}
        )
        .groupBy(
            threshold_predict("before").alias("prod_is_strike"),
            threshold_predict("after").alias("challenger_is_strike"),
            actual_label().alias("actual_is_strike"),
        )
        .agg(
            F.count("*").alias("pitches"),
            F.avg(abs_change).alias("mean_abs_change"),
            F.max(abs_change).alias("max_abs_change"),
        )
    )
