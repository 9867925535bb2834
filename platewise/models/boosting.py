"""Distributed training of class-weighted gradient-boosted trees.

Small training sets are fitted with MLlib. MLlib processes every row as an object at every tree level, so larger sets
are packed into blocks and fitted with the same algorithm in `histograms`.

MLlib rejects missing values, so a feature that has them is encoded twice: once with them imputed below all observed
values and once above (Twala, Jones and Hand, 2008). The copy that a split selects determines the direction of missing
values. Exported trees record that direction as `missing_left` and operate on the original features.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.errors import MissingClassError
from platewise.functions.calls import BALL, STRIKE
from platewise.functions.columns import clamp, lookup
from platewise.functions.readings import is_missing
from platewise.models.binning import (
    READING_UPPER_BOUND,
    MAX_BINS,
    BinnedRows,
    binned_rows,
)
from platewise.models.ensemble import TreeEnsemble
from platewise.models.histograms import BinnedFit, BoostParams, fit_binned
from platewise.operators.splits import DEFAULT_SEED, class_weights
from platewise.schema import FEATURES
from platewise.session import T, cached, run_concurrently
from platewise.sources import files
from platewise.sources.registry import collect_nodes

# Use MLlib up to this many rows: scheduling overhead dominates each pass, and MLlib needs no Python worker.
MAX_MLLIB_ROWS = 20_000

# Each tree level takes one pass over the rows. Small datasets use few tasks because scheduling overhead dominates.
_ROWS_PER_TASK = 500_000
_SMALL_SET_ROWS_PER_TASK = 20_000
_SMALL_SET_TASKS = 16


@dataclass(frozen=True)
class TrainingMatrix:
    """Encoded, weighted training rows shared by all fits of a hyperparameter search.

    `doubled` lists the features that have missing values and therefore count as two model inputs.
    """

    rows: DataFrame | BinnedRows
    total_weight: float
    doubled: tuple[str, ...]


def encoded_features(doubled: Sequence[str]) -> Column:
    """Build the feature vector: all features with missing values imputed low, then `doubled` with them imputed high."""

    def encode(feature: str, fill_value: float) -> Column:
        return F.when(is_missing(feature), fill_value).otherwise(
            clamp(feature, -READING_UPPER_BOUND, READING_UPPER_BOUND)
        )

    imputed_low = (encode(feature, -READING_UPPER_BOUND) for feature in FEATURES)
    return array_to_vector(
        F.array(
            *imputed_low, *(encode(feature, READING_UPPER_BOUND) for feature in doubled)
        )
    )


@contextmanager
def training_matrix(
    train: DataFrame,
    label_counts: Mapping[int, int],
    max_mllib_rows: int = MAX_MLLIB_ROWS,
) -> Iterator[TrainingMatrix]:
    """Encode and weight the training rows, and cache them until the context exits.

    `train` must contain the features, `is_strike` and `draw`. Rows are partitioned and sorted by `draw`, so that a
    seeded fit does not depend on the input's ordering or partitioning.
    """
    weights = class_weights(label_counts)
    if weights is None:
        counts_text = f"{label_counts[STRIKE]} called strikes and {label_counts[BALL]} called balls"
        raise MissingClassError(f"Training needs both classes, but got {counts_text}.")
    has_missing = train.select(
        *(F.bool_or(is_missing(feature)) for feature in FEATURES)
    ).first()
    doubled = tuple(compress(FEATURES, has_missing))
    num_rows = sum(label_counts.values())
    num_partitions = max(
        math.ceil(num_rows / _ROWS_PER_TASK),
        min(math.ceil(num_rows / _SMALL_SET_ROWS_PER_TASK), _SMALL_SET_TASKS),
    )
    partitioned_df = (
        train.select("draw", "is_strike", *FEATURES)
        .repartition(num_partitions, "draw")
        .sortWithinPartitions("draw")
    )
    total_weight = sum(weights[label] * label_counts[label] for label in weights)
    if num_rows > max_mllib_rows:
        cache_context = binned_rows(partitioned_df, weights, num_rows)
    else:
        label = F.col("is_strike").cast("double").alias("label")
        weight = lookup("is_strike", weights).alias("weight")
        cache_context = cached(
            partitioned_df.select(
                encoded_features(doubled).alias("features"), label, weight
            )
        )
    with cache_context as rows:
        yield TrainingMatrix(rows, total_weight, doubled)


def fit_booster(
    matrix: TrainingMatrix, params: BoostParams, seed: int = DEFAULT_SEED
) -> GBTClassificationModel:
    """Fit a distributed MLlib `GBTClassifier` with log loss."""
    return GBTClassifier(
        weightCol="weight",
        maxIter=params.n_estimators,
        maxDepth=params.max_depth,
        stepSize=params.learning_rate,
        subsamplingRate=params.subsample,
        featureSubsetStrategy=str(float(params.colsample_bytree)),
        minInstancesPerNode=params.min_child_weight,
        minInfoGain=params.gamma / matrix.total_weight,
        maxBins=MAX_BINS,
        seed=seed,
    ).fit(matrix.rows)


def export_trees(
    spark: SparkSession, booster: GBTClassificationModel, doubled: Sequence[str]
) -> TreeEnsemble:
    """Convert a fitted booster to a `TreeEnsemble` over the original features, with leaf values in log-odds.

    Only MLlib's saved model format exposes every node with its row count. MLlib's margin is half the log-odds.
    """
    is_leaf = F.col("leftChild") < 0
    feature_index = F.col("split.featureIndex")
    feature = F.get(F.lit([*FEATURES, *doubled]), feature_index)
    log_odds = (
        2 * F.get(F.lit(np.array(booster.treeWeights)), "treeID") * F.col("prediction")
    )
    with files.temporary_folder(spark, "booster") as temp_dir:
        booster.save(f"{temp_dir}/model")
        model_df = spark.read.parquet(f"{temp_dir}/model/data").select(
            "treeID", "nodeData.*"
        )
        nodes_df = model_df.select(
            F.col("treeID").alias("tree_no"),
            F.col("id").alias("node_no"),
            is_leaf.alias("is_leaf"),
            F.when(is_leaf, "").otherwise(feature).alias("feature"),
            F.when(is_leaf, 0.0)
            .otherwise(F.get("split.leftCategoriesOrThreshold", 0))
            .alias("threshold"),
            (~is_leaf & (feature_index < len(FEATURES))).alias("missing_left"),
            F.col("leftChild").alias("left_no"),
            F.col("rightChild").alias("right_no"),
            F.when(is_leaf, log_odds).otherwise(0.0).alias("leaf_value"),
            F.greatest("rawCount", F.lit(1)).alias("cover"),
        )
        return TreeEnsemble(collect_nodes(nodes_df), base_margin=0.0)


def _build_binned_fit(matrix: TrainingMatrix, params: BoostParams) -> BinnedFit:
    return BinnedFit(matrix.rows, params, matrix.doubled, matrix.total_weight)


def train_classifier(
    matrix: TrainingMatrix, params: BoostParams, seed: int = DEFAULT_SEED
) -> TreeEnsemble:
    """Fit one model, ready to score, explain or register."""
    if isinstance(matrix.rows, BinnedRows):
        ((_, model),) = fit_binned([_build_binned_fit(matrix, params)], seed)
        return model
    return export_trees(
        matrix.rows.sparkSession, fit_booster(matrix, params, seed), matrix.doubled
    )


def train_classifiers(
    spark: SparkSession,
    fits: Sequence[tuple[TrainingMatrix, BoostParams]],
    use: Callable[[int, TreeEnsemble], T],
    seed: int = DEFAULT_SEED,
    parallelism: int = 4,
) -> list[T]:
    """Fit several models, `parallelism` at a time, and return the results of the `use` callback in input order.

    `use` is called with each fit's index and model as soon as it finishes. Binned fits share passes over the data.
    """

    def complete_fit(fit_no: int, model: TreeEnsemble | None = None) -> tuple[int, T]:
        return fit_no, use(fit_no, model or train_classifier(*fits[fit_no], seed))

    def generate_jobs() -> Iterator[Callable[[], tuple[int, T]]]:
        binned_fit_nos = [
            fit_no
            for fit_no, (matrix, _) in enumerate(fits)
            if isinstance(matrix.rows, BinnedRows)
        ]
        yield from (
            partial(complete_fit, fit_no)
            for fit_no in range(len(fits))
            if fit_no not in binned_fit_nos
        )
        for start in range(0, len(binned_fit_nos), parallelism):
            batch = binned_fit_nos[start : start + parallelism]
            for index, model in fit_binned(
                [_build_binned_fit(*fits[fit_no]) for fit_no in batch], seed
            ):
                yield partial(complete_fit, batch[index], model)

    results = dict(run_concurrently(spark, generate_jobs(), parallelism))
    return [results[fit_no] for fit_no in range(len(fits))]
