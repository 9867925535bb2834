"""Training set queries: labels, class balance, train/test splits and feature statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.calls import LABELS
from platewise.operators import features, splits
from platewise.schema import PITCH_KEY
from platewise.session import create_literal_df
from platewise.sources.snapshot import Snapshot


def _load_training_set(
    spark: SparkSession, folder: str, table: str = "silver_pitches"
) -> DataFrame:
    return features.training_set(Snapshot(spark, folder).table(table))


def training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Return every taken pitch with its 19 features and the umpire's call as the label."""
    return _load_training_set(spark, folder)


def pitch_call_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Map each pitch call to its label and flag misspelt calls on taken pitches."""
    return features.pitch_call_labels(Snapshot(spark, folder).table("silver_pitches"))


def label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Report the row count and class balance of the training set."""
    return features.label_balance(_load_training_set(spark, folder))


def stratified_split(
    spark: SparkSession, folder: str, seed: int = splits.DEFAULT_SEED
) -> DataFrame:
    """Assign taken pitches to a deterministic 75/25 train/test split with exact class proportions."""
    split = splits.stratified_split(_load_training_set(spark, folder), seed=seed)
    return split.rows.select(*PITCH_KEY, "is_strike", "split")


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return each label's train/test row counts and class weight, computed from the label counts alone."""
    split_sizes = splits.compute_split_sizes(
        splits.count_labels(_load_training_set(spark, folder))
    )
    weights = splits.class_weights(split_sizes["train"]) or {}
    rows = [
        (
            label,
            split_sizes["train"][label],
            split_sizes["test"][label],
            weights.get(label),
        )
        for label in LABELS
    ]
    schema = {
        "is_strike": "int",
        "train_rows": "bigint",
        "test_rows": "bigint",
        "weight": "double",
    }
    return create_literal_df(spark, rows, schema)


def stable_holdout_split(
    spark: SparkSession, folder: str, seed: int = splits.DEFAULT_SEED
) -> DataFrame:
    """Assign each taken pitch in silver and its updates to a split determined by the pitch key."""
    existing_df, updates_df = (
        _load_training_set(spark, folder, table).select(
            *PITCH_KEY, F.lit(table).alias("source_table"), "is_strike"
        )
        for table in ("silver_pitches", "silver_updates")
    )
    return splits.stable_holdout_split(existing_df.unionByName(updates_df), seed=seed)


def feature_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact median of each feature."""
    return features.feature_medians(_load_training_set(spark, folder))


def approx_feature_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate each feature's median in a single pass, within a relative rank error of 0.001."""
    return features.approx_feature_medians(_load_training_set(spark, folder))


def feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing value counts and summary statistics per feature and label."""
    return features.feature_profile(_load_training_set(spark, folder))


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure feature drift between the training set and the newly loaded pitches."""
    return features.feature_drift(
        _load_training_set(spark, folder),
        _load_training_set(spark, folder, "silver_updates"),
    )
