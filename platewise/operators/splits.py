"""Reproducible splits of the modelling dataset, and the class weights derived from them."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.calls import BALL, LABELS, STRIKE, count_called
from platewise.functions.columns import null_safe_hash, lookup
from platewise.operators.quantiles import values_at_ranks
from platewise.schema import PITCH_KEY
from platewise.session import materialize

DEFAULT_SEED = 42
HOLDOUT_SHARE = Fraction(1, 4)

# Duplicates of a row are numbered in chunks of this size, which are distributed across tasks.
COPIES_PER_RUN = 100_000

SplitSizes = dict[str, dict[int, int]]
"""Row counts by split name and label."""


@dataclass(frozen=True)
class Split:
    """Rows with a random `draw` and an assigned `split` name, plus the exact size of each split."""

    rows: DataFrame
    sizes: SplitSizes

    def part(self, name: str) -> DataFrame:
        """Return the rows of the named split."""
        return self.rows.filter(F.col("split") == name)

    def size(self, name: str) -> int:
        """Return the row count of the named split."""
        return sum(self.sizes[name].values())


def count_labels(df: DataFrame) -> dict[int, int]:
    """Count rows for each value of `is_strike`."""
    counts = df.agg(*map(count_called, LABELS)).first()
    return dict(zip(LABELS, counts, strict=True))


def class_weights(label_counts: Mapping[int, int]) -> dict[int, float] | None:
    """Return class weights that give strikes and balls equal total weight, or None if either class is empty."""
    balls = label_counts[BALL]
    strikes = label_counts[STRIKE]
    return {BALL: 1.0, STRIKE: balls / strikes} if balls and strikes else None


def compute_split_sizes(
    label_counts: Mapping[int, int],
    holdouts: Sequence[str] = ("test",),
    fraction: Fraction = HOLDOUT_SHARE,
) -> SplitSizes:
    """Allocate `fraction` of the remaining rows, rounded up, to each holdout in order, and the rest to `train`.

    Each holdout is stratified by label using the largest remainder method, with ties going to the lower label.
    """
    remaining = dict(label_counts)
    sizes = {}
    for name in holdouts:
        total = sum(remaining.values())
        holdout_size = math.ceil(total * fraction)
        quotas = {
            label: Fraction(holdout_size * count, max(total, 1))
            for label, count in remaining.items()
        }
        allocated = {label: math.floor(quota) for label, quota in quotas.items()}
        for label in sorted(
            quotas, key=lambda label: (allocated[label] - quotas[label], label)
        )[: holdout_size - sum(allocated.values())]:
            allocated[label] += 1
        sizes[name] = allocated
        remaining = {
            label: count - allocated[label] for label, count in remaining.items()
        }
    return {**sizes, "train": remaining}


def with_random_draws(
    df: DataFrame, seed: int = DEFAULT_SEED, copies_per_run: int = COPIES_PER_RUN
) -> DataFrame:
    """Add a pseudo-random 64-bit `draw` that depends on the row values and seed, not on row order or partitioning.

    Duplicate rows are counted and then numbered, so each copy gets its own draw. Counts are partially aggregated
    before the shuffle, and heavily duplicated rows are exploded across many tasks to avoid skew.
    """
    columns, copies = df.columns, F.col("copies")
    counts_df = df.groupBy(*columns).agg(F.count("*").alias("copies"))
    chunk_starts = F.explode(F.sequence(F.lit(0), copies - 1, F.lit(copies_per_run)))
    unskewed_df = counts_df.filter(copies <= copies_per_run).withColumn(
        "first_copy", F.lit(0)
    )
    skewed_df = (
        counts_df.filter(copies > copies_per_run)
        .withColumn("first_copy", chunk_starts)
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, "first_copy", *columns
        )
    )
    chunk_end = F.least(F.col("first_copy") + copies_per_run, copies) - 1
    return (
        unskewed_df.unionByName(skewed_df)
        .withColumn("copy_no", F.explode(F.sequence("first_copy", chunk_end)))
        .withColumn("draw", null_safe_hash([*columns, "copy_no"], seed))
        .drop("copies", "first_copy", "copy_no")
    )


def stratified_split(
    examples: DataFrame,
    holdouts: Sequence[str] = ("test",),
    fraction: Fraction = HOLDOUT_SHARE,
    seed: int = DEFAULT_SEED,
) -> Split:
    """Randomly split the examples into `train` and the holdouts, with the exact class sizes of `compute_split_sizes`.

    Each holdout takes the lowest remaining draws of each class. Only the cutoff draws are looked up, which avoids
    sorting any class.
    """
    draws_df = materialize(with_random_draws(examples, seed))
    sizes = compute_split_sizes(count_labels(draws_df), holdouts, fraction)
    cutoff_ranks = [
        total - 1
        for total in accumulate(lookup("is_strike", sizes[name]) for name in holdouts)
    ]
    class_cutoffs = values_at_ranks(
        draws_df, ["is_strike"], "draw", cutoff_ranks
    ).collect()
    cases = [
        F.when((F.col("is_strike") == row.is_strike) & (F.col("draw") <= cutoff), name)
        for row in class_cutoffs
        for name, cutoff in zip(holdouts, row.picks, strict=True)
        if cutoff is not None
    ]
    return Split(
        draws_df.withColumn("split", F.coalesce(*cases, F.lit("train"))), sizes
    )


def stable_holdout_split(
    df: DataFrame, fraction: Fraction = HOLDOUT_SHARE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a `split` column based only on a hash of the pitch key and the seed.

    Proportions are approximate, but assignments stay stable across silver inserts and corrections, and no shuffle is
    needed.
    """
    is_holdout = (
        F.pmod(null_safe_hash(PITCH_KEY, seed), F.lit(fraction.denominator))
        < fraction.numerator
    )
    return df.withColumn("split", F.when(is_holdout, "test").otherwise("train"))
