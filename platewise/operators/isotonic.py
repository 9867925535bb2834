"""Isotonic recalibration: fit a non-decreasing mapping from predicted probability to observed strike rate."""

from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.operators.metrics import score_counts

# Vectorized passes over a batch continue while each pass pools at least this fraction of its blocks.
_MIN_POOLING_FRACTION = 0.1


def _pool_non_increasing_runs(blocks: pa.RecordBatch) -> pa.RecordBatch:
    """Pool adjacent blocks with clearly non-increasing strike rates in vectorized passes. Usually few blocks remain."""
    while True:
        group, low, high, examples, strikes = blocks.columns
        keys, examples, strikes = (
            column.to_numpy(zero_copy_only=False)
            for column in (group, examples, strikes)
        )
        rate = strikes / examples
        non_increasing = (
            (rate[:-1] > rate[1:])
            | (strikes[1:] == 0)
            | (strikes[:-1] == examples[:-1])
        )
        merge_with_previous = np.append(False, non_increasing & (keys[:-1] == keys[1:]))
        if merge_with_previous.mean() < _MIN_POOLING_FRACTION:
            return blocks
        starts = np.flatnonzero(~merge_with_previous)
        ends = np.append(starts[1:], len(rate)) - 1
        totals = (np.add.reduceat(counts, starts) for counts in (examples, strikes))
        blocks = pa.record_batch(
            [group.take(starts), low.take(starts), high.take(ends), *totals],
            schema=blocks.schema,
        )


def _pool_adjacent_violators(blocks: Iterable[tuple]) -> list[tuple]:
    """Pool ascending (group, low, high, examples, strikes) blocks until their strike rates are strictly increasing."""
    pooled = []
    for group, low, high, examples, strikes in blocks:
        while pooled:
            _, prev_low, _, prev_examples, prev_strikes = pooled[-1]
            if prev_strikes * examples < strikes * prev_examples:
                break
            pooled.pop()
            low = prev_low
            examples = examples + prev_examples
            strikes = strikes + prev_strikes
        pooled.append((group, low, high, examples, strikes))
    return pooled


def _pool_sorted_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    reduced_batches = map(_pool_non_increasing_runs, chain([first_batch], batches))
    blocks = (
        block
        for batch in reduced_batches
        for block in zip(*batch.to_pydict().values(), strict=True)
    )
    for _, group_blocks in groupby(blocks, key=itemgetter(0)):
        yield pa.record_batch(
            list(zip(*_pool_adjacent_violators(group_blocks), strict=True)),
            schema=first_batch.schema,
        )


def _pool_partitions(blocks: DataFrame, group_col: str) -> DataFrame:
    """Pool each group's blocks within each partition, streaming through them in sorted order."""
    return blocks.sortWithinPartitions(group_col, "min_probability").mapInArrow(
        _pool_sorted_batches, blocks.schema
    )


def isotonic_recalibration(scores: DataFrame, group_col: str) -> DataFrame:
    """Per group, the blocks of the least-squares non-decreasing fit of `is_strike` on `strike_probability`.

    Neighbours may be pooled in any order with the same result. So ranges of probabilities are pooled side by side
    first, and only the surviving blocks of a group meet in one task. Their rates are distinct fractions, which
    leaves on the order of m^(2/3) blocks at most from a range of m rows. Close rates are compared as exact integers.
    """
    initial_blocks = score_counts(scores, [group_col]).select(
        group_col,
        F.col("strike_probability").alias("min_probability"),
        F.col("strike_probability").alias("max_probability"),
        (F.col("positives") + F.col("negatives")).alias("examples"),
        F.col("positives").alias("called_strikes"),
    )
    partially_pooled = _pool_partitions(
        initial_blocks.repartitionByRange(group_col, "min_probability"), group_col
    )
    return _pool_partitions(partially_pooled.repartition(group_col), group_col).select(
        group_col,
        F.row_number()
        .over(Window.partitionBy(group_col).orderBy("min_probability"))
        .alias("block_no"),
        "min_probability",
        "max_probability",
        "examples",
        "called_strikes",
        (F.col("called_strikes") / F.col("examples")).alias("calibrated_probability"),
    )
