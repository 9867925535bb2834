"""Bin training rows into blocks with one byte per feature value, so that full passes over the data are cheap."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from platewise.functions.calls import BALL, STRIKE
from platewise.models.ensemble import feature_matrix
from platewise.schema import FEATURES
from platewise.session import get_shared_dir

# Feature values are clipped to this magnitude so that every threshold is finite.
READING_UPPER_BOUND = 1e30

# Candidate thresholds per feature: enough to locate a strike zone edge to within about half an inch.
MAX_BINS = 64

# A value's bin index is the number of thresholds below it. Missing values get a dedicated bin whose byte sorts last
# as uint8 and first as int8, so a single comparison can route them to either side of a split.
MISSING_VALUE_BYTE = 255
BINS = MAX_BINS + 2

# Blocks are already raw bytes; PySpark's default storage level would compress them and decompress them on every pass.
BLOCK_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER

# Must be below 2**16 to keep per-block sums exact.
_BLOCK_ROWS = 50_000

# Scanning this many rows takes about as long as launching a task.
_MIN_ROWS_PER_TASK = 125_000

_SUMMARY_POINTS = 1024

Summary = tuple[np.ndarray, np.ndarray]
"""Weighted quantile summary of a feature: ascending values, each with the total row weight in (previous, value]."""

Block = tuple[int, np.ndarray, np.ndarray, np.ndarray]
"""Block ID, bin matrix (one column per pitch), labels, and current margins in log-odds.

This is a plain tuple because a class from this package would be serialized with every block and rebuilt on every pass.
"""


@dataclass(frozen=True)
class BinnedRows:
    """A binned dataset: `size` rows in `blocks`, ascending per-feature `thresholds`, and ball/strike class weights."""

    blocks: RDD
    thresholds: np.ndarray
    class_weights: np.ndarray
    size: int


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize a partition as matrices with one row per input column, regardless of Arrow batch boundaries."""
    if batches := list(batches):
        table = pa.Table.from_batches(batches)
        for start in range(0, table.num_rows, _BLOCK_ROWS):
            yield pa.record_batch(
                {
                    "matrix": [
                        feature_matrix(
                            table.slice(start, _BLOCK_ROWS).columns
                        ).tobytes()
                    ]
                }
            )


def _equal_weight_boundaries(weights: np.ndarray, max_buckets: int) -> np.ndarray:
    """Return the inclusive end indices of at most `max_buckets` contiguous buckets of roughly equal weight."""
    if len(weights) <= max_buckets:
        return np.arange(len(weights))
    cumulative = weights.cumsum()
    return np.union1d(
        np.searchsorted(
            cumulative, cumulative[-1] * np.arange(1, max_buckets) / max_buckets
        ),
        [len(weights) - 1],
    )


def _quantile_summary(readings: np.ndarray, weights: np.ndarray) -> Summary:
    non_missing = ~np.isnan(readings)
    distinct, inverse = np.unique(
        readings[non_missing].clip(-READING_UPPER_BOUND, READING_UPPER_BOUND),
        return_inverse=True,
    )
    value_weights = np.bincount(inverse, weights[non_missing])
    boundaries = _equal_weight_boundaries(value_weights, _SUMMARY_POINTS)
    return distinct[boundaries], np.diff(value_weights.cumsum()[boundaries], prepend=0)


def _merged(partial_summaries: Iterable[list[Summary]]) -> list[Summary]:
    """Merge partial quantile summaries into one summary per feature."""
    return [
        _quantile_summary(*map(np.concatenate, zip(*summaries, strict=True)))
        for summaries in zip(*partial_summaries, strict=True)
    ]


def _compute_bin_thresholds(summary: Summary) -> np.ndarray:
    """Return midpoint thresholds for bins of roughly equal weight, padded to `MAX_BINS` with the upper bound."""
    values, weights = summary
    boundaries = _equal_weight_boundaries(weights, MAX_BINS)[:-1]
    return np.pad(
        (values[boundaries] + values[boundaries + 1]) / 2,
        (0, MAX_BINS - len(boundaries)),
        constant_values=READING_UPPER_BOUND,
    )


def _assign_bins(thresholds: np.ndarray, readings: np.ndarray) -> np.ndarray:
    return np.where(
        np.isnan(readings), MISSING_VALUE_BYTE, np.searchsorted(thresholds, readings)
    ).astype(np.uint8)


def _partition_blocks(keyed_blocks: RDD, size: int) -> RDD:
    """Repartition blocks by key, choosing the partition count from the row count `size` and the available cores."""
    num_partitions = min(
        keyed_blocks.context.defaultParallelism,
        keyed_blocks.getNumPartitions(),
        max(2, size // _MIN_ROWS_PER_TASK),
    )
    return keyed_blocks.partitionBy(num_partitions, int).values()


@contextmanager
def binned_rows(
    train: DataFrame, weights: Mapping[int, float], size: int
) -> Iterator[BinnedRows]:
    """Bin the `size` rows of `train` and cache them until the context exits.

    The partitions of `train` must be bounded in size. Thresholds are computed from all rows, without sampling. Blocks
    follow the layout of `train` and are spread evenly over as many cores as the data size warrants, so that each pass
    runs as a single wave of tasks.
    """
    spark = train.sparkSession
    get_shared_dir(spark)
    class_weights = np.array([weights[BALL], weights[STRIKE]])
    packed_rdd = (
        train.select("is_strike", *FEATURES)
        .mapInArrow(_pack_batches, "matrix binary")
        .rdd
    )
    matrices = packed_rdd.map(
        lambda row: np.frombuffer(row.matrix).reshape(1 + len(FEATURES), -1)
    )
    num_partitions = matrices.getNumPartitions()

    def summarize_features(matrix: np.ndarray) -> list[Summary]:
        row_weights = class_weights[(matrix[0] == STRIKE).astype(np.intp)]
        return [_quantile_summary(values, row_weights) for values in matrix[1:]]

    partition_summaries = (
        matrices.map(summarize_features)
        .mapPartitions(lambda summaries: [_merged(summaries)])
        .filter(bool)
    )
    thresholds = np.stack(
        [
            _compute_bin_thresholds(summary)
            for summary in _merged(partition_summaries.collect())
        ]
    )

    def build_keyed_blocks(
        partition_id: int, partition_matrices: Iterable[np.ndarray]
    ) -> Iterator[tuple[int, Block]]:
        for index, (labels, *features) in enumerate(partition_matrices):
            block_id = index * num_partitions + partition_id
            bins = np.stack([*map(_assign_bins, thresholds, features)])
            yield block_id, (block_id, bins, labels == STRIKE, np.zeros(len(labels)))

    blocks = _partition_blocks(
        matrices.mapPartitionsWithIndex(build_keyed_blocks), size
    ).persist(BLOCK_STORAGE)
    try:
        blocks.checkpoint()
        blocks.count()
        yield BinnedRows(blocks, thresholds, class_weights, size)
    finally:
        blocks.unpersist()


def blocks_by_fit(datasets: Sequence[BinnedRows]) -> RDD:
    """Combine the blocks of several fits into an RDD of `{fit_no: block}` dicts that runs as one wave of tasks.

    Fits on the same dataset share its bins, so the bins are stored and read only once.
    """

    def key_blocks(dataset: BinnedRows) -> RDD:
        fit_nos = [fit_no for fit_no, other in enumerate(datasets) if other is dataset]
        return dataset.blocks.map(
            lambda block: (block[0] + fit_nos[0], dict.fromkeys(fit_nos, block))
        )

    unique_datasets = {id(dataset): dataset for dataset in datasets}.values()
    if len(unique_datasets) == 1:
        return key_blocks(*unique_datasets).values()
    return _partition_blocks(
        datasets[0].blocks.context.union([*map(key_blocks, unique_datasets)]),
        sum(dataset.size for dataset in unique_datasets),
    )
