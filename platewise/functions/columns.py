"""General-purpose helpers for column expressions."""

from collections.abc import Iterable, Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def lookup(key: ColumnOrName, mapping: Mapping[str | int, str | int | float]) -> Column:
    """Look up `key` in a small literal mapping, returning null if it is missing."""
    entries = [F.lit(item) for item in chain.from_iterable(mapping.items())]
    return F.try_element_at(F.create_map(entries), key) if entries else F.lit(None)


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp a non-null value to the range [low, high]."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def explode_arrays(**arrays: Column) -> Column:
    """Explode equal-length arrays into one row per index, naming each output column after its keyword argument."""
    return F.inline(F.arrays_zip(*arrays.values())).alias(*arrays)


def null_safe_hash(columns: Iterable[ColumnOrName], seed: int = 0) -> Column:
    """Compute a seeded 64-bit hash of the columns.

    Spark's hash skips nulls, so (1, null) and (null, 1) collide; hashing a null flag per column distinguishes them.
    """
    hash_inputs = chain.from_iterable((column, F.isnull(column)) for column in columns)
    return F.xxhash64(F.lit(seed).cast("bigint"), *hash_inputs)
