"""Skew-resistant joins and global ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.columns import ColumnOrName
from platewise.operators.merging import join_null_safe
from platewise.session import materialize

MAX_BROADCAST_BYTES = 2**24

# Estimated size of a hash table entry with a key and a few numeric columns.
_ENTRY_BYTES = 100

# In a shuffle join, a key gets one salt bucket for every 1/_SHARES of the total rows it accounts for.
_SHARES = 10_000

# `monotonically_increasing_id` stores the row number in this many low bits, with the partition id above them.
_ROW_BITS = 33


class LookupTable:
    """A materialized table with one entry per key, for joining back to the rows it aggregates.

    The `weight` column holds the number of those rows with the entry's key. `extra_bytes` is the size of an entry's
    variable-length columns, if any.
    """

    def __init__(
        self,
        entries: DataFrame,
        keys: Sequence[str],
        weight: str,
        extra_bytes: Column | int = 0,
    ):
        self._entries = materialize(entries)
        self._keys = list(keys)
        self._weight = weight
        totals = (F.count("*"), F.sum(weight), F.sum(F.lit(extra_bytes) + _ENTRY_BYTES))
        self.size, self._total_weight, self._bytes = self._entries.select(
            *map(F.zeroifnull, totals)
        ).first()

    def join(
        self, rows: DataFrame, spread_by: ColumnOrName, how: str = "left"
    ) -> DataFrame:
        """Join each row to its lookup entry, using null-safe equality on the join keys.

        The table is broadcast if its measured size is small enough. Otherwise hot keys (fewer than `_SHARES`) are
        salted by `spread_by` to distribute their rows across tasks, and their entries are replicated for each salt.
        """
        if self._bytes <= MAX_BROADCAST_BYTES:
            return join_null_safe(rows, F.broadcast(self._entries), self._keys, how)
        num_salts = F.greatest(
            F.ceil(F.col(self._weight) / self._total_weight * _SHARES), F.lit(1)
        )
        num_salts = F.least(num_salts, F.col(self._weight))
        hot_keys = self._entries.select(*self._keys, num_salts.alias("_parts")).filter(
            F.col("_parts") > 1
        )
        salt = F.pmod(F.xxhash64(spread_by), F.coalesce("_parts", F.lit(1)))
        salted = (
            join_null_safe(rows, F.broadcast(hot_keys), self._keys, "left")
            .withColumn("_salt", salt)
            .drop("_parts")
        )
        replicated_entries = self._entries.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return join_null_safe(
            salted, replicated_entries, [*self._keys, "_salt"], how
        ).drop("_salt")


def with_global_position(
    rows: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add each row's zero-based global `position` in the given sort order. Ties are broken arbitrarily.

    Range partitions are sorted in parallel, and only their row counts go through a single task. `rows` is read twice.
    """
    sorted_rows = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(
        sorted_rows.withColumn("position", F.monotonically_increasing_id())
    )
    indexed = indexed.withColumn("_range", F.shiftright("position", _ROW_BITS))
    partition_offset = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    offsets = (
        indexed.groupBy("_range")
        .count()
        .select("_range", partition_offset.alias("_before"))
    )
    position = F.col("_before") + F.col("position") % 2**_ROW_BITS
    return (
        indexed.join(F.broadcast(offsets), "_range")
        .withColumn("position", position)
        .drop("_range", "_before")
    )
