"""Null-safe joins, deduplication to the latest version of each pitch, and upserts."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from platewise.schema import PITCH_KEY, SILVER
from platewise.session import MAX_BROADCAST_ROWS, materialize

# The values of `change_type`.
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

# Full pitch rows are ten times as wide as lookup table rows.
MAX_BROADCAST_PITCHES = MAX_BROADCAST_ROWS // 10

# In a shuffled merge, a key that may account for this fraction of the target is spread over this many salt values.
_HOT_SHARE = 0.001
_HOT_KEY_SALTS = 256

# The Bloom filter allocates one 64-bit word for every few keys, capped at a size that is safe to broadcast. Exceeding
# its capacity raises the false positive rate but never causes false negatives.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4
_MAX_FILTER_WORDS = 2**20

# Up to this many keys, `prefilter_by_keys` returns very few false positives.
MAX_FILTERED_KEYS = _KEYS_PER_WORD * _MAX_FILTER_WORDS

# Columns that order the versions of a pitch by recency. The remaining columns break ties, so the result never
# depends on row order or batch boundaries.
_RECENCY = (
    "silver_processed_time",
    "file_batch_time",
    "file_modification_time",
    "file_path",
)
_EDITION_ORDER = (*_RECENCY, *(column for column in SILVER if column not in _RECENCY))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    right_key_names = {key: f"right_{key}" for key in keys}
    join_conditions = [
        F.equal_null(key, right_key) for key, right_key in right_key_names.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_key_names), join_conditions, how
    ).drop(*right_key_names.values())


def group_by_key(rows: DataFrame, key: Sequence[str] = PITCH_KEY) -> GroupedData:
    """Group by `key_hash` followed by the key columns.

    Spark uses sort-based aggregation for whole rows, and a leading hash resolves nearly every comparison in one step.
    """
    return rows.groupBy(F.xxhash64(*key).alias("key_hash"), *key)


def union_and_group_by_key(
    sides: Mapping[str, tuple[DataFrame, Sequence[str]]], key: Sequence[str] = PITCH_KEY
) -> GroupedData:
    """Union two tables and group by key. Each side's columns become a struct that is null in the other side's rows.

    Aggregating the result matches the tables in a single shuffle and, unlike a join, pre-aggregates hot keys map-side.
    """
    first, second = (
        df.select(*key, F.struct(*columns).alias(side))
        for side, (df, columns) in sides.items()
    )
    return group_by_key(first.unionByName(second, allowMissingColumns=True), key)


def _bloom_word_and_mask(key_hash: Column, words: int) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for a hash."""
    positions = (
        F.shiftrightunsigned(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in positions
    )
    return F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % words, reduce(
        lambda a, b: a.bitwiseOR(b), bits
    )


def _split_by_bloom_filter(
    rows: DataFrame, hashes: DataFrame, count: int, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    num_words = min(count // _KEYS_PER_WORD + 1, _MAX_FILTER_WORDS)
    word_index, mask = _bloom_word_and_mask(F.col("key_hash"), num_words)
    bloom_filter = materialize(
        hashes.groupBy(word_index.alias("filter_word")).agg(
            F.bit_or(mask).alias("filter_bits")
        )
    )
    word_index, mask = _bloom_word_and_mask(F.xxhash64(*key), num_words)
    might_contain = (word_index == F.col("filter_word")) & (
        mask.bitwiseAND(F.bitwise_not("filter_bits")) == 0
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi"), rows.join(
        F.broadcast(bloom_filter), might_contain, "left_anti"
    )


def split_by_candidate_keys(
    rows: DataFrame,
    lookup_df: DataFrame,
    lookup_count: int,
    key: Sequence[str] = PITCH_KEY,
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible key matches with `lookup_df` and definite non-matches, without shuffling either."""
    cast_keys = (F.col(column).try_cast(rows.schema[column].dataType) for column in key)
    return _split_by_bloom_filter(
        rows,
        lookup_df.select(F.xxhash64(*cast_keys).alias("key_hash")),
        lookup_count,
        key,
    )


def split_duplicate_candidates(
    rows: DataFrame, key: Sequence[str] = PITCH_KEY
) -> tuple[DataFrame, DataFrame]:
    """Split cached or stored rows into possible duplicates and rows with a unique key. Only hashes are shuffled."""
    hash_counts = rows.groupBy(F.xxhash64(*key).alias("key_hash")).count()
    duplicate_hashes = materialize(
        hash_counts.filter(F.col("count") > 1).select("key_hash")
    )
    return _split_by_bloom_filter(rows, duplicate_hashes, duplicate_hashes.count(), key)


def prefilter_by_keys(
    rows: DataFrame,
    lookup_df: DataFrame,
    lookup_count: int,
    key: Sequence[str] = PITCH_KEY,
) -> DataFrame:
    """Prefilter `rows` to the keys in `lookup_df` before aggregating by key. The result may include false positives.

    Rows are dropped at the scan, before any shuffle: by an exact semi join if `lookup_df` is small enough to
    broadcast, and by a Bloom filter otherwise. A shuffle join would send all rows of a hot key to one task.
    """
    if lookup_count > MAX_BROADCAST_ROWS:
        return split_by_candidate_keys(rows, lookup_df, lookup_count, key)[0]
    return join_null_safe(rows, F.broadcast(lookup_df.select(*key)), key, "left_semi")


def version_order_columns(
    columns: Collection[str],
    key: Sequence[str] = PITCH_KEY,
    keep: Collection[str] | None = None,
) -> list[str]:
    """Return the subset of `columns` that orders the versions of a key, most significant first.

    If `keep` is given, the list is truncated after the last of those columns. Later columns could only break ties
    between versions whose `keep` values are identical.
    """
    order_cols = [
        column for column in _EDITION_ORDER if column in columns and column not in key
    ]
    return (
        order_cols
        if keep is None
        else order_cols[: max(order_cols.index(column) for column in keep) + 1]
    )


def newest(
    rows: DataFrame,
    key: Sequence[str] = PITCH_KEY,
    keep: Sequence[str] | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """Return the latest row per key, with its `keep` columns (default: all silver columns) and an optional row count.

    Uses an aggregate rather than a window, so a key with millions of versions is reduced before the shuffle.
    """
    order_cols = version_order_columns(rows.columns, key, keep)
    output_cols = [
        column
        for column in rows.columns
        if column in key or column in (keep or order_cols)
    ]
    return (
        group_by_key(rows.withColumn("edition", F.struct(*order_cols)), key)
        .agg(F.max("edition").alias("edition"), F.count("*").alias("editions"))
        .select("*", "edition.*")
        .select(
            *output_cols, *([F.col("editions").alias(count_as)] if count_as else [])
        )
    )


def newest_of_stored(rows: DataFrame, row_count: int) -> DataFrame:
    """Deduplicate cached or stored rows like `newest`. For large inputs, sort and shuffle only possible duplicates."""
    if row_count <= MAX_BROADCAST_ROWS:
        return newest(rows)
    duplicate_candidates, unique_df = split_duplicate_candidates(rows)
    latest_df = newest(duplicate_candidates)
    return latest_df.union(unique_df.select(latest_df.columns))


def _max_per_side(
    sides: Mapping[str, tuple[DataFrame, Sequence[str]]], key: Sequence[str]
) -> DataFrame:
    return union_and_group_by_key(sides, key).agg(
        *(F.max(side).alias(side) for side in sides)
    )


def newer_than(
    incoming: DataFrame,
    stored: DataFrame,
    key: Sequence[str] = PITCH_KEY,
    in_one_pass: bool = False,
) -> DataFrame:
    """Return the latest incoming row per key, with its `change_type`, if it would change `stored`.

    Rows equal to or older than a stored version are dropped. Only the key and recency columns of `stored` are
    shuffled; its other columns are read only for keys that tie on recency. If ties are expected and `stored` has
    few other keys, it is cheaper to compare full rows by setting `in_one_pass`.
    """
    order_cols = version_order_columns(incoming.columns, key)
    recency_cols = [column for column in order_cols if column in _RECENCY]
    is_new = F.isnull("stored")
    incoming_recency = F.struct(*(f"incoming.{column}" for column in recency_cols))
    output_cols = (
        *key,
        "incoming.*",
        F.when(is_new, INSERT).otherwise(UPDATE).alias("change_type"),
    )

    def select_newer_versions(
        incoming_df: DataFrame, stored_df: DataFrame
    ) -> DataFrame:
        versions = _max_per_side(
            {"incoming": (incoming_df, order_cols), "stored": (stored_df, order_cols)},
            key,
        )
        return versions.filter(is_new | (F.col("incoming") > F.col("stored"))).select(
            *output_cols
        )

    if in_one_pass:
        return select_newer_versions(incoming, stored)
    latest_per_side = _max_per_side(
        {"incoming": (incoming, order_cols), "stored": (stored, recency_cols)}, key
    )
    candidates = materialize(
        latest_per_side.filter(is_new | (incoming_recency >= F.col("stored")))
    )
    newer_df = candidates.filter(is_new | (incoming_recency > F.col("stored"))).select(
        *output_cols
    )
    tied_df = candidates.filter(incoming_recency == F.col("stored")).select(
        *output_cols
    )
    if not (tie_count := tied_df.count()):
        return newer_df
    return newer_df.unionByName(
        select_newer_versions(
            tied_df, prefilter_by_keys(stored, tied_df, tie_count, key)
        )
    )


def compute_changes(source: DataFrame, mirror: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that sync `mirror` with the latest version of each key in `source`."""
    order_cols = version_order_columns(source.columns)
    change_type = (
        F.when(F.isnull("source"), DELETE)
        .when(F.isnull("mirror"), INSERT)
        .otherwise(UPDATE)
    )
    return (
        _max_per_side(
            {"source": (source, order_cols), "mirror": (mirror, order_cols)}, PITCH_KEY
        )
        .filter(~F.equal_null("source", "mirror"))
        .select(*PITCH_KEY, "source.*", change_type.alias("change_type"))
    )


def mark_as_inserts(source: DataFrame) -> DataFrame:
    """Set `change_type` to insert on every row. The keys must already be known to be new."""
    return source.withColumn("change_type", F.lit(INSERT))


def with_change_type(
    source: DataFrame, target: DataFrame, key: Sequence[str] = PITCH_KEY
) -> DataFrame:
    """Set each source row's `change_type`: update if its key exists in the target, otherwise insert."""
    existing_keys = (
        target.select(*key).distinct().withColumn("change_type", F.lit(UPDATE))
    )
    return join_null_safe(
        source.drop("change_type"), existing_keys, key, "left"
    ).fillna({"change_type": INSERT})


def salted_left_join(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Perform a null-safe left join to `lookup_df` (one row per key), salting the hot keys of `rows` to reduce skew.

    Hot keys are detected with a frequent-items summary of bounded size.
    """
    key_hash = F.xxhash64(*key).alias("key_hash")
    summary = rows.select(key_hash).stat.freqItems(["key_hash"], _HOT_SHARE)
    frequent_hashes = materialize(
        summary.select(F.explode(*summary.columns).alias("key_hash"))
    )
    hot_keys = F.broadcast(frequent_hashes.withColumn("is_hot", F.lit(True)))
    left, right = (
        side.select("*", key_hash).join(hot_keys, "key_hash", "left")
        for side in (rows, lookup_df)
    )
    num_salts = F.when(F.col("is_hot"), _HOT_KEY_SALTS).otherwise(1)
    salted_left = left.select(
        *rows.columns,
        F.pmod(F.hash("*", F.spark_partition_id()), num_salts).alias("salt"),
    )
    replicated_right = right.select(
        *lookup_df.columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("salt")
    )
    return join_null_safe(salted_left, replicated_right, [*key, "salt"], "left").drop(
        "salt"
    )


def apply_changes(
    target: DataFrame,
    changes: DataFrame,
    key: Sequence[str] = PITCH_KEY,
    edit_count: int | None = None,
) -> DataFrame:
    """Apply `changes` (one row per key, with a `change_type`) to the target and tag each row with a `merge_action`.

    Target rows with an updated key are fully replaced (`updated`) and those with a deleted key are removed. New keys
    are appended (`inserted`) and other rows are unchanged (`kept`), so the target is not deduplicated. Its values are
    read once, and are not shuffled if `edit_count`, the number of updates and deletes, is small enough to broadcast.
    """
    columns = target.drop("merge_action").columns
    change_type = F.col("change_type")
    value_cols = [column for column in columns if column not in key]
    updates_and_deletes = changes.filter(change_type != INSERT).select(
        *key, change_type, F.struct(*value_cols).alias("edited")
    )
    if edit_count is not None and edit_count <= MAX_BROADCAST_PITCHES:
        joined_df = join_null_safe(
            target, F.broadcast(updates_and_deletes), key, "left"
        )
    else:
        joined_df = salted_left_join(target, updates_and_deletes, key)
    is_unchanged = F.isnull(change_type)
    merged_values = {
        column: F.when(is_unchanged, F.col(column)).otherwise(F.col("edited")[column])
        for column in value_cols
    }
    retained_df = joined_df.filter(is_unchanged | (change_type == UPDATE)).withColumns(
        merged_values
    )
    inserted_df = changes.filter(change_type == INSERT).select(
        *columns, F.lit("inserted")
    )
    return retained_df.select(
        *columns,
        F.when(is_unchanged, "kept").otherwise("updated").alias("merge_action"),
    ).union(inserted_df)


def upsert(
    target: DataFrame, source: DataFrame, key: Sequence[str] = PITCH_KEY
) -> DataFrame:
    """Upsert a source with one row per key into the target. See `apply_changes` for the merge semantics."""
    return apply_changes(target, with_change_type(source, target, key), key)
