"""Build a deduplicated change feed from a stream of rewritten files.

Some readers of an upserted table receive whole rewritten files, including unchanged rows, in no particular order.
This job keeps only new record versions: one row per pitch and merge that is later than a known starting state.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.operators.merging import (
    INSERT,
    UPDATE,
    join_null_safe,
    prefilter_by_keys,
    newer_than,
    newest,
)
from platewise.schema import PITCH_KEY, SILVER, SILVER_CHANGES
from platewise.session import cached
from platewise.sources.lakehouse import Lakehouse
from platewise.sources.tables import AppendTable
from platewise.streaming.runner import Hook, run_available

RECORD_VERSION_KEY = (*PITCH_KEY, "silver_processed_time")

# The `change_type` of a row that supersedes one published by an earlier batch for the same record version.
REPLACE = "replace"

# The maximum number of versions of one pitch that a single task numbers: one per microsecond in a second.
MAX_WINDOW_ROWS = 1_000_000


def _get_new_versions(
    batch_df: DataFrame, starting_state: DataFrame, feed_df: DataFrame
) -> DataFrame | None:
    """Return the rows to add to the feed, or None for an empty batch. Only the batch's game dates are looked up."""
    counts_by_date = dict(
        batch_df.groupBy(F.col("game_date").cast("string")).count().collect()
    )
    if not counts_by_date:
        return None
    dates = [F.lit(game_date).cast("date") for game_date in counts_by_date if game_date]
    date_filter = F.col("game_date").isin(dates) | (
        F.isnull("game_date") & F.lit(None in counts_by_date)
    )
    initial_df, published_df = (
        prefilter_by_keys(
            df.filter(date_filter), batch_df, sum(counts_by_date.values())
        )
        for df in (starting_state, feed_df)
    )
    processed_time = F.col("silver_processed_time")
    sources = {
        "known_until": initial_df,
        "published_until": published_df,
        "first_sent": batch_df,
    }
    timestamp_dfs = (
        df.select(*PITCH_KEY, processed_time.alias(name))
        for name, df in sources.items()
    )
    history_df = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), timestamp_dfs)
        .groupBy(*PITCH_KEY)
        .agg(
            *(
                (F.min if df is batch_df else F.max)(name).alias(name)
                for name, df in sources.items()
            )
        )
    )
    is_first = (
        F.isnull("known_until")
        & F.isnull("published_until")
        & (processed_time == F.col("first_sent"))
    )
    change_type = (
        F.when(F.col("change_type") == UPDATE, REPLACE)
        .when(is_first, INSERT)
        .otherwise(UPDATE)
    )
    return (
        join_null_safe(
            newer_than(batch_df, published_df, RECORD_VERSION_KEY),
            history_df,
            PITCH_KEY,
        )
        .filter(F.isnull("known_until") | (processed_time > F.col("known_until")))
        .select(*SILVER, change_type.alias("change_type"))
    )


def publish_editions(
    lake: Lakehouse,
    starting_state: DataFrame,
    updates: DataFrame,
    before_commit: Hook | None = None,
) -> AppendTable:
    """Append new record versions from the `updates` stream to a table that other streams can read, and return it.

    A pitch absent from the starting state has exactly one row whose `change_type` is `insert`: the first one
    published. Every other version is an `update`, and a row superseding a published row of the same version is a `replace`.
    """
    table_name = f"{lake.silver_table}_editions"
    feed = lake.append_table(table_name, SILVER_CHANGES)

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(batch_df):
            if (
                new_versions_df := _get_new_versions(
                    batch_df, starting_state, feed.read()
                )
            ) is not None:
                feed.append(new_versions_df, load_id)

    run_available(updates, write_batch, lake.progress(table_name), before_commit)
    return feed


def _add_change_no(editions: DataFrame, scope: Sequence[str] = PITCH_KEY) -> DataFrame:
    window = Window.partitionBy(*scope).orderBy("silver_processed_time")
    return editions.withColumn("change_no", F.row_number().over(window))


def _add_change_no_by_second(editions: DataFrame) -> DataFrame:
    """Like `_add_change_no`, but number rows per pitch and second, then offset by the count from earlier seconds."""
    keys = (*PITCH_KEY, "second")
    bucketed_df = editions.withColumn("second", F.unix_seconds("silver_processed_time"))
    offset = F.sum("editions").over(
        Window.partitionBy(*PITCH_KEY).orderBy("second")
    ) - F.col("editions")
    offsets_df = (
        bucketed_df.groupBy(*keys)
        .agg(F.count("*").alias("editions"))
        .select(*keys, offset.alias("earlier"))
    )
    numbered_df = join_null_safe(_add_change_no(bucketed_df, keys), offsets_df, keys)
    return numbered_df.withColumn(
        "change_no", (F.col("earlier") + F.col("change_no")).cast("int")
    )


def sequence_changes(
    editions: DataFrame, max_at_once: int = MAX_WINDOW_ROWS
) -> DataFrame:
    """Return the stored record versions with a per-pitch `change_no` and a `change_type`.

    Numbers are assigned on read, since a late-arriving version renumbers those after it. Despite redeliveries, a pitch
    has at most one version per merge, so the merge count determines whether a single task can number them all.
    """
    merge_count = editions.select("silver_processed_time").distinct().count()
    add_change_no = (
        _add_change_no if merge_count <= max_at_once else _add_change_no_by_second
    )
    inserts_df = editions.filter(F.col("change_type") == INSERT).select(
        *PITCH_KEY, "change_type"
    )
    first_changes_df = inserts_df.withColumn("change_no", F.lit(1))
    changes_df = join_null_safe(
        add_change_no(newest(editions, RECORD_VERSION_KEY)),
        first_changes_df,
        (*PITCH_KEY, "change_no"),
        "left",
    )
    return changes_df.select(*SILVER, "change_no", "change_type").fillna(
        {"change_type": UPDATE}
    )
