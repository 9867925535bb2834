"""Remove exact duplicates while avoiding shuffle skew from heavily duplicated texts.

A Misra-Gries summary finds all candidate heavy-hitter digests. A second pass counts them exactly and selects the row
to keep for each. The verified heavy hitters are broadcast, so their duplicates are resolved map-side. The summary
guarantees that all other digests are rare, so they use a regular shuffle. Only built-in Spark functions are used.

Texts are duplicates if they are identical after ASCII lowercasing. The row with the largest `doc_id` in each group is
kept, and a null id sorts lowest.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.documents import coalesce_to_empty, row_struct
from platewise.session import materialize

# Number of Misra-Gries counters. Bounds per-task memory and the number of broadcast rows.
FREQUENT_ITEM_COUNTERS = 8_192

_DIGEST_COLUMN = "text_sha256"


def text_digest() -> Column:
    """Return the SHA-256 digest of the normalized, UTF-8 encoded `text` as lowercase hex."""
    return F.sha2(
        F.translate(
            coalesce_to_empty("text"), string.ascii_uppercase, string.ascii_lowercase
        ),
        256,
    ).alias(_DIGEST_COLUMN)


def find_heavy_hitters(
    digests: DataFrame, n_counters: int = FREQUENT_ITEM_COUNTERS
) -> DataFrame:
    """Return `keep_id` and `group_size` for each duplicated `text_sha256` found in over 1 / `n_counters` of the rows.

    Spark's `freqItems` implements the Misra-Gries summary: each task keeps `n_counters` counters and decrements them all
    when another is needed, and per-task summaries are merged by the same rule. It has no false negatives but may return
    false positives, which the exact count removes. `digests` is scanned three times.
    """
    summary = digests.stat.freqItems([_DIGEST_COLUMN], support=1 / n_counters)
    candidates = summary.select(F.explode(summary.columns[0]).alias(_DIGEST_COLUMN))
    groups = digests.join(F.broadcast(candidates), _DIGEST_COLUMN, "left_semi").groupBy(
        _DIGEST_COLUMN
    )
    group_stats = groups.agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return materialize(
        group_stats.filter(F.col("group_size") > max(digests.count() / n_counters, 1))
    )


def find_exact_duplicates(
    docs: DataFrame, n_counters: int = FREQUENT_ITEM_COUNTERS
) -> DataFrame:
    """Return each row's `doc_id`, its duplicate group's `keep_id` and `group_size`, a `kept` flag and `text_sha256`.

    Null and empty texts form one group. Identical rows are counted separately, and all are `kept` if their id is the
    `keep_id`. Long texts are compared in full, other columns are ignored, and empty input returns an empty result.
    """
    digests = materialize(docs.select("doc_id", text_digest()))
    heavy_hitters = F.broadcast(find_heavy_hitters(digests, n_counters))
    digest_window = Window.partitionBy(_DIGEST_COLUMN)
    rare_digests = digests.join(heavy_hitters, _DIGEST_COLUMN, "left_anti").withColumns(
        {
            "keep_id": F.max("doc_id").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return (
        digests.join(heavy_hitters, _DIGEST_COLUMN)
        .unionByName(rare_digests)
        .select("doc_id", "keep_id", "group_size", is_kept, _DIGEST_COLUMN)
    )


def drop_exact_duplicates(
    docs: DataFrame, n_counters: int = FREQUENT_ITEM_COUNTERS
) -> DataFrame:
    """Return one row per distinct text: the one `find_exact_duplicates` keeps, breaking `doc_id` ties arbitrarily."""
    heavy_hitters = find_heavy_hitters(
        materialize(docs.select("doc_id", text_digest())), n_counters
    )
    df = docs.select(row_struct(), "doc_id", text_digest()).join(
        F.broadcast(heavy_hitters), _DIGEST_COLUMN, "left"
    )
    candidates = df.filter(
        F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))
    )
    row_number = F.row_number().over(
        Window.partitionBy(_DIGEST_COLUMN).orderBy(F.desc("doc_id"))
    )
    return (
        candidates.withColumn("place", row_number)
        .filter(F.col("place") == 1)
        .select("row.*")
    )
