"""Data quality and reconciliation checks for the bronze, silver and gold layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.columns import null_safe_hash, explode_arrays
from platewise.operators.merging import (
    version_order_columns,
    prefilter_by_keys,
    union_and_group_by_key,
)
from platewise.schema import FEATURES, GOLD_IDENTIFIERS, PITCH, PITCH_KEY
from platewise.session import create_literal_df

# Theta sketches retain 2**14 hashes: exact up to that many distinct values, with a 0.8% standard error above it.
_SKETCH_BITS = 14


def layer_counts(bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Return each layer's row count, distinct pitch count (null for bronze, which has no key) and last write time."""

    def summarize_keyed_layer(
        layer: str, df: DataFrame, timestamp_col: str
    ) -> DataFrame:
        per_key = df.groupBy(*PITCH_KEY).agg(
            F.count("*").alias("copies"), F.max(timestamp_col).alias("written")
        )
        return per_key.agg(
            F.lit(layer), F.zeroifnull(F.sum("copies")), F.count("*"), F.max("written")
        )

    return (
        bronze.agg(
            F.lit("bronze"), F.count("*"), F.lit(None), F.max("last_update_time")
        )
        .union(summarize_keyed_layer("silver", silver, "silver_processed_time"))
        .union(summarize_keyed_layer("gold", gold, "scored_at"))
        .toDF("layer", "row_count", "distinct_pitches", "last_written")
    )


def table_preview(table: DataFrame, num_rows: int = 20) -> DataFrame:
    """Return the first `num_rows` pitches in key order, latest game first. Each task retains only that many rows."""
    tie_breaker = F.struct(
        *(column for column in table.columns if column not in PITCH_KEY)
    )
    return table.orderBy(F.desc("game_date"), *PITCH_KEY[1:], tie_breaker).limit(
        num_rows
    )


def approx_distinct_pitches(pitches: DataFrame) -> DataFrame:
    """Return the exact row count and approximate distinct counts of pitches, pitchers and batters per period.

    The periods are each month, `unknown` for null dates, and `all`, which is the union of the monthly sketches.
    Estimates depend only on the set of distinct values.
    """
    hash_exprs = {
        "approx_pitches": null_safe_hash(PITCH_KEY),
        "approx_pitchers": F.when(F.isnotnull("pitcher_id"), F.xxhash64("pitcher_id")),
        "approx_batters": F.when(F.isnotnull("batter_id"), F.xxhash64("batter_id")),
    }
    sketches = (
        F.theta_sketch_agg(value, _SKETCH_BITS).alias(name)
        for name, value in hash_exprs.items()
    )
    estimates = (
        F.theta_sketch_estimate(F.theta_union_agg(name, _SKETCH_BITS)).alias(name)
        for name in hash_exprs
    )
    month_label = F.coalesce(
        F.substring(F.col("month").cast("string"), 1, len("yyyy-MM")), F.lit("unknown")
    )
    placeholder_total = create_literal_df(
        pitches.sparkSession, [("all", 0)], {"period": "string", "row_count": "bigint"}
    )
    return (
        pitches.groupBy(F.trunc("game_date", "month").alias("month"))
        .agg(F.count("*").alias("row_count"), *sketches)
        .withColumn("period", F.explode(F.array(month_label, F.lit("all"))))
        .unionByName(placeholder_total, allowMissingColumns=True)
        .groupBy("period")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )


def correction_impact(silver: DataFrame, updates: DataFrame) -> DataFrame:
    """For each pitch column, count the corrected pitches whose value was `changed`, `filled` in or `blanked`."""
    columns = [column for column in PITCH if column not in PITCH_KEY]
    order_cols = version_order_columns(silver.columns)
    corrections = (
        union_and_group_by_key(
            {
                "old": (
                    prefilter_by_keys(silver, updates, updates.count()),
                    order_cols,
                ),
                "new": (updates, order_cols),
            }
        )
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .filter(F.col("new.silver_processed_time") > F.col("old.silver_processed_time"))
    )
    column_comparisons = explode_arrays(
        column_name=F.lit(columns),
        was_null=F.array([F.isnull(f"old.{column}") for column in columns]),
        is_null=F.array([F.isnull(f"new.{column}") for column in columns]),
        same=F.array(
            [F.equal_null(f"old.{column}", f"new.{column}") for column in columns]
        ),
    )
    placeholder_rows = create_literal_df(
        silver.sparkSession,
        [(column,) for column in columns],
        {"column_name": "string"},
    )
    was_null = F.col("was_null")
    is_null = F.col("is_null")
    differs = ~F.col("same")
    return (
        corrections.select(column_comparisons)
        .unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.count("same").alias("compared"),
            F.count_if(differs & ~was_null & ~is_null).alias("changed"),
            F.count_if(differs & was_null).alias("filled"),
            F.count_if(differs & is_null).alias("blanked"),
        )
    )


def silver_gold_reconciliation(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Count pitches per game date by scoring status: `up_to_date`, `stale`, `unscored` or `orphaned`.

    Only the minimum and maximum gold rows of each key are compared: if both match silver, all of them do.
    """
    shared_cols = [
        column for column in (*GOLD_IDENTIFIERS, *FEATURES) if column not in PITCH_KEY
    ]
    silver_values = F.struct(*(f"silver.{column}" for column in shared_cols))
    state = (
        F.when(F.isnull("silver"), "orphaned")
        .when(F.isnull("least_gold"), "unscored")
        .when(
            (silver_values == F.col("least_gold"))
            & (silver_values == F.col("greatest_gold")),
            "up_to_date",
        )
        .otherwise("stale")
    )
    states = ("up_to_date", "stale", "unscored", "orphaned")
    return (
        union_and_group_by_key(
            {
                "silver": (
                    silver,
                    version_order_columns(silver.columns, keep=shared_cols),
                ),
                "gold": (gold, shared_cols),
            }
        )
        .agg(
            F.max("silver").alias("silver"),
            F.min("gold").alias("least_gold"),
            F.max("gold").alias("greatest_gold"),
        )
        .select("game_date", state.alias("state"))
        .groupBy("game_date")
        .agg(*(F.count_if(F.col("state") == name).alias(name) for name in states))
    )
