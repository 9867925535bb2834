"""Queries that apply, compare and explain registered models."""

from collections.abc import Callable, Collection
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.columns import lookup
from platewise.models.ensemble import TreeEnsemble
from platewise.operators import attribution, scoring, zone
from platewise.operators.features import taken_pitches
from platewise.operators.merging import newest
from platewise.operators.metrics import evaluate
from platewise.schema import FEATURES, PITCH_KEY
from platewise.session import (
    materialize,
    new_scratch_path,
    create_literal_df,
    ensure_min_partitions,
)
from platewise.sources.experiments import write_importance_csv
from platewise.sources.registry import CHALLENGER, PROD
from platewise.sources.snapshot import Snapshot


def _load_models_by_alias(
    snapshot: Snapshot, aliases: Collection[str]
) -> tuple[dict[str, TreeEnsemble], dict[str, str]]:
    """Return models and their version strings, both keyed by alias. Unassigned aliases are omitted."""
    versions = {
        alias: version
        for alias, version in snapshot.registry.aliases().items()
        if alias in aliases
    }
    models = snapshot.registry.load(versions.values())
    return {alias: models[v] for alias, v in versions.items()}, {
        alias: str(v.version) for alias, v in versions.items()
    }


def _build_model_report(
    snapshot: Snapshot, aliases: Collection[str], report_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Build a report for the aliased models, or an empty one with the same schema if any alias is unassigned."""
    models, _ = _load_models_by_alias(snapshot, aliases)
    if len(models) < len(aliases):
        return report_fn(*(TreeEnsemble.constant() for _ in aliases)).limit(0)
    return report_fn(*(models[alias] for alias in aliases))


def _load_taken_pitches(snapshot: Snapshot) -> DataFrame:
    return taken_pitches(snapshot.table("silver_pitches"))


def check_prod_model(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each model name has a prod version, which determines if training must run before scoring."""
    return Snapshot(spark, folder).registry.status()


def score_by_alias(spark: SparkSession, folder: str) -> DataFrame:
    """Score every pitch with each aliased model version, tagging the rows with the alias and version."""
    snapshot = Snapshot(spark, folder)
    pitches_df = ensure_min_partitions(snapshot.table("silver_pitches"))
    alias_versions = snapshot.registry.aliases()
    unique_versions = dict.fromkeys(alias_versions.values())
    batch_dfs = []
    for model_batch in snapshot.registry.load_in_turns(unique_versions):
        models = {
            alias: model_batch[version]
            for alias, version in alias_versions.items()
            if version in model_batch
        }
        batch_df = scoring.predict_with_all_models(
            pitches_df, models, "alias_name", PITCH_KEY
        )
        batch_dfs.append(
            batch_df
            if len(model_batch) == len(unique_versions)
            else materialize(batch_df)
        )
    scores_df = reduce(DataFrame.unionByName, batch_dfs)
    version_numbers = {
        alias: version.version for alias, version in alias_versions.items()
    }
    model_version = (
        lookup("alias_name", version_numbers).cast("string").alias("model_version")
    )
    return scores_df.select(
        *PITCH_KEY, "alias_name", model_version, "margin", "strike_probability"
    )


def challenger_review(spark: SparkSession, folder: str) -> DataFrame:
    """Compute evaluation metrics for prod and the challenger on all taken pitches to inform a promotion decision."""
    snapshot = Snapshot(spark, folder)
    models, versions = _load_models_by_alias(snapshot, (PROD, CHALLENGER))
    scores_df = scoring.predict_with_all_models(
        ensure_min_partitions(_load_taken_pitches(snapshot)),
        models,
        "alias_name",
        ["is_strike"],
    )
    metrics_df = evaluate(scores_df, ["alias_name"])
    return (
        create_literal_df(
            spark, versions.items(), {"alias_name": "string", "model_version": "string"}
        )
        .join(F.broadcast(metrics_df), "alias_name", "left")
        .withColumn("taken_pitches", F.zeroifnull("examples"))
        .select(
            "alias_name",
            "model_version",
            "taken_pitches",
            "auc",
            "log_loss",
            "brier",
            "accuracy",
        )
    )


def promotion_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the predicted calls that would flip, correctly or not, if the challenger rescored past pitches."""
    snapshot = Snapshot(spark, folder)
    pitches_df = newest(
        snapshot.table("silver_pitches"), keep=["pitch_call", *FEATURES]
    )
    return _build_model_report(
        snapshot, (PROD, CHALLENGER), partial(scoring.promotion_impact, pitches_df)
    )


def boosting_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the prod model's loss after each boosting round."""
    snapshot = Snapshot(spark, folder)
    return _build_model_report(
        snapshot,
        [PROD],
        partial(
            scoring.boosting_curve, ensure_min_partitions(_load_taken_pitches(snapshot))
        ),
    )


def pitch_attributions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the prod model's exact SHAP value for each feature of every taken pitch."""
    snapshot = Snapshot(spark, folder)
    explain = partial(
        attribution.tree_attributions,
        ensure_min_partitions(_load_taken_pitches(snapshot)),
        carry=PITCH_KEY,
    )
    return _build_model_report(snapshot, [PROD], explain)


def importance_ranking(
    spark: SparkSession, folder: str, csv_path: str | None = None
) -> DataFrame:
    """Rank the prod model's features by mean absolute SHAP value and write the ranking to a new CSV file."""
    ranking_df = materialize(
        attribution.importance_ranking(pitch_attributions(spark, folder))
    )
    write_importance_csv(
        ranking_df, csv_path or f"{new_scratch_path(spark, 'reports')}/importance.csv"
    )
    return ranking_df.select("feature", "mean_abs_shap", "importance_rank")


def sampled_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the challenger's feature importance from a sample, for when explaining every pitch is too expensive."""
    snapshot = Snapshot(spark, folder)
    return _build_model_report(
        snapshot,
        [CHALLENGER],
        partial(attribution.sampled_importance, _load_taken_pitches(snapshot)),
    ).select(
        "feature",
        F.col("population").alias("taken_pitches"),
        F.col("pitches").alias("sampled_pitches"),
        F.col("mean_abs_shap").alias("approx_mean_abs_shap"),
        "importance_rank",
    )


def attribution_by_feature_value(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the prod model's SHAP values by feature and value bin."""
    snapshot = Snapshot(spark, folder)
    return _build_model_report(
        snapshot,
        [PROD],
        partial(
            attribution.attribution_by_feature_value, _load_taken_pitches(snapshot)
        ),
    )


def zone_surface(spark: SparkSession, folder: str) -> DataFrame:
    """Return the prod model's strike probability over a plate location grid, with other features at their medians."""
    snapshot = Snapshot(spark, folder)
    return _build_model_report(
        snapshot,
        [PROD],
        partial(zone.zone_surface, zone.typical_pitch(_load_taken_pitches(snapshot))),
    )


def challenger_zone_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare challenger and prod predictions for a typical pitch at each plate location."""
    snapshot = Snapshot(spark, folder)
    return _build_model_report(
        snapshot,
        (PROD, CHALLENGER),
        partial(zone.zone_shift, zone.typical_pitch(_load_taken_pitches(snapshot))),
    )


def zone_size_by_pitch_type(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each registered version's predicted strike zone size for a typical pitch of each type."""
    snapshot = Snapshot(spark, folder)
    model_batches = snapshot.registry.load_in_turns(snapshot.registry.versions())
    keyed_batches = (
        {str(version.version): model for version, model in batch.items()}
        for batch in model_batches
    )
    return zone.zone_sizes(
        _load_taken_pitches(snapshot), keyed_batches, "tagged_pitch_type"
    )


def nominal_zone_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare how well the nominal zone and the prod model predict umpire calls for each ball-strike count."""
    snapshot = Snapshot(spark, folder)
    models, _ = _load_models_by_alias(snapshot, [PROD])
    return zone.nominal_zone_agreement(
        _load_taken_pitches(snapshot), models.get(PROD), ["balls", "strikes"]
    )
