"""The scheduled end-to-end pipeline, from file ingestion to scoring."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from platewise.plans.training import (
    FULL_SEARCH,
    DiagnosticsScope,
    TrainingReport,
    train_and_publish,
)
from platewise.plans.tuning import Search
from platewise.sources.lakehouse import Lakehouse
from platewise.sources.registry import PROD
from platewise.streaming.bronze import BronzeReport, ingest_to_bronze
from platewise.streaming.gold import GoldReport, score_to_gold
from platewise.streaming.silver import SilverReport, transform_to_silver


@dataclass(frozen=True)
class RunReport:
    """The outcome of each stage. `training` is None unless this run had to train the first model."""

    bronze: BronzeReport
    silver: SilverReport
    training: TrainingReport | None
    gold: GoldReport


def has_prod_model(lake: Lakehouse) -> bool:
    """Return whether the prod alias is set.

    Raises if the registry is unreadable, so an outage cannot cause the model to be replaced.
    """
    return PROD in lake.registry.aliases(lake.model_name)


def run_all_stages(
    lake: Lakehouse,
    landing_folder: str,
    manifest: DataFrame | None = None,
    search: Search = FULL_SEARCH,
    diagnostics: DiagnosticsScope = "refit",
    strict: bool = False,
) -> RunReport:
    """Ingest, transform and score. If there is no prod model yet, train one and publish it to prod before scoring.

    The stages share only stored tables and the registry. A failure stops the downstream stages, and the next run
    resumes each stage from its own checkpoint.
    """
    bronze_report = ingest_to_bronze(lake, landing_folder, manifest)
    silver_report = transform_to_silver(lake, strict=strict)
    training_report = (
        None
        if has_prod_model(lake)
        else train_and_publish(lake, search, PROD, diagnostics=diagnostics)
    )
    return RunReport(bronze_report, silver_report, training_report, score_to_gold(lake))
