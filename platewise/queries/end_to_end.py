"""End-to-end runs of the scheduled pipeline, replayed from the snapshot's delivery log."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.plans.replay import DeliveryReplay
from platewise.plans.scheduled_run import run_all_stages
from platewise.plans.training import FULL_SEARCH, train_and_publish
from platewise.plans.tuning import Search
from platewise.queries.gold import SCORES
from platewise.queries.training import SHORT_SEARCH
from platewise.schema import PITCH_KEY
from platewise.session import create_literal_df
from platewise.sources.registry import PROD
from platewise.sources.snapshot import Snapshot
from platewise.streaming.gold import GoldReport, rescore_all


def landing_to_gold(
    spark: SparkSession, folder: str, search: Search = FULL_SEARCH
) -> DataFrame:
    """Run the pipeline once from landing to gold with the snapshot's prod model (warm start)."""
    snapshot = Snapshot(spark, folder)
    # A run writes to the registry only if there is no prod model; copy it in that case to keep the snapshot unchanged.
    lake = snapshot.lakehouse(
        registry="shared" if PROD in snapshot.registry.aliases() else "copied"
    )
    landing = DeliveryReplay(lake, snapshot.table("landing_files")).deliver()
    run_all_stages(lake, landing.folder, landing.manifest(), search)
    return lake.gold.read().drop("scored_at")


def landing_to_gold_cold_start(
    spark: SparkSession, folder: str, search: Search = SHORT_SEARCH
) -> DataFrame:
    """Run the pipeline with an empty registry (cold start), training model version 1 before scoring."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lakehouse(registry="empty")
    landing = DeliveryReplay(lake, snapshot.table("landing_files")).deliver()
    run_all_stages(lake, landing.folder, landing.manifest(), search)
    return lake.gold.read().select(*PITCH_KEY, "pitch_call", *SCORES)


def model_lifecycle_runs(
    spark: SparkSession,
    folder: str,
    search: Search = SHORT_SEARCH,
    first_run_at: datetime = datetime(2025, 4, 27, tzinfo=UTC),
    third_run_at: datetime = datetime(2025, 4, 29, tzinfo=UTC),
) -> DataFrame:
    """Report row counts per layer after each of five runs: cold start, no-op, challenger, promotion and rescore."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lakehouse(registry="empty")
    landing = DeliveryReplay(lake, snapshot.table("landing_files"))
    run_stats = []

    def record_run_stats(
        bronze_rows: int, silver_rows: int, gold_report: GoldReport
    ) -> None:
        version_counts = (
            lake.gold.read()
            .agg(
                *(
                    F.count_if(F.col("model_version") == version)
                    for version in ("1", "2")
                )
            )
            .first()
        )
        run_stats.append(
            (
                len(run_stats) + 1,
                bronze_rows,
                silver_rows,
                gold_report.gold_rows,
                gold_report.model_version,
                *version_counts,
            )
        )

    def run_pipeline() -> None:
        report = run_all_stages(lake, landing.folder, landing.manifest(), search)
        record_run_stats(
            report.bronze.bronze_rows, report.silver.silver_rows, report.gold
        )

    landing.deliver(until=first_run_at)
    run_pipeline()
    run_pipeline()
    train_and_publish(lake, search)
    landing.deliver(until=third_run_at)
    run_pipeline()
    lake.registry.promote_challenger(lake.model_name)
    landing.deliver()
    run_pipeline()
    rescore_report = rescore_all(lake)
    record_run_stats(
        lake.bronze.read().count(), lake.silver.read().count(), rescore_report
    )
    schema = {
        "run_no": "int",
        **dict.fromkeys(("bronze_rows", "silver_rows", "gold_rows"), "bigint"),
        "prod_version": "int",
        **dict.fromkeys(("gold_v1_rows", "gold_v2_rows"), "bigint"),
    }
    return create_literal_df(spark, run_stats, schema)
