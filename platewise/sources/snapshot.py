"""Snapshots: folders in which each table is exported as `<name>.parquet`, either a file or a folder of files."""

import re
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from platewise.schema import (
    BRONZE,
    DATE_CORRECTIONS,
    GOLD,
    LANDING_NOTICES,
    SILVER,
    TRIAL_SCORES,
    TUNING_TRIALS,
    to_ddl,
)
from platewise.sources.lakehouse import Lakehouse
from platewise.sources.registry import ModelRegistry
from platewise.sources.tables import stream_parquet

SNAPSHOT_TABLES = {
    "landing_files": LANDING_NOTICES,
    "bronze_records": {**BRONZE, "data": "string"},
    "silver_pitches": SILVER,
    "silver_updates": SILVER,
    "gold_history": {
        name: sql_type
        for name, sql_type in GOLD.items()
        if not name.endswith("_is_strike")
    },
    "tuning_trials": TUNING_TRIALS,
    "trial_scores": TRIAL_SCORES,
    "date_corrections": DATE_CORRECTIONS,
}


@dataclass(frozen=True)
class Snapshot:
    """Read-only access to `SNAPSHOT_TABLES` and the three model registry tables stored in the same folder."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self.spark.read.schema(to_ddl(SNAPSHOT_TABLES[name])).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def silver_editions(self) -> DataFrame:
        """Return every version of every pitch: the union of silver and all later updates."""
        return self.table("silver_pitches").unionByName(self.table("silver_updates"))

    def stream(self, *names: str) -> DataFrame:
        """Read one or more tables with the same schema in place as a single stream, using the default batch size."""
        escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(self.folder))
        pattern = f"{escaped_folder}/{{{','.join(names)}}}.parquet"
        return stream_parquet(
            self.spark,
            pattern,
            SNAPSHOT_TABLES[names[0]],
            Lakehouse.max_files_per_batch,
        )

    @property
    def registry(self) -> ModelRegistry:
        """The snapshot's model registry. Treat it as read-only."""
        return ModelRegistry(self.spark, self.folder)

    def lakehouse(
        self, registry: Literal["shared", "copied", "empty"] = "shared"
    ) -> Lakehouse:
        """Create a scratch lakehouse with empty tables and the default job settings.

        Jobs that only read models can share the snapshot's registry; those that modify it get a copy or start empty.
        """
        shared_folder = self.folder if registry == "shared" else None
        lake = Lakehouse.scratch(self.spark, registry_folder=shared_folder)
        if registry == "copied":
            self.registry.copy_into(lake.registry)
        return lake
