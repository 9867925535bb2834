"""Table names and storage locations for a deployment."""

import re
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from platewise.schema import (
    BRONZE,
    DAILY_ACCURACY,
    FILE_PATHS,
    GOLD,
    LINEAGE,
    PITCH,
    QUARANTINE,
    SILVER_ONLY_COLUMNS,
    SILVER,
    SILVER_CHANGES,
    Columns,
    to_ddl,
)
from platewise.session import materialize_lookup, new_scratch_path
from platewise.sources import files
from platewise.sources.experiments import TrainingRun
from platewise.sources.registry import STRIKE_MODEL, ModelRegistry
from platewise.sources.tables import AppendTable, MergeTable


@dataclass(frozen=True)
class Lakehouse:
    """Tables, streaming checkpoints and models under one `root` folder, each created lazily on first use.

    `partition_grain` trades file size against the cost of a correction: use `month` if daily partitions would produce
    small files. `max_files_per_batch` limits the work lost to a failure while processing a large backlog.
    `registry_folder` points to an existing registry to use instead of the one under `root`. `quarantine_table`
    defaults to `<silver_table>_quarantine`.
    """

    spark: SparkSession
    root: str
    namespace: str = "baseball"
    bronze_table: str = "bronze_records"
    silver_table: str = "silver_pitches"
    gold_table: str = "gold_predictions"
    model_name: str = STRIKE_MODEL
    partition_grain: str = "day"
    max_files_per_batch: int = 10_000
    registry_folder: str | None = None
    quarantine_table: str | None = None

    def __post_init__(self) -> None:
        for name in (
            self.namespace,
            self.bronze_table,
            self.silver_table,
            self.gold_table,
            self.quarantine_table,
        ):
            if name is not None and not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
                raise ValueError(
                    f"{name!r} must be a letter followed by letters, digits or underscores."
                )

    @classmethod
    def scratch(cls, spark: SparkSession, **settings: object) -> "Lakehouse":
        """Create an empty deployment in the shared directory, for replays and experiments."""
        return cls(
            spark,
            new_scratch_path(spark, "lakehouse"),
            f"scratch_{uuid.uuid4().hex[:16]}",
            **settings,
        )

    def _place(self, table: str) -> tuple[SparkSession, str, str]:
        location = files.qualify_path(self.spark, self.root)
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.namespace} LOCATION :location",
            {"location": location},
        )
        return self.spark, f"{self.namespace}.{table}", f"{self.root}/{table}"

    def append_table(self, table: str, columns: Columns) -> AppendTable:
        """Return an append-only table in this deployment."""
        return AppendTable(*self._place(table), columns)

    def merge_table(
        self, table: str, columns: Columns, metadata_columns: Columns | None = None
    ) -> MergeTable:
        """A table of this deployment that is partitioned by game date."""
        return MergeTable(
            *self._place(table), columns, self.partition_grain, metadata_columns
        )

    @cached_property
    def bronze(self) -> AppendTable:
        """All raw ingested records, with lineage columns."""
        return self.append_table(self.bronze_table, BRONZE)

    @cached_property
    def loaded_files(self) -> AppendTable:
        """Paths of files already loaded into bronze but not tracked by the current ingestion checkpoint."""
        return self.append_table(f"{self.bronze_table}_files", FILE_PATHS)

    @cached_property
    def withdrawn_files(self) -> AppendTable:
        """Paths of files whose records remain in bronze but are permanently excluded from silver and gold."""
        return self.append_table(f"{self.bronze_table}_withdrawn", FILE_PATHS)

    def without_withdrawn(self, df: DataFrame) -> DataFrame:
        """Filter out rows whose `file_path` has been withdrawn."""
        if not self.withdrawn_files.partitions():
            return df
        return df.join(
            materialize_lookup(self.withdrawn_files.read()), "file_path", "left_anti"
        )

    @cached_property
    def quarantine(self) -> AppendTable:
        """Raw records rejected from silver because of invalid dates."""
        return self.append_table(
            self.quarantine_table or f"{self.silver_table}_quarantine", QUARANTINE
        )

    @cached_property
    def released(self) -> AppendTable:
        """Typed records released from quarantine, with corrected dates."""
        return self.append_table(f"{self.silver_table}_released", {**PITCH, **LINEAGE})

    @cached_property
    def silver(self) -> MergeTable:
        """The latest version of each pitch, with typed columns."""
        return self.merge_table(self.silver_table, SILVER)

    @cached_property
    def silver_changes(self) -> AppendTable:
        """Change feed of rows upserted into silver. Streams read this table because merges rewrite silver's files."""
        return self.append_table(f"{self.silver_table}_changes", SILVER_CHANGES)

    @cached_property
    def gold(self) -> MergeTable:
        """Scored pitches with their predicted strike probabilities."""
        return self.merge_table(
            self.gold_table,
            GOLD,
            {"scored_from": f"struct<{to_ddl(SILVER_ONLY_COLUMNS)}>"},
        )

    @cached_property
    def unscored(self) -> MergeTable:
        """Pitches pending scoring, excluded from gold until a model version applies to them."""
        return self.merge_table(f"{self.gold_table}_pending", SILVER)

    @cached_property
    def daily_accuracy(self) -> MergeTable:
        """Model accuracy against umpire calls per game date, updated by every job that writes to gold."""
        return MergeTable(
            *self._place(f"{self.gold_table}_daily_accuracy"), DAILY_ACCURACY, "year"
        )

    @cached_property
    def registry(self) -> ModelRegistry:
        """The model registry. Only the default one is auto-created, so a mistyped `registry_folder` is an error."""
        if self.registry_folder:
            return ModelRegistry(self.spark, self.registry_folder)
        return ModelRegistry.create_if_absent(self.spark, f"{self.root}/registry")

    def set_up(self, landing_folder: str) -> list[str]:
        """Create the landing folder, namespace, registry and tables if missing, and return the table names.

        Reads the registry once so that a mistyped `registry_folder` fails here rather than in the first scheduled run.
        """
        self.registry.aliases(self.model_name)
        files.make_folder(self.spark, landing_folder)
        tables = (
            self.bronze,
            self.quarantine,
            self.silver,
            self.silver_changes,
            self.gold,
            self.daily_accuracy,
        )
        return [table.name for table in tables]

    def pitches(self, override_df: DataFrame | None = None) -> DataFrame:
        """Return the input for a batch job: `override_df` if provided, otherwise the full silver table."""
        if override_df is not None:
            return override_df
        self.silver.recover()
        return self.silver.read()

    def training_run(self, run_id: str | None = None) -> TrainingRun:
        """Return an existing training run, or start a new one if `run_id` is omitted."""
        return TrainingRun(self.spark, f"{self.root}/experiments", run_id)

    def _generations(self, table: str) -> tuple[str, int]:
        folder = f"{self.root}/progress/{table}"
        return folder, max(
            (
                int(name)
                for name in files.list_names(self.spark, folder)
                if name.isdigit()
            ),
            default=0,
        )

    def progress(self, table: str) -> str:
        """Return the current checkpoint location of the stream that writes to `table`."""
        folder, generation = self._generations(table)
        return f"{folder}/{generation}"

    def reset_progress(self, table: str) -> None:
        """Create a new checkpoint location so the stream writing to `table` starts over. The old one is retained."""
        folder, generation = self._generations(table)
        files.make_folder(self.spark, f"{folder}/{generation + 1}")
