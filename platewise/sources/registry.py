"""Model registry backed by three append-only Parquet tables in one folder.

`model_versions` tracks each model's versions, `tree_nodes` stores their trees, and `alias_changes` logs which
version an alias such as `prod` points to. Promotions and rollbacks only ever append a row.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from platewise.errors import ModelNotFoundError, SizeLimitError
from platewise.models.ensemble import TreeEnsemble
from platewise.schema import ALIAS_CHANGES, FEATURES, MODEL_VERSIONS, TREE_NODES, to_ddl
from platewise.session import (
    collect_bounded,
    run_concurrently,
    create_literal_df,
    utc_now,
)
from platewise.sources import files
from platewise.sources.experiments import TrainingRun

STRIKE_MODEL = "strike_predictor"
PROD = "prod"
CHALLENGER = "challenger"

# Models are sent to every task at about 45 bytes per node. The largest model that the hyperparameter search can
# produce, 600 full trees of depth 10, has 1.2 million nodes.
MAX_LOADED_NODES = 5_000_000
MAX_REGISTRY_ROWS = 10_000

INPUT_EXAMPLE_ROWS = 5

_TABLES = {
    "model_versions": MODEL_VERSIONS,
    "tree_nodes": TREE_NODES,
    "alias_changes": ALIAS_CHANGES,
}


@dataclass(frozen=True)
class ModelVersion:
    """A registered version of a model."""

    model_id: int
    version: int
    base_margin: float


@dataclass(frozen=True)
class AliasChange:
    """An alias assignment effective from `micros` (Unix epoch microseconds). `target` is None for a removal."""

    micros: int
    target: ModelVersion | None


def collect_nodes(nodes_df: DataFrame, limit: int = MAX_LOADED_NODES) -> pa.Table:
    """Collect tree nodes to the driver, raising if there are too many to send to every task safely."""
    table = nodes_df.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise SizeLimitError(f"The models have more than {limit:,} nodes together.")
    return table


class ModelRegistry:
    """Reads and appends to the registry in `folder`. An unreadable table raises instead of returning no rows."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @classmethod
    def create_if_absent(cls, spark: SparkSession, folder: str) -> "ModelRegistry":
        """Create an empty registry if `folder` does not exist. A registry with a missing table is not repaired."""
        registry = cls(spark, folder)
        if not files.exists(spark, folder):
            for table in _TABLES:
                files.make_folder(spark, registry._path(table))
        return registry

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _append(self, table: str, df: DataFrame) -> None:
        files.writer(df.to(StructType.fromDDL(to_ddl(_TABLES[table])))).parquet(
            self._path(table)
        )

    def table(self, name: str) -> DataFrame:
        """Read one of the three registry tables."""
        reader = self.spark.read.options(
            ignoreCorruptFiles=False, ignoreMissingFiles=False
        )
        return reader.schema(to_ddl(_TABLES[name])).parquet(self._path(name))

    def copy_into(self, target: "ModelRegistry") -> None:
        """Copy the tables into an empty registry, to test training and promotions without modifying the original."""
        run_concurrently(
            self.spark,
            [partial(target._append, name, self.table(name)) for name in _TABLES],
        )

    def _versions_of(self, model_name: str) -> DataFrame:
        return self.table("model_versions").filter(F.col("model_name") == model_name)

    def current_aliases(self) -> DataFrame:
        """Return the current version for each `model_name` and `alias_name`, excluding removed aliases."""
        latest = F.max(
            F.struct(
                "changed_at",
                "change_id",
                "removed",
                "model_id",
                "version",
                "base_margin",
            )
        )
        return (
            self.table("alias_changes")
            .join(self.table("model_versions"), "model_id")
            .groupBy("model_name", "alias_name")
            .agg(latest.alias("latest"))
            .filter(~F.col("latest.removed"))
            .select(
                "model_name",
                "alias_name",
                "latest.model_id",
                "latest.version",
                "latest.base_margin",
            )
        )

    def status(self) -> DataFrame:
        """Return each model's prod, challenger and latest version numbers, and whether it has a prod version."""
        prod_version, challenger_version = (
            F.max(F.when(F.col("alias_name") == alias, F.col("version")))
            for alias in (PROD, CHALLENGER)
        )
        return (
            self.table("model_versions")
            .unionByName(self.current_aliases(), allowMissingColumns=True)
            .groupBy("model_name")
            .agg(
                F.isnotnull(prod_version).alias("model_exists"),
                prod_version.alias("prod_version"),
                challenger_version.alias("challenger_version"),
                F.max("version").alias("latest_version"),
            )
        )

    def aliases(self, model_name: str = STRIKE_MODEL) -> dict[str, ModelVersion]:
        """Map each alias of a model to its current version."""
        aliases_df = self.current_aliases().filter(F.col("model_name") == model_name)
        rows = collect_bounded(aliases_df, MAX_REGISTRY_ROWS, "aliases")
        return {
            row.alias_name: ModelVersion(row.model_id, row.version, row.base_margin)
            for row in sorted(rows)
        }

    def versions(self, model_name: str = STRIKE_MODEL) -> list[ModelVersion]:
        """Return all versions of a model, oldest first."""
        rows = collect_bounded(
            self._versions_of(model_name), MAX_REGISTRY_ROWS, "versions"
        )
        model_versions = (
            ModelVersion(row.model_id, row.version, row.base_margin) for row in rows
        )
        return sorted(model_versions, key=lambda version: version.version)

    def alias_history(
        self, alias: str = PROD, model_name: str = STRIKE_MODEL
    ) -> list[AliasChange]:
        """Return all changes to an alias in chronological order."""
        changes_df = (
            self.table("alias_changes")
            .filter(F.col("alias_name") == alias)
            .join(self._versions_of(model_name), "model_id")
            .select(
                F.unix_micros("changed_at"),
                "change_id",
                "removed",
                "model_id",
                "version",
                "base_margin",
            )
        )
        rows = sorted(collect_bounded(changes_df, MAX_REGISTRY_ROWS, "alias changes"))
        return [
            AliasChange(micros, None if removed else ModelVersion(*target))
            for micros, _, removed, *target in rows
        ]

    def load(
        self, versions: Iterable[ModelVersion]
    ) -> dict[ModelVersion, TreeEnsemble]:
        """Load the tree ensembles for the given versions in a single read."""
        versions = list(dict.fromkeys(versions))
        nodes = collect_nodes(
            self.table("tree_nodes").filter(
                F.col("model_id").isin([v.model_id for v in versions])
            )
        )
        return {
            v: TreeEnsemble(
                nodes.filter(pc.equal(nodes["model_id"], v.model_id)), v.base_margin
            )
            for v in versions
        }

    def load_in_turns(
        self, versions: Iterable[ModelVersion], max_nodes: int = MAX_LOADED_NODES
    ) -> Iterator[dict[ModelVersion, TreeEnsemble]]:
        """Load any number of versions in batches sized to fit `max_nodes`. Always yields at least one batch."""
        sizes = dict(
            collect_bounded(
                self.table("tree_nodes").groupBy("model_id").count(),
                MAX_REGISTRY_ROWS,
                "models",
            )
        )
        batch, node_count = [], 0
        for version in versions:
            if batch and node_count + sizes.get(version.model_id, 0) > max_nodes:
                yield self.load(batch)
                batch, node_count = [], 0
            batch.append(version)
            node_count += sizes.get(version.model_id, 0)
        yield self.load(batch)

    def find(
        self, alias: str = PROD, model_name: str = STRIKE_MODEL
    ) -> tuple[ModelVersion, TreeEnsemble] | None:
        """Return an alias's version and model, or None. The alias is resolved once, so the two always match."""
        version = self.aliases(model_name).get(alias)
        return (version, self.load([version])[version]) if version else None

    def resolve(
        self, alias: str = PROD, model_name: str = STRIKE_MODEL
    ) -> ModelVersion:
        """Return the version that an alias points to, raising `ModelNotFoundError` if it is not set."""
        version = self.aliases(model_name).get(alias)
        if version is None:
            raise ModelNotFoundError(
                f"The alias {alias!r} names no version of {model_name!r}."
            )
        return version

    def require(
        self, alias: str = PROD, model_name: str = STRIKE_MODEL
    ) -> tuple[ModelVersion, TreeEnsemble]:
        """Like `resolve`, but also load the model."""
        version = self.resolve(alias, model_name)
        return version, self.load([version])[version]

    def register(
        self,
        model: TreeEnsemble,
        sample_df: DataFrame,
        model_name: str = STRIKE_MODEL,
        run: TrainingRun | None = None,
    ) -> ModelVersion:
        """Save a model as the next version, with its features, a few rows of `sample_df` and its training `run`.

        The version row is written last, so a version is never visible without its trees. The new model ID also
        skips the IDs of orphaned trees left by an attempt that failed before writing that row.
        """
        model_version_col = F.when(F.col("model_name") == model_name, F.col("version"))
        last_id, last_version = (
            self.table("model_versions")
            .unionByName(
                self.table("tree_nodes").select("model_id"), allowMissingColumns=True
            )
            .agg(
                F.zeroifnull(F.max("model_id")), F.zeroifnull(F.max(model_version_col))
            )
            .first()
        )
        new_version = ModelVersion(last_id + 1, last_version + 1, model.base_margin)
        nodes_df = self.spark.createDataFrame(model.nodes()).withColumn(
            "model_id", F.lit(new_version.model_id)
        )
        self._append("tree_nodes", nodes_df.coalesce(1))
        artifacts_path = self._artifacts(new_version)
        files.write_text(
            self.spark,
            f"{artifacts_path}/features.txt",
            "".join(f"{feature}\n" for feature in FEATURES),
        )
        sample_df.select(*FEATURES).limit(INPUT_EXAMPLE_ROWS).write.parquet(
            f"{artifacts_path}/input_example"
        )
        if run:
            run_metadata = {
                "folder": files.qualify_path(self.spark, run.folder),
                "run_id": run.run_id,
            }
            files.write_text(
                self.spark, f"{artifacts_path}/run.json", json.dumps(run_metadata)
            )
        row = (
            new_version.model_id,
            model_name,
            new_version.version,
            utc_now(),
            new_version.base_margin,
        )
        self._append(
            "model_versions", create_literal_df(self.spark, [row], MODEL_VERSIONS)
        )
        return new_version

    def _artifacts(self, version: ModelVersion) -> str:
        return f"{self.folder}/artifacts/{version.model_id}"

    def origin(self, version: ModelVersion) -> TrainingRun | None:
        """Return the training run that registered a version, if any."""
        run_json = files.read_text(self.spark, f"{self._artifacts(version)}/run.json")
        return TrainingRun(self.spark, **json.loads(run_json)) if run_json else None

    def input_example(self, version: ModelVersion) -> DataFrame:
        """Read the sample input saved with a version. Its columns are the model's features, in order."""
        return self.spark.read.parquet(f"{self._artifacts(version)}/input_example")

    def set_alias(
        self,
        alias: str,
        version: int,
        model_name: str = STRIKE_MODEL,
        at: datetime | None = None,
    ) -> None:
        """Point an alias at an existing version: a promotion, or a rollback if the version is an earlier one."""
        target = next(
            (v for v in self.versions(model_name) if v.version == version), None
        )
        if target is None:
            raise ModelNotFoundError(f"{model_name!r} has no version {version}.")
        self._log_change(alias, target, False, at)

    def remove_alias(
        self, alias: str, model_name: str = STRIKE_MODEL, at: datetime | None = None
    ) -> None:
        """Remove an alias, for example when a challenger is rejected. The version stays registered."""
        if target := self.aliases(model_name).get(alias):
            self._log_change(alias, target, True, at)

    def _log_change(
        self, alias: str, target: ModelVersion, removed: bool, at: datetime | None
    ) -> None:
        """Append an alias change, timestamped no earlier than any existing change so that it takes effect."""
        change_df = self.table("alias_changes").agg(
            (F.zeroifnull(F.max("change_id")) + 1).alias("change_id"),
            F.lit(target.model_id).alias("model_id"),
            F.lit(alias).alias("alias_name"),
            F.lit(removed).alias("removed"),
            F.greatest(F.max("changed_at"), F.lit(at or utc_now())).alias("changed_at"),
        )
        self._append("alias_changes", change_df)

    def promote_challenger(self, model_name: str = STRIKE_MODEL) -> ModelVersion | None:
        """Promote the challenger to prod and return it. Does nothing if there is no challenger."""
        challenger = self.aliases(model_name).get(CHALLENGER)
        if challenger:
            self.set_alias(PROD, challenger.version, model_name)
        return challenger
