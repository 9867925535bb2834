"""SparkSession setup and execution helpers shared by all jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platewise.errors import PlatewiseError, SizeLimitError
from platewise.schema import Columns, to_ddl

T = TypeVar("T")

# Lookup tables have a key and a few numeric columns, so this limit keeps a broadcast within tens of megabytes.
MAX_BROADCAST_ROWS = 200_000

# Settings for jobs that write tables. Payloads are written once and read once in full, so variant shredding costs
# more than it saves. AQE coalesces the partitions of cached batches like any other stage, which avoids small files.
WRITE_SETTINGS = {
    "spark.sql.variant.inferShreddingSchema": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Settings for scans that cache or sort full pitch rows, which are over ten times larger in memory than in Parquet.
WIDE_ROW_SCAN_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "256k",
}

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Without this, Spark averages shuffle block sizes above 2,000 partitions, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Plans are wide: capturing a call site per column is slow, and a run overflows the default codegen cache.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    **WRITE_SETTINGS,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library's defaults, overridden by `settings`."""
    builder = SparkSession.builder.appName("platewise").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def utc_now() -> datetime:
    """Return the current UTC time, used for all audit columns."""
    return datetime.now(UTC)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session, where all executors share one disk, falls back on a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise PlatewiseError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="platewise-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` and unpersist on exit. Lost cache blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def broadcast_if_small(lookup_df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow lookup table, falling back to a shuffle join if it has too many rows."""
    return F.broadcast(lookup_df) if row_count <= MAX_BROADCAST_ROWS else lookup_df


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a narrow aggregate and broadcast it if small, to avoid shuffling the large side of a join."""
    lookup_df = materialize(rows)
    return broadcast_if_small(lookup_df, lookup_df.count())


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it would use at most half of them.

    Use before expensive per-row work. Large tables already have enough partitions and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small metadata DataFrame to the driver, raising `SizeLimitError` if it exceeds `limit` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise SizeLimitError(f"Expected at most {limit:,} {description}.")
    return collected


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], columns: Columns
) -> DataFrame:
    """Create a small DataFrame from literal rows as a local relation, which needs no Python worker."""
    schema = StructType.fromDDL(to_ddl(columns))
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], T]], parallelism: int = 4
) -> list[T]:
    """Submit independent Spark jobs to a thread pool as they are yielded, and return the results in input order."""
    with ThreadPoolExecutor(parallelism) as pool:
        return list(
            pool.map(
                lambda job: job(),
                (inheritable_thread_target(spark)(job) for job in jobs),
            )
        )
