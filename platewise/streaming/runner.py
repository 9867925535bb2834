"""Process all available data in a stream with `foreachBatch`."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from typing import TypeVar

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from platewise.session import WRITE_SETTINGS, session_settings, utc_now
from platewise.sources import files

T = TypeVar("T")

Hook = Callable[[], None]


@dataclass(frozen=True)
class Run:
    """One logical streaming run across batches and restarts, with its start time and a `folder` for run metadata."""

    started: datetime
    folder: str


@contextmanager
def resumable_run(spark: SparkSession, checkpoint: str) -> Iterator[Run]:
    """Resume the unfinished run recorded next to the checkpoint, or start a new one. Close it only on success."""
    unfinished_runs = files.list_names(spark, f"{checkpoint}.open")
    run_id = unfinished_runs[0] if unfinished_runs else f"{utc_now():%Y%m%dT%H%M%S.%fZ}"
    folder = f"{checkpoint}.open/{run_id}"
    managed_folder = None if unfinished_runs else files.ManagedFolder(spark, folder)
    yield Run(datetime.fromisoformat(run_id), folder)
    if managed_folder:
        managed_folder.remove()
    else:
        files.make_folder(spark, f"{checkpoint}.resumed")
        files.move(spark, folder, f"{checkpoint}.resumed/{run_id}")


def run_available(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], T],
    checkpoint: str,
    before_commit: Hook | None = None,
) -> list[T]:
    """Call `process_batch` on each available micro-batch of `stream`, then stop and return the results.

    `process_batch` also receives a load ID that is stable across replays of a batch and differs between checkpoints,
    so writing once per ID gives exactly-once semantics. `before_commit` runs after a batch is written but before it is
    committed to the checkpoint; recovery tests use it to inject failures. Errors from either are re-raised unwrapped.
    """
    spark = stream.sparkSession
    sc = spark.sparkContext
    results: list[T] = []
    errors: list[Exception] = []

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            results.append(
                process_batch(
                    batch_df,
                    f"{sc.getLocalProperty('sql.streaming.queryId')}_{batch_id}",
                )
            )
            if before_commit:
                before_commit()
        except Exception as error:
            errors.append(error)
            raise

    # By default Spark lists a batch's files with one task per file, which takes longer than reading small files.
    listing_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            sc.defaultParallelism
        )
    }
    writer = stream.writeStream.foreachBatch(handle_batch).option(
        "checkpointLocation", checkpoint
    )
    with session_settings(spark, {**WRITE_SETTINGS, **listing_settings}):
        query = writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        except StreamingQueryException:
            if errors:
                raise errors[0] from None
            raise
        finally:
            query.stop()
    return results


def get_stream_id(load_id: str) -> str:
    """Return the streaming query ID, the prefix shared by all load IDs from the same checkpoint."""
    return load_id.rpartition("_")[0]
