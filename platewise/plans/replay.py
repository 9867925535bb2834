"""Simulate job runs: replay a delivery log over time and inject failures to test recovery."""

from collections.abc import Callable
from datetime import datetime
from typing import Self, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.sources import deliveries
from platewise.sources.lakehouse import Lakehouse

T = TypeVar("T")


class InjectedFailure(Exception):
    """Raised to deliberately abort a run during a recovery test."""


def interrupt_and_resume(job: Callable[..., T]) -> T:
    """Fail a streaming job between writing its first batch and committing progress, then rerun it to completion."""

    def inject_failure() -> None:
        raise InjectedFailure("Stopped on purpose before recording progress.")

    try:
        return job(before_commit=inject_failure)
    except InjectedFailure:
        return job()


class DeliveryReplay:
    """Populates a deployment's landing folder from a log of delivery notices, one time window at a time."""

    def __init__(self, lake: Lakehouse, notices: DataFrame):
        self.folder = f"{lake.root}/landing"
        self._notices = notices
        self._pending = notices

    def deliver(self, until: datetime | None = None) -> Self:
        """Deliver the pending files that arrived before `until`, or all pending files if it is None."""
        is_due = F.col("arrived_at") < until if until else F.lit(True)
        deliveries.deliver(self._pending.filter(is_due), self.folder)
        self._pending = self._pending.filter(~is_due)
        return self

    def manifest(self, with_arrival: bool = False) -> DataFrame:
        """Return the file lineage from the notices, for ingestion to record instead of that of the replayed copies."""
        manifest_df = deliveries.manifest(self._notices)
        return manifest_df if with_arrival else manifest_df.drop("arrived_at")
