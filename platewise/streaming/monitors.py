"""Incremental monitoring report for bronze. The gold report is maintained by the scoring job, gold's only writer."""

from pyspark.sql import DataFrame

from platewise.operators.bronze_checks import (
    ARRIVAL_COUNTS,
    arrival_counts,
    arrival_lag,
)
from platewise.sources.lakehouse import Lakehouse
from platewise.streaming.runner import Hook, run_available


def track_arrival_lag(
    lake: Lakehouse, records: DataFrame | None = None, before_commit: Hook | None = None
) -> DataFrame:
    """Count new bronze records, or the `records` stream if given, and return the arrival lag for all loads so far.

    Each batch appends its own counts, so there is no growing streaming state and no watermark to drop late records.
    """
    table_name = f"{lake.bronze_table}_arrivals"
    counts_table = lake.append_table(table_name, ARRIVAL_COUNTS)
    run_available(
        lake.bronze.stream(lake.max_files_per_batch) if records is None else records,
        lambda batch_df, load_id: counts_table.append(
            arrival_counts(batch_df), load_id
        ),
        lake.progress(table_name),
        before_commit,
    )
    return arrival_lag(counts_table.read())
