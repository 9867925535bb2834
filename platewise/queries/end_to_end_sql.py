"""DuckDB reference SQL for the end-to-end pipeline queries."""

from platewise.queries.common_sql import (
    GOLD_COLUMNS,
    KEY,
    deduplicate_records,
    score_with_alias,
    cast_records,
)
from platewise.queries.landing_sql import LANDED_RECORDS

_IN_ONE_RUN = (
    f"(SELECT *, 1 AS file_batch_time, 1 AS last_update_time FROM {LANDED_RECORDS})"
)

LANDING_TO_GOLD = f"SELECT {GOLD_COLUMNS} FROM {score_with_alias('prod', deduplicate_records(_IN_ONE_RUN))}"

MODEL_LIFECYCLE_RUNS = f"""
    WITH bronze AS (
        SELECT *, CASE WHEN arrived_at < TIMESTAMPTZ '2025-04-27 00:00:00+00' THEN 1
                       WHEN arrived_at < TIMESTAMPTZ '2025-04-29 00:00:00+00' THEN 3 ELSE 4 END AS file_batch_time,
               1 AS last_update_time
        FROM {LANDED_RECORDS}),
    seen AS (
        SELECT file_batch_time AS loaded_in, unnest(range(file_batch_time, 6))::int AS run_no,
               IF(date_rejected, NULL, row({KEY})) AS pitch
        FROM {cast_records("bronze")}),
    counts AS (
        SELECT run_no, count(*) AS records, count(DISTINCT pitch) AS pitches,
               count(DISTINCT pitch) FILTER (loaded_in = 4 OR run_no = 5) AS rescored
        FROM seen GROUP BY run_no)
    SELECT run_no, records AS bronze_rows, pitches AS silver_rows, pitches AS gold_rows,
           IF(run_no < 4, 1, 2) AS prod_version, pitches - rescored AS gold_v1_rows, rescored AS gold_v2_rows
    FROM counts"""
