"""DuckDB SQL definitions of the expected results for the silver queries."""

from platewise.queries.common_sql import (
    ALL_SILVER_VERSIONS,
    KEY,
    LABEL,
    deduplicate_records,
    names,
    newest,
    same_key,
    cast_records,
)
from platewise.queries.silver import SHOWN
from platewise.schema import LINEAGE, PITCH, PITCH_KEY, SILVER

_OUTPUT_COLUMNS = (*SHOWN, *LINEAGE)

TRANSFORM_TO_SILVER = f"SELECT pitch_no, {names(_OUTPUT_COLUMNS)} FROM {deduplicate_records('bronze_records')}"

SILVER_RESUME = f"""
    WITH records AS (
        SELECT *, IF(file_batch_time < TIMESTAMPTZ '2025-04-01 00:00:00+00', 1, 2) AS run_no
        FROM {cast_records("bronze_records")}),
    fates AS (
        SELECT run_no, CASE WHEN date_rejected THEN 'rejected'
                            WHEN row_number() OVER of_key = 1 THEN 'inserted'
                            WHEN lag(run_no) OVER of_key < run_no THEN 'updated'
                            ELSE 'superseded' END AS fate
        FROM records WINDOW of_key AS (PARTITION BY date_rejected, {KEY} ORDER BY run_no))
    SELECT run_no, count(fate) AS records_read, count(*) FILTER (fate = 'rejected') AS rejected,
           count(*) FILTER (fate = 'inserted') AS keys_inserted, count(*) FILTER (fate = 'updated') AS keys_updated,
           count(*) FILTER (fate = 'superseded') AS superseded,
           (sum(count(*) FILTER (fate = 'inserted')) OVER (ORDER BY run_no))::bigint AS silver_rows
    FROM (VALUES (1), (2), (3)) runs(run_no) LEFT JOIN fates USING (run_no) GROUP BY run_no"""

SILVER_MERGE_BACKFILL = f"""
    WITH source AS MATERIALIZED (SELECT {names(_OUTPUT_COLUMNS)} FROM {deduplicate_records("bronze_records")})
    SELECT {names(_OUTPUT_COLUMNS)}, 'kept' AS merge_action FROM silver_pitches t ANTI JOIN source s ON {same_key("t", "s")}
    UNION ALL SELECT s.*, 'updated' FROM silver_pitches t JOIN source s ON {same_key("t", "s")}
    UNION ALL SELECT s.*, 'inserted' FROM source s ANTI JOIN silver_pitches t ON {same_key("t", "s")}"""

SILVER_CHANGE_FEED = f"""
    SELECT {KEY}, silver_processed_time,
           (row_number() OVER (PARTITION BY {KEY} ORDER BY silver_processed_time))::int AS change_no,
           IF(change_no = 1 AND is_new, 'insert', 'update') AS change_type, file_name, pitch_call
    FROM (SELECT *, NOT EXISTS (FROM silver_pitches p WHERE {same_key("p", "e")}) AS is_new
          FROM {newest("silver_updates", f"{KEY}, silver_processed_time")} e
          ANTI JOIN silver_pitches p ON {same_key("p", "e")} AND p.silver_processed_time >= e.silver_processed_time)"""

SILVER_CURRENT_STATE = f"""
    SELECT {names(column for column in _OUTPUT_COLUMNS if column != "file_name")}, silver_processed_time, rows_seen
    FROM {newest(f"(SELECT *, count(*) OVER (PARTITION BY {KEY}) AS rows_seen FROM {ALL_SILVER_VERSIONS})")}"""

_COLUMN_IMPACT = """
    SELECT '{0}' AS column_name, count(*) AS compared, count(*) FILTER (was."{0}" != now."{0}") AS changed,
           count(now."{0}") FILTER (was."{0}" IS NULL) AS filled,
           count(was."{0}") FILTER (now."{0}" IS NULL) AS blanked
    FROM pairs"""

CORRECTION_IMPACT = f"""
    WITH pairs AS MATERIALIZED (
        SELECT was, now FROM {newest("silver_pitches")} was JOIN {newest("silver_updates")} now
        ON {same_key("was", "now")} AND now.silver_processed_time > was.silver_processed_time)
    {" UNION ALL ".join(_COLUMN_IMPACT.format(column) for column in PITCH if column not in PITCH_KEY)}"""

PITCH_SEQUENCE_AUDIT = f"""
    WITH checked AS (
        SELECT *, pitch_of_pa::bigint AS n, {LABEL} AS is_strike,
               n != coalesce(lag(n) OVER appearance, 0) + 1 AS gap_before,
               is_strike IS NOT NULL AND lead(n) OVER appearance = n + 1
                   AND balls IS NOT NULL AND strikes IS NOT NULL
                   AND lead(balls IS NOT NULL AND strikes IS NOT NULL) OVER appearance
                   AND NOT (lead(balls) OVER appearance = balls::bigint + 1 - is_strike
                            AND lead(strikes) OVER appearance = strikes::bigint + is_strike) AS call_contradicted,
               n > min(n) FILTER (kor_bb IN ('Strikeout', 'Walk') OR pitch_call IN ('InPlay', 'HitByPitch'))
                   OVER appearance AS after_end
        FROM {newest(ALL_SILVER_VERSIONS)} WHERE {" AND ".join(f"{column} IS NOT NULL" for column in PITCH_KEY)}
        WINDOW appearance AS (PARTITION BY {names(PITCH_KEY[:-1])} ORDER BY pitch_of_pa))
    SELECT {KEY}, 'gap_before' AS finding, pitch_call, file_path FROM checked WHERE gap_before
    UNION ALL SELECT {KEY}, 'call_contradicted', pitch_call, file_path FROM checked WHERE call_contradicted
    UNION ALL SELECT {KEY}, 'after_end', pitch_call, file_path FROM checked WHERE after_end"""

_MEDIAN = "median({0}) FILTER (isfinite({0})) AS median_{0}"

PITCHER_ARSENAL = f"""
    SELECT pitcher_id, tagged_pitch_type, count(*) AS pitches,
           count(*) / sum(count(*)) OVER (PARTITION BY pitcher_id) AS usage,
           {", ".join(map(_MEDIAN.format, ("rel_speed", "spin_rate", "induced_vert_break", "horz_break")))},
           median(exit_speed) FILTER (isfinite(exit_speed) AND pitch_call = 'InPlay') AS median_exit_speed,
           avg({LABEL}) AS called_strike_rate,
           count(*) FILTER (pitch_call IN ('StrikeSwinging', 'FoulBall', 'InPlay')) AS swings,
           count(*) FILTER (pitch_call = 'StrikeSwinging') / nullif(swings, 0) AS whiff_rate
    FROM {newest(ALL_SILVER_VERSIONS)} GROUP BY pitcher_id, tagged_pitch_type"""

LAYER_COUNTS = f"""
    SELECT 'bronze' AS layer, count(*) AS row_count, NULL::bigint AS distinct_pitches,
           max(last_update_time) AS last_written FROM bronze_records
    UNION ALL SELECT 'silver', count(*), count(DISTINCT row({KEY})), max(silver_processed_time) FROM silver_pitches
    UNION ALL SELECT 'gold', count(*), count(DISTINCT row({KEY})), max(scored_at) FROM gold_history"""

_PREVIEW_ORDER = ", ".join(
    f'"{column}" NULLS FIRST' for column in (*PITCH_KEY, *SILVER)
)

TABLE_PREVIEW = f"SELECT * FROM silver_pitches ORDER BY game_date DESC NULLS LAST, {_PREVIEW_ORDER} LIMIT 20"
