"""DuckDB reference SQL for the bronze layer queries."""

from platewise.queries.common_sql import KEY, payload_value, names, parsed, cast_records
from platewise.schema import FEATURES, PITCH, PITCH_FIELDS, PITCH_KEY

_FIELDS_TABLE = "(VALUES {}) fields(header, silver_column, target_type)".format(
    ", ".join(
        f"('{field.header}', '{field.column}', '{field.type}')"
        for field in PITCH_FIELDS
    )
)

_PAYLOAD_ENTRIES = """(
    SELECT file_path, file_batch_time, unnest(map_keys(cells)) AS header, unnest(map_values(cells)) AS cell_text
    FROM (SELECT *, data::json::map(varchar, varchar) AS cells FROM bronze_records))"""

_CAST_FAILED = f"""(cell_text IS NOT NULL AND CASE target_type
    WHEN 'int' THEN {parsed("cell_text", "int")} IS NULL
    WHEN 'double' THEN {parsed("cell_text", "double")} IS NULL
    WHEN 'date' THEN {parsed("cell_text", "date")} IS NULL
    ELSE false END)"""

TYPED_PROJECTION = f"""
    SELECT * EXCLUDE ({names((*PITCH_KEY[1:], *FEATURES))}, tagged_pitch_type, pitch_call, file_name)
    FROM {cast_records("bronze_records")}"""

BRONZE_PREVIEW = f"""
    SELECT {parsed(payload_value("PitchNo"), "int")} AS pitch_no, {payload_value("Date")} AS game_date,
           {payload_value("PitcherTeam")} AS pitcher_team, {parsed(payload_value("RelSpeed"), "double")} AS release_speed,
           ({payload_value("PitchNo")} IS NOT NULL AND pitch_no IS NULL)
               OR ({payload_value("RelSpeed")} IS NOT NULL AND release_speed IS NULL) AS cast_failed,
           file_name, last_update_time, data
    FROM bronze_records ORDER BY last_update_time DESC, file_name, data LIMIT 20"""

PAYLOAD_KEY_INVENTORY = f"""
    SELECT header AS payload_key, count(*) AS records, count(cell_text) AS filled, count(DISTINCT file_path) AS files,
           min(file_batch_time) AS first_seen, max(file_batch_time) AS last_seen, silver_column
    FROM {_PAYLOAD_ENTRIES} LEFT JOIN {_FIELDS_TABLE} USING (header) GROUP BY ALL"""

NUMERIC_CAST_LOSSES = f"""
    WITH cells AS MATERIALIZED (
        SELECT *, {_CAST_FAILED} AS is_lost FROM {_FIELDS_TABLE} LEFT JOIN {_PAYLOAD_ENTRIES} USING (header)
        WHERE target_type IN ('int', 'double')),
    worst AS (
        SELECT header, cell_text AS top_lost_text FROM cells WHERE is_lost GROUP BY header, cell_text
        QUALIFY row_number() OVER (PARTITION BY header ORDER BY count(*) DESC, cell_text) = 1)
    SELECT header, target_type, (SELECT count(*) FROM bronze_records) - count(file_path) AS key_absent,
           count(file_path) - count(cell_text) AS null_cells, count(cell_text) FILTER (NOT is_lost) AS parsed,
           count(*) FILTER (is_lost) AS lost,
           count(*) FILTER (NOT is_lost AND isnan({parsed("cell_text", "double")})) AS parsed_nan, top_lost_text
    FROM cells LEFT JOIN worst USING (header) GROUP BY header, target_type, top_lost_text"""

STRICT_CAST_FAILURES = f"""
    SELECT file_path, header, cell_text, target_type, count(*) AS records
    FROM {_PAYLOAD_ENTRIES} JOIN {_FIELDS_TABLE} USING (header) WHERE {_CAST_FAILED} GROUP BY ALL"""

GAME_DATE_VALIDATION = f"""
    SELECT date_text, {parsed("date_text", "date")} AS game_date,
           CASE WHEN game_date IS NOT NULL THEN 'valid' WHEN date_text IS NULL THEN 'missing' ELSE 'invalid' END
               AS status,
           records, files
    FROM (SELECT {payload_value("Date")} AS date_text, count(*) AS records, count(DISTINCT file_path) AS files
          FROM bronze_records GROUP BY ALL)"""

PITCH_KEY_COLLISIONS = f"""
    SELECT file_batch_time, {KEY}, count(*) AS records, count(DISTINCT row({names(PITCH)})) AS editions,
           count(DISTINCT file_path) AS files,
           first(file_path ORDER BY file_modification_time DESC, file_path DESC) AS winning_file
    FROM {cast_records("bronze_records")} WHERE NOT date_rejected GROUP BY ALL HAVING count(*) > 1"""

STREAM_ARRIVAL_LAG = f"""
    SELECT file_batch_time,
           CASE WHEN days < 0 THEN 'future' WHEN days <= 7 THEN 'on_time' WHEN days <= 30 THEN 'late'
                WHEN days > 30 THEN 'very_late' ELSE 'unknown' END AS lag_class,
           count(*) AS records, count(DISTINCT game_date) AS game_dates, max(days)::int AS max_lag_days
    FROM (SELECT *, {parsed(payload_value("Date"), "date")} AS game_date,
                 make_timestamp(epoch_us(file_batch_time))::date - game_date AS days
          FROM bronze_records)
    GROUP BY ALL"""
