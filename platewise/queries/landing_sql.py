"""DuckDB SQL definitions of the expected results for the landing file queries."""

from platewise.queries.common_sql import texts
from platewise.schema import PITCH_FIELDS

_INGESTIBLE = r"regexp_full_match(file_path, '/landing/[^/._][^/]*\.csv')"

_FILES = f"""(
    SELECT *, string_split(file_path, '/')[-1] AS file_name, strlen(content) AS file_size
    FROM landing_files WHERE {_INGESTIBLE}
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY arrived_at) = 1)"""

_CSV_LINES = rf"""(
    SELECT file_path, line_no, line_text, line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header,
           [IF(c LIKE '"%', replace(regexp_extract(c, '^"((?:[^"]|"")*)', 1), '""', '"')
                            || regexp_replace(c, '^"(?:[^"]|"")*"?', ''), c)
            FOR c IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1)] AS cells
    FROM (SELECT file_path, generate_subscripts(pieces, 1) AS line_no,
                 regexp_replace(unnest(pieces), '\r$', '') AS line_text
          FROM (SELECT file_path, string_split(regexp_replace(content, '^\x{{FEFF}}', ''), chr(10)) AS pieces
                FROM {_FILES}))
    WHERE replace(line_text, ' ', '') != '')"""

_HEADERS = f"""(
    SELECT file_path, header, min(column_no)::int AS column_no
    FROM (SELECT file_path, unnest(cells) AS header, generate_subscripts(cells, 1) AS column_no
          FROM {_CSV_LINES} WHERE is_header)
    GROUP BY ALL)"""

LANDED_RECORDS = f"""(
    WITH envelope AS MATERIALIZED (SELECT * EXCLUDE (content) FROM {_FILES}),
    layout AS MATERIALIZED (
        SELECT file_path, list(struct_pack(header, column_no) ORDER BY header) AS fields FROM {_HEADERS} GROUP BY ALL),
    payload AS MATERIALIZED (
        SELECT file_path,
               to_json(map([f.header FOR f IN fields], [nullif(cells[f.column_no], '') FOR f IN fields])) AS cells
        FROM {_CSV_LINES} JOIN layout USING (file_path) WHERE NOT is_header)
    SELECT cells::varchar AS data, file_path, file_name, file_size, file_modification_time, arrived_at
    FROM payload JOIN envelope USING (file_path))"""

INGEST_TO_BRONZE = f"SELECT * EXCLUDE (arrived_at) FROM {LANDED_RECORDS}"

INGEST_RESUME = f"""
    SELECT run_no, count(DISTINCT file_path) AS files_added, count(file_path) AS records_added,
           (sum(count(file_path)) OVER (ORDER BY run_no))::bigint AS bronze_rows
    FROM (VALUES (1), (2), (3)) runs(run_no)
    LEFT JOIN {LANDED_RECORDS} ON run_no = IF(arrived_at < TIMESTAMPTZ '2025-04-28 00:00:00+00', 1, 2)
    GROUP BY run_no"""

BRONZE_APPEND_NEW_FILES = f"""
    SELECT file_path, count(*) AS records, max(file_size) AS file_size,
           max(file_modification_time) AS file_modification_time, max(arrived_at) AS arrived_at
    FROM (FROM bronze_records UNION ALL BY NAME FROM {LANDED_RECORDS} ANTI JOIN bronze_records USING (file_path))
    GROUP BY file_path"""

FILE_LINEAGE = f"""
    WITH loaded AS (
        SELECT file_path, arrived_at, coalesce(records, 0) AS loaded_records,
               first(file_path) OVER (PARTITION BY content ORDER BY arrived_at, file_path) AS original
        FROM {_FILES} LEFT JOIN (SELECT file_path, count(*) - 1 AS records FROM {_CSV_LINES} GROUP BY 1) USING (file_path))
    SELECT file_path, arrived_at, string_split(file_path, '/')[-1] AS file_name, strlen(content) AS file_size,
           file_modification_time,
           CASE WHEN NOT {_INGESTIBLE} THEN 'ignored' WHEN original IS NULL THEN 'already_read' ELSE 'ingested' END
               AS status,
           coalesce(loaded_records, 0) AS records, IF(records > 0, nullif(original, file_path), NULL) AS copy_of
    FROM (SELECT DISTINCT * FROM landing_files) LEFT JOIN loaded USING (file_path, arrived_at)"""

HEADER_DRIFT = f"""
    WITH found AS MATERIALIZED {_HEADERS},
    expected AS (
        SELECT file_path, unnest({texts(field.header for field in PITCH_FIELDS)}) AS header,
               unnest(range({len(PITCH_FIELDS)})) AS silver_no
        FROM (SELECT DISTINCT file_path FROM found))
    SELECT file_path, header, 'missing' AS drift, NULL::int AS column_no
    FROM expected ANTI JOIN found USING (file_path, header)
    UNION ALL
    SELECT file_path, header, 'extra', column_no FROM found ANTI JOIN expected USING (file_path, header)
    UNION ALL
    SELECT file_path, header, 'moved', column_no FROM found JOIN expected USING (file_path, header)
    QUALIFY rank() OVER (PARTITION BY file_path ORDER BY column_no)
         != rank() OVER (PARTITION BY file_path ORDER BY silver_no)"""

RAGGED_CSV_RECORDS = f"""
    SELECT file_path, line_no, first(len(cells)::int) OVER (PARTITION BY file_path ORDER BY line_no) AS header_cells,
           len(cells)::int AS record_cells, line_text
    FROM {_CSV_LINES} QUALIFY header_cells != record_cells"""
