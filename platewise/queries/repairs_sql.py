"""DuckDB SQL definitions of the expected results for the repair queries."""

from platewise.queries.common_sql import (
    KEY,
    payload_value,
    deduplicate_records,
    parsed,
    same_key,
    score_with_alias,
    texts,
)
from platewise.queries.repairs import RELEASE_SHOWS
from platewise.schema import PITCH_FIELDS, PITCH_KEY

_DATE_CORRECTED_RECORDS = f"""(
    SELECT b.* REPLACE (json_merge_patch(data, json_object('Date', strftime(day, '%m/%d/%Y')))::varchar AS data)
    FROM bronze_records b
    JOIN (SELECT file_path, date_text, min(game_date) AS day FROM date_corrections
          GROUP BY ALL HAVING count(DISTINCT game_date) = 1) c
    ON c.file_path = b.file_path AND c.date_text = {payload_value("Date")} AND {parsed("c.date_text", "date")} IS NULL)"""

QUARANTINE_RELEASE = f"""
    WITH was AS MATERIALIZED {deduplicate_records("bronze_records")},
    now AS MATERIALIZED {deduplicate_records(f"(FROM bronze_records UNION ALL FROM {_DATE_CORRECTED_RECORDS})")}
    SELECT {", ".join(f"now.{column}" for column in RELEASE_SHOWS)},
           CASE WHEN was.date_rejected IS NULL THEN 'inserted'
                WHEN was IS DISTINCT FROM now THEN 'updated' ELSE 'kept' END AS merge_action
    FROM now LEFT JOIN was ON {same_key("now", "was")}"""

WITHDRAW_DELIVERIES = f"""
    WITH faulty AS MATERIALIZED (
        SELECT DISTINCT file_path FROM bronze_records
        WHERE NOT list_has_all(json_keys(data), {texts(field.header for field in PITCH_FIELDS)})),
    was AS MATERIALIZED (SELECT {KEY}, file_path FROM {deduplicate_records("bronze_records")}),
    now AS MATERIALIZED {score_with_alias("prod", deduplicate_records("(FROM bronze_records ANTI JOIN faulty USING (file_path))"))}
    SELECT {", ".join(f"was.{column}" for column in PITCH_KEY)},
           CASE WHEN was.file_path NOT IN (FROM faulty) THEN 'kept'
                WHEN now.file_path IS NULL THEN 'deleted' ELSE 'restored' END AS action,
           was.file_path AS file_path_before, now.file_path AS file_path_after, pitch_call, strike_probability
    FROM was LEFT JOIN now ON {same_key("was", "now")}"""
