"""DuckDB reference queries for testing the operators whose results can be expressed in SQL."""

EXACT_DUPLICATES_SQL = """
WITH digests AS (
    SELECT doc_id,
           sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS digest
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same_text AS kept,
       digest AS text_sha256
FROM digests
WINDOW same_text AS (PARTITION BY digest)
"""

CONVERSATION_DIGESTS_SQL = r"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), described AS (
    SELECT *,
           role || chr(10) || text || chr(10) AS said,
           CASE WHEN role = 'assistant' THEN text ELSE '' END AS trained,
           length('<turn><role></role></turn>' || chr(10) || role || text)
               + len(regexp_extract_all(said, '\\|</?(turn|role)>')) AS chars
    FROM turns
)
SELECT conv_id,
       count(*) AS n_turns,
       sha256(string_agg(said, '' ORDER BY turn NULLS LAST, role, text)) AS turns_sha256,
       sum(length(trained))::BIGINT AS loss_chars,
       sha256(string_agg(trained, '' ORDER BY turn NULLS LAST, role, text)) AS loss_sha256,
       sum(chars)::BIGINT AS formatted_chars
FROM described
GROUP BY conv_id
"""
