"""DuckDB SQL equivalent of the message decoding in :mod:`haulscope.sources.topic`."""

from haulscope.functions.expressions_sql import HEADERS, TYPED_READING

_PARSED_MESSAGES_SQL = f"""
SELECT *, list_transform({HEADERS}, lambda header: members[list_position(keys, header)]) AS texts
FROM (
    SELECT *,
           list_reverse(json_keys(body)) AS keys,
           list_reverse(json_extract_string(body, '$.*')) AS members
    FROM (SELECT *, if(json_valid(payload), payload, NULL) AS body FROM telemetry_topic)
)"""

RECORDS_SQL = f"""
SELECT msg_offset, arrived_at, {TYPED_READING} FROM ({_PARSED_MESSAGES_SQL}) WHERE texts[2] IS NOT NULL"""

DEAD_LETTERS_SQL = rf"""
SELECT msg_offset, arrived_at, payload,
       CASE WHEN regexp_full_match(coalesce(payload, ''), '[ \t\r\n]*') THEN 'empty'
            WHEN body IS NULL THEN 'bad_json'
            WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
            ELSE 'no_asset' END AS reason
FROM ({_PARSED_MESSAGES_SQL})
WHERE texts[2] IS NULL"""
