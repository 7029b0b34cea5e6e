-- Every message the log parser drops: not one JSON object (single quotes allowed), or an object without a valid ISO-8601 time.
WITH b AS (
  SELECT *, CASE WHEN msg_value IS NULL THEN NULL WHEN json_valid(msg_value) THEN msg_value
                 ELSE replace(msg_value, '''', '"') END AS body
  FROM log_messages),
c AS (
  SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body)
                 THEN json_type(body) = 'OBJECT' AND NOT regexp_matches(body, ',\s*[}\]]') ELSE false END AS is_object
  FROM b),
t AS (
  SELECT *, CASE WHEN is_object THEN CASE WHEN json_type(body, '$.timestamp') = 'VARCHAR'
                                          THEN json_extract_string(body, '$.timestamp') END END AS ts_text
  FROM c),
v AS (
  SELECT *, CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                 THEN TRY_CAST(CASE WHEN regexp_matches(ts_text, '(Z|[+-]\d{2}:\d{2})$') THEN ts_text ELSE ts_text || 'Z' END AS TIMESTAMPTZ)
            END AS ts
  FROM t)
SELECT msg_offset, msg_partition, msg_key, msg_value, broker_ts,
       CASE WHEN is_object THEN 'bad_time' ELSE 'not_object' END AS reason
FROM v WHERE ts IS NULL
