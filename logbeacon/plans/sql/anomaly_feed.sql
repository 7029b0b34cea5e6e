-- The 50 oldest entries that are server errors, slow, or carry an alarm word.
WITH entries AS (
  WITH m AS (
    SELECT * FROM log_messages
    WHERE msg_value IS NOT NULL AND json_valid(msg_value) AND json_type(msg_value) = 'OBJECT'
      AND NOT regexp_matches(msg_value, ',\s*[}\]]')),
  f AS (
    SELECT msg_offset, broker_ts, msg_value,
           json_type(msg_value, '$.timestamp') AS tt,
           json_extract_string(msg_value, '$.timestamp') AS ts_text,
           json_type(msg_value, '$.status_code') AS t1, json_extract_string(msg_value, '$.status_code') AS v1,
           json_type(msg_value, '$.status') AS t2, json_extract_string(msg_value, '$.status') AS v2,
           json_type(msg_value, '$.response_time') AS t3, json_extract_string(msg_value, '$.response_time') AS v3,
           json_type(msg_value, '$.responseTime') AS t4, json_extract_string(msg_value, '$.responseTime') AS v4
    FROM m),
  g AS (
    SELECT *,
      CASE WHEN t1 IN ('BIGINT', 'UBIGINT') AND TRY_CAST(v1 AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(v1 AS INTEGER) END AS s1,
      CASE WHEN t2 IN ('BIGINT', 'UBIGINT') AND TRY_CAST(v2 AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(v2 AS INTEGER) END AS s2,
      CASE WHEN t3 IN ('BIGINT', 'UBIGINT') AND TRY_CAST(v3 AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(v3 AS INTEGER) END AS r1,
      CASE WHEN t4 IN ('BIGINT', 'UBIGINT') AND TRY_CAST(v4 AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(v4 AS INTEGER) END AS r2,
      CASE WHEN tt = 'VARCHAR' AND regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
             THEN TRY_CAST(CASE WHEN regexp_matches(ts_text, '(Z|[+-]\d{2}:\d{2})$') THEN ts_text ELSE ts_text || 'Z' END AS TIMESTAMPTZ)
           WHEN tt IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN make_timestamptz(CAST(trunc(CAST(ts_text AS DECIMAL(38, 6)) * 1000) AS BIGINT))
      END AS parsed_ts
    FROM f)
  SELECT msg_offset, coalesce(parsed_ts, broker_ts) AS timestamp, 'kafka-consumer' AS source,
         json_extract_string(msg_value, '$.ip') AS ip, json_extract_string(msg_value, '$.method') AS method,
         json_extract_string(msg_value, '$.endpoint') AS endpoint,
         coalesce(s1, s2, 200) AS status, coalesce(r1, r2) AS response_time,
         coalesce(nullif(json_extract_string(msg_value, '$.user_id'), ''), nullif(json_extract_string(msg_value, '$.userId'), '')) AS user_id,
         coalesce(nullif(json_extract_string(msg_value, '$.session_id'), ''), nullif(json_extract_string(msg_value, '$.sessionId'), '')) AS session_id
  FROM g
)
, display AS (
  SELECT *, CASE WHEN status >= 500 THEN 'ERROR' WHEN status >= 400 THEN 'WARN' ELSE 'INFO' END AS level,
         coalesce(nullif(method, ''), 'GET') || ' ' || coalesce(nullif(endpoint, ''), '/') || ' -> ' || CAST(status AS VARCHAR)
           || ' ' || coalesce(CAST(response_time AS VARCHAR), '') || 'ms' AS message,
         coalesce(session_id, '') || '-' || CAST(msg_offset AS VARCHAR) AS id
  FROM entries)
SELECT * FROM display WHERE level = 'ERROR' OR response_time > 1000 OR contains(message, 'anomaly')
  OR contains(message, 'timeout') OR contains(message, 'error')
ORDER BY timestamp, msg_offset LIMIT 50
