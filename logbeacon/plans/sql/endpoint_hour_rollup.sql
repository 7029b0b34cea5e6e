-- Hourly traffic per endpoint from the valid messages, redelivered ones once.
WITH parsed AS (
WITH b AS (
  SELECT msg_offset,
         CASE WHEN json_valid(msg_value) THEN msg_value ELSE replace(msg_value, '''', '"') END AS body
  FROM log_messages WHERE msg_value IS NOT NULL),
m AS (
  SELECT * FROM b
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND NOT regexp_matches(body, ',\s*[}\]]')
             ELSE false END),
f AS (
  SELECT msg_offset, body,
         CASE WHEN json_type(body, '$.timestamp') = 'VARCHAR' THEN json_extract_string(body, '$.timestamp') END AS ts_text
  FROM m),
t AS (
  SELECT *, CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                 THEN TRY_CAST(CASE WHEN regexp_matches(ts_text, '(Z|[+-]\d{2}:\d{2})$') THEN ts_text ELSE ts_text || 'Z' END AS TIMESTAMPTZ)
            END AS ts
  FROM f)
SELECT msg_offset, ts AS timestamp,
       json_extract_string(body, '$.ip') AS ip, json_extract_string(body, '$.method') AS method,
       json_extract_string(body, '$.endpoint') AS endpoint,
       CASE WHEN json_type(body, '$.status_code') IN ('BIGINT', 'UBIGINT')
             AND TRY_CAST(json_extract_string(body, '$.status_code') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
            THEN CAST(json_extract_string(body, '$.status_code') AS INTEGER) END AS status_code,
       CASE WHEN json_type(body, '$.response_time') IN ('BIGINT', 'UBIGINT')
             AND TRY_CAST(json_extract_string(body, '$.response_time') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
            THEN CAST(json_extract_string(body, '$.response_time') AS INTEGER) END AS response_time,
       json_extract_string(body, '$.user_agent') AS user_agent, json_extract_string(body, '$.user_id') AS user_id,
       json_extract_string(body, '$.session_id') AS session_id,
       CASE WHEN json_type(body, '$.bytes_sent') IN ('BIGINT', 'UBIGINT')
             AND TRY_CAST(json_extract_string(body, '$.bytes_sent') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
            THEN CAST(json_extract_string(body, '$.bytes_sent') AS INTEGER) END AS bytes_sent,
       json_extract_string(body, '$.referer') AS referer, json_extract_string(body, '$.query_params') AS query_params
FROM t WHERE ts IS NOT NULL
), once AS (
  SELECT DISTINCT msg_key, msg_value, timestamp, endpoint, ip, status_code, response_time
  FROM parsed JOIN log_messages USING (msg_offset)
)
SELECT date_trunc('hour', timestamp) AS hour_start, endpoint, count(*) AS requests, count(*) FILTER (WHERE status_code >= 400) AS errors,
       count(DISTINCT ip) AS unique_ips, avg(response_time) AS avg_response_time
FROM once GROUP BY ALL
