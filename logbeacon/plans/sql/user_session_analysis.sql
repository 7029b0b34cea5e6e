-- Ten users with most page views since UTC midnight.
WITH logs AS (SELECT *, status_code AS status, CASE WHEN status_code >= 500 THEN 'ERROR' WHEN status_code >= 400 THEN 'WARN' ELSE 'INFO' END AS level,
         'kafka-consumer' AS source FROM request_logs WHERE timestamp IS NOT NULL)
SELECT user_id, count(DISTINCT session_id) AS sessions, count(*) AS page_views,
       sum(response_time) / count(*) AS avg_session_time
FROM logs WHERE timestamp >= TIMESTAMPTZ '2026-03-14 00:00:00+00' AND timestamp <= TIMESTAMPTZ '2026-03-14 23:59:59.999999+00'
GROUP BY user_id ORDER BY page_views DESC, user_id ASC NULLS LAST LIMIT 10
