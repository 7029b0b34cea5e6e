-- Five endpoints with the most failed requests in the trailing hour.
WITH logs AS (SELECT *, status_code AS status, CASE WHEN status_code >= 500 THEN 'ERROR' WHEN status_code >= 400 THEN 'WARN' ELSE 'INFO' END AS level,
         'kafka-consumer' AS source FROM request_logs WHERE timestamp IS NOT NULL)
SELECT endpoint, count(*) AS error_count, avg(response_time) AS avg_response_time
FROM logs WHERE status >= 400 AND timestamp >= TIMESTAMPTZ '2026-03-14 22:59:59.999999+00' AND timestamp <= TIMESTAMPTZ '2026-03-14 23:59:59.999999+00'
GROUP BY endpoint ORDER BY error_count DESC, endpoint ASC NULLS LAST LIMIT 5
