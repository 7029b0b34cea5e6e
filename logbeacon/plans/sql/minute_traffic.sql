-- Ten latest UTC minutes of the trailing day: requests, errors, mean latency.
WITH logs AS (SELECT *, status_code AS status, CASE WHEN status_code >= 500 THEN 'ERROR' WHEN status_code >= 400 THEN 'WARN' ELSE 'INFO' END AS level,
         'kafka-consumer' AS source FROM request_logs WHERE timestamp IS NOT NULL)
SELECT strftime(timezone('UTC', timestamp), '%Y-%m-%d %H:%M') AS hour, count(*) AS total_requests,
       count(*) FILTER (WHERE status >= 400) AS errors, avg(response_time) AS avg_response_time
FROM logs WHERE timestamp >= TIMESTAMPTZ '2026-03-13 23:59:59.999999+00' AND timestamp <= TIMESTAMPTZ '2026-03-14 23:59:59.999999+00'
GROUP BY 1 ORDER BY hour DESC LIMIT 10
