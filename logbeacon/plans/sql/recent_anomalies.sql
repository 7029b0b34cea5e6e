-- Server errors and slow requests of the trailing thirty minutes per endpoint, source and level.
WITH logs AS (SELECT *, status_code AS status, CASE WHEN status_code >= 500 THEN 'ERROR' WHEN status_code >= 400 THEN 'WARN' ELSE 'INFO' END AS level,
         'kafka-consumer' AS source FROM request_logs WHERE timestamp IS NOT NULL)
SELECT endpoint, source, level, count(*) AS anomaly_count, max(response_time) AS max_response_time
FROM logs WHERE (level = 'ERROR' OR response_time > 1000)
  AND timestamp >= TIMESTAMPTZ '2026-03-14 23:29:59.999999+00' AND timestamp <= TIMESTAMPTZ '2026-03-14 23:59:59.999999+00'
GROUP BY ALL ORDER BY anomaly_count DESC
