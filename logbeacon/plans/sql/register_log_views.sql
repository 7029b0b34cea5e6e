-- Rows answered by the logs view and by the window-alert view.
WITH m AS (SELECT time_bucket(INTERVAL 1 MINUTE, timezone('UTC', timestamp)) AS ws, endpoint,
         CASE WHEN starts_with(ip, '192.168') OR starts_with(ip, '10.') THEN 'internal' ELSE 'external' END AS ip_class,
         count(*) AS request_count, avg(response_time) AS avg_response_time,
         count(*) FILTER (WHERE status_code >= 400) AS error_count
  FROM request_logs WHERE timestamp IS NOT NULL GROUP BY ALL)
SELECT 'logs' AS name, count(*) AS rows FROM request_logs WHERE timestamp IS NOT NULL
UNION ALL
SELECT 'anomalies', count(*) FROM m
WHERE request_count > 1000 OR error_count / request_count > 0.1 OR avg_response_time > 2000
