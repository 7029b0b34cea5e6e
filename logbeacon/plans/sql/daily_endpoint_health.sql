-- Daily volume, errors, latency mean and p95, and alert minutes per endpoint.
WITH m AS (SELECT time_bucket(INTERVAL 1 MINUTE, timezone('UTC', timestamp)) AS ws, endpoint,
         CASE WHEN starts_with(ip, '192.168') OR starts_with(ip, '10.') THEN 'internal' ELSE 'external' END AS ip_class,
         count(*) AS request_count, avg(response_time) AS avg_response_time,
         count(*) FILTER (WHERE status_code >= 400) AS error_count, count(DISTINCT ip) AS unique_ips
  FROM request_logs WHERE timestamp IS NOT NULL GROUP BY ALL),
f AS (SELECT *, error_count / request_count AS error_rate FROM m),
a AS (SELECT *, CASE WHEN request_count > 1000 THEN 'TRAFFIC_SPIKE' WHEN error_rate > 0.1 THEN 'HIGH_ERROR_RATE'
                     WHEN avg_response_time > 2000 THEN 'SLOW_RESPONSE' END AS anomaly_type FROM f),
d AS (SELECT CAST(timezone('UTC', timestamp) AS DATE) AS date, endpoint, count(*) AS requests,
             count(*) FILTER (WHERE status_code >= 400) AS errors, count(*) FILTER (WHERE status_code >= 500) AS server_errors,
             avg(response_time) AS avg_response_time, quantile_cont(response_time, 0.95) AS p95_response_time
      FROM request_logs WHERE timestamp IS NOT NULL GROUP BY ALL),
am AS (SELECT CAST(ws AS DATE) AS date, endpoint, count(DISTINCT ws) AS alert_minutes FROM a WHERE anomaly_type IS NOT NULL GROUP BY ALL)
SELECT d.*, coalesce(am.alert_minutes, 0) AS alert_minutes
FROM d LEFT JOIN am ON d.date = am.date AND d.endpoint IS NOT DISTINCT FROM am.endpoint
