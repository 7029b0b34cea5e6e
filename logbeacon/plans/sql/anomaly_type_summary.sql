-- Alert count and unweighted window means per alert type.
WITH m AS (SELECT time_bucket(INTERVAL 1 MINUTE, timezone('UTC', timestamp)) AS ws, endpoint,
         CASE WHEN starts_with(ip, '192.168') OR starts_with(ip, '10.') THEN 'internal' ELSE 'external' END AS ip_class,
         count(*) AS request_count, avg(response_time) AS avg_response_time,
         count(*) FILTER (WHERE status_code >= 400) AS error_count, count(DISTINCT ip) AS unique_ips
  FROM request_logs WHERE timestamp IS NOT NULL GROUP BY ALL),
f AS (SELECT *, error_count / request_count AS error_rate FROM m),
a AS (SELECT *, CASE WHEN request_count > 1000 THEN 'TRAFFIC_SPIKE' WHEN error_rate > 0.1 THEN 'HIGH_ERROR_RATE'
                     WHEN avg_response_time > 2000 THEN 'SLOW_RESPONSE' END AS anomaly_type FROM f)
SELECT anomaly_type, count(*) AS occurrences, avg(request_count) AS avg_requests, avg(error_rate) AS avg_error_rate,
       avg(avg_response_time) AS avg_response_time
FROM a WHERE anomaly_type IS NOT NULL GROUP BY anomaly_type ORDER BY occurrences DESC
