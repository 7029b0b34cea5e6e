-- Flagged minute windows; the type is the first true flag.
WITH m AS (SELECT time_bucket(INTERVAL 1 MINUTE, timezone('UTC', timestamp)) AS ws, endpoint,
         CASE WHEN starts_with(ip, '192.168') OR starts_with(ip, '10.') THEN 'internal' ELSE 'external' END AS ip_class,
         count(*) AS request_count, avg(response_time) AS avg_response_time,
         count(*) FILTER (WHERE status_code >= 400) AS error_count, count(DISTINCT ip) AS unique_ips
  FROM request_logs WHERE timestamp IS NOT NULL GROUP BY ALL),
f AS (SELECT *, error_count / request_count AS error_rate, request_count > 1000 AS is_traffic_spike,
             error_count / request_count > 0.1 AS is_high_error_rate, avg_response_time > 2000 AS is_slow_response FROM m)
SELECT timezone('UTC', ws) AS window_start, timezone('UTC', ws + INTERVAL 1 MINUTE) AS window_end, endpoint, ip_class,
       request_count, error_count, unique_ips, avg_response_time, error_rate, is_traffic_spike, is_high_error_rate, is_slow_response,
       CASE WHEN is_traffic_spike THEN 'TRAFFIC_SPIKE' WHEN is_high_error_rate THEN 'HIGH_ERROR_RATE'
            WHEN is_slow_response THEN 'SLOW_RESPONSE' END AS anomaly_type
FROM f WHERE is_traffic_spike OR is_high_error_rate OR coalesce(is_slow_response, false)
