-- Windows above three times the mean window request count.
WITH m AS (SELECT time_bucket(INTERVAL 1 MINUTE, timezone('UTC', timestamp)) AS ws, endpoint,
         CASE WHEN starts_with(ip, '192.168') OR starts_with(ip, '10.') THEN 'internal' ELSE 'external' END AS ip_class,
         count(*) AS request_count, avg(response_time) AS avg_response_time,
         count(*) FILTER (WHERE status_code >= 400) AS error_count, count(DISTINCT ip) AS unique_ips
  FROM request_logs WHERE timestamp IS NOT NULL GROUP BY ALL)
SELECT timezone('UTC', ws) AS window_start, endpoint, ip_class, request_count, avg_response_time
FROM m WHERE request_count > 3 * (SELECT avg(request_count) FROM m)
