WITH r AS (SELECT DISTINCT * FROM request_logs WHERE timestamp IS NOT NULL),
w AS (
  SELECT endpoint, date_trunc('minute', timestamp) AS m,
         CASE WHEN starts_with(ip, '192.168') OR starts_with(ip, '10.') THEN 'internal' ELSE 'external' END AS c,
         count(*) AS n, count(*) FILTER (WHERE status_code >= 400) / count(*) AS e, avg(response_time) AS l
  FROM r GROUP BY ALL
), a AS (
  SELECT endpoint, m, e, CASE WHEN n > 1000 THEN 'TRAFFIC_SPIKE' WHEN e > 0.1 THEN 'HIGH_ERROR_RATE' ELSE 'SLOW_RESPONSE' END AS kind
  FROM w WHERE n > 1000 OR e > 0.1 OR l > 2000
), g AS (SELECT *, epoch(m) - 60 * dense_rank() OVER (PARTITION BY endpoint ORDER BY m) AS run FROM a),
i AS (
  SELECT endpoint, min(m) AS started_at, max(m) + INTERVAL 1 MINUTE AS ended_at, list_sort(list(DISTINCT kind)) AS anomaly_types, max(e) AS worst
  FROM g GROUP BY endpoint, run
)
SELECT i.endpoint, started_at, ended_at, anomaly_types, worst AS worst_error_rate, count(*) AS requests,
       count(*) FILTER (WHERE status_code >= 400) AS errors, count(DISTINCT ip) AS unique_ips, avg(response_time) AS avg_response_time
FROM i JOIN r ON i.endpoint IS NOT DISTINCT FROM r.endpoint AND timestamp >= started_at AND timestamp < ended_at
GROUP BY ALL
