-- Five-minute windows sliding every minute, per endpoint.
WITH r AS (SELECT time_bucket(INTERVAL 1 MINUTE, timezone('UTC', timestamp)) AS b, * FROM request_logs WHERE timestamp IS NOT NULL),
w AS (SELECT b - to_minutes(k) AS ws, r.* FROM r, range(0, 5) t(k))
SELECT timezone('UTC', ws) AS window_start, timezone('UTC', ws + INTERVAL 5 MINUTE) AS window_end, endpoint,
       count(*) AS request_count, count(*) FILTER (WHERE status_code >= 400) AS error_count,
       avg(response_time) AS avg_response_time, count(*) FILTER (WHERE status_code >= 400) / count(*) AS error_rate
FROM w GROUP BY ALL
