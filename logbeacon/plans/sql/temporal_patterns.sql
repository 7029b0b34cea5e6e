-- Requests, mean latency and distinct addresses per hour of the last UTC day.
SELECT CAST(hour(timezone('UTC', timestamp)) AS INTEGER) AS hour, count(*) AS requests, avg(response_time) AS avg_response_time,
       count(DISTINCT ip) AS unique_visitors
FROM request_logs WHERE timestamp <= TIMESTAMPTZ '2026-03-14 23:59:59.999999+00' AND timestamp >= TIMESTAMPTZ '2026-03-14 00:00:00+00'
GROUP BY 1 ORDER BY hour
