-- Requests per minute and endpoint across the trailing hour.
SELECT timezone('UTC', time_bucket(INTERVAL 1 MINUTE, timezone('UTC', timestamp))) AS window_start, endpoint,
       count(*) AS requests, count(*) / 60.0 AS rate
FROM request_logs WHERE timestamp > TIMESTAMPTZ '2026-03-14 22:59:59.999999+00' AND timestamp <= TIMESTAMPTZ '2026-03-14 23:59:59.999999+00' GROUP BY ALL
