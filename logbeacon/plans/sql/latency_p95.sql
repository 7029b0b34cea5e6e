-- Exact interpolated 95th-percentile latency over the trailing five minutes.
SELECT count(response_time) AS n, quantile_cont(response_time, 0.95) AS p95 FROM request_logs WHERE timestamp > TIMESTAMPTZ '2026-03-14 23:54:59.999999+00' AND timestamp <= TIMESTAMPTZ '2026-03-14 23:59:59.999999+00'
